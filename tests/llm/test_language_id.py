from __future__ import annotations

import math
import random
import zlib

import pytest

from headway.llm.language_id import (
    LanguageModel,
    count_phrases,
    identify_languages,
    filter_by_language_score,
    normalise,
)
from headway.llm.queries import language_report
from tests.llm.support import DOCS_SCHEMA, make_random_text
from tests.support import sorted_rows

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
MODEL = LanguageModel(
    ("aa", "ab", "bb"), (b" one two three ", b" one two three ", b" uno dos tres ")
)


def brute_force_phrase_count(text: bytes, sample: bytes) -> int:
    num_phrases, start = 0, 0
    for pos in range(len(text)):
        if pos == 0 or text[start : pos + 1] not in sample:
            num_phrases, start = num_phrases + 1, pos
    return num_phrases


def test_automata_find_longest_matches():
    rng = random.Random(13)
    samples = tuple(
        make_random_text(rng, 150, alphabet).encode()
        for alphabet in ("ab", "abcé", "xyz")
    )
    texts = [
        make_random_text(rng, rng.randint(1, 300), "aabbcéq").encode()
        for _ in range(20)
    ] + list(samples)
    expected = [
        [brute_force_phrase_count(text, sample) for sample in samples] for text in texts
    ]
    assert count_phrases(texts, samples).tolist() == expected


def test_long_matches_are_not_truncated():
    samples = (b"abc " * 333, make_random_text(random.Random(41), 900).encode())
    texts = [b"abc " * 5000, samples[1] * 3, b"a" * 512, b"abc " * 256]
    expected = [
        [brute_force_phrase_count(text, sample) for sample in samples] for text in texts
    ]
    assert count_phrases(texts, samples).tolist() == expected and expected[1][1] == 3


def test_predictions_match_brute_force(table):
    rng = random.Random(42)
    samples = tuple(
        normalise(make_random_text(rng, num_words, "abcd"))
        for num_words in (150, 200, 250)
    )
    texts = [
        make_random_text(rng, rng.choice([3, 40, 1500]), "abcd") for _ in range(40)
    ]
    costs = (
        [
            brute_force_phrase_count(normalise(text), s) * math.log2(len(s))
            for s in samples
        ]
        for text in texts
    )
    result_df = identify_languages(
        table(enumerate(texts), DOCS_SCHEMA), LanguageModel(tuple("xyz"), samples)
    )
    assert sorted_rows(result_df, "doc_id", "lang_pred") == list(
        enumerate("xyz"[bits.index(min(bits))] for bits in costs)
    )


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(table):
    rng = random.Random(14)
    rows = [(n, make_random_text(rng, 50), "ab"[n % 2]) for n in range(60)]
    invalid_rows = [(1, "words", None), (2, None, "c"), (3, "12 34", "d")]
    model = LanguageModel.fit(
        table(rows + invalid_rows, LABELLED_DOCS_SCHEMA),
        sample_rows=5,
        excerpt_chars=20,
    )
    assert model.languages == ("a", "b") and all(
        90 < len(sample) <= 5 * 21 + 1 for sample in model.samples
    )
    assert (
        LanguageModel.fit(
            table(rows[::-1] * 3, LABELLED_DOCS_SCHEMA), sample_rows=5, excerpt_chars=20
        )
        == model
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageModel.fit(table(rows, LABELLED_DOCS_SCHEMA), max_languages=1)


def test_handles_edge_case_rows(table):
    rows = [
        *[(1, "DOS, tres!")] * 2,
        (2, "dos " * 999 + "one two " * 99_999),
        (3, "漢字"),
        (4, "1 €"),
        (5, ""),
    ]
    docs_df = table(
        [(*row, "x", "y") for row in [*rows, (None, None)]],
        f"{DOCS_SCHEMA}, score string, row string",
    )
    result_df = identify_languages(docs_df, MODEL)
    assert result_df.columns == [
        "doc_id",
        "text",
        "score",
        "row",
        "lang_pred",
        "bits_per_byte",
    ]
    _, languages, scores = zip(*sorted_rows(result_df, "doc_id", "lang_pred", "score"))
    assert languages == ("bb", "bb", "aa", "bb", "und", "und", "und")
    assert scores[0] > 0.8 and 0.4 < scores[2] < 0.5 and scores[3:] == (0, 0, 0, 0)
    assert sorted_rows(filter_by_language_score(docs_df, MODEL), "doc_id", "lang") == [
        (1, "bb"),
        (1, "bb"),
        (2, "aa"),
    ]

    empty_df = table([], LABELLED_DOCS_SCHEMA)
    assert identify_languages(empty_df, MODEL).count() == 0
    assert set(
        sorted_rows(
            identify_languages(docs_df, LanguageModel.fit(empty_df)), "lang_pred"
        )
    ) == {("und",)}


def test_held_out_accuracy(spark, small_dir):
    true_labels = dict(
        sorted_rows(
            spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "lang"
        )
    )
    report = sorted_rows(
        language_report(spark, small_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in report] == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in true_labels
    ]
    is_correct = [
        true_labels[doc_id] == predicted
        for doc_id, held_out, predicted in report
        if held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
