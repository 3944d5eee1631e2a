"""Toxicity classifier tests. All abusive words and sentences are synthetic test data."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headway import sizing
from headway.llm.queries import toxicity_report
from headway.llm.toxicity import ToxicityModel, sample_training_rows, score_toxicity
from headway.llm.toxicity_features import Lexicons, Tokens
from headway.operators.reshape import local_table
from tests.llm.support import DOCS_SCHEMA, make_random_text
from tests.support import physical_plan, sorted_rows, settings

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, toxic int"
SLURS = ["zorblat", "quisling", "snurt"]


def make_corpus(seed: int, size: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for n in range(size):
        words = make_random_text(rng, rng.randint(10, 40)).split() + rng.choices(
            SLURS, k=2 * (n % 5 == 0)
        )
        rows.append((n, " ".join(rng.sample(words, len(words))), int(n % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return ToxicityModel.fit(
        local_table(spark, make_corpus(34, 400), LABELLED_DOCS_SCHEMA),
        word_lists={"threats": ["smite"]},
    )


def test_features_match_hand_computed_values():
    lexicons = Lexicons(
        ["rude", "mean"], ["fool", "nitwi…"], np.array([[1, 0], [3, 2]])
    )
    texts = pa.array(
        ["You utter F00L!! Nitwits, all.", " ", "fool", "and you", "fool nitwit"]
    )
    features = Tokens(texts).features(lexicons, editions=np.array([0, 0, 0, 0, 1]))
    sentence, blank, single_word, _, other_edition = (
        dict(zip(lexicons.feature_names, row, strict=True)) for row in features
    )
    assert sentence == pytest.approx(
        {
            "rude_density": 2 / 5,
            "mean_density": 1 / 5,
            "log_words": math.log(6),
            "lexicon_hits": 2,
            "disguised_hit_rate": 1 / 5,
            "second_person_rate": 1 / 5,
            "second_person_proximity": 1 / 2,
            "capital_rate": 4 / 26,
            "shouted_rate": 1 / 5,
            "punctuation_rate": 4 / 26,
            "exclamation_rate": 2 / 5,
            "obfuscation_rate": 1 / 5,
        }
    )
    assert not any(blank.values())
    assert (single_word["rude_density"], single_word["second_person_proximity"]) == (
        1,
        0,
    )
    assert (
        other_edition["rude_density"],
        other_edition["mean_density"],
        other_edition["lexicon_hits"],
    ) == (0, 0.5, 1)


def test_normalizes_obfuscated_words_and_preserves_plain_words():
    terms = (
        Tokens(pa.array(["D0LT d.o.l.t (dooolt) dol7", "2024 x-ray see $nob", ""]))
        .terms()
        .to_pylist()
    )
    assert list(map(sorted, terms)) == [
        ["dolt"],
        ["2024", "see", "snob", "x-ray", "x-ray…"],
        [],
    ]


def test_model_learns_lexicons_and_classifies_unseen_texts(table, model):
    assert sorted(model.lexicons.entries("sure_words")) == sorted(SLURS)
    assert model.lexicons.entries("threats") == ["smite"]
    unseen = make_corpus(35, 200)
    scored = score_toxicity(table(unseen, LABELLED_DOCS_SCHEMA), model)
    assert sorted_rows(scored, "doc_id", "predicted") == [row[::2] for row in unseen]
    obfuscated_df = table(
        [(1, f"{make_random_text(random.Random(36), 20)} Z0RBL4T! snuuurt")],
        DOCS_SCHEMA,
    )
    assert sorted_rows(score_toxicity(obfuscated_df, model), "predicted") == [(1,)]
    assert sum(model.importances().values()) == pytest.approx(1)


def test_scores_are_calibrated_with_noisy_labels(table):
    def make_noisy_corpus(seed: int, size: int) -> list[tuple]:
        rng = random.Random(seed)
        return [
            (n, text, int(rng.random() < (0.7 if is_toxic else 0.05)))
            for n, text, is_toxic in make_corpus(seed, size)
        ]

    fitted = ToxicityModel.fit(table(make_noisy_corpus(37, 4000), LABELLED_DOCS_SCHEMA))
    scores = np.array(
        sorted_rows(
            score_toxicity(
                table(make_noisy_corpus(38, 1000), LABELLED_DOCS_SCHEMA), fitted
            ),
            "doc_id",
            "score",
        )
    )[:, 1]
    has_slur = np.arange(1000) % 5 == 0
    assert (scores[has_slur].mean(), scores[~has_slur].mean()) == pytest.approx(
        (0.7, 0.05), abs=0.08
    )


def test_training_sample_is_bounded_and_duplicates_count_once(table):
    rows = make_corpus(39, 300)
    assert ToxicityModel.fit(
        table(rows, LABELLED_DOCS_SCHEMA), sample_rows=1
    ).base_rate in (0, 1)
    near_duplicates = [
        (n, f"{make_random_text(random.Random(40), 400)} {n}", 1) for n in range(300)
    ]
    fitted = ToxicityModel.fit(
        table(rows * 2 + near_duplicates, LABELLED_DOCS_SCHEMA), lexicon_terms=4
    )
    assert fitted.base_rate == pytest.approx(0.2, abs=0.02)
    assert len(fitted.lexicons.terms) == 4 and {
        term[:5] for term in fitted.lexicons.terms
    } <= {s[:5] for s in SLURS}


@pytest.mark.parametrize("sample_rows", [20, 1000])
def test_labels_above_broadcast_threshold_yield_same_sample_without_shuffling_text(
    spark, table, sample_rows
):
    rows = make_corpus(41, 200)
    edge_cases = [
        (200, None),
        (201, ""),
        (202, "twin"),
        (203, "twin"),
        (203, "same id"),
        (None, "no id"),
        (-1, "unlabelled"),
    ]
    docs = table(
        [(*row[:2], 9, 9) for row in rows * 2 + edge_cases],
        f"{DOCS_SCHEMA}, draw int, label int",
    )
    label_rows = [row[::2] for row in rows] + [
        (200, 0),
        (201, 1),
        (202, 1),
        (202, 1),
        (203, 0),
        (None, 1),
        (3, 7),
        (4, None),
    ]
    labels = table(
        label_rows + [(n, 0) for n in range(1000, 2000)], "doc_id long, toxic int"
    )
    expected = set(
        sorted_rows(
            sample_training_rows(docs.join(labels, "doc_id"), None, sample_rows)
        )
    )
    assert len({text for text, *_ in expected}) == min(sample_rows, 203)

    with settings(spark, {sizing.BROADCAST_ROWS: "500"}):
        sample_df = sample_training_rows(docs, labels, sample_rows)
        assert "hashpartitioning" not in physical_plan(sample_df)
        assert set(sorted_rows(sample_df)) == expected


def test_empty_labels_produce_model_without_trees(table):
    fitted = ToxicityModel.fit(
        table([(1, "any")], DOCS_SCHEMA), table([], "doc_id long, toxic int")
    )
    assert (fitted.trees, fitted.base_rate) == (None, 0.0)


def test_handles_edge_case_rows(spark, table, model, tmp_path):
    texts = [
        None,
        "",
        "\n",
        "!!! ???",
        "plain words " * 200_000 + "zorblat snurt " * 20_000,
        "plain words " * 220_000,
    ]
    rows = [(n, text, 9, 9) for n, text in enumerate(texts)] + [(None, "", 9, 9)] * 2
    docs = table(rows, f"{DOCS_SCHEMA}, score int, vector int")
    scored = score_toxicity(docs, model, keep=["doc_id", "score", "vector"])
    assert scored.columns == ["doc_id", "vector", "score", "predicted", "features"]
    _, _, scores, predicted, _ = zip(*sorted_rows(scored))
    assert (
        predicted == (0, 0, 0, 0, 1, 0, 0, 0)
        and scores[0] == scores[1]
        and all(0 <= s <= 1 for s in scores)
    )
    assert score_toxicity(table([], DOCS_SCHEMA), model).count() == 0

    model.save(spark, f"{tmp_path}/model")
    reloaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert sorted_rows(
        score_toxicity(docs, reloaded, keep=["doc_id", "vector"])
    ) == sorted_rows(scored)


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0.0), ([(1, "a", None), (2, "b", 7)], 0.0), ([(1, None, 1)], 1.0)],
)
def test_scores_fall_back_to_base_rate_with_fewer_than_two_classes(table, rows, score):
    fitted = ToxicityModel.fit(table(rows, LABELLED_DOCS_SCHEMA))
    assert sorted_rows(
        score_toxicity(table([(1, "any")], DOCS_SCHEMA), fitted), "score", "predicted"
    ) == [(score, int(score))]


def test_held_out_accuracy_stays_high_when_held_out_labels_are_flipped(
    spark, medium_dir, tmp_path
):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pandas()
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    )
    labels.assign(toxic=labels.toxic ^ held_out).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")

    report = toxicity_report(spark, str(tmp_path)).toPandas()
    assert (
        len(report)
        == pq.read_table(tmp_path / "documents.parquet", columns=["doc_id"]).num_rows
    )
    labelled_report = labels.merge(report)
    assert (labelled_report.held_out == held_out).all() and (
        report.predicted == (report.score >= 0.5)
    ).all()
    positive_rate_by_label = labelled_report[held_out].groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
