from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from headway.llm.batches import lengths_to_offsets
from headway.llm.queries import tokenizer_alignment_report
from headway.llm.sparse_rows import SparseRows
from headway.llm.token_alignment import (
    DEFAULT_A,
    DEFAULT_B,
    LINK_RULES,
    align_tokens,
    count_id_pairs,
    score_links,
)
from tests.llm.support import DOCS_SCHEMA
from tests.support import sorted_rows

PIECES = [
    *"ab e \n\t'.1",
    "  ",
    "'s",
    "the",
    " The",
    "ción",
    "é",
    "\u00a0",
    "\u2003",
    "привет",
    *"\x1c\x85漢😀",
]


def vocabulary_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(vocabulary_path(DEFAULT_A))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=vocabulary_path(DEFAULT_B))


def whole_text_tokens(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Encode the full text once with each reference tokenizer and return both lists of (id, start, stop) tokens."""
    byte_tokenizer, sp_tokenizer = libraries()
    a = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b = sp_tokenizer.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b, sp_tokenizer.id_to_piece(b))
    ]
    if b"".join(piece_bytes) != f" {text}".encode():
        return [[], []]
    offset_lists = [
        [0, *accumulate(map(len, tokens))] for tokens in (a.tokens, piece_bytes)
    ]
    return [
        list(zip(ids, offsets, offsets[1:]))
        for ids, offsets in zip((a.ids, b), offset_lists)
    ]


def format_alignment_groups(a: list[tuple], b: list[tuple]) -> str:
    boundaries = {stop for *_, stop in a} & {stop for *_, stop in b}
    groups_by_side = (
        "".join(
            f"{token}{' ' if stop in boundaries else ','}" for token, _, stop in side
        ).split()
        for side in (a, b)
    )
    return ";".join(map("|".join, zip(*groups_by_side)))


def brute_force_links(a: list[tuple], b: list[tuple], rule: str) -> list[dict]:
    boundaries = {stop for *_, stop in a} & {stop for *_, stop in b}
    links = []
    for (i, (_, a_start, a_stop)), (j, (_, b_start, b_stop)) in product(
        enumerate(a), enumerate(b)
    ):
        overlap = min(a_stop, b_stop) - max(a_start, b_start)
        same_group = not any(
            min(a_start, b_start) < boundary < max(a_stop, b_stop)
            for boundary in boundaries
        )
        weight = {
            "overlap": overlap,
            "same_end": overlap * (a_stop == b_stop),
            "same_group": int(same_group),
        }[rule]
        links += [{"a": i, "b": j, "weight": weight}] * (weight > 0)
    return links


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        lengths_to_offsets((dense != 0).sum(axis=1)),
        dense.nonzero()[1],
        dense[dense != 0],
        dense.shape[1],
    )


@given(st.data(), *[st.integers(0, 6)] * 3)
def test_sparse_matmul_matches_dense(data, n_rows, inner_dim, n_cols):
    values = st.sampled_from([0, 0, 0, 1, -1, 3])
    left, right = (
        data.draw(arrays(np.int64, (height, inner_dim), elements=values))
        for height in (n_rows, n_cols)
    )
    actual = to_sparse_rows(left) @ to_sparse_rows(right).transposed()
    expected = to_sparse_rows(left @ right.T)
    assert all(
        np.array_equal(getattr(actual, name), getattr(expected, name))
        for name in vars(expected)
    )


@pytest.mark.parametrize("rule", LINK_RULES)
def test_alignment_matches_brute_force(table, rule):
    rng = random.Random(31)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(1, 25))) for _ in range(600)]
    aligned = align_tokens(
        table(enumerate(texts), DOCS_SCHEMA),
        link_rule=rule,
        outputs=["a_ids", "b_ids", "links", "groups"],
    )
    for (_, a_ids, b_ids, links, groups), (a, b) in zip(
        sorted_rows(aligned), map(whole_text_tokens, texts), strict=True
    ):
        assert (a_ids, b_ids) == (
            [token for token, *_ in a],
            [token for token, *_ in b],
        ) and a_ids
        assert (links, groups) == (
            brute_force_links(a, b, rule),
            format_alignment_groups(a, b),
        )


def test_alignment_is_symmetric_when_tokenizers_are_swapped(table):
    docs = table([(1, "Unbelievably strange wording, naïvely put.")], DOCS_SCHEMA)
    ((_, a_ids, b_ids, links),) = sorted_rows(align_tokens(docs))
    swapped_links = [
        {"a": link["b"], "b": link["a"], "weight": link["weight"]} for link in links
    ]
    assert sorted_rows(
        align_tokens(docs, *map(vocabulary_path, (DEFAULT_B, DEFAULT_A)))
    ) == [(1, b_ids, a_ids, swapped_links)]


def test_handles_edge_case_rows(table):
    texts = [
        None,
        "",
        "a ▁ b",
        " ",
        "end ",
        "<|endoftext|> <s> <unk>",
        "xy" * 20_000,
        "some words " * 150_000,
    ]
    docs = table(
        [(n, text, 5) for n, text in enumerate(texts)] + [(None, "b", 5)] * 2,
        f"{DOCS_SCHEMA}, groups int",
    )
    actual = sorted_rows(
        align_tokens(docs, outputs=["groups"], keep=["doc_id", "groups"])
    )
    assert [groups for _, groups in actual] == [
        format_alignment_groups(*whole_text_tokens(text)) for text in [*texts, "b", "b"]
    ]
    assert [bool(groups) for _, groups in actual] == [False] * 3 + [True] * 7

    # Simulate corrupt input with invalid UTF-8 bytes.
    corrupt_df = table([(1, b"caf\xe9 ole")], "doc_id long, text binary").withColumn(
        "text", col("text").cast("string")
    )
    assert sorted_rows(
        score_links(align_tokens(corrupt_df, outputs=["n_a", "id_pairs"]))
    ) == [(1, 0, 0, 0, 0)]
    assert (
        score_links(align_tokens(table([], DOCS_SCHEMA), outputs=["id_pairs"])).count()
        == 0
    )
    with pytest.raises(ValueError, match="unknown link rule"):
        align_tokens(docs, link_rule="nearby")


def test_tied_pairs_are_all_marked_best_and_duplicate_rows_are_counted(
    table, either_plan
):
    def make_id_pairs(*pair_counts: tuple[int, int, int]) -> list[dict]:
        return [dict(zip(("a_id", "b_id", "links"), pair)) for pair in pair_counts]

    rows = [(1, make_id_pairs((1, 9, 1), (2, 8, 1)))] * 2 + [
        (2, make_id_pairs((2, 9, 2), (3, 9, 1))),
        (3, []),
    ]
    aligned = table(
        rows, "row_no long, id_pairs array<struct<a_id: int, b_id: int, links: int>>"
    )
    assert sorted_rows(count_id_pairs(aligned)) == [
        (1, 9, 2, True),
        (2, 8, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]
    assert sorted_rows(score_links(aligned)) == [
        (1, 2, 2, 4),
        (1, 2, 2, 4),
        (2, 3, 2, 5),
        (3, 0, 0, 0),
    ]


def test_report_matches_single_process_reference(spark, small_dir):
    docs = sorted_rows(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    tokens = {doc_id: whole_text_tokens(text) for doc_id, text in docs}
    links = {}
    for doc_id, (a, b) in tokens.items():
        b_id_by_stop = {stop: token for token, _, stop in b}
        links[doc_id] = [
            (token, b_id_by_stop[stop]) for token, _, stop in a if stop in b_id_by_stop
        ]
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    expected = []
    for doc_id, (a, b) in tokens.items():
        doc_links, digest = links[doc_id], (
            hashlib.sha256(format_alignment_groups(a, b).encode()).hexdigest()
            if a
            else ""
        )
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in doc_links)
        expected.append(
            (
                doc_id,
                len(a),
                len(b),
                len(doc_links),
                len(doc_links),
                n_best,
                sum(map(counts.get, doc_links)),
                digest,
            )
        )
    assert sorted_rows(tokenizer_alignment_report(spark, small_dir)) == expected
