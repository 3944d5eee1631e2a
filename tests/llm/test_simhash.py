from __future__ import annotations

import random

import pytest
import xxhash

from headway.llm.queries import simhash_report
from headway.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
    cluster_by_simhash,
)
from tests.llm.support import DOCS_SCHEMA, make_random_text, brute_force_component_ids
from tests.support import sorted_rows


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("words", [0, 1, 2, 3, 4, 40_000])
def test_fingerprint_matches_reference_simhash(words):
    text = make_random_text(random.Random(words), words, "aBÉ ").replace(
        " ", "\x0b\n", 1
    )
    assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "segments", "block_rows"),
    [(2, 16, 1024), (2, 32, 3), (3, 4, 10), (1, 2, 50)],
)
def test_links_yield_same_components_as_brute_force(
    table, max_distance, segments, block_rows
):
    rng = random.Random(15)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1] * 10
    perturbed = (
        rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), n % 4))
        for n in range(400)
    )
    simhashes = sorted({value - 2**63 for value in perturbed})
    links_df = link_similar_fingerprints(
        table(zip(simhashes), "fingerprint long"), max_distance, segments, block_rows
    )
    links = {frozenset(link) for link in sorted_rows(links_df)}
    expected = brute_force_component_ids(
        simhashes,
        lambda a, b: hamming_distance(simhashes[a], simhashes[b]) <= max_distance,
    )
    assert (
        brute_force_component_ids(
            simhashes, lambda a, b: {simhashes[a], simhashes[b]} in links
        )
        == expected
    )


def test_handles_edge_case_rows(table, either_plan):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "e f"),
        (2, "A\tb  C d"),
        (3, " "),
        (4, None),
        (None, "E F"),
        (None, "g"),
    ]
    docs = table(
        [(*row, 7, "x") for row in rows],
        f"{DOCS_SCHEMA}, fingerprint int, leads string",
    )
    clusters = sorted_rows(cluster_by_simhash(docs), "doc_id", "component_id")
    assert clusters == [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
        (None, 1),
        (None, None),
    ]
    assert sorted_rows(drop_near_duplicates(docs)) == [
        (*rows[n], 7, "x") for n in (0, 2, 4, 7)
    ]


def test_report_matches_brute_force(spark, tiny_dir):
    ids, texts = zip(
        *sorted_rows(
            spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    simhashes = [reference_simhash(text) for text in texts]
    components = brute_force_component_ids(
        ids, lambda a, b: hamming_distance(simhashes[a], simhashes[b]) <= 2
    )
    assert sorted_rows(simhash_report(spark, tiny_dir)) == list(
        zip(ids, (f"{value:016x}" for value in simhashes), components)
    )
