from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from headway.llm.induced_sort import SpillWorkspace, sort_suffixes
from headway.llm.queries import repeated_substring_report
from headway.llm.substring_dedup import flag_skewed_anchors, remove_repeated_substrings
from tests.llm.support import DOCS_SCHEMA, MIXED_JOINS_CONF, make_random_text
from tests.support import LARGE_INPUT_CONF, sorted_rows, settings


def brute_force_substring_dedup(
    texts: list[str], width: int
) -> list[tuple[int, bytes]]:
    """Return the number of removed spans and the remaining bytes for each text."""
    encoded = [text.encode() for text in texts]
    counts = Counter(
        data[start : start + width]
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        keep_mask = np.ones(len(data), bool)
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                keep_mask[start : start + width] = False
        results.append(
            (
                sum(not keep for keep, _ in itertools.groupby(keep_mask)),
                bytes(itertools.compress(data, keep_mask)),
            )
        )
    return results


@pytest.mark.parametrize("block", [3, 16, 1000])
@pytest.mark.parametrize("longest", [1, 4, 500])
@pytest.mark.parametrize("few_tuples", [0, 2, 10, 1000])
def test_induced_sort_matches_naive_suffix_sort(
    block, longest, few_tuples, monkeypatch
):
    monkeypatch.setattr("headway.llm.induced_sort._FEW_TUPLES", few_tuples)
    rng = random.Random(block + longest)
    for _ in range(25):
        text = rng.choices(
            range(1, rng.choice([2, 3, 4, 10])), k=rng.randint(0, 40)
        ) * rng.randint(1, 4)
        text = [*text, 0]
        order = sorted(range(len(text)), key=lambda start: text[start:])
        expected_lcp = [
            min(len(os.path.commonprefix([text[a:], text[b:]])), longest)
            for a, b in zip(order, order[1:])
        ]
        suffix_array, lcp = sort_suffixes(
            np.array(text, np.uint16), 10, longest, SpillWorkspace(block)
        )
        assert (suffix_array.tolist(), lcp.tolist()) == (order, [0, *expected_lcp])


def test_suffix_sort_peak_memory_is_well_below_output_size():
    text = np.append(np.random.default_rng(9).integers(1, 5, 400_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(text, 5, 400, SpillWorkspace(block=2048))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < (suffix_array.nbytes + lcp.nbytes) / 3
    data = bytes(text.astype(np.uint8))
    prefixes = [data[start : start + 40] for start in suffix_array.tolist()]
    assert all(prev < curr for prev, curr in zip(prefixes, prefixes[1:]))


@pytest.mark.parametrize(
    ("width", "shard_bytes", "limits"),
    [
        (30, 1 << 20, LARGE_INPUT_CONF),
        (30, 1 << 20, MIXED_JOINS_CONF),
        (30, 400, {}),
        (2, 400, {}),
    ],
)
def test_substring_dedup_matches_brute_force(spark, table, width, shard_bytes, limits):
    rng = random.Random(10)
    passages = [make_random_text(rng, 12, "abé漢") for _ in range(4)]
    parts = [
        passage[rng.randint(0, 30) : rng.randint(30, 60)]
        for passage in rng.choices(passages, k=120)
    ]
    texts = [
        make_random_text(rng, rng.randint(0, 9)).join(parts[n : n + 2])
        for n in range(0, 120, 2)
    ]
    texts += [
        "x" * width,
        "y" * (width + 1),
        "zq" * 90,
        "k" * (width - 1),
        "k" * (width - 1),
    ]
    with settings(spark, limits):
        result_df = remove_repeated_substrings(
            table(enumerate(texts), DOCS_SCHEMA), width, shard_bytes
        )
        rows = sorted_rows(result_df.selectExpr("doc_id", "size(spans)", "kept"))
    assert [row[1:] for row in rows] == brute_force_substring_dedup(texts, width)


def test_anchor_is_skewed_above_shard_size_or_twice_average_task_load(table):
    loads = table(
        enumerate([900_000, 300_000, *[10_000] * 100]), "anchor long, load long"
    )
    assert sorted_rows(
        flag_skewed_anchors(loads, 4 << 20).filter("crowded"), "anchor"
    ) == [(0,)]
    assert sorted_rows(
        flag_skewed_anchors(loads, 200_000).filter("crowded"), "anchor"
    ) == [(0,), (1,)]
    assert (
        flag_skewed_anchors(loads.filter("anchor = 2"), 4 << 20)
        .filter("crowded")
        .isEmpty()
    )


def test_removes_boilerplate_and_coincidentally_matching_context(table):
    rng = random.Random(12)
    boilerplate = make_random_text(rng, 100)
    texts = [
        f"{make_random_text(rng, 20, 'ab')} {boilerplate} {make_random_text(rng, 20, 'ab')}"
        for _ in range(400)
    ]
    result_df = remove_repeated_substrings(
        table(enumerate(texts), DOCS_SCHEMA)
    ).selectExpr("doc_id", "size(spans)", "kept")
    assert [row[1:] for row in sorted_rows(result_df)] == brute_force_substring_dedup(
        texts, 400
    )


def test_handles_edge_case_rows(table):
    rng = random.Random(11)
    duplicate = make_random_text(rng, 100)
    long_text = make_random_text(rng, 40_000)
    rows = [
        (1, duplicate),
        (1, duplicate),
        (2, long_text),
        (3, f"#{long_text[65_400:65_800]}#"),
        (4, ""),
        (None, None),
    ]
    result_df = remove_repeated_substrings(
        table([(*row, 1, 2) for row in rows], f"{DOCS_SCHEMA}, key int, kept int")
    )
    assert sorted_rows(
        result_df.selectExpr(
            "doc_id", "n_bytes", "spans.start", "spans.stop", "CAST(kept AS STRING)"
        )
    ) == [
        (1, len(duplicate), [0], [len(duplicate)], ""),
        (1, len(duplicate), [0], [len(duplicate)], ""),
        (
            2,
            len(long_text),
            [65_400],
            [65_800],
            long_text[:65_400] + long_text[65_800:],
        ),
        (3, 402, [1], [401], "##"),
        (4, 0, [], [], ""),
        (None, 0, [], [], ""),
    ]
    assert remove_repeated_substrings(table([], DOCS_SCHEMA)).count() == 0


def test_report_matches_brute_force(spark, tiny_dir):
    ids, texts = zip(
        *sorted_rows(
            spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            n_spans,
            hashlib.sha256(deduped).hexdigest(),
        )
        + (n_spans > 0, deduped.decode(errors="replace"))
        for doc_id, text, (n_spans, deduped) in zip(
            ids, texts, brute_force_substring_dedup(texts, 400)
        )
    ]
    assert sorted_rows(repeated_substring_report(spark, tiny_dir)) == expected
