from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from headway import sizing
from headway.llm.mixing import cyclic_weights, fixed_weights, mix_sources, plan_mix
from headway.llm.queries import source_mix_report
from tests.llm.support import DOCS_SCHEMA
from tests.support import physical_plan, sorted_rows, settings

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def test_excess_budget_is_redistributed_until_no_target_exceeds_cap(table, either_plan):
    sizes = {"B": 10, "a": 60, "é": 500, None: 430}
    docs = table(
        [(1, "w " * size, source) for source, size in sizes.items()],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    actual = sorted_rows(
        plan_mix(docs, cyclic_weights([5, 2, 1])).select(
            "row.source", "source_size", "target"
        )
    )
    assert [row[:2] for row in actual] == list(sizes.items())
    assert [row[2] for row in actual] == pytest.approx([30, 180, 790 / 6, 790 * 5 / 6])


def test_copies_per_document_are_expected_count_rounded(spark, table):
    rng = random.Random(6)
    rows = [
        (n, "w " * int(rng.paretovariate(1.5) * 10), rng.choice("aaaabbc"))
        for n in range(3000)
    ]
    weight_fn = fixed_weights({"a": 1, "b": 2, "c": 1})
    columns = ("row.source", "row.doc_id", "size", "source_size", "target", "copies")
    plan = sorted_rows(
        plan_mix(table(rows, DOCS_WITH_SOURCE_SCHEMA), weight_fn), *columns
    )
    for source in "abc":
        _, _, sizes, (total, *_), (target, *_), copies = zip(
            *(row for row in plan if row[0] == source)
        )
        assert set(copies) <= {math.floor(target / total), math.ceil(target / total)}
        assert abs(sum(copies) - len(copies) * target / total) < 1
        assert abs(
            sum(size * count for size, count in zip(sizes, copies)) - target
        ) <= max(sizes)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted_rows(
                plan_mix(
                    table(rows[::-1], DOCS_WITH_SOURCE_SCHEMA).repartition(5), weight_fn
                ),
                *columns,
            )
            == plan
        )
    assert (
        sorted_rows(
            plan_mix(table(rows, DOCS_WITH_SOURCE_SCHEMA), weight_fn, seed=1), *columns
        )
        != plan
    )


def test_mix_matches_sequential_systematic_sampling_per_source(table):
    rng = random.Random(43)
    sizes = [200_000, *(int(rng.paretovariate(1.2) * 300) for _ in range(800))]
    docs = table(
        [(n, "w " * size, "aab"[n % 3]) for n, size in enumerate(sizes)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    hashed_df = docs.selectExpr(
        "source",
        "xxhash64(0, doc_id, text) AS draw",
        "doc_id",
        "xxhash64(0, source) AS offset",
    )
    ordered_rows = sorted(
        hashed_df.collect(),
        key=lambda r: (int(16 * math.log2(sizes[r.doc_id] + 1)), r.draw),
    )
    expected = {}
    for source in "ab":
        source_rows = [row for row in ordered_rows if row.source == source]
        rate = Fraction(sum(sizes), 2 * sum(sizes[row.doc_id] for row in source_rows))
        cumulative = Fraction(source_rows[0].offset % 10**12, 10**12)
        for row in source_rows:
            expected[row.doc_id], cumulative = (
                math.floor(cumulative + rate) - math.floor(cumulative),
                cumulative + rate,
            )
    assert (
        dict(sorted_rows(plan_mix(docs, cyclic_weights([1])), "row.doc_id", "copies"))
        == expected
    )


def test_mix_avoids_sort_merge_join_with_many_shuffle_partitions(spark, table):
    docs = table(
        [(n, "w " * (1 + n % 20), "abc"[n % 3]) for n in range(3000)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": "32", sizing.BROADCAST_ROWS: "250"}
    ):
        assert "SortMergeJoin" not in physical_plan(
            mix_sources(docs, cyclic_weights([1]))
        )


def test_handles_edge_case_rows(table):
    rows = [(1, "a b", "x", 7)] * 4 + [
        (None, "a b c d\ne", None, 7),
        (2, None, "x", 7),
        (3, " ", "empty", 7),
    ]
    docs = table(
        [*rows, (4, "w " * 12, "unwanted", 7)], f"{DOCS_WITH_SOURCE_SCHEMA}, copies int"
    )
    mixed = mix_sources(
        docs, fixed_weights({"x": 1, None: 2, "empty": 5}), budget_share=0.5
    )
    assert Counter(sorted_rows(mixed)) == {rows[0]: 2, rows[4]: 2}
    assert (
        mix_sources(table([], DOCS_WITH_SOURCE_SCHEMA), cyclic_weights([1])).count()
        == 0
    )


def test_report_allocates_full_word_budget(spark, small_dir):
    _, sizes, source_sizes, targets, sampled_words, _ = zip(
        *sorted_rows(source_mix_report(spark, small_dir))
    )
    assert sum(
        target for _, target in set(zip(source_sizes, targets))
    ) == pytest.approx(sum(sizes))
    assert sum(sampled_words) == pytest.approx(sum(sizes), rel=0.03)
    assert all(words <= 3 * size for words, size in zip(sampled_words, sizes))
