from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from headway.definitions import render_sql_definition
from headway.llm.filter_audit import audit_filters, lehmer_rank, removal_intervals
from headway.llm.queries import filter_order_report
from tests.llm.support import DOCS_SCHEMA, make_random_text
from tests.support import assert_same_rows, sorted_rows, run_reference_sql

REFERENCE_SQL = render_sql_definition("filter_order_counts")
FILTER_ORDERS = list(itertools.permutations(range(5)))


def test_lehmer_rank_matches_lexicographic_order():
    assert [lehmer_rank(order, 5) for order in FILTER_ORDERS] == list(range(120))
    assert FILTER_ORDERS[lehmer_rank((3, 1), 5)] == (3, 1, 0, 2, 4)


def test_removal_intervals_cover_each_permutation_once_at_first_failure():
    assert list(removal_intervals(0, 5)) == []
    for mask in range(1, 32):
        covered = sorted(
            (rank, step)
            for step, *bounds in removal_intervals(mask, 5)
            for rank in range(*bounds)
        )
        first_failures = [
            1 + [mask >> bit & 1 for bit in order].index(1) for order in FILTER_ORDERS
        ]
        assert covered == list(enumerate(first_failures))


def test_audit_matches_brute_force(table):
    rng = random.Random(32)
    names = ["long", "mask", "rank", "spam"]
    rows = [
        (
            rng.choice(["a", "a", "", None]),
            *rng.choices([True, False, False, None], k=5),
        )
        for _ in range(200)
    ]
    rows.append(("spotless", *[False] * 5))
    flags_df = table(
        rows,
        f"step string, {', '.join(f'{name} boolean' for name in names)}, removed boolean",
    )
    audit_df = audit_filters(
        flags_df,
        {name: col(name) for name in names},
        col("step"),
        {"dear": col("removed")},
    )

    expected, shapley = [], Counter()
    for group, order in itertools.product(
        ("", "a", "spotless"), itertools.permutations(names)
    ):
        remaining = docs = [
            (set(itertools.compress(names, row[1:])), row[5])
            for row in rows
            if (row[0] or "") == group
        ]
        for step, name in enumerate(order, start=1):
            removed, remaining = (
                [doc for doc in remaining if (name in doc[0]) == fails]
                for fails in (True, False)
            )
            num_failed = sum(name in doc[0] for doc in docs)
            num_exclusive = sum(doc[0] == {name} for doc in docs)
            counts = (
                len(remaining),
                len(removed),
                num_failed - len(removed),
                num_exclusive,
                sum(bool(doc[1]) for doc in removed),
            )
            expected.append((group, list(order), step, name, *counts))
            shapley[group, name] += len(removed)
    assert sorted_rows(audit_df) == [
        (*row, shapley[row[0], row[3]]) for row in expected
    ]


def test_handles_empty_input_and_rejects_too_many_filters(table):
    empty_df = table([], "x boolean")
    assert audit_filters(empty_df, {"only": col("x")}, lit("all")).count() == 0
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(empty_df, dict.fromkeys("ABCDEFGH", col("x")), lit("all"))


def test_report_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        filter_order_report(spark, small_dir),
        run_reference_sql(REFERENCE_SQL, small_dir),
    )


def test_handles_edge_case_rows_and_filter_boundaries(
    spark, table, either_plan, tmp_path
):
    def make_text(num_distinct: int, num_words: int) -> str:
        return "\x0b".join(f"w{min(n, num_distinct - 1)}" for n in range(num_words))

    edge_cases = [
        make_text(49, 49),
        make_text(50, 50),
        make_text(64, 100),
        make_text(65, 100),
    ]
    edge_cases += [
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        "É",
        "a\u00a0b " * 30,
        "a|b",
        make_random_text(random.Random(33), 100_000),
    ]
    rows = [(n, text, f"edge {n}") for n, text in enumerate(edge_cases)]
    rows += [
        (20, None, None),
        (21, "", ""),
        *[(22, "same", "x")] * 2,
        (None, "same", "x"),
        (23, "same", "y"),
    ]
    docs_df = table(
        [(*row, 1, 2) for row in rows],
        f"{DOCS_SCHEMA}, source string, words int, toxic int",
    )
    label_rows = [(20, 1, None), (23, 0, 0), (23, 1, 1), (None, 1, 1), (99, 1, 1)]
    labels_df = table(label_rows, "doc_id long, quality int, toxic int")
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    pq.write_table(labels_df.toArrow(), tmp_path / "labels.parquet")

    report = filter_order_report(spark, str(tmp_path)).toArrow()
    assert_same_rows(report, run_reference_sql(REFERENCE_SQL, str(tmp_path)))
    duplicates = report.to_pandas().query(
        "filter_order == 'EABCD' and step == 1 and removed > 0"
    )
    assert sorted(zip(duplicates.part, duplicates.removed, duplicates.toxic_lost)) == [
        ("", 1, 0),
        ("y", 1, 1),
    ]
