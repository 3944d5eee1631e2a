from __future__ import annotations

import random

import pytest

from headway.llm.line_dedup import dedup_lines
from headway.llm.queries import deduplicated_lines
from tests.llm.support import DOCS_SCHEMA, MIXED_JOINS_CONF, make_random_text
from tests.support import LARGE_INPUT_CONF, sorted_rows, settings


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_edits", "limits"), [(0, {}), (1, LARGE_INPUT_CONF), (2, {})]
)
def test_similarity_join_matches_brute_force(spark, table, max_edits, limits):
    rng = random.Random(7)
    lines = [
        "".join(rng.choices("abé😀", k=rng.randint(1, 5 + 2 * max_edits)))
        for _ in range(320)
    ]
    is_duplicate = [
        any(edit_distance(line, earlier) <= max_edits for earlier in lines[:n])
        for n, line in enumerate(lines)
    ]
    docs = [(start, "\n".join(lines[start : start + 8])) for start in range(0, 320, 8)]
    expected = [
        (
            start,
            "\n".join(lines[n] for n in range(start, start + 8) if not is_duplicate[n]),
        )
        for start, _ in docs
    ]
    with settings(spark, limits):
        assert (
            sorted_rows(
                dedup_lines(
                    table(docs[::-1], DOCS_SCHEMA), max_edits, chars_per_edit=0
                ).select("row.*")
            )
            == expected
        )


def test_shuffle_join_preserves_documents_without_duplicates(spark, table):
    rng = random.Random(20)
    unique_lines = [make_random_text(rng, 8) for _ in range(90)]
    docs = [
        (n, text if n % 3 else f"{text}\n{unique_lines[n - 1]}!")
        for n, text in enumerate(unique_lines)
        if n
    ]
    with settings(spark, MIXED_JOINS_CONF):
        assert (
            sorted_rows(dedup_lines(table(docs, DOCS_SCHEMA)).select("row.*"))
            == list(enumerate(unique_lines))[1:]
        )


def test_handles_edge_case_rows(table):
    long_line = make_random_text(random.Random(8), 20_000)
    rows = [
        (1, "first line\n\n \nfirst lime\n"),
        (1, "first line\n\n \nfirst lime\n"),
        (2, "\nfirst lien\n" + long_line),
        (3, long_line[:70_000] + long_line[70_001:]),
        (4, None),
        (5, ""),
        (6, "{\nx = 1\ny = 1\nx = 1\n}"),
        (None, "first line\nlast"),
    ]
    docs_df = table(
        [(*row, 9, "x") for row in rows],
        f"{DOCS_SCHEMA}, removed_lines int, doc string",
    )
    assert sorted_rows(
        dedup_lines(docs_df).selectExpr("row.*", "removed_lines AS gone")
    ) == [
        (1, "first line\n\n \n", 9, "x", [3]),
        (1, "first line\n\n \n", 9, "x", [3]),
        (*rows[2], 9, "x", []),
        (3, "", 9, "x", [0]),
        (4, None, 9, "x", []),
        (5, "", 9, "x", []),
        (6, "{\nx = 1\ny = 1\n}", 9, "x", [3]),
        (None, "last", 9, "x", [0]),
    ]
    assert dedup_lines(table([], DOCS_SCHEMA)).count() == 0


def test_report_contains_no_duplicate_lines(spark, tiny_dir):
    rows = sorted_rows(deduplicated_lines(spark, tiny_dir))
    lines = [line for _, text, _ in rows for line in text.split("\n") if line.strip()]
    assert len(lines) == len(set(lines)) and 0 < sum(
        num_removed for *_, num_removed in rows
    ) < len(lines)
