"""Per-step removal counts for every ordering of a set of document filters, computed in one pass over the documents.

Each document is reduced to a bitmask of the filters it fails, and an ordering removes it at the first of those.
Orderings with a common prefix are contiguous in lexicographic order, so a prefix of passed filters followed by one
failed filter maps to an interval of Lehmer ranks. Each mask's count is added at the start of the interval and
subtracted at its end (a difference array), and a prefix sum over the ranks gives the totals for all orderings.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    struct,
)

from headway.functions.columns import indicator
from headway.functions.numbers import sum_columns
from headway.llm.keys import content_key
from headway.operators.joins import lookup_join
from headway.operators.reshape import local_table
from headway.scratch import materialize

# Seven filters produce 35,280 rows per `part` and keep the two broadcast tables within 75,000 rows.
MAX_FILTERS = 7

# The failure condition of each default filter, as a SQL predicate on the output of `text_statistics`.
DEFAULT_FILTERS = {
    "A": "words < 50",
    "B": "100 * distinct_words < 65 * words",
    "C": "100 * capitals > 5 * characters",
    "D": "has_symbols",
    "E": "is_later_copy",
}


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    loss_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per `part`, `filter_order` (an array of names) and 1-based `step`, with that step's `filter`.

    `part` is the value of `group_key`, and `fail_conditions` maps each filter name to the condition under which a
    row fails it. The following counts are reported, including zeros:

    - `kept`, `removed`: rows remaining after this step, and rows removed by it;
    - `redundant`: rows that fail this filter but were removed by an earlier step;
    - `unique_fails`: rows that fail only this filter;
    - `shapley`: this filter's `removed` summed over all orderings; divide by their count to get the Shapley value;
    - one column per entry in `loss_conditions`: rows removed at this step that match the condition.

    A null condition is treated as false, and a null group key as the empty string. Duplicate rows are each counted,
    no other columns are read, and empty input returns no rows. Only counts are shuffled, so skewed groups are safe.
    """
    names, loss_conditions = sorted(fail_conditions), loss_conditions or {}
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters, not {len(names)}")
    mask = sum_columns(
        indicator(fail_conditions[name]) * (1 << bit) for bit, name in enumerate(names)
    )
    metrics = {"removed": count("*")} | {
        f"_lost_{name}": count_if(cond) for name, cond in loss_conditions.items()
    }
    mask_counts = df.groupBy(
        coalesce(group_key.cast("string"), lit("")).alias("part"), mask.alias("mask")
    )
    mask_counts = materialize(
        mask_counts.agg(*(metric.alias(name) for name, metric in metrics.items())),
        "masks",
    )

    orderings = local_table(
        df.sparkSession,
        enumerate(itertools.permutations(names)),
        "rank int, names array<string>",
    )
    steps = _aggregate_removals(mask_counts, len(names), list(metrics)).join(
        broadcast(orderings), "rank"
    )
    steps = steps.withColumn("filter", element_at("names", col("step")))
    steps = lookup_join(
        steps, _count_filter_failures(mask_counts, names), ["part", "filter"]
    )
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    return steps.select(
        "part",
        col("names").alias("filter_order"),
        "step",
        "filter",
        (col("documents") - F.sum("removed").over(step_window)).alias("kept"),
        "removed",
        (col("fails") - col("removed")).alias("redundant"),
        "unique_fails",
        *(col(f"_lost_{name}").alias(name) for name in loss_conditions),
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def text_statistics(
    docs: DataFrame,
    keep: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a `row` struct (the id and `keep` columns) and the per-document statistics used by `DEFAULT_FILTERS`.

    Words are split on ASCII whitespace and are case-sensitive. `is_later_copy` is true if a row with a smaller id
    has the same text, so rows sharing an id are not duplicates of each other, and rows with a null id are excluded
    from duplicate detection. Null text is treated as empty. Input columns are nested in `row` to avoid name
    collisions.
    """
    text = coalesce(col(text_col), lit(""))
    words = array_remove(split(text, r"[\x20\x09-\x0D]+"), "")
    tokenized = docs.select(
        struct(id_col, *keep).alias("row"), text.alias("text"), words.alias("words")
    )
    stats = tokenized.select(
        "row",
        size("words").cast("long").alias("words"),
        size(array_distinct("words")).cast("long").alias("distinct_words"),
        regexp_count("text", lit("[A-Z]")).cast("long").alias("capitals"),
        length("text").cast("long").alias("characters"),
        col("text").rlike("[#$%&*|]").alias("has_symbols"),
        content_key(col("text")).alias("key"),
    )
    stats = materialize(stats, "text-statistics")
    doc_id = col("row")[id_col]
    duplicates = (
        stats.groupBy("key")
        .agg(F.min(doc_id).alias("first"), F.max(doc_id).alias("last"))
        .filter("first < last")
    )
    joined = lookup_join(
        stats, materialize(duplicates.drop("last"), "copied-texts"), ["key"]
    )
    return joined.withColumn(
        "is_later_copy", coalesce(doc_id > col("first"), lit(False))
    ).drop("key", "first")


def lehmer_rank(prefix: Sequence[int], num_items: int) -> int:
    """Return the lexicographic rank of the first permutation of `range(num_items)` that starts with `prefix`."""
    digits = (
        item - sum(earlier < item for earlier in prefix[:position])
        for position, item in enumerate(prefix)
    )
    return sum(
        digit * math.factorial(num_items - position)
        for position, digit in enumerate(digits, start=1)
    )


def removal_intervals(mask: int, num_filters: int) -> Iterator[tuple[int, int, int]]:
    """Yield (step, start, stop) tuples, where the orderings ranked in [start, stop) remove `mask` at that step."""
    failed = [bit for bit in range(num_filters) if mask >> bit & 1]
    passed = [bit for bit in range(num_filters) if bit not in failed]
    for step in range(1, len(passed) + 2):
        for passed_prefix, first_failed in itertools.product(
            itertools.permutations(passed, step - 1), failed
        ):
            start = lehmer_rank((*passed_prefix, first_failed), num_filters)
            yield step, start, start + math.factorial(num_filters - step)


def _aggregate_removals(
    mask_counts: DataFrame, num_filters: int, metric_cols: Sequence[str]
) -> DataFrame:
    """Sum `metric_cols` over the masks removed at each `part`, `step` and `rank`."""
    num_orderings = math.factorial(num_filters)
    endpoints = (
        (mask, step, rank, sign)
        for mask in range(1 << num_filters)
        for step, start, stop in removal_intervals(mask, num_filters)
        for rank, sign in ((start, 1), (stop, -1))
        if rank < num_orderings
    )
    endpoints = local_table(
        mask_counts.sparkSession, endpoints, "mask int, step int, rank int, sign int"
    )
    signed_metrics = ((col("sign") * col(name)).alias(name) for name in metric_cols)
    deltas = mask_counts.join(broadcast(endpoints), "mask").select(
        "part", "step", "rank", *signed_metrics
    )

    grid = (
        mask_counts.select("part")
        .distinct()
        .withColumn("step", explode(sequence(lit(1), lit(num_filters))))
    )
    grid = grid.withColumn("rank", explode(sequence(lit(0), lit(num_orderings - 1))))
    dense_deltas = deltas.unionByName(
        grid.withColumns(dict.fromkeys(metric_cols, lit(0)))
    )
    net_deltas = dense_deltas.groupBy("part", "step", "rank").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    return net_deltas.repartition("part").withColumns(
        {name: F.sum(name).over(rank_window) for name in metric_cols}
    )


def _count_filter_failures(
    mask_counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """For each `part` and `filter`, count all documents, those that fail it, and those that fail only that filter."""
    exploded = mask_counts.select(
        "*", posexplode(lit(list(filter_names))).alias("bit", "filter")
    )
    return exploded.groupBy("part", "filter").agg(
        F.sum("removed").alias("documents"),
        expr("sum(removed * bit_get(mask, bit)) AS fails"),
        expr("sum(if(mask = shiftleft(1, bit), removed, 0)) AS unique_fails"),
    )
