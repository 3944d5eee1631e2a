"""Mix sources to target weights using systematic sampling.

Within each source, a prefix sum of expected copy counts plus one random offset assigns each document an interval.
The document is sampled once per integer in that interval, so its copy count is always its expected count rounded
up or down. Documents are ordered by size, so the sampled word count also stays close to the target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from headway import sizing
from headway.operators.joins import lookup_join
from headway.operators.ranking import ordinal_encode
from headway.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

# Expected copy counts use exact decimals so their sums do not depend on summation order.
_COPIES_TYPE = "decimal(24, 12)"
_SIZE_CLASS_KEYS = ["source", "size_class"]
_CELL_KEYS = [*_SIZE_CLASS_KEYS, "lane"]
_CELLS_PER_TASK = 4
_CLASSES_PER_DOUBLING = 16


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name, with None for the null source. Unlisted sources get 0 and are excluded."""
    weight_exprs = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*weight_exprs, lit(0.0))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code-point order, with the null source last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        sort_key = coalesce(concat(lit("0"), "source"), lit("1"))
        ranked_df = ordinal_encode(
            sources_df.withColumn("sort_key", sort_key), "sort_key", "place"
        )
        weight = lit([float(weight) for weight in weights])[
            (col("place") % len(weights)).cast("int")
        ]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each `row` (its `keep` columns) with its `size`, `source_size`, `target` and sampled number of `copies`.

    The budget is `budget_share` of the total word count, allocated to sources by weight. Each target is capped at
    `max_repeats` times its source's size, and the excess is redistributed to the other sources. The result is
    deterministic for a given seed, regardless of row order. The prefix sum is partitioned into cells (one size
    class and one hash range each), so no task processes an entire source.

    Null is treated as its own source, and ids may be null or duplicated; identical rows are sampled separately. Null
    or blank text has size 0 and is never sampled, and long text is never truncated. Empty input returns no rows.
    Input columns are nested in `row` to avoid name collisions.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "the budget cannot be negative, and a document must be allowed at least once"
        )
    sized_df = docs.select(
        struct(*keep).alias("row"),
        col(source_col).cast("string").alias("source"),
        word_count(col(text_col)).alias("size"),
        xxhash64(lit(seed), id_col, text_col).alias("draw"),
    )
    size_class = floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING)
    # Each `lane` is a range bucket of the hash, so the bucket count affects parallelism but not row order.
    hash_bucket = floor(
        (col("draw") / 2.0**64 + 0.5) * sizing.get_shuffle_partitions(docs.sparkSession)
    )
    sized_df = sized_df.withColumns({"size_class": size_class, "lane": hash_bucket})
    sized_df, cells_df = _count_cells(sized_df)

    sources_df = weight_fn(
        materialize(
            cells_df.groupBy("source").agg(F.sum("words").alias("source_size")),
            "sources",
        )
    )
    rates_df = _allocate_budget(
        materialize(sources_df, "weights"), budget_share, max_repeats
    ).select(
        "source",
        "source_size",
        "target",
        coalesce(try_divide("target", "source_size"), lit(0.0))
        .cast(_COPIES_TYPE)
        .alias("rate"),
        (pmod(xxhash64(lit(seed), "source"), lit(10**12)) / 10**12)
        .cast(_COPIES_TYPE)
        .alias("offset"),
    )
    preceding_rows = F.sum("takeable").over(
        _cumulative_window(["source"], ["size_class", "lane"])
    ) - col("takeable")
    cell_start = col("offset") + (
        preceding_rows.cast("decimal(13, 0)") * col("rate")
    ).cast("decimal(30, 12)")
    offsets_df = lookup_join(cells_df, rates_df, ["source"], match_nulls=True)
    offsets_df = offsets_df.select(
        *_CELL_KEYS, "source_size", "target", "rate", cell_start.alias("cell_start")
    )

    joined_df = lookup_join(sized_df, offsets_df, _CELL_KEYS, match_nulls=True)
    expected_copies = when(col("size") > 0, col("rate")).otherwise(
        lit(0).cast(_COPIES_TYPE)
    )
    cumulative_copies = col("cell_start") + F.sum(expected_copies).over(
        _cumulative_window(_CELL_KEYS, ["draw"])
    )
    copies = (
        floor(cumulative_copies) - floor(cumulative_copies - expected_copies)
    ).cast("int")
    return joined_df.select(
        "row", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, weight_fn: WeightFunction, **options) -> DataFrame:
    """Return each row unchanged, repeated by the copy count that `plan_mix` computes with the same options."""
    plan_df = plan_mix(docs, weight_fn, **options)
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _count_cells(sized_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge adjacent hash buckets of small classes. Return the rows and per-cell `takeable` and `words` counts.

    This leaves one cell per size class plus a few per task, regardless of row count. The cell offsets can then be
    broadcast, so the documents are shuffled only for the prefix sum itself.
    """
    agg_exprs = {
        "rows": count("*"),
        "takeable": count_if(col("size") > 0),
        "words": F.sum("size"),
    }
    bucket_counts_df = materialize(
        sized_df.groupBy(*_CELL_KEYS).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        ),
        "lanes",
    )
    class_counts_df = bucket_counts_df.groupBy(*_SIZE_CLASS_KEYS).agg(
        F.sum("rows").alias("rows")
    )
    width = ceil(
        bucket_counts_df.agg(F.sum("rows")).scalar() / col("rows") / _CELLS_PER_TASK
    )
    widths_df = materialize(
        class_counts_df.select(*_SIZE_CLASS_KEYS, width.alias("width")), "lane-widths"
    )

    def merge_buckets(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, widths_df, _SIZE_CLASS_KEYS, match_nulls=True
        ).withColumn("lane", F.expr("lane div width"))

    cells_df = (
        merge_buckets(bucket_counts_df)
        .groupBy(*_CELL_KEYS)
        .agg(F.sum("takeable").alias("takeable"), F.sum("words").alias("words"))
    )
    return merge_buckets(sized_df), materialize(cells_df, "mix-cells")


def _cumulative_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Window:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _allocate_budget(
    sources_df: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add each source's `target` by water-filling: raise words per unit weight until no more sources hit their cap."""
    cap = col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight, min_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
            F.min("weight"),
        ).collect()[0]
        if (min_weight or 0) < 0:
            raise ValueError("a weight cannot be negative")
        next_words_per_weight = (
            (total_words * budget_share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(cap.cast("double"), col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight
