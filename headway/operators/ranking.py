"""Ranking, ordinal encoding and pagination without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from headway import sizing
from headway.operators.joins import lookup_join
from headway.scratch import materialize


def running_offsets(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `before`, the cumulative weight of the group's preceding rows, and `total`, the group's total weight.

    `order_by` must be unique within a group. Large tables are range-partitioned; each partition computes its own
    running sum, which is then offset by the weight of the preceding partitions.
    """
    if sizing.fits_one_task(df):
        return _with_window_offsets(df, order_by, weight, keys)
    # Range boundaries are sampled, so materialize to ensure that both reads see the same partitions.
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_keys = [*keys, "_range"]
    weights_df = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(weight).alias("_weight")
    )
    offsets_df = _with_window_offsets(weights_df, ["_range"], col("_weight"), keys)
    offsets_df = offsets_df.select(
        *partition_keys, col("before").alias("_shift"), "total"
    )
    local_sums_df = _with_window_offsets(
        partitioned_df, order_by, weight, partition_keys
    ).drop("total")
    joined_df = lookup_join(local_sums_df, offsets_df, partition_keys, match_nulls=True)
    return joined_df.withColumn("before", col("before") + col("_shift")).drop(
        "_range", "_shift"
    )


def _with_window_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, keys: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_sum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns({"before": running_sum - weight, "total": total})


def _join_rank(
    df: DataFrame,
    column: str,
    order_by: Column,
    keys: Sequence[str],
    rank: Column,
    name: str,
) -> DataFrame:
    counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("ties"))
    )
    ranks_df = running_offsets(counts_df, [order_by], col("ties"), keys).select(
        *keys, column, rank.alias(name)
    )
    return lookup_join(df, ranks_df, [*keys, column], match_nulls=True)


def percentile_rank(
    df: DataFrame, column: str, keys: Sequence[str] = (), name: str = "pct_rank"
) -> DataFrame:
    """Add each value's rank, averaged over ties, divided by the group's value count: 1, 1, 2 gives 0.5, 0.5, 1."""
    rank = (col("before") + (col("ties") + 1) / 2) / col("total")
    return _join_rank(df, column, asc(column), keys, rank, name)


def rank_descending(
    df: DataFrame, column: str, keys: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add the descending rank: 1 plus the number of rows in the group with a strictly larger value."""
    return _join_rank(df, column, desc(column), keys, col("before") + 1, name)


def ordinal_encode(
    df: DataFrame, column: str, name: str, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add each value's index in the sorted distinct values of `fit_on`; null and unseen values map to -1."""
    categories_df = (
        (df if fit_on is None else fit_on).select(column).dropna().distinct()
    )
    codes_df = running_offsets(categories_df, [column], lit(1)).select(
        column, col("before").cast("int").alias(name)
    )
    return lookup_join(df, codes_df, [column]).fillna({name: -1})


def sort_page(
    df: DataFrame, order_by: Sequence[Column | str], size: int, offset: int = 0
) -> DataFrame:
    """Return `size` sorted rows after skipping `offset`, with the global row number in a leading `place` column.

    Each task keeps only its top `offset + size` rows, so only those are shuffled.
    """
    if size < 1 or offset < 0:
        raise ValueError("a page needs a positive size and an offset of at least 0")
    top_df = df.orderBy(*order_by).limit(offset + size)
    numbered_df = top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
    return numbered_df.filter(col("place") > offset) if offset else numbered_df
