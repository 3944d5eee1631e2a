"""Count, remove and restore duplicate rows. Duplicates are aggregated map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from headway import sizing
from headway.functions.columns import ColumnOrName, as_column


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def repeat_rows(df: DataFrame, times: ColumnOrName) -> DataFrame:
    """Repeat each row `times` times, numbered from 1 in `copy_no`.

    Rows with a large repeat count are split into blocks that are exploded in separate tasks. Checking for such
    rows takes an extra scan, so `df` should be materialized.
    """
    times = as_column(times)
    block_size = max(1, sizing.limit(df.sparkSession, sizing.TASK_ROWS) // 10)
    blocks_df = df.filter(times.between(1, block_size)).withColumn(
        "_first", lit(1).cast("long")
    )
    if not df.filter(times > block_size).isEmpty():
        split_df = df.filter(times > block_size).withColumn(
            "_first", explode(sequence(lit(1), times, lit(block_size)))
        )
        blocks_df = blocks_df.unionByName(
            split_df.repartition(
                sizing.get_shuffle_partitions(df.sparkSession), *split_df.columns
            )
        )
    copy_numbers = sequence(col("_first"), least(col("_first") + block_size - 1, times))
    return blocks_df.withColumn("copy_no", explode(copy_numbers)).drop("_first")


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    keep: str = "first",
) -> DataFrame:
    """Deduplicate on `keys`, keeping the "first" or "last" row by `order_by`, or "none" of a duplicated key's rows.

    Null keys compare equal, and nulls sort first. The remaining columns break ties, so the result
    never depends on the order of the input.
    """
    if keep not in ("first", "last", "none"):
        raise ValueError(f"keep must be 'first', 'last' or 'none', not {keep!r}")
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    agg_func = F.max if keep == "last" else F.min
    grouped_df = df.groupBy(*keys).agg(
        agg_func(struct(*sort_cols)).alias("_row"), count("*").alias("_rows")
    )
    if keep == "none":
        grouped_df = grouped_df.filter(col("_rows") == 1)
    return grouped_df.select(*keys, "_row.*").select(*df.columns)


def filter_latest_versions(
    df: DataFrame, versions_df: DataFrame, key: str, version: str
) -> DataFrame:
    """Keep the rows whose `version` is the highest listed for their `key` in `versions_df`.

    `key` and `version` should be partition columns of `df`. Dynamic partition pruning then skips all other files,
    and the broadcast side has at most one row per table partition.
    """
    max_version = F.max(version).over(Window.partitionBy(key))
    latest_df = (
        versions_df.select(key, version)
        .distinct()
        .withColumn("_highest", max_version)
        .filter(f"`{version}` = _highest")
    )
    # Spark prunes by each join key separately, so combine the two columns into a single key.
    join_key = concat_ws("/", key, version)
    return df.join(
        broadcast(latest_df.select(join_key.alias("_newest"))),
        join_key == col("_newest"),
        "left_semi",
    )
