"""Exact medians and quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in the memory of one task. This module first merges equal
values into weighted rows, which is often enough for discrete measures such as cents or seconds. If too many remain,
they are bucketed by range and the buckets are counted. The counts identify the few buckets that contain a requested
position; every other bucket is collapsed to one weighted value, which leaves those positions unchanged. This repeats
with finer buckets until few candidates remain, and only those are sorted.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, log1p, signum, when

from headway import sizing
from headway.functions.columns import ColumnOrName, any_of, as_column
from headway.operators.joins import lookup_join
from headway.operators.reshape import stack_columns
from headway.scratch import materialize

VALUE_COUNT = "value_count"
QUANTILE_RULES = ("linear", "midpoint", "lower")

# Buckets per factor of e in the value, for each successive pass.
_RESOLUTIONS = (2.0**7, 2.0**18, 2.0**29, 2.0**40, 2.0**51)


@dataclass(frozen=True)
class Quantile:
    """The value at position level * (n - 1) of n sorted values.

    Between two positions, "linear" interpolates, "midpoint" averages and "lower" takes the smaller value.
    """

    level: float
    rule: str = "linear"

    def __post_init__(self) -> None:
        if not 0 <= self.level <= 1:
            raise ValueError(
                f"a quantile level lies between 0 and 1, not at {self.level}"
            )
        if self.rule not in QUANTILE_RULES:
            raise ValueError(
                f"unknown quantile rule {self.rule!r}; choose from {', '.join(QUANTILE_RULES)}"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        """The level as an integer ratio, to keep positions exact: in floating point, 0.7 * 90 is just under 63."""
        return Fraction(self.level).limit_denominator(1_000_000).as_integer_ratio()

    def neighbours(self) -> tuple[Column, Column]:
        """Return the floor and ceiling of the quantile's position."""
        numerator, denominator = self._ratio
        lower, upper = (
            expr(f"((value_count - 1) * {numerator} + {offset}) div {denominator}")
            for offset in (0, denominator - 1)
        )
        return lower, upper

    def between(self, low: Column, high: Column) -> Column:
        """Return the quantile from the values at its two neighbouring positions."""
        if self.rule == "lower":
            return low
        numerator, denominator = self._ratio
        fraction = (
            lit(0.5)
            if self.rule == "midpoint"
            else expr(
                f"(value_count - 1) * {numerator} % {denominator} / {denominator}"
            )
        )
        return when(low == high, low.cast("double")).otherwise(
            (1 - fraction) * low + fraction * high
        )


def order_statistics(
    df: DataFrame,
    column: ColumnOrName,
    positions: Mapping[str, Column],
    keys: Sequence[str] = (),
    weight: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Return each group's `value_count` and its non-null value at each named position, or null if out of range.

    Positions are zero-based expressions of `VALUE_COUNT`. Null keys form their own group, and groups without
    values are omitted. `weight` names an optional column of frequency weights.

    `df` is scanned once by default. Set `continuous` if the values are mostly distinct: pre-aggregating them
    would shuffle nearly every row, so `df` is scanned twice instead.
    """
    row_weight = col(weight) if weight else lit(1)
    values_df = df.select(
        *keys,
        as_column(column).alias("_value"),
        row_weight.cast("long").alias("_weight"),
    )
    values_df = values_df.filter("_value IS NOT NULL")
    if not sizing.fits_one_task(values_df):
        values_df = _narrow_candidates(
            values_df, keys, positions.values(), merge_first=not (continuous or weight)
        )
    elif keys:
        # Small inputs need no pre-aggregation, so the aggregation and the sort can share one shuffle.
        values_df = values_df.repartition(*keys)
    value_aggs = (
        F.max(when(_covers_position(pos), col("_value"))).alias(name)
        for name, pos in positions.items()
    )
    return (
        _place(_merge_equal_values(values_df, keys), keys)
        .groupBy(*keys)
        .agg(F.max(VALUE_COUNT).alias(VALUE_COUNT), *value_aggs)
    )


def quantiles(
    df: DataFrame,
    column: ColumnOrName,
    levels: Mapping[str, float | Quantile],
    keys: Sequence[str] = (),
    weight: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Return the named exact quantiles of each group that has values; see `order_statistics`.

    Levels given as plain numbers use linear interpolation.
    """
    positions, quantile_exprs = {}, []
    for name, level in levels.items():
        quantile = level if isinstance(level, Quantile) else Quantile(level)
        bound_columns = (f"_below_{name}", f"_above_{name}")
        positions.update(zip(bound_columns, quantile.neighbours()))
        quantile_exprs.append(quantile.between(*map(col, bound_columns)).alias(name))
    return order_statistics(df, column, positions, keys, weight, continuous).select(
        *keys, *quantile_exprs
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute whole-table quantiles of several columns together and collect them to the driver.

    As literals they can be stored with a model, and filters on them push down to the scan of a materialized stage.
    """
    named_levels = {f"q{i}": level for i, level in enumerate(levels)}
    rows = quantiles(
        stack_columns(df, columns), "value", named_levels, ["column_name"]
    ).collect()
    quantiles_by_column = {column: values for column, *values in rows}
    return {
        column: quantiles_by_column.get(column, [None] * len(levels))
        for column in columns
    }


def _merge_equal_values(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values_df.groupBy(*keys, "_value").agg(F.sum("_weight").alias("_weight"))


def _place(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's exclusive end position (its cumulative weight) and the total weight of its group."""
    window = Window.partitionBy(*keys).orderBy("_value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return values_df.withColumns(
        {
            "_end": F.sum("_weight").over(running_window),
            VALUE_COUNT: F.sum("_weight").over(full_window),
        }
    )


def _covers_position(position: Column) -> Column:
    return position.between(expr("_end - _weight"), expr("_end - 1"))


def _narrow_candidates(
    values_df: DataFrame,
    keys: Sequence[str],
    positions: Collection[Column],
    merge_first: bool,
) -> DataFrame:
    """Reduce weighted values until one task can sort them, preserving the values at the given positions."""
    max_task_rows = sizing.limit(values_df.sparkSession, sizing.TASK_ROWS)
    for iteration, resolution in enumerate(_RESOLUTIONS):
        if merge_first or iteration:
            values_df = materialize(_merge_equal_values(values_df, keys), "values")
            if values_df.count() <= max_task_rows:
                break
        values_df, max_bucket_rows = _collapse_buckets(
            values_df, keys, positions, resolution
        )
        if max_bucket_rows <= max_task_rows:
            break
    return values_df


def _collapse_buckets(
    values_df: DataFrame,
    keys: Sequence[str],
    positions: Collection[Column],
    resolution: float,
) -> tuple[DataFrame, int]:
    """Collapse buckets with no requested position or one distinct value; also return the max row count of the rest."""
    value = col("_value").cast("double")
    bucketed_df = values_df.withColumn(
        "_slab", floor(signum(value) * log1p(F.abs(value)) * resolution)
    )
    bucket_stats_df = bucketed_df.groupBy(*keys, "_slab").agg(
        F.min("_value").alias("_value"),
        F.max("_value").alias("_largest"),
        F.sum("_weight").alias("_weight"),
        count("*").alias("_rows"),
    )
    is_unresolved = any_of(map(_covers_position, positions)) & (
        col("_value") < col("_largest")
    )
    bucket_stats_df = materialize(
        _place(bucket_stats_df, keys).withColumn("_open", is_unresolved), "slabs"
    )
    unresolved_df = bucket_stats_df.filter("_open")
    collapsed_df = bucket_stats_df.filter("NOT _open").select(*values_df.columns)
    max_bucket_rows = unresolved_df.agg(F.max("_rows")).first()[0]
    if max_bucket_rows is None:
        return collapsed_df, 0
    candidates_df = lookup_join(
        bucketed_df,
        unresolved_df.select(*keys, "_slab"),
        [*keys, "_slab"],
        "left_semi",
        match_nulls=True,
    )
    return collapsed_df.unionByName(candidates_df.drop("_slab")), max_bucket_rows
