"""Summary statistics for histograms, density curves and box plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)

from headway.functions.columns import ColumnOrName, all_not_null
from headway.functions.numbers import finite_or_null, share
from headway.operators.aggregates import fill_missing_cells, share_of_total
from headway.operators.joins import lookup_join
from headway.operators.outliers import tukey_fences
from headway.operators.quantiles import Quantile, quantiles
from headway.operators.reshape import local_table
from headway.scratch import materialize

# Truncation radius in bandwidths. At this distance a Gaussian kernel is below 1e-21 of its peak.
_KERNEL_CUTOFF = 10


def _select_finite_values(
    df: DataFrame, column: ColumnOrName, keys: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        *keys, finite_or_null(column).cast("double").alias("value")
    ).filter(all_not_null("value"))


def histogram(
    df: DataFrame,
    column: ColumnOrName,
    bins: int,
    keys: Sequence[str] = (),
    padding: float = 0.5,
    cumulative: bool = False,
    normalised: bool = False,
    null_groups: bool = True,
) -> DataFrame:
    """Count each group's values in equal-width bins over the global range, including empty bins.

    Only the last bin includes its upper edge. If all values are equal, the range is widened by `padding` on
    each side. Returns `bin`, `lower`, `upper`, `count`, `cumulative_count`, and `share` of the total count.

    Setting `cumulative` or `normalised` adds a bar `height` column: the cumulative count if `cumulative`, otherwise
    the bin count, divided by the sum of all heights if `normalised`. If `null_groups` is false, rows with a null
    key affect the range but are not counted.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    value_counts = materialize(
        _select_finite_values(df, column, keys).groupBy(*keys, "value").count(),
        "value-counts",
    )
    is_included = lit(null_groups) | all_not_null(*keys)
    low, high, total = value_counts.agg(
        F.min("value"), F.max("value"), F.sum(when(is_included, col("count")))
    ).first()
    if total and low == high:
        low, high = low - padding, high + padding
    low, span = lit(low).cast("double"), lit(high).cast("double") - lit(low)

    bin_index = least(floor(bins * (col("value") - low) / span) + 1, lit(bins)).cast(
        "int"
    )
    bin_counts = (
        value_counts.filter(is_included)
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(F.sum("count").alias("count"))
    )
    all_bins_df = fill_missing_cells(
        bin_counts, keys, "bin", range(1, bins + 1) if total else (), {"count": 0}
    )
    histogram_df = all_bins_df.select(
        *keys,
        "bin",
        (low + span * (col("bin") - 1) / bins).alias("lower"),
        (low + span * col("bin") / bins).alias("upper"),
        "count",
        F.sum("count")
        .over(Window.partitionBy(*keys).orderBy("bin"))
        .alias("cumulative_count"),
        share("count", lit(total)).alias("share"),
    )
    height_col = "cumulative_count" if cumulative else "count"
    if normalised:
        return share_of_total(histogram_df, height_col, (), "height")
    return (
        histogram_df.withColumn("height", col(height_col))
        if cumulative
        else histogram_df
    )


def density_curve(df: DataFrame, column: ColumnOrName, points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an evenly spaced grid over the range of the values.

    The bandwidth follows Scott's rule. Equal values are pre-aggregated, and each contributes only to grid points
    within the kernel cutoff. Returns `point_no`, `position` and `density`, or no rows if there are fewer than two
    distinct values.
    """
    if points < 2:
        raise ValueError("a curve needs at least two points")
    values_df = _select_finite_values(df, column)
    low, high, total, stddev = values_df.agg(
        *(f("value") for f in (F.min, F.max, count, stddev_samp))
    ).first()
    if low == high:
        return local_table(
            df.sparkSession, [], "point_no int, position double, density double"
        )
    bandwidth = stddev * total**-0.2
    step = (high - low) / (points - 1)

    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step) + 1
    grid_index = ((col("value") - low) / step).cast("int") + 1
    kernel_points = sequence(
        greatest(grid_index - radius, lit(1)), least(grid_index + radius, lit(points))
    )
    position = low + (col("point_no") - 1) * step
    distance = (position - col("value")) / bandwidth
    contribution = (
        col("count")
        * exp(-distance * distance / 2)
        / (total * bandwidth * math.sqrt(2 * math.pi))
    )
    exploded_df = (
        values_df.groupBy("value")
        .count()
        .withColumn("point_no", explode(kernel_points))
    )
    curve_df = exploded_df.groupBy("point_no").agg(F.sum(contribution).alias("density"))
    curve_df = fill_missing_cells(
        curve_df, (), "point_no", sequence(lit(1), lit(points)), {"density": 0.0}
    )
    return curve_df.select("point_no", position.alias("position"), "density")


def box_stats(
    df: DataFrame,
    column: ColumnOrName,
    keys: Sequence[str],
    rules: Sequence[str] = ("linear",),
    whiskers: str | tuple[float, float] = "tukey",
) -> DataFrame:
    """Return the count, mean, quartiles, whiskers and outlier count per group and `quartile_rule`.

    "tukey" whiskers end at the most extreme values within the Tukey fences, and "minmax" whiskers at the minimum
    and maximum. A pair of levels, such as (0.02, 0.98), places them at those quantiles.
    """
    if whiskers in ("tukey", "minmax"):
        whisker_levels = (0, 1)
    elif (
        not isinstance(whiskers, str)
        and len(whiskers) == 2
        and whiskers[0] < whiskers[1]
    ):
        whisker_levels = whiskers
    else:
        raise ValueError(
            f"whiskers must be 'tukey', 'minmax' or two rising levels, not {whiskers!r}"
        )
    quartiles = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    levels = {
        f"{name}_{rule}": Quantile(level, rule)
        for rule in rules
        for name, level in quartiles.items()
    }
    values_df = _select_finite_values(df, column, keys)
    value = col("value")
    rule_structs = (
        struct(
            lit(rule).alias("quartile_rule"),
            *(col(f"{name}_{rule}").alias(name) for name in quartiles),
        )
        for rule in rules
    )
    quantiles_df = quantiles(
        values_df,
        value,
        {**levels, "_low": whisker_levels[0], "_high": whisker_levels[1]},
        keys,
    )
    joined_df = lookup_join(values_df, quantiles_df, keys, match_nulls=True).select(
        "*", inline(array(*rule_structs))
    )

    if whiskers == "tukey":
        is_inlier = value.between(*tukey_fences(col("q1"), col("q3")))
        low = high = when(is_inlier, value)
    else:
        low, high = col("_low"), col("_high")
        is_inlier = value.between(low, high)
    return joined_df.groupBy(*keys, "quartile_rule").agg(
        count("*").alias("value_count"),
        avg(value).alias("mean_value"),
        *(F.min(name).alias(name) for name in quartiles),
        F.min(low).alias("whisker_low"),
        F.max(high).alias("whisker_high"),
        count_if(~is_inlier).alias("outliers"),
    )


def box_outliers(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    rule: str = "linear",
    whiskers: str | tuple[float, float] = "tukey",
) -> DataFrame:
    """Return each row outside its group's `box_stats` whiskers, with its `side` and the `whisker` it exceeds."""
    whiskers_df = box_stats(df, column, keys, [rule], whiskers).select(
        *keys, "whisker_low", "whisker_high"
    )
    is_low = finite_or_null(column) < col("whisker_low")
    is_high = finite_or_null(column) > col("whisker_high")
    side = when(is_low, "low").otherwise("high").alias("side")
    whisker = (
        when(is_low, col("whisker_low")).otherwise(col("whisker_high")).alias("whisker")
    )
    return (
        lookup_join(df, whiskers_df, keys, match_nulls=True)
        .filter(is_low | is_high)
        .select(*df.columns, side, whisker)
    )
