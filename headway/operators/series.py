"""Operators on time series: tables with one row per series and period.

Aggregate to a time grain first. `columns` maps each source column to its output column. Series may be of any
length; see `headway.operators.figures`, which can compute several `*_metric` definitions in one call.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    collect_set,
    count,
    covar_samp,
    explode,
    greatest,
    kurtosis,
    lag,
    lead,
    least,
    lit,
    percentile,
    product,
    sequence,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)
from pyspark.sql.types import IntegralType

from headway import sizing
from headway.functions.columns import all_not_null
from headway.functions.numbers import (
    sum_columns,
    rounded_quotient,
    sum_columns_ignore_nulls,
    share,
    student_t_p_value,
)
from headway.functions.times import (
    add_periods,
    bucket_time,
    periods_between,
    seconds_between,
)
from headway.operators.aggregates import (
    Metric,
    aggregate,
    fill_missing_cells,
    share_of_total,
)
from headway.operators.figures import (
    ROW_INDEX,
    WindowMetric,
    RunningAggregate,
    series_fit_single_task,
    with_window_metrics,
)
from headway.operators.joins import join_on, lookup_join
from headway.scratch import materialize

_BUILTIN_ROLLING = {
    "count": count,
    "sum": F.sum,
    "mean": lambda value: avg(value.cast("double")),
    "min": F.min,
    "max": F.max,
    "std": stddev_samp,
    "var": var_samp,
}
ROLLING_STATISTICS = (
    *_BUILTIN_ROLLING,
    "median",
    "quantile",
    "skew",
    "kurt",
    "cov",
    "corr",
)
_CUMULATIVE_REDUCERS = {"sum": F.sum, "product": product, "min": F.min, "max": F.max}
FILL_METHODS = ("asfreq", "ffill", "bfill", "linear", "time")
DOWNSAMPLE_METHODS = ("count", "sum", "mean", "median")
RESAMPLE_METHODS = (*FILL_METHODS, *DOWNSAMPLE_METHODS)

MIN_P_VALUE = 1e-9
_GAP_BLOCK_SIZE = 1 << 16


def _validate_choice(kind: str, name: str, choices: Sequence[str]) -> None:
    if name not in choices:
        raise ValueError(f"unknown {kind} {name!r}; choose from {', '.join(choices)}")


def _ordered_window(keys: Sequence[str], time: Column | str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(time)


def _expanding_window(keys: Sequence[str], time: Column | str) -> WindowSpec:
    return _ordered_window(keys, time).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _map_columns(
    df: DataFrame, columns: Mapping[str, str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {name: transform(col(source)) for source, name in columns.items()}
    )


def _derive_window_metrics(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, str],
    metric_fn: Callable[[Column], WindowMetric],
) -> DataFrame:
    return with_window_metrics(
        df,
        keys,
        time,
        {name: metric_fn(col(source)) for source, name in columns.items()},
    )


def _aggregate_over_frame(
    statistic: str, value: Column, other: Column, level: float, frame: WindowSpec
) -> Column:
    n = count(value).over(frame)
    if statistic in _BUILTIN_ROLLING:
        return _BUILTIN_ROLLING[statistic](value).over(frame)
    if statistic in ("median", "quantile"):
        return percentile(value, 0.5 if statistic == "median" else level).over(frame)
    if statistic == "skew":
        return when(
            n > 2, skewness(value).over(frame) * try_divide(sqrt(n * (n - 1)), n - 2)
        )
    if statistic == "kurt":
        scaled_kurtosis = (n + 1) * kurtosis(value).over(frame) + 6
        return when(n > 3, scaled_kurtosis * try_divide(n - 1, (n - 2) * (n - 3)))
    covariance = covar_samp(value, other).over(frame)
    stddev_product = stddev_samp(value).over(frame) * stddev_samp(other).over(frame)
    return covariance if statistic == "cov" else try_divide(covariance, stddev_product)


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, str],
    statistic: str,
    window: int,
    min_periods: int | None = None,
    center: bool = False,
    level: float = 0.5,
    other: str | None = None,
) -> DataFrame:
    """Compute a statistic over a trailing frame of `window` rows, or a centered frame if `center` is set.

    The result is null where the frame has fewer than `min_periods` non-null values, by default a full window.
    Standard deviation, variance, skewness and kurtosis use the sample-corrected formulas. "quantile" takes a
    `level`; "cov" and "corr" pair each column with `other`.
    """
    options = statistic, window, min_periods, center, level, other
    return _derive_window_metrics(
        df, keys, time, columns, lambda value: rolling_metric(value, *options)
    )


def rolling_metric(
    value: Column,
    statistic: str,
    window: int,
    min_periods: int | None = None,
    center: bool = False,
    level: float = 0.5,
    other: str | None = None,
) -> WindowMetric:
    """Build the window metric that `rolling` computes for a single column."""
    _validate_choice("rolling statistic", statistic, ROLLING_STATISTICS)
    if window < 1:
        raise ValueError("a rolling window needs at least one entry")
    following, other_value = (window - 1) // 2 if center else 0, value
    if other:
        value, other_value = (
            when(all_not_null(value, other), column) for column in (value, col(other))
        )

    def compute(window_spec: WindowSpec) -> Column:
        frame = window_spec.rowsBetween(following - window + 1, following)
        has_min_periods = count(value).over(frame) >= (
            window if min_periods is None else min_periods
        )
        return when(
            has_min_periods,
            _aggregate_over_frame(statistic, value, other_value, level, frame),
        )

    return WindowMetric(compute, window - 1 - following, following)


def weighted_rolling(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, str],
    weights: Sequence[float],
    statistic: str = "mean",
    center: bool = False,
) -> DataFrame:
    """Compute the weighted "mean" or "sum" over full windows; `weights` are ordered oldest to newest."""
    _validate_choice("weighted statistic", statistic, ("mean", "sum"))
    preceding = len(weights) - 1 - ((len(weights) - 1) // 2 if center else 0)

    def build_metric(value: Column) -> WindowMetric:
        def compute(window_spec: WindowSpec) -> Column:
            total = sum_columns(
                lag(value, preceding - i).over(window_spec) * float(w)
                for i, w in enumerate(weights)
            )
            return total / sum(weights) if statistic == "mean" else total

        return WindowMetric(compute, preceding, len(weights) - 1 - preceding)

    return _derive_window_metrics(df, keys, time, columns, build_metric)


def skip_first(
    df: DataFrame, keys: Sequence[str], time: str, entries: int
) -> DataFrame:
    """Drop the first `entries` rows of each series, such as those with an incomplete rolling window."""
    numbered = with_window_metrics(
        df, keys, time, {"_place": WindowMetric.of(RunningAggregate(F.sum, lit(1)))}
    )
    return numbered.filter(col("_place") > entries).drop("_place")


def cumulative(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, str],
    statistic: str = "sum",
) -> DataFrame:
    """Compute the running "sum", "product", "min" or "max", treating nulls as 0."""
    return _derive_window_metrics(
        df, keys, time, columns, lambda value: cumulative_metric(value, statistic)
    )


def cumulative_metric(value: Column, statistic: str = "sum") -> WindowMetric:
    """Build the window metric that `cumulative` computes for a single column."""
    _validate_choice("cumulative statistic", statistic, list(_CUMULATIVE_REDUCERS))
    return WindowMetric.of(
        RunningAggregate(_CUMULATIVE_REDUCERS[statistic], coalesce(value, lit(0)))
    )


def difference(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, str],
    periods: int = 1,
    relative: bool = False,
) -> DataFrame:
    """Subtract the value `periods` rows earlier (later if negative); if `relative`, divide by its absolute value."""
    return _derive_window_metrics(
        df,
        keys,
        time,
        columns,
        lambda value: difference_metric(value, periods, relative),
    )


def difference_metric(
    value: Column, periods: int = 1, relative: bool = False
) -> WindowMetric:
    """Build the window metric that `difference` computes for a single column."""

    def compute(window_spec: WindowSpec) -> Column:
        lagged = lag(value, periods).over(window_spec)
        return share(value - lagged, F.abs(lagged)) if relative else value - lagged

    return WindowMetric(compute, max(periods, 0), max(-periods, 0))


def compare(
    df: DataFrame, source: str, baseline: str, how: str, name: str, places: int = 4
) -> DataFrame:
    """Compare two columns by "difference", relative "change" or "ratio"; the last two use half-even rounding."""
    _validate_choice("comparison", how, ("difference", "change", "ratio"))
    diff = col(source) - col(baseline)
    if how == "difference":
        return df.withColumn(name, diff)
    numerator = diff if how == "change" else col(source)
    if all(
        isinstance(df.schema[column].dataType, IntegralType)
        for column in (source, baseline)
    ):
        return df.withColumn(
            name,
            rounded_quotient(numerator, baseline, places).cast(f"decimal(18,{places})"),
        )
    return df.withColumn(name, bround(try_divide(numerator, baseline), places))


def contribution(
    df: DataFrame, columns: Mapping[str, str], within: Sequence[str] | None = ()
) -> DataFrame:
    """Convert values to shares of a total, treating nulls as 0.

    The total is the column's sum grouped by `within`, or the row-wise sum of `columns` if `within`
    is None.
    """
    if within is None:
        return _map_columns(
            df,
            columns,
            lambda value: share(
                coalesce(value, lit(0)), sum_columns_ignore_nulls(columns)
            ),
        )
    for source, name in columns.items():
        df = share_of_total(materialize(df, "cells"), source, within, name)
    return df


def with_prior_period(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, str],
    periods: int,
    unit: str,
    history: DataFrame | None = None,
    grain: str | None = None,
) -> DataFrame:
    """Join each row to the values from exactly `periods` time units earlier, or null if there is no match.

    Prior values come from `history`, which defaults to `df`. Pass the series' `grain` if the offset is not a
    whole number of its periods, such as a one-year offset on weekly data.
    """
    values = (col(source).alias(name) for source, name in columns.items())
    prior_df = (df if history is None else history).select(
        *keys, col(time).alias("_then"), *values
    )
    prior_time = add_periods(time, -periods, unit)
    current_df = df.withColumn(
        "_then",
        (bucket_time(prior_time, grain) if grain else prior_time).cast(
            df.schema[time].dataType
        ),
    )
    return join_on(current_df, prior_df, [*keys, "_then"], match_nulls=True).drop(
        "_then"
    )


def fill_calendar(
    df: DataFrame, keys: Sequence[str], time: str, grain: str
) -> DataFrame:
    """Add a row with null values for every missing period between a series' first and last row."""
    gap_size = WindowMetric(
        lambda window_spec: greatest(
            periods_between(time, lead(time).over(window_spec), grain) - 1, lit(0)
        ),
        0,
        1,
    )
    gaps = with_window_metrics(df, keys, time, {"_gap": gap_size})
    # An outlier date can create a gap of millions of periods, so explode in blocks to bound the array size.
    blocks = gaps.withColumn(
        "_from", explode(sequence(lit(0), "_gap", lit(_GAP_BLOCK_SIZE)))
    )
    if not series_fit_single_task(df, keys, time):
        blocks = blocks.repartition(
            sizing.get_shuffle_partitions(df.sparkSession), *keys, time, "_from"
        )
    block_end = least(col("_from") + _GAP_BLOCK_SIZE - 1, col("_gap"))
    exploded = blocks.withColumn("_step", explode(sequence("_from", block_end)))
    offset = col("_step")
    masked_values = {
        name: when(offset == 0, col(name))
        for name in df.columns
        if name not in (*keys, time)
    }
    shifted_time = add_periods(time, offset, grain).cast(df.schema[time].dataType)
    return exploded.withColumns({time: shifted_time, **masked_values}).drop(
        "_gap", "_from", "_step"
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, str],
    method: str,
    fill_value: float | None = None,
) -> DataFrame:
    """Fill nulls using `fill_value` ("asfreq"), forward fill ("ffill"), backward fill ("bfill") or interpolation.

    "linear" interpolates by row position, so run `fill_calendar` first; "time" interpolates by elapsed time.
    Both forward-fill after the last non-null value.
    """
    _validate_choice("fill method", method, FILL_METHODS)
    if method == "asfreq":
        return _map_columns(df, columns, lambda value: coalesce(value, lit(fill_value)))
    return _derive_window_metrics(
        df, keys, time, columns, lambda value: gap_fill_metrics(value, time)[method]
    )


def gap_fill_metrics(value: Column, time: str) -> dict[str, WindowMetric]:
    """Build the window metrics for `fill_gaps`, keyed by method. They share the nearest non-null value lookups."""
    observation = when(
        value.isNotNull(),
        struct(ROW_INDEX, col(time).alias("time"), value.alias("value")),
    )
    nearest = [
        RunningAggregate(F.max, observation),
        RunningAggregate(F.min, observation, backwards=True),
    ]

    def interpolate(
        field: str, position_col: str, distance: Callable[[Column, Column], Column]
    ) -> WindowMetric:
        def compute(window_spec: WindowSpec, before: Column, after: Column) -> Column:
            fraction = try_divide(
                *(
                    distance(before[field], end)
                    for end in (col(position_col), after[field])
                )
            )
            return coalesce(
                before["value"] + (after["value"] - before["value"]) * fraction,
                before["value"],
            )

        return WindowMetric(compute, running=nearest)

    return {
        "ffill": WindowMetric(
            lambda window_spec, before: before["value"], running=nearest[:1]
        ),
        "bfill": WindowMetric(
            lambda window_spec, after: after["value"], running=nearest[1:]
        ),
        "linear": interpolate(ROW_INDEX, ROW_INDEX, lambda start, end: end - start),
        "time": interpolate("time", time, seconds_between),
    }


def resample(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    grain: str,
    method: str,
    fill_value: float | None = None,
) -> DataFrame:
    """Resample each series to consecutive `grain` periods, treating all columns except `keys` and `time` as values.

    Aggregation methods work as in `downsample`. Fill methods take each period's first value and then fill
    the empty periods using `fill_gaps`.
    """
    _validate_choice("resampling method", method, RESAMPLE_METHODS)
    columns = {name: name for name in df.columns if name not in (*keys, time)}
    if method in FILL_METHODS:
        resampled = _aggregate_to_calendar(
            df,
            keys,
            time,
            grain,
            {name: Metric("first", name, by=time) for name in columns},
        )
        return fill_gaps(resampled, keys, time, columns, method, fill_value)
    resampled = downsample(
        df, keys, time, grain, {name: (name, method) for name in columns}
    )
    return fill_gaps(resampled, keys, time, columns, "asfreq", fill_value)


def downsample(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    grain: str,
    figures: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate each series to `grain`, covering every period from its first to its last.

    `figures` maps each output column to its source column and method. For an empty period, "count" and "sum"
    are 0, and "mean" and "median" are null.
    """
    metrics, zero_fills = {}, {}
    for name, (column, method) in figures.items():
        _validate_choice("downsampling method", method, DOWNSAMPLE_METHODS)
        metrics[name] = Metric(
            method, col(column).cast("double") if method == "mean" else column
        )
        if method in ("count", "sum"):
            zero_fills[name] = coalesce(name, lit(0))
    return _aggregate_to_calendar(df, keys, time, grain, metrics).withColumns(
        zero_fills
    )


def _aggregate_to_calendar(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    grain: str,
    metrics: Mapping[str, Metric],
) -> DataFrame:
    bucketed = df.filter(all_not_null(time)).withColumn(
        "_period", bucket_time(time, grain)
    )
    aggregated = aggregate(bucketed, [*keys, "_period"], metrics)
    return fill_calendar(
        aggregated.withColumnRenamed("_period", time), keys, time, grain
    )


def align_periods(
    df: DataFrame, keys: Sequence[str], time: str, fill_values: Mapping[str, object]
) -> DataFrame:
    """Give every series a row for each period present in any series. Collects only the distinct periods."""
    return fill_missing_cells(
        df, keys, time, df.agg(collect_set(time)).scalar(), fill_values
    )


def waterfall(df: DataFrame, time: str, category: str, amount: str) -> DataFrame:
    """Break down the period-over-period change in a total by category.

    Every period has a row for every category. `step` is the category's change, `balance` the running total of
    steps ordered by period and category, and `period_total` the sum of the period's amounts.
    """
    df = materialize(df, "cells")
    aligned = align_periods(df, [category], time, {amount: 0}).select(
        time, category, amount
    )
    deltas = aligned.withColumn(
        "step", col(amount) - lag(amount, 1, 0).over(_ordered_window([category], time))
    )
    # A period's steps sum to its net change, so the balance can be computed without a window across periods.
    period_window = _ordered_window([time], category).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(amount).over(period_window)
    opening_balance = total - F.sum("step").over(period_window)
    balance = opening_balance + F.sum("step").over(_expanding_window([time], category))
    return deltas.withColumns({"balance": balance, "period_total": total})


def paired_t_test(
    df: DataFrame, series: str, time: str, value: str, control: object
) -> DataFrame:
    """Run a paired t-test of each series against the `control` series over their shared periods.

    Returns `pairs`, `lift_pct`, `t_value` and the two-sided `p_value`. The last two are null for a single pair
    or a constant difference.
    """
    valid_df = df.filter(all_not_null(series, time, value))
    control_df = valid_df.filter(col(series) == lit(control)).select(
        time, col(value).alias("_control")
    )
    paired = lookup_join(
        valid_df.filter(col(series) != lit(control)), control_df, [time], "inner"
    )

    diff = col(value) - col("_control")
    pair_count = count("*")
    # Use a relative tolerance, since floating-point error can make a constant difference appear to vary.
    has_variance = F.max(diff) - F.min(diff) > 1e-14 * F.max(
        F.abs(value) + F.abs("_control")
    )
    results = paired.groupBy(series).agg(
        pair_count.alias("pairs"),
        (100 * share(F.sum(diff), F.sum("_control"))).alias("lift_pct"),
        when(
            has_variance, try_divide(avg(diff), stddev_samp(diff) / sqrt(pair_count))
        ).alias("t_value"),
    )
    p_value = greatest(student_t_p_value("t_value", col("pairs") - 1), lit(MIN_P_VALUE))
    return results.withColumn("p_value", when(all_not_null("t_value"), p_value))
