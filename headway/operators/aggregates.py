"""Grouped metrics, shares, funnels and threshold alerts."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    product,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    var_pop,
    var_samp,
    weekday,
    when,
)
from pyspark.sql.types import ArrayType

from headway.functions.columns import ColumnOrName, as_column, holds, all_not_null
from headway.functions.numbers import money_sum, share
from headway.functions.times import WEEKDAYS
from headway.operators.joins import join_on, lookup_join
from headway.operators.quantiles import quantiles
from headway.operators.ranking import sort_page
from headway.operators.reshape import aggregate_into_rows, stack_columns
from headway.scratch import materialize


def _argmin(value: Column, label: Column) -> Column:
    sort_key = struct(
        value.alias("value"), label.isNull().alias("unlabelled"), label.alias("label")
    )
    return F.min(when(value.isNotNull(), sort_key))["label"]


def _first_or_last_value(
    agg_func: Callable[[Column], Column], value: Column, order: Column
) -> Column:
    return agg_func(
        when(
            all_not_null(value, order),
            struct(order.alias("order"), value.alias("value")),
        )
    )["value"]


_REDUCERS: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "count_distinct": count_distinct,
    "count_nonzero": lambda value: count_if(value != 0),
    "sum": F.sum,
    "money_sum": money_sum,
    "product": product,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "std": stddev_pop,
    "var": var_pop,
    "sample_std": stddev_samp,
    "sample_var": var_samp,
    "list_distinct": lambda value: array_join(
        sort_array(collect_set(value)).cast("array<string>"), ", "
    ),
}
_ORDERED_REDUCERS: dict[str, Callable[[Column, Column], Column]] = {
    "argmin": _argmin,
    "argmax": lambda value, label: _argmin(-value, label),
    "first": lambda value, order: _first_or_last_value(F.min, value, order),
    "last": lambda value, order: _first_or_last_value(F.max, value, order),
}
_QUANTILE_REDUCERS = ("median", "percentile")
REDUCERS = (*_REDUCERS, *_ORDERED_REDUCERS, *_QUANTILE_REDUCERS, "custom")

COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Metric:
    """A named aggregation over a column. All reducers ignore nulls, and "count" without a column counts rows.

    "percentile" takes a `level` between 0 and 1. "argmin" and "argmax" return the smallest `by` among the rows
    with the minimum or maximum value; "first" and "last" return the value at the smallest or largest `by`. For
    "custom", `column` is an aggregate expression, given as a Column or a SQL string.
    """

    reducer: str
    column: ColumnOrName | None = None
    level: float = 0.5
    by: str | None = None

    def __post_init__(self) -> None:
        if self.reducer not in REDUCERS:
            raise ValueError(
                f"unknown reducer {self.reducer!r}; choose from {', '.join(REDUCERS)}"
            )
        if self.column is None and self.reducer != "count":
            raise ValueError(f"{self.reducer} needs a column")
        if self.by is None and self.reducer in _ORDERED_REDUCERS:
            raise ValueError(f"{self.reducer} needs a column to go by")

    @property
    def is_quantile(self) -> bool:
        return self.reducer in _QUANTILE_REDUCERS

    def expression(self) -> Column:
        """Return the metric as a mergeable aggregate expression. Exact quantiles are not mergeable; use `aggregate`."""
        if self.is_quantile:
            raise ValueError(
                f"{self.reducer} cannot be computed in a single aggregation"
            )
        if self.reducer == "custom":
            return expr(self.column) if isinstance(self.column, str) else self.column
        value = lit(1) if self.column is None else as_column(self.column)
        if self.reducer in _ORDERED_REDUCERS:
            return _ORDERED_REDUCERS[self.reducer](value, col(self.by))
        return _REDUCERS[self.reducer](value)


def aggregate(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Metric]
) -> DataFrame:
    """Compute named metrics per group. Null keys form their own group."""
    for name, metric in metrics.items():
        if metric.reducer == "list_distinct":
            # Each list is collected in a single task, so enforce the same cardinality limit as for a chart axis.
            axis_values(df.select(as_column(metric.column).alias(name)), [name])

    agg_exprs = (
        metric.expression().alias(name)
        for name, metric in metrics.items()
        if not metric.is_quantile
    )
    result = df.groupBy(*keys).agg(F.count("*").alias("_rows"), *agg_exprs)
    for column, levels in _group_quantiles_by_column(metrics):
        quantiles_df = quantiles(df, column, levels, keys)
        if keys:
            result = join_on(result, quantiles_df, keys, match_nulls=True)
        else:
            quantiles_row = quantiles_df.select(struct("*")).scalar()
            result = result.withColumns({name: quantiles_row[name] for name in levels})
    return result.select(*keys, *metrics)


def _group_quantiles_by_column(
    metrics: Mapping[str, Metric],
) -> list[tuple[ColumnOrName, dict[str, float]]]:
    """Group quantile metrics by column, so that all levels of a column are computed in one search."""
    columns, levels = {}, defaultdict(dict)
    for name, metric in metrics.items():
        if metric.is_quantile:
            columns[str(metric.column)] = metric.column
            levels[str(metric.column)][name] = metric.level
    return [(column, levels[column_key]) for column_key, column in columns.items()]


def share_of_total(
    df: DataFrame, column: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add each value's share of its group total. Null values count as 0; the share is null if the total is 0."""
    totals_df = df.groupBy(*keys).agg(F.sum(column).alias("_total"))
    if keys:
        with_total_df = lookup_join(df, totals_df, keys, match_nulls=True)
    else:
        with_total_df = df.withColumn("_total", totals_df.scalar())
    return with_total_df.withColumn(
        output_col, share(coalesce(column, lit(0)), "_total")
    ).drop("_total")


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_null: bool = False
) -> DataFrame:
    """Count values of several columns in one pass, returning `column_name`, `value` (string), `count` and `share`."""
    long_df = stack_columns(df, columns, "string")
    counts_df = (
        (long_df if keep_null else long_df.filter(all_not_null("value")))
        .groupBy("column_name", "value")
        .count()
    )
    return share_of_total(
        materialize(counts_df, "value-counts"), "count", ["column_name"], "share"
    )


def weekday_counts(time_col: ColumnOrName) -> list[Column]:
    """Return aggregate expressions that count rows per day of the week, aliased `monday` to `sunday`."""
    return [
        count_if(weekday(time_col) == idx).alias(day)
        for idx, day in enumerate(WEEKDAYS)
    ]


def daily_volume(
    df: DataFrame, date_col: str, metrics: Mapping[str, Metric]
) -> DataFrame:
    """Compute metrics per date, and add the first metric's mean across those dates as `mean_daily_<name>`."""
    daily_df = materialize(
        aggregate(df.filter(all_not_null(date_col)), [date_col], metrics), "days"
    )
    volume_col = next(iter(metrics))
    return daily_df.withColumn(
        f"mean_daily_{volume_col}", daily_df.agg(avg(volume_col)).scalar()
    )


def distinct_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the position (`place`) and `value` of the first `limit` distinct values, ascending with nulls first."""
    return sort_page(
        df.select(col(column).alias("value")).distinct(),
        [asc_nulls_first("value")],
        limit,
    )


def limit_series(
    df: DataFrame, series_keys: Sequence[str], metric: Metric, limit: int
) -> DataFrame:
    """Keep the rows of the top `limit` series by `metric`, breaking ties by ascending series key."""
    scores_df = aggregate(df, series_keys, {"_score": metric})
    top_series_df = (
        scores_df.orderBy(desc_nulls_last("_score"), *series_keys)
        .limit(limit)
        .select(*series_keys)
    )
    return lookup_join(df, top_series_df, series_keys, "left_semi", match_nulls=True)


def axis_values(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Collect the sorted distinct values for a chart axis. Like `pivot`, raise above `spark.sql.pivotMaxValues`."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = df.select(*columns).distinct().orderBy(*columns).take(max_values + 1)
    if len(values) > max_values:
        raise ValueError(
            f"{', '.join(columns)} has more than spark.sql.pivotMaxValues = {max_values} values"
        )
    return [tuple(row) for row in values]


def fill_missing_cells(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Iterable[Any] | Column,
    fill_values: Mapping[str, Any],
) -> DataFrame:
    """Densify `df` so every group has a row for each of `values`, filling nulls from `fill_values`.

    `values` is an iterable or an array column. If `keys` is non-empty, `df` is read twice and should be materialized.
    """
    groups_df = (
        df.select(*keys).distinct()
        if keys
        else df.sparkSession.range(0, 1, numPartitions=1)
    )
    values_array = values if isinstance(values, Column) else lit(list(values))
    grid_df = groups_df.select(
        *keys,
        explode(values_array.cast(ArrayType(df.schema[column].dataType))).alias(column),
    )
    return join_on(grid_df, df, [*keys, column], match_nulls=True).fillna(
        dict(fill_values)
    )


def funnel(
    df: DataFrame, stages: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows passing each stage and all earlier ones, with conversion rates from the first and previous stages."""
    counts = [
        count_if(condition) for condition in accumulate(stages.values(), operator.and_)
    ]
    rows = (
        {
            "stage_no": lit(idx + 1),
            "stage": lit(stage),
            "count": count,
            "share_of_first": share(count, counts[0]),
            "share_of_previous": share(count, counts[max(idx - 1, 0)]),
        }
        for idx, (stage, count) in enumerate(zip(stages, counts))
    )
    return aggregate_into_rows(df, rows, keys)


@dataclass(frozen=True)
class Alert:
    """Triggers when `metric <comparison> threshold`, treating null as 0. By default, any non-zero value triggers."""

    metric: Metric
    comparison: str = "!="
    threshold: float = 0

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"unknown comparison {self.comparison!r}; choose from {', '.join(COMPARISONS)}"
            )


def check_alerts(
    df: DataFrame, alerts: Mapping[str, Alert], keys: Sequence[str] = ()
) -> DataFrame:
    """Evaluate every alert for every group, returning `alert`, `metric_value` and `triggered`."""

    def evaluate_alert(name: str, alert: Alert) -> Column:
        value = col(name).cast("double")
        triggered = holds(
            COMPARISONS[alert.comparison](coalesce(value, lit(0.0)), alert.threshold)
        )
        return struct(
            lit(name).alias("alert"),
            value.alias("metric_value"),
            triggered.alias("triggered"),
        )

    metrics_df = aggregate(
        df, keys, {name: alert.metric for name, alert in alerts.items()}
    )
    return metrics_df.select(
        *keys, inline(array(*(evaluate_alert(*entry) for entry in alerts.items())))
    )
