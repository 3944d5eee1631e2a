"""Chart request execution: filter, aggregate, compare with prior periods, then post-process."""

from __future__ import annotations

import inspect
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    desc_nulls_last,
    explode,
    when,
)

from headway.dashboard.filters import Filter, CalendarInterval, TimeRange
from headway.functions.columns import all_of, any_of, all_not_null
from headway.functions.times import (
    DATE_GRAINS,
    GRAINS,
    bucket_time,
    month_partition_name,
)
from headway.operators import series
from headway.operators.aggregates import Metric, aggregate, limit_series
from headway.operators.distributions import box_outliers, box_stats, histogram
from headway.operators.forecast import forecast_series
from headway.operators.joins import join_on
from headway.operators.pivots import pivot_table
from headway.operators.ranking import percentile_rank, sort_page
from headway.operators.reshape import select_columns
from headway.scratch import materialize

RANGE_COLUMN = "time_range"


class RequestError(ValueError):
    """Raised when a chart request is malformed or references an unknown column or operation."""


def _paginate(
    df: DataFrame, ascending: Mapping[str, bool], size: int, offset: int = 0
) -> DataFrame:
    sort_order = [
        asc_nulls_last(name) if is_asc else desc_nulls_last(name)
        for name, is_asc in ascending.items()
    ]
    return sort_page(df, sort_order, size, offset)


OPERATIONS = {
    "aggregate": aggregate,
    "box_outliers": box_outliers,
    "box_stats": box_stats,
    "compare": series.compare,
    "contribution": series.contribution,
    "cumulative": series.cumulative,
    "difference": series.difference,
    "downsample": series.downsample,
    "forecast": forecast_series,
    "histogram": histogram,
    "page": _paginate,
    "pivot": pivot_table,
    "rank": percentile_rank,
    "resample": series.resample,
    "rolling": series.rolling,
    "select": select_columns,
    "skip_first": series.skip_first,
    "weighted_rolling": series.weighted_rolling,
}


@dataclass(frozen=True)
class PostProcessingStep:
    """An operation from `OPERATIONS` and its arguments. `keys`, `time` and `grain` default to the chart's values."""

    operation: str
    options: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.operation not in OPERATIONS:
            raise RequestError(
                f"unknown operation {self.operation!r}; choose from {', '.join(OPERATIONS)}"
            )

    def apply(self, df: DataFrame, **chart_defaults: Any) -> DataFrame:
        operation = OPERATIONS[self.operation]
        accepted_params = inspect.signature(operation).parameters
        defaults = {
            name: value
            for name, value in chart_defaults.items()
            if name in accepted_params
        }
        try:
            return operation(df, **{**defaults, **self.options})
        except (AnalysisException, KeyError, TypeError, ValueError) as error:
            raise RequestError(
                f"step {self.operation} cannot be applied: {error}"
            ) from error


@dataclass(frozen=True)
class ChartRequest:
    """The query specification for a chart.

    The result has one row per time range, series and period, with the period in `period_column`.
    `series_limit` keeps the top N series by the first metric. `fill_value` fills in missing periods in each
    series. Each entry in `offsets` adds every metric's prior-period value as `<metric>_<offset name>`.
    """

    metrics: Mapping[str, Metric]
    series: Sequence[str] = ()
    filters: Sequence[Filter] = ()
    having: Sequence[Filter] = ()
    time_column: str | None = None
    time_ranges: Mapping[str, TimeRange] = field(default_factory=dict)
    grain: str | None = None
    period_column: str = "period"
    series_limit: int | None = None
    fill_value: float | None = None
    offsets: Mapping[str, CalendarInterval] = field(default_factory=dict)
    steps: Sequence[PostProcessingStep] = ()

    def __post_init__(self) -> None:
        has_open_range = not all(
            time_range.is_closed for time_range in self.time_ranges.values()
        )
        checks = {
            "a chart needs a metric": self.metrics,
            f"the grain must be one of {', '.join(GRAINS)}": self.grain
            in (None, *GRAINS),
            "a grain or time range needs a time column": self.time_column
            or not (self.grain or self.time_ranges),
            "an offset needs a grain or a time range": self.grain
            or self.time_ranges
            or not self.offsets,
            "an offset needs ranges with both a start and an end": not (
                self.offsets and has_open_range
            ),
            "filling empty periods needs a grain": self.grain
            or self.fill_value is None,
            "a series limit needs a series": self.series or self.series_limit is None,
        }
        if errors := [message for message, passed in checks.items() if not passed]:
            raise RequestError("; ".join(errors))

    @classmethod
    def from_dict(cls, request: Mapping[str, Any]) -> ChartRequest:
        """Parse a request from decoded JSON. A time range has a `start` and an `end`, or is relative to `as_of`."""
        fields = dict(request)
        as_of = fields.pop("as_of", None)
        parsers = {
            "metrics": _parse_metrics,
            "filters": _parse_filters,
            "having": _parse_filters,
            "time_ranges": lambda specs: {
                name: _parse_time_range(as_of, **spec) for name, spec in specs.items()
            },
            "offsets": lambda specs: {
                name: CalendarInterval(**spec) for name, spec in specs.items()
            },
            "steps": lambda specs: [_parse_step(**spec) for spec in specs],
        }
        try:
            return cls(
                **{
                    key: parsers[key](value) if key in parsers else value
                    for key, value in fields.items()
                }
            )
        except (AttributeError, TypeError, ValueError) as error:
            raise RequestError(f"the request cannot be read: {error}") from error

    @property
    def keys(self) -> list[str]:
        """The grouping columns that identify each series in the chart."""
        return [RANGE_COLUMN, *self.series] if self.time_ranges else list(self.series)

    def check_columns(self, df: DataFrame) -> None:
        """Raise `RequestError` if the request references a column missing from the input or the result."""
        input_columns = [
            *self.series,
            self.time_column,
            *(f.column for f in self.filters),
        ]
        output_columns = (*self.keys, self.period_column, *self.metrics)
        unknown_columns = {
            name for name in input_columns if name and name not in df.columns
        }
        unknown_columns |= {
            f.column for f in self.having if f.column not in output_columns
        }
        if unknown_columns:
            raise RequestError(f"unknown columns: {', '.join(sorted(unknown_columns))}")
        # Metrics can contain arbitrary expressions, so let Spark's analyzer resolve them. This does not run a job.
        agg_exprs = (
            avg(m.column) if m.is_quantile else m.expression()
            for m in self.metrics.values()
        )
        try:
            df.agg(*agg_exprs)
        except AnalysisException as error:
            raise RequestError(f"a metric cannot be computed: {error}") from error


def _parse_metrics(specs: Mapping[str, Mapping[str, Any]]) -> dict[str, Metric]:
    return {name: Metric(**spec) for name, spec in specs.items()}


def _parse_filters(specs: Sequence[Mapping[str, Any]]) -> list[Filter]:
    return [Filter(**spec) for spec in specs]


def _parse_time_range(
    as_of: str | None, start: str | None = None, end: str | None = None, **relative: Any
) -> TimeRange:
    if relative:
        return TimeRange.relative(as_of, **relative)
    return TimeRange(
        *(datetime.fromisoformat(bound) if bound else None for bound in (start, end))
    )


def _parse_step(operation: str, **options: Any) -> PostProcessingStep:
    if "metrics" in options:
        options["metrics"] = _parse_metrics(options["metrics"])
    return PostProcessingStep(operation, options)


def run_chart(df: DataFrame, request: ChartRequest) -> DataFrame:
    """Return the data for a chart. Only the aggregation scans the input; all later steps operate on its result."""
    request.check_columns(df)
    filtered_df = df.filter(all_of(f.condition() for f in request.filters))
    current_df = _explode_time_ranges(filtered_df, request, request.time_ranges)
    if request.series_limit is not None:
        current_df = limit_series(
            current_df,
            request.series,
            next(iter(request.metrics.values())),
            request.series_limit,
        )

    agg_df = _aggregate_metrics(current_df, request)
    if request.offsets:
        agg_df = materialize(agg_df, "chart")
    chart_df = agg_df.filter(all_of(f.condition() for f in request.having))
    for name, offset in request.offsets.items():
        ranges = {
            label: time_range.earlier(offset)
            for label, time_range in request.time_ranges.items()
        }
        prior_df = (
            _aggregate_metrics(
                _explode_time_ranges(filtered_df, request, ranges), request
            )
            if ranges
            else agg_df
        )
        chart_df = _join_prior_period(chart_df, prior_df, request, name, offset)
    for step in request.steps:
        chart_df = step.apply(
            chart_df, keys=request.keys, time=request.period_column, grain=request.grain
        )
    return chart_df


def _explode_time_ranges(
    df: DataFrame, request: ChartRequest, ranges: Mapping[str, TimeRange]
) -> DataFrame:
    """Explode each row into one row per matching time range."""
    if not ranges:
        return df
    predicates = {
        name: time_range.contains(request.time_column)
        for name, time_range in ranges.items()
    }
    if (partition_column := month_partition_name(request.time_column)) in df.columns:
        df = df.filter(
            any_of(
                time_range.touches_month(partition_column)
                for time_range in ranges.values()
            )
        )
    labels = array(*(when(predicate, name) for name, predicate in predicates.items()))
    return (
        df.filter(any_of(predicates.values()))
        .withColumn(RANGE_COLUMN, explode(labels))
        .filter(all_not_null(RANGE_COLUMN))
    )


def _aggregate_metrics(df: DataFrame, request: ChartRequest) -> DataFrame:
    if not request.grain:
        return aggregate(df, request.keys, request.metrics)
    period = bucket_time(request.time_column, request.grain)
    period = period.cast("date") if request.grain in DATE_GRAINS else period
    bucketed_df = df.filter(all_not_null(request.time_column)).withColumn(
        "_period", period
    )
    agg_df = aggregate(bucketed_df, [*request.keys, "_period"], request.metrics)
    agg_df = agg_df.withColumnRenamed("_period", request.period_column)
    if request.fill_value is None:
        return agg_df
    gap_filled_df = series.fill_calendar(
        agg_df, request.keys, request.period_column, request.grain
    )
    return gap_filled_df.fillna(request.fill_value, list(request.metrics))


def _join_prior_period(
    df: DataFrame,
    prior_df: DataFrame,
    request: ChartRequest,
    name: str,
    offset: CalendarInterval,
) -> DataFrame:
    renames = {metric: f"{metric}_{name}" for metric in request.metrics}
    if not request.grain:
        return join_on(
            df, prior_df.withColumnsRenamed(renames), request.keys, match_nulls=True
        )
    period_column = request.period_column
    return series.with_prior_period(
        df,
        request.keys,
        period_column,
        renames,
        offset.count,
        offset.unit,
        prior_df,
        request.grain,
    )
