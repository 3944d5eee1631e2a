"""Two-phase aggregation, so subtotals can be merged from the finest-grained cells without rescanning the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    greatest,
    lit,
    product,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from headway.functions.columns import as_column
from headway.functions.numbers import MONEY
from headway.operators.aggregates import Metric


def _pooled_mean(cell: Column) -> Column:
    return try_divide(F.sum(cell["total"]), F.sum(cell["n"]))


def _pooled_variance(cell: Column, ddof: int) -> Column:
    """Compute the overall variance from the within-cell and between-cell sums of squares.

    The between-cell term uses covariances, which Spark centres incrementally. A naive sum of squares would suffer
    catastrophic cancellation for values far from zero.
    """
    n, total = cell["n"], cell["total"]
    mean = try_divide(total, n)
    ss_between = count(mean) * (
        covar_pop(total, mean) - _pooled_mean(cell) * covar_pop(n, mean)
    )
    ss_total = F.sum(n * cell["variance"]) + greatest(ss_between, lit(0.0))
    return try_divide(ss_total, F.sum(n) - ddof)


# Reducers that are merged directly from their partial results.
_RESULT_MERGERS: dict[str, Callable[[Column], Column]] = {
    "count": F.sum,
    "count_nonzero": F.sum,
    "sum": F.sum,
    "money_sum": lambda amount: F.sum(amount).cast(MONEY),
    "product": product,
    "min": F.min,
    "max": F.max,
}
# Reducers that are merged from each cell's count, sum and variance.
_MOMENT_MERGERS: dict[str, Callable[[Column], Column]] = {
    "mean": _pooled_mean,
    "var": lambda cell: _pooled_variance(cell, 0),
    "sample_var": lambda cell: _pooled_variance(cell, 1),
    "std": lambda cell: sqrt(_pooled_variance(cell, 0)),
    "sample_std": lambda cell: sqrt(_pooled_variance(cell, 1)),
}


def can_merge(df: DataFrame, metric: Metric) -> bool:
    """Return whether merging partial results preserves a metric's value and type. False for decimal sums and means."""
    if metric.reducer in ("sum", "mean"):
        return df.agg(metric.expression()).dtypes[0][1] in ("bigint", "double")
    return metric.reducer in _RESULT_MERGERS or metric.reducer in _MOMENT_MERGERS


def split_partial_and_final(
    metrics: Mapping[str, Metric],
) -> tuple[dict[str, Metric], dict[str, Metric]]:
    """Split metrics that satisfy `can_merge` into partial (per-cell) and final aggregates with the same names."""
    partial_metrics, final_metrics = {}, {}
    for name, metric in metrics.items():
        partial_metrics[name] = (
            metric
            if metric.reducer in _RESULT_MERGERS
            else _moments(as_column(metric.column))
        )
        final_metrics[name] = Metric(
            "custom", (_RESULT_MERGERS | _MOMENT_MERGERS)[metric.reducer](col(name))
        )
    return partial_metrics, final_metrics


def _moments(column: Column) -> Metric:
    value = column.cast("double")
    moments = {"n": count(value), "total": F.sum(value), "variance": var_pop(value)}
    return Metric(
        "custom", struct(*(moment.alias(name) for name, moment in moments.items()))
    )
