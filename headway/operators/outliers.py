"""Detect outliers by interquartile range (IQR): values strictly more than 1.5 * IQR outside the exact quartiles."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log1p, when

from headway.functions.numbers import percentage
from headway.operators.quantiles import column_quantiles
from headway.operators.reshape import aggregate_into_rows

Bound = TypeVar("Bound", float, Column)

TUKEY_IQR_MULTIPLIER = 1.5
OUTLIER_QUANTILE_LEVELS = (0, 0.25, 0.75, 1)


def tukey_fences(
    q1: Bound, q3: Bound, reach: float = TUKEY_IQR_MULTIPLIER
) -> tuple[Bound, Bound]:
    """Return the inclusive lower and upper bounds for non-outliers. `reach` is the IQR multiplier."""
    return q1 - reach * (q3 - q1), q3 + reach * (q3 - q1)


def _sides(df: DataFrame, columns: Sequence[str], reach: float) -> dict[str, Column]:
    side_exprs = {}
    for name, quartiles in column_quantiles(df, columns, [0.25, 0.75]).items():
        low, high = tukey_fences(
            *(lit(value).cast("double") for value in quartiles), reach
        )
        side_exprs[name] = when(col(name) < low, "low").when(col(name) > high, "high")
    return side_exprs


def outlier_rows(
    df: DataFrame, column: str, reach: float = TUKEY_IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows where `column` is an outlier, with `side` set to "low" or "high"."""
    return df.withColumn("side", _sides(df, [column], reach)[column]).filter(
        col("side").isNotNull()
    )


def count_outliers(
    df: DataFrame, columns: Sequence[str], reach: float = TUKEY_IQR_MULTIPLIER
) -> DataFrame:
    """For each column with outliers, return their count, their percentage of all rows and the column's min and max."""
    summary_rows = (
        {
            "column_name": lit(name),
            "outlier_count": count(side),
            "outlier_pct": percentage(count(side), count("*")),
            "min_value": F.min(name).cast("double"),
            "max_value": F.max(name).cast("double"),
        }
        for name, side in _sides(df, columns, reach).items()
    )
    return aggregate_into_rows(df, summary_rows).filter(col("outlier_count") > 0)


def columns_with_outliers(
    df: DataFrame, columns: Sequence[str], reach: float = TUKEY_IQR_MULTIPLIER
) -> list[str]:
    """Return the names of the columns with at least one outlier, in the order given."""
    quantiles_by_column = column_quantiles(df, columns, OUTLIER_QUANTILE_LEVELS)
    return [
        name
        for name, quantile_values in quantiles_by_column.items()
        if has_outliers(quantile_values, reach)
    ]


def has_outliers(
    quantile_values: Sequence[float | None], reach: float = TUKEY_IQR_MULTIPLIER
) -> bool:
    """Return whether a column has an outlier, given its quantiles at `OUTLIER_QUANTILE_LEVELS`."""
    min_value, q1, q3, max_value = quantile_values
    if min_value is None:
        return False
    low, high = tukey_fences(q1, q3, reach)
    return min_value < low or max_value > high


def log_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value x in `columns` with ln(1 + x), or null where x <= -1."""
    return df.withColumns({name: log1p(name) for name in columns})
