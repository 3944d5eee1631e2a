"""Impute missing values with the mode, median or mean.

Statistics are aggregated and joined back rather than computed over a window, so a skewed group costs no more than
any other. Rows with a null key belong to no group.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from headway.functions.columns import first_match, all_not_null
from headway.functions.numbers import bounded_mean
from headway.operators.joins import lookup_join
from headway.operators.quantiles import quantiles
from headway.operators.reshape import stack_columns, union_all
from headway.scratch import materialize


def group_modes(
    df: DataFrame, column: str, by: Sequence[str] = (), output_col: str = "mode"
) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by the smallest value."""
    value_counts = (
        df.filter(all_not_null(column, *by))
        .groupBy(*by, column)
        .agg((-count("*")).alias("_rarity"))
    )
    return value_counts.groupBy(*by).agg(
        F.min(struct("_rarity", column))[column].alias(output_col)
    )


def impute_mode(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    valid: Column | None = None,
    default: Any = None,
    fit_on: DataFrame | None = None,
    parts: Sequence[Column] = (),
) -> DataFrame:
    """Replace null or invalid values with the mode of the group's valid values, falling back to `default`.

    Modes are computed from `fit_on` if given. Chained imputations should pass the same materialized table, or each
    step recomputes all previous steps. Instead of `by`, `parts` can list a few predicates that segment the table.
    Their modes are scalar subqueries, which need no join and run only if the column is read.
    """
    valid = col(column).isNotNull() if valid is None else valid
    valid_df = (df if fit_on is None else fit_on).filter(valid)
    if by:
        df = lookup_join(df, group_modes(valid_df, column, by, "_mode"), by)
        mode = col("_mode")
    else:
        mode = first_match(
            (predicate, group_modes(valid_df.filter(predicate), column).scalar())
            for predicate in parts or [lit(True)]
        )
    return df.withColumn(
        column, coalesce(when(valid, col(column)), mode, lit(default))
    ).drop("_mode")


def group_statistics(
    df: DataFrame,
    by: Sequence[str],
    medians: Sequence[str] = (),
    means: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Materialize each column's median or mean per group, plus a null-keyed overall row covering all grouped rows.

    If given, `weight_col` holds each row's frequency weight.
    """
    weighted_df = df.filter(all_not_null(*by)).withColumn(
        "_times", col(weight_col) if weight_col else lit(1)
    )
    duplicated_df = weighted_df.withColumn("_own", explode(lit([True, False])))
    grouping_sets_df = duplicated_df.withColumns(
        {key: when(col("_own"), col(key)) for key in by}
    )
    group_cols, stats_dfs = [*by, "column_name"], []
    if medians:
        stacked_df = stack_columns(grouping_sets_df, medians, keep=[*by, "_times"])
        stats_dfs.append(
            quantiles(
                stacked_df, "value", {"value": 0.5}, group_cols, weight_col and "_times"
            )
        )
    if means:
        stacked_df = stack_columns(grouping_sets_df, means, keep=[*by, "_times"])
        stats_dfs.append(
            stacked_df.groupBy(*group_cols).agg(
                bounded_mean("value", "_times").alias("value")
            )
        )
    pivot_exprs = (
        F.max(when(col("column_name") == name, col("value"))).alias(name)
        for name in (*medians, *means)
    )
    return materialize(
        union_all(stats_dfs).groupBy(*by).agg(*pivot_exprs), "statistics"
    )


def fill_from_statistics(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Fill nulls with their group's value from `group_statistics`, falling back to the overall value."""
    columns = stats_df.drop(*by).columns
    overall_stats = stats_df.filter(~all_not_null(*by)).collect() or [
        dict.fromkeys(columns)
    ]
    fill_exprs = {
        name: coalesce(
            name, col("_usual")[name], lit(overall_stats[0][name]).cast("double")
        )
        for name in columns
    }
    imputed_df = lookup_join(
        df, stats_df.select(*by, struct(*columns).alias("_usual")), by
    ).withColumns(fill_exprs)
    return imputed_df.select(*df.columns)


def impute_from_groups(
    df: DataFrame,
    by: Sequence[str],
    medians: Sequence[str] = (),
    means: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with the group's median or mean, falling back to the same statistic over all grouped rows."""
    return fill_from_statistics(df, group_statistics(df, by, medians, means), by)
