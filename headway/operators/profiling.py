"""Table profiling: summary statistics, missing values and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    isnull,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType

from headway.functions.columns import all_of, any_of, all_not_null, quoted_col
from headway.functions.numbers import percentage, share
from headway.operators.aggregates import fill_missing_cells
from headway.operators.duplicates import count_copies
from headway.operators.joins import lookup_join
from headway.operators.quantiles import quantiles
from headway.operators.reshape import aggregate_into_rows, stack_columns
from headway.scratch import materialize


def _missing_conditions(df: DataFrame) -> dict[str, Column]:
    conditions = {name: isnull(quoted_col(name)) for name in df.columns}
    for name, dtype in df.dtypes:
        if dtype in ("float", "double"):
            conditions[name] |= isnan(quoted_col(name))
    return conditions


def describe_numbers(df: DataFrame) -> DataFrame:
    """Return the exact count, distinct count, mean, sample standard deviation, range and quartiles per numeric column.

    The table is scanned once to compute value counts, and all statistics are derived from those counts.
    """
    columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    counts_df = (
        stack_columns(df, columns)
        .filter(all_not_null("value"))
        .groupBy("column_name", "value")
        .count()
    )
    counts_df = materialize(counts_df, "value-counts")
    levels = {
        "min_value": 0,
        "q1": 0.25,
        "median_value": 0.5,
        "q3": 0.75,
        "max_value": 1,
    }
    quantiles_df = quantiles(
        counts_df, "value", levels, ["column_name"], weight="count"
    )

    # The median is within one standard deviation of the mean, so centring on it avoids catastrophic cancellation.
    offset = col("value") - col("median_value")
    total = F.sum("count")
    first_moment, second_moment = (
        F.sum(col("count") * power) / total for power in (offset, offset * offset)
    )
    stats_df = (
        lookup_join(counts_df, quantiles_df, ["column_name"])
        .groupBy("column_name")
        .agg(
            total.alias("value_count"),
            count("*").alias("distinct_count"),
            (F.min("median_value") + first_moment).alias("mean_value"),
            sqrt(
                (second_moment - first_moment * first_moment)
                * try_divide(total, total - 1)
            ).alias("std_value"),
            *(F.min(name).alias(name) for name in levels),
        )
    )
    return fill_missing_cells(
        stats_df, (), "column_name", columns, {"value_count": 0, "distinct_count": 0}
    )


def describe_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, distinct count and mode (smallest value on ties) of each column with non-null values."""
    counts_df = (
        stack_columns(df, columns, "string")
        .filter(all_not_null("value"))
        .groupBy("column_name", "value")
        .count()
    )
    return counts_df.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        count("*").alias("distinct_count"),
        F.min(struct(-col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values for each column that has any."""
    column_aggs = (
        {
            "column_name": lit(name),
            "missing_count": count_if(is_missing),
            "rows": count("*"),
        }
        for name, is_missing in _missing_conditions(df).items()
    )
    counts_df = aggregate_into_rows(df, column_aggs).filter(col("missing_count") > 0)
    return counts_df.select(
        "column_name",
        "missing_count",
        percentage("missing_count", "rows").alias("missing_pct"),
    )


def missing_by_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each group with missing values, count rows missing any of `columns`, rows missing all, and total rows."""
    conditions = _missing_conditions(df.select(*columns)).values()
    counts_df = df.groupBy(*keys).agg(
        count_if(any_of(conditions)).alias("missing_any"),
        count_if(all_of(conditions)).alias("missing_all"),
        count("*").alias("rows"),
    )
    return counts_df.filter(col("missing_any") > 0)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count total rows and exact duplicates. A row's first occurrence does not count as a duplicate."""
    total = coalesce(F.sum("copies"), lit(0))
    duplicate_count = total - count("*")
    return count_copies(df).agg(
        total.alias("total_rows"),
        duplicate_count.alias("duplicate_rows"),
        coalesce(share(duplicate_count * 100, total), lit(0.0)).alias("duplicate_pct"),
    )


def missingness_correlation(df: DataFrame) -> DataFrame:
    """Compute the pairwise correlation of missing-value indicators for partially missing columns.

    Rows are first aggregated by missingness pattern, since a table typically has few distinct patterns.
    """
    conditions = dict(sorted(_missing_conditions(df).items()))
    column_names = lit(list(conditions))
    patterns_df = df.select(
        *(flag.alias(f"_{i}") for i, flag in enumerate(conditions.values()))
    )
    patterns_df = count_copies(patterns_df).select(
        array(*patterns_df.columns).alias("gaps"), "copies"
    )
    pairs_df = (
        patterns_df.select("*", posexplode(column_names).alias("a", "column_a"))
        .select("*", posexplode(column_names).alias("b", "column_b"))
        .filter("a < b")
    )

    missing_a, missing_b = (
        col("gaps")[col(index_column)].cast("int") for index_column in ("a", "b")
    )
    both_missing = F.sum(col("copies") * missing_a * missing_b)
    n, n_a, n_b = (
        F.sum(col("copies") * weight).cast("double")
        for weight in (1, missing_a, missing_b)
    )
    phi = try_divide(
        n * both_missing - n_a * n_b, sqrt(n_a * (n - n_a) * n_b * (n - n_b))
    )
    corr_df = pairs_df.groupBy("column_a", "column_b").agg(
        both_missing.alias("both_missing"), phi.alias("correlation")
    )
    return corr_df.filter(all_not_null("correlation"))
