"""Data quality reports on missing values, duplicates and outliers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from headway.functions.columns import all_not_null
from headway.functions.times import epoch_to_local
from headway.operators.correlations import correlation_matrix, correlations
from headway.operators.outliers import count_outliers, outlier_rows
from headway.operators.profiling import (
    count_duplicates,
    count_missing,
    describe_categories,
    describe_numbers,
    missing_by_group,
    missingness_correlation,
)
from headway.operators.ranking import rank_descending
from headway.operators.reshape import union_common
from headway.plans.bus import count_merged_nulls
from headway.plans.subway import read_final_runs, with_dwell
from headway.scratch import materialize
from headway.session import map_concurrently
from headway.sources.tables import read_table

TAXI_TABLES = ("yellow_trips", "green_trips")
SUBWAY_TABLES = ("subway_trips", "subway_stops")
TRIP_TABLES = (*TAXI_TABLES, "fhv_trips", *SUBWAY_TABLES)
RUN_MEASURES = (
    "direction_id",
    "num_updates",
    "num_schedule_changes",
    "num_schedule_rewrites",
    "fare_per_trip",
    "trip_duration_hours",
)


def _summarize_tables(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    results = map_concurrently(
        spark, lambda table: summarize(read_table(spark, input_dir, table)), tables
    )
    return union_common(dict(zip(tables, results)), "table_name")


def column_profile(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = TAXI_TABLES
) -> DataFrame:
    """Profile every numeric column in the raw tables."""
    return _summarize_tables(spark, input_dir, tables, describe_numbers)


def category_profile(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = SUBWAY_TABLES
) -> DataFrame:
    """Profile every string column in the raw tables."""

    def describe_string_columns(df: DataFrame) -> DataFrame:
        return describe_categories(
            df, [name for name, dtype in df.dtypes if dtype == "string"]
        )

    return _summarize_tables(spark, input_dir, tables, describe_string_columns)


def missing_value_summary(
    spark: SparkSession, input_dir: str, tables: Sequence[str] = TRIP_TABLES
) -> DataFrame:
    """Count missing values per column in the raw tables, omitting fully populated columns."""
    return _summarize_tables(spark, input_dir, tables, count_missing)


def duplicate_summary(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str] = (*TRIP_TABLES, "bus_lanes"),
) -> DataFrame:
    """Count exact duplicate rows in the raw tables."""
    return _summarize_tables(spark, input_dir, tables, count_duplicates)


def missing_times_by_stop(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find subway stops with missing arrival or departure times, which are expected at terminals."""
    stops = read_table(spark, input_dir, "subway_stops").filter(all_not_null("stop_id"))
    missing_counts = missing_by_group(
        stops, ["stop_id"], ["arrival_time", "departure_time"]
    )
    return missing_counts.toDF(
        "stop_id", "missing_either", "missing_both", "stop_events"
    )


def nullity_correlation(
    spark: SparkSession, input_dir: str, table: str = "yellow_trips"
) -> DataFrame:
    """Show which columns of a raw table tend to be missing together."""
    return missingness_correlation(read_table(spark, input_dir, table))


def bus_merge_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls in the merged bus reports before imputation."""
    return count_merged_nulls(read_table(spark, input_dir, "bus_facts"))


def outlier_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count outliers per measure in the cleaned subway runs and stop events."""

    def count_run_outliers() -> DataFrame:
        runs = materialize(
            read_final_runs(spark, input_dir).select(*RUN_MEASURES), "runs"
        )
        return count_outliers(runs, RUN_MEASURES)

    def count_stop_outliers() -> DataFrame:
        return count_outliers(
            with_dwell(read_table(spark, input_dir, "subway_stops")),
            ["stop_duration_seconds"],
        )

    run_summary, stop_summary = map_concurrently(
        spark, lambda task: task(), [count_run_outliers, count_stop_outliers]
    )
    return union_common({"trips": run_summary, "stops": stop_summary}, "table_name")


def dwell_outlier_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the stop events with outlier dwell times, ranked longest first."""
    outliers = outlier_rows(
        with_dwell(read_table(spark, input_dir, "subway_stops")),
        "stop_duration_seconds",
    )
    local_times = (
        epoch_to_local(name).alias(name) for name in ("arrival_time", "departure_time")
    )
    ranked = rank_descending(outliers, "stop_duration_seconds", name="dwell_rank")
    return ranked.select(
        "trip_uid",
        "stop_id",
        *local_times,
        "stop_duration_seconds",
        "side",
        "dwell_rank",
    )


def subway_run_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of cleaned subway runs. Correlation is undefined for the constant flat fare."""
    return correlation_matrix(read_final_runs(spark, input_dir), RUN_MEASURES)


def subway_rank_correlations(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str] = RUN_MEASURES,
    methods: Sequence[str] = ("spearman", "kendall"),
) -> DataFrame:
    """Compute rank correlations of cleaned subway run measures. These are robust to outliers such as stalled runs."""
    return correlations(read_final_runs(spark, input_dir), columns, methods)
