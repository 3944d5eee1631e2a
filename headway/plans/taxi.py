"""ETL jobs for yellow and green taxi trips. The transformation rules are in `headway.plans.taxi_rules`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from headway.operators.outliers import columns_with_outliers, log_transform
from headway.operators.reshape import union_common
from headway.plans.job import Job
from headway.plans.taxi_rules import (
    FLEETS,
    GREEN,
    YELLOW,
    FleetConfig,
    add_features,
    clean_trips,
    get_rejected_trips,
    build_publishable_trips,
    build_combined_publishable_trips,
    trim_extremes,
)
from headway.plans.zones import TRIP_ENDS, ZONE_PAIR
from headway.session import map_concurrently
from headway.sources.store import Warehouse
from headway.sources.tables import read_table, table_path

STAGES = ("clean", "features", "final", "load")

# Numeric columns that may be long-tailed enough to need a log transform before modelling.
LOG_CANDIDATES = (
    "trip_distance",
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "duration_min",
    "average_speed",
    "median_speed",
)

_TRIP_KEYS = ("pickup_datetime", "dropoff_datetime", *ZONE_PAIR)


def run_stages(
    job: Job, input_dir: str, fleet: FleetConfig, until: str = "load"
) -> dict[str, DataFrame]:
    """Run a fleet's stages through `until`, each on the previous stage's output, and return the outputs by stage."""
    if until not in STAGES:
        raise ValueError(f"unknown stage {until!r}; choose from {', '.join(STAGES)}")
    trips = job.read(input_dir, fleet.table)
    zones = job.read(input_dir, "taxi_zones")
    transforms = {
        "clean": partial(clean_trips, zones=zones, fleet=fleet),
        "features": partial(add_features, fleet=fleet),
        "final": trim_extremes,
    }
    stage_outputs = {}
    for stage in STAGES[: STAGES.index(until) + 1]:
        if stage in transforms:
            trips = job.stage(
                f"{fleet.name}_{stage}", partial(transforms[stage], trips)
            )
        else:
            trips = job.publish(fleet.name, trips, by_month_of=fleet.pickup)
        stage_outputs[stage] = trips
    return stage_outputs


def run_fleet(
    job: Job, input_dir: str, fleet: FleetConfig, until: str = "load"
) -> DataFrame:
    """Run a fleet's stages through `until` and return that stage's output."""
    return run_stages(job, input_dir, fleet, until)[until]


def run_for_both_fleets(
    spark: SparkSession, process_fleet: Callable[[FleetConfig], DataFrame]
) -> DataFrame:
    """Run `process_fleet` for both fleets concurrently and union the common columns, adding a `fleet` column."""
    tables = map_concurrently(spark, process_fleet, FLEETS)
    return union_common(
        {fleet.name: fleet.common_names(df) for fleet, df in zip(FLEETS, tables)},
        "fleet",
    )


def _read_or_derive_final(job: Job, input_dir: str, fleet: FleetConfig) -> DataFrame:
    raw = job.read(input_dir, fleet.table)
    zones = job.read(input_dir, "taxi_zones")
    if job.has_finished(f"{fleet.name}_final"):
        return job.stages.read(f"{fleet.name}_final")
    return build_publishable_trips(raw, zones, fleet)


def get_final_trips(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    ends: Sequence[str] = TRIP_ENDS,
) -> DataFrame:
    """Return the publishable trips of both fleets, with zone labels for at least the given trip `ends`.

    Up-to-date final stages are read from `output_dir` when available. Otherwise the trips are computed without
    writing the stages, so that reports benefit from column pruning.
    """
    raw_tables = []
    zones = read_table(spark, input_dir, "taxi_zones")
    for fleet in FLEETS:
        job = Job(spark, output_dir)
        raw = job.read(input_dir, fleet.table)
        job.depend_on(table_path(input_dir, "taxi_zones"))
        if job.has_finished(f"{fleet.name}_final"):
            return run_for_both_fleets(
                spark,
                lambda cfg: _read_or_derive_final(
                    Job(spark, output_dir), input_dir, cfg
                ),
            )
        raw_tables.append(raw)
    return build_combined_publishable_trips(raw_tables, zones, ends)


def log_transform_long_tails(trips: DataFrame) -> DataFrame:
    """Log-transform the `LOG_CANDIDATES` that have outliers; `logged_columns` lists them for the inverse transform."""
    outlier_columns = columns_with_outliers(trips, LOG_CANDIDATES)
    return log_transform(trips, outlier_columns).withColumn(
        "logged_columns", lit(",".join(outlier_columns))
    )


def yellow_clean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned yellow trips: deduplicate, drop stale dates and invalid fares, repair values and label zones."""
    return run_fleet(Job(spark, output_dir), input_dir, YELLOW, until="clean")


def green_clean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned green trips: deduplicate, drop invalid fares, repair values and label zones."""
    return run_fleet(Job(spark, output_dir), input_dir, GREEN, until="clean")


def yellow_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean and enrich the yellow trips, trim outliers, and publish the warehouse table `yellow`."""
    return run_fleet(Job(spark, output_dir, warehouse), input_dir, YELLOW)


def green_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean and enrich the green trips, trim outliers, and publish the warehouse table `green`."""
    return run_fleet(Job(spark, output_dir, warehouse), input_dir, GREEN)


def taxi_trip_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both fleets' feature tables, and return the time, speed and fare features of every cleaned trip."""
    trips = run_for_both_fleets(
        spark,
        lambda fleet: run_fleet(Job(spark, output_dir), input_dir, fleet, "features"),
    )
    feature_columns = trips.columns[trips.columns.index("duration_min") :]
    return trips.select(
        "fleet", *_TRIP_KEYS, "trip_distance", "fare_amount", *feature_columns
    )


def taxi_ml_ready(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each fleet's model-ready table, and return its numeric features with long-tailed ones log-transformed."""

    def write_ml_stage(fleet: FleetConfig) -> DataFrame:
        job = Job(spark, output_dir)
        final_trips = _read_or_derive_final(job, input_dir, fleet)
        return job.stage(
            f"{fleet.name}_ml", lambda: log_transform_long_tails(final_trips)
        )

    ml_trips = run_for_both_fleets(spark, write_ml_stage)
    return ml_trips.select(
        "fleet", "pickup_datetime", *ZONE_PAIR, *LOG_CANDIDATES, "logged_columns"
    )


def taxi_dropped_trips(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit table of the raw trips excluded from the warehouse, with their rejection reasons."""

    def write_audit_stage(fleet: FleetConfig) -> DataFrame:
        job = Job(spark, output_dir)
        raw = job.read(input_dir, fleet.table)
        return job.stage(f"{fleet.name}_audit", lambda: get_rejected_trips(raw, fleet))

    audit_columns = ("payment_type", "trip_distance", "fare_amount", "total_amount")
    return run_for_both_fleets(spark, write_audit_stage).select(
        "fleet", "reason", *_TRIP_KEYS, *audit_columns
    )
