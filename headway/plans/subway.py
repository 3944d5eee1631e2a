"""ETL jobs for subway train runs and their stop events.

Feed timestamps are epoch seconds. Durations are computed in local wall-clock time, to match what passengers and
timetables see, so a duration that spans a daylight saving transition differs from elapsed time by one hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit, when

from headway import sizing
from headway.functions.times import (
    epoch_to_local,
    from_clock_seconds,
    local_clock_seconds,
    parse_iso_date,
    seconds_between,
)
from headway.operators.impute import impute_mode
from headway.operators.joins import lookup_join
from headway.operators.sampling import DEFAULT_SEED, sample_stratified
from headway.plans.job import Job
from headway.sources.delimited import write_csv
from headway.sources.store import Warehouse
from headway.sources.tables import read_table

FLAT_FARE = 2.90
TARGET_SAMPLE_RUNS = 625_000

_RUN_TIME_COLUMNS = ("start_time", "last_observed", "marked_past")
_STOP_TIME_COLUMNS = ("arrival_time", "departure_time", "last_observed", "marked_past")


def _localize_timestamps(df: DataFrame, epoch_columns: Sequence[str]) -> DataFrame:
    local_times = {name: epoch_to_local(name) for name in epoch_columns}
    return df.withColumns(
        {**local_times, "service_date": parse_iso_date("service_date")}
    )


def _fill_marked_past(df: DataFrame) -> DataFrame:
    return df.withColumn("marked_past", coalesce("marked_past", "last_observed"))


def clean_runs(raw: DataFrame, fare: float = FLAT_FARE) -> DataFrame:
    """Fill null `marked_past` values, convert timestamps to local time and add the flat fare."""
    return _localize_timestamps(_fill_marked_past(raw), _RUN_TIME_COLUMNS).withColumn(
        "fare_per_trip", lit(float(fare))
    )


def run_spans(stops: DataFrame) -> DataFrame:
    """Aggregate raw stop events into `stop_events`, `first_arrival` and `last_departure` per run."""
    return stops.groupBy("trip_uid").agg(
        count("*").alias("stop_events"),
        from_clock_seconds(F.min(local_clock_seconds("arrival_time"))).alias(
            "first_arrival"
        ),
        from_clock_seconds(F.max(local_clock_seconds("departure_time"))).alias(
            "last_departure"
        ),
    )


def span_seconds() -> Column:
    """Return the seconds between the `first_arrival` and `last_departure` columns from `run_spans`."""
    return seconds_between("first_arrival", "last_departure")


def with_spans(runs: DataFrame, stops: DataFrame) -> DataFrame:
    """Add each run's span and `trip_duration_hours`. Both join sides have one row per run, so there is no skew."""
    return runs.join(run_spans(stops), "trip_uid", "left").withColumn(
        "trip_duration_hours", span_seconds() / 3600
    )


def add_run_duration(runs: DataFrame, stops: DataFrame) -> DataFrame:
    """Add `trip_duration_hours`, measured from each run's first arrival to its last departure."""
    return with_spans(runs, stops).select(*runs.columns, "trip_duration_hours")


def read_final_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the final runs table from the raw inputs without writing it."""
    runs, stops = (
        read_table(spark, input_dir, name) for name in ("subway_trips", "subway_stops")
    )
    return add_run_duration(clean_runs(runs), stops)


def with_borough(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `borough` to each stop event by joining to `stations` on `stop_id`."""
    return lookup_join(stops, stations.select("stop_id", "borough"), ["stop_id"])


def with_dwell(stops: DataFrame, default: float | None = 0.0) -> DataFrame:
    """Add the dwell time, `stop_duration_seconds`, to raw stop events.

    The feed often reports the same time for arrival and departure, so a dwell of 0 is treated as missing. Missing
    values are imputed with the mean positive dwell, or `default` if there is none. Negative values are unchanged.
    """
    dwell = (
        local_clock_seconds("departure_time") - local_clock_seconds("arrival_time")
    ).cast("double")
    dwell_df = stops.withColumn("stop_duration_seconds", dwell)
    dwell = col("stop_duration_seconds")
    mean_dwell = dwell_df.agg(avg(when(dwell > 0, dwell))).first()[0]
    fill_value = default if mean_dwell is None else mean_dwell
    return dwell_df.withColumn(
        "stop_duration_seconds", when(dwell != 0, dwell).otherwise(fill_value)
    )


def clean_stops(
    raw: DataFrame, stations: DataFrame, default_dwell: float | None = 0.0
) -> DataFrame:
    """Convert timestamps to local time, add borough and dwell time, and impute `track` with the mode per stop."""
    imputed = impute_mode(
        sizing.spread(with_dwell(raw, default_dwell)), "track", ["stop_id"], fit_on=raw
    )
    enriched = with_borough(_localize_timestamps(imputed, _STOP_TIME_COLUMNS), stations)
    return enriched.select(*raw.columns, "borough", "stop_duration_seconds")


def cross_fill_times(stops: DataFrame) -> DataFrame:
    """Fill null arrival and departure times from each other, and drop events where both are null."""
    arrival = col("arrival_time")
    departure = col("departure_time")
    return stops.filter(arrival.isNotNull() | departure.isNotNull()).withColumns(
        {
            "arrival_time": coalesce(arrival, departure),
            "departure_time": coalesce(departure, arrival),
        }
    )


def publish_runs(job: Job, runs: DataFrame, stops: DataFrame, fare: float) -> DataFrame:
    """Stage the cleaned and final runs, and overwrite the warehouse table `trips`."""
    cleaned = job.stage("subway_trips_clean", lambda: clean_runs(runs, fare))
    final = job.stage("subway_trips_final", lambda: add_run_duration(cleaned, stops))
    return job.publish("trips", final, by_month_of="service_date")


def publish_stops(job: Job, stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Stage the cleaned stop events, and overwrite the warehouse table `stops`."""
    cleaned = job.stage("subway_stops_clean", lambda: clean_stops(stops, stations))
    return job.publish("stops", cleaned, by_month_of="service_date")


def subway_trips_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
    fare: float = FLAT_FARE,
) -> DataFrame:
    """Clean the train runs, add their durations, and publish them as the warehouse table `trips`."""
    job = Job(spark, output_dir, warehouse, fare=fare)
    return publish_runs(
        job,
        job.read(input_dir, "subway_trips"),
        job.read(input_dir, "subway_stops"),
        fare,
    )


def subway_stops_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean all stop events and publish them as the warehouse table `stops`."""
    job = Job(spark, output_dir, warehouse)
    return publish_stops(
        job, job.read(input_dir, "subway_stops"), job.read(input_dir, "subway_stations")
    )


def subway_stops_crossfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export stop events for analysts as Parquet and CSV, with arrival and departure filled so neither is null."""
    job = Job(spark, output_dir)
    stops = job.read(input_dir, "subway_stops")
    stations = job.read(input_dir, "subway_stations")
    filled = _fill_marked_past(cross_fill_times(stops))
    cleaned = job.stage(
        "subway_stops_complete",
        lambda: clean_stops(filled, stations, default_dwell=None),
    )
    job.save("subway_stops_complete_csv", lambda path: write_csv(cleaned, path))
    return cleaned


def subway_stratified_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target: int = TARGET_SAMPLE_RUNS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a sample of runs, stratified by service date, together with all their stop events.

    The sample size is `target`, capped at 20% of all runs. Returns stop event and borough counts per sampled run.
    """
    job = Job(spark, output_dir, target=target, seed=seed)
    runs, stops, stations = (
        job.read(input_dir, f"subway_{name}") for name in ("trips", "stops", "stations")
    )

    def sample_runs() -> DataFrame:
        return sample_stratified(
            runs, ["service_date"], ["trip_uid"], min(target, runs.count() // 5), seed
        )

    def get_sampled_stops() -> DataFrame:
        return with_borough(
            lookup_join(
                stops, sampled_runs.select("trip_uid"), ["trip_uid"], "left_semi"
            ),
            stations,
        )

    sampled_runs = job.stage("subway_trips_sample", sample_runs)
    sampled_stops = job.stage("subway_stops_sample", get_sampled_stops)
    counts = sampled_stops.groupBy("trip_uid").agg(
        count("*").alias("stop_events"), count_distinct("borough").alias("boroughs")
    )
    summary = lookup_join(
        sampled_runs.select("service_date", "draw_no", "trip_uid"), counts, ["trip_uid"]
    )
    return summary.fillna(0, ["stop_events", "boroughs"])
