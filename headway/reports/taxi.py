"""Reports on the metered taxi fleets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    log1p,
    percentile_approx,
    when,
)

from headway.functions.columns import all_not_null
from headway.functions.numbers import share
from headway.functions.times import month_start, seconds_between
from headway.operators.aggregates import Metric, aggregate
from headway.operators.distributions import density_curve
from headway.operators.ranking import rank_descending
from headway.operators.reshape import aggregate_into_rows, union_all, union_common
from headway.plans.taxi import get_final_trips
from headway.plans.taxi_rules import FLEETS, MEASURE_LOWER_BOUNDS
from headway.scratch import materialize
from headway.sources.tables import read_table

DAY_HOURS = (7, 18)
THRESHOLD_PERCENTS = (25, 50, 75, 99)
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def _read_raw_fleets(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {
        fleet.name: fleet.common_names(read_table(spark, input_dir, fleet.table))
        for fleet in FLEETS
    }


def rank_congestion(trips: DataFrame) -> DataFrame:
    """Rank (pickup borough, hour) pairs by the share of published trips flagged as congested."""
    congested_count = count_if("is_congestion")
    hourly_stats = (
        trips.filter(all_not_null("pu_borough", "pickup_hour"))
        .groupBy("pu_borough", "pickup_hour")
        .agg(
            count("*").alias("trips"),
            congested_count.alias("congested_trips"),
            share(congested_count, count("*")).alias("congested_share"),
            avg("average_speed").alias("mean_speed"),
            avg("duration_min").alias("mean_duration_min"),
        )
    )
    ranked = rank_descending(
        materialize(hourly_stats, "slots"), "congested_share", name="congestion_rank"
    )
    return ranked.withColumn("congestion_rank", col("congestion_rank").cast("int"))


def taxi_congestion_hotspots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank pickup boroughs and hours by congestion rate across both fleets."""
    return rank_congestion(get_final_trips(spark, input_dir, output_dir, ends=["pu"]))


def day_night_ride_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare day and night ride counts and durations by month, for taxis and for-hire vehicles."""
    fleets = {
        **_read_raw_fleets(spark, input_dir),
        "fhv": read_table(spark, input_dir, "fhv_trips"),
    }
    rides = union_all(
        trips.withColumn("fleet", lit(name)) for name, trips in fleets.items()
    ).select(
        "fleet",
        month_start("pickup_datetime").alias("month_start"),
        when(hour("pickup_datetime").between(*DAY_HOURS), "day")
        .otherwise("night")
        .alias("day_part"),
        (seconds_between("pickup_datetime", "dropoff_datetime") / 60).alias("minutes"),
        "passenger_count",
    )
    metrics = {
        "trips": Metric("count"),
        "mean_minutes": Metric("mean", "minutes"),
        "median_minutes": Metric("median", "minutes"),
        "mean_passengers": Metric("mean", "passenger_count"),
    }
    trends = aggregate(
        rides.filter(col("minutes") > 0), ["fleet", "month_start", "day_part"], metrics
    )
    month_share = share(
        "trips", F.sum("trips").over(Window.partitionBy("fleet", "month_start"))
    )
    return trends.select(
        *trends.columns[:-1], month_share.alias("month_share"), "mean_passengers"
    )


def fare_density_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the density of the log total fare, the fare model's target variable."""
    paid_trips = union_common(_read_raw_fleets(spark, input_dir), "fleet").filter(
        col("total_amount") > 0
    )
    return density_curve(paid_trips, log1p("total_amount")).withColumnRenamed(
        "position", "log_total"
    )


def approx_trim_thresholds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each outlier-trimming measure in one pass over the raw trips."""
    probabilities = [percent / 100 for percent in THRESHOLD_PERCENTS]

    def estimate_thresholds(fleet: str, trips: DataFrame) -> DataFrame:
        rows = (
            {
                "fleet": lit(fleet),
                "measure": lit(measure),
                "pct": lit(percent),
                "value_count": count(measure),
                "threshold": percentile_approx(measure, probabilities, SKETCH_ACCURACY)[
                    index
                ],
            }
            for measure in MEASURE_LOWER_BOUNDS
            for index, percent in enumerate(THRESHOLD_PERCENTS)
        )
        minutes = seconds_between("pickup_datetime", "dropoff_datetime") / 60
        return aggregate_into_rows(trips.withColumn("duration_min", minutes), rows)

    return union_all(
        estimate_thresholds(*fleet)
        for fleet in _read_raw_fleets(spark, input_dir).items()
    )
