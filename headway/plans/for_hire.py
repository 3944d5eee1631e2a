"""ETL job for for-hire vehicle trips. Apart from computing one median, it runs in one pass and no rule shuffles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, try_divide, when

from headway import sizing
from headway.functions.columns import bucketize, holds, recode
from headway.functions.numbers import rate, sum_columns_ignore_nulls
from headway.functions.times import add_seconds, seconds_between
from headway.operators.quantiles import column_quantiles
from headway.plans.job import Job
from headway.plans.taxi_rules import MIN_SPEED_MPH
from headway.plans.zones import label_trip_ends
from headway.sources.store import Warehouse

# Company name by high-volume licence number.
COMPANIES = {"HV0002": "Juno", "HV0003": "Uber", "HV0004": "Via", "HV0005": "Lyft"}
# Charges added to the base fare, excluding tips.
FEES = ("tolls", "sales_tax", "bcf", "congestion_surcharge", "airport_fee")
# Bucket edges in miles; upper bounds are inclusive.
DISTANCE_EDGES = (0, 2, 7, math.inf)
DISTANCE_CLASSES = ("short", "medium", "long")

MAX_WAIT_SECONDS = 1800
CLOCK_TOLERANCE_SECONDS = 300
MIN_PAID_MILES = 0.05

UNKNOWN_LABEL = "Unknown"
CLEAN_STAGE = "fhvhv_clean"
WAREHOUSE_TABLE = "fhvhv"


def get_valid_waits(
    trips: DataFrame, max_wait_seconds: float = MAX_WAIT_SECONDS
) -> DataFrame:
    """Return the `wait` times (seconds from request to vehicle arrival) strictly between 0 and `max_wait_seconds`."""
    waits = trips.select(
        seconds_between("request_datetime", "on_scene_datetime").alias("wait")
    )
    return waits.filter((col("wait") > 0) & (col("wait") < max_wait_seconds))


def impute_on_scene_time(trips: DataFrame, waits: DataFrame) -> DataFrame:
    """Fill null `on_scene_datetime` values with the request time plus the median of `waits`."""
    (median_wait,) = column_quantiles(waits, ["wait"], [0.5])["wait"]
    imputed_time = add_seconds("request_datetime", lit(median_wait).cast("double"))
    return trips.withColumn(
        "on_scene_datetime", coalesce("on_scene_datetime", imputed_time)
    )


def drop_inconsistent_durations(
    trips: DataFrame, tolerance: float = CLOCK_TOLERANCE_SECONDS
) -> DataFrame:
    """Keep trips whose `trip_time` is within `tolerance` seconds of the duration computed from their timestamps."""
    computed_duration = seconds_between("pickup_datetime", "dropoff_datetime")
    return trips.filter(F.abs(col("trip_time") - computed_duration) <= tolerance)


def repair_negative_amounts(trips: DataFrame) -> DataFrame:
    """Replace negative fares with the sum of fees, then negative driver pay with the fare plus tips."""
    fare = col("base_passenger_fare")
    pay = col("driver_pay")
    trips = trips.withColumn(
        "base_passenger_fare",
        when(fare < 0, sum_columns_ignore_nulls(FEES)).otherwise(fare),
    )
    return trips.withColumn(
        "driver_pay", when(pay < 0, fare + col("tips")).otherwise(pay)
    )


def drop_short_paid_trips(
    trips: DataFrame, min_miles: float = MIN_PAID_MILES
) -> DataFrame:
    """Drop trips with a positive fare and a distance of `min_miles` or less."""
    return trips.filter(
        ~holds((col("trip_miles") <= min_miles) & (col("base_passenger_fare") > 0))
    )


def add_features(trips: DataFrame) -> DataFrame:
    """Add company, speed, fare, hour, trip category, congestion and distance class features."""
    speed = rate("trip_miles", col("trip_time") / 3600)
    return trips.withColumns(
        {
            "company": recode("hvfhs_license_num", COMPANIES),
            "average_speed": speed,
            "fare_per_mile": try_divide("base_passenger_fare", "trip_miles"),
            "total_fare_components": sum_columns_ignore_nulls(
                ["base_passenger_fare", sum_columns_ignore_nulls(FEES)]
            ),
            "pickup_hour": hour("pickup_datetime"),
            "dropoff_hour": hour("dropoff_datetime"),
            "trip_category": recode(
                "shared_match_flag", {"Y": "Shared"}, otherwise="Solo"
            ),
            "is_congested": holds(speed < MIN_SPEED_MPH),
            "trip_distance_class": bucketize(
                "trip_miles", DISTANCE_EDGES, DISTANCE_CLASSES
            ),
        }
    )


def apply_row_rules(raw: DataFrame) -> DataFrame:
    """Apply the row-level cleaning rules. Does not deduplicate."""
    return drop_short_paid_trips(
        repair_negative_amounts(
            drop_inconsistent_durations(raw.drop("originating_base_num"))
        )
    )


def clean_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Apply the row-level rules, impute on-scene times, and add zone labels and features."""
    imputed = impute_on_scene_time(
        apply_row_rules(sizing.spread(raw)), get_valid_waits(raw)
    )
    return add_features(label_trip_ends(imputed, zones, UNKNOWN_LABEL))


def fhv_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean and enrich the for-hire trips, and publish them as the warehouse table `fhvhv`."""
    job = Job(spark, output_dir, warehouse)
    raw = job.read(input_dir, "fhv_trips")
    zones = job.read(input_dir, "taxi_zones")
    cleaned = job.stage(CLEAN_STAGE, lambda: clean_trips(raw, zones))
    return job.publish(WAREHOUSE_TABLE, cleaned, by_month_of="pickup_datetime")
