"""Multi-modal job that profiles bus service, subway service and ride demand for each taxi zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from headway.functions.columns import all_not_null
from headway.operators.joins import lookup_join
from headway.operators.reshape import union_all
from headway.operators.spatial import join_points_in_shapes
from headway.plans.for_hire import apply_row_rules
from headway.plans.job import Job
from headway.plans.taxi import get_final_trips
from headway.plans.taxi_rules import FLEETS
from headway.plans.zones import STATE_PLANE
from headway.session import run_concurrently
from headway.sources.store import Warehouse
from headway.sources.tables import table_path

POINTS_STAGE = "transit_points"
WAREHOUSE_TABLE = "zone_profiles"

_TRIP_TYPES = (*(fleet.name for fleet in FLEETS), "fhv")


def assign_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Spatially join `latitude`/`longitude` points to zones, adding `locationid` (null for unmatched points)."""
    position = STATE_PLANE.from_degrees(col("longitude"), col("latitude"))
    projected = points.withColumns({"_x": position["x"], "_y": position["y"]})
    joined = join_points_in_shapes(
        projected, zones.select("locationid", "zone_shape"), "_x", "_y", "zone_shape"
    )
    return joined.drop("_x", "_y")


def transit_points(timepoints: DataFrame, stations: DataFrame) -> DataFrame:
    """Union bus timepoints with subway platforms and stations, adding a `mode` column to identify the source."""
    bus_stops = timepoints.selectExpr(
        "'bus' AS mode", "line_no", "route_id", "stop_name", "latitude", "longitude"
    )
    coordinates = ("stop_lat AS latitude", "stop_lon AS longitude")
    return union_all(
        [
            bus_stops,
            stations.selectExpr(
                "'subway' AS mode", "stop_id", "stop_name", *coordinates
            ),
        ]
    )


def zone_profiles(
    zones: DataFrame, points: DataFrame, stops: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Return one row per zone with its counts of `transit_points`, subway stop events and `pickups`."""
    matched_points = points.filter(all_not_null("locationid"))
    is_bus = col("mode") == "bus"
    transit_counts = matched_points.groupBy("locationid").agg(
        count_if(is_bus).alias("bus_stops"),
        count_distinct("route_id").alias("bus_routes"),
        count_if(~is_bus).alias("subway_points"),
    )
    platforms = matched_points.filter(~is_bus).select("stop_id", "locationid")
    events_by_zone = lookup_join(
        stops.select("stop_id", "trip_uid"), platforms, ["stop_id"], "inner"
    ).groupBy("locationid")
    subway_counts = events_by_zone.agg(
        count("*").alias("stop_events"), count_distinct("trip_uid").alias("subway_runs")
    )
    profiles = zones.select("locationid", "borough", "zone_name")
    # Each side has one row per zone, so the join key is not skewed.
    for counts in (transit_counts, subway_counts, pickups):
        profiles = profiles.join(counts, "locationid", "left")
    return profiles.fillna(0, profiles.columns[3:])


def count_pickups(taxi: DataFrame, for_hire: DataFrame) -> DataFrame:
    """Count pickups per `locationid` for each taxi `fleet` and for for-hire vehicles."""
    trips = taxi.select("fleet", "pulocationid").union(
        for_hire.select(lit("fhv"), "pulocationid")
    )
    counts = (
        count_if(col("fleet") == name).alias(f"{name}_pickups") for name in _TRIP_TYPES
    )
    return trips.groupBy(col("pulocationid").alias("locationid")).agg(*counts)


def zone_transit_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Assign bus stops and subway platforms to zones, and publish service and demand counts as `zone_profiles`."""
    job = Job(spark, output_dir)
    tables = (
        "taxi_zones",
        "bus_timepoints",
        "subway_stations",
        "subway_stops",
        "fhv_trips",
    )
    zones, timepoints, stations, stops, for_hire = (
        job.read(input_dir, table) for table in tables
    )
    for fleet in FLEETS:
        job.depend_on(table_path(input_dir, fleet.table))

    def build_pickup_counts() -> DataFrame:
        return count_pickups(
            get_final_trips(spark, input_dir, output_dir), apply_row_rules(for_hire)
        )

    points, pickups = run_concurrently(
        spark,
        lambda: job.stage(
            POINTS_STAGE,
            lambda: assign_zones(transit_points(timepoints, stations), zones),
        ),
        lambda: job.stage("zone_pickups", build_pickup_counts),
    )
    return job.publish(WAREHOUSE_TABLE, zone_profiles(zones, points, stops, pickups))
