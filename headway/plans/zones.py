"""Taxi zone lookups: add zone labels to trips and compute zone centroids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headway.functions.geo import LambertConic
from headway.operators.joins import lookup_join
from headway.operators.reshape import local_table
from headway.operators.spatial import centroids
from headway.plans.job import Job
from headway.sources.delimited import LOSSLESS_DIALECT, read_csv, write_csv

AIRPORT_ZONES = (132, 138)
UNKNOWN_ZONE = 264
OUTSIDE_ZONE = 265
OUTSIDE_LABEL = "Outside NYC"

TRIP_ENDS = ("pu", "do")
ZONE_PAIR = ("pulocationid", "dolocationid")
ZONE_LABELS = ("borough", "zone_name", "service_zone")

# Coordinate system of the zone shapes: Long Island State Plane on the GRS 80 ellipsoid, in US survey feet.
STATE_PLANE = LambertConic(
    semi_major_axis=6378137.0,
    inverse_flattening=298.257222101,
    parallels=(40.66666666666666, 41.03333333333333),
    origin_latitude=40.16666666666666,
    central_meridian=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    metres_per_unit=0.3048006096012192,
)


def with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's `borough`, `zone_name` and `service_zone`, unmodified from the zone table."""
    labels = zones.select(col("locationid").alias("pulocationid"), *ZONE_LABELS)
    return lookup_join(trips, labels, ["pulocationid"])


def label_trip_ends(
    trips: DataFrame,
    zones: DataFrame,
    unknown_label: str,
    ends: Sequence[str] = TRIP_ENDS,
) -> DataFrame:
    """Add borough, zone and service zone for the pickup (`pu_`) and the dropoff (`do_`).

    The sentinel IDs for "unknown" and "outside the city" get fixed labels.
    """
    overrides = {UNKNOWN_ZONE: unknown_label, OUTSIDE_ZONE: OUTSIDE_LABEL}
    labels = zones.filter(~col("locationid").isin(*overrides)).select(
        "locationid", *ZONE_LABELS
    )
    override_rows = [
        (zone_id, label, label, label) for zone_id, label in overrides.items()
    ]
    labels = labels.union(local_table(zones.sparkSession, override_rows, labels.schema))
    for prefix in ends:
        column_mapping = dict(
            zip(
                ZONE_LABELS,
                (f"{prefix}_borough", f"{prefix}_zone", f"{prefix}_service_zone"),
            )
        )
        labelled = lookup_join(
            trips.withColumn("locationid", col(f"{prefix}locationid")),
            labels,
            ["locationid"],
        )
        trips = labelled.drop("locationid").withColumnsRenamed(column_mapping)
    return trips


def locate_zones(zones: DataFrame) -> DataFrame:
    """Return each zone's labels and the centroid of its shape in degrees."""
    label_columns = ["locationid", "borough", "zone_name"]
    zone_centroids = centroids(
        zones, "zone_shape", label_columns, STATE_PLANE.to_degrees
    )
    return zone_centroids.select(
        *label_columns, col("y").alias("latitude"), col("x").alias("longitude")
    )


def zone_lookup_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the zone lookup table for maps as CSV, with one centroid per zone."""
    job = Job(spark, output_dir)
    lookup = locate_zones(job.read(input_dir, "taxi_zones"))
    csv_dir = job.save("zone_lookup_csv", lambda path: write_csv(lookup, path))
    return read_csv(spark, csv_dir, lookup.schema, LOSSLESS_DIALECT)
