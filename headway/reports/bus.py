"""Reports on bus lanes and bus stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from headway.functions.columns import all_not_null
from headway.functions.geo import parse_geodetic
from headway.operators.aggregates import Metric, aggregate
from headway.operators.distributions import histogram
from headway.operators.ranking import sort_page
from headway.operators.reshape import stack_columns
from headway.operators.spatial import geohash_cells
from headway.sources.tables import read_table

UNKNOWN_TYPE = "Unknown"


def bus_lane_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize lane counts, lengths and the longest segment by borough, type and year built."""
    lanes = read_table(spark, input_dir, "bus_lanes").fillna(
        {"lane_type1": UNKNOWN_TYPE}
    )
    unpivoted = stack_columns(
        lanes,
        ["boro", "lane_type1", "year1"],
        "string",
        keep=["segment_id", "shape_leng"],
    )
    metrics = {
        "lanes": Metric("count"),
        "measured_lanes": Metric("count", "shape_leng"),
        "total_feet": Metric("sum", "shape_leng"),
        "mean_feet": Metric("mean", "shape_leng"),
        "longest_feet": Metric("max", "shape_leng"),
        "longest_segment_id": Metric("argmax", "shape_leng", by="segment_id"),
    }
    summary = aggregate(
        unpivoted.filter(all_not_null("value")), ["column_name", "value"], metrics
    )
    return summary.toDF("dimension", "label", *metrics)


def bus_top_lane_types(
    spark: SparkSession, input_dir: str, count: int = 5
) -> DataFrame:
    """List the most common lane types."""
    lanes = read_table(spark, input_dir, "bus_lanes").fillna(
        {"lane_type1": UNKNOWN_TYPE}
    )
    type_counts = lanes.groupBy("lane_type1").agg(F.count("*").alias("lanes"))
    return sort_page(type_counts, [desc("lanes"), "lane_type1"], count)


def bus_longest_lanes(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """List the longest lane segments."""
    lanes = read_table(spark, input_dir, "bus_lanes").select(
        "segment_id", "street", "boro", "shape_leng"
    )
    lanes_with_length = lanes.filter(all_not_null("shape_leng")).distinct()
    return sort_page(
        lanes_with_length, [desc("shape_leng"), "segment_id", "street", "boro"], count
    )


def bus_lane_length_histogram(
    spark: SparkSession, input_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of lane lengths in feet for each borough, using shared bin edges."""
    return histogram(
        read_table(spark, input_dir, "bus_lanes"), "shape_leng", bins, keys=["boro"]
    ).toDF(
        "boro", "bin", "lower_feet", "upper_feet", "lanes", "cumulative_lanes", "share"
    )


def bus_stop_geohash_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each stop's geohash and grid cell, with the cell's centre and stop count."""
    stops = read_table(spark, input_dir, "bus_timepoints").select(
        "line_no", "latitude", "longitude"
    )
    cells = geohash_cells(stops, "latitude", "longitude")
    return cells.drop("latitude", "longitude").withColumnRenamed(
        "cell_points", "cell_stops"
    )


def bus_stop_geodetic_parse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each stop's surveyed `geodetic` string into numeric coordinates; malformed strings yield nulls."""
    stops = read_table(spark, input_dir, "bus_timepoints").withColumn(
        "position", parse_geodetic("geodetic")
    )
    return stops.select("line_no", "position.*").toDF(
        "line_no", "survey_latitude", "survey_longitude", "altitude_km"
    )
