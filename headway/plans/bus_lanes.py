"""Bus lane ETL, plus the schedule and vertex tables derived from the same lane inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    posexplode,
    replace,
    size,
    transform,
)

from headway.functions.columns import all_not_null, recode
from headway.functions.text import parse_operating_windows
from headway.operators.joins import lookup_join
from headway.operators.reshape import filter_without_pushdown
from headway.operators.spatial import line_vertices
from headway.plans.job import Job
from headway.sources.delimited import LOSSLESS_DIALECT, read_csv, write_csv
from headway.sources.store import Warehouse
from headway.sources.tables import read_table

# Maps alternative lane width labels to their canonical values.
WIDTH_SYNONYMS = {
    "Double": "Dual",
    "Contra Flow": "Dual",
    "Contra flow": "Dual",
    "Left-Turn Bay": "Left-Turn",
}
# Default values for null fields.
DEFAULTS = {"lane_width": "Single", "lane_color": "Red", "sbs_route1": "Unknown"}
REQUIRED_COLUMNS = ("trafdir", "rw_type", "lane_hours", "lane_days", "last_updat")


def parse_hours(lanes: DataFrame) -> DataFrame:
    """Parse each distinct `lane_hours` value into `windows`, dropping values that yield none.

    The column has low cardinality, so deduplicating first avoids repeated parsing.
    """
    distinct_hours = lanes.select("lane_hours").distinct()
    return filter_without_pushdown(
        distinct_hours.withColumn("windows", parse_operating_windows("lane_hours")),
        size("windows") > 0,
    )


def clean_lanes(raw: DataFrame) -> DataFrame:
    """Standardise days, hours and widths, then drop incomplete and duplicate rows."""
    standardised = raw.drop("sbs_route2", "sbs_route3").withColumns(
        {
            "lane_days": replace(
                lower("lane_days"), lit("7 days/week"), lit("all days")
            ),
            "lane_width": recode(
                "lane_width", WIDTH_SYNONYMS, otherwise=col("lane_width")
            ),
            "lane_type2": coalesce("lane_type2", "lane_type1"),
        }
    )
    valid_df = standardised.filter(
        all_not_null(*REQUIRED_COLUMNS, "lane_type2")
    ).fillna(DEFAULTS)
    time_ranges = transform(
        "windows",
        lambda window: concat_ws("-", window["start_time"], window["end_time"]),
    )
    schedules = parse_hours(raw).select(
        "lane_hours", array_join(time_ranges, "/").alias("hours_24")
    )
    return lookup_join(valid_df, schedules, ["lane_hours"], "inner").distinct()


def bus_lanes_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean the bus lanes, export them as CSV, and publish the export as the warehouse table `bus_lanes`."""
    job = Job(spark, output_dir, warehouse)
    cleaned = clean_lanes(job.read(input_dir, "bus_lanes"))
    csv_dir = job.save("bus_lanes_csv", lambda path: write_csv(cleaned, path))
    return job.publish(
        "bus_lanes", read_csv(spark, csv_dir, cleaned.schema, LOSSLESS_DIALECT)
    )


def bus_lane_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return lane operating hours, with one row per segment, `lane_hours` value and time window."""
    lanes = read_table(spark, input_dir, "bus_lanes").select("segment_id", "lane_hours")
    schedules = lookup_join(
        lanes.distinct(), parse_hours(lanes), ["lane_hours"], "inner"
    )
    windows = schedules.select("*", posexplode("windows").alias("position", "window"))
    return windows.select(
        *lanes.columns, (col("position") + 1).alias("window_no"), "window.*"
    )


def bus_lane_vertices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the vertices of each lane's geometry, indexed in order along the line."""
    shapes = (
        read_table(spark, input_dir, "bus_lanes")
        .select("segment_id", "the_geom")
        .distinct()
    )
    return line_vertices(shapes, "the_geom", ["segment_id"]).withColumnsRenamed(
        {"x": "longitude", "y": "latitude"}
    )
