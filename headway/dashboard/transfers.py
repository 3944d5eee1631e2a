"""Import and export jobs for the dashboard warehouse: CSV uploads, load modes and formula-escaped exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import StructType

from headway.dashboard.charts import TRIPS_AND_REVENUE
from headway.functions.columns import holds
from headway.functions.times import timestamp_ntz_literal
from headway.operators.aggregates import aggregate
from headway.plans.job import Job
from headway.sources.delimited import DEFAULT_DIALECT, Dialect, read_csv, write_csv
from headway.sources.store import TableExistsError, Warehouse

log = logging.getLogger(__name__)


def import_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    warehouse: Warehouse,
    table: str,
    dialect: Dialect = DEFAULT_DIALECT,
    mode: str = "fail",
) -> DataFrame:
    """Load the columns in `schema` from an uploaded CSV into a warehouse table, and return that table."""
    warehouse.load(table, read_csv(spark, path, schema, dialect), mode)
    return warehouse.read(table)


def bus_lanes_safe_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the bus lanes to CSV with spreadsheet formulas escaped, and read back the exported values."""
    job = Job(spark, output_dir)
    lanes = job.read(input_dir, "bus_lanes")
    export_dir = job.save(
        "bus_lanes_export", lambda path: write_csv(lanes, path, escape_formulas=True)
    )
    return read_csv(
        spark,
        export_dir,
        lanes.select(
            "segment_id", "street", "facility", "lane_hours", "shape_leng"
        ).schema,
    )


def warehouse_load_modes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
    table: str = "load_trial",
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Smoke-test a warehouse's three load modes with the raw yellow trips, before using it in a job.

    Creates the table, overwrites it with the trips before `cutoff`, appends the rest, then checks that a load
    in "fail" mode is rejected. Returns the table's daily trips and revenue, which should match the input's.
    """
    job = Job(spark, output_dir, warehouse)
    trips = job.read(input_dir, "yellow_trips")
    is_before_cutoff = col("tpep_pickup_datetime") < timestamp_ntz_literal(cutoff)
    job.warehouse.load(table, trips, "replace")
    job.warehouse.load(table, trips.filter(is_before_cutoff), "replace")
    job.warehouse.load(table, trips.filter(~holds(is_before_cutoff)), "append")
    try:
        job.warehouse.load(table, trips, "fail")
    except TableExistsError as exc:
        log.error("load refused: %s", exc)
    else:
        raise RuntimeError(f"the warehouse loaded {table} although it exists")
    loaded_df = job.warehouse.read(table).withColumn(
        "pickup_date", to_date("tpep_pickup_datetime")
    )
    return aggregate(loaded_df, ["pickup_date"], TRIPS_AND_REVENUE)
