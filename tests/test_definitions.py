"""Test that every job and report with a SQL definition returns the same rows as that SQL."""

from __future__ import annotations

import inspect
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import headway
from headway.cli import discover_jobs
from headway.definitions import render_sql_definition
from headway.plans.taxi import get_final_trips, run_for_both_fleets
from headway.plans.taxi_rules import build_publishable_trips
from headway.sources.schemas import SCHEMAS
from headway.sources.tables import read_table, table_path
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    run_reference_sql,
    settings,
    write_tables,
)

QUERIES = discover_jobs()
QUERIES_WITH_SQL = sorted(
    path.stem
    for path in Path(headway.__file__).parent.glob("*/sql/*.sql")
    if path.stem in QUERIES
)
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

NON_NULL_COLUMNS = {
    "locationid",
    "trip_uid",
    "service_date",
    "line_no",
    "feed",
    "segment_id",
    "admin_name",
    "country_shape",
}
KEYLESS_TABLES = (
    "yellow_trips",
    "green_trips",
    "fhv_trips",
    "subway_stops",
    "bus_lanes",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_sql_definition(spark, small_dir, small_output, name):
    writes_output = "output_dir" in inspect.signature(QUERIES[name]).parameters
    result = QUERIES[name](
        spark, small_dir, **({"output_dir": small_output} if writes_output else {})
    )
    assert_same_rows(result, run_reference_sql(render_sql_definition(name), small_dir))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert [node for node in UNSCALABLE_NODES if node in plan] == []


@pytest.fixture(scope="module")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    """Copy the tiny dataset with random nulls and skew: one duplicated row makes up a third of each keyless table."""
    rng, tables = random.Random(1), {}
    for name in SCHEMAS:
        rows = pq.read_table(table_path(tiny_dir, name)).to_pylist()
        if name not in ("subway_archives", "subway_stations"):
            rows = [
                {
                    k: v
                    for k, v in row.items()
                    if k in NON_NULL_COLUMNS or rng.random() > 0.03
                }
                for row in rows
            ]
        tables[name] = (
            rows + [rows[7]] * (len(rows) // 2) if name in KEYLESS_TABLES else rows
        )
    return write_tables(tmp_path_factory.mktemp("rough"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "taxi_congestion_hotspots",
        "taxi_dropped_trips",
        "bus_performance_etl",
        "subway_stops_etl",
        "subway_duration_features",
        "fare_percentile_rank",
        "dwell_outlier_rows",
    ],
)
def test_large_input_plans_match_sql_definition_with_nulls_and_skew(
    spark, rough_dir, name
):
    with settings(spark, LARGE_INPUT_CONF):
        assert_same_rows(
            QUERIES[name](spark, rough_dir),
            run_reference_sql(render_sql_definition(name), rough_dir),
        )


def test_unioned_fleets_use_per_fleet_statistics(spark, rough_dir):
    zones = read_table(spark, rough_dir, "taxi_zones")
    expected = run_for_both_fleets(
        spark,
        lambda fleet: build_publishable_trips(
            read_table(spark, rough_dir, fleet.table), zones, fleet
        ),
    )
    assert_same_rows(get_final_trips(spark, rough_dir), expected)


@pytest.mark.parametrize(
    "other",
    [
        {"x": [1.0, 2.001]},
        {"x": [1.0]},
        {"x": [1, 2]},
        {"y": [1.0, 2.0]},
        {"x": [1.0, None]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 2.0]}), pa.table(other))
