"""Tests for predicate pushdown, partition pruning and file layout."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from headway.dashboard import charts, trends
from headway.dashboard.filters import TimeRange
from headway.dashboard.request import ChartRequest, run_chart
from headway.operators.aggregates import Metric
from headway.plans.bus import convert_feeds, feed_schema
from headway.plans.job import Job
from headway.sources.store import TableStore
from headway.sources.tables import read_table
from tests.support import physical_plan, sorted_rows, settings, write_tables


def get_scan_filters(df, filter_type: str) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return " ".join(
            re.findall(
                rf"{filter_type}: \[(.*?)\], (?:PushedFilters|ReadSchema)",
                physical_plan(df),
            )
        )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (charts.adhoc_sql_top_flows, "GreaterThanOrEqual(fare_amount,1.0)"),
        (charts.chart_metric_query, "GreaterThanOrEqual(trip_miles,1.0)"),
        (charts.zone_fare_statistics, "IsNotNull(base_passenger_fare)"),
        (trends.resample_zone_miles, "GreaterThan(trip_miles,0.0)"),
    ],
)
def test_predicates_on_double_columns_are_pushed_down(spark, tiny_dir, query, pushed):
    assert pushed in get_scan_filters(query(spark, tiny_dir), "PushedFilters")


def test_nan_is_treated_as_null_with_predicate_pushdown(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, fhv_trips=[{"tips": tips} for tips in (0.0, 2.0, math.nan, None)]
    )
    assert sorted_rows(
        read_table(spark, input_dir, "fhv_trips", where=col("tips") > 1), "tips"
    ) == [(2.0,)]


def test_time_range_prunes_month_partitions_of_published_table(spark, table, tmp_path):
    timestamps = [
        datetime(2024, 1, 31),
        datetime(2024, 2, 9),
        datetime(2024, 2, 10),
        datetime(2024, 3, 1, 5),
        None,
    ]
    job = Job(spark, str(tmp_path))
    assert sorted_rows(
        job.publish(
            "rides", table(zip(timestamps), "at timestamp_ntz"), by_month_of="at"
        )
    ) == list(zip(timestamps))
    time_range = TimeRange(datetime(2024, 2, 10), datetime(2024, 3, 1, 6))
    request = ChartRequest(
        {"rides": Metric("count")}, time_column="at", time_ranges={"weeks": time_range}
    )
    chart_df = run_chart(job.warehouse.read("rides"), request)
    assert re.search(
        r"at_month#\d+ >= 2024-02-01.*at_month#\d+ <= 2024-03-01",
        get_scan_filters(chart_df, "PartitionFilters"),
    )
    assert sorted_rows(chart_df) == [("weeks", 2)]


def test_files_per_month_partition_scale_with_data_size_not_task_count(spark, tmp_path):
    timestamp_expr = "make_timestamp_ntz(2024, if(id % 100 = 0, 1 + id % 3, 7), 1 + id % 28, 0, 0, 0) AS at"
    rides_df = spark.range(0, 60_000, numPartitions=24).selectExpr(
        timestamp_expr, "md5(string(id)) AS filler"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "600k"}):
        published_df = Job(spark, str(tmp_path)).publish(
            "rides", rides_df, by_month_of="at"
        )
    file_counts = Counter(
        re.search(r"at_month=2024-(\d+)", file)[1] for file in published_df.inputFiles()
    )
    assert 2 <= file_counts.pop("07") <= 6 and file_counts == {
        "01": 1,
        "02": 1,
        "03": 1,
    }
    assert published_df.count() == 60_000


@pytest.mark.parametrize("route", ["a, quoted", "a\nline break"])
def test_csv_is_split_into_partitions_unless_multiline(spark, tmp_path, route):
    csv_path = tmp_path / "waits.csv"
    csv_body = "".join(f'\n{n},"{route}",b,c,d,,0.5' for n in range(2000))
    csv_path.write_text(",".join(feed_schema("waits").names) + csv_body)
    store = TableStore(spark, f"{tmp_path}/out")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        convert_feeds({"waits": str(csv_path)}, store)
    assert (len(store.read("waits").inputFiles()) > 1) == ("\n" not in route)
    assert sorted_rows(store.read("waits"), "line_no", "route_id") == [
        (n, route) for n in range(2000)
    ]
