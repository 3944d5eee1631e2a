"""Tests for sampling, deduplication and row replication."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id
from headway.operators.duplicates import dedup_by_key, repeat_rows
from headway.plans.subway import subway_stratified_sample
from headway.reports.for_hire import fhv_random_sample
from headway.sources.store import TableStore
from headway.sources.tables import read_table
from tests.support import LARGE_INPUT_CONF, sorted_rows, settings

# A third of the rows are duplicates of one row; two others differ only in which column is null.
ROWS = [(0, 0)] * 400 + [(None, 1), (1, None)] + [(i, i % 4) for i in range(2, 800)]


@pytest.fixture
def rows(table):
    return table(ROWS, "id int, kind int")


def test_repeat_rows_distributes_hot_key_across_partitions(spark, table):
    with settings(spark, LARGE_INPUT_CONF):
        repeated_df = repeat_rows(
            table([("hot", 101), ("one", 1), ("none", 0)], "x string, n bigint"), "n"
        )
        actual = sorted_rows(
            repeated_df.withColumn("task", spark_partition_id()), "x", "copy_no", "task"
        )
    assert [row[:2] for row in actual] == [
        ("hot", copy_no) for copy_no in range(1, 102)
    ] + [("one", 1)]
    assert len({partition_id for x, _, partition_id in actual if x == "hot"}) > 1


@pytest.mark.parametrize(
    ("keep", "kept"),
    [("first", ["a1", "b", "n1"]), ("last", ["a2", "b", "n2"]), ("none", ["b"])],
)
def test_dedup_by_key_applies_keep_strategy(table, keep, kept):
    records = [
        ("a2", "a", 2),
        ("a1", "a", 1),
        ("b", "b", None),
        ("n2", None, 9),
        ("n1", None, 8),
    ]
    deduped_df = dedup_by_key(
        table(records, "name string, key string, line int"), ["key"], ["line"], keep
    )
    assert sorted_rows(deduped_df) == sorted(
        record for record in records if record[0] in kept
    )


def test_fhv_random_sample_is_representative_ten_percent_subset(spark, small_dir):
    population = sorted_rows(read_table(spark, small_dir, "fhv_trips"))
    sample = sorted_rows(fhv_random_sample(spark, small_dir))
    assert len(sample) == len(population) // 10
    assert Counter(sample) <= Counter(population)
    population_share, sample_share = (
        sum(row[6] == 132 for row in trips) / len(trips)
        for trips in (population, sample)
    )
    assert sample_share == pytest.approx(
        population_share, abs=2 / math.sqrt(len(sample))
    )


def test_subway_stratified_sample_contains_complete_trips_from_each_date(
    spark, small_dir, tmp_path
):
    report = sorted_rows(subway_stratified_sample(spark, small_dir, str(tmp_path)))
    trip_dates = dict(
        sorted_rows(
            read_table(spark, small_dir, "subway_trips"), "trip_uid", "service_date"
        )
    )
    stops = sorted_rows(
        read_table(spark, small_dir, "subway_stops"), "trip_uid", "stop_id"
    )
    borough_by_stop = dict(
        sorted_rows(
            read_table(spark, small_dir, "subway_stations"), "stop_id", "borough"
        )
    )

    quotas = {
        day: round(Fraction(n * (len(trip_dates) // 5), len(trip_dates)))
        for day, n in Counter(trip_dates.values()).items()
    }
    assert [row[:2] for row in report] == sorted(
        (day, i + 1) for day, quota in quotas.items() for i in range(quota)
    )
    for day, _, trip_uid, stop_events, borough_count in report:
        trip_boroughs = [
            borough_by_stop.get(stop_id) for uid, stop_id in stops if uid == trip_uid
        ]
        assert (
            trip_dates[trip_uid],
            len(trip_boroughs),
            len(set(trip_boroughs) - {None}),
        ) == (day, stop_events, borough_count)
    sampled_trip_uids = {row[2] for row in report}
    sampled_stops_df = TableStore(spark, f"{tmp_path}/stages").read(
        "subway_stops_sample"
    )
    assert sorted_rows(sampled_stops_df, "trip_uid", "stop_id") == [
        stop for stop in stops if stop[0] in sampled_trip_uids
    ]
