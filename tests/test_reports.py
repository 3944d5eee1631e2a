"""Tests for the standard reports on small synthetic datasets, with hand-computed results for ties, nulls and boundaries."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from headway.operators.profiling import missingness_correlation
from headway.plans.bus import locate_routes
from headway.reports import bus, for_hire, subway
from tests.support import sorted_rows, write_tables

# Epoch seconds for Saturday 1 June 2024, 12:00 New York time.
NOON = 1_717_257_600
SATURDAY = date(2024, 6, 1)
MONDAY = date(2024, 6, 3)


@pytest.fixture(scope="module")
def subway_dir(tmp_path_factory) -> str:
    events = [
        ("a", "1N", "2024-06-01", NOON - 1, NOON + 9),
        ("a", "2N", "2024-06-01", NOON, NOON + 30),
        ("b", "1S", "2024-06-01", NOON, NOON + 50),
        ("c", "1N", "2024-06-03", None, None),
        ("c", "9N", "someday", None, None),
    ]
    columns = ("trip_uid", "stop_id", "service_date", "arrival_time", "departure_time")
    borough_by_stop = {"1N": "East", "1S": "East", "2N": "West"}
    return write_tables(
        tmp_path_factory.mktemp("subway"),
        subway_stops=[dict(zip(columns, event)) for event in events],
        subway_stations=[
            {"stop_id": stop_id, "borough": borough}
            for stop_id, borough in borough_by_stop.items()
        ],
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            subway.subway_borough_coverage,
            [
                ("borough", "East", 3, 2, 1),
                ("borough", "West", 1, 1, 1),
                ("distinct", None, 3, 3, 2),
                ("sum", None, 4, 3, 2),
            ],
        ),
        (subway.subway_daily_trips, [(SATURDAY, 2, 3, 1.5), (MONDAY, 1, 1, 1.5)]),
        (
            subway.subway_borough_day_profile,
            [("East", 2, 1.5, 1, 2), ("West", 1, 1, 0, 1)],
        ),
        (
            subway.subway_busiest_stations,
            [(1, "1", "East", "1 (East)", 1.5), (2, "2", "West", "2 (West)", 1)],
        ),
        (
            subway.subway_longest_dwell,
            [
                (1, "1", "East", "1 (East)", 3, 30),
                (2, "2", "West", "2 (West)", 1, 30),
                (3, "9", None, None, 1, 30),
            ],
        ),
        (
            subway.subway_longest_dwell_platforms,
            [
                (1, "1S", 1, 50, "East"),
                (2, "2N", 1, 30, "West"),
                (3, "9N", 1, 30, None),
                (4, "1N", 2, 20, "East"),
            ],
        ),
        (subway.subway_dwell_by_hour, [(-1, 5, 30), (11, 1, 10), (12, 2, 40)]),
        (
            subway.time_dimension,
            [(SATURDAY, 11, "AM", 6, 2), (SATURDAY, 12, "PM", 6, 2)],
        ),
    ],
)
def test_subway_reports(spark, subway_dir, report, expected):
    assert sorted_rows(report(spark, subway_dir)) == expected


def test_longest_bus_lane_breaks_ties_by_lowest_segment_id(spark, tmp_path):
    lanes = [
        {"segment_id": segment_id, "shape_leng": feet}
        for segment_id, feet in ((3, 40.0), (2, 40.0), (1, None), (4, 10.0))
    ]
    report_df = bus.bus_lane_report(spark, write_tables(tmp_path, bus_lanes=lanes))
    assert sorted_rows(report_df) == [("lane_type1", "Unknown", 4, 3, 90, 30, 40, 2)]


@pytest.fixture(scope="module")
def rides_dir(tmp_path_factory) -> str:
    def make_trip(zone_id, hour, fare, shared_flag="N"):
        pickup_time = datetime(2024, 6, 1, hour)
        trip_fields = dict.fromkeys(
            ("request_datetime", "on_scene_datetime", "pickup_datetime"), pickup_time
        )
        trip_fields |= {
            "dropoff_datetime": pickup_time + timedelta(minutes=10),
            "trip_time": 600,
            "trip_miles": 2.0,
        }
        shared_ride_flags = dict.fromkeys(
            ("shared_request_flag", "shared_match_flag"), shared_flag
        )
        return {
            **trip_fields,
            **shared_ride_flags,
            "pulocationid": zone_id,
            "base_passenger_fare": fare,
        }

    square = [
        [
            [
                {"x": 1e6 + x, "y": 2e5 + y}
                for x, y in ((0, 0), (9, 0), (9, 9), (0, 9), (0, 0))
            ]
        ]
    ]
    zones = [
        {"locationid": zone_id, "borough": borough, "zone_shape": square}
        for zone_id, borough in ((1, "West"), (2, "East"))
    ]
    trips = (
        [make_trip(1, 8, 10.0)] * 50
        + [make_trip(2, 9, 10.0)] * 49
        + [make_trip(264, 9, 210.0, "Y")]
    )
    return write_tables(
        tmp_path_factory.mktemp("rides"), fhv_trips=trips, taxi_zones=zones
    )


def test_hourly_pickup_density_requires_fifty_geolocated_pickups(spark, rides_dir):
    density = sorted_rows(
        for_hire.fhv_pickup_density(spark, rides_dir),
        "pickup_hour",
        "pulocationid",
        "pickups",
        "weight",
    )
    assert density == [(-1, 1, 50, 50 / 99), (-1, 2, 49, 49 / 99), (8, 1, 50, 1)]


def test_most_expensive_borough_excludes_unknown_and_breaks_ties_by_name(
    spark, rides_dir
):
    kpi_columns = (
        "trips",
        "mean_fare_per_mile",
        "median_fare_per_mile",
        "max_minutes",
        "shared_pct",
        "dearest_borough",
    )
    assert sorted_rows(for_hire.fhv_kpis(spark, rides_dir), *kpi_columns) == [
        (100, 6, 5, 10, 1, "East")
    ]
    top_zones_df = for_hire.fhv_top_pickup_zones(spark, rides_dir, count=2)
    assert sorted_rows(top_zones_df, "place", "pu_borough", "trips") == [
        (1, "West", 50),
        (2, "East", 49),
    ]


def test_missingness_correlation_excludes_columns_without_nulls(table):
    df = table([(None, None, 1, 1), (1, 1, None, 1)], "a int, b int, c int, full int")
    assert sorted_rows(missingness_correlation(df)) == [
        ("a", "b", 1, 1),
        ("a", "c", 0, -1),
        ("b", "c", 0, -1),
    ]


def test_locate_routes_averages_coordinates_of_geolocated_stops(table):
    stops = [
        (1, "B1", None, -70.0, "unlocated"),
        (2, "B1", 40.0, -74.0, None),
        (4, "B1", 40.0, -74.0, "a later line"),
        (3, "B1", 43.0, -71.0, "the first line"),
        (5, "b1", 0.0, 0.0, None),
        (6, None, 1.0, 1.0, "no route"),
        (7, "B2", 1.0, None, "unlocated"),
    ]
    timepoints_df = table(
        stops,
        "line_no long, route_id string, latitude double, longitude double, georeference string",
    )
    assert sorted_rows(locate_routes(timepoints_df)) == [
        ("B1", 3, 41.0, -73.0, "the first line"),
        ("b1", 1, 0.0, 0.0, None),
    ]
