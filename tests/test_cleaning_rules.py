"""Test the cleaning rules for each record type with hand-computed boundary cases."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from headway.ml.for_hire import build_model_features
from headway.operators.profiling import count_missing
from headway.plans import bus, bus_lanes, for_hire, subway, taxi_rules
from headway.plans.taxi_rules import GREEN, YELLOW
from headway.scratch import materialize
from headway.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, sorted_rows

NOON = datetime(2024, 6, 1, 12)


@pytest.fixture
def raw(table):
    """Build a raw table from default values and per-row overrides; unspecified columns are null."""

    def build(name, overrides, **defaults):
        schema = SCHEMAS[name]
        return table(
            [
                [(defaults | row).get(column) for column in schema.names]
                for row in overrides
            ],
            schema,
        )

    return build


@pytest.fixture
def zones(raw):
    return raw(
        "taxi_zones",
        [{"locationid": 1, "borough": "North"}, {"locationid": 264, "borough": "?"}],
    )


@pytest.fixture
def metered(raw):
    """Build raw taxi trips for a fleet, using `vendorid` as the row index."""

    def build(fleet, overrides):
        defaults = dict.fromkeys(fleet.charges, 0.0) | {
            "fare_amount": 10.0,
            "total_amount": 10.0,
            "trip_distance": 1.0,
        }
        defaults |= {
            fleet.pickup: NOON,
            fleet.dropoff: NOON + timedelta(hours=1),
            "pulocationid": 1,
            "dolocationid": 2,
        }
        return raw(
            fleet.table,
            [{"vendorid": i, **row} for i, row in enumerate(overrides)],
            **defaults,
        )

    return build


@pytest.fixture
def cleaned(metered, zones):
    """Return each trip's cleaned value for a column, or "dropped" if the trip was filtered out."""

    def run(fleet, column, overrides):
        values_by_id = dict(
            sorted_rows(
                taxi_rules.clean_trips(metered(fleet, overrides), zones, fleet),
                "vendorid",
                column,
            )
        )
        return [values_by_id.get(i, "dropped") for i in range(len(overrides))]

    return run


def test_zero_and_negative_fare_rules(cleaned):
    zero_fares = [{"fare_amount": 0.0, "payment_type": code} for code in (3, 1, None)]
    negative_fares = [
        {"fare_amount": -10.1, "mta_tax": -0.2, "total_amount": total}
        for total in (-10.3, -10.31, 10.3)
    ]
    null_tip = {**negative_fares[0], "tip_amount": None}
    totals = cleaned(
        YELLOW,
        "total_amount",
        [*zero_fares, *negative_fares, null_tip, {"fare_amount": None}],
    )
    assert totals == [
        10,
        "dropped",
        "dropped",
        10.3,
        "dropped",
        "dropped",
        "dropped",
        10,
    ]


def test_imputes_zero_distance_with_route_median_of_valid_trips(cleaned):
    routes = [(2, 2.0), (2, 4.0), (2, 0.0), (3, 0.0), (1, 0.0), (None, 0.0)]
    trips = [{"dolocationid": zone, "trip_distance": miles} for zone, miles in routes]
    invalid_trip = {"trip_distance": 90.0, "fare_amount": 0.0}
    assert cleaned(GREEN, "trip_distance", [*trips, invalid_trip]) == [
        2,
        4,
        3,
        "dropped",
        0,
        0,
        "dropped",
    ]


def test_date_cutoff_applies_only_to_yellow_and_special_zones_get_fixed_labels(cleaned):
    before_cutoff = datetime(2023, 12, 31, 23, 59, 59)
    zone_trips = [{"pulocationid": zone} for zone in (264, 265, 999)]
    labels = cleaned(
        YELLOW,
        "pu_borough",
        [{YELLOW.pickup: before_cutoff}, {YELLOW.pickup: None}, *zone_trips],
    )
    assert labels == ["dropped", "North", "Undefined", "Outside NYC", None]
    assert cleaned(GREEN, "pu_borough", [{GREEN.pickup: before_cutoff}]) == ["North"]


def test_repairs_route_surcharge_and_airport_fee(metered):
    zone_fees = [(2, 2.5), (2, 0.0), (2, None), (3, 2.75), (None, 2.5), (None, None)]
    trips = metered(
        YELLOW,
        [
            {"dolocationid": zone, "congestion_surcharge": fee}
            for zone, fee in zone_fees
        ],
    )
    repaired = sorted_rows(
        taxi_rules.repair_route_surcharge(trips, trips),
        "vendorid",
        "congestion_surcharge",
    )
    assert [fee for _, fee in repaired] == [2.5, 2.5, 2.5, 0, 2.5, 0]

    zone_fees = [
        (132, None),
        (138, -1.75),
        (132, 1.25),
        (132, 0.0),
        (1, 1.75),
        (None, 1.25),
    ]
    trips = metered(
        YELLOW, [{"pulocationid": zone, "airport_fee": fee} for zone, fee in zone_fees]
    )
    repaired = sorted_rows(
        taxi_rules.repair_airport_fee(trips), "vendorid", "airport_fee"
    )
    assert [fee for _, fee in repaired] == [1.75, 1.75, 1.75, 0, 1.75, 0]


def test_congestion_flag_uses_absolute_and_zone_hour_speed_thresholds(metered):
    speeds_by_zone = {
        1: [9, 10, 20, 20, 20],
        2: [4, 5, 6],
        3: [70, 71, 200, 200, 200],
        None: [4, 6, 90, 90, 90],
    }
    trips = [
        {"pulocationid": zone, "trip_distance": mph}
        for zone, speeds in speeds_by_zone.items()
        for mph in speeds
    ]
    features = taxi_rules.add_features(metered(YELLOW, trips), YELLOW)
    congested = sorted_rows(
        features.filter("is_congestion"), "pulocationid", "average_speed"
    )
    assert congested == [(1, 9), (2, 4), (3, 70), (None, 4)]
    assert features.filter("is_congestion IS NULL").isEmpty()


def test_rejected_trips_report_raw_values_and_first_reason(metered):
    invalid_trip = {"vendorid": 9, "fare_amount": -0.5, "total_amount": -0.5}
    stale_trip = {YELLOW.pickup: datetime(2009, 1, 1), "fare_amount": 0.0}
    rejected = taxi_rules.get_rejected_trips(
        metered(YELLOW, [{}, {}, invalid_trip, invalid_trip, invalid_trip, stale_trip]),
        YELLOW,
    )
    expected = [
        ("before_2024", 0),
        ("duplicate", -0.5),
        ("duplicate", -0.5),
        ("extreme", -0.5),
    ]
    assert sorted_rows(rejected, "reason", "fare_amount") == expected


def test_for_hire_rules(raw, zones):
    defaults = {
        "request_datetime": NOON,
        "pickup_datetime": NOON,
        "dropoff_datetime": NOON + timedelta(seconds=600),
    }
    defaults |= {"trip_time": 900, "trip_miles": 2.0}
    waits = [
        {"on_scene_datetime": NOON + timedelta(seconds=wait), "trip_time": 901}
        for wait in (0, 60, 121, 1800)
    ]
    negative_fare = {
        "base_passenger_fare": -5.0,
        "tolls": 1.0,
        "bcf": 2.0,
        "driver_pay": -1.0,
        "tips": 2.0,
    }
    short_trips = [
        {"trip_miles": 0.05, **negative_fare},
        {"trip_miles": 0.0, "base_passenger_fare": 0.0},
    ]
    result = for_hire.clean_trips(
        raw(
            "fhv_trips",
            [*waits, {"trip_time": None}, negative_fare, *short_trips],
            **defaults,
        ),
        zones,
    )

    amounts = sorted_rows(
        result,
        "base_passenger_fare",
        "driver_pay",
        "fare_per_mile",
        "total_fare_components",
    )
    assert amounts == [(0, None, None, 0), (3, 5, 1.5, 6)]
    imputed_time = NOON + timedelta(seconds=90.5)
    assert sorted_rows(result, "trip_miles", "on_scene_datetime", "is_congested") == [
        (0, imputed_time, True),
        (2, imputed_time, False),
    ]


def test_imputes_missing_dwell_with_mean_of_positive_values(raw):
    stops = raw(
        "subway_stops",
        [{"departure_time": time} for time in (130, 160, 100, None, 95)],
        arrival_time=100,
    )
    assert sorted_rows(subway.with_dwell(stops), "stop_duration_seconds") == [
        (-5,),
        (30,),
        (45,),
        (45,),
        (60,),
    ]
    zero_dwell_stops = stops.filter("departure_time = 100")
    for default in (0.0, None):
        assert sorted_rows(
            subway.with_dwell(zero_dwell_stops, default), "stop_duration_seconds"
        ) == [(default,)]


def test_run_spans_use_local_time(raw):
    dst_transition_rows = [
        {"arrival_time": time, "departure_time": time}
        for time in (1730613540, 1730613660)
    ]
    stops = raw("subway_stops", dst_transition_rows, trip_uid="a")
    assert sorted_rows(subway.run_spans(stops)) == [
        ("a", 2, datetime(2024, 11, 3, 1, 1), datetime(2024, 11, 3, 1, 59))
    ]


def test_bus_feed_join_fans_out_and_null_keys_do_not_match(raw, either_plan):
    feeds = [{"feed": feed} for feed in ["journeys", *["waits"] * 2, *["speeds"] * 3]]
    feeds += [{"feed": feed, "trip_type": None} for feed in ("journeys", "waits")]
    feeds += [{"feed": "journeys", "borough": None}]
    rows = [{"line_no": i, **feed} for i, feed in enumerate(feeds)]
    merged = bus.merge_feeds(
        raw("bus_facts", rows, **dict.fromkeys(bus.REPORT_KEYS, "x"))
    )
    combinations = [(0, wait, speed, None) for wait in (1, 2) for speed in (3, 4, 5)]
    assert sorted_rows(merged, *bus.FEED_LINE_COLUMNS.values()) == [
        *combinations,
        (6, None, None, None),
    ]


def test_bus_match_month_and_keep_imputed_schedules_options(raw):
    months = [date(2024, 1, 1), date(2024, 2, 1)]
    rows = [{"feed": "journeys", "report_month": month} for month in months]
    rows += [
        {
            "feed": "service",
            "report_month": months[0],
            "scheduled_number_of_buses": 40.0,
        }
    ]
    merged = bus.merge_feeds(
        raw("bus_facts", rows, **dict.fromkeys(bus.REPORT_KEYS, "x")), match_month=True
    )
    imputed = materialize(bus.impute_measures(materialize(merged)))
    stops = raw(
        "bus_timepoints",
        [{"line_no": 1}],
        route_id="x",
        latitude=1.0,
        longitude=1.0,
        georeference="here",
    )
    for keep_imputed, expected_months in ((False, months[:1]), (True, months)):
        reports = bus.clean_reports(imputed, stops, keep_imputed_schedules=keep_imputed)
        assert sorted_rows(reports, "report_month", "scheduled_bus_trips") == [
            (month, 40) for month in expected_months
        ]


def test_reports_measures_still_null_after_imputation(raw):
    rows = [{"feed": "journeys"}, {"feed": "waits", "wait_assessment": 0.5}]
    merged = bus.merge_feeds(
        raw("bus_facts", rows, **dict.fromkeys(bus.REPORT_KEYS, "x"))
    )
    null_counts = bus.report_remaining_nulls(bus.impute_measures(merged))
    assert null_counts == dict.fromkeys(
        [*bus.MEDIAN_IMPUTED_COLUMNS, "average_speed"], 1
    )


def test_bus_scores_cap_service_and_propagate_nulls(table):
    schema = (
        "wait_assessment double, service_delivered double, report_month date, "
        + ", ".join(
            f"{name} double"
            for name in (
                "scheduled_bus_trips",
                "actual_bus_trips",
                "additional_travel_time",
            )
        )
    )
    reports = table(
        [
            (*pair, *[None] * 4)
            for pair in ((0.8, 1.1), (0.5, 0.5), (0.8, None), (78.5, 1.0))
        ],
        schema,
    )
    scores = sorted_rows(
        bus.add_scores(reports),
        "performance_index",
        "performance_level",
        "under_service_flag",
    )
    assert scores == [
        (0.5, "Low", 1),
        (0.9, "Excellent", 0),
        (39.75, None, 0),
        (None, None, 0),
    ]


def test_deduplicates_lanes_after_normalization(raw):
    defaults = dict.fromkeys(bus_lanes.REQUIRED_COLUMNS, "x")
    defaults |= {"lane_hours": "7AM-7PM", "lane_type1": "Curb", "lane_width": "Dual"}
    spelling_variants = [
        {"lane_days": "7 Days/Week", "lane_width": "Double"},
        {"lane_days": "All Days", "sbs_route2": "B1"},
    ]
    incomplete = [{"lane_hours": "7:30am-9am"}, {"lane_type1": None}, {"trafdir": None}]
    lanes = bus_lanes.clean_lanes(
        raw("bus_lanes", spelling_variants + incomplete, **defaults)
    )
    actual = sorted_rows(
        lanes, "lane_days", "lane_width", "lane_type2", "lane_color", "hours_24"
    )
    assert actual == [("all days", "Dual", "Curb", "Red", "07:00-19:00")]


def test_outlier_trimming_keeps_99th_percentile_and_makes_extra_positive(metered):
    trips = [
        {"fare_amount": 10.0 + i, "extra": -0.5 if i == 99 else None}
        for i in range(101)
    ]
    trimmed = taxi_rules.trim_extremes(
        taxi_rules.add_features(metered(YELLOW, trips), YELLOW)
    )
    assert sorted_rows(trimmed.filter("fare_amount > 107"), "fare_amount", "extra") == [
        (108, None),
        (109, 0.5),
    ]


def test_coalesces_stop_times_and_drops_rows_missing_both(raw):
    times = [(1, 2), (3, None), (None, 4), (None, None)]
    stops = raw(
        "subway_stops",
        [
            {"arrival_time": arrival, "departure_time": departure}
            for arrival, departure in times
        ],
    )
    assert sorted_rows(
        subway.cross_fill_times(stops), "arrival_time", "departure_time"
    ) == [(1, 2), (3, 3), (4, 4)]


def test_rollup_filter_requires_exact_match(raw):
    keys = [
        ("a", "Systemwide", "x"),
        ("b", "x", "Systemwide"),
        ("Systemwide", "x", "x"),
        ("c", "systemwide", "x"),
    ]
    rows = [
        {**dict(zip(bus.ROUTE_GROUP_KEYS, key)), "feed": feed}
        for key in keys
        for feed in ("journeys", "service")
    ]
    merged = bus.merge_feeds(
        raw("bus_facts", rows, day_period="Peak", scheduled_number_of_buses=4.0)
    )
    stop_defaults = {
        "line_no": 1,
        "latitude": 1.0,
        "longitude": 1.0,
        "georeference": "here",
    }
    stops = raw(
        "bus_timepoints", [{"route_id": key[0]} for key in keys], **stop_defaults
    )
    assert sorted_rows(
        bus.clean_reports(merged.withColumn("missing_service_info", lit(0)), stops),
        "route_id",
    ) == [("c",)]


def test_weighted_deduplicated_feeds_match_full_merge_reports_and_null_counts(raw):
    rng = random.Random(5)
    choices = {
        name: [None, 1.0, 2.0, 5.0]
        for names in bus.FEED_MEASURES.values()
        for name in names
    }
    choices |= {
        "feed": list(bus.FEED_MEASURES),
        "report_month": [None, date(2024, 1, 1), date(2024, 2, 1)],
    }
    choices |= {
        "route_id": "aaaaaaaaabcd",
        "trip_type": [*"xxxxxx", None],
        "day_period": [*"ppppq", None],
    }
    rows = [
        {"line_no": i, **{name: rng.choice(values) for name, values in choices.items()}}
        for i in range(150)
    ]
    facts = materialize(raw("bus_facts", rows, borough="x"))
    stop_defaults = {
        "line_no": 1,
        "latitude": 1.0,
        "longitude": 1.0,
        "georeference": "here",
    }
    stops = raw(
        "bus_timepoints", [{"route_id": route} for route in "abcd"], **stop_defaults
    )

    full_merge = materialize(bus.merge_feeds(facts))
    deduplicated = materialize(bus.merge_feeds(bus.first_lines(facts)))
    assert full_merge.count() > 100 * deduplicated.count()
    reports = bus.clean_reports(
        bus.impute_measures(deduplicated, bus.merged_statistics(facts)), stops
    )
    assert_same_rows(reports, bus.clean_reports(bus.impute_measures(full_merge), stops))
    assert_same_rows(
        bus.count_merged_nulls(facts),
        count_missing(full_merge.drop(*bus.FEED_LINE_COLUMNS.values())),
    )


def test_for_hire_features_require_complete_trips_within_exclusive_bounds(raw):
    schema = SCHEMAS["fhv_trips"]
    defaults = {
        field.name: {"double": 1.0, "string": "N"}.get(field.dataType.simpleString())
        for field in schema
    }
    defaults |= dict.fromkeys(
        ("request_datetime", "on_scene_datetime"), NOON - timedelta(seconds=90)
    )
    defaults |= {
        "pickup_datetime": NOON,
        "dropoff_datetime": NOON + timedelta(hours=1),
        "trip_time": 3600,
    }
    defaults |= {"hvfhs_license_num": "HV0003", "pulocationid": 1, "dolocationid": 1}
    trips = [{"base_passenger_fare": fare} for fare in (0.0, 49.99, 50.0)] + [
        {"wav_match_flag": None}
    ]
    trips += [{"trip_miles": miles} for miles in (79.9, 80.0)]
    zone_lookup = raw("taxi_zones", [{"locationid": 1, "zone_name": "Dock"}])
    features = build_model_features(
        for_hire.clean_trips(raw("fhv_trips", trips, **defaults), zone_lookup)
    )
    actual = sorted_rows(
        features,
        "trip_miles",
        "base_passenger_fare",
        "zone_pair",
        "pickup_bucket",
        "time_to_pickup",
    )
    assert actual == [
        (1, 49.99, "Dock_Dock", "Morning", 90),
        (79.9, 1, "Dock_Dock", "Morning", 90),
    ]
