"""Test column expressions against hand-computed values."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, left, lit

from headway.functions import columns, geo, numbers, text, times
from headway.plans.zones import STATE_PLANE


@pytest.fixture
def evaluate(table):
    def run(expression, data_type, values):
        return (
            table([(value,) for value in values], f"x {data_type}")
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return run


def test_bucketize_includes_upper_bound(evaluate):
    buckets = columns.bucketize("x", (0, 2, 7, math.inf), ("short", "medium", "long"))
    actual = evaluate(buckets, "double", [0, 2, 2.01, 7, 7.01, -1, None])
    assert actual == ["short", "short", "medium", "medium", "long", None, None]
    assert evaluate(
        columns.bucketize("x", (0, 1), ["a"], include_lowest=False), "double", [0, 1]
    ) == [None, "a"]


def test_to_cents_rounds_half_away_from_zero_and_nulls_invalid_amounts(evaluate):
    amounts = [0.29, -0.29, 0.125, -0.125, 1e300, math.inf, math.nan, None]
    assert evaluate(numbers.to_cents("x"), "double", amounts) == [
        29,
        -29,
        13,
        -13,
        None,
        None,
        None,
        None,
    ]


def test_rounded_quotient_rounds_half_to_even(evaluate):
    rounded = evaluate(
        numbers.rounded_quotient("x", lit(200), 2), "bigint", [1, 3, 535, -1]
    )
    assert rounded == [
        Decimal("0.00"),
        Decimal("0.02"),
        Decimal("2.68"),
        Decimal("0.00"),
    ]


def test_student_t_p_value_matches_published_critical_values(table):
    critical_values = [
        (12.7062, 1, 0.05),
        (4.30265, 2, 0.05),
        (-5.84091, 3, 0.01),
        (2.22814, 10, 0.05),
        (1.98373, 101, 0.05),
    ]
    df = table(critical_values, "t double, degrees bigint, level double")
    for level, p_value in df.select(
        "level", numbers.student_t_p_value("t", "degrees")
    ).collect():
        assert p_value == pytest.approx(level, rel=1e-4)


def test_epoch_to_local_handles_dst_overlap(evaluate):
    local_times = evaluate(
        times.epoch_to_local("x"), "bigint", [1730613540, 1730613660, 2**62, None]
    )
    assert local_times == [
        datetime(2024, 11, 3, 1, 59),
        datetime(2024, 11, 3, 1, 1),
        None,
        None,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    gap_times = [datetime(2024, 3, 10, 2, 30, 0, 500_000)]
    elapsed_seconds = times.seconds_between(
        times.timestamp_ntz_literal("2024-03-10 01:00"), "x"
    )
    assert evaluate(elapsed_seconds, "timestamp_ntz", gap_times) == [5400.5]
    assert evaluate(times.bucket_time("x", "1h"), "timestamp_ntz", gap_times) == [
        datetime(2024, 3, 10, 2)
    ]


def test_bucket_time_supports_all_grains(evaluate):
    sunday = datetime(2024, 5, 19, 17, 47, 38, 9)
    expected = {
        **{
            "1s": "05-19 17:47:38",
            "5s": "05-19 17:47:35",
            "30s": "05-19 17:47:30",
            "1m": "05-19 17:47",
        },
        **{
            "5m": "05-19 17:45",
            "10m": "05-19 17:40",
            "15m": "05-19 17:45",
            "30m": "05-19 17:30",
        },
        **{
            "1h": "05-19 17:00",
            "6h": "05-19 12:00",
            "day": "05-19",
            "week": "05-13",
            "week_from_monday": "05-13",
        },
        **{
            "week_from_sunday": "05-19",
            "week_to_saturday": "05-25",
            "week_to_sunday": "05-19",
        },
        **{"month": "05-01", "quarter": "04-01", "year": "01-01"},
    }
    (labels,) = evaluate(
        array(*(times.bucket_time("x", g) for g in times.GRAINS)),
        "timestamp_ntz",
        [sunday],
    )
    assert dict(zip(times.GRAINS, labels)) == {
        g: datetime.fromisoformat(f"2024-{t}") for g, t in expected.items()
    }


@pytest.mark.parametrize(
    ("kind", "value", "time_format"),
    [
        ("bigint", 1710055800, "epoch_s"),
        ("bigint", 1710055800000, "epoch_ms"),
        ("string", "10/03/2024 07:30", "dd/MM/yyyy HH:mm"),
        ("string", "2024-03-10T07:30:00", None),
    ],
)
def test_normalize_time_parses_format_and_applies_offset(
    evaluate, kind, value, time_format
):
    normalized = evaluate(
        times.normalize_time("x", time_format, offset_hours=-5), kind, [value, None]
    )
    assert normalized == [datetime(2024, 3, 10, 2, 30), None]


def test_parse_iso_date_accepts_only_strict_iso_dates(evaluate):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00",
        "",
    ]
    assert evaluate(times.parse_iso_date("x"), "string", date_strings) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_extract_station_id_strips_one_direction_suffix(evaluate):
    stations = evaluate(
        text.extract_station_id("x"),
        "string",
        ["101N", "101NS", "101n", "N01", "S", "1N\n", None],
    )
    assert stations == ["101", "101N", "101n", "N01", "", "1N\n", None]


def test_parses_operating_hours_into_windows(evaluate):
    cases = {
        "7AM-10AM / 4PM-7PM": ["07:00-10:00", "16:00-19:00"],
        "24 Hrs": ["00:00-24:00"],
        "12am-12pm": ["00:00-12:00"],
        "4-7pm": ["04:00-19:00"],
        "7:30am-9am/22-5": ["22:00-05:00"],
        "7am-10am-4pm": [],
        "": [],
    }
    actual = evaluate(text.parse_operating_windows("x"), "string", cases)
    assert [
        ["-".join(window.values()) for window in windows] for windows in actual
    ] == list(cases.values())


def test_escapes_formulas_consistently_in_values_and_column_names(evaluate):
    # Synthetic spreadsheet formula injection payloads.
    injection_cases = {
        "=A|B": "'=A\\|B",
        '""@x': '\'""@x',
        " \t+1": "' \t+1",
        "\u00a0%": "'\u00a0%",
    }
    injection_cases |= {"-1e3": "'-1e3", "-1\n": "'-1\n"}
    cases = injection_cases | {
        safe_value: safe_value for safe_value in ("-12.5", "a=b|c", '"=x', "")
    }
    assert evaluate(text.escape_formula("x"), "string", cases) == list(cases.values())
    assert [text.escape_formula_name(name) for name in cases] == list(cases.values())


def _bisect_geohash(
    latitude: float, longitude: float, length: int
) -> tuple[str, list[float]]:
    ranges, code = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for bit in range(5 * length):
        bounds = ranges[bit % 2]
        in_upper_half = (longitude, latitude)[bit % 2] >= sum(bounds) / 2
        bounds[not in_upper_half] = sum(bounds) / 2
        code = code * 2 + in_upper_half
    digits = (
        "0123456789bcdefghjkmnpqrstuvwxyz"[code >> 5 * i & 31]
        for i in reversed(range(length))
    )
    return "".join(digits), [sum(bounds) / 2 for bounds in ranges]


def test_geohashes_match_bisection_reference(table):
    rng = random.Random(3)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    points += [
        (0.0, 0.0),
        (90.0, 180.0),
        (-90.0, -180.0),
        (-1e-20, -1e-20),
        (45.0, math.nextafter(90, 0)),
    ]
    encoded = table(points, "lat double, lon double").withColumn(
        "code", geo.geohash_encode("lat", "lon")
    )
    for lat, lon, code, centre in encoded.withColumn(
        "centre", geo.geohash_centre(left("code", lit(5)))
    ).collect():
        assert code == _bisect_geohash(lat, lon, 12)[0]
        assert list(centre) == _bisect_geohash(lat, lon, 5)[1]


def test_geohash_functions_return_null_for_invalid_input(evaluate):
    encoded = evaluate(
        geo.geohash_encode("x", lit(0.0)), "double", [90.1, math.inf, math.nan, None]
    )
    assert encoded == [None] * 4
    assert (
        evaluate(geo.geohash_centre("x"), "string", ["", "ail", "0" * 13]) == [None] * 3
    )


def test_inverse_projection_matches_published_example(evaluate):
    projection = geo.LambertConic(6378206.4, 294.9786982, (33, 45), 23, -96, 0, 0, 1)
    point_type = "struct<x: double, y: double>"
    (point,) = evaluate(
        projection.to_degrees(col("x")), point_type, [{"x": 1894410.9, "y": 1564649.5}]
    )
    assert point == pytest.approx({"x": -75, "y": 35}, abs=1e-6)
    (origin,) = evaluate(
        STATE_PLANE.to_degrees(col("x")), point_type, [{"x": 984250, "y": 0}]
    )
    assert origin == pytest.approx(
        {"x": -74, "y": STATE_PLANE.origin_latitude}, abs=1e-12
    )


def test_parse_geodetic_returns_null_unless_entire_string_is_valid(evaluate):
    valid = {
        "40.5,-73": (40.5, -73, 0),
        " +40.5 , -73.0 , 1.5 km ": (40.5, -73, 1.5),
        "0,0,-20m": (0, 0, -0.02),
    }
    invalid = [
        "91, 0",
        "40., 1",
        ".5, 1",
        "1, 2, 3",
        "1, 2, 3M",
        "1, 2,",
        "1e1, 2",
        "",
        None,
    ]
    actual = evaluate(geo.parse_geodetic("x"), "string", [*valid, *invalid])
    assert [position and tuple(position.values()) for position in actual] == [
        *valid.values(),
        *[None] * 9,
    ]
