"""Tests for pivot, histogram, box plot, funnel and waterfall data against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from headway.dashboard.charts import payment_pivot, pivot_layouts
from headway.dashboard.trends import chart_range_offset, weekly_zone_resample
from headway.operators.aggregates import (
    Metric,
    daily_volume,
    distinct_values,
    funnel,
    weekday_counts,
)
from headway.operators.distributions import box_outliers, density_curve, histogram
from headway.operators.pivots import cross_table, pivot_table
from headway.operators.profiling import missing_by_group
from headway.operators.series import waterfall
from tests.support import sorted_rows, write_tables

METRICS = {"n": Metric("count"), "tip": Metric("mean", "amount")}


@pytest.fixture
def tips(table):
    rows = [
        ("n", "card", 1.0),
        ("n", "card", 2.0),
        ("n", "cash", None),
        ("s", "cash", None),
    ]
    return table(rows, "area string, kind string, amount double")


def test_pivot_without_column_keys_has_one_column_per_metric(tips):
    wide_df = pivot_table(tips, ["area"], [], METRICS)
    assert (wide_df.columns, sorted_rows(wide_df)) == (
        ["area", "n", "tip"],
        [("n", 3, 1.5), ("s", 1, None)],
    )
    with pytest.raises(ValueError, match="at least one metric"):
        pivot_table(tips, ["area"], [], {})


def test_pivot_drops_empty_rows_and_columns(tips):
    wide_df = pivot_table(tips, ["area"], ["kind"], METRICS, drop_empty=True)
    assert wide_df.columns == ["area", "n, card", "tip, card", "n, cash"]
    assert sorted_rows(wide_df) == [("n", 2, 1.5, 1), ("s", None, None, 1)]
    long_df = pivot_table(
        tips, ["area"], ["kind"], METRICS, metrics_on="rows", drop_empty=True
    )
    assert long_df.columns == ["area", "metric", "card", "cash"]
    assert sorted_rows(long_df) == [
        ("n", "n", 2, 1),
        ("n", "tip", 1.5, None),
        ("s", "n", None, 1),
    ]


def test_subtotals_support_metrics_on_rows(tips):
    long_df = cross_table(
        tips, ["area"], ["kind"], METRICS, "n", metrics_on="rows"
    ).filter("area = 'n' AND kind IS NULL")
    metric_values = dict(sorted_rows(long_df, "metric", "value"))
    assert metric_values == {
        "n": 3,
        "tip": 1.5,
        "row_share": 1,
        "column_share": 0.75,
        "total_share": 0.75,
    }


def test_pivot_of_empty_input_has_only_margin_row(spark, tmp_path):
    input_dir = write_tables(tmp_path, green_trips=[], taxi_zones=[])
    assert sorted_rows(payment_pivot(spark, input_dir)) == [
        ("All", True, *[0, None] * 5)
    ]
    assert sorted_rows(pivot_layouts(spark, input_dir)) == []


def test_cumulative_histogram_is_normalised_over_all_bins(table):
    df = table([("a", 0), ("a", 5), ("b", 9), (None, 10)], "key string, x int")
    bins_df = histogram(
        df, "x", 2, ["key"], cumulative=True, normalised=True, null_groups=False
    )
    assert sorted_rows(bins_df, "key", "upper", "height") == [
        ("a", 5, 0.25),
        ("a", 10, 0.5),
        ("b", 5, 0),
        ("b", 10, 0.25),
    ]


def test_box_outliers_are_strictly_outside_whiskers(table):
    df = table(
        [(None, x) for x in (-50, -50, 1, 2, 3, 4, 5, 11, 12, None)],
        "key string, x int",
    )
    assert sorted_rows(box_outliers(df, "x", ["key"])) == [
        (None, -50, "low", 1)
    ] * 2 + [(None, 12, "high", 11)]
    assert sorted_rows(
        box_outliers(df, "x", ["key"], whiskers=(0.1, 0.75)), "x", "whisker"
    ) == [(11, 5), (12, 5)]
    with pytest.raises(ValueError, match="two rising levels"):
        box_outliers(df, "x", ["key"], whiskers=(0.9, 0.1))


def test_weekly_resample_spans_year_boundary_and_keeps_empty_weeks(spark, tmp_path):
    fares = [
        (2024, 12, 30, 1.0),
        (2024, 12, 30, 0.01),
        (2025, 1, 5, None),
        (2025, 1, 13, -2.0),
    ]
    trips = [
        {
            "pulocationid": 1,
            "pickup_datetime": datetime(*day),
            "base_passenger_fare": fare,
        }
        for *day, fare in fares
    ]
    input_dir = write_tables(tmp_path, fhv_trips=trips)
    assert sorted_rows(weekly_zone_resample(spark, input_dir)) == [
        (1, date(2024, 12, 30), 2, Decimal("1.01"), 0.505, 0.505),
        (1, date(2025, 1, 6), 0, 0, None, None),
        (1, date(2025, 1, 13), 1, -2, -2, -2),
    ]
    with pytest.raises(ValueError, match="unknown downsampling method"):
        weekly_zone_resample(spark, input_dir, methods={"x": "mode"})


def test_range_offsets_align_partial_days(spark, tmp_path):
    times = [
        (10, 1, 11),
        (10, 1, 12),
        (9, 1, 11),
        (9, 1, 12),
        (1, 1, 13),
        (10, 31, 0),
        (9, 30, 5),
        (9, 16, 0),
        (9, 16, 1),
    ]
    input_dir = write_tables(
        tmp_path,
        fhv_trips=[{"pickup_datetime": datetime(2024, *t)} for t in times],
        taxi_zones=[],
    )
    chart_df = chart_range_offset(spark, input_dir)
    actual = sorted_rows(
        chart_df, "pickup_date", "trips", "trips_month", "trips_previous", "trips_start"
    )
    assert actual == [
        (date(2024, 10, 1), 1, 1, None, 1),
        (date(2024, 10, 31), 1, 1, 2, None),
    ]


def test_funnel_stage_requires_all_previous_stages(tips):
    stages = {
        "north": tips.area == "n",
        "tipped": tips.amount > 0,
        "cash": tips.kind == "cash",
        "any": tips.area != "",
    }
    expected = [
        (1, "north", 3, 1, 1),
        (2, "tipped", 2, 2 / 3, 2 / 3),
        (3, "cash", 0, 0, 0),
        (4, "any", 0, 0, None),
    ]
    assert sorted_rows(funnel(tips, stages)) == expected


def test_waterfall_treats_missing_category_as_zero(table):
    df = table(
        [(1, "a", 5), (1, "b", 3), (2, "b", 4)], "month int, part string, amount int"
    )
    expected = [
        (1, "a", 5, 5, 5, 8),
        (1, "b", 3, 3, 8, 8),
        (2, "a", 0, -5, 3, 4),
        (2, "b", 4, 1, 4, 4),
    ]
    assert sorted_rows(waterfall(df, "month", "part", "amount")) == expected


def test_density_curve_matches_gaussian_kde_for_two_values(table):
    bandwidth = math.sqrt(2) * 2**-0.2
    kernel_at_0, kernel_at_1, kernel_at_2 = (
        math.exp(-((x / bandwidth) ** 2) / 2) / bandwidth / math.sqrt(2 * math.pi)
        for x in range(3)
    )
    curve = sorted_rows(
        density_curve(table([(0,), (2,), (None,)], "x int"), "x", points=3),
        "position",
        "density",
    )
    assert dict(curve) == pytest.approx(
        {
            0: (kernel_at_0 + kernel_at_2) / 2,
            1: kernel_at_1,
            2: (kernel_at_0 + kernel_at_2) / 2,
        }
    )


def test_daily_and_weekday_counts_ignore_null_dates(table):
    monday = date(2024, 6, 3)
    sunday = date(2024, 6, 9)
    dates_df = table([(monday,), (monday,), (sunday,), (None,)], "day date")
    assert sorted_rows(daily_volume(dates_df, "day", {"n": Metric("count")})) == [
        (monday, 2, 1.5),
        (sunday, 1, 1.5),
    ]
    assert sorted_rows(dates_df.agg(*weekday_counts("day"))) == [(2, 0, 0, 0, 0, 0, 1)]
    assert sorted_rows(distinct_values(dates_df, "day", 2)) == [(1, None), (2, monday)]


def test_missing_by_group_returns_only_groups_with_nulls(table):
    df = table(
        [("a", 1, 1), (None, None, 1), (None, None, None), (None, 1, 1)],
        "key string, x int, y int",
    )
    assert sorted_rows(missing_by_group(df, ["key"], ["x", "y"])) == [(None, 2, 1, 3)]
