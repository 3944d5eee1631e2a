"""Tests that validate time-series operators against pandas and forecasts against known synthetic signals."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from headway.dashboard.trends import zone_demand_forecast
from headway.operators import series
from headway.operators.forecast import forecast_series
from tests.support import sorted_rows

DAYS = [datetime(2024, 3, day) for day in (1, 2, 5, 7, 8, 9, 10, 11, 14, 15, 16, 20)]
VALUES = {
    "y": [1, 2, None, 4, 9, -3, 7, 2, 5, 11, 0, None],
    "z": [3, 1, 4, 1, 5, 9, None, 6, 5, 3, 5, 8],
}
FRAME = pd.DataFrame(VALUES, index=DAYS, dtype=float)


@pytest.fixture
def lines(table):
    """Return FRAME as a Spark DataFrame with a null series key, plus a second series to detect leakage across keys."""
    rows = [
        (None, day, *(None if np.isnan(v) else v for v in values))
        for day, values in zip(DAYS, FRAME.values)
    ]
    return table(
        [*rows, ("other", DAYS[3], 1e6, 1e6)],
        "key string, time timestamp_ntz, y double, z double",
    )


def assert_series_close(result_df, column, expected):
    actual = result_df.where("key IS NULL").orderBy("time").toPandas()[column]
    np.testing.assert_allclose(actual.astype(float), expected, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize(
    "statistic", [name for name in series.ROLLING_STATISTICS if name != "count"]
)
@pytest.mark.parametrize(
    "frame", [{"window": 4}, {"window": 6, "min_periods": 2, "center": True}]
)
def test_rolling_statistics_match_pandas(lines, statistic, frame):
    other_column = "z" if statistic in ("cov", "corr") else None
    result_df = series.rolling(
        lines,
        ["key"],
        "time",
        {"y": "out"},
        statistic,
        level=0.25,
        other=other_column,
        **frame,
    )
    pandas_args = (
        [FRAME.z] if other_column else [0.25] if statistic == "quantile" else []
    )
    assert_series_close(
        result_df, "out", getattr(FRAME.y.rolling(**frame), statistic)(*pandas_args)
    )


def test_rolling_count_and_weighted_mean_match_pandas(lines):
    count_df = series.rolling(
        lines, ["key"], "time", {"y": "out"}, "count", 3, min_periods=0
    )
    assert_series_close(count_df, "out", FRAME.y.rolling(3, min_periods=0).count())
    weighted_df = series.weighted_rolling(lines, ["key"], "time", {"y": "out"}, [1, 3])
    assert_series_close(weighted_df, "out", (FRAME.y.shift() + 3 * FRAME.y) / 4)


@pytest.mark.parametrize(
    ("statistic", "method"),
    [("sum", "cumsum"), ("product", "cumprod"), ("min", "cummin"), ("max", "cummax")],
)
def test_cumulative_statistics_treat_nulls_as_zero(lines, statistic, method):
    result_df = series.cumulative(lines, ["key"], "time", {"y": "y"}, statistic)
    assert_series_close(result_df, "y", getattr(FRAME.y.fillna(0), method)())


@pytest.mark.parametrize("periods", [1, 3, -1])
def test_difference_matches_pandas(lines, periods):
    assert_series_close(
        series.difference(lines, ["key"], "time", {"y": "out"}, periods),
        "out",
        FRAME.y.diff(periods),
    )


@pytest.mark.parametrize(
    ("grain", "method", "expected"),
    [
        ("day", "asfreq", FRAME.y.resample("D").asfreq()),
        ("day", "ffill", FRAME.y.resample("D").asfreq().ffill()),
        ("day", "bfill", FRAME.y.resample("D").asfreq().bfill()),
        ("1h", "linear", FRAME.y.resample("h").interpolate()),
        ("day", "sum", FRAME.y.resample("D").sum()),
        ("week_to_sunday", "mean", FRAME.y.resample("W").mean()),
        ("week_to_sunday", "median", FRAME.y.resample("W").median()),
    ],
)
def test_resample_matches_pandas(lines, grain, method, expected):
    assert_series_close(
        series.resample(lines, ["key"], "time", grain, method), "y", expected
    )


def test_fill_calendar_and_prior_period_handle_variable_month_lengths(table):
    monthly_df = table(
        [(date(2023, 12, 1), 1), (date(2024, 3, 1), 2)], "time date, y int"
    )
    filled_df = series.fill_calendar(monthly_df, [], "time", "month")
    result_df = series.with_prior_period(
        filled_df, [], "time", {"y": "before"}, 1, "quarter"
    )
    assert [(str(time), *rest) for time, *rest in sorted_rows(result_df)] == [
        ("2023-12-01", 1, None),
        ("2024-01-01", None, None),
        ("2024-02-01", None, None),
        ("2024-03-01", 2, 1),
    ]


def test_contributions_by_row_and_by_column(table):
    df = table([(1, 3), (None, 2), (3, -3)], "a int, b int")
    assert sorted_rows(series.contribution(df, {"a": "a"}), "a") == [
        (0,),
        (0.25,),
        (0.75,),
    ]
    assert sorted_rows(series.contribution(df, {"a": "a", "b": "b"}, None)) == [
        (0, 1),
        (0.25, 0.75),
        (None, None),
    ]


def test_relative_change_is_null_for_zero_baseline(table):
    result_df = series.compare(
        table([(1.0, 3.0), (1.0, 0.0)], "a double, b double"), "a", "b", "change", "out"
    )
    assert sorted_rows(result_df, "out") == [(-0.6667,), (None,)]


def test_paired_t_test_requires_nonzero_variance_in_differences(table):
    values_by_key = {
        "control": [1 / 3, 100 + 1 / 3, 7],
        "shifted": [50 + 1 / 3, 150 + 1 / 3],
        "lone": [4],
        "real": [4 / 3, 102 + 1 / 3, 10],
    }
    rows = [
        (key, day, y)
        for key, values in values_by_key.items()
        for day, y in enumerate(values)
    ]
    df = table(rows, "key string, day int, y double")
    actual = sorted_rows(
        series.paired_t_test(df, "key", "day", "y", "control"),
        "key",
        "pairs",
        "t_value",
        "p_value",
    )
    expected_row = (
        "real",
        3,
        pytest.approx(12**0.5),
        pytest.approx(1 - (12 / 14) ** 0.5),
    )
    assert actual == [("lone", 1, None, None), expected_row, ("shifted", 2, None, None)]


def test_forecast_extrapolates_trend_and_weekly_seasonality_to_holdout(table):
    days = np.arange(210)
    signal = 100 + 0.2 * days + 15 * (days % 7 >= 5)
    observed = (signal + np.random.default_rng(2).normal(0, 2, len(days)))[:200]
    rows = [
        ("busy", date(2024, 1, 1) + timedelta(day), y) for day, y in enumerate(observed)
    ]
    edge_case_rows = [("single", date(2024, 1, 1), 3.0), (None, date(2024, 1, 1), None)]
    history_df = table(rows + edge_case_rows, "key string, day date, y double")
    forecast_pdf = (
        forecast_series(history_df, ["key"], "day", "y", "day", periods=10)
        .orderBy("day")
        .toPandas()
    )

    assert (
        np.abs(forecast_pdf[forecast_pdf.key == "busy"].yhat[200:] - signal[200:]).max()
        < 2
    )
    assert forecast_pdf[forecast_pdf.key == "single"].yhat.tolist() == pytest.approx(
        [3] * 11
    )
    assert forecast_pdf[forecast_pdf.key.isna()].yhat.isna().tolist() == [True] * 11


def test_forecast_fits_weekly_seasonality_from_two_weeks_of_history(table):
    weekly_pattern = [10.0] * 5 + [100.0] * 2
    history_df = table(
        [(date(2024, 1, 1 + day), y) for day, y in enumerate(weekly_pattern * 2)],
        "day date, y double",
    )
    future_rows = sorted_rows(
        forecast_series(history_df, [], "day", "y", "day", periods=7).where(
            "y IS NULL"
        ),
        "day",
        "yhat",
    )
    assert [yhat for _, yhat in future_rows] == pytest.approx(weekly_pattern)


def test_prediction_intervals_achieve_nominal_coverage_on_holdout(table):
    values = np.random.default_rng(3).normal(50, 5, (60, 190))
    rows = [
        (key, date(2024, 1, 1) + timedelta(day), values[key, day])
        for key in range(60)
        for day in range(180)
    ]
    forecast_df = forecast_series(
        table(rows, "key int, day date, y double"),
        ["key"],
        "day",
        "y",
        "day",
        periods=10,
    )
    future_pdf = forecast_df.where("y IS NULL").orderBy("key", "day").toPandas()
    holdout = values[:, 180:].ravel()
    assert (
        (future_pdf.yhat_lower <= holdout) & (holdout <= future_pdf.yhat_upper)
    ).mean() == pytest.approx(0.8, abs=0.05)


def test_zone_forecasts_share_date_range_and_fit_history(spark, medium_dir):
    forecast_pdf = zone_demand_forecast(spark, medium_dir).toPandas()
    assert set(forecast_pdf.groupby("pulocationid").size()) == {366 + 10}
    assert (
        (forecast_pdf.yhat_lower <= forecast_pdf.yhat)
        & (forecast_pdf.yhat <= forecast_pdf.yhat_upper)
    ).all()
    assert forecast_pdf.yhat_lower.min() == 0

    airport_pdf = forecast_pdf[forecast_pdf.pulocationid == 132].sort_values(
        "pickup_date"
    )
    history_pdf = airport_pdf[:-10]
    future_pdf = airport_pdf[-10:]
    assert future_pdf.actual.isna().all()
    assert (
        0.7
        <= history_pdf.actual.between(
            history_pdf.yhat_lower, history_pdf.yhat_upper
        ).mean()
        <= 0.9
    )
    assert (
        (history_pdf.actual - history_pdf.yhat) ** 2
    ).mean() <= 0.8 * history_pdf.actual.var()
    assert future_pdf.yhat.mean() == pytest.approx(
        history_pdf.actual[-56:].mean(), rel=0.25
    )
