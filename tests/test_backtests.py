"""Tests for forecast prediction intervals on held-out dates."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from headway.dashboard.trends import zone_forecast_accuracy, zone_forecast_backtest
from headway.operators.forecast import (
    FORECAST_COLUMNS,
    backtest_accuracy,
    backtest_series,
    forecast_series,
)
from tests.support import sorted_rows, run_reference_sql

SERIES_SCHEMA = "key int, day date, y double"
START = date(2024, 1, 1)


def to_rows(values: np.ndarray) -> list[tuple]:
    return [
        (key, START + timedelta(day), y) for (key, day), y in np.ndenumerate(values)
    ]


def test_backtest_uses_only_history_up_to_cutoff(table):
    df = table(to_rows(np.random.default_rng(6).normal(50, 5, (1, 131))), SERIES_SCHEMA)
    backtest_df = backtest_series(
        df, ["key"], "day", "y", "day", periods=4, every=3, least_history=125
    )
    actual = sorted_rows(backtest_df, "cutoff", "horizon", "day", *FORECAST_COLUMNS)
    cutoffs = [START + timedelta(days) for days in (124, 127)]
    assert [row[:3] for row in actual] == [
        (day, h, day + timedelta(h)) for day in cutoffs for h in range(1, 5)
    ][:-1]

    expected_df = forecast_series(
        df.where(df.day <= cutoffs[0]), ["key"], "day", "y", "day", 4
    ).where("y IS NULL")
    assert np.allclose(
        [row[3:] for row in actual[:4]],
        [row[1:] for row in sorted_rows(expected_df, "day", *FORECAST_COLUMNS)],
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        backtest_series(df, ["key"], "day", "y", "day", 4, 3, 125, interval=1)


@pytest.mark.parametrize("interval", [0.5, 0.8])
def test_prediction_intervals_widen_and_maintain_coverage_on_random_walk(
    table, interval
):
    rng = np.random.default_rng(7)
    values = rng.normal(size=(80, 300)).cumsum(axis=1) + rng.normal(size=(80, 300))
    df = table(to_rows(values), SERIES_SCHEMA)
    backtest_df = backtest_series(
        df, ["key"], "day", "y", "day", 10, 10, 200, interval=interval
    )
    horizons, _, coverage, width, _ = zip(
        *sorted_rows(backtest_accuracy(backtest_df, "y"))
    )
    assert horizons == tuple(range(1, 11)) and coverage == pytest.approx(
        [interval] * 10, abs=0.1
    )
    assert (np.diff(width) > 0).all() and width[-1] > 1.2 * width[0]


def test_zone_prediction_intervals_maintain_coverage_at_every_horizon(
    spark, medium_dir, tmp_path
):
    backtest_pdf = zone_forecast_backtest(spark, medium_dir, str(tmp_path)).toPandas()
    assert set(backtest_pdf.groupby("pulocationid").size()) == {18 * 10}
    assert backtest_pdf.cutoff_date.max() == date(2024, 12, 21)
    assert (
        (backtest_pdf.yhat_lower <= backtest_pdf.yhat)
        & (backtest_pdf.yhat <= backtest_pdf.yhat_upper)
    ).all()

    query = "SELECT pulocationid, pickup_datetime::DATE AS day, count(*) AS trips FROM fhv_trips GROUP BY ALL"
    daily_trips = (
        run_reference_sql(query, medium_dir)
        .to_pandas()
        .set_index(["pulocationid", "day"])
        .trips
    )
    busy_pdf = backtest_pdf[
        backtest_pdf.pulocationid.map(daily_trips.groupby("pulocationid").sum())
        >= 5 * 366
    ]
    lag_keys = [
        (r.pulocationid, r.pickup_date - timedelta(7 if r.horizon <= 7 else 14))
        for r in busy_pdf.itertuples()
    ]
    assert (
        busy_pdf.actual
        == [
            daily_trips.get(key, 0)
            for key in zip(busy_pdf.pulocationid, busy_pdf.pickup_date)
        ]
    ).all()
    seasonal_naive_mae = (
        (busy_pdf.actual - [daily_trips.get(key, 0) for key in lag_keys])
        .abs()
        .groupby(busy_pdf.horizon)
        .mean()
    )

    summary_pdf = (
        zone_forecast_accuracy(spark, medium_dir, str(tmp_path))
        .where("is_busy")
        .orderBy("horizon")
        .toPandas()
    )
    expected_coverage = (
        busy_pdf.actual.between(busy_pdf.yhat_lower, busy_pdf.yhat_upper)
        .groupby(busy_pdf.horizon)
        .mean()
    )
    assert (
        np.allclose(summary_pdf.coverage, expected_coverage)
        and (summary_pdf.forecasts >= 100).all()
    )
    assert summary_pdf.coverage.tolist() == pytest.approx(
        [0.8] * 10, abs=0.05 + summary_pdf.forecasts[0] ** -0.5
    )
    assert (
        summary_pdf.mean_width[7:].mean() > summary_pdf.mean_width[:3].mean()
        and (summary_pdf.mae <= seasonal_naive_mae.values).all()
    )
