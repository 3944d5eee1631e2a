"""Test that window metrics on block-partitioned time series match pandas on the full series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from headway import sizing
from headway.dashboard.trends import citywide_second_series
from headway.definitions import render_sql_definition
from headway.operators import series
from headway.operators.figures import with_window_metrics
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    physical_plan,
    sorted_rows,
    run_reference_sql,
    settings,
)


def make_random_series(num_rows: int, seed: int) -> pd.DataFrame:
    """Return an irregular time series whose sparse `rare` column has gaps spanning many blocks."""
    rng = np.random.default_rng(seed)
    times = pd.Timestamp("2024-03-10 01:50") + pd.to_timedelta(
        rng.integers(1, 9, num_rows).cumsum(), "s"
    )
    sparse_values = np.where(
        rng.random(num_rows) < 0.01, rng.normal(size=num_rows), np.nan
    )
    return pd.DataFrame(
        {"y": rng.integers(-50, 60, num_rows).astype(float), "rare": sparse_values},
        index=times,
    )


def to_rows(pdf: pd.DataFrame, *keys) -> list[tuple]:
    return [
        (*keys, time, y, None if np.isnan(rare) else rare)
        for time, y, rare in pdf.itertuples()
    ]


@pytest.mark.parametrize("lengths", [{None: 700}, {"a": 1, "b": 290, None: 45}])
def test_window_metrics_match_pandas_across_block_boundaries(spark, table, lengths):
    pdfs_by_key = {
        key: make_random_series(num_rows, seed=num_rows)
        for key, num_rows in lengths.items()
    }
    rows = [row for key, pdf in pdfs_by_key.items() for row in to_rows(pdf, key)]
    y = col("y")
    metrics = {
        "total": series.cumulative_metric(y),
        "low": series.cumulative_metric(y, "min"),
        "median": series.rolling_metric(y, "median", 6),
        "centred": series.rolling_metric(y, "std", 9, min_periods=2, center=True),
        "to_later": series.difference_metric(y, periods=-3),
        **series.gap_fill_metrics(col("rare"), "at"),
    }
    df = table(rows[::-1], "key string, at timestamp_ntz, y double, rare double")
    with settings(spark, LARGE_INPUT_CONF):
        result = (
            with_window_metrics(df, ["key"][: len(lengths) - 1], "at", metrics)
            .toPandas()
            .sort_values("at")
        )

    for key, pdf in pdfs_by_key.items():
        expected = [pdf.y.cumsum(), pdf.y.cummin(), pdf.y.rolling(6).median()]
        expected += [
            pdf.y.rolling(9, 2, center=True).std(),
            pdf.y.diff(-3),
            pdf.rare.ffill(),
            pdf.rare.bfill(),
        ]
        expected += [pdf.rare.interpolate(method) for method in ("linear", "time")]
        actual = result[result.key.fillna("") == (key or "")]
        np.testing.assert_allclose(
            actual[list(metrics)].astype(float), np.column_stack(expected), atol=1e-9
        )


def test_ungrouped_resample_and_rolling_mean_match_pandas_across_blocks(spark, table):
    pdf = make_random_series(60, seed=1)
    df = table(to_rows(pdf), "time timestamp_ntz, y double, rare double").drop("rare")
    with settings(spark, LARGE_INPUT_CONF):
        rolling_means = series.rolling(
            series.resample(df, [], "time", "1s", "linear"),
            [],
            "time",
            {"y": "y"},
            "mean",
            40,
        )
        times, means = zip(
            *sorted_rows(series.skip_first(rolling_means, [], "time", 39))
        )
    expected = pdf.y.resample("1s").interpolate().rolling(40).mean().dropna()
    assert list(times) == list(expected.index) and means == pytest.approx(
        expected.tolist()
    )


def test_citywide_series_is_spread_across_partitions(spark, small_dir):
    with settings(
        spark,
        {
            sizing.TASK_ROWS: "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result = citywide_second_series(spark, small_dir).withColumn(
            "task", spark_partition_id()
        )
        assert "SinglePartition" not in physical_plan(result)
        actual = result.toArrow()
    assert np.bincount(actual["task"]).max() < len(actual) / 3
    assert_same_rows(
        actual.drop_columns("task"),
        run_reference_sql(render_sql_definition("citywide_second_series"), small_dir),
    )
    with pytest.raises(ValueError, match="at least one entry"):
        citywide_second_series(spark, small_dir, window=0)


def test_cumulative_on_empty_series_returns_no_rows(table):
    assert (
        series.cumulative(
            table([], "time timestamp_ntz, y double"), [], "time", {"y": "total"}
        ).count()
        == 0
    )
