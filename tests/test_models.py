"""Test model fitting and accuracy on held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from headway.ml import run_duration
from tests.support import sorted_rows


def test_linear_duration_model_matches_ordinary_least_squares(spark, small_dir):
    features = (
        run_duration.subway_duration_features(spark, small_dir).toPandas().dropna()
    )
    scored = features.merge(
        run_duration.subway_duration_linear(spark, small_dir).toPandas(), how="outer"
    )
    design_matrix = np.column_stack(
        [np.ones(len(scored)), scored[list(run_duration.FEATURES)]]
    )
    is_train = scored.split == "train"
    weights = np.linalg.lstsq(
        design_matrix[is_train], scored.actual[is_train], rcond=None
    )[0]
    assert np.allclose(scored.predicted, design_matrix @ weights, atol=1e-7)


def test_random_forest_halves_baseline_median_absolute_error_on_test_split(
    spark, medium_dir, tmp_path
):
    scored = run_duration.subway_duration_nonlinear(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    train, test = (scored[scored.split == name] for name in ("train", "test"))
    assert (
        test.error.abs().median()
        <= 0.5 * (test.actual - train.actual.mean()).abs().median()
    )
    metrics = run_duration.subway_duration_metrics(
        spark, medium_dir, str(tmp_path)
    ).where("split = 'test'")
    metrics_by_model = {row.model: row for row in metrics.collect()}
    assert metrics_by_model["forest"].rmse == pytest.approx(
        (test.error**2).mean() ** 0.5
    )
    assert metrics_by_model["forest"].mae < metrics_by_model["linear"].mae


def test_least_squares_handles_constant_and_collinear_features(table):
    x = np.arange(12.0)
    actual = 3 + 0.5 * x + np.sin(x)
    runs = table(
        zip(x, 2 * x, actual), "num_updates double, vehicle_code double, actual double"
    )
    runs = runs.withColumns(
        {name: lit(2.9) for name in run_duration.FEATURES if name not in runs.columns}
    )
    predicted = sorted_rows(run_duration.fit_linear(runs).transform(runs), "predicted")
    assert np.allclose(
        np.ravel(predicted), np.polyval(np.polyfit(x, actual, 1), x), rtol=0, atol=1e-6
    )
