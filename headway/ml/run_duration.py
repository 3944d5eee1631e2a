"""Regression models that predict subway run duration from feed data."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, hour, weekday

from headway.functions.times import is_weekend
from headway.ml.encoding import count_training_rows, in_training_order
from headway.ml.evaluation import regression_metrics, with_error
from headway.operators.ranking import ordinal_encode
from headway.operators.reshape import union_common
from headway.operators.sampling import DEFAULT_SEED, split_train_test
from headway.plans.job import Job
from headway.plans.subway import add_run_duration, clean_runs
from headway.scratch import new_scratch_path
from headway.sources.tables import read_table

log = logging.getLogger(__name__)

LABEL = "trip_duration_hours"
FEATURES = (
    "route_code",
    "direction_id",
    "vehicle_code",
    "start_hour",
    "start_weekday",
    "is_weekend",
    "num_updates",
    "num_schedule_changes",
    "num_schedule_rewrites",
    "fare_per_trip",
)
# `maxIter` and `tol` only apply when collinear features make MLlib fall back to an iterative solver.
LINEAR_PARAMS = {"solver": "normal", "maxIter": 1000, "tol": 1e-14}
FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 8,
    "maxBins": 64,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.7",
    "seed": DEFAULT_SEED,
}


def build_duration_features(runs_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Return the ten features and the label for every raw run."""
    encoded_df = clean_runs(runs_df)
    for input_col, output_col in (
        ("route_id", "route_code"),
        ("vehicle_id", "vehicle_code"),
    ):
        encoded_df = ordinal_encode(encoded_df, input_col, output_col, fit_on=runs_df)
    time_features = {
        "start_hour": hour("start_time"),
        "start_weekday": weekday("start_time"),
        "is_weekend": is_weekend("start_time").cast("int"),
    }
    return add_run_duration(
        encoded_df.withColumns(time_features).select("trip_uid", *FEATURES), stops_df
    )


def fit_linear(train: DataFrame, prediction: str = "predicted") -> PipelineModel:
    """Fit ordinary least squares. Constant features are dropped, as they would make the normal equations singular."""
    has_variance = train.agg(
        *((F.min(name) < F.max(name)).alias(name) for name in FEATURES)
    ).first()
    feature_cols = [name for name in FEATURES if has_variance[name]] or list(FEATURES)
    regressor = LinearRegression(
        labelCol="actual", predictionCol=prediction, **LINEAR_PARAMS
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            regressor,
        ]
    ).fit(train)


def fit_forest(train: DataFrame) -> PipelineModel:
    """Fit a random forest on the residuals of the linear model.

    A forest alone cannot extrapolate to the few runs that are stuck for days. Residuals are asinh-transformed so
    that these outliers do not dominate the fit.
    """
    linear = fit_linear(train, prediction="linear")
    stages = [
        VectorAssembler(inputCols=["features", "linear"], outputCol="with_linear"),
        RandomForestRegressor(
            featuresCol="with_linear", labelCol="miss", **FOREST_PARAMS
        ),
        SQLTransformer(
            statement="SELECT *, linear + sinh(prediction) AS predicted FROM __THIS__"
        ),
    ]
    # Round away floating-point nondeterminism in the linear fit, which could change tie-breaking in a tree.
    rounder = SQLTransformer(
        statement="SELECT * EXCEPT (linear), round(linear, 2) AS linear FROM __THIS__"
    )
    residuals_df = rounder.transform(linear.transform(train)).withColumn(
        "miss", asinh(col("actual") - col("linear"))
    )
    return PipelineModel([linear, rounder, Pipeline(stages=stages).fit(residuals_df)])


MODELS = {"linear": fit_linear, "forest": fit_forest}


def _train_and_score(
    job: Job, input_dir: str, model_name: str
) -> tuple[DataFrame, DataFrame]:
    """Train a model, then write and return its predictions for all complete runs and its per-split metrics."""
    runs_df = job.read(input_dir, "subway_trips")
    stops_df = job.read(input_dir, "subway_stops")

    def split_runs() -> DataFrame:
        complete_df = (
            build_duration_features(runs_df, stops_df)
            .dropna()
            .withColumnRenamed(LABEL, "actual")
        )
        return split_train_test(complete_df, key=["trip_uid"])

    def predict() -> DataFrame:
        train_df = split_df.filter("split = 'train'")
        model = MODELS[model_name](
            in_training_order(train_df, "trip_uid", count_training_rows(train_df))
        )
        return with_error(
            model.transform(split_df).select("trip_uid", "actual", "split", "predicted")
        )

    split_df = job.stage("run_duration_split", split_runs)
    predictions_df = job.stage(f"run_duration_{model_name}_predictions", predict)
    metrics_df = job.stage(
        f"run_duration_{model_name}_metrics", lambda: regression_metrics(predictions_df)
    )
    if test := metrics_df.filter("split = 'test'").first():
        log.info(
            "%s model on %d test runs: RMSE %.4f hours, R squared %s",
            model_name,
            test.rows,
            test.rmse,
            test.r2,
        )
    return predictions_df, metrics_df


def subway_duration_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the features and label for the run duration models, including rows with missing values."""
    return build_duration_features(
        *(
            read_table(spark, input_dir, name)
            for name in ("subway_trips", "subway_stops")
        )
    )


def subway_duration_linear(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict run durations with linear regression, and write the predictions and per-split metrics."""
    return _train_and_score(Job(spark, output_dir), input_dir, "linear")[0]


def subway_duration_nonlinear(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict run durations with a random forest, and write the predictions and per-split metrics."""
    return _train_and_score(Job(spark, output_dir), input_dir, "forest")[0]


def subway_duration_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the two run duration models on the same train/test split. Errors are in hours."""
    output_dir = output_dir or new_scratch_path(spark, "run-duration")
    metrics_by_model = {
        name: _train_and_score(Job(spark, output_dir), input_dir, name)[1]
        for name in MODELS
    }
    return union_common(metrics_by_model, "model").withColumnRenamed("rows", "runs")
