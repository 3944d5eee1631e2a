"""Feature engineering and training set preparation for the for-hire base fare models."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    lit,
    size,
    transform,
    try_divide,
    weekday,
)

from headway.functions.columns import all_of, bucketize, all_not_null
from headway.functions.numbers import finite_or_null
from headway.functions.times import clock_seconds, is_weekend, seconds_between
from headway.ml.encoding import Scaler, SlotEncoder, sparse_vector
from headway.ml.stages import Stage
from headway.operators.reshape import filter_without_pushdown
from headway.operators.sampling import DEFAULT_SEED, split_train_test
from headway.plans.for_hire import clean_trips
from headway.plans.job import Job
from headway.plans.zones import ZONE_PAIR
from headway.session import run_concurrently
from headway.sources.tables import read_table

LABEL = "base_passenger_fare"

# Hour boundaries of the time-of-day buckets. Upper bounds are inclusive.
DAY_PART_EDGES = (0, 6, 12, 18, 23)
DAY_PARTS = ("Night", "Morning", "Afternoon", "Evening")
# A trip is plausible if each of these columns is strictly between 0 and its upper bound.
PLAUSIBLE_UPPER_BOUNDS = {"fare_per_mile": 50, "average_speed": 80}
_PAY_EPSILON = 1e-6

_AMOUNT_COLUMNS = (
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
)
_FLAG_COLUMNS = (
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
)
_CATEGORY_COLUMNS = ("pu_zone", "do_zone", "trip_category", "trip_distance_class")

# Fare per mile, total fare and fare-to-pay ratio derive from the label, so they are excluded to avoid target leakage.
NUMERIC_FEATURES = (
    "trip_miles",
    "trip_time",
    *_AMOUNT_COLUMNS,
    "average_speed",
    "pickup_unix",
    "pickup_day",
    "is_weekend",
    "time_to_pickup",
)
CATEGORICAL_FEATURES = (
    "company",
    *_FLAG_COLUMNS,
    *_CATEGORY_COLUMNS,
    "pickup_bucket",
    "zone_pair",
)


def build_model_features(trips_df: DataFrame) -> DataFrame:
    """Derive model features from cleaned trips, dropping incomplete or implausible rows."""
    derived = {
        "pickup_day": weekday("pickup_datetime"),
        "is_weekend": is_weekend("pickup_datetime"),
        "pickup_bucket": bucketize("pickup_hour", DAY_PART_EDGES, DAY_PARTS),
        "zone_pair": concat("pu_zone", lit("_"), "do_zone"),
        "fare_to_pay_ratio": finite_or_null(
            try_divide(LABEL, col("driver_pay") + _PAY_EPSILON)
        ),
        "time_to_pickup": seconds_between("on_scene_datetime", "pickup_datetime"),
    }
    # A plausible speed and fare per mile already imply that the times, distance and fare are non-null.
    is_complete = all_not_null(
        *_AMOUNT_COLUMNS,
        *_FLAG_COLUMNS,
        "company",
        "on_scene_datetime",
        "zone_pair",
        "fare_to_pay_ratio",
    )
    is_plausible = all_of(
        (col(name) > 0) & (col(name) < bound)
        for name, bound in PLAUSIBLE_UPPER_BOUNDS.items()
    )
    measures = (
        "trip_miles",
        "trip_time",
        LABEL,
        *_AMOUNT_COLUMNS,
        "average_speed",
        "fare_per_mile",
    )
    pickup_unix = clock_seconds("pickup_datetime").alias("pickup_unix")
    valid_df = filter_without_pushdown(
        trips_df.withColumns(derived), is_complete & is_plausible
    )
    return valid_df.select(
        pickup_unix,
        *ZONE_PAIR,
        *measures,
        *_FLAG_COLUMNS,
        "company",
        *_CATEGORY_COLUMNS,
        *derived,
    )


@dataclass(eq=False)
class Preprocessing(Estimator, Stage):
    """Fits a `Preprocessor`'s scaler and vocabulary on the training split of the `build_model_features` output."""

    def _fit(self, dataset: DataFrame) -> Preprocessor:
        train_df = dataset.filter("split = 'train'")
        tasks = lambda: Scaler.fit(train_df, NUMERIC_FEATURES), lambda: SlotEncoder.fit(
            train_df, CATEGORICAL_FEATURES
        )
        scaler, encoder = run_concurrently(train_df.sparkSession, *tasks)
        return Preprocessor(
            scaler.means, scaler.deviations, encoder.vocabulary, encoder.size
        )


@dataclass(eq=False)
class Preprocessor(Model, Stage):
    """Vectorizes the `build_model_features` output: scaled numeric features, then one-hot encoded categoricals."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]
    vocabulary: DataFrame
    slots: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add a sparse `features` column that, once written, `read_vectors` can load as MLlib vectors."""
        offset = len(NUMERIC_FEATURES)
        scaled_cols = Scaler(self.means, self.deviations).scaled()
        indices = concat(
            lit(list(range(offset))), transform("hot_slots", lambda slot: slot + offset)
        )
        values = concat(array(*scaled_cols), array_repeat(lit(1.0), size("hot_slots")))
        encoded = SlotEncoder(
            CATEGORICAL_FEATURES, self.vocabulary, self.slots
        ).with_hot_slots(dataset)
        return encoded.select(
            *dataset.columns,
            sparse_vector(offset + self.slots, indices, values).alias("features"),
        )


def unpack_vectors(encoded_df: DataFrame) -> DataFrame:
    """Replace `features` with two arrays: `scaled` (numeric values) and `hot_slots` (zero-based one-hot indices)."""
    offset = len(NUMERIC_FEATURES)
    vector = col("features")
    slots = F.slice(vector["indices"], offset + 1, len(CATEGORICAL_FEATURES))
    arrays = {
        "scaled": F.slice(vector["values"], 1, offset),
        "hot_slots": transform(slots, lambda idx: idx - offset),
    }
    return encoded_df.withColumns(arrays).drop("features")


def split_features(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split the `build_model_features` output 80/20. Only suspected duplicate trips are shuffled and materialized."""
    return split_train_test(
        df,
        seed=seed,
        identity=["pickup_unix", *ZONE_PAIR, "trip_miles", "trip_time", LABEL],
    )


def write_training_set(
    job: Job, trips_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split cleaned trips 80/20, save a preprocessor fitted on the training split, and write both encoded splits."""
    get_split_df = functools.cache(
        lambda: split_features(build_model_features(trips_df), seed)
    )
    model_path = job.save(
        "fhvhv_preprocessor",
        lambda path: Preprocessing().fit(get_split_df()).save(path),
    )

    def encode() -> DataFrame:
        encoded_df = (
            Preprocessor.load(model_path)
            .transform(get_split_df())
            .withColumnRenamed(LABEL, "label")
        )
        return encoded_df.select(
            "pickup_unix", *ZONE_PAIR, "trip_miles", "label", "split", "features"
        )

    return job.stage("fhvhv_ml", encode, partition_by=["split"])


def fhv_model_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the model features for every complete and plausible for-hire trip."""
    raw_df = read_table(spark, input_dir, "fhv_trips")
    zones_df = read_table(spark, input_dir, "taxi_zones")
    return build_model_features(clean_trips(raw_df, zones_df))


def fhv_training_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the for-hire training and test sets, and return them with the feature vectors unpacked into arrays."""
    job = Job(spark, output_dir, seed=seed)
    trips_df = clean_trips(
        job.read(input_dir, "fhv_trips"), job.read(input_dir, "taxi_zones")
    )
    return unpack_vectors(write_training_set(job, trips_df, seed))
