"""Reports on cleaned for-hire trips with all four timestamps populated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    to_date,
    when,
)

from headway.functions.columns import all_not_null
from headway.functions.numbers import share
from headway.operators.aggregates import (
    Metric,
    aggregate,
    daily_volume,
    value_counts,
    weekday_counts,
)
from headway.operators.correlations import correlation_matrix
from headway.operators.distributions import box_outliers, box_stats, histogram
from headway.operators.joins import lookup_join
from headway.operators.quantiles import column_quantiles
from headway.operators.ranking import sort_page
from headway.operators.reshape import union_common
from headway.operators.rollups import split_partial_and_final
from headway.operators.sampling import DEFAULT_SEED, sample_n
from headway.plans.for_hire import (
    UNKNOWN_LABEL,
    add_features,
    get_valid_waits,
    apply_row_rules,
)
from headway.plans.zones import (
    OUTSIDE_ZONE,
    UNKNOWN_ZONE,
    label_trip_ends,
    locate_zones,
)
from headway.scratch import materialize
from headway.session import map_concurrently, run_concurrently
from headway.sources.tables import read_table

WHOLE_DAY = -1
WHISKER_RULES = {"tukey": "tukey", "2/98": (0.02, 0.98), "9/91": (0.09, 0.91)}
CORRELATED_MEASURES = (
    "trip_miles",
    "trip_time",
    "average_speed",
    "fare_per_mile",
    "total_fare_components",
)


def _read_trips_with_valid_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read trips with complete timestamps. No report uses `on_scene_datetime`, so it only needs to be imputable."""
    raw = read_table(spark, input_dir, "fhv_trips")
    required_columns = ["request_datetime", "pickup_datetime", "dropoff_datetime"]
    if get_valid_waits(raw).isEmpty():
        required_columns.append("on_scene_datetime")
    return add_features(apply_row_rules(raw.filter(all_not_null(*required_columns))))


def _with_pickup_labels(df: DataFrame, input_dir: str) -> DataFrame:
    return label_trip_ends(
        df,
        read_table(df.sparkSession, input_dir, "taxi_zones"),
        UNKNOWN_LABEL,
        ends=["pu"],
    )


def fhv_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row of KPIs: volume, fare per mile, maximums, shared-ride rate and the most expensive borough."""
    trips = _read_trips_with_valid_times(spark, input_dir).withColumn(
        "pickup_date", to_date("pickup_datetime")
    )
    minutes = col("trip_time") / 60
    metrics = {
        "trips": Metric("count"),
        "mean_fare_per_mile": Metric("mean", "fare_per_mile"),
        "mean_minutes": Metric("mean", minutes),
        "max_minutes": Metric("max", minutes),
        "max_miles": Metric("max", "trip_miles"),
        "max_fare": Metric("max", "total_fare_components"),
        "shared_pct": Metric(
            "mean", when(col("trip_category") == "Shared", 100).otherwise(0)
        ),
    }
    # Metrics roll up from partial aggregates per zone and day. Only the median needs a second, column-pruned scan.
    partial_metrics, final_metrics = split_partial_and_final(metrics)
    partials, medians = run_concurrently(
        spark,
        lambda: materialize(
            aggregate(trips, ["pulocationid", "pickup_date"], partial_metrics),
            "zone-days",
        ),
        lambda: column_quantiles(trips, ["fare_per_mile"], [0.5]),
    )
    in_city = _with_pickup_labels(
        partials.filter(~col("pulocationid").isin(UNKNOWN_ZONE, OUTSIDE_ZONE)),
        input_dir,
    )
    borough_fares = aggregate(
        in_city, ["pu_borough"], {"price": final_metrics["mean_fare_per_mile"]}
    ).dropna()
    most_expensive_borough = (
        borough_fares.orderBy(desc("price"), "pu_borough").limit(1).select("pu_borough")
    )
    totals = aggregate(
        partials,
        [],
        final_metrics | {"active_days": Metric("count_distinct", "pickup_date")},
    )
    return totals.select(
        coalesce("trips", lit(0)).alias("trips"),
        "mean_fare_per_mile",
        lit(medians["fare_per_mile"][0]).cast("double").alias("median_fare_per_mile"),
        *totals.drop("trips", "mean_fare_per_mile").columns,
        most_expensive_borough.scalar().alias("dearest_borough"),
    )


def fhv_trip_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break trips down by company, distance class, category, borough and hour."""
    dimensions = (
        "company",
        "trip_distance_class",
        "trip_category",
        "pu_borough",
        "pickup_hour",
    )
    trips = _with_pickup_labels(
        _read_trips_with_valid_times(spark, input_dir), input_dir
    )
    return value_counts(trips, dimensions).toDF("dimension", "label", "trips", "share")


def fhv_daily_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count trips per pickup date and include the daily mean."""
    pickup_dates = _read_trips_with_valid_times(spark, input_dir).select(
        to_date("pickup_datetime").alias("pickup_date")
    )
    return daily_volume(pickup_dates, "pickup_date", {"trips": Metric("count")})


def fhv_demand_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count pickups per hour, pivoted by weekday and by trip category (shared or solo)."""
    category_counts = (
        count_if(col("trip_category") == name).alias(name.lower())
        for name in ("Shared", "Solo")
    )
    trips_by_hour = _read_trips_with_valid_times(spark, input_dir).groupBy(
        "pickup_hour"
    )
    return trips_by_hour.agg(*weekday_counts("pickup_datetime"), *category_counts)


def fhv_top_pickup_zones(
    spark: SparkSession, input_dir: str, count: int = 10
) -> DataFrame:
    """List the zones with the most pickups."""
    trips = _read_trips_with_valid_times(spark, input_dir).filter(
        all_not_null("pulocationid")
    )
    pickup_counts = trips.groupBy("pulocationid").agg(F.count("*").alias("trips"))
    top_zones = _with_pickup_labels(
        sort_page(pickup_counts, [desc("trips"), "pulocationid"], count), input_dir
    )
    return top_zones.select("place", "pulocationid", "pu_zone", "pu_borough", "trips")


def fhv_pickup_density(
    spark: SparkSession, input_dir: str, min_hourly_pickups: int = 50
) -> DataFrame:
    """Weight zone centroids by pickup share for heat maps, per hour and for the whole day (hour -1).

    Hours with fewer than `min_hourly_pickups` pickups are too sparse to map and are excluded.
    """
    hourly_counts = (
        _read_trips_with_valid_times(spark, input_dir)
        .groupBy("pulocationid", "pickup_hour")
        .count()
    )
    pickup_counts = (
        hourly_counts.withColumn(
            "pickup_hour", explode(array("pickup_hour", lit(WHOLE_DAY)))
        )
        .groupBy("pickup_hour", "pulocationid")
        .agg(F.sum("count").alias("pickups"))
    )
    centroids = locate_zones(read_table(spark, input_dir, "taxi_zones")).filter(
        all_not_null("latitude")
    )
    centroids = centroids.select(
        col("locationid").alias("pulocationid"), "latitude", "longitude"
    )
    with_centroids = lookup_join(pickup_counts, centroids, ["pulocationid"], "inner")
    return (
        with_centroids.withColumn(
            "all_pickups", F.sum("pickups").over(Window.partitionBy("pickup_hour"))
        )
        .filter(
            (col("pickup_hour") == WHOLE_DAY)
            | (col("all_pickups") >= min_hourly_pickups)
        )
        .select(
            "pickup_hour",
            *centroids.columns,
            "pickups",
            share("pickups", "all_pickups").alias("weight"),
        )
    )


def fhv_fare_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics of fare per mile by distance class, using both linear and midpoint quartiles."""
    trips = _read_trips_with_valid_times(spark, input_dir).filter(
        all_not_null("trip_distance_class")
    )
    stats = box_stats(
        trips, "fare_per_mile", ["trip_distance_class"], rules=("linear", "midpoint")
    )
    return stats.withColumnRenamed("value_count", "trips")


def fhv_fare_box_outliers(
    spark: SparkSession,
    input_dir: str,
    rules: Mapping[str, str | tuple[float, float]] = WHISKER_RULES,
) -> DataFrame:
    """List the trips that are fare-per-mile outliers within their distance class, for each whisker rule."""
    group_key = "trip_distance_class"
    trip_columns = ("pickup_datetime", "pulocationid", "dolocationid", "fare_per_mile")
    trips = materialize(
        _read_trips_with_valid_times(spark, input_dir)
        .filter(all_not_null(group_key))
        .select(group_key, *trip_columns),
        "priced-trips",
    )
    outlier_dfs = map_concurrently(
        spark,
        lambda whiskers: box_outliers(
            trips, "fare_per_mile", [group_key], "midpoint", whiskers
        ),
        rules.values(),
    )
    return union_common(dict(zip(rules, outlier_dfs)), "whisker_rule").select(
        group_key, "whisker_rule", "side", "whisker", *trip_columns
    )


def fhv_cumulative_histogram(
    spark: SparkSession, input_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a cumulative histogram of raw trip times per licence on shared bins, normalised so all bars sum to 1."""
    trips = read_table(spark, input_dir, "fhv_trips")
    licence_column = "hvfhs_license_num"
    bin_counts = histogram(
        trips,
        "trip_time",
        bins,
        [licence_column],
        cumulative=True,
        normalised=True,
        null_groups=False,
    )
    return bin_counts.drop("count", "share").toDF(
        licence_column,
        "bin",
        "lower_seconds",
        "upper_seconds",
        "cumulative_trips",
        "normalised",
    )


def fhv_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of distance, duration, speed and fare measures."""
    return correlation_matrix(
        _read_trips_with_valid_times(spark, input_dir), CORRELATED_MEASURES
    )


def fhv_random_sample(
    spark: SparkSession, input_dir: str, size: int = 50_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` raw trips, capped at 10% of the table, for analysis on a single machine."""
    raw = read_table(spark, input_dir, "fhv_trips")
    return sample_n(raw, min(size, raw.count() // 10), seed)
