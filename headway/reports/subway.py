"""Reports on subway service: coverage, volume, dwell times and run durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    hour,
    lit,
    month,
    quarter,
    to_date,
    when,
)

from headway.functions.columns import all_not_null
from headway.functions.text import extract_station_id
from headway.functions.times import (
    epoch_to_local,
    is_weekend,
    month_start,
    parse_iso_date,
)
from headway.operators.aggregates import Metric, daily_volume, weekday_counts
from headway.operators.distributions import density_curve, histogram
from headway.operators.joins import lookup_join
from headway.operators.pivots import approx_distinct_cube
from headway.operators.ranking import sort_page
from headway.operators.reshape import union_all
from headway.plans.subway import (
    read_final_runs,
    span_seconds,
    with_borough,
    with_dwell,
    with_spans,
)
from headway.scratch import materialize
from headway.sources.tables import read_table

ALL_HOURS = -1


def _read_stop_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw stop events, parsing `service_date` and adding `station`."""
    stops = read_table(spark, input_dir, "subway_stops")
    return stops.withColumns(
        {
            "service_date": parse_iso_date("service_date"),
            "station": extract_station_id("stop_id"),
        }
    )


def _read_stop_events_with_borough(spark: SparkSession, input_dir: str) -> DataFrame:
    stations = read_table(spark, input_dir, "subway_stations")
    return with_borough(_read_stop_events(spark, input_dir), stations).filter(
        all_not_null("borough")
    )


def _read_runs_with_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    return with_spans(
        read_table(spark, input_dir, "subway_trips"),
        read_table(spark, input_dir, "subway_stops"),
    )


def _rank_top_stations(
    stats: DataFrame, stations: DataFrame, metric_col: str, count: int
) -> DataFrame:
    """Return the top stations by `metric_col`, labeled with their borough (the first alphabetically, if several)."""
    boroughs = stations.groupBy(extract_station_id("stop_id").alias("station")).agg(
        F.min("borough").alias("borough")
    )
    top_stations = lookup_join(
        sort_page(stats, [desc(metric_col), "station"], count), boroughs, ["station"]
    )
    label = concat("station", lit(" ("), "borough", lit(")")).alias("label")
    return top_stations.select(
        "place", "station", "borough", label, *stats.drop("station").columns
    )


def _dwell_aggregates() -> list[Column]:
    return [
        F.count("*").alias("stop_events"),
        avg("stop_duration_seconds").alias("mean_dwell_seconds"),
    ]


def subway_borough_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct runs, platforms and stations per borough, plus their sums and overall distinct counts.

    The sums differ from the distinct counts because a run is counted in every borough it enters.
    """
    metric_cols = {"runs": "trip_uid", "platforms": "stop_id", "stations": "station"}
    distinct_counts = [
        count_distinct(column).alias(name) for name, column in metric_cols.items()
    ]
    stops = _read_stop_events_with_borough(spark, input_dir)
    borough_counts = materialize(
        stops.groupBy("borough").agg(*distinct_counts), "boroughs"
    )
    counts_by_scope = {
        "borough": borough_counts,
        "sum": borough_counts.agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols)
        ),
        "distinct": stops.agg(*distinct_counts),
    }
    return union_all(
        counts.select(lit(scope).alias("scope"), "*")
        for scope, counts in counts_by_scope.items()
    )


def subway_daily_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct runs and stop events per service date, and include the mean daily run count."""
    metrics = {
        "runs": Metric("count_distinct", "trip_uid"),
        "stop_events": Metric("count"),
    }
    return daily_volume(_read_stop_events(spark, input_dir), "service_date", metrics)


def subway_borough_day_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean daily runs per borough: overall, on weekdays and on weekends."""
    stops = _read_stop_events_with_borough(spark, input_dir).filter(
        all_not_null("service_date")
    )
    daily_runs = stops.groupBy("borough", "service_date").agg(
        count_distinct("trip_uid").alias("runs")
    )
    weekend = is_weekend("service_date")
    runs = col("runs")
    profile = daily_runs.groupBy("borough").agg(
        F.count("*").alias("active_days"),
        avg(runs).alias("mean_daily_runs"),
        avg(when(~weekend, runs)).alias("weekday_mean"),
        avg(when(weekend, runs)).alias("weekend_mean"),
    )
    return profile.fillna(0.0, ["weekday_mean", "weekend_mean"])


def subway_top_routes(
    spark: SparkSession, input_dir: str, count: int = 10
) -> DataFrame:
    """List the routes with the most runs."""
    runs = read_table(spark, input_dir, "subway_trips").filter(all_not_null("route_id"))
    return sort_page(
        runs.groupBy("route_id").agg(F.count("*").alias("runs")),
        [desc("runs"), "route_id"],
        count,
    )


def subway_busiest_stations(
    spark: SparkSession, input_dir: str, count: int = 10
) -> DataFrame:
    """List the stations with the most stop events per day of service."""
    by_station_day = (
        _read_stop_events(spark, input_dir)
        .filter(all_not_null("station", "service_date"))
        .groupBy("station", "service_date")
    )
    stats = (
        by_station_day.count()
        .groupBy("station")
        .agg(avg("count").alias("mean_daily_events"))
    )
    return _rank_top_stations(
        stats,
        read_table(spark, input_dir, "subway_stations"),
        "mean_daily_events",
        count,
    )


def subway_longest_dwell(
    spark: SparkSession, input_dir: str, count: int = 10
) -> DataFrame:
    """List the stations with the longest mean dwell time."""
    stats = (
        with_dwell(_read_stop_events(spark, input_dir))
        .filter(all_not_null("station"))
        .groupBy("station")
        .agg(*_dwell_aggregates())
    )
    return _rank_top_stations(
        stats,
        read_table(spark, input_dir, "subway_stations"),
        "mean_dwell_seconds",
        count,
    )


def subway_longest_dwell_platforms(
    spark: SparkSession, input_dir: str, count: int = 10
) -> DataFrame:
    """List the platforms with the longest mean dwell time, so each direction is ranked separately."""
    stats = (
        with_dwell(_read_stop_events(spark, input_dir))
        .filter(all_not_null("stop_id"))
        .groupBy("stop_id")
        .agg(*_dwell_aggregates())
    )
    top_platforms = sort_page(stats, [desc("mean_dwell_seconds"), "stop_id"], count)
    return with_borough(top_platforms, read_table(spark, input_dir, "subway_stations"))


def subway_dwell_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean dwell time per arrival hour, with the overall mean reported as hour -1."""
    hours = array(hour(epoch_to_local("arrival_time")), lit(ALL_HOURS))
    events = with_dwell(_read_stop_events(spark, input_dir)).withColumn(
        "arrival_hour", explode(hours)
    )
    return (
        events.filter(all_not_null("arrival_hour"))
        .groupBy("arrival_hour")
        .agg(*_dwell_aggregates())
    )


def subway_arrival_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count train arrivals by hour and day of week, for a heat map."""
    arrivals = _read_stop_events(spark, input_dir).select(
        epoch_to_local("arrival_time").alias("arrival")
    )
    by_hour = arrivals.groupBy(hour("arrival").alias("arrival_hour"))
    return by_hour.agg(*weekday_counts("arrival")).filter(all_not_null("arrival_hour"))


def subway_overlong_runs(
    spark: SparkSession, input_dir: str, hours: float = 24, count: int = 5
) -> DataFrame:
    """List the longest runs exceeding `hours`. These are trains that the feed lost track of."""
    columns = ("trip_uid", "trip_id", "route_id", "trip_duration_hours", "stop_events")
    overlong_runs = (
        _read_runs_with_spans(spark, input_dir)
        .filter(col("trip_duration_hours") > hours)
        .select(*columns)
    )
    return sort_page(overlong_runs, [desc("trip_duration_hours"), "trip_uid"], count)


def run_duration_histogram(
    spark: SparkSession, input_dir: str, bins: int = 50
) -> DataFrame:
    """Build a histogram of run durations, binning on integer seconds to avoid rounding errors at bin edges."""
    return histogram(
        _read_runs_with_spans(spark, input_dir), span_seconds(), bins, padding=1800
    ).select(
        "bin",
        (col("lower") / 3600).alias("lower_hours"),
        (col("upper") / 3600).alias("upper_hours"),
        col("count").alias("runs"),
        col("cumulative_count").alias("cumulative_runs"),
        "share",
    )


def run_duration_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the density curve to overlay on the run duration histogram."""
    durations = materialize(
        read_final_runs(spark, input_dir).select("trip_duration_hours"), "durations"
    )
    return density_curve(durations, "trip_duration_hours").withColumnRenamed(
        "position", "hours"
    )


def time_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the date and hour dimension from train arrival times."""
    arrivals = _read_stop_events(spark, input_dir).select(
        epoch_to_local("arrival_time").alias("arrival")
    )
    date_hours = arrivals.select(
        to_date("arrival").alias("calendar_date"), hour("arrival").alias("hour_of_day")
    )
    return (
        date_hours.distinct()
        .filter(all_not_null("calendar_date"))
        .withColumns(
            {
                "half_day": when(col("hour_of_day") < 12, "AM").otherwise("PM"),
                "month_num": month("calendar_date"),
                "quarter_num": quarter("calendar_date"),
            }
        )
    )


def approx_station_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct runs per station and month, with subtotals for each dimension and a grand total."""
    stops = _read_stop_events(spark, input_dir).withColumn(
        "month_start", month_start("service_date")
    )
    keys = ("station", "month_start")
    return approx_distinct_cube(
        stops.filter(all_not_null(*keys)), keys, "trip_uid"
    ).toDF(*keys, "stop_events", "approx_runs")
