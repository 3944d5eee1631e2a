"""Time series for the dashboards. Each job first aggregates the trips to one row per series and period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sequence,
    to_date,
    when,
)

from headway.dashboard.charts import read_zoned_trips
from headway.dashboard.filters import Filter, CalendarInterval, TimeRange
from headway.dashboard.request import (
    RANGE_COLUMN,
    ChartRequest,
    RequestError,
    PostProcessingStep,
    run_chart,
)
from headway.functions.columns import all_not_null
from headway.functions.numbers import MONEY, to_cents, to_dollars
from headway.functions.times import (
    bucket_time,
    month_start,
    normalize_time,
    seconds_between,
)
from headway.operators import series
from headway.operators.aggregates import (
    Metric,
    aggregate,
    fill_missing_cells,
    limit_series,
)
from headway.operators.figures import with_window_metrics
from headway.operators.forecast import (
    backtest_accuracy,
    backtest_series,
    forecast_series,
)
from headway.operators.joins import lookup_join
from headway.operators.reshape import stack_columns
from headway.plans.job import Job
from headway.plans.taxi_rules import YELLOW
from headway.scratch import materialize
from headway.sources.delimited import write_csv
from headway.sources.tables import read_table, table_path

ZONE = ["pulocationid"]
DAY = "pickup_date"
MONTH = "month_start"
TRIPS = {"trips": Metric("count")}
REVENUE = {"revenue": Metric("money_sum", "total_amount")}
FARES = {"fares": Metric("money_sum", "base_passenger_fare")}

CLOCK_GRAINS = ("30s", "5m", "15m", "1h", "6h")
CALENDAR_GRAINS = (
    "day",
    "week",
    "week_from_sunday",
    "week_to_saturday",
    "month",
    "quarter",
    "year",
)
CHART_GRAINS = CLOCK_GRAINS + CALENDAR_GRAINS

DAILY_BOROUGH_DEMAND = ChartRequest(
    metrics=TRIPS,
    series=["borough"],
    filters=[Filter("trip_miles", ">", 0), Filter("borough", "is not null")],
    time_column="pickup_datetime",
    grain="day",
    period_column=DAY,
    fill_value=0,
    offsets={"week_ago": CalendarInterval(1, "week")},
    steps=[
        PostProcessingStep(
            "compare",
            dict(
                source="trips",
                baseline="trips_week_ago",
                how="difference",
                name="week_difference",
            ),
        ),
        PostProcessingStep(
            "rolling",
            dict(
                columns={"trips": "rolling_mean"},
                statistic="mean",
                window=7,
                min_periods=1,
            ),
        ),
        PostProcessingStep(
            "contribution", dict(columns={"trips": "day_share"}, within=[DAY])
        ),
    ],
)

_AUTUMN_RANGE = TimeRange(datetime(2024, 10, 1, 12), datetime(2024, 11, 15, 12))
AUTUMN_PERIOD_COMPARISON = ChartRequest(
    metrics={**TRIPS, **FARES},
    series=["borough"],
    time_column="pickup_datetime",
    time_ranges={"autumn": _AUTUMN_RANGE},
    grain="day",
    period_column=DAY,
    offsets={
        "month": CalendarInterval(1, "month"),
        "previous": _AUTUMN_RANGE.length(),
        "start": _AUTUMN_RANGE.since(datetime(2024, 1, 1, 12)),
    },
)
DEMAND_MODEL = {"seasons": ["weekly"], "floor": 0}
WEEKLY_AGGREGATIONS = {
    "active_days": "count",
    "weekly_sum": "sum",
    "weekly_mean": "mean",
    "weekly_median": "median",
}


def _aggregate_daily_by_zone(
    trips: DataFrame, time_column: str, metrics: Mapping[str, Metric]
) -> DataFrame:
    """Aggregate trip metrics by pickup zone and date."""
    dated_trips = trips.filter(all_not_null(*ZONE, time_column)).withColumn(
        DAY, to_date(time_column)
    )
    return aggregate(dated_trips, [*ZONE, DAY], metrics)


def _aggregate_monthly_revenue(trips: DataFrame, group_column: str) -> DataFrame:
    """Sum yellow trip revenue by `group_column` and pickup month."""
    dated_trips = trips.filter(all_not_null(group_column, YELLOW.pickup)).withColumn(
        MONTH, month_start(YELLOW.pickup)
    )
    return aggregate(dated_trips, [group_column, MONTH], REVENUE)


def _load_daily_yellow_metrics(
    spark: SparkSession, input_dir: str, metrics: Mapping[str, Metric]
) -> DataFrame:
    return _aggregate_daily_by_zone(
        read_table(spark, input_dir, "yellow_trips"), YELLOW.pickup, metrics
    )


def _load_daily_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count for-hire trips by zone and date, and materialize the result so it is cheap to reuse."""
    return materialize(
        _aggregate_daily_by_zone(
            read_table(spark, input_dir, "fhv_trips"), "pickup_datetime", TRIPS
        ),
        "zone-days",
    )


def dashboard_chart_request(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    request: ChartRequest = DAILY_BOROUGH_DEMAND,
    table: str = "fhv_trips",
) -> DataFrame:
    """Run a chart request on a trip table and export the result as CSV. Defaults to daily borough demand."""
    chart_df = materialize(
        run_chart(read_zoned_trips(spark, input_dir, table, request.filters), request),
        "chart",
    )
    Job(spark, output_dir).stages.save(
        "chart_csv", lambda path: write_csv(chart_df, path, escape_formulas=True)
    )
    return chart_df


def chart_range_offset(
    spark: SparkSession,
    input_dir: str,
    request: ChartRequest = AUTUMN_PERIOD_COMPARISON,
) -> DataFrame:
    """Compare for-hire trips in one time range with earlier offset ranges, which need not overlap it."""
    if len(request.time_ranges) != 1:
        raise RequestError("this chart needs exactly one time range")
    return run_chart(
        read_zoned_trips(spark, input_dir, "fhv_trips", request.filters), request
    ).drop(RANGE_COLUMN)


def period_over_period(
    spark: SparkSession, input_dir: str, weeks_back: Sequence[int] = (1, 4)
) -> DataFrame:
    """Compare each zone's daily for-hire demand with earlier weeks (by default, one and four weeks back)."""
    daily_df = _load_daily_demand(spark, input_dir)
    comparison_df = daily_df
    for weeks in weeks_back:
        baseline_column = f"trips_{weeks}w"
        comparison_df = series.with_prior_period(
            comparison_df,
            ZONE,
            DAY,
            {"trips": baseline_column},
            weeks,
            "week",
            history=daily_df,
        )
        for method in ("difference", "change", "ratio"):
            comparison_df = series.compare(
                comparison_df, "trips", baseline_column, method, f"{method}_{weeks}w"
            )
    return comparison_df


def time_grain_counts(
    spark: SparkSession,
    input_dir: str,
    grains: Sequence[str] = CHART_GRAINS,
    offset_hours: float = -5,
) -> DataFrame:
    """Count train arrivals at each time grain, using a fixed UTC offset.

    Events are pre-aggregated at the first grain, which must evenly divide the others, and then rolled up.
    """
    arrivals = read_table(spark, input_dir, "subway_stops").filter(
        all_not_null("arrival_time")
    )
    arrival_times = arrivals.select(
        normalize_time("arrival_time", "epoch_s", offset_hours).alias("time")
    )
    base_counts = arrival_times.groupBy(
        bucket_time("time", grains[0]).alias("time")
    ).count()
    bucketed_df = base_counts.select(
        "count", *(bucket_time("time", grain).alias(grain) for grain in grains)
    )
    unpivoted_df = stack_columns(
        bucketed_df, grains, "timestamp_ntz", keep=["count"]
    ).filter(all_not_null("value"))
    return (
        unpivoted_df.groupBy("column_name", "value")
        .sum("count")
        .toDF("grain", "bucket", "stop_events")
    )


def rolling_zone_revenue(
    spark: SparkSession, input_dir: str, window: int = 7
) -> DataFrame:
    """Compute rolling statistics of each zone's daily taxi revenue over its last `window` days with trips."""
    daily_df = _load_daily_yellow_metrics(spark, input_dir, REVENUE)
    statistics = {name: name for name in ("sum", "min", "max", "median", "mean")} | {
        "q1": "quantile",
        "std": "std",
    }
    for name, statistic in statistics.items():
        daily_df = series.rolling(
            daily_df,
            ZONE,
            DAY,
            {"revenue": f"rolling_{name}"},
            statistic,
            window,
            level=0.25,
        )
    money_columns = {
        name: col(name).cast(MONEY) for name in ("rolling_sum", "rolling_median")
    }
    return series.skip_first(daily_df, ZONE, DAY, window - 1).withColumns(money_columns)


def rolling_zone_shape(
    spark: SparkSession, input_dir: str, window: int = 7
) -> DataFrame:
    """Compute centered rolling statistics of each zone's daily taxi revenue.

    Adds the triangular-weighted mean, skewness, kurtosis, and covariance and correlation with the trip count.
    """
    daily_df = _load_daily_yellow_metrics(spark, input_dir, {**TRIPS, **REVENUE})
    triangular_weights = [min(i + 1, window - i) for i in range(window)]
    daily_df = series.weighted_rolling(
        daily_df, ZONE, DAY, {"revenue": "peaked_mean"}, triangular_weights, center=True
    )
    for statistic, other_column in (
        ("skew", None),
        ("kurt", None),
        ("cov", "trips"),
        ("corr", "trips"),
    ):
        columns = {"revenue": f"rolling_{statistic}"}
        daily_df = series.rolling(
            daily_df,
            ZONE,
            DAY,
            columns,
            statistic,
            window,
            center=True,
            other=other_column,
        )
    return daily_df


def cumulative_zone_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the cumulative sum, min and max and the day-over-day changes of each zone's daily taxi revenue."""
    daily_df = _load_daily_yellow_metrics(spark, input_dir, REVENUE)
    for statistic in ("sum", "min", "max"):
        daily_df = series.cumulative(
            daily_df, ZONE, DAY, {"revenue": f"running_{statistic}"}, statistic
        )
    daily_df = series.difference(
        daily_df, ZONE, DAY, {"revenue": "change_from_previous"}
    )
    daily_df = series.difference(
        daily_df, ZONE, DAY, {"revenue": "relative_change"}, relative=True
    )
    daily_df = series.difference(
        daily_df, ZONE, DAY, {"revenue": "change_from_next"}, periods=-1
    )
    return daily_df.withColumns(
        {
            name: col(name).cast(MONEY)
            for name, dtype in daily_df.dtypes
            if "decimal" in dtype
        }
    )


def resample_zone_miles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample each zone's mean for-hire trip distance to daily frequency, using four gap-filling methods."""
    trips = read_table(spark, input_dir, "fhv_trips", where=col("trip_miles") > 0)
    daily_df = _aggregate_daily_by_zone(
        trips, "pickup_datetime", {**TRIPS, "mean_miles": Metric("mean", "trip_miles")}
    )
    resampled_df = series.fill_calendar(daily_df, ZONE, DAY, "day").fillna({"trips": 0})
    fill_methods = {
        "zero_filled": "asfreq",
        "forward_filled": "ffill",
        "back_filled": "bfill",
        "interpolated": "linear",
    }
    for name, method in fill_methods.items():
        resampled_df = series.fill_gaps(
            resampled_df, ZONE, DAY, {"mean_miles": name}, method, fill_value=0.0
        )
    return resampled_df


def citywide_second_series(
    spark: SparkSession, input_dir: str, grain: str = "1s", window: int = 60
) -> DataFrame:
    """Build a citywide for-hire time series of cumulative and rolling fares and gap-filled shared-ride miles.

    There is one row per period (one second by default) with a pickup. Rolling metrics cover the last `window` rows.
    """
    fares = col("fares")
    miles = col("trip_miles")
    time_column = "pickup_second"
    money_metrics = {
        "running_sum": series.cumulative_metric(fares, "sum"),
        "running_max": series.cumulative_metric(fares, "max"),
        "change_from_previous": series.difference_metric(fares),
    }
    rolling_metrics = {
        f"rolling_{name}": series.rolling_metric(fares, name, window)
        for name in ("mean", "median")
    }
    fills_by_method = series.gap_fill_metrics(col("shared_miles"), time_column)
    fill_metrics = {
        "forward_filled": fills_by_method["ffill"],
        "back_filled": fills_by_method["bfill"],
        "interpolated": fills_by_method["time"],
    }

    trips = read_table(spark, input_dir, "fhv_trips").filter(
        all_not_null("pickup_datetime")
    )
    period_df = trips.groupBy(
        bucket_time("pickup_datetime", grain).alias(time_column)
    ).agg(
        count("*").alias("trips"),
        coalesce(F.sum(to_cents("base_passenger_fare")), lit(0)).alias("fares"),
        avg(when((col("shared_match_flag") == "Y") & (miles > 0), miles)).alias(
            "shared_miles"
        ),
    )
    return with_window_metrics(
        period_df, (), time_column, money_metrics | rolling_metrics | fill_metrics
    ).select(
        time_column,
        "trips",
        *(to_dollars(name).alias(name) for name in ("fares", *money_metrics)),
        *((col(name) / 100).alias(name) for name in rolling_metrics),
        "shared_miles",
        *fill_metrics,
    )


def weekly_zone_resample(
    spark: SparkSession,
    input_dir: str,
    period: str = "week",
    methods: Mapping[str, str] = WEEKLY_AGGREGATIONS,
) -> DataFrame:
    """Downsample each zone's daily for-hire fares, weekly by default. Dates without trips count as missing, not 0."""
    daily_df = _aggregate_daily_by_zone(
        read_table(spark, input_dir, "fhv_trips"), "pickup_datetime", FARES
    )
    resampled_df = series.downsample(
        daily_df,
        ZONE,
        DAY,
        period,
        {name: ("fares", method) for name, method in methods.items()},
    )
    metric_columns = (
        col(name).cast(MONEY) if method == "sum" else name
        for name, method in methods.items()
    )
    return resampled_df.select(
        *ZONE, to_date(DAY).alias(f"{period}_start"), *metric_columns
    )


def top_zone_contribution(
    spark: SparkSession, input_dir: str, zones: int = 10
) -> DataFrame:
    """Return the top zones' monthly taxi revenue as a share of their monthly total and of each zone's total."""
    paid_trips = read_table(
        spark, input_dir, "yellow_trips", where=col("total_amount") > 0
    )
    monthly_df = materialize(
        _aggregate_monthly_revenue(paid_trips, "pulocationid"), "zone-months"
    )
    top_zones_df = limit_series(monthly_df, ZONE, Metric("sum", "revenue"), zones)
    aligned_df = series.align_periods(top_zones_df, ZONE, MONTH, {"revenue": 0})
    month_share_df = series.contribution(
        aligned_df, {"revenue": "month_share"}, within=[MONTH]
    )
    return series.contribution(month_share_df, {"revenue": "zone_share"}, within=ZONE)


def revenue_waterfall(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down the change in monthly taxi revenue by payment type. Null payment types map to -1."""
    trips = read_table(spark, input_dir, "yellow_trips").fillna({"payment_type": -1})
    waterfall_df = series.waterfall(
        _aggregate_monthly_revenue(trips, "payment_type"),
        MONTH,
        "payment_type",
        "revenue",
    )
    waterfall_df = waterfall_df.withColumnRenamed("period_total", "month_total")
    return waterfall_df.withColumns(
        {name: col(name).cast(MONEY) for name in ("step", "balance", "month_total")}
    )


def paired_series_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a paired t-test of each zone's daily mean for-hire wait time against the busiest zone's."""
    trips = read_table(spark, input_dir, "fhv_trips").filter(
        col("pickup_datetime") > col("request_datetime")
    )
    mean_wait = Metric("mean", seconds_between("request_datetime", "pickup_datetime"))
    daily_df = materialize(
        _aggregate_daily_by_zone(
            trips, "pickup_datetime", {**TRIPS, "wait": mean_wait}
        ),
        "zone-days",
    )
    busiest_zone_id = (
        limit_series(daily_df, ZONE, Metric("sum", "trips"), 1)
        .agg(F.min("pulocationid"))
        .first()[0]
    )
    t_test_df = series.paired_t_test(
        daily_df, "pulocationid", DAY, "wait", busiest_zone_id
    )
    control_id = lit(busiest_zone_id).cast("long").alias("control_id")
    paired_days = col("pairs").alias("paired_days")
    return t_test_df.select(
        *ZONE, control_id, paired_days, "lift_pct", "t_value", "p_value"
    )


def _load_demand_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each zone's daily for-hire trip count as `actual`, zero-filled over a shared date spine."""
    daily_df = _load_daily_demand(spark, input_dir)
    date_spine = daily_df.agg(sequence(F.min(DAY), F.max(DAY))).scalar()
    return fill_missing_cells(
        daily_df, ZONE, DAY, date_spine, {"trips": 0}
    ).withColumnRenamed("trips", "actual")


def zone_demand_forecast(
    spark: SparkSession, input_dir: str, horizon_days: int = 10, interval: float = 0.8
) -> DataFrame:
    """Forecast each zone's daily for-hire trips. All zones share one date spine, with missing days filled with 0."""
    history_df = _load_demand_history(spark, input_dir)
    return forecast_series(
        history_df, ZONE, DAY, "actual", "day", horizon_days, interval, **DEMAND_MODEL
    )


def zone_forecast_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    horizon_days: int = 10,
    interval: float = 0.8,
    step_days: int = 10,
    min_train_days: int = 180,
) -> DataFrame:
    """Backtest the zone demand forecast on held-out days, with a cutoff every `step_days` days.

    Writes each forecast with its actual value, and a summary per horizon to `zone_forecast_accuracy`.
    """
    schedule = horizon_days, step_days, min_train_days
    job = Job(spark, output_dir, schedule=schedule, interval=interval)
    job.depend_on(table_path(input_dir, "fhv_trips"))

    def run_backtest() -> DataFrame:
        history_df = _load_demand_history(spark, input_dir)
        return backtest_series(
            history_df,
            ZONE,
            DAY,
            "actual",
            "day",
            *schedule,
            interval=interval,
            **DEMAND_MODEL,
        )

    backtest_df = job.stage("zone_forecast_backtest", run_backtest)
    job.stage(
        "zone_forecast_accuracy", lambda: backtest_accuracy(backtest_df, "actual")
    )
    return backtest_df.withColumnRenamed("cutoff", "cutoff_date")


def zone_forecast_accuracy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    busy_threshold: float = 5,
) -> DataFrame:
    """Summarize backtest accuracy per horizon, split by whether a zone averages at least `busy_threshold` daily trips.

    Prediction intervals cannot achieve their nominal coverage on counts that are nearly all 0, so low-volume
    zones would distort the coverage metric.
    """
    zone_flags = (
        _load_demand_history(spark, input_dir)
        .groupBy(*ZONE)
        .agg((avg("actual") >= busy_threshold).alias("is_busy"))
    )
    backtest_df = lookup_join(
        zone_forecast_backtest(spark, input_dir, output_dir), zone_flags, ZONE
    )
    return backtest_accuracy(backtest_df, "actual", ["is_busy"])
