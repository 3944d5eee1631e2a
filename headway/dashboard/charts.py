"""Standard dashboard summaries, pivots and lookups. See `trends` for time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from headway.dashboard.access import RowPolicy, RowFilterRule, run_sql
from headway.dashboard.filters import Filter, TimeRange
from headway.dashboard.request import ChartRequest, run_chart
from headway.functions.columns import all_of, all_not_null, quoted_col, recode
from headway.operators.aggregates import (
    Alert,
    Metric,
    aggregate,
    check_alerts,
    distinct_values,
    funnel,
)
from headway.operators.pivots import (
    MARGIN_LABEL,
    NULL_LABEL,
    cross_table,
    pivot_table,
    subtotals,
)
from headway.operators.ranking import percentile_rank, sort_page
from headway.operators.reshape import union_common
from headway.plans.bus import ROLLUP_MARKER
from headway.plans.zones import ZONE_PAIR, with_pickup_zone
from headway.session import map_concurrently
from headway.sources.schemas import SCHEMAS
from headway.sources.tables import read_table

TRIPS_AND_REVENUE = {
    "trips": Metric("count"),
    "revenue": Metric("money_sum", "total_amount"),
}

CARD_PAYMENT, CASH_PAYMENT = 1, 2

CITY_RIDE_FILTERS = (
    Filter("hvfhs_license_num", "in", ("HV0003", "HV0005")),
    Filter("trip_miles", ">=", 1),
    Filter("tips", "is not null"),
    Filter("wav_request_flag", "!=", "Y"),
    Filter("zone_name", "not ilike", "%airport%"),
)
# Mode, unit and count of each range; see `TimeRange.relative`.
PLANNING_RANGES = {
    "last_90_days": ("last", "day", 90),
    "next_2_weeks": ("next", "week", 2),
    "previous_month": ("previous", "month", 1),
    "current_quarter": ("current", "quarter", 1),
}

TRIP_POLICY = RowPolicy(
    roles=("admin", "district", "auditor"),
    rules=(
        RowFilterRule("district", "area", "borough = 'Marrowgate'"),
        RowFilterRule("district", "area", "borough = 'Brenholt'"),
        RowFilterRule("district", None, "vendorid = 2"),
        RowFilterRule("auditor", "payment", "payment_type = 3"),
        RowFilterRule("auditor", "payment", "payment_type = 4"),
        RowFilterRule("auditor", None, "total_amount > 0"),
        RowFilterRule("auditor", None, "trip_distance > 0"),
    ),
)

TOP_FLOWS_QUERY = """
WITH yellow AS (
    SELECT pulocationid, dolocationid, count(*) AS yellow_count, avg(fare_amount) AS yellow_mean_fare
    FROM yellow_trips WHERE fare_amount >= :min_fare GROUP BY ALL
), fhv AS (
    SELECT pulocationid, dolocationid, count(*) AS fhv_count, avg(base_passenger_fare) AS fhv_mean_fare
    FROM fhv_trips WHERE base_passenger_fare >= :min_fare GROUP BY ALL
)
SELECT pulocationid, dolocationid, pickup.zone_name AS pu_zone, dropoff.zone_name AS do_zone,
       yellow_count, fhv_count, yellow_mean_fare, fhv_mean_fare
FROM yellow JOIN fhv USING (pulocationid, dolocationid)
LEFT JOIN taxi_zones pickup ON pickup.locationid = pulocationid
LEFT JOIN taxi_zones dropoff ON dropoff.locationid = dolocationid
ORDER BY yellow_count + fhv_count DESC, pulocationid, dolocationid
"""


def read_zoned_trips(
    spark: SparkSession, input_dir: str, table: str, filters: Sequence[Filter] = ()
) -> DataFrame:
    """Read a raw trip table and enrich it with pickup zone labels for use in charts.

    Eligible chart `filters` are pushed down to the scan.
    """
    pushdown_predicates = [
        f.condition()
        for f in filters
        if f.column in SCHEMAS[table].names and f.test != "is null"
    ]
    trips = read_table(
        spark,
        input_dir,
        table,
        where=all_of(pushdown_predicates) if pushdown_predicates else None,
    )
    return with_pickup_zone(trips, read_table(spark, input_dir, "taxi_zones"))


def chart_metric_query(
    spark: SparkSession,
    input_dir: str,
    filters: Sequence[Filter] = CITY_RIDE_FILTERS,
    ranges: Mapping[str, tuple[str, str, int]] = PLANNING_RANGES,
    as_of: str = "2024-11-15",
) -> DataFrame:
    """Aggregate for-hire trips matching `filters` by borough and time range, keeping groups with at least two trips."""
    request = ChartRequest(
        metrics={
            "trips": Metric("count"),
            "dropoff_zones": Metric("count_distinct", "dolocationid"),
            "mean_miles": Metric("mean", "trip_miles"),
            "min_miles": Metric("min", "trip_miles"),
            "max_miles": Metric("max", "trip_miles"),
            "total_tips": Metric("money_sum", "tips"),
        },
        series=["borough"],
        filters=filters,
        having=[Filter("trips", ">=", 2)],
        time_column="pickup_datetime",
        time_ranges={
            name: TimeRange.relative(as_of, *spec) for name, spec in ranges.items()
        },
    )
    return run_chart(read_zoned_trips(spark, input_dir, "fhv_trips", filters), request)


def row_policy_report(
    spark: SparkSession, input_dir: str, policy: RowPolicy = TRIP_POLICY
) -> DataFrame:
    """Report the yellow trip count and revenue visible to each role, by borough."""
    visible_trips = policy.per_role(read_zoned_trips(spark, input_dir, "yellow_trips"))
    return aggregate(visible_trips, ["role_name", "borough"], TRIPS_AND_REVENUE)


def adhoc_sql_top_flows(
    spark: SparkSession, input_dir: str, min_fare: float = 1.0, row_cap: int = 1000
) -> DataFrame:
    """Compare taxi and for-hire fares on the busiest zone pairs using ad-hoc SQL."""
    fare_columns = {
        "yellow_trips": col("fare_amount"),
        "fhv_trips": col("base_passenger_fare"),
    }
    tables = {
        name: read_table(spark, input_dir, name, where=fare >= min_fare)
        for name, fare in fare_columns.items()
    }
    tables["taxi_zones"] = read_table(spark, input_dir, "taxi_zones")
    return run_sql(spark, tables, TOP_FLOWS_QUERY, {"min_fare": min_fare}, row_cap)


def zone_fare_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute for-hire fare statistics per pickup zone, including the pickup times of the lowest and highest fares."""
    fare_column = "base_passenger_fare"
    metrics = {
        "fares": Metric("count"),
        "nonzero_fares": Metric("count_nonzero", fare_column),
        "fare_sum": Metric("money_sum", fare_column),
        "fare_mean": Metric("mean", fare_column),
        "fare_min": Metric("min", fare_column),
        "fare_max": Metric("max", fare_column),
        "fare_median": Metric("median", fare_column),
        "fare_p90": Metric("percentile", fare_column, level=0.9),
        "fare_std": Metric("std", fare_column),
        "fare_var": Metric("var", fare_column),
        "cheapest_at": Metric("argmin", fare_column, by="pickup_datetime"),
        "dearest_at": Metric("argmax", fare_column, by="pickup_datetime"),
    }
    trips = read_table(
        spark, input_dir, "fhv_trips", where=all_not_null("pulocationid", fare_column)
    )
    return aggregate(trips, ["pulocationid"], metrics)


def fare_percentile_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the percentile rank of each for-hire trip's fare within its pickup zone, as a fraction."""
    trips = read_table(spark, input_dir, "fhv_trips").filter(
        all_not_null("pulocationid")
    )
    fares = trips.select("pulocationid", "pickup_datetime", "base_passenger_fare")
    return percentile_rank(fares, "base_passenger_fare", ["pulocationid"])


def payment_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot green trip counts and mean tips by borough and payment type, with margins."""
    default_label = when(all_not_null("payment_type"), "other").otherwise("missing")
    payment_label = recode(
        "payment_type", {CARD_PAYMENT: "card", CASH_PAYMENT: "cash"}, default_label
    )
    pivot_df = pivot_table(
        read_zoned_trips(spark, input_dir, "green_trips").withColumn(
            "payment", payment_label
        ),
        index=["borough"],
        columns=["payment"],
        metrics={"trips": Metric("count"), "mean_tip": Metric("mean", "tip_amount")},
        values=[("card",), ("cash",), ("other",), ("missing",)],
        margins=True,
        header="{value}_{metric}",
    )
    pivot_df = pivot_df.toDF(*map(str.lower, pivot_df.columns))
    label = when(col("is_margin"), MARGIN_LABEL).otherwise(
        coalesce("borough", lit(NULL_LABEL))
    )
    return pivot_df.withColumn("borough", label).fillna(
        0, [name for name in pivot_df.columns if name.endswith("_trips")]
    )


def pivot_layouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot green trips by borough and payment type in three layouts, then unpivot each into labelled cells."""
    labels = {"borough": col("borough"), "payment": col("payment_type").cast("string")}
    trips = (
        read_zoned_trips(spark, input_dir, "green_trips")
        .withColumns(labels)
        .fillna(NULL_LABEL, list(labels))
    )
    metrics = {
        "trips": Metric("count"),
        "mean_tip": Metric("mean", "tip_amount"),
        "mean_ehail_fee": Metric("mean", "ehail_fee"),
    }
    layouts = {
        "no_columns": ([], "columns"),
        "metrics_on_columns": (["payment"], "columns"),
        "metrics_on_rows": (["payment"], "rows"),
    }

    def build_layout_cells(layout: str) -> DataFrame:
        columns, axis = layouts[layout]
        pivot_df = pivot_table(
            trips, ["borough"], columns, metrics, metrics_on=axis, drop_empty=True
        )
        row_keys = ["metric", "borough"] if axis == "rows" else ["borough"]
        cells = [
            struct(lit(name), quoted_col(name).cast("double"))
            for name in pivot_df.columns
            if name not in row_keys
        ]
        cell_array = array(*cells).cast(
            "array<struct<column_label: string, cell_value: double>>"
        )
        return pivot_df.select(
            concat_ws(", ", *row_keys).alias("row_label"), inline(cell_array)
        )

    return union_common(
        dict(zip(layouts, map_concurrently(spark, build_layout_cells, layouts))),
        "layout",
    )


def pivot_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate pickup area against company and shared-ride flag, with all subtotals and per-cell trip shares."""
    return cross_table(
        read_zoned_trips(spark, input_dir, "fhv_trips"),
        rows=["borough", "service_zone"],
        columns=["hvfhs_license_num", "shared_match_flag"],
        metrics={
            "trips": Metric("count"),
            "mean_miles": Metric("mean", "trip_miles"),
            "std_miles": Metric("sample_std", "trip_miles"),
        },
        share_of="trips",
    )


def zone_hierarchy_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up yellow trip counts and revenue at every level of the borough, service zone and zone hierarchy."""
    trips = read_zoned_trips(spark, input_dir, "yellow_trips")
    return subtotals(
        trips, {"depth": ["borough", "service_zone", "zone_name"]}, TRIPS_AND_REVENUE
    )


def threshold_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate alerts on each bus route for low speed, service shortfall, and more service than scheduled."""
    shortfall = col("scheduled_number_of_buses") - col("actual_number_of_buses")
    alerts = {
        "slow_route": Alert(Metric("min", "average_speed"), "<", 8),
        "service_shortfall": Alert(Metric("sum", shortfall), ">=", 500),
        "over_delivery": Alert(
            Metric("sum", (col("service_delivered") > 1).cast("int"))
        ),
    }
    routes = read_table(spark, input_dir, "bus_facts").filter(
        col("route_id") != ROLLUP_MARKER
    )
    return check_alerts(routes, alerts, ["route_id"])


def shared_ride_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each company's trips at each stage of the shared-ride funnel: all, requested, matched and tipped."""
    stages = {
        "all": lit(True),
        "requested": col("shared_request_flag") == "Y",
        "matched": col("shared_match_flag") == "Y",
        "tipped": col("tips") > 0,
    }
    trips = read_table(spark, input_dir, "fhv_trips").filter(
        all_not_null("hvfhs_license_num")
    )
    return funnel(trips, stages, ["hvfhs_license_num"]).withColumnRenamed(
        "count", "trips"
    )


def filter_values(
    spark: SparkSession,
    input_dir: str,
    table: str = "subway_stops",
    columns: Sequence[str] = ("stop_id", "track", "service_date"),
    limit: int = 1000,
) -> DataFrame:
    """Return dashboard filter options: the first `limit` distinct values of each column."""
    df = read_table(spark, input_dir, table)
    filter_value = col("value").cast("string").alias("filter_value")
    options = {
        column: distinct_values(df, column, limit).select("place", filter_value)
        for column in columns
    }
    return union_common(options, "column_name")


def trip_detail_page(
    spark: SparkSession, input_dir: str, size: int = 50, offset: int = 100
) -> DataFrame:
    """Return one page of yellow trips paid by card, sorted by total amount descending."""
    tiebreakers = ("tpep_pickup_datetime", *ZONE_PAIR, "trip_distance")
    trips = read_table(spark, input_dir, "yellow_trips").filter(
        col("payment_type") == CARD_PAYMENT
    )
    sort_order = [desc_nulls_last("total_amount"), *map(asc_nulls_last, tiebreakers)]
    return sort_page(
        trips.select("total_amount", *tiebreakers), sort_order, size, offset
    )
