"""Bus performance ETL: merge four report feeds into monthly route records with scores and locations."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnull,
    lit,
    min_by,
    month,
    when,
    year,
)
from pyspark.sql.types import StructType

from headway import sizing
from headway.functions.columns import all_of, bucketize, indicator, all_not_null, recode
from headway.functions.numbers import bounded_mean, percentage
from headway.operators.duplicates import dedup_by_key
from headway.operators.impute import (
    fill_from_statistics,
    group_statistics,
    impute_from_groups,
)
from headway.operators.joins import lookup_join
from headway.operators.profiling import count_missing
from headway.operators.reshape import aggregate_into_rows
from headway.operators.spatial import join_points_in_shapes
from headway.plans.job import Job
from headway.scratch import materialize
from headway.session import map_concurrently, run_concurrently
from headway.sources.delimited import AUTO_MULTILINE_DIALECT, Dialect, read_csv
from headway.sources.schemas import SCHEMAS
from headway.sources.store import TableStore, Warehouse
from headway.sources.tables import read_table

log = logging.getLogger(__name__)

ROUTE_GROUP_KEYS = ("route_id", "borough", "trip_type")
REPORT_KEYS = (*ROUTE_GROUP_KEYS, "day_period")
ROLLUP_MARKER = "Systemwide"

# Each feed's measure columns, and the column that holds its source line number in the merged table.
FEED_MEASURES = {
    "journeys": ("number_of_customers", "additional_travel_time"),
    "waits": ("wait_assessment",),
    "speeds": ("average_speed",),
    "service": (
        "scheduled_number_of_buses",
        "actual_number_of_buses",
        "service_delivered",
    ),
}
FEED_LINE_COLUMNS = {
    "journeys": "journey_line",
    "waits": "wait_line",
    "speeds": "speed_line",
    "service": "service_line",
}

MEDIAN_IMPUTED_COLUMNS = FEED_MEASURES["service"]
MEAN_IMPUTED_COLUMNS = (*FEED_MEASURES["waits"], *FEED_MEASURES["speeds"])

# Each level's upper bound is inclusive.
PERFORMANCE_EDGES = (0, 0.5, 0.7, 0.85, 1)
PERFORMANCE_LEVELS = ("Low", "Moderate", "Good", "Excellent")

# Each journey row fans out to about a dozen merged rows, so keep input partitions small.
_JOURNEY_BYTES_PER_TASK = 1 << 16


def feed_schema(feed: str) -> StructType:
    """Return the schema of a report feed."""
    names = ("line_no", *REPORT_KEYS, "report_month", *FEED_MEASURES[feed])
    return StructType([SCHEMAS["bus_facts"][name] for name in names])


def convert_feeds(
    feed_paths: Mapping[str, str],
    store: TableStore,
    dialect: Dialect = AUTO_MULTILINE_DIALECT,
) -> None:
    """Overwrite each feed's typed Parquet table from CSV; `feed_paths` maps feed names to CSV paths.

    By default, large files are split across tasks unless the source contains multiline fields.
    """
    feed_dfs = {
        feed: read_csv(store.spark, path, feed_schema(feed), dialect)
        for feed, path in feed_paths.items()
    }
    map_concurrently(
        store.spark, lambda feed: store.load(feed, feed_dfs[feed]), feed_dfs
    )


def merge_feeds(facts: DataFrame, match_month: bool = False) -> DataFrame:
    """Left-join each journey row to every wait, speed and service row for its route and day period.

    The feeds report at different intervals, so month is not a join key by default. Duplicate keys cause fan-out.
    """
    monthly_keys = (*REPORT_KEYS, "report_month")
    join_keys = monthly_keys if match_month else REPORT_KEYS

    def select_feed(feed: str, columns: Sequence[str]) -> DataFrame:
        line_no = col("line_no").alias(FEED_LINE_COLUMNS[feed])
        return facts.filter(col("feed") == feed).select(
            line_no, *columns, *FEED_MEASURES[feed]
        )

    journeys = select_feed("journeys", monthly_keys).filter(
        all_not_null("route_id", "borough")
    )
    lookups = [
        select_feed(feed, join_keys).filter(all_not_null(*join_keys))
        for feed in ("waits", "speeds", "service")
    ]
    merged = lookup_join(
        sizing.spread(journeys, _JOURNEY_BYTES_PER_TASK), lookups, join_keys
    )
    measures = (name for names in FEED_MEASURES.values() for name in names)
    return merged.select(*FEED_LINE_COLUMNS.values(), *monthly_keys, *measures)


def _select_mergeable_rows(facts: DataFrame) -> DataFrame:
    """Return the rows eligible for the merge, with measures from other feeds set to null."""
    feed = col("feed")
    has_keys = when(feed == "journeys", all_not_null("route_id", "borough")).otherwise(
        all_not_null(*REPORT_KEYS)
    )
    masked_measures = {
        name: when(feed == feed_name, col(name))
        for feed_name, names in FEED_MEASURES.items()
        for name in names
    }
    return facts.filter(has_keys & feed.isin(*FEED_MEASURES)).withColumns(
        masked_measures
    )


def _merged_row_count(without: str | None = None) -> Column:
    """Return an aggregate that counts merged rows per key, or per source row of the feed `without` if given."""
    counts = {
        feed: count_if(col("feed") == feed) for feed in FEED_MEASURES if feed != without
    }
    return math.prod(
        count if feed == "journeys" else greatest(count, lit(1))
        for feed, count in counts.items()
    )


def merged_statistics(facts: DataFrame) -> DataFrame:
    """Compute `group_statistics` for the `merge_feeds` output by weighting each source row by its join fan-out."""
    mergeable = _select_mergeable_rows(facts)
    feeds = ("waits", "speeds", "service")
    weights = materialize(
        mergeable.groupBy(*REPORT_KEYS).agg(
            *(_merged_row_count(feed).alias(feed) for feed in feeds)
        )
    )
    weighted = lookup_join(
        mergeable.filter(col("feed").isin(*feeds)), weights, REPORT_KEYS
    )
    weight = recode("feed", {feed: col(feed) for feed in feeds}).alias("weight")
    weighted = weighted.select("*", weight).filter("weight > 0")
    return group_statistics(
        weighted,
        ROUTE_GROUP_KEYS,
        MEDIAN_IMPUTED_COLUMNS,
        MEAN_IMPUTED_COLUMNS,
        "weight",
    )


def first_lines(facts: DataFrame) -> DataFrame:
    """Deduplicate each feed to its first row per key, also keying journeys by month and service by schedule.

    Only these rows can reach the output of `clean_reports`, so dropping the rest early reduces join fan-out.
    """
    feed = col("feed")
    extra_keys = {
        "_month": when(feed == "journeys", col("report_month")),
        "_schedule": col("scheduled_number_of_buses"),
    }
    mergeable = _select_mergeable_rows(facts).withColumns(extra_keys)
    return dedup_by_key(
        mergeable, ["feed", *REPORT_KEYS, *extra_keys], ["line_no"]
    ).drop(*extra_keys)


def count_merged_nulls(facts: DataFrame) -> DataFrame:
    """Derive the `count_missing` result for the keys and measures of `merge_feeds` from per-key counts."""
    feed_by_column = dict.fromkeys((*REPORT_KEYS, "report_month"), "journeys")
    feed_by_column |= {
        name: feed for feed, names in FEED_MEASURES.items() for name in names
    }
    non_null_counts = (
        (
            count_if((col("feed") == feed) & all_not_null(name))
            * _merged_row_count(without=feed)
        ).alias(f"_{name}")
        for name, feed in feed_by_column.items()
    )
    counts_by_key = (
        _select_mergeable_rows(facts)
        .groupBy(*REPORT_KEYS)
        .agg(_merged_row_count().alias("rows"), *non_null_counts)
    )

    def summarise_nulls(name: str) -> dict[str, Column]:
        missing = F.sum(col("rows") - col(f"_{name}"))
        return {
            "column_name": lit(name),
            "missing_count": missing,
            "missing_pct": percentage(missing, F.sum("rows")),
        }

    return aggregate_into_rows(
        counts_by_key, map(summarise_nulls, feed_by_column)
    ).filter("missing_count > 0")


def impute_measures(
    merged: DataFrame, statistics: DataFrame | None = None
) -> DataFrame:
    """Impute wait, speed and service measures by route group, and flag rows without service data.

    If `merged` is a subset of the full merge, pass the `merged_statistics` of all the facts.
    """
    flagged = merged.withColumn(
        "missing_service_info", indicator(isnull("scheduled_number_of_buses"))
    )
    if statistics is None:
        return impute_from_groups(
            flagged, ROUTE_GROUP_KEYS, MEDIAN_IMPUTED_COLUMNS, MEAN_IMPUTED_COLUMNS
        )
    return fill_from_statistics(flagged, statistics, ROUTE_GROUP_KEYS)


def report_remaining_nulls(imputed: DataFrame) -> dict[str, int]:
    """Log and return null counts per measure. Nulls remain after imputation only if a measure was never reported."""
    missing_df = count_missing(
        imputed.select(*MEDIAN_IMPUTED_COLUMNS, *MEAN_IMPUTED_COLUMNS)
    )
    null_counts = {row.column_name: row.missing_count for row in missing_df.collect()}
    if null_counts:
        log.warning("bus measures still hold nulls after imputation: %s", null_counts)
    else:
        log.info("no bus measure holds a null after imputation")
    return null_counts


def locate_routes(timepoints: DataFrame) -> DataFrame:
    """Return each route's mean stop coordinates and its first non-null georeference by line number."""
    georeference_line_no = when(col("georeference").isNotNull(), col("line_no"))
    return (
        timepoints.filter(all_not_null("route_id", "latitude", "longitude"))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("located_stops"),
            bounded_mean("latitude").alias("latitude"),
            bounded_mean("longitude").alias("longitude"),
            min_by("georeference", georeference_line_no).alias("georeference"),
        )
    )


def with_country(points: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country` and `country_iso` from `latitude` and `longitude`; disputed areas yield one row per country."""
    shapes = countries.select("admin_name", "iso_a2", "country_shape").toDF(
        "country", "country_iso", "shape"
    )
    return join_points_in_shapes(points, shapes, "longitude", "latitude", "shape")


def add_scores(reports: DataFrame) -> DataFrame:
    """Add scores based on regularity (the wait assessment) and the share of scheduled service delivered."""
    wait = col("wait_assessment")
    service = col("service_delivered")
    # Avoid `least`, which ignores nulls and would return 1 for a null input.
    capped_service = when(service > 1, 1.0).otherwise(service)
    performance_index = 0.5 * wait + 0.5 * capped_service
    return reports.withColumns(
        {
            "report_year": year("report_month"),
            "month_num": month("report_month"),
            "trip_gap": col("scheduled_bus_trips") - col("actual_bus_trips"),
            "efficiency_score": wait * service,
            "capped_service": capped_service,
            "capped_efficiency": wait * capped_service,
            "lateness_gap": 1 - wait,
            "performance_index": performance_index,
            "performance_level": bucketize(
                performance_index, PERFORMANCE_EDGES, PERFORMANCE_LEVELS
            ),
            "under_service_flag": indicator(service < 1),
            "early_indicator": indicator(col("additional_travel_time") < 0),
        }
    )


def clean_reports(
    imputed: DataFrame, timepoints: DataFrame, keep_imputed_schedules: bool = False
) -> DataFrame:
    """Deduplicate reports by route, month and schedule, then add locations and scores.

    Drops roll-up rows, routes without a location and, by default, rows with imputed schedules.
    """
    is_detail = all_of(~col(key).eqNullSafe(ROLLUP_MARKER) for key in ROUTE_GROUP_KEYS)
    has_schedule = lit(keep_imputed_schedules) | (col("missing_service_info") == 0)
    filtered = imputed.filter(is_detail & has_schedule).withColumnsRenamed(
        {
            "scheduled_number_of_buses": "scheduled_bus_trips",
            "actual_number_of_buses": "actual_bus_trips",
        }
    )
    deduped = dedup_by_key(
        filtered,
        ["route_id", "report_month", "scheduled_bus_trips"],
        list(FEED_LINE_COLUMNS.values()),
    )
    routes = (
        locate_routes(timepoints)
        .filter(all_not_null("georeference"))
        .drop("located_stops")
    )
    geolocated = lookup_join(deduped, routes, ["route_id"], "inner")
    return add_scores(
        geolocated.drop(
            "wait_line", "speed_line", "service_line", "missing_service_info"
        )
    )


def _write_merged(job: Job, facts: DataFrame) -> DataFrame:
    return job.stage("bus_merged", lambda: merge_feeds(facts))


def bus_facts_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the journey reports to the wait, speed and service feeds and write the result."""
    job = Job(spark, output_dir)
    return _write_merged(job, job.read(input_dir, "bus_facts"))


def bus_facts_impute(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged reports with missing measures imputed."""
    job = Job(spark, output_dir)
    merged = _write_merged(job, job.read(input_dir, "bus_facts"))
    imputed = job.stage("bus_imputed", lambda: impute_measures(merged))
    report_remaining_nulls(imputed)
    return imputed


def bus_performance_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge, impute, score and geolocate the bus reports, and publish them as the warehouse table `bus`."""
    job = Job(spark, output_dir, warehouse)
    facts = job.read(input_dir, "bus_facts")
    timepoints = job.read(input_dir, "bus_timepoints")
    countries = job.read(input_dir, "countries")

    def build_clean_reports() -> DataFrame:
        steps = lambda: merge_feeds(
            materialize(first_lines(facts), "first-lines")
        ), lambda: merged_statistics(facts)
        return clean_reports(
            impute_measures(*run_concurrently(spark, *steps)), timepoints
        )

    cleaned = job.stage("bus_clean", build_clean_reports)

    def add_countries() -> DataFrame:
        positions = materialize(
            cleaned.select("latitude", "longitude").distinct(), "route-positions"
        )
        return lookup_join(
            cleaned, with_country(positions, countries), positions.columns
        )

    return job.publish("bus", job.stage("bus_with_countries", add_countries))


def bus_route_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one location per bus route."""
    return locate_routes(read_table(spark, input_dir, "bus_timepoints"))


def bus_stop_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each timepoint stop with its containing country, to help detect incorrect coordinates."""
    stops = read_table(spark, input_dir, "bus_timepoints").select(
        "line_no", "route_id", "latitude", "longitude"
    )
    return with_country(stops, read_table(spark, input_dir, "countries"))
