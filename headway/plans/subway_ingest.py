"""Ingestion of the daily subway archives into combined trips and stop times tables.

The incremental tables are partitioned by load run, sheet and date. Each run appends to both in one atomic commit,
so an interrupted run leaves no date partially loaded, and files from earlier runs are never modified. The current
rows for a date come from the latest run that loaded or reloaded it; `get_current_rows` reads only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from headway.functions.times import timestamp_ntz_literal
from headway.operators.duplicates import filter_latest_versions
from headway.operators.joins import lookup_join
from headway.operators.reshape import union_all
from headway.plans.job import Job, with_retries
from headway.plans.subway import FLAT_FARE, publish_runs, publish_stops
from headway.scratch import materialize, new_scratch_path
from headway.session import run_concurrently
from headway.sources.archives import (
    DATA_SHEETS,
    STATUS_SHEET,
    REJECTED,
    sheet,
    unpack_archives,
    with_service_date,
)
from headway.sources.schemas import SCHEMAS
from headway.sources.store import TableStore, Warehouse
from headway.sources.tables import conform_to_schema, read_table

# Partitioned by sheet into trips, stop times and archive statuses; see `sheet`.
FEED_TABLE = "subway_feed"

# An additional sheet with one marker row for each date that a run was asked to reload.
_RELOAD_SHEET = "reloads"
_MAX_FILTER_NAMES = 1000


def sheet_counts() -> list[Column]:
    """Return aggregate expressions that count `trip_rows` and `stop_rows` in unpacked archives."""
    return [
        count_if(col("sheet") == "trips").alias("trip_rows"),
        count_if(col("sheet") == "stop_times").alias("stop_rows"),
    ]


def rejected_archives(unpacked: DataFrame) -> DataFrame:
    """Return the rejected archives with their rejection reasons."""
    statuses = sheet(unpacked, STATUS_SHEET)
    return statuses.filter(col("status") == REJECTED).select(
        "file_name", "service_date", "reason"
    )


def ingest_new_dates(archives: DataFrame, store: TableStore) -> None:
    """Append the archives for dates that have no rows yet, tagged with a new `load_run` number.

    Archives for dates that are already loaded are never opened. A date whose archives were all corrupt or empty
    remains pending, so a later delivery can load it.
    """
    if store.exists(FEED_TABLE):
        _commit_run(
            _unpack_pending_dates(
                archives,
                sheet(get_current_archives(store.read(FEED_TABLE)), STATUS_SHEET),
            ),
            store,
        )
    else:
        _commit_run(unpack_archives(archives), store)


def reload_dates(archives: DataFrame, dates: DataFrame, store: TableStore) -> None:
    """Reload each `service_date` in `dates` from all of its `archives`, replacing its rows in both tables.

    A date with no valid archive is left empty. A null date matches undated archives, which are rejected.
    Other dates are neither unpacked nor written. The operation is idempotent.
    """
    target_dates = materialize(
        dates.select(col("service_date").cast("date")).distinct(), "dates"
    )
    selected = lookup_join(
        with_service_date(archives),
        target_dates,
        ["service_date"],
        "left_semi",
        match_nulls=True,
    )
    rows = unpack_archives(_filter_archives_by_name(archives, selected))
    _commit_run(
        union_all([rows, target_dates.withColumn("sheet", lit(_RELOAD_SHEET))]), store
    )


def get_current_archives(feed: DataFrame) -> DataFrame:
    """Return the archive status rows in the stored `FEED_TABLE`, excluding those superseded by a reload."""
    reloads = (
        feed.filter(col("sheet") == _RELOAD_SHEET)
        .groupBy("service_date")
        .agg(F.max("load_run").alias("_since"))
    )
    statuses = lookup_join(
        feed.filter(col("sheet") == STATUS_SHEET),
        reloads,
        ["service_date"],
        match_nulls=True,
    )
    return statuses.filter("load_run >= coalesce(_since, 0)").drop("day", "_since")


def get_current_rows(feed: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Return the current data rows in the stored `FEED_TABLE`, optionally limited to each `service_date` in `dates`.

    Only the files for those dates are read. A downstream filter or join on `service_date` also prunes partitions.
    """
    loads = get_current_archives(feed).filter("data_lines > 0")
    if dates is not None:
        loads = lookup_join(
            loads,
            dates.select("service_date").distinct(),
            ["service_date"],
            "left_semi",
        )
    data_rows = (
        feed.filter(col("sheet").isin(*DATA_SHEETS))
        .withColumn("service_date", col("day"))
        .drop("day")
    )
    return filter_latest_versions(data_rows, loads, "service_date", "load_run")


def pending_archives(archives: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the archives whose `service_date` is not in `loaded`."""
    return _filter_archives_by_name(
        archives,
        lookup_join(with_service_date(archives), loaded, ["service_date"], "left_anti"),
    )


def _filter_archives_by_name(archives: DataFrame, selected: DataFrame) -> DataFrame:
    """Filter `archives` to the file names in `selected`.

    A routine run selects few names, so they are pushed down as a scan filter that skips other files and row groups.
    A backfill selects too many for that and falls back to the join.
    """
    file_names = [
        name for (name,) in selected.select("file_name").take(_MAX_FILTER_NAMES + 1)
    ]
    if len(file_names) > _MAX_FILTER_NAMES or None in file_names:
        return selected.select(*archives.columns)
    return archives.filter(col("file_name").isin(file_names))


def _commit_run(rows: DataFrame, store: TableStore) -> None:
    load_run = 1 + (len(store.folders(FEED_TABLE)) if store.exists(FEED_TABLE) else 0)
    # Partition only data rows by date. The metadata sheets are small and read on every run, so they are not split.
    day = when(col("sheet").isin(*DATA_SHEETS), col("service_date"))
    batch = rows.withColumns({"load_run": lit(load_run), "day": day})
    store.load(
        FEED_TABLE, batch, "append", f"run-{load_run}", ["load_run", "sheet", "day"]
    )


def _unpack_pending_dates(archives: DataFrame, statuses: DataFrame) -> DataFrame:
    loaded = statuses.filter("data_lines > 0").select("service_date").distinct()
    rows = unpack_archives(pending_archives(archives, loaded))
    # A corrupt archive is retried on every run in case it was downloaded again, but is recorded only once.
    zero_row_archives = statuses.filter("data_lines = 0").select(
        "file_name", "status", "data_lines"
    )
    return lookup_join(rows, zero_row_archives, zero_row_archives.columns, "left_anti")


def _ingest_all(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    job = Job(spark, output_dir)
    archives = job.read(input_dir, "subway_archives")
    return job.stage(
        FEED_TABLE, lambda: unpack_archives(archives), partition_by=["sheet"]
    )


def select_main_fields(
    unpacked: DataFrame, lineage_columns: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Select `lineage_columns` and the date, ID and time columns from both data sheets."""
    rows = unpacked.filter(col("sheet").isin(*DATA_SHEETS))
    run_columns = ("trip_uid", "route_id", "start_time")
    stop_columns = ("stop_id", "track", "arrival_time", "departure_time")
    return rows.select(
        *lineage_columns,
        "service_date",
        "sheet",
        *run_columns,
        *stop_columns,
        "last_observed",
        "marked_past",
    )


def subway_archive_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack every archive into the combined tables, and return the rows of both data sheets."""
    return select_main_fields(_ingest_all(spark, input_dir, output_dir))


def subway_rejected_archives(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack every archive into the combined tables, and return the rejected ones, which must be downloaded again."""
    return rejected_archives(_ingest_all(spark, input_dir, output_dir))


def subway_incremental_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landed_before: Sequence[str | None] = ("2024-07-01", None, None),
) -> DataFrame:
    """Ingest the archives incrementally, and return archive and row counts per service date and load run.

    Each run reads the archives that landed before its cutoff, or all of them if the cutoff is None. The default is
    a six-month backfill, a catch-up run, and a final run that must be a no-op.
    """
    archives = read_table(spark, input_dir, "subway_archives")
    store = TableStore(spark, output_dir or new_scratch_path(spark, "ingest"))
    for cutoff in landed_before:
        ingest_new_dates(_filter_landed_before(archives, cutoff), store)
    return _count_archives_and_rows(
        get_current_rows(store.read(FEED_TABLE)), "service_date", "load_run"
    )


def subway_date_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    late_from: str = "2024-07-01",
) -> DataFrame:
    """Load the archives that landed before `late_from`, then reload each date that has late-arriving archives.

    For each date with rows, returns the action ("kept", "replaced" or "added") and the row counts before and after.
    """
    archives = read_table(spark, input_dir, "subway_archives")
    store = TableStore(spark, output_dir or new_scratch_path(spark, "backfill"))
    ingest_new_dates(_filter_landed_before(archives, late_from), store)
    before = (
        get_current_rows(store.read(FEED_TABLE))
        .groupBy("service_date")
        .agg(count("*").alias("rows_before"))
    )

    late_archives = with_service_date(
        archives.filter(col("landed_at") >= timestamp_ntz_literal(late_from))
    )
    requested = (
        late_archives.select("service_date")
        .distinct()
        .withColumn("requested", lit(True))
    )
    reload_dates(archives, requested, store)

    after = _count_archives_and_rows(
        get_current_rows(store.read(FEED_TABLE)), "service_date"
    )
    counts = (
        after.join(before, "service_date", "left")
        .join(requested, "service_date", "left")
        .fillna(0, "rows_before")
    )
    action = (
        when(isnull("requested"), "kept")
        .when(col("rows_before") > 0, "replaced")
        .otherwise("added")
    )
    return counts.select(
        "service_date", action.alias("action"), "rows_before", *after.columns[1:]
    )


def _count_archives_and_rows(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        count_distinct("file_name").alias("archives"), *sheet_counts()
    )


def publish_archives(
    archives: DataFrame,
    stations: DataFrame,
    output_dir: str,
    fare: float = FLAT_FARE,
    warehouse: Warehouse | None = None,
) -> dict[str, DataFrame]:
    """Ingest the archives for new dates, then clean all current rows and overwrite `trips` and `stops`.

    Mean dwell, track modes and run durations are computed over all rows, so new dates may change earlier rows.
    """
    spark = archives.sparkSession
    job = Job(spark, output_dir, warehouse, fare=fare)
    with_retries(FEED_TABLE, lambda: ingest_new_dates(archives, job.stages))
    feed = job.stages.read(FEED_TABLE)
    current_rows = get_current_rows(feed)
    loaded_archives = get_current_archives(feed).filter("data_lines > 0")
    # Only new runs add rows and only reloads remove them, so the row count and latest run detect stale stages.
    job.depend_on_settings(
        lines=tuple(
            loaded_archives.agg(F.sum("data_lines"), F.max("load_run")).first()
        ),
        stations=stations.agg(bit_xor(xxhash64("stop_id", "borough"))).first()[0],
    )
    runs, stops = (
        conform_to_schema(sheet(current_rows, name), SCHEMAS[table])
        for name, table in (("trips", "subway_trips"), ("stop_times", "subway_stops"))
    )
    tasks = lambda: publish_runs(job, runs, stops, fare), lambda: publish_stops(
        job, stops, stations
    )
    return dict(zip(("trips", "stops"), run_concurrently(spark, *tasks)))


def subway_archives_to_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
    fare: float = FLAT_FARE,
    landed_before: Sequence[str | None] = ("2024-07-01", None),
) -> DataFrame:
    """Run the subway pipeline from archives to warehouse once per cutoff, and return the union of both final tables."""
    archives, stations = (
        read_table(spark, input_dir, name)
        for name in ("subway_archives", "subway_stations")
    )
    output_dir = output_dir or new_scratch_path(spark, "subway")
    for cutoff in landed_before:
        published = publish_archives(
            _filter_landed_before(archives, cutoff),
            stations,
            output_dir,
            fare,
            warehouse,
        )
    combined = union_all(
        table.withColumn("table_name", lit(name)) for name, table in published.items()
    )
    run_columns = (
        "trip_uid",
        "route_id",
        "start_time",
        "fare_per_trip",
        "trip_duration_hours",
    )
    stop_columns = (
        "stop_id",
        "track",
        "borough",
        "arrival_time",
        "departure_time",
        "stop_duration_seconds",
    )
    return combined.select(
        "table_name",
        "service_date",
        *run_columns,
        *stop_columns,
        "last_observed",
        "marked_past",
    )


def _filter_landed_before(archives: DataFrame, cutoff: str | None) -> DataFrame:
    return (
        archives.filter(col("landed_at") < timestamp_ntz_literal(cutoff))
        if cutoff
        else archives
    )
