"""Ingest the subway feed's daily `.tar.xz` archives directly from the landing directory.

Spark's file source tracks which files it has processed, and its file sink tracks which Parquet files belong to
committed batches. All sheets share one sink, so trips, stop times and archive statuses are committed atomically,
and readers never see a partially written batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from headway import fs
from headway.operators.joins import lookup_join
from headway.operators.reshape import local_table, union_all
from headway.sources.archives import (
    STATUS_SHEET,
    REJECTED,
    sheet,
    stream_landed_files,
    unpack_archives,
    with_service_date,
)
from headway.sources.store import TableStore
from headway.streaming.jobs import Landing, progress_folder
from headway.streaming.sinks import append_stream

LANDED_TABLE = "landed_feed"
EMPTY_FILES_TABLE = "empty_files"


def ingest_landing_folder(
    spark: SparkSession,
    landing: Landing,
    output_dir: str,
    progress_dir: str | None = None,
) -> DataFrame:
    """Unpack each landed file exactly once and return all sheets ingested so far, tagged with their `load_run`.

    Use `sheet` to select trips or stop times from the result, and `rejected_archives` to list rejected files.
    Files are tracked by name, regardless of date or age. A file must therefore be delivered atomically, e.g. by
    renaming a dot-prefixed temporary file, and a rejected file must be redelivered under a different name.
    """
    progress_dir = progress_dir or progress_folder(output_dir, LANDED_TABLE)
    sink_dir = f"{output_dir}/{LANDED_TABLE}"
    load_run = _register_run(spark, progress_dir, sink_dir)
    file_names = [
        name
        for name in fs.list_names(spark, landing.folder)
        if not name.startswith((".", "_"))
    ]
    archives_df = stream_landed_files(spark, landing.folder, landing.bytes_per_batch)
    unpacked_df = unpack_archives(archives_df).withColumn("load_run", lit(load_run))

    checkpoint_dir = f"{progress_dir}/stream"
    store = TableStore(spark, output_dir)
    sheets_df = append_stream(unpacked_df, sink_dir, checkpoint_dir, ["sheet"])
    store.load(
        EMPTY_FILES_TABLE,
        _build_empty_file_statuses(
            local_table(spark, zip(file_names), "file_name string"), sheets_df
        ),
    )
    if landing.poll_every:
        sheets_df = append_stream(
            unpacked_df, sink_dir, checkpoint_dir, ["sheet"], landing.poll_every
        )
    return union_all([sheets_df, store.read(EMPTY_FILES_TABLE)])


def _register_run(spark: SparkSession, progress_dir: str, sink_dir: str) -> int:
    """Record a new job run and return its run number."""
    run_number = 1 + len(fs.list_names(spark, f"{progress_dir}/runs"))
    # The sink skips batch IDs it has already committed, so a fresh checkpoint would silently drop new files.
    if run_number == 1 and fs.list_names(spark, sink_dir):
        raise ValueError(
            f"{sink_dir} was written with another progress folder than {progress_dir}"
        )
    fs.write_text(spark, f"{progress_dir}/runs/{run_number}", "")
    return run_number


def _build_empty_file_statuses(files_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    """Build rejected status rows for landed files with no status. Spark's readers emit no row for an empty file."""
    empty_files_df = lookup_join(
        files_df,
        sheet(sheets_df, STATUS_SHEET).select("file_name"),
        ["file_name"],
        "left_anti",
    )
    status_values = {
        "sheet": STATUS_SHEET,
        "status": REJECTED,
        "reason": "the file was empty",
        "data_lines": 0,
    }
    return with_service_date(empty_files_df).withColumns(
        {name: lit(value) for name, value in status_values.items()}
    )
