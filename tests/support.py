"""Helpers for building small test inputs and comparing tables."""

from __future__ import annotations

import io
import math
import tarfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from headway import sizing
from headway.sources.schemas import SCHEMAS
from headway.sources.tables import table_path

# These thresholds force even tiny inputs to use the query plans meant for tables too large for a single task.
LARGE_INPUT_CONF = {
    sizing.BROADCAST_BYTES: "0",
    sizing.TASK_BYTES: "0",
    sizing.TASK_ROWS: "20",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_rows(
    path: Path | str, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> None:
    """Write rows to Parquet using a raw table's schema, filling missing columns with null."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(input_dir: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write raw tables to an input directory and return its path."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_rows(table_path(str(input_dir), name), name, rows)
    return str(input_dir)


def make_archive_bytes(members: Mapping[str, str]) -> bytes:
    """Build an in-memory `.tar.xz` archive from a mapping of file names to text contents."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:xz") as tar:
        for name, text in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(text.encode())
            tar.addfile(info, io.BytesIO(text.encode()))
    return buffer.getvalue()


def run_reference_sql(sql: str, input_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the raw tables in `input_dir` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]


def sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls last, optionally selecting `columns` from a DataFrame."""
    if isinstance(table, DataFrame):
        table = table.select(*columns).toArrow() if columns else table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and using a 1e-9 tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns differ in {set(actual_schema) ^ set(expected_schema) or 'order'}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        mismatches = [
            cell
            for cell in zip(actual.column_names, row, expected_row)
            if not _values_match(*cell[1:])
        ]
        assert not mismatches, f"{mismatches} in {row}"


def physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call `func` and return the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
