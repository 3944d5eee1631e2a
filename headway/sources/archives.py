"""Unpack the subway feed's daily `.tar.xz` archives on the executors.

The output is a single DataFrame whose `sheet` column gives the record type: "trips" rows, "stop_times" rows,
and one "archives" status row per archive. Writing it partitioned by `sheet` produces three tables that stay
consistent through a single commit, and each archive is opened by only one task.
"""

from __future__ import annotations

import csv
import io
import lzma
import sys
import tarfile
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    split_part,
    unix_seconds,
    url_decode,
)

from headway import sizing
from headway.functions.times import epoch_to_local, parse_iso_date
from headway.operators.reshape import coerce_types
from headway.sources.schemas import SCHEMAS

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_SHEET = "archives"
LOADED, REJECTED = "loaded", "rejected"


def _get_column_types(table: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in SCHEMAS[table]
        if field.name != "service_date"
    }


DATA_SHEETS = {
    "trips": _get_column_types("subway_trips"),
    "stop_times": _get_column_types("subway_stops"),
}
SHEETS = {
    **DATA_SHEETS,
    STATUS_SHEET: {"status": "string", "reason": "string", "data_lines": "bigint"},
}

_FIELD_TYPES = {
    name: dtype
    for column_types in SHEETS.values()
    for name, dtype in column_types.items()
}
_TEXT_COLUMNS = ("file_name", "service_date", "sheet", *_FIELD_TYPES)
_TEXT_SCHEMA = pa.schema([(name, pa.string()) for name in _TEXT_COLUMNS])
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BATCH_LINES = 20_000
_READ_BYTES = 1 << 20
_COMPRESSED_BYTES_PER_TASK = 1 << 16


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a directory of `.tar.xz` files into the `subway_archives` schema."""
    return _to_archive_rows(
        spark.read.load(landing_dir, format="binaryFile", pathGlobFilter="*.tar.xz")
    )


def stream_landed_files(
    spark: SparkSession, landing_dir: str, bytes_per_batch: int
) -> DataFrame:
    """Stream every file that arrives in `landing_dir`, using the `subway_archives` schema."""
    # By default Spark ignores files over a week older than the newest one, which could skip late or copied files.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="1000000d"
    )
    return _to_archive_rows(
        reader.load(landing_dir, format="binaryFile", schema=_BINARY_FILE_SCHEMA)
    )


def _to_archive_rows(files: DataFrame) -> DataFrame:
    # Filters on `_metadata.file_name` prune files without opening them. It is URL-encoded, except for plus signs.
    decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.select(
        decoded_name.alias("file_name"),
        epoch_to_local(unix_seconds("modificationTime")).alias("landed_at"),
        col("content").alias("file_bytes"),
    )


def with_service_date(archives: DataFrame) -> DataFrame:
    """Add `service_date`, parsed from a file name like `<feed>_<yyyy-MM-dd>_...`, or null if parsing fails."""
    return archives.withColumn(
        "service_date", parse_iso_date(split_part("file_name", lit("_"), lit(2)))
    )


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Unpack rows of `file_name` and `file_bytes` into typed rows for all three sheets.

    An archive that has no date or cannot be fully read is rejected entirely and produces only a status row.
    Empty fields and unparseable numbers become null.
    """
    dated_archives = with_service_date(archives).select(
        "file_name", col("service_date").cast("string"), "file_bytes"
    )
    schema = ", ".join(f"{name} string" for name in _TEXT_COLUMNS)
    raw_df = sizing.spread(dated_archives, _COMPRESSED_BYTES_PER_TASK).mapInArrow(
        _unpack_partition, schema
    )
    return coerce_types(raw_df, {"service_date": "date", **_FIELD_TYPES})


def sheet(unpacked_df: DataFrame, sheet_name: str) -> DataFrame:
    """Filter unpacked archives to one sheet and drop the columns that belong only to other sheets."""
    unused_cols = (
        column for column in _FIELD_TYPES if column not in SHEETS[sheet_name]
    )
    return unpacked_df.filter(col("sheet") == sheet_name).drop("sheet", *unused_cols)


class _StrictTarInfo(tarfile.TarInfo):
    """Raise on truncated or corrupt headers, which `tarfile` treats as end-of-archive after the first member."""

    @classmethod
    def fromtarfile(cls, tar: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(tar)
        except (
            tarfile.EmptyHeaderError,
            tarfile.TruncatedHeaderError,
            tarfile.InvalidHeaderError,
        ) as error:
            raise tarfile.ReadError(str(error)) from error


def _unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_batches, row_count = [], 0
    for unpacked in (
        unpacked
        for batch in batches
        for archive in zip(*batch.columns)
        for unpacked in _unpack_archive(*archive)
    ):
        buffered_batches.append(unpacked)
        row_count += len(unpacked)
        if row_count >= _BATCH_LINES:
            yield pa.concat_batches(buffered_batches)
            buffered_batches, row_count = [], 0
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)


def _unpack_archive(
    file_name: pa.Scalar, service_date: pa.Scalar, file_bytes: pa.Scalar
) -> Iterator[pa.RecordBatch]:
    """Yield an archive's data and status rows. Data stays in a compressed buffer until the whole archive is validated."""

    def build_batch(
        sheet_name: str, columns: dict[str, pa.Array], num_rows: int
    ) -> pa.RecordBatch:
        metadata = [
            pa.repeat(value, num_rows)
            for value in (file_name, service_date, sheet_name)
        ]
        nulls = pa.nulls(num_rows, pa.string())
        return pa.record_batch(
            [*metadata, *(columns.get(field, nulls) for field in _FIELD_TYPES)],
            schema=_TEXT_SCHEMA,
        )

    buffer, total_rows = pa.BufferOutputStream(), 0
    reject_reason = None if service_date.is_valid else "the file name holds no date"
    if not reject_reason:
        try:
            with pa.CompressedOutputStream(buffer, "zstd") as sink, pa.ipc.new_stream(
                sink, _TEXT_SCHEMA
            ) as writer:
                for sheet_name, member in _iter_sheet_members(
                    file_bytes.as_py() or b""
                ):
                    for columns, num_rows in _iter_csv_batches(
                        member, DATA_SHEETS[sheet_name]
                    ):
                        writer.write(build_batch(sheet_name, columns, num_rows))
                        total_rows += num_rows
        except (
            lzma.LZMAError,
            tarfile.TarError,
            csv.Error,
            EOFError,
            OSError,
            ValueError,
        ) as error:
            total_rows, reject_reason = 0, f"cannot be unpacked: {error}"
        else:
            yield from pa.ipc.open_stream(pa.input_stream(buffer.getvalue(), "zstd"))
    status_row = {
        "status": REJECTED if reject_reason else LOADED,
        "reason": reject_reason,
        "data_lines": str(total_rows),
    }
    yield build_batch(
        STATUS_SHEET,
        {field: pa.array([value], pa.string()) for field, value in status_row.items()},
        1,
    )


def _iter_sheet_members(file_bytes: bytes) -> Iterator[tuple[str, IO[bytes]]]:
    """Yield the first matching file for each sheet, in archive order, then read to EOF to check integrity."""
    pending_sheets = list(DATA_SHEETS)
    with lzma.open(io.BytesIO(file_bytes)) as stream, tarfile.TarFile(
        fileobj=stream, tarinfo=_StrictTarInfo
    ) as tar:
        for member in tar:
            for name in [
                name
                for name in pending_sheets
                if member.isfile() and f"{name}.csv" in member.name
            ]:
                pending_sheets.remove(name)
                yield name, tar.extractfile(member)
        while trailing_bytes := stream.read(_READ_BYTES):
            if trailing_bytes.strip(b"\0"):
                raise tarfile.ReadError("data follows the end mark")


def _iter_csv_batches(
    member: IO[bytes], columns: Iterable[str]
) -> Iterator[tuple[dict[str, pa.Array], int]]:
    """Read a CSV in chunks of about 1 MB, yielding the requested columns and row count of each batch."""
    csv.field_size_limit(2**31 - 1)
    text_stream = io.TextIOWrapper(
        member, encoding="utf-8-sig", errors="replace", newline=""
    )
    header = next(filter(None, csv.reader(iter(text_stream.readline, ""))), [])
    column_indices = {name: header.index(name) for name in columns if name in header}
    while chunk := text_stream.read(_READ_BYTES) + text_stream.readline():
        parts = [chunk]
        inside_quotes = chunk.count('"') % 2
        while inside_quotes and (line := text_stream.readline()):
            parts.append(line)
            inside_quotes ^= line.count('"') % 2
        for arrays in _parse_lines("".join(parts), len(header)):
            yield {name: arrays[index] for name, index in column_indices.items()}, len(
                arrays[0]
            )


def _parse_lines(csv_text: str, num_columns: int) -> Iterator[list[pa.Array]]:
    """Parse CSV into string columns. Rows that Arrow skips for a wrong field count are padded or truncated."""
    ragged_rows = []
    column_types = {str(index): pa.string() for index in range(num_columns)}
    data = csv_text.encode()

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        fields = next(csv.reader(io.StringIO(row.text, newline="")))
        ragged_rows.append(
            [*(field or None for field in fields), *[None] * num_columns][:num_columns]
        )
        return "skip"

    table = arrow_csv.read_csv(
        pa.py_buffer(data),
        arrow_csv.ReadOptions(
            column_names=list(column_types), block_size=len(data) + 1, use_threads=False
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=column_types, null_values=[""], strings_can_be_null=True
        ),
    )
    yield from (batch.columns for batch in table.to_batches())
    if ragged_rows:
        yield [pa.array(column, pa.string()) for column in zip(*ragged_rows)]
