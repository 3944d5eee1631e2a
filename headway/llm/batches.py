"""Helpers for running NumPy and Arrow code on executors in size-bounded batches."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import headway
from headway import fs
from headway.scratch import new_scratch_path

SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# The columns of an output batch, in schema order: Arrow arrays, NumPy arrays or lists.
Columns = Sequence[pa.Array | np.ndarray | Sequence]
Model = TypeVar("Model")

_model_cache: dict[tuple, object] = {}


@functools.lru_cache(maxsize=16)
def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors so it does not have to be installed there.

    Also caps Arrow batches at a few megabytes unless the session already sets a limit. With Spark's default of
    10,000 rows, several copies of a large text batch would be held in off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    package_dir = Path(headway.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = new_scratch_path(spark, "library") + ".zip"
    fs.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def get_cached_model(factory: Callable[..., Model], *args: Hashable) -> Model:
    """Build a model once per worker. Workers are reused across queries, so only the most recent model is cached."""
    key = (factory, *args)
    if key not in _model_cache:
        _model_cache.clear()
        _model_cache[key] = factory(*args)
    return _model_cache[key]


def iter_slices(
    rows: pa.RecordBatch | pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split rows into non-empty slices of at most `max_bytes`. A single-row slice may exceed the limit."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_slices(rows.slice(0, len(rows) // 2), max_bytes)
        yield from iter_slices(rows.slice(len(rows) // 2), max_bytes)
    elif len(rows):
        yield rows


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by an integer key to about `target_bytes`, keeping each key's rows in one batch."""
    buffer, buffered_bytes = [], 0
    for batch in (
        chunk
        for input_batch in batches
        for chunk in iter_slices(input_batch, target_bytes // 4)
    ):
        if buffered_bytes >= target_bytes:
            split_idx = np.searchsorted(
                batch[key].to_numpy(), buffer[-1][key][-1].as_py(), "right"
            )
            if split_idx < len(batch):
                yield pa.concat_batches([*buffer, batch.slice(0, split_idx)])
                buffer = []
                buffered_bytes = 0
                batch = batch.slice(split_idx)
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func`, which yields any number of column batches matching `schema`."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to slices of a few megabytes, sized by bytes rather than row count."""
    return map_partitions(
        df,
        lambda batches: (
            func(chunk) for batch in batches for chunk in iter_slices(batch)
        ),
        schema,
    )


def derive_columns(
    df: DataFrame,
    keep_cols: Sequence[str],
    source: Column,
    func: Callable[[pa.Array], Columns],
    outputs: Mapping[str, str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return `keep_cols` plus the `outputs` (name to type) computed by applying `func` to slices of `source`.

    An output replaces any retained column with the same name.
    """
    base_df = df.select(*(name for name in keep_cols if name not in outputs))
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in [*base_df.dtypes, *outputs.items()]
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch, slice_bytes)
        ):
            yield *chunk.columns[:-1], *func(chunk.columns[-1])

    return map_partitions(
        df.select(*base_df.columns, source.alias(next(iter(outputs)))),
        process_partition,
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by `keys` and apply `func` to each group present on both sides. The keys must bound the group size."""
    ship_library(left.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not len(left_table) or not len(right_table):
            return arrow_schema.empty_table()
        return pa.table(list(func(left_table, right_table)), schema=arrow_schema)

    # Re-alias the right side's columns to avoid ambiguous references when both sides derive from one DataFrame.
    return (
        left.groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
        .applyInArrow(process_group, spark_schema)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
