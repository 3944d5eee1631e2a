"""Size checks for choosing between broadcast, single-task and distributed plans."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTES = "spark.headway.broadcastBytes"
BROADCAST_ROWS = "spark.headway.broadcastRows"
TASK_BYTES = "spark.headway.taskBytes"
TASK_ROWS = "spark.headway.taskRows"

DEFAULT_LIMITS = {
    BROADCAST_BYTES: 32 << 20,
    BROADCAST_ROWS: 1_000_000,
    TASK_BYTES: 32 << 20,
    TASK_ROWS: 500_000,
}

_ROW_GROUP_BYTES = 128 << 20

# Cache (row count, decoded bytes) per DataFrame, so that a lookup table joined twice is measured only once.
_size_cache: WeakKeyDictionary[DataFrame, tuple[int, int]] = WeakKeyDictionary()


def limit(spark: SparkSession, conf_key: str) -> int:
    """Return a size limit from the session config, falling back to its default."""
    return int(spark.conf.get(conf_key, str(DEFAULT_LIMITS[conf_key])))


def is_estimated_small(df: DataFrame) -> bool:
    """Return whether the optimizer estimates `df` to be within the broadcast limit, and so cheap to compute.

    The estimate does not bound the in-memory size: it uses compressed file sizes and ignores `explode`.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= limit(df.sparkSession, BROADCAST_BYTES)


def _decoded_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression for the size of `expr`, in bytes, in Spark's row format."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, ArrayType):
        element_size = _decoded_size_sql("item", dtype.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {element_size}), 8L)"
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _decoded_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, StructType):
        field_sizes = (
            _decoded_size_sql(
                f"{expr}.`{field.name.replace('`', '``')}`", field.dataType
            )
            for field in dtype
        )
        return " + ".join(["16L", *field_sizes])
    return "8L"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast limits, by measuring its row count and decoded size.

    Spark's hash table adds about 64 to 100 bytes per row; the row limit bounds this overhead.
    """
    if not is_estimated_small(df):
        return False
    if df not in _size_cache:
        struct_df = df.selectExpr("struct(*) AS row").coalesce(1)
        row_size_sql = _decoded_size_sql("row", df.schema)
        _size_cache[df] = struct_df.selectExpr(
            "count(*)", f"coalesce(sum({row_size_sql}), 0)"
        ).collect()[0]
    row_count, decoded_bytes = _size_cache[df]
    return row_count <= limit(
        df.sparkSession, BROADCAST_ROWS
    ) and decoded_bytes <= limit(df.sparkSession, BROADCAST_BYTES)


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated total input of `df` is small enough to sort in a single task."""
    return _estimate_input_bytes(df) <= limit(df.sparkSession, TASK_BYTES)


def spread(df: DataFrame, bytes_per_task: int = 1 << 19) -> DataFrame:
    """Repartition a small input across cores before a transformation that costs far more than the scan.

    Parquet row groups are not splittable, so a table with few row groups is scanned by few tasks. Only such tables
    are shuffled; inputs that already have enough splits and streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    input_bytes = _estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(input_bytes // bytes_per_task, cores)
    if (
        target_partitions < 2
        or input_bytes // _ROW_GROUP_BYTES >= target_partitions / 2
    ):
        return df
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df.repartition(target_partitions)
        if non_empty_partitions <= target_partitions / 2
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
