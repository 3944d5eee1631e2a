"""Helpers for selecting, casting and unpivoting columns, and for unioning DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, stack, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from headway.functions.columns import quoted_col
from headway.functions.numbers import finite_or_null


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str = "the table"
) -> None:
    """Raise `MissingColumnError` listing any required columns that are not available."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnError(
            f"{source} lacks {', '.join(missing)}; it has {', '.join(available)}"
        )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it has a known size and needs no Python worker."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns. Columns in `keep` and `rename` must exist; those in `drop` need not."""
    rename = rename or {}
    require_columns(df.columns, [*(keep or ()), *rename])
    selected_columns = [name for name in keep or df.columns if name not in drop]
    return df.select(
        *(quoted_col(name).alias(rename.get(name, name)) for name in selected_columns)
    )


def coerce_types(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns to the given types. Failed casts, NaN and infinities become null."""
    require_columns(df.columns, types)
    cast_df = df.withColumns(
        {name: quoted_col(name).try_cast(dtype) for name, dtype in types.items()}
    )
    float_columns = [
        name
        for name, dtype in cast_df.dtypes
        if name in types and dtype in ("float", "double")
    ]
    return cast_df.withColumns(
        {name: finite_or_null(quoted_col(name)) for name in float_columns}
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on complex derived columns.

    Spark pushes a plain filter down to the scan, inlining a column's full expression at each reference. The
    generated method then grows too large for the JVM to compile. An `explode` is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_common(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union named DataFrames on their common columns, with each one's name in a leading `source_column`."""
    first_columns, *other_columns = (df.columns for df in dfs.values())
    common_columns = [
        name
        for name in first_columns
        if all(name in columns for columns in other_columns)
    ]
    return union_all(
        df.select(lit(name).alias(source_column), *common_columns)
        for name, df in dfs.items()
    )


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    dtype: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns into rows of `column_name` and `value`, so that one aggregation can cover them all."""
    stack_args = (
        arg for name in columns for arg in (lit(name), quoted_col(name).cast(dtype))
    )
    return df.select(
        *keep, stack(lit(len(columns)), *stack_args).alias("column_name", "value")
    )


def aggregate_into_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Column]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute several sets of aggregates with the same schema in one pass, and return each set as a row."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return (
        df.groupBy(*keys)
        .agg(array(*structs).alias("_rows"))
        .select(*keys, inline("_rows"))
    )
