"""Readers for the raw tables. Each is stored in the input directory as `<name>.parquet`, a file or a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from headway.operators.reshape import require_columns
from headway.sources.schemas import SCHEMAS


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a raw table in the input directory."""
    return f"{input_dir}/{name}.parquet"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in `schema`. NaN becomes null, because Spark sorts it above all numbers."""

    def build_column_sql(field: StructField) -> str:
        return (
            f"nanvl({_cast_sql(field)}, NULL)"
            if field.dataType == DoubleType()
            else _cast_sql(field)
        )

    return df.selectExpr(
        *(f"{build_column_sql(field)} AS `{field.name}`" for field in schema)
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, where: Column | None = None
) -> DataFrame:
    """Read Parquet with a declared schema, failing fast if any of its columns is missing.

    By default Spark would fill a missing column with nulls. Column names are matched case-insensitively, and
    columns stored as a different type are cast.

    The NaN-to-null conversion blocks predicate pushdown on double columns, so pass such filters as `where`.
    The predicate is then also applied before the conversion, so it must not be one that selects nulls.
    """
    source_fields = {
        field.name.lower(): field for field in spark.read.parquet(path).schema
    }
    require_columns(source_fields, schema.names, path)
    raw_df = spark.read.schema(
        StructType([source_fields[name] for name in schema.names])
    ).parquet(path)
    if where is None:
        return conform_to_schema(raw_df, schema)
    typed_df = raw_df.selectExpr(
        *(f"{_cast_sql(field)} AS `{field.name}`" for field in schema)
    )
    return conform_to_schema(typed_df.filter(where), schema).filter(where)


def read_table(
    spark: SparkSession, input_dir: str, name: str, where: Column | None = None
) -> DataFrame:
    """Read a raw table with its declared schema; see `read_parquet`."""
    return read_parquet(spark, table_path(input_dir, name), SCHEMAS[name], where)


def _cast_sql(field: StructField) -> str:
    return f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
