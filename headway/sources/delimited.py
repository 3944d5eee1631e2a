"""Read and write CSV with headers. Commas, quotes, newlines and surrounding spaces survive a round trip."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count, to_json, when
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from headway.functions.columns import quoted_col
from headway.functions.text import escape_formula, escape_formula_name
from headway.functions.times import normalize_time
from headway.operators.reshape import coerce_types, require_columns

# Spark replaces unquoted empty fields with `nullValue`, then reads every field equal to `nullValue` as null.
# A sentinel that never occurs in the data keeps quoted empty strings distinct from null.
_NULL_SENTINEL = "\x00\uffff"


@dataclass(frozen=True)
class Dialect:
    """Format options for a CSV source.

    Unquoted empty fields are always null, as are values in `null_tokens`, quoted or not. Disable `multiline` for
    sources without embedded newlines, so that Spark can split large files across tasks. Set it to None to
    auto-detect embedded newlines, at the cost of an extra scan of the raw lines.
    `time_format` is a Spark datetime pattern for date and timestamp columns that are not in ISO format.
    """

    delimiter: str = ","
    encoding: str = "UTF-8"
    null_tokens: Sequence[str] = ("",)
    multiline: bool | None = True
    time_format: str | None = None


DEFAULT_DIALECT = Dialect()
AUTO_MULTILINE_DIALECT = Dialect(multiline=None)
# Reads `write_csv` output, preserving the distinction between empty strings and nulls.
LOSSLESS_DIALECT = Dialect(null_tokens=())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read the columns in `schema` from CSV, matching by header name and ignoring extra columns.

    Headers are trimmed and lowercased; values are not. Values that cannot be cast become null and the row is
    kept. A missing column fails fast, as does a file whose header differs from the first file's.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        sep=dialect.delimiter,
        encoding=dialect.encoding,
        multiLine=(
            _may_be_multiline(spark, path, dialect)
            if dialect.multiline is None
            else dialect.multiline
        ),
        escape='"',
        nullValue=_NULL_SENTINEL,
    )
    source_cols = {
        header.strip().lower(): quoted_col(header) for header in raw_df.columns
    }
    require_columns(source_cols, schema.names, path)

    columns = []
    for field in schema:
        column = when(
            ~source_cols[field.name].isin(*dialect.null_tokens), source_cols[field.name]
        )
        if dialect.time_format and field.dataType in (DateType(), TimestampNTZType()):
            column = normalize_time(column, dialect.time_format)
        columns.append(column.alias(field.name))
    return coerce_types(
        raw_df.select(*columns), {field.name: field.dataType for field in schema}
    )


def _may_be_multiline(spark: SparkSession, path: str, dialect: Dialect) -> bool:
    """Detect multiline fields by unbalanced quotes. Assume True for encodings not known to be ASCII-compatible."""
    if dialect.encoding.upper() not in ("UTF-8", "US-ASCII", "ISO-8859-1"):
        return True
    return (
        not spark.read.text(path)
        .filter(regexp_count("value", lit('"')) % 2 == 1)
        .isEmpty()
    )


def write_csv(df: DataFrame, path: str, escape_formulas: bool = False) -> None:
    """Write UTF-8 CSV with headers to a new directory, one file per task. Nested columns are serialized as JSON.

    Set `escape_formulas` to escape headers and string values against spreadsheet formula injection.
    """
    columns = []
    for name, dtype in df.dtypes:
        column = (
            to_json(quoted_col(name))
            if dtype.startswith(("array", "map", "struct"))
            else quoted_col(name)
        )
        if escape_formulas:
            column = escape_formula(column) if dtype == "string" else column
            name = escape_formula_name(name)
        columns.append(column.alias(name))
    writer = df.select(*columns).write.option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
