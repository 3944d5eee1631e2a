"""Null-aware predicates, recoding and binning."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a column whose name may contain dots or backticks, such as a header from an uploaded file."""
    return col("`" + name.replace("`", "``") + "`")


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so that negating it keeps rows with null values."""
    return coalesce(condition, lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise, never null."""
    return holds(condition).cast("int")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true for empty input."""
    return functools.reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false for empty input."""
    return functools.reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return all_of(as_column(column).isNotNull() for column in columns)


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true."""
    case_expr = when(lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def recode(
    column: ColumnOrName, mapping: Mapping[Any, Any], otherwise: Any = None
) -> Column:
    """Map values by exact match. Pass the column itself as `otherwise` to keep unmapped values."""
    column = as_column(column)
    return first_match(
        ((column == old, new) for old, new in mapping.items()), otherwise
    )


def bucketize(
    column: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[Any],
    include_lowest: bool = True,
) -> Column:
    """Return the label of the bin (edges[i], edges[i + 1]] containing each value, or null if it is out of range."""
    if len(labels) != len(edges) - 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) - 1} labels, not {len(labels)}"
        )
    column = as_column(column)
    meets_lower_bound = column >= edges[0] if include_lowest else column > edges[0]
    return when(
        meets_lower_bound,
        first_match((column <= edge, label) for edge, label in zip(edges[1:], labels)),
    )
