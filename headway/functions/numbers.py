"""Exact monetary arithmetic, safe division and the Student t distribution."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    avg,
    bround,
    coalesce,
    cos,
    floor,
    greatest,
    least,
    lit,
    sequence,
    signum,
    sin,
    sqrt,
    try_divide,
    when,
)

from headway.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"
_MONEY_LIMIT = 1e16


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    column = as_column(column)
    return when(F.abs(column) < math.inf, column)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents, rounding half away from zero. Non-finite or out-of-range values become null.

    Sums of cents are exact in any order, and far cheaper than casting every double to a decimal.
    """
    amount = as_column(amount)
    abs_amount = F.abs(amount)
    return when(
        abs_amount < _MONEY_LIMIT,
        signum(amount).cast("long") * floor(abs_amount * 100 + 0.5),
    )


def to_dollars(cents: ColumnOrName) -> Column:
    """Convert integer cents to an exact decimal dollar amount."""
    return (as_column(cents).cast("decimal(20,0)") * Decimal("0.01")).cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of amounts rounded to cents, treating nulls as 0."""
    return to_dollars(coalesce(F.sum(to_cents(amount)), lit(0)))


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Sum columns from left to right. Returns null if any value is null."""
    return functools.reduce(operator.add, map(as_column, columns))


def sum_columns_ignore_nulls(columns: Iterable[ColumnOrName]) -> Column:
    """Sum columns from left to right, treating nulls as 0."""
    return sum_columns(coalesce(as_column(column), lit(0)) for column in columns)


def rate(amount: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `amount / denominator` if the denominator is positive, otherwise the placeholder 0."""
    denominator = as_column(denominator)
    return when(denominator > 0, try_divide(amount, denominator)).otherwise(0.0)


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total` as a double, or null if the total is 0."""
    return try_divide(as_column(part).cast("double"), as_column(total).cast("double"))


def rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide integers and round half to even. Decimal arithmetic preserves exact ties that doubles would miss."""
    quotient = try_divide(
        *(
            as_column(operand).cast("decimal(19,0)")
            for operand in (numerator, denominator)
        )
    )
    return bround(quotient, scale)


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a count as a percentage of a total, to two decimal places."""
    return rounded_quotient(as_column(count) * 100, total, 2).cast("decimal(5,2)")


def bounded_mean(column: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Aggregate function: return the mean clamped to [min, max], so identical values average to exactly that value.

    Use it when the mean is later compared with a bin edge or boundary.
    """
    mean = avg(column)
    if weight is not None:
        value = as_column(column)
        weight = as_column(weight)
        mean = try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
    return least(greatest(mean, F.min(column)), F.max(column))


def student_t_p_value(
    t_value: ColumnOrName, degrees_of_freedom: ColumnOrName
) -> Column:
    """Return the two-sided p-value of Student's t for integer degrees of freedom of at least 1.

    Uses the finite cosine series of Abramowitz and Stegun, formulas 26.7.3 and 26.7.4.
    """
    degrees_of_freedom = as_column(degrees_of_freedom)
    angle = atan(F.abs(t_value) / sqrt(degrees_of_freedom))
    parity = degrees_of_freedom % 2
    num_terms = floor(degrees_of_freedom / 2)
    series_sum = aggregate(
        sequence(greatest(num_terms, lit(1)), lit(1)),
        lit(0.0),
        lambda acc, k: 1
        + acc * cos(angle) ** 2 * (2 * k - 1 + parity) / (2 * k + parity),
    )
    central_probability = (
        when(degrees_of_freedom == 1, angle * 2 / math.pi)
        .when(parity == 1, (angle + sin(angle) * cos(angle) * series_sum) * 2 / math.pi)
        .otherwise(sin(angle) * series_sum)
    )
    return F.abs(1 - central_probability)
