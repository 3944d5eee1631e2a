"""Column filters and relative time ranges used to configure charts."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import datetime
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import ilike, like, lit

from headway.functions.columns import all_of, quoted_col
from headway.functions.times import timestamp_ntz_literal
from headway.operators.aggregates import COMPARISONS

_FILTER_OPERATORS = {
    **COMPARISONS,
    "like": lambda column, pattern: like(column, pattern),
    "not like": lambda column, pattern: ~like(column, pattern),
    "ilike": lambda column, pattern: ilike(column, pattern),
    "not ilike": lambda column, pattern: ~ilike(column, pattern),
    "in": lambda column, values: column.isin(*values),
    "not in": lambda column, values: ~column.isin(*values),
    "is null": lambda column, _: column.isNull(),
    "is not null": lambda column, _: column.isNotNull(),
    "is true": lambda column, _: column.eqNullSafe(True),
    "is false": lambda column, _: column.eqNullSafe(False),
}

# Maps each time unit to its pandas period alias and a one-unit date offset.
_TIME_UNITS = {
    "1s": ("s", pd.DateOffset(seconds=1)),
    "1m": ("min", pd.DateOffset(minutes=1)),
    "1h": ("h", pd.DateOffset(hours=1)),
    "day": ("D", pd.DateOffset(days=1)),
    "week": ("W-SUN", pd.DateOffset(weeks=1)),
    "month": ("M", pd.DateOffset(months=1)),
    "quarter": ("Q", pd.DateOffset(months=3)),
    "year": ("Y", pd.DateOffset(years=1)),
}


def _to_literal(value: Any) -> Column | list[Column]:
    if isinstance(value, (list, tuple)):
        return [_to_literal(item) for item in value]
    return timestamp_ntz_literal(value) if isinstance(value, datetime) else lit(value)


@dataclass(frozen=True)
class Filter:
    """A predicate on a single column. As in SQL, null values match only "is null"."""

    column: str
    test: str
    value: Any = None

    def __post_init__(self) -> None:
        if self.test not in _FILTER_OPERATORS:
            raise ValueError(
                f"unknown test {self.test!r}; choose from {', '.join(_FILTER_OPERATORS)}"
            )

    def condition(self) -> Column:
        """Return the predicate as a Column expression."""
        return _FILTER_OPERATORS[self.test](
            quoted_col(self.column), _to_literal(self.value)
        )


@dataclass(frozen=True)
class CalendarInterval:
    """A calendar interval, such as 4 weeks."""

    count: int
    unit: str

    def __post_init__(self) -> None:
        if self.unit not in _TIME_UNITS:
            raise ValueError(
                f"unknown unit {self.unit!r}; choose from {', '.join(_TIME_UNITS)}"
            )

    def after(self, timestamp: datetime) -> datetime:
        """Return `timestamp` plus this interval."""
        return (
            pd.Timestamp(timestamp) + self.count * _TIME_UNITS[self.unit][1]
        ).to_pydatetime()

    def before(self, timestamp: datetime) -> datetime:
        """Return `timestamp` minus this interval."""
        return CalendarInterval(-self.count, self.unit).after(timestamp)


@dataclass(frozen=True)
class TimeRange:
    """A wall-clock time range from `start` (inclusive) to `end` (exclusive). None leaves that side unbounded."""

    start: datetime | None
    end: datetime | None

    @property
    def is_closed(self) -> bool:
        """Whether both bounds are set, which is required to shift the range or compute its duration."""
        return self.start is not None and self.end is not None

    @classmethod
    def relative(
        cls, as_of: datetime | str, mode: str, unit: str, count: int = 1
    ) -> TimeRange:
        """Build a range relative to `as_of`.

        "last" ends at `as_of` and "next" starts at it. "previous" and "current" cover whole calendar
        periods: "previous" ends, and "current" begins, at the start of the period containing `as_of`.
        """
        interval = CalendarInterval(count, unit)
        timestamp = pd.Timestamp(as_of)
        if timestamp is pd.NaT:
            raise ValueError("a relative time range needs an as_of time")
        if mode in ("previous", "current"):
            timestamp = timestamp.to_period(_TIME_UNITS[unit][0]).start_time
        anchor = timestamp.to_pydatetime()
        if mode in ("last", "previous"):
            return cls(interval.before(anchor), anchor)
        if mode in ("next", "current"):
            return cls(anchor, interval.after(anchor))
        raise ValueError(
            f"unknown range mode {mode!r}; choose from last, next, previous, current"
        )

    def earlier(self, interval: CalendarInterval) -> TimeRange:
        """Shift both bounds back by `interval`."""
        return TimeRange(interval.before(self.start), interval.before(self.end))

    def length(self) -> CalendarInterval:
        """Return the duration, which is also the offset to the immediately preceding range of equal length."""
        return CalendarInterval(int((self.end - self.start).total_seconds()), "1s")

    def since(self, start: datetime) -> CalendarInterval:
        """Return the offset for comparing this range with one of equal length beginning at `start`."""
        return TimeRange(start, self.start).length()

    def contains(self, column: str) -> Column:
        """Build a range predicate on a time column. The bounds are literals, which enables file skipping."""
        bounds = [(operator.ge, self.start), (operator.lt, self.end)]
        return all_of(
            compare(quoted_col(column), timestamp_ntz_literal(bound))
            for compare, bound in bounds
            if bound
        )

    def touches_month(self, column: str) -> Column:
        """Build a range predicate on a column of month start dates, such as a monthly partition column."""
        bounds = [
            (operator.ge, self.start and self.start.replace(day=1)),
            (operator.le, self.end),
        ]
        return all_of(
            compare(quoted_col(column), lit(bound.date()))
            for compare, bound in bounds
            if bound
        )
