"""Wall-clock arithmetic on `timestamp_ntz` columns.

Spark's `date_trunc` and `timestamp_diff` convert these values through the session time zone, which shifts
timestamps that fall in a daylight saving time (DST) gap. These functions avoid that conversion, so results
never depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_sub,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    next_day,
    rint,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from headway.functions.columns import ColumnOrName, as_column, holds

LOCAL_ZONE = "America/New_York"
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_SECONDS_PER_DAY = 86_400
# Epoch seconds for the years 1 to 9999; values outside this range are invalid.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# The length of each time grain, in seconds or in months.
_CLOCK_GRAINS = {
    "1s": 1,
    "5s": 5,
    "30s": 30,
    "1m": 60,
    "5m": 300,
    "10m": 600,
    "15m": 900,
    "30m": 1800,
    "1h": 3600,
    "6h": 21_600,
    "day": _SECONDS_PER_DAY,
}
_MONTH_GRAINS = {"month": 1, "quarter": 3, "year": 12}
# The weekday that labels each week, and the days to subtract from a date before calling `next_day`.
_WEEK_GRAINS = {
    "week": ("Mon", 7),
    "week_from_monday": ("Mon", 7),
    "week_from_sunday": ("Sun", 7),
    "week_to_saturday": ("Sat", 1),
    "week_to_sunday": ("Sun", 1),
}
GRAINS = (*_CLOCK_GRAINS, *_WEEK_GRAINS, *_MONTH_GRAINS)
DATE_GRAINS = ("day", *_WEEK_GRAINS, *_MONTH_GRAINS)


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def _to_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("timestamp_ntz")


def add_seconds(timestamp: ColumnOrName, seconds: Column | float) -> Column:
    """Add wall-clock seconds to a timestamp, with microsecond precision."""
    return _to_timestamp_ntz(timestamp) + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed wall-clock seconds from `start` to `end`, including fractional seconds."""
    return (
        (_to_timestamp_ntz(end) - _to_timestamp_ntz(start))
        .cast("decimal(18,6)")
        .cast("double")
    )


def from_clock_seconds(seconds: ColumnOrName) -> Column:
    """Convert wall-clock seconds since 1970-01-01 00:00 to a timestamp."""
    seconds = as_column(seconds)
    return add_seconds(
        timestamp_ntz_literal("1970-01-01"),
        when(seconds.between(*_EPOCH_RANGE), seconds),
    )


def clock_seconds(timestamp: ColumnOrName) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01 00:00."""
    return floor(seconds_between(timestamp_ntz_literal("1970-01-01"), timestamp))


def local_clock_seconds(epoch: ColumnOrName, time_zone: str = LOCAL_ZONE) -> Column:
    """Shift epoch seconds by the time zone's UTC offset at that instant, so differences are wall-clock seconds."""
    epoch = as_column(epoch)
    instant = timestamp_seconds(when(epoch.between(*_EPOCH_RANGE), epoch))
    return unix_seconds(from_utc_timestamp(instant, time_zone))


def epoch_to_local(epoch: ColumnOrName, time_zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to a wall-clock timestamp in the given time zone."""
    return add_seconds(
        timestamp_ntz_literal("1970-01-01"), local_clock_seconds(epoch, time_zone)
    )


def normalize_time(
    column: ColumnOrName, time_format: str | None = None, offset_hours: float = 0
) -> Column:
    """Parse a column as `timestamp_ntz` and add a fixed offset. Unparseable values become null.

    `time_format` is "epoch_s" or "epoch_ms" (both in UTC), a Spark datetime pattern, or None for a column
    that already contains timestamps, dates or ISO strings.
    """
    column = as_column(column)
    if time_format == "epoch_s":
        timestamp = from_clock_seconds(column)
    elif time_format == "epoch_ms":
        timestamp = from_clock_seconds(column / 1000)
    elif time_format is None:
        timestamp = column.try_cast("timestamp_ntz")
    else:
        utc_timestamp = try_to_timestamp(
            concat(column, lit(" Z")), lit(f"{time_format} X")
        )
        timestamp = from_clock_seconds(
            unix_micros(utc_timestamp).cast("decimal(20,0)") / 1_000_000
        )
    return add_seconds(timestamp, offset_hours * 3600) if offset_hours else timestamp


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date. Returns null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday. Returns false for null."""
    return holds(F.weekday(timestamp) >= 5)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def month_partition_name(time_column: str) -> str:
    """Return the name of the partition column that stores a time column's `month_start` in a published table."""
    return f"{time_column}_month"


def grain_seconds(grain: str) -> int:
    """Return the length of a time grain in seconds, counting a month as one twelfth of an average year."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    if grain in _MONTH_GRAINS:
        return _MONTH_GRAINS[grain] * int(365.25 * _SECONDS_PER_DAY / 12)
    return _CLOCK_GRAINS.get(grain, 7 * _SECONDS_PER_DAY)


def bucket_time(timestamp: ColumnOrName, grain: str) -> Column:
    """Return a timestamp's bucket label: the start of its period, or the last day for the "week_to" grains."""
    bucket_seconds = grain_seconds(grain)
    day = as_column(timestamp).cast("date")
    if grain in _MONTH_GRAINS:
        return _to_timestamp_ntz(trunc(day, grain))
    if grain in _WEEK_GRAINS:
        weekday, days_back = _WEEK_GRAINS[grain]
        return _to_timestamp_ntz(next_day(date_sub(day, days_back), weekday))
    if grain == "day":
        return _to_timestamp_ntz(day)
    return add_seconds(
        day, floor(seconds_between(day, timestamp) / bucket_seconds) * bucket_seconds
    )


def add_periods(timestamp: ColumnOrName, periods: Column | int, grain: str) -> Column:
    """Add whole periods to a timestamp. Month-based grains preserve the day of the month where possible."""
    if grain in _MONTH_GRAINS:
        return (
            _to_timestamp_ntz(timestamp)
            + expr(f"INTERVAL {_MONTH_GRAINS[grain]} MONTH") * periods
        )
    return add_seconds(timestamp, lit(periods).cast("long") * grain_seconds(grain))


def periods_between(start: ColumnOrName, end: ColumnOrName, grain: str) -> Column:
    """Count the periods between two bucket labels of the given grain."""
    return rint(seconds_between(start, end) / grain_seconds(grain)).cast("long")
