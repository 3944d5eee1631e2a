"""Parsing and escaping of free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    when,
)

from headway.functions.columns import ColumnOrName, as_column

# Accepted spellings of "all day", after lowercasing and removing spaces.
ALL_DAY_SPELLINGS = ("24hours", "24hour", "24hrs")
_HOUR_RANGE = r"\A([0-9]{1,2})(am|pm|)-([0-9]{1,2})(am|pm|)\z"

# Spreadsheets evaluate a cell starting with one of - @ + | = % as a formula, even after empty quotes or whitespace.
# Plain negative numbers are safe. This pattern behaves the same in Python and Java.
_FORMULA_START = r'\A(?!-[0-9.]+(?![\s\S]))(?:""|\s*)[-@+|=%]'


def extract_station_id(stop_id: ColumnOrName) -> Column:
    """Return a platform's station ID by stripping the direction suffix (N or S) from its stop ID."""
    stop_id = as_column(stop_id)
    is_platform = stop_id.endswith("N") | stop_id.endswith("S")
    return when(is_platform, left(stop_id, length(stop_id) - 1)).otherwise(stop_id)


def _format_hour_24h(hour_range: Column, hour_group: int) -> Column:
    hour = regexp_extract(hour_range, _HOUR_RANGE, hour_group).cast("int")
    am_pm = regexp_extract(hour_range, _HOUR_RANGE, hour_group + 1)
    offset = (
        when((am_pm == "am") & (hour == 12), -12)
        .when((am_pm == "pm") & (hour != 12), 12)
        .otherwise(0)
    )
    return format_string("%02d:00", hour + offset)


def _build_time_window(start: Column, end: Column) -> Column:
    return struct(start.alias("start_time"), end.alias("end_time"))


def parse_operating_windows(hours: ColumnOrName) -> Column:
    """Read text such as "7AM-10AM / 4PM-7PM" into an array of (start_time, end_time) on a 24-hour clock.

    Only ranges of whole hours count; other pieces are skipped. Each side is read by itself, so "4-7pm"
    starts at 04:00.
    """
    normalized = replace(lower(hours), lit(" "))
    ranges = F.filter(split(normalized, "/"), lambda token: token.rlike(_HOUR_RANGE))
    windows = transform(
        ranges,
        lambda token: _build_time_window(
            _format_hour_24h(token, 1), _format_hour_24h(token, 3)
        ),
    )
    all_day = array(_build_time_window(lit("00:00"), lit("24:00")))
    return when(normalized.isin(*ALL_DAY_SPELLINGS), all_day).otherwise(windows)


def escape_formula(text: ColumnOrName) -> Column:
    """Escape formula-like text to prevent CSV injection: prepend a single quote and backslash-escape each pipe."""
    text = as_column(text)
    escaped = concat(lit("'"), replace(text, lit("|"), lit("\\|")))
    return when(text.rlike("(?U)" + _FORMULA_START), escaped).otherwise(text)


def escape_formula_name(name: str) -> str:
    """Escape a column name using the same rule as `escape_formula`."""
    return "'" + name.replace("|", "\\|") if re.match(_FORMULA_START, name) else name
