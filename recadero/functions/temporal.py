"""Column expressions for dates, times of day and durations.

Business timestamps are local and have no time zone (``timestamp_ntz``). This module avoids
``timestamp_diff``, ``date_trunc`` and ``date_format`` because they convert such values through the
session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    element_at,
    expr,
    format_string,
    lit,
    make_dt_interval,
    octet_length,
    pmod,
    trunc,
    unix_date,
    when,
)

from recadero.domain import MONTH_NAMES, WEEKDAY_NAMES

MICROS_PER_HOUR = 3_600_000_000
UNKNOWN_PERIOD = "unknown"


def instant(moment: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal.

    A plain ``lit`` would apply the system time zone.
    """
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_time_of_day(time_str: Column) -> Column:
    """Parse a time string as a timestamp on 1970-01-01, or return null if it is malformed.

    A valid time is exactly ``HH:mm:ss``, optionally with one to six fractional digits. Spark's cast
    alone would also accept unpadded fields, whitespace and a time zone. Checking the length and
    appending fractional zeros rejects those, and is much cheaper than a regular expression.
    """
    length = octet_length(time_str)
    has_fraction = length.between(10, 15) & (time_str.substr(9, 1) == ".")
    padding = when(length == 8, ".0").when(has_fraction, "0000000")
    return concat(lit("1970-01-01 "), time_str, padding).try_cast("timestamp_ntz")


def event_time(day: Column, time_str: Column) -> Column:
    """Combine a date and a time string into a timestamp; null if either is missing or malformed."""
    return parse_time_of_day(time_str) + unix_date(day).cast("interval day")


def minute_of_day(time_str: Column, *, whole_minutes_only: bool) -> Column:
    """Return the minute of the day (0 to 1439) for a time string, or null if it is malformed.

    With ``whole_minutes_only``, a time with non-zero seconds or fractional seconds is also null.
    """
    is_valid = parse_time_of_day(time_str).isNotNull()
    if whole_minutes_only:
        is_valid &= lit("00.000000").startswith(time_str.substr(7, 9))
    hour, minute = (time_str.substr(start, 2).try_cast("int") for start in (1, 4))
    return when(is_valid, 60 * hour + minute)


def truncate_to_hour(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(moment)
    )


def time_slot(moment: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of length ``duration`` that contains ``moment``."""
    micros = micros_between(instant(date(1970, 1, 1)), moment)
    width = duration // duration.resolution
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))


def month_start(moment: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(moment.cast("date"), "month")


def period_label(day: Column) -> Column:
    """Format a date as year and month, e.g. ``2024-06``, or ``unknown`` if it is null."""
    label = format_string("%04d-%02d", F.year(day), F.month(day))
    return when(day.isNull(), UNKNOWN_PERIOD).otherwise(label)


def micros_between(start: Column, end: Column) -> Column:
    """Return the whole microseconds from ``start`` to ``end``, for exact threshold comparisons."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def micros_to_hours(micros: Column) -> Column:
    return micros.cast("double") / MICROS_PER_HOUR


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_to_hours(micros_between(start, end))


def within_hours(micros: Column, max_hours: float) -> Column:
    """Return whether a duration is non-negative and less than ``max_hours``."""
    return (micros >= 0) & (micros < round(max_hours * MICROS_PER_HOUR))


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day.cast("date")) + 1


def is_weekend(day: Column) -> Column:
    return iso_weekday(day) >= 6


def month_name(month: Column) -> Column:
    return _name_at(MONTH_NAMES, month)


def weekday_name(weekday: Column) -> Column:
    return _name_at(WEEKDAY_NAMES, weekday)


def month_label(year: Column, month: Column, separator: str = " ") -> Column:
    """Format a year and month as a label, e.g. ``Enero 2024``."""
    return concat(month_name(month), lit(separator), year.cast("string"))


def _name_at(names: Sequence[str], position: Column) -> Column:
    return element_at(lit(list(names)), position)
