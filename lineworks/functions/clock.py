"""Clock-time expressions for batch start and end times.

Batch sheets store times of day as text, ``h:mm:ss`` or ``hh:mm:ss``, with no
date.  Everything here works on seconds since midnight and stays inside
whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock text: hour 0-23 with one or two digits, then minutes and seconds 0-59.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

MINUTES_PER_DAY = 1440


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock_text(c: Column | str) -> Column:
    """True when ``c`` is valid clock text, false otherwise (null for null)."""
    return _col(c).rlike(CLOCK_PATTERN)


def clock_seconds(c: Column | str) -> Column:
    """Seconds since midnight of a clock text; null when null or not a clock."""
    c = _col(c)
    hour, minute, second = F.substring_index(c, ":", 1), F.substring(c, -5, 2), F.substring(c, -2, 2)
    seconds = hour.try_cast("int") * 3600 + minute.try_cast("int") * 60 + second.try_cast("int")
    return F.when(is_clock_text(c), seconds)


def batch_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole-minute duration of a batch between two clock times.

    Counts the minute boundaries crossed from start to end (so 13:59:50 to
    14:59:10 is 60) and adds a day when the end is earlier than the start to
    the second (22:30:00 to 01:05:00 is 155; 10:00:30 to 10:00:10 is 1440).
    Null when either time is missing.
    """
    return minutes_between(clock_seconds(start), clock_seconds(end))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``batch_minutes`` of two times that are seconds since midnight."""
    s, e = _col(start), _col(end)
    minutes = F.floor(e / 60) - F.floor(s / 60) + F.when(e < s, MINUTES_PER_DAY).otherwise(0)
    return minutes.cast("int")


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from start to end on one day, without a midnight wrap."""
    return (clock_seconds(end) - clock_seconds(start)) / 60.0


def start_hour(start: Column | str) -> Column:
    return F.floor(clock_seconds(start) / 3600)


def shift_of(start: Column | str) -> Column:
    """Shift of a batch by its start hour: 6-13 morning, 14-21 afternoon, else night."""
    return shift_at(clock_seconds(start))


def shift_at(start: Column | str) -> Column:
    """``shift_of`` a time that is seconds since midnight."""
    h = F.floor(_col(start) / 3600)
    return (
        F.when(h.between(6, 13), F.lit("Morning Shift"))
        .when(h.between(14, 21), F.lit("Afternoon Shift"))
        .otherwise(F.lit("Night Shift"))
    )


def half_day_of(start: Column | str) -> Column:
    """'Morning' when the start hour is below 12, else 'Evening'; null without a time."""
    h = start_hour(start)
    return F.when(h < 12, F.lit("Morning")).when(h >= 12, F.lit("Evening"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
