"""Timestamp parsing and calendar features for zone-less trip timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed text layout of trip timestamps in raw files.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def parse_timestamp(c: Column) -> Column:
    """Parse text with ``TIMESTAMP_PATTERN`` into ``timestamp_ntz``.

    Under ANSI mode (the Spark default) a non-null text that does not match
    fails the job instead of silently becoming null; null stays null.
    """
    return F.to_timestamp_ntz(c, F.lit(TIMESTAMP_PATTERN))


def timestamp_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (no session time zone involved)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def month_window(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[start, end)`` bounds of a calendar month."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_window(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """True when ``start <= ts < end``; null when ``ts`` is null."""
    return (ts >= timestamp_literal(start)) & (ts < timestamp_literal(end))


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds a Thursday)."""
    return F.weekofyear(ts)


def iso_week_range(ts: Column) -> Column:
    """``[Monday, Sunday]`` of the ISO week holding ``ts``, across year ends."""
    monday = F.trunc(F.to_date(ts), "week")
    return F.array(monday, F.date_add(monday, 6))


def is_weekend_label(ts: Column) -> Column:
    """'Weekend' for Saturday or Sunday, else 'Weekday' (null included)."""
    return F.when(F.dayofweek(ts).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def is_weekend(ts: Column) -> Column:
    """Boolean weekend test; Spark numbers Sunday 1 and Saturday 7."""
    return F.dayofweek(ts).isin(1, 7)


def week_of_month(ts: Column) -> Column:
    """``ceil((day - 1) / 7)``: day 1 is week 0, days 2-8 week 1, 30-31 week 5."""
    return F.ceil((F.dayofmonth(ts) - 1) / F.lit(7)).cast("int")


def duration_minutes(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, divided by 60 (may be negative)."""
    return F.timestamp_diff("SECOND", start, end) / F.lit(60.0)


def day_name(ts: Column) -> Column:
    """Full English day name, Monday to Sunday."""
    return F.date_format(ts, "EEEE")
