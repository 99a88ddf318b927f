"""Date and timestamp expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.model.policy import CALENDAR_START_DATE, CALENDAR_END_DATE


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `lit(timestamp)` would interpret it in the local time zone and shift it."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def in_calendar(day: ColumnOrName) -> Column:
    """Return whether a business date is within the warehouse's supported date range."""
    return as_column(day).between(CALENDAR_START_DATE, CALENDAR_END_DATE)


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM. Formatting is slow, so apply it after aggregating."""
    return F.date_format(day, "yyyy-MM")


def explode_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per month start from `start` to `end` inclusive; no rows if `end` is earlier or null."""
    return F.explode(
        F.when(
            as_column(start) <= as_column(end),
            F.sequence(start, end, F.expr("INTERVAL 1 MONTH")),
        )
    )


def explode_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from `start` to `end` inclusive; no rows if `end` is earlier or null."""
    return F.explode(F.when(as_column(start) <= as_column(end), F.sequence(start, end)))


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to the date dimension's integer key, yyyyMMdd."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.day(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a yyyyMMdd key to a date without joining the date dimension."""
    key = as_column(key)
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def whole_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the most months that can be added to `start` without passing `end`, clamping the day to month end."""
    month_diff = calendar_months_between(start, end)
    return month_diff - (F.add_months(start, month_diff) > as_column(end)).cast("int")
