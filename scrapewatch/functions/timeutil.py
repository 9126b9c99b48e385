"""Time literals and intervals as Spark columns.

All scraping tables store wall-clock times without a zone (``timestamp_ntz``).
Literals are therefore built as ``timestamp_ntz`` from their text form, which
keeps them zone-free and lets Catalyst fold and push them into Parquet scans.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def as_datetime(value: str | datetime | date) -> datetime:
    """Parse ``value`` (ISO text, date or datetime) to a naive datetime."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value)).replace(tzinfo=None)


def as_date(value: str | datetime | date) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def ts_text(value: str | datetime | date) -> str:
    return as_datetime(value).isoformat(sep=" ", timespec="microseconds")


def ts_lit(value: str | datetime | date) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(ts_text(value)).cast("timestamp_ntz")


def shifted(value: str | datetime | date, days: float = 0, **kw: float) -> datetime:
    return as_datetime(value) - timedelta(days=days, **kw)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds (NULL if either side is NULL)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def interval_micros(value: timedelta | float | int) -> int:
    """An interval given as a timedelta or a number of days, in microseconds."""
    if isinstance(value, timedelta):
        delta = value
    else:
        delta = timedelta(days=value)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
