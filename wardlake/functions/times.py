"""Arithmetic on TIMESTAMP_NTZ values, which are interpreted as UTC.

`timestampdiff` and `date_trunc` convert to the session time zone, which gives incorrect results
around daylight saving transitions. These functions avoid that conversion.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal_sql(timestamp: datetime) -> str:
    """Return a TIMESTAMP_NTZ SQL literal, converting timezone-aware values to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal column."""
    return F.expr(timestamp_literal_sql(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from `start` to `end` in decimal seconds."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the duration from `start` to `end` in fractional hours."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from `start` to a later `end`."""
    return F.floor((end - start).cast("bigint") / SECONDS_PER_HOUR)


def is_within(start: Column, end: Column, max_duration: timedelta) -> Column:
    """Check whether `end` is at most `max_duration` after `start`."""
    return end - start <= F.lit(max_duration)


def month_start(column: str | Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(column), "month")


def quarter_start(column: str | Column) -> Column:
    """Return the first day of the timestamp's quarter."""
    return F.trunc(F.to_date(column), "quarter")


def age_in_years(birth_date: str | Column, as_of_date: str | Column) -> Column:
    """Return the age on `as_of_date`. In non-leap years a 29 February birthday falls on 1 March."""

    def to_yyyymmdd(column: str | Column) -> Column:
        return F.year(column) * 10_000 + F.month(column) * 100 + F.dayofmonth(column)

    return F.floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000).cast(
        "int"
    )
