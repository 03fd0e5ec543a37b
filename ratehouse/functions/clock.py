"""Date and timestamp expressions. All timestamps are ``TIMESTAMP_NTZ``, so no time zone applies."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratehouse.settings import ERROR_AFTER_DAYS, WARN_AFTER_DAYS


def date_literal(value: date) -> Column:
    """Create a date literal from its ISO string, since ``lit`` rejects the very early years in mistyped data."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_literal(moment: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from the wall-clock time of ``moment``."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal with whole-second precision."""
    return F.make_dt_interval(days=F.lit(duration.days), secs=F.lit(duration.seconds))


def start_of_day(date_col: Column) -> Column:
    """Return the timestamp at the start of the given date."""
    return date_col.cast("timestamp_ntz")


def start_of_month(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def hour_of(moment: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return start_of_day(moment.cast("date")) + F.make_dt_interval(hours=F.hour(moment))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``moment``."""
    return F.floor(
        seconds_between(timestamp_literal(datetime.min), moment) / width.total_seconds()
    )


def freshness_status(
    latest_date: Column,
    as_of: Column,
    warn_after_days: int = WARN_AFTER_DAYS,
    error_after_days: int = ERROR_AFTER_DAYS,
) -> Column:
    """Classify the age since the start of ``latest_date`` as ``pass``, ``warn`` or ``error``. Null gives ``error``."""
    age = as_of - start_of_day(latest_date)
    return (
        F.when(age <= interval_literal(timedelta(days=warn_after_days)), "pass")
        .when(age <= interval_literal(timedelta(days=error_after_days)), "warn")
        .otherwise("error")
    )
