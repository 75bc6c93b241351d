"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from serpsmith.settings import Period

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    epoch_micros = f"unix_micros({timestamp})"
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {bucket_micros})) div {bucket_micros}"
    )


def utc_day(timestamp: str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: str) -> Column:
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def day_in(day: str, period: Period) -> Column:
    return F.col(day).between(period.first, period.last)


def instant_in(timestamp: str, period: Period) -> Column:
    """Check whether the timestamp's UTC date is in the period, in a form that allows Parquet predicate pushdown."""
    return F.col(timestamp).between(
        datetime.combine(period.first, time.min, UTC),
        datetime.combine(period.last, time.max, UTC),
    )
