"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of the feeds.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A longer lag between event time and arrival is treated as clock skew.
MAX_PLAUSIBLE_LAG_DAYS = 30


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact for every bigint."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the epoch."""
    return floor_div(unix_micros(timestamp), width_micros)


def bucket_start(bucket: Column, width_micros: int) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return timestamp_micros(bucket * width_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def plausible_time(arrival_col: str, time_col: str) -> Column:
    """Return the event time, or null if it falls after the arrival date or exceeds the maximum plausible lag."""
    return when(
        datediff(arrival_col, utc_day(time_col)).between(0, MAX_PLAUSIBLE_LAG_DAYS),
        col(time_col),
    )


def event_day(arrival_col: str, time_col: str) -> Column:
    """Return the UTC date of the event time if it is plausible, falling back to the arrival date."""
    return coalesce(utc_day(plausible_time(arrival_col, time_col)), arrival_col)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
