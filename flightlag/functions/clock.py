"""Time-of-day arithmetic and UTC date extraction from timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    trunc,
    try_multiply,
    unix_seconds,
    when,
)

MINUTES_PER_DAY = 1440
HALF_DAY = MINUTES_PER_DAY // 2
SECONDS_PER_DAY = 86_400


def hhmm_to_minutes(hhmm: Column) -> Column:
    """Convert HHMM to minutes since midnight without validation: 930 gives 570, 975 gives 615."""
    return try_multiply(floor(hhmm / 100), lit(60)) + hhmm % 100


def wrap_midnight(delay: Column) -> Column:
    """Shift a time difference by whole days into [-720, 720): -1410 becomes 30.

    This corrects flights that cross midnight, but is wrong for real delays of 12 hours or more.
    """
    in_range = (delay >= -HALF_DAY) & (delay < HALF_DAY)
    wrapped = pmod(delay + HALF_DAY, lit(MINUTES_PER_DAY)) - HALF_DAY
    return when(in_range, delay).otherwise(wrapped)


def delay_minutes(actual: Column, scheduled: Column, wrap: bool = False) -> Column:
    """Return the actual minus the scheduled time, both given in minutes since midnight."""
    return wrap_midnight(actual - scheduled) if wrap else actual - scheduled


def is_invalid_hhmm(hhmm: Column) -> Column:
    """Return true for an invalid HHMM time. Both 0 and 2400 are accepted for midnight."""
    return ~hhmm.between(0, 2400) | (hhmm % 100 >= 60)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")
