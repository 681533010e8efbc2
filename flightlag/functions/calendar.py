"""Calendar features: time of day, weekday and season."""

from pyspark.sql import Column
from pyspark.sql.functions import element_at, floor, lit, when

# Names of weekdays 1 to 7, the months of the two peak seasons, and the start hours of morning,
# afternoon and evening.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SUMMER_MONTHS = (6, 7, 8)
HOLIDAY_MONTHS = (11, 12)
PERIOD_START_HOURS = (6, 12, 18)


def weekday_name(weekday: Column) -> Column:
    """Map 1-7 to Monday-Sunday, and any other value to null."""
    return when(
        weekday.between(1, len(WEEKDAYS)), element_at(lit(list(WEEKDAYS)), weekday)
    )


def departure_hour(scheduled_minutes: Column, divisor: int = 100) -> Column:
    """Bucket a scheduled departure time given in minutes since midnight.

    Default models are trained on 100-minute buckets, so 18:30 maps to 11. A divisor of 60 gives
    the actual hour of day.
    """
    return floor(scheduled_minutes / divisor)


def is_summer(month: Column) -> Column:
    """Return 1 for June through August, otherwise 0."""
    return _to_int_flag(month.isin(*SUMMER_MONTHS))


def is_holiday_season(month: Column) -> Column:
    """Return 1 for November and December, otherwise 0."""
    return _to_int_flag(month.isin(*HOLIDAY_MONTHS))


def time_of_day(hour: Column) -> Column:
    """Encode an hour as 0 (night), 1 (morning), 2 (afternoon) or 3 (evening or null)."""
    remaining_periods = sum(_to_int_flag(hour < start) for start in PERIOD_START_HOURS)
    return len(PERIOD_START_HOURS) - remaining_periods


def _to_int_flag(condition: Column) -> Column:
    return condition.eqNullSafe(True).cast("int")
