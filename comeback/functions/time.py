"""Arithmetic on timezone-naive local timestamps, where every day has 24 hours.

`timestamp_diff` and `date_trunc` use the session time zone, which shifts results around daylight saving transitions.
This module uses interval arithmetic on `timestamp_ntz` instead, which is unaffected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from comeback.rules import HORIZON_DAYS


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def add_hours(time: Column, hours: Column) -> Column:
    """Add hours, which may be fractional or negative, rounding to the nearest microsecond. Return null on overflow."""
    return F.try_add(time, F.try_multiply(F.expr("INTERVAL 1 HOUR"), hours))


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from `start` to `end`."""
    return (end - start).cast("interval hour").cast("long")


def order_time() -> Column:
    """Combine `order_date` and `order_hour` into a timestamp."""
    return from_hour_number(order_hour_number())


def order_hour_number() -> Column:
    """Return the order time in hours since the Unix epoch, which is cheaper to sort and subtract than a timestamp."""
    return F.unix_date("order_date").cast("long") * 24 + F.col("order_hour")


def to_hour_number(time: Column) -> Column:
    return hours_between(_epoch(), time)


def from_hour_number(hour_number: Column) -> Column:
    return _epoch() + F.expr("INTERVAL 1 HOUR") * hour_number


def is_after_hour(time: Column, hour_number: int) -> Column:
    """Check whether `to_hour_number(time) > hour_number` without per-row calendar arithmetic."""
    # Epoch hours are truncated towards zero, so the boundary differs for negative values.
    if hour_number < 0:
        return time > from_hour_number(F.lit(hour_number))
    return time >= from_hour_number(F.lit(hour_number + 1))


def day_of_hour_number(hour_number: Column) -> Column:
    return F.date_from_unix_date(F.floor(hour_number / 24).cast("int"))


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(time.cast("date").cast("timestamp_ntz"), F.hour(time))


def horizon_end(latest_epoch_hour: Column, horizon_days: int = HORIZON_DAYS) -> Column:
    """Return the date `horizon_days` after the latest order, rounded to the nearest midnight.

    Ties at noon round to the even epoch day.
    """
    return F.date_from_unix_date(
        F.bround(latest_epoch_hour / 24 + horizon_days).cast("int")
    )


def calendar_parts(date: Column) -> dict[str, Column]:
    """Extract the day of month, day of week (Monday is 0), month and year."""
    return {
        "day_of_month": F.dayofmonth(date),
        "day_of_week": F.weekday(date),
        "month": F.month(date),
        "year": F.year(date),
    }
