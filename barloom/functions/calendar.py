"""Calendar arithmetic on wall-clock timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, get, hour, lit, minute, timestamp_add, trunc

from barloom.functions.numeric import ColumnOrName

INTERVALS = ("1h", "1d", "1wk")
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def to_timestamp_ntz_literal(value: date | str) -> Column:
    """Convert a date, naive datetime or ISO string to a `timestamp_ntz` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def date_of(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return (col(ts) if isinstance(ts, str) else ts).cast("date")


def to_week_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start date of its week (Monday)."""
    return trunc(date_of(ts), "week")


def to_month_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start date of its month."""
    return trunc(date_of(ts), "month")


def floor_to_minutes(ts: ColumnOrName, minutes: int) -> Column:
    """Round `ts` down to a multiple of `minutes` since midnight."""
    elapsed = hour(ts) * 60 + minute(ts)
    return timestamp_add(
        "MINUTE", elapsed - elapsed % minutes, date_of(ts).cast("timestamp_ntz")
    )


def period_start(ts: ColumnOrName, interval: str) -> Column:
    """Truncate `ts` to the hour (`1h`), day (`1d`) or week starting on Monday (`1wk`)."""
    if interval not in INTERVALS:
        raise ValueError(
            f"interval must be one of {', '.join(INTERVALS)}, not {interval!r}"
        )
    if interval == "1h":
        return floor_to_minutes(ts, 60)
    return (date_of(ts) if interval == "1d" else to_week_start(ts)).cast(
        "timestamp_ntz"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def month_name(month: Column) -> Column:
    """Return the English name for a month number from 1 to 12."""
    return get(lit(MONTH_NAMES), month - 1)


def weekday_name(weekday: Column) -> Column:
    """Return the English name for an ISO weekday from 1 (Monday) to 7 (Sunday)."""
    return get(lit(WEEKDAY_NAMES), weekday - 1)
