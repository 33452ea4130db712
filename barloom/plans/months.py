"""Restrict processing of a large table to the calendar months affected by a change.

Months are indexed from January of year 0. Their low cardinality keeps lists of months small.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, year


def month_number(time_col: str) -> Column:
    """Return the month index of a date or timestamp column."""
    return year(time_col) * 12 + F.month(time_col) - 1


def count_rows_by_month(df: DataFrame, time_col: str = "ts") -> dict[int, int]:
    """Return the row count of each non-empty month, keyed by month index."""
    counts = (
        df.groupBy(month_number(time_col).alias("month")).count().dropna().toArrow()
    )
    return dict(zip(counts["month"].to_pylist(), counts["count"].to_pylist()))


def in_months(df: DataFrame, months: Iterable[int], time_col: str = "ts") -> Column:
    """Build a filter for the given months, expressed as range predicates on `time_col`."""
    month_set = set(months)
    time_type = df.schema[time_col].dataType.simpleString()
    starts = sorted(month for month in month_set if month - 1 not in month_set)
    ends = sorted(month + 1 for month in month_set if month + 1 not in month_set)

    def month_start_sql(month: int) -> str:
        return f"cast(make_date({month // 12}, {month % 12 + 1}, 1) as {time_type})"

    ranges = (
        f"`{time_col}` >= {month_start_sql(a)} and `{time_col}` < {month_start_sql(b)}"
        for a, b in zip(starts, ends)
    )
    return expr(" or ".join(ranges) or "false")
