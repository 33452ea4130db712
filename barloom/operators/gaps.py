"""Detect gaps in the stored history using each venue's trading calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from barloom.functions.calendar import date_of
from barloom.functions.numeric import clamp


def missing_trading_days(
    bars: DataFrame, instruments: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Find runs of consecutive trading days with no bars within each symbol's history.

    The cost scales with the days that have bars: two adjacent ones bound a gap if the venue's
    calendar has trading days between them.
    """
    calendar_bounds = trading_days.groupBy("venue").agg(
        date_sub(F.min("trade_date"), 1).alias("day_before"),
        date_add(F.max("trade_date"), 1).alias("day_after"),
    )
    observed_days = (
        bars.select("symbol", date_of("ts").alias("day"))
        .distinct()
        .join(
            instruments.select("symbol", "venue").join(calendar_bounds, "venue"),
            "symbol",
        )
        .withColumn("trade_date", clamp("day", col("day_before"), col("day_after")))
        .join(
            _build_venue_calendar(trading_days, calendar_bounds),
            ["venue", "trade_date"],
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    # A bar on a non-trading day does not split a gap, but it can mark the history's start or end.
    is_boundary = (
        lag("day").over(symbol_window).isNull()
        | lead("day").over(symbol_window).isNull()
    )
    cumulative_open_days = col("open_before") + col("is_open").cast("int")
    return (
        observed_days.withColumn("counts", col("is_open") | is_boundary)
        .filter("counts")
        .select(
            "symbol",
            lag("next_open").over(symbol_window).alias("first_missing"),
            col("previous_open").alias("last_missing"),
            (col("open_before") - lag(cumulative_open_days).over(symbol_window)).alias(
                "missing_days"
            ),
        )
        .filter("missing_days > 0")
    )


def _build_venue_calendar(
    trading_days: DataFrame, calendar_bounds: DataFrame
) -> DataFrame:
    """Build a date spine per venue, with the prior trading day count and adjacent trading days."""
    calendar_date = explode(sequence("day_before", "day_after"))
    date_spine = calendar_bounds.select("venue", calendar_date.alias("trade_date"))
    open_days = trading_days.select("venue", "trade_date", lit(True).alias("is_open"))
    venue_window = Window.partitionBy("venue").orderBy("trade_date")
    preceding_window = venue_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = venue_window.orderBy(desc("trade_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    open_date = when(col("is_open"), col("trade_date"))
    return (
        open_days.unionByName(date_spine.withColumn("is_open", lit(False)))
        .groupBy("venue", "trade_date")
        .agg(bool_or("is_open").alias("is_open"))
        .withColumns(
            {
                "open_before": count(open_date).over(preceding_window),
                "previous_open": F.max(open_date).over(preceding_window),
                "next_open": F.min(open_date).over(following_window),
            }
        )
    )
