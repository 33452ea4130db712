"""Combine return, market and seasonality statistics into one long-format table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, concat, inline, lit, row_number, struct

from barloom.operators.returns import unordered_returns
from barloom.operators.seasonality import calendar_returns
from barloom.operators.statistics import (
    market_metrics,
    return_metrics,
    summarize_with_median,
)
from barloom.schema import SYMBOL, Keys, require_columns

# Items in the two scalar metric sections, in output order.
METRIC_SECTIONS = {
    "return_stats": (
        "mean_return",
        "median_return",
        "max_return",
        "min_return",
        "std_dev",
        "variance",
        "skewness",
        "kurtosis",
    ),
    "market_stats": (
        "highest_close",
        "lowest_close",
        "average_daily_range",
        "largest_gain_pct",
        "largest_gain_date",
        "largest_loss_pct",
        "largest_loss_date",
    ),
}
CALENDAR_SECTIONS = {"by_year": "year", "by_month": "month", "by_weekday": "weekday"}

_METRIC_TO_ITEM = {
    "avg_range": "average_daily_range",
    "largest_gain": "largest_gain_pct",
    "largest_gain_ts": "largest_gain_date",
    "largest_loss": "largest_loss_pct",
    "largest_loss_ts": "largest_loss_date",
}


def build_analysis_table(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Return one row per series, `section` and `item`, with a numeric `value` or a `value_ts`.

    `position` is the item's 1-based order within its section. Returns are fractions, even in the
    `_pct` items.
    """
    input_df = require_columns(bars, (*keys, "ts", "close")).select(
        *keys,
        "ts",
        "close",
        *(n for n in ("high", "low", "ret", "bar_range") if n in bars.columns),
    )
    returns = unordered_returns(input_df, keys)
    metrics_df = summarize_with_median(returns, return_metrics() | market_metrics())
    metric_structs = [
        _build_metric_struct(section, position, item)
        for section, items in METRIC_SECTIONS.items()
        for position, item in enumerate(items, start=1)
    ]
    unpivoted_df = metrics_df.withColumnsRenamed(_METRIC_TO_ITEM).select(
        *keys, inline(array(*metric_structs))
    )

    calendar_window = Window.partitionBy(*keys, "calendar").orderBy("ordinal")
    seasonality_df = calendar_returns(
        returns.frame(), list(CALENDAR_SECTIONS.values()), keys
    ).select(
        *keys,
        concat(lit("by_"), "calendar").alias("section"),
        row_number().over(calendar_window).alias("position"),
        col("label").alias("item"),
        col("mean_return").alias("value"),
    )
    return unpivoted_df.unionByName(seasonality_df, allowMissingColumns=True)


def _build_metric_struct(section: str, position: int, item: str) -> Column:
    is_timestamp = item.endswith("_date")
    return struct(
        lit(section).alias("section"),
        lit(position).alias("position"),
        lit(item).alias("item"),
        (lit(None) if is_timestamp else col(item)).cast("double").alias("value"),
        (col(item) if is_timestamp else lit(None))
        .cast("timestamp_ntz")
        .alias("value_ts"),
    )
