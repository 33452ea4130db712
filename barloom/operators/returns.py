"""Per-bar and daily returns, the input to every statistic."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import isnotnull, lag, max_by

from barloom.functions import prices
from barloom.functions.calendar import date_of
from barloom.functions.numeric import nan_to_null, relative_change
from barloom.plans.series import Series
from barloom.schema import SYMBOL, Keys


def with_returns(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Add `ret` and `bar_range` to the bars, reusing either column if it already exists."""
    return (
        _with_given_columns(bars)
        if "ret" in bars.columns
        else return_series(bars, keys).frame()
    )


def return_series(bars: DataFrame, keys: Keys = SYMBOL) -> Series:
    """Like `with_returns`, but return the sliced `Series` for further processing."""
    series = Series.of(_with_given_columns(bars), keys)
    if "ret" in bars.columns:
        return series
    return series.look_back(1, lambda window: {"ret": prices.simple_return(window)})


def unordered_returns(bars: DataFrame, keys: Keys = SYMBOL) -> Series:
    """Like `return_series`, but slice directly by `ret` if it exists, e.g. for quantiles."""
    if "ret" in bars.columns:
        return Series.of(_with_given_columns(bars), keys, order="ret")
    return return_series(bars, keys)


def with_adjusted_returns(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Compute `ret` from `adj_close` to include dividends; null if either price is missing."""
    adj_close = nan_to_null("adj_close")

    def adjusted_return(window: WindowSpec) -> dict[str, Column]:
        return {"ret": relative_change(adj_close, lag(adj_close).over(window))}

    return Series.of(bars, keys).look_back(1, adjusted_return).frame()


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return the close of each symbol's last bar on each `trade_date`.

    A symbol has at most 366 such rows a year regardless of bar frequency, so downstream steps can
    safely partition by symbol alone.
    """
    by_day = bars.groupBy("symbol", date_of("ts").alias("trade_date"))
    return by_day.agg(max_by("close", "ts").alias("close"))


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add `ret`, the relative change since the symbol's previous daily close."""
    return closes.withColumn("ret", prices.simple_return(days_in_order()))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return `symbol`, `trade_date` and `ret` for each day with a non-null return."""
    return with_daily_return(daily_closes(bars)).filter(isnotnull("ret")).drop("close")


def days_in_order() -> WindowSpec:
    """Return a window partitioned by `symbol` and ordered by `trade_date`."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def _with_given_columns(bars: DataFrame) -> DataFrame:
    columns = {
        name: nan_to_null(name) for name in ("ret", "bar_range") if name in bars.columns
    }
    if "bar_range" not in columns and {"high", "low"} <= set(bars.columns):
        columns["bar_range"] = prices.bar_range()
    return bars.withColumns(columns)
