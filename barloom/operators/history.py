"""Filter and number the bars in the stored history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number

from barloom.functions.calendar import to_timestamp_ntz_literal
from barloom.plans import measures
from barloom.plans.series import Series
from barloom.schema import SYMBOL, Keys
from barloom.settings import DEFAULT_LOOKBACK_DAYS

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def select_history(
    bars: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Filter bars by symbol and `start <= ts < end`. All predicates are pushed down to the scan."""
    if symbols is not None:
        bars = bars.filter(col("symbol").isin(list(symbols)))
    if start is not None:
        bars = bars.filter(col("ts") >= to_timestamp_ntz_literal(start))
    if end is not None:
        bars = bars.filter(col("ts") < to_timestamp_ntz_literal(end))
    return bars


def select_lookback(
    bars: DataFrame, as_of: date | None = None, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return bars from the given number of `days` before `as_of`, which defaults to today."""
    end = as_of or date.today()
    return select_history(bars, end - timedelta(days), end)


def number_bars(series: Series) -> Series:
    """Add `bar_no`, each row's 0-based position in its series."""
    numbered = series.accumulate(so_far={"bar_no": measures.count()})
    return numbered.with_rows(numbered.rows.withColumn("bar_no", col("bar_no") - 1))


def earliest_bars(bars: DataFrame, count: int, keys: Keys = SYMBOL) -> DataFrame:
    """Return the first `count` bars of each series."""
    return _limit_bars_per_series(bars, count, keys, asc("ts"), col("_position"))


def latest_bars(bars: DataFrame, count: int, keys: Keys = SYMBOL) -> DataFrame:
    """Return the last `count` bars of each series."""
    return _limit_bars_per_series(
        bars, count, keys, desc("ts"), col("_bars") - col("_position") + 1
    )


def _limit_bars_per_series(
    bars: DataFrame, count: int, keys: Keys, order: Column, rank: Column
) -> DataFrame:
    # Up to the window group limit threshold, Spark limits each group before the shuffle.
    # Above it, slice the series to avoid skew.
    if count <= int(bars.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(order))
        return (
            bars.withColumn("_rank", rank).filter(col("_rank") <= count).drop("_rank")
        )
    numbered = Series.of(bars, keys).numbered("_position", "_bars")
    return numbered.frame().filter(rank <= count).drop("_position", "_bars")
