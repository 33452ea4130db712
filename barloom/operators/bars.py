"""Aggregate trades into bars, and resample bars to coarser intervals."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from barloom.functions.calendar import INTERVALS, period_start
from barloom.functions.numeric import nan_to_null
from barloom.schema import OHLCV, SYMBOL, Keys, require_columns


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Drop trades missing a symbol, timestamp or price, then deduplicate. Supports streaming.

    Rows with the same `trade_id` are assumed to be identical. A missing quantity defaults to 0.
    """
    trades = ticks.select(
        "trade_id",
        "symbol",
        "ts",
        "price",
        coalesce("quantity", lit(0)).alias("quantity"),
    ).dropna(subset=["symbol", "ts", "price"])
    if not trades.isStreaming:
        return trades.distinct()
    # Deduplicate within each batch first: unlike `distinct`, streaming deduplication would
    # shuffle every duplicate of a trade to one task.
    return trades.mapInArrow(_deduplicate_within_batches, trades.schema).dropDuplicates(
        ["trade_id"]
    )


def aggregate_trades_to_bars(trades: DataFrame, period: Column) -> DataFrame:
    """Build one bar per symbol and `period`, using the period as `ts`. Supports streaming.

    Timestamp ties are broken by `trade_id`.
    """
    sort_key = struct("ts", "trade_id")
    bars = trades.groupBy("symbol", period.alias("period")).agg(
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum("quantity").alias("volume"),
        count("*").alias("trades"),
    )
    return bars.withColumnRenamed("period", "ts")


def bars_from_ticks(ticks: DataFrame, interval: str = "1h") -> DataFrame:
    """Build bars at one interval from a trade feed. Periods with no trades produce no bar."""
    return aggregate_trades_to_bars(clean_trades(ticks), period_start("ts", interval))


def bars_at_intervals(
    ticks: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Build bars at several intervals, labelled by `bar_interval`, aggregating trades only once."""
    periods = [
        struct(
            lit(interval).alias("bar_interval"),
            period_start("ts", interval).alias("period"),
        )
        for interval in intervals
    ]
    return (
        bars_from_ticks(ticks, "1h")
        .select("*", inline(array(*periods)))
        .groupBy("symbol", "bar_interval", "period")
        .agg(*bar_rollup_aggregates(adjusted=False), F.sum("trades").alias("trades"))
        .withColumnRenamed("period", "ts")
    )


def resample(bars: DataFrame, interval: str, keys: Keys = SYMBOL) -> DataFrame:
    """Resample bars to a coarser interval. The `bars` column counts the source bars in each."""
    require_columns(bars, (*keys, "ts", *OHLCV))
    return (
        bars.groupBy(*keys, period_start("ts", interval).alias("period"))
        .agg(
            *bar_rollup_aggregates(adjusted="adj_close" in bars.columns),
            count("*").alias("bars")
        )
        .withColumnRenamed("period", "ts")
    )


def bar_rollup_aggregates(adjusted: bool = True) -> list[Column]:
    """Return the OHLCV rollup expressions. `adj_close` comes from the last bar, even if null."""
    return [
        min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "ts").alias("close"),
        *(
            [max_by(nan_to_null("adj_close"), "ts").alias("adj_close")]
            if adjusted
            else []
        ),
        F.sum("volume").alias("volume"),
    ]


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["trade_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
