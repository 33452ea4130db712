"""Streaming jobs for a live trade feed with duplicate and late-arriving trades.

State is keyed by trade and by symbol and period, so a high-volume symbol does not cause skew.
"""

from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    sqrt,
    struct,
)

from barloom.functions.calendar import (
    floor_to_minutes,
    period_start,
    seconds_between,
    to_timestamp_ntz_literal,
)
from barloom.functions.numeric import sample_variance
from barloom.operators.bars import aggregate_trades_to_bars, clean_trades
from barloom.schema import BAR_KEY, Keys
from barloom.streaming.job import StreamJob

_SESSION_KEY = ("symbol", "start_ts")
_TRADE_STRUCT = "struct<ts timestamp_ntz, trade_id bigint, price double>"
_SESSION_SCHEMA = (
    f"symbol string, start_ts timestamp_ntz, end_ts timestamp_ntz, first {_TRADE_STRUCT}, last {_TRADE_STRUCT}, "
    "trades bigint, volume bigint"
)


class _TradeAggregate(StreamJob):
    """A streaming aggregation whose updated groups are upserted into one table."""

    source_table = "ticks"
    output_mode = "update"
    table_name: ClassVar[str]
    table_keys: ClassVar[Keys] = BAR_KEY

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._keyed_table(self.table_name, self.table_keys)
        if table.has_version(batch_id):
            # Spark only commits state when a batch is consumed, so consume retried batches too.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._keyed_table(self.table_name, self.table_keys).read()


class TickBars(_TradeAggregate):
    """Maintains the `bars` table, where a late trade updates the bar for its event time."""

    table_name = "bars"

    def __init__(self, spark: SparkSession, folder: str, interval: str = "1h"):
        super().__init__(spark, folder)
        self.interval = interval

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_trades_to_bars(
            clean_trades(stream_df), period_start("ts", self.interval)
        )


class RollingStats(_TradeAggregate):
    """Maintains the mean, standard deviation, high and low of trade prices in sliding `windows`."""

    table_name = "windows"
    table_keys = ("symbol", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        minutes: int = 20,
        slide_minutes: int = 5,
    ):
        super().__init__(spark, folder)
        self.minutes = minutes
        self.slide_minutes = slide_minutes

    def transform(self, stream_df: DataFrame) -> DataFrame:
        window = F.window(
            "ts", f"{self.minutes} minutes", f"{self.slide_minutes} minutes"
        )
        grouped = clean_trades(stream_df).groupBy("symbol", window)
        stats = grouped.agg(
            col("window.start").alias("window_start"),
            count("*").alias("trades"),
            avg("price").alias("mean_price"),
            sqrt(sample_variance("price")).alias("std_price"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        return stats.drop("window")


class TradingSessions(StreamJob):
    """Sessionizes each symbol's trades into `sessions`, splitting on gaps over `pause_minutes`.

    Each micro-batch merges its trades with the stored sessions they could extend. If a late trade
    moves a session's start or merges two sessions, the row with the old start becomes a tombstone
    with a null trade count.
    """

    source_table = "ticks"

    def __init__(self, spark: SparkSession, folder: str, pause_minutes: int = 30):
        super().__init__(spark, folder)
        self.pause_minutes = pause_minutes

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_trades(stream_df)

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        trade = struct("ts", "trade_id", "price")
        trades = batch_df.withColumns(
            {"first": trade, "last": trade, "trades": lit(1), "volume": col("quantity")}
        )
        # Pre-aggregate into time buckets: no gap within a bucket can split a session, and the
        # number of buckets per symbol is bounded by the time range.
        buckets = self._detached(
            _merge_sessions(trades, floor_to_minutes("ts", self.pause_minutes))
        )
        cutoff = F.min("start_ts") - make_dt_interval(mins=lit(self.pause_minutes))
        if (min_cutoff := buckets.agg(cutoff.cast("string")).first()[0]) is None:
            return
        table = self._keyed_table("sessions", _SESSION_KEY)
        stored_sessions = table.read(_SESSION_SCHEMA, before=batch_id)
        recent_sessions = stored_sessions.filter(
            col("end_ts") >= to_timestamp_ntz_literal(min_cutoff)
        )
        cutoffs = buckets.groupBy("symbol").agg(cutoff.alias("reach"))
        candidates = (
            recent_sessions.join(cutoffs, "symbol")
            .filter("end_ts >= reach")
            .drop("reach")
        )

        window = Window.partitionBy("symbol").orderBy("first")
        prev_end_ts = F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_seconds = seconds_between(prev_end_ts, col("start_ts"))
        partial_sessions = buckets.unionByName(candidates).withColumn(
            "pause", gap_seconds
        )
        session_id = count_if(col("pause") > self.pause_minutes * 60).over(window)
        merged = _merge_sessions(
            partial_sessions.withColumn("session", session_id), col("session")
        )
        table.upsert(
            merged.join(candidates.select(*_SESSION_KEY), list(_SESSION_KEY), "full"),
            batch_id,
        )

    def result(self) -> DataFrame:
        sessions = (
            self._keyed_table("sessions", _SESSION_KEY)
            .read(_SESSION_SCHEMA)
            .filter("trades > 0")
        )
        price_cols = col("first.price").alias("open"), col("last.price").alias("close")
        return sessions.select(*_SESSION_KEY, "end_ts", *price_cols, "trades", "volume")


def _merge_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    """Merge partial sessions into one row per symbol and group key."""
    merged = partial_sessions.groupBy("symbol", group_key.alias("group")).agg(
        F.min("first")["ts"].alias("start_ts"),
        F.max("last")["ts"].alias("end_ts"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"),
    )
    return merged.drop("group")
