"""Streaming jobs for new and revised bars, where updates can arrive out of order."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from barloom.functions.calendar import to_month_start
from barloom.functions.numeric import relative_change
from barloom.jobs.stages import StageCheckpoints
from barloom.operators.returns import with_returns
from barloom.operators.statistics import summarize
from barloom.operators.updates import (
    RECENCY,
    apply_changes,
    is_valid_update,
    normalize_updates,
)
from barloom.plans.concurrency import run_together
from barloom.plans.joins import LookupTable
from barloom.plans.months import count_rows_by_month
from barloom.plans.scratch import materialize
from barloom.schema import BAR_KEY, BAR_VALUES, SYMBOL
from barloom.sources.tables import write_table
from barloom.streaming.job import StreamJob, filter_to_batch_symbols

log = logging.getLogger(__name__)

_MONTH_KEY = ("symbol", "month")
_SUMMED_PRICES = ("high", "low", "close")


class UpsertBars(StreamJob):
    """Upserts the latest valid version of each bar into `bars`, and counts `invalid` updates."""

    source_table = "bar_updates"
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Group invalid updates under a null key, so that group's count is their running total.
        keys = [when(is_valid_update(), col(name)).alias(name) for name in BAR_KEY]
        payload = struct(*BAR_VALUES, "update_id", "fetched_at")
        latest = max_by(payload, struct(*RECENCY)).alias("newest")
        return (
            normalize_updates(stream_df)
            .groupBy(*keys)
            .agg(latest, count("*").alias("so_far"))
        )

    def save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregates = self._detached(batch_df)
        bars = aggregates.filter(isnotnull("ts")).select(*BAR_KEY, "newest.*")

        def report_invalid() -> None:
            invalid_counts = aggregates.filter(isnull("ts")).select("so_far")
            if total := self._append("invalid", invalid_counts, batch_id).first():
                log.warning(
                    "batch %d: %d updates were invalid so far", batch_id, total.so_far
                )

        run_together(self.spark, lambda: self.save_bars(bars, batch_id), report_invalid)

    def save_bars(self, bars: DataFrame, batch_id: int) -> None:
        """Upsert the latest version of each bar in the micro-batch."""
        self._keyed_table("bars", BAR_KEY).upsert(bars, batch_id)

    def result(self) -> DataFrame:
        return self._keyed_table("bars", BAR_KEY).read()


class SymbolKpis(UpsertBars):
    """Maintains per-symbol dashboard KPIs in `figures` from historical bars and their updates.

    A corrected bar may have held a minimum or maximum, which a running aggregate cannot retract.
    KPIs are therefore rolled up from monthly aggregates in `months`, and each micro-batch
    recomputes only the affected months. To allow partition pruning, the job first writes the
    history to `prices`, partitioned by month.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.history = history.select(*BAR_KEY, *_SUMMED_PRICES)

    def prepare(self) -> None:
        checkpoints = StageCheckpoints.begin(
            self.spark, self.folder, "headline figures", resume=True
        )

        def write_initial_kpis(path: str) -> None:
            monthly_stats = checkpoints.table(
                "months", lambda: _summarize_months(_with_month(self.history))
            )
            write_table(_combine_months(monthly_stats), path)

        self._keyed_table("prices", BAR_KEY).start_with(self.history)
        checkpoints.run("figures", write_initial_kpis)

    def save_bars(self, bars: DataFrame, batch_id: int) -> None:
        super().save_bars(bars, batch_id)
        changed_keys = LookupTable(
            _with_month(bars).select(*_MONTH_KEY).distinct(), _MONTH_KEY
        )
        month_counts = count_rows_by_month(bars)
        history = self._keyed_table("prices", BAR_KEY).read_months(
            month_counts, self.history.schema
        )
        updates = self._keyed_table("bars", BAR_KEY).read_months(
            month_counts, bars.schema
        )
        merged = apply_changes(
            changed_keys.join(_with_month(history), "semi"),
            changed_keys.join(_with_month(updates), "semi"),
        )
        monthly_table = self._keyed_table("months", _MONTH_KEY)
        updated_stats = monthly_table.upsert(
            _summarize_months(materialize(merged, "months")), batch_id
        )
        monthly_stats = filter_to_batch_symbols(
            updated_stats, monthly_table.read(updated_stats.schema)
        )
        self._keyed_table("figures", SYMBOL).upsert(
            _combine_months(monthly_stats), batch_id
        )

    def result(self) -> DataFrame:
        return self._keyed_table("figures", SYMBOL).read()


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", to_month_start("ts"))


def _summarize_months(bars: DataFrame) -> DataFrame:
    aggregations = {
        "bars": count("*"),
        "last_ts": F.max("ts"),
        "first_close": min_by("close", "ts"),
        "last_close": max_by("close", "ts"),
        "highest_close": F.max("close"),
        "lowest_close": F.min("close"),
        "inner_returns": count("ret"),
        "inner_return_sum": coalesce(F.sum("ret"), lit(0.0)),
        "range_sum": F.sum("bar_range"),
    }
    prices = bars.select(*_MONTH_KEY, "ts", *_SUMMED_PRICES)
    return summarize(with_returns(prices, _MONTH_KEY), aggregations, _MONTH_KEY)


def _combine_months(monthly_stats: DataFrame) -> DataFrame:
    prev_close = lag("last_close").over(Window.partitionBy("symbol").orderBy("month"))
    return_sum = F.sum("inner_return_sum") + coalesce(F.sum("opening_return"), lit(0.0))
    return_count = F.sum("inner_returns") + count("opening_return")
    aggregations = {
        "bars": F.sum("bars"),
        "last_ts": F.max("last_ts"),
        "latest_price": max_by("last_close", "month"),
        "highest_price": F.max("highest_close"),
        "lowest_price": F.min("lowest_close"),
        "avg_return_pct": try_divide(return_sum, return_count) * 100,
        "avg_range": F.sum("range_sum") / F.sum("bars"),
    }
    opening_return = relative_change("first_close", prev_close)
    return summarize(
        monthly_stats.withColumn("opening_return", opening_return), aggregations
    )
