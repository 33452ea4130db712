"""Queries that backfill each streaming job from a stored table, restarting after each input batch."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.features import feature_set
from barloom.plans.scratch import scratch_path
from barloom.schema import BAR_KEY
from barloom.sources.tables import load
from barloom.streaming.downloads import CleanBars, FileIngest
from barloom.streaming.features import Indicators
from barloom.streaming.job import StreamJob
from barloom.streaming.replay import replay
from barloom.streaming.trades import RollingStats, TickBars, TradingSessions
from barloom.streaming.updates import SymbolKpis, UpsertBars


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all downloaded files and return cumulative ingestion counts per symbol."""
    return _run_backfill(
        FileIngest(spark, scratch_path(spark, "ingest")), data_dir, "file_id"
    )


def stream_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw rows and return the cleaned bars."""
    return _run_backfill(
        CleanBars(spark, scratch_path(spark, "clean")), data_dir, "seq"
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars and return their main indicators, computed incrementally."""
    indicator_cols = (
        *("ret", "sma_50", "ema_200", "rsi_14", "macd", "macd_signal"),
        *("atr_14", "bb_upper", "hist_vol_20", "adx_14", "supertrend"),
    )
    job = Indicators(
        spark, scratch_path(spark, "features"), feature_set(indicator_cols)
    )
    return _run_backfill(job, data_dir, "ts").select(*BAR_KEY, *indicator_cols)


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trades and aggregate them into hourly bars."""
    return _run_backfill(
        TickBars(spark, scratch_path(spark, "bars")), data_dir, "received_at"
    )


def stream_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trades and return price statistics over 20-minute sliding windows."""
    return _run_backfill(
        RollingStats(spark, scratch_path(spark, "windows")), data_dir, "received_at"
    )


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trades and group them into sessions of continuous trading."""
    return _run_backfill(
        TradingSessions(spark, scratch_path(spark, "sessions")), data_dir, "received_at"
    )


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all updates and return the latest version of each bar."""
    return _run_backfill(
        UpsertBars(spark, scratch_path(spark, "upserts")), data_dir, "update_id"
    )


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all updates to the stored history and return each symbol's headline KPIs."""
    job = SymbolKpis(
        spark, scratch_path(spark, "figures"), load(spark, data_dir, "price_bars")
    )
    return _run_backfill(job, data_dir, "update_id")


def _run_backfill(job: StreamJob, data_dir: str, order_col: str) -> DataFrame:
    return replay(job, load(job.spark, data_dir, job.source_table), order_col)
