"""Queries that produce bars from download requests, raw files, trades and finer-grained bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.fetch import fetch
from barloom.operators import bars
from barloom.operators.history import select_lookback
from barloom.operators.requests import request_outcomes
from barloom.plans.scratch import scratch_path
from barloom.sources.downloads import Downloads
from barloom.sources.tables import load, read_bars, write_table


def fetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored bars for each download request, write them as CSV and read them back."""
    requests = load(spark, data_dir, "fetch_requests")
    history = load(spark, data_dir, "price_bars")
    return fetch(requests, history, scratch_path(spark, "fetched"))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each download request, including the reason for any failure."""
    return request_outcomes(
        load(spark, data_dir, "fetch_requests"), load(spark, data_dir, "price_bars")
    )


def history_lookback(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the stored bars in the default download range: the 3650 days before `as_of`."""
    return select_lookback(load(spark, data_dir, "price_bars"), as_of)


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloaded files into numbered data rows, leaving dates as strings."""
    return Downloads.from_table(load(spark, data_dir, "raw_files")).rows


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every downloaded file for the required columns."""
    return Downloads.from_table(load(spark, data_dir, "raw_files")).files


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored history as CSV and read it back as typed columns, matched by header."""
    path = scratch_path(spark, "export")
    write_table(load(spark, data_dir, "price_bars"), path, "csv")
    return read_bars(spark, path)


def bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into hourly, daily and weekly bars."""
    return bars.bars_at_intervals(load(spark, data_dir, "ticks"))


def bars_resample(
    spark: SparkSession, data_dir: str, interval: str = "1wk"
) -> DataFrame:
    """Resample stored bars of any frequency to the given interval."""
    return bars.resample(load(spark, data_dir, "price_bars"), interval)
