"""Cleaning and data quality queries for raw and stored data."""

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import clean
from barloom.operators import audit, cleaning, dates, episodes, gaps, profiling
from barloom.plans.scratch import scratch_path
from barloom.schema import BAR_KEY, BAR_VALUES, OHLCV, PRICES
from barloom.sources.tables import load, read_table, table_path


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the `raw_bars` table and write the resulting bars."""
    return clean.clean_table(
        spark, table_path(data_dir, "raw_bars"), scratch_path(spark, "clean")
    )


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the downloaded files and write the bars as CSV, plus an audit and the rejected files."""
    return clean.clean_files(
        spark, table_path(data_dir, "raw_files"), scratch_path(spark, "clean")
    )


def clean_bars_time_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bars, forward-filled in timestamp order, with a count of filled prices."""
    filled_df = cleaning.fill_gaps(load(spark, data_dir, "raw_bars"), fill_order="time")
    filled_prices = cleaning.missing_count_before_fill(*PRICES).alias("filled_prices")
    return cleaning.filter_valid_bars(filled_df).rows.select(
        *BAR_KEY, *OHLCV, filled_prices
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning and return them with their rejection reasons."""
    rejected_df = clean.quarantine_rejected_rows(
        spark, table_path(data_dir, "raw_bars"), scratch_path(spark, "quarantine")
    )
    return rejected_df.select(
        "seq", "symbol", "date_text", "reason", "first_seq", "conflicting"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the issues found by each cleaning step, per symbol."""
    raw_df = load(spark, data_dir, "raw_bars")
    return audit.cleaning_audit(raw_df, cleaning.fill_gaps(raw_df))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts before and after cleaning, remaining nulls and date range per symbol."""
    raw_df = load(spark, data_dir, "raw_bars")
    return audit.cleaning_summary(raw_df, cleaning.fill_gaps(raw_df))


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each forward-filled price to its source row."""
    return audit.fill_provenance(cleaning.fill_gaps(load(spark, data_dir, "raw_bars")))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each raw column, per symbol."""
    return profiling.profile_columns(
        load(spark, data_dir, "raw_bars"), ("date_text", *BAR_VALUES)
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric raw column per symbol, with exact quartiles."""
    return profiling.profile_numeric(load(spark, data_dir, "raw_bars"), BAR_VALUES)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric raw column across all symbols using approximate aggregates."""
    return profiling.approx_profile(load(spark, data_dir, "raw_bars"), BAR_VALUES)


def validate_bar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation rules violated by each raw row."""
    return profiling.value_violations(
        read_table(spark, table_path(data_dir, "raw_bars"))
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive trading days on which a symbol has no stored bar."""
    tables = (
        load(spark, data_dir, name)
        for name in ("price_bars", "instruments", "trading_days")
    )
    return gaps.missing_trading_days(*tables)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive stored bars with the same close."""
    return episodes.stale_price_runs(load(spark, data_dir, "price_bars"))


def infer_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each symbol's date format and use it to parse the raw timestamps."""
    parsed_df = dates.infer_date_layouts(load(spark, data_dir, "raw_bars"))
    return parsed_df.select("seq", "symbol", "layout", "ambiguous", "ts")
