"""Cleaning jobs for raw tables and downloaded files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.text import column_named
from barloom.operators import audit, cleaning, dates
from barloom.plans.concurrency import run_together
from barloom.plans.scratch import materialize, scratch_scope
from barloom.schema import BAR_KEY, BAR_VALUES, get_series_keys
from barloom.sources.downloads import Downloads, with_arrival_order
from barloom.sources.folders import Folder
from barloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def read_raw_rows(spark: SparkSession, source: str) -> DataFrame:
    """Read a table of raw rows or fetched bars, raising if a required column is missing."""
    df = read_table(spark, source)
    is_fetched = {"request_id", "ts"} <= set(df.columns)
    return cleaning.require_raw_columns(cleaning.to_raw_rows(df) if is_fetched else df)


def clean_table(
    spark: SparkSession,
    source: str,
    destination: str,
    fill_order: str = "arrival",
    file_format: str = "parquet",
    date_formats: Sequence[str] = (),
    infer_dates: bool = False,
) -> DataFrame:
    """Clean a raw table and write the bars in time order, treating each request as its own series.

    Non-ISO dates are parsed with `date_formats` or, with `infer_dates`, a format inferred per
    series. Inferred formats and their counts of unparseable dates are written to `_layouts/`.
    """
    Folder(spark, destination).require_apart(source)
    raw_df = dates.with_date_formats(read_raw_rows(spark, source), date_formats)
    keys = get_series_keys(raw_df)
    with scratch_scope(spark):
        if infer_dates:
            inferred = dates.infer_date_layouts(raw_df, keys)
            raw_df = dates.with_inferred_dates(inferred)
        filled = cleaning.fill_gaps(raw_df, keys, fill_order)
        bars = filled.layout.in_time_order(cleaning.number_valid_bars(filled))
        output_df = write_table(bars, destination, file_format)
        if infer_dates:
            write_table(
                dates.layout_summary(inferred, keys),
                f"{destination}/_layouts/dates",
                "csv",
            )
    return output_df


def clean_files(
    spark: SparkSession,
    source: str,
    destination: str,
    symbol: str | None = None,
    fill_order: str = "arrival",
    date_formats: Sequence[str] = (),
    extra_columns: bool = False,
) -> DataFrame:
    """Clean downloaded CSV files from a directory or a table of file contents.

    Writes three CSV tables: cleaned bars to `bars/`, rejected files with their missing and actual
    columns to `refused/`, and dropped row counts per step to `audit/`.
    """

    def write_bars() -> DataFrame:
        columns = [
            *BAR_KEY,
            *BAR_VALUES,
            "file_id",
            *map(column_named, extra_column_map.values()),
        ]
        bars = cleaning.filter_valid_bars(filled).rows.select(*columns)
        return write_table(
            filled.layout.in_time_order(bars), f"{destination}/bars", "csv"
        )

    def write_audit() -> None:
        audit_df = write_table(
            audit.cleaning_audit(raw_df, filled), f"{destination}/audit", "csv"
        )
        totals = audit_df.agg(*(F.sum(name).alias(name) for name in audit.AUDIT_COUNTS))
        log.info("cleaned %s: %s", source, totals.first().asDict())

    def write_rejected_files() -> None:
        if count := write_table(
            downloads.refused, f"{destination}/refused", "csv"
        ).count():
            log.warning("%d files were refused; see %s/refused", count, destination)

    Folder(spark, destination).require_apart(source)
    with scratch_scope(spark):
        downloads = Downloads.read(spark, source, symbol)
        extra_column_map = (
            downloads.extra_columns(cleaning.ADDED_COLUMNS) if extra_columns else {}
        )
        parsed_df = dates.with_date_formats(
            downloads.rows_with(extra_column_map), date_formats
        )
        raw_df = with_arrival_order(materialize(parsed_df, "raw"))
        filled = cleaning.fill_gaps(raw_df, fill_order=fill_order)
        return run_together(spark, write_bars, write_audit, write_rejected_files)[0]


def quarantine_rejected_rows(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Write every raw row dropped by cleaning, with all its columns and the rejection reason."""
    Folder(spark, destination).require_apart(source)
    raw_df = read_raw_rows(spark, source)
    with scratch_scope(spark):
        filled = cleaning.fill_gaps(raw_df, get_series_keys(raw_df))
        return write_table(audit.rejected_rows(raw_df, filled), destination)
