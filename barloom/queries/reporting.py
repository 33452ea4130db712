"""Queries for dashboard data, reports, exports and the end-to-end pipelines that produce them."""

import re
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from barloom.jobs import publish, runs
from barloom.operators import charts
from barloom.plans.scratch import scratch_path
from barloom.schema import BAR_KEY, BAR_VALUES
from barloom.sources.tables import load, read_table, table_path

# A fixed report timestamp keeps the query results deterministic.
REPORT_TIME = datetime(2025, 2, 1)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's five headline KPIs as one row per symbol."""
    return charts.headline_figures(load(spark, data_dir, "price_bars"))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's five headline KPIs as numeric values and formatted strings."""
    return charts.kpi_cards(load(spark, data_dir, "price_bars"))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80-bin histogram of each symbol's returns."""
    return charts.return_histogram(load(spark, data_dir, "price_bars"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's candlestick panel to at most 500 candles."""
    return charts.downsample_candles(load(spark, data_dir, "price_bars"))


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables and return the data for the six time-series panels."""
    input_path = table_path(data_dir, "price_bars")
    return publish.publish_dashboard(
        spark, input_path, scratch_path(spark, "dashboard")
    )


def market_report(
    spark: SparkSession, data_dir: str, generated_at: datetime = REPORT_TIME
) -> DataFrame:
    """Write one text report per symbol and return each with its metrics."""
    input_path = table_path(data_dir, "price_bars")
    return publish.publish_reports(
        spark, input_path, scratch_path(spark, "reports"), generated_at
    )


def summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six summary tables and return their union; sample rows use `ema_200` as the value."""
    input_path = table_path(data_dir, "price_bars")
    sheets = publish.export_summary(spark, input_path, scratch_path(spark, "summary"))
    sheets[publish.SAMPLE_SHEET] = sheets[publish.SAMPLE_SHEET].withColumns(
        {
            "position": row_number().over(Window.partitionBy("symbol").orderBy("ts")),
            "item": lit("ema_200"),
            "value": col("ema_200"),
            "value_ts": col("ts"),
        }
    )
    sheet_dfs = [
        sheet.select(
            "symbol", lit(name).alias("sheet"), "position", "item", "value", "value_ts"
        )
        for name, sheet in sheets.items()
    ]
    return reduce(DataFrame.unionByName, sheet_dfs)


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on `raw_bars` and return summary metrics per symbol."""
    options = runs.RunOptions(generated_at=REPORT_TIME)
    input_path = table_path(data_dir, "raw_bars")
    return runs.run_from_raw(spark, input_path, scratch_path(spark, "run"), options)


def end_to_end_from_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested bars, run the full pipeline and return summary metrics per request."""
    requests_df = load(spark, data_dir, "fetch_requests")
    history_df = load(spark, data_dir, "price_bars")
    options = runs.RunOptions(generated_at=REPORT_TIME)
    return runs.run_from_requests(
        requests_df, history_df, scratch_path(spark, "run"), options
    )


def end_to_end_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on files with day-first dates and extra columns, then read the feature CSV."""
    options = runs.RunOptions(
        generated_at=REPORT_TIME,
        date_formats=("dd/MM/yyyy",),
        extra_columns=True,
        file_format="csv",
    )
    output_path = scratch_path(spark, "run")
    runs.run_from_files(spark, table_path(data_dir, "raw_files"), output_path, options)
    features_df = read_table(spark, f"{output_path}/features")

    def get_extra_column(header: str) -> Column:
        matches = [
            name
            for name in features_df.columns
            if re.fullmatch(rf"{header}( \(\d+\))?", name)
        ]
        return (col(matches[0]) if matches else lit(None).cast("string")).alias(
            header.lower()
        )

    return features_df.select(
        *(
            *BAR_KEY,
            *BAR_VALUES,
            get_extra_column("Note"),
            get_extra_column("Dividends"),
            "ret",
            "sma_50",
            "ema_200",
        ),
        *("rsi_14", "macd_signal", "atr_14", "hist_vol_20", "adx_14", "supertrend"),
    )
