"""Jobs that build features, analysis, dashboard data, reports and exports from stored bars.

Each takes the path to a table of clean bars or features. `symbol` filters to one instrument, or
supplies the symbol for a table that has no symbol column. Bars with a `request_id` form one series
per request.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barloom.operators import charts
from barloom.operators.analysis import (
    CALENDAR_SECTIONS,
    METRIC_SECTIONS,
    build_analysis_table,
)
from barloom.operators.features import feature_set, latest_features
from barloom.operators.incremental import extend_indicators
from barloom.operators.indicators import add_indicators
from barloom.operators.reports import market_report
from barloom.operators.returns import with_returns
from barloom.operators.seasonality import monthly_compound_returns
from barloom.operators.updates import history_as_of
from barloom.plans.concurrency import run_together
from barloom.plans.scratch import materialize, scratch_scope
from barloom.plans.slicing import SliceLayout
from barloom.schema import (
    BAR_KEY,
    PRICES,
    SYMBOL,
    Keys,
    require_columns,
    get_series_keys,
)
from barloom.settings import DEFAULT_FEATURES, FeatureSettings
from barloom.sources.folders import Folder
from barloom.sources.reports import write_reports
from barloom.sources.tables import read_bars, read_table, write_table

SAMPLE_SHEET = "data_sample"
SAMPLE_BARS = 250

# Aggregated dashboard tables, each with a few rows per series.
RETURN_TABLES: dict[str, Callable[..., DataFrame]] = {
    "kpi_cards": charts.kpi_cards,
    "monthly_compound_return": monthly_compound_returns,
    "return_histogram": charts.return_histogram,
}


def publish_features(
    spark: SparkSession,
    source: str,
    destination: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    file_format: str = "parquet",
    symbol: str | None = None,
    resumable: bool = False,
) -> DataFrame:
    """Write every bar with all its features.

    A `resumable` table has an extra column that lets an incremental refresh skip unchanged history.
    """
    with _job_context(spark, source, destination, symbol) as (bars, keys):
        require_columns(bars, (*BAR_KEY, *PRICES))
        if resumable and (file_format, keys) != ("parquet", SYMBOL):
            raise ValueError(
                "only a Parquet table with one series per symbol can be resumable"
            )
        add_features = (
            extend_indicators if resumable else partial(add_indicators, keys=keys)
        )
        return write_table(
            add_features(bars, feature_set(settings=settings)), destination, file_format
        )


def publish_analysis(
    spark: SparkSession,
    source: str,
    destination: str,
    file_format: str = "parquet",
    symbol: str | None = None,
) -> DataFrame:
    """Write return statistics, market statistics and seasonal averages as a long-format table."""
    with _job_context(spark, source, destination, symbol) as (bars, keys):
        return write_table(build_analysis_table(bars, keys), destination, file_format)


def publish_reports(
    spark: SparkSession,
    source: str,
    destination: str,
    generated_at: datetime | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    symbol: str | None = None,
) -> DataFrame:
    """Write one text report per series and a table of the report metrics."""
    with _job_context(spark, source, destination, symbol) as (bars, keys):
        reports = market_report(bars, generated_at, keys, settings.periods_per_year)
        return write_reports(reports, destination, key=keys[0])


def publish_reports_as_of(
    spark: SparkSession,
    history_path: str,
    versions_path: str,
    as_of: datetime,
    destination: str,
) -> DataFrame:
    """Write point-in-time reports from the stored history and its versions table.

    Reports are timestamped with `as_of`. `revised_since` counts the bars superseded after that.
    """
    Folder(spark, destination).require_apart(versions_path)
    with _job_context(spark, history_path, destination) as (bars, _):
        snapshot_df = history_as_of(bars, read_table(spark, versions_path), as_of)
        reports = market_report(
            snapshot_df, as_of, more_figures={"revised_since": count("valid_to")}
        )
        return write_reports(reports, destination)


def publish_dashboard(
    spark: SparkSession,
    source: str,
    destination: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    symbol: str | None = None,
    is_clustered: bool = False,
) -> DataFrame:
    """Write the dashboard data for every symbol and return the chart series."""
    with _job_context(spark, source, destination, symbol) as (bars, keys):
        return save_dashboard(bars, destination, settings, keys, is_clustered)


def save_dashboard(
    df: DataFrame,
    destination: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    keys: Keys = SYMBOL,
    is_clustered: bool = False,
) -> DataFrame:
    """Write chart series, KPI cards, monthly returns, histogram and guide levels to `destination`.

    Chart features are computed for plain bars; a feature table uses its existing columns.
    The series are clustered by symbol, so reading one symbol skips the other symbols' pages.
    Set `is_clustered` to skip the shuffle for a feature table that is already clustered this way,
    such as a newly computed one.
    """
    spark = df.sparkSession
    layout = SliceLayout.measure(require_columns(df, (*keys, "ts", *PRICES)), keys)

    def write_series() -> DataFrame:
        chart_columns = charts.charted_features(settings)
        features = df
        if not set(chart_columns) & set(df.columns):
            prices = df.select(*keys, "ts", *PRICES)
            indicators = feature_set(chart_columns, settings)
            features = add_indicators(
                prices, indicators, keys=layout, in_time_order=True
            )
        elif not is_clustered:
            features = layout.in_time_order(features)
        return write_table(
            charts.chart_series(features, settings, keys), f"{destination}/series"
        )

    def write_return_tables() -> None:
        returns = _materialize_returns(df, layout)

        def write_return_table(name: str) -> None:
            write_table(
                RETURN_TABLES[name](returns, keys=layout), f"{destination}/{name}"
            )

        run_together(
            spark, *(partial(write_return_table, name) for name in RETURN_TABLES)
        )

    def write_guide_levels() -> None:
        write_table(charts.guide_levels(spark), f"{destination}/guide_levels")

    return run_together(spark, write_series, write_return_tables, write_guide_levels)[0]


def export_summary(
    spark: SparkSession,
    source: str,
    destination: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    file_format: str = "parquet",
    symbol: str | None = None,
) -> dict[str, DataFrame]:
    """Write the five analysis sections and the latest feature rows as six tables."""
    sections = [*METRIC_SECTIONS, *CALENDAR_SECTIONS]

    def write_sheet(
        name: str, sheet: DataFrame, sort_column: str = "position"
    ) -> DataFrame:
        sorted_df = sheet.sortWithinPartitions(*keys, sort_column)
        return write_table(sorted_df, f"{destination}/{name}", file_format)

    def write_sections() -> list[DataFrame]:
        analysis = build_analysis_table(_materialize_returns(df, layout), layout)
        analysis = materialize(analysis.repartition(*keys), "analysis")
        sheets = [
            analysis.filter(col("section") == name).drop("section") for name in sections
        ]
        return run_together(
            spark, *(partial(write_sheet, *args) for args in zip(sections, sheets))
        )

    def write_sample() -> DataFrame:
        return write_sheet(
            SAMPLE_SHEET, latest_features(df, SAMPLE_BARS, settings, layout), "ts"
        )

    with _job_context(spark, source, destination, symbol) as (df, keys):
        layout = SliceLayout.measure(require_columns(df, (*keys, "ts", *PRICES)), keys)
        sheets, sample = run_together(spark, write_sections, write_sample)
    return dict(zip(sections, sheets)) | {SAMPLE_SHEET: sample}


@contextmanager
def _job_context(
    spark: SparkSession, source: str, destination: str, symbol: str | None = None
) -> Iterator[tuple[DataFrame, Keys]]:
    """Yield the input bars and their series keys, and clean up the job's scratch tables on exit."""
    Folder(spark, destination).require_apart(source)
    with scratch_scope(spark):
        bars = read_bars(spark, source, symbol)
        yield bars, get_series_keys(bars)


def _materialize_returns(df: DataFrame, layout: SliceLayout) -> DataFrame:
    """Select a feature table's existing returns, or compute and materialize them for reuse."""
    returns = with_returns(df, layout).select(
        *layout, "ts", "close", "ret", "bar_range"
    )
    return returns if "ret" in df.columns else materialize(returns, "returns")
