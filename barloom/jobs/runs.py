"""End-to-end pipelines: raw rows to clean bars, features, analysis, dashboard data and reports."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by

from barloom.jobs.clean import read_raw_rows
from barloom.jobs.fetch import save_failed_requests
from barloom.jobs.publish import save_dashboard
from barloom.jobs.stages import StageCheckpoints
from barloom.operators.analysis import build_analysis_table
from barloom.operators.charts import charted_features
from barloom.operators.cleaning import ADDED_COLUMNS, to_raw_rows, clean_bars
from barloom.operators.dates import with_date_formats
from barloom.operators.features import add_features, feature_set
from barloom.operators.reports import market_report
from barloom.operators.requests import serve_requests
from barloom.plans.concurrency import run_together
from barloom.plans.scratch import materialize, scratch_scope
from barloom.plans.slicing import SliceLayout
from barloom.schema import PRICES, REQUEST_KEY, SYMBOL, Keys, get_series_keys
from barloom.settings import DEFAULT_FEATURES, FeatureSettings
from barloom.sources.downloads import Downloads, with_arrival_order
from barloom.sources.folders import Folder, list_input_files
from barloom.sources.reports import (
    read_report_figures,
    read_report_texts,
    write_reports,
)
from barloom.sources.tables import write_table

_KPI_COLUMNS = (
    *("bars", "first_ts", "last_ts", "latest_close", "change_pct", "trend"),
    *("mean_return", "std_dev", "annual_vol_pct", "best_month", "worst_month"),
)


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run.

    Attributes:
        settings: Lookback periods for the features.
        fill_order: Whether cleaning fills gaps in `arrival` order or `time` order.
        generated_at: Timestamp shown in the reports. Defaults to the current time.
        date_formats: Patterns for parsing non-ISO dates, such as `dd/MM/yyyy`.
        extra_columns: Keep columns of downloaded files beyond the standard seven.
        file_format: Output format of the clean and feature tables. CSV is sorted by time.
        outputs: Which of `analysis` and `dashboard` to write in addition to the reports.
        resume: Skip stages completed by the last run in this destination. Fails if the input or
            any option listed above `outputs` has changed since that run started.
        extend_features: Optional transform that adds custom columns to the feature table.
    """

    settings: FeatureSettings = DEFAULT_FEATURES
    fill_order: str = "arrival"
    generated_at: datetime | None = None
    date_formats: tuple[str, ...] = ()
    extra_columns: bool = False
    file_format: str = "parquet"
    outputs: tuple[str, ...] = ("analysis", "dashboard")
    resume: bool = False
    extend_features: Callable[[DataFrame], DataFrame] | None = None

    @property
    def latest_features(self) -> tuple[str, ...]:
        """Names of the features whose latest values are saved with each report."""
        s = self.settings
        return (
            f"ema_{max(s.ema_spans)}",
            f"rsi_{s.rsi_period}",
            f"adx_{s.adx_period}",
            "supertrend",
        )


DEFAULT_OPTIONS = RunOptions()


def run_from_raw(
    spark: SparkSession,
    source: str,
    destination: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run all stages on a table of raw rows and return the KPIs for each series."""
    raw_df = read_raw_rows(spark, source)
    keys = list(get_series_keys(raw_df))
    kpis_df = _run_stages(
        _init_stages_from_path(spark, source, destination, options),
        raw_df,
        keys,
        options,
    )
    raw_counts_df = raw_df.groupBy(*keys).agg(count("*").alias("raw_rows"))
    return raw_counts_df.join(kpis_df, keys, "left").fillna({"bars": 0})


def run_from_files(
    spark: SparkSession,
    source: str,
    destination: str,
    options: RunOptions = DEFAULT_OPTIONS,
    symbol: str | None = None,
) -> DataFrame:
    """Run all stages on downloaded files and return the KPIs for each symbol."""
    stages = _init_stages_from_path(spark, source, destination, options, symbol)
    get_downloads = cache(lambda: Downloads.read(spark, source, symbol))

    def read_rows() -> DataFrame:
        reserved_columns = (
            *ADDED_COLUMNS,
            *REQUEST_KEY,
            *feature_set(settings=options.settings).columns,
        )
        return get_downloads().rows_with(
            get_downloads().extra_columns(reserved_columns)
            if options.extra_columns
            else {}
        )

    with scratch_scope(spark):
        raw_df = stages.table("raw", read_rows)
        stages.run("files", lambda path: write_table(get_downloads().files, path))
    return _run_stages(stages, with_arrival_order(raw_df), SYMBOL, options)


def run_from_requests(
    requests: DataFrame,
    history: DataFrame,
    destination: str,
    options: RunOptions = DEFAULT_OPTIONS,
    reuse_raw: bool = False,
) -> DataFrame:
    """Fetch and process each request as a separate series and return its KPIs.

    With `reuse_raw`, skip the fetch and read the raw rows an earlier run saved in this destination.
    """
    spark = requests.sparkSession
    request_hashes_df = requests.select(
        F.hash(*REQUEST_KEY, "start_date", "end_date", "bar_interval")
    )
    hashes_df = request_hashes_df.union(
        list_input_files(history).select(F.hash("path"))
    ).toDF("hash")
    stages = _init_stages(
        spark,
        destination,
        options,
        (hashes_df.agg(F.sum("hash")).first()[0], reuse_raw),
    )

    def fetch_rows() -> DataFrame:
        fetched_df = serve_requests(requests, history)
        return to_raw_rows(
            fetched_df.sortWithinPartitions("symbol", "request_id", "ts")
        )

    if reuse_raw:
        raw_df = stages.saved_table("raw")
    else:
        with scratch_scope(spark):
            raw_df, _ = run_together(
                spark,
                lambda: stages.table("raw", fetch_rows),
                lambda: stages.run(
                    "failed", partial(save_failed_requests, requests, history)
                ),
            )
    return _run_stages(stages, raw_df, REQUEST_KEY, options)


def summarize_run(spark: SparkSession, destination: str) -> DataFrame:
    """Return per-symbol stage row counts and report metrics for a completed file-based run."""
    stages = StageCheckpoints(spark, destination)
    stage_dfs = {
        "files": stages.saved_table("files"),
        "raw_rows": stages.saved_table("raw"),
        "clean_rows": stages.saved_table("clean"),
        "feature_rows": stages.saved_table("features"),
        "reports": read_report_texts(spark, stages.path("reports")),
    }
    labelled_dfs = (
        df.select("symbol", lit(name).alias("kind")) for name, df in stage_dfs.items()
    )
    counts_df = (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("symbol")
        .agg(*(count_if(col("kind") == name).alias(name) for name in stage_dfs))
    )
    return counts_df.join(
        read_report_figures(spark, stages.path("reports")), "symbol", "left"
    )


def _init_stages_from_path(
    spark: SparkSession,
    source: str,
    destination: str,
    options: RunOptions,
    *extra_inputs: object,
) -> StageCheckpoints:
    Folder(spark, destination).require_apart(source)
    return _init_stages(
        spark,
        destination,
        options,
        (Folder(spark, source).fingerprint(), *extra_inputs),
    )


def _init_stages(
    spark: SparkSession, destination: str, options: RunOptions, source: tuple
) -> StageCheckpoints:
    signature_options = replace(options, outputs=(), resume=False, extend_features=None)
    return StageCheckpoints.begin(
        spark, destination, (source, signature_options), options.resume
    )


def _run_stages(
    stages: StageCheckpoints, raw_df: DataFrame, keys: Keys, options: RunOptions
) -> DataFrame:
    # Measure the layout once: no downstream table has more rows per series than the raw table.
    settings = options.settings
    layout = SliceLayout.measure(raw_df, keys)
    is_csv = options.file_format == "csv"

    def save_table(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        with scratch_scope(stages.spark):
            return stages.table(name, build_fn, options.file_format)

    def sort_if_csv(df: DataFrame) -> DataFrame:
        if not is_csv:
            return df
        # Sorting long series samples the rows first, so materialize to avoid computing them twice.
        return layout.in_time_order(
            materialize(df, "unsorted") if layout.slice_rows else df
        )

    def build_features() -> DataFrame:
        bars_df = clean_df.drop("bar_no")
        if options.extend_features:
            return sort_if_csv(
                options.extend_features(add_features(bars_df, settings, layout))
            )
        return add_features(bars_df, settings, layout, in_time_order=is_csv)

    def save_reports(path: str) -> None:
        latest_aggs = {name: max_by(name, "ts") for name in options.latest_features}
        report_input_df = features_df.select(
            *keys, "ts", "close", "ret", "bar_range", *latest_aggs
        )
        reports_df = market_report(
            report_input_df,
            options.generated_at,
            layout,
            settings.periods_per_year,
            more_figures=latest_aggs,
        )
        write_reports(reports_df, path, key=keys[0])

    dated_df = with_date_formats(raw_df, options.date_formats)
    clean_df = save_table(
        "clean", lambda: sort_if_csv(clean_bars(dated_df, layout, options.fill_order))
    )
    features_df = save_table("features", build_features)
    required_features = (
        "ret",
        "bar_range",
        *charted_features(settings),
        *options.latest_features,
    )
    features_df = features_df.select(
        *keys, "ts", *PRICES, *dict.fromkeys(required_features)
    )
    is_grouped = options.extend_features is None
    writers = {
        "reports": save_reports,
        "analysis": lambda path: write_table(
            build_analysis_table(features_df, layout), path
        ),
        "dashboard": lambda path: save_dashboard(
            features_df, path, settings, layout, is_grouped
        ),
    }
    output_stages = ("reports", *options.outputs)
    with scratch_scope(stages.spark):
        if is_csv:
            # Materialize to avoid re-parsing the CSV in each of the many passes below.
            features_df = materialize(features_df, "features")
        run_together(
            stages.spark,
            *(partial(stages.run, name, writers[name]) for name in output_stages),
        )
    metrics_df = read_report_figures(stages.spark, stages.path("reports"))
    return metrics_df.select(*keys, *_KPI_COLUMNS, *options.latest_features, "report")
