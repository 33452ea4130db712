"""Command-line interface with one subcommand per job. Failures are logged and exit with code 1."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.calendar import INTERVALS
from barloom.jobs import clean, fetch, publish, refresh, runs, schedule
from barloom.operators.cleaning import FILL_ORDERS
from barloom.operators.requests import single_request
from barloom.schema import BAR_KEY
from barloom.session import build_session
from barloom.settings import DEFAULT_FEATURES, FeatureSettings
from barloom.sources.folders import Folder
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.tables import FORMATS, read_bars, read_table, write_table
from barloom.streaming.downloads import CleanBars, FileIngest
from barloom.streaming.features import Indicators
from barloom.streaming.trades import RollingStats, TickBars, TradingSessions
from barloom.streaming.updates import SymbolKpis, UpsertBars

log = logging.getLogger("barloom")

_STREAM_JOBS = {
    "ingest": FileIngest,
    "clean": CleanBars,
    "indicators": Indicators,
    "tick-bars": TickBars,
    "rolling-stats": RollingStats,
    "sessions": TradingSessions,
    "upsert": UpsertBars,
}

_ARGUMENTS = {
    "source": {"help": "input file or folder, Parquet or CSV"},
    "history": {"help": "the stored history of clean bars"},
    "updates": {"help": "table of newly downloaded bars"},
    "inbox": {"help": "folder in which new Parquet files arrive"},
    "destination": {"help": "output folder; earlier output there is replaced"},
    "job": {"choices": _STREAM_JOBS},
    "--symbol": {
        "help": "the one instrument to work on, or the name of an unnamed one"
    },
    "--requests": {"help": "table of download requests, instead of --symbol"},
    "--start": {
        "type": date.fromisoformat,
        "help": "first date; default: ten years ago",
    },
    "--end": {
        "type": date.fromisoformat,
        "help": "the date after the last; default: today",
    },
    "--interval": {"choices": INTERVALS},
    "--format": {"choices": FORMATS, "default": "parquet"},
    "--fill-order": {"choices": FILL_ORDERS, "default": "arrival"},
    "--date-format": {
        "action": "append",
        "default": [],
        "help": "a format of dates that are not ISO, such as dd/MM/yyyy; may be repeated",
    },
    "--infer-dates": {
        "action": "store_true",
        "help": "find the date layout of each download",
    },
    "--extra-columns": {
        "action": "store_true",
        "help": "keep the files' further columns, as text",
    },
    "outputs": {
        "help": "folder with a history, its features, dashboard data and reports"
    },
    "--period": {"choices": schedule.PERIODS, "default": "week"},
    "--create-from": {"help": "a history from which to make the outputs first"},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "the earlier time to report as of",
    },
    "versions": {"help": "the table that the versions command saved"},
    "--generated-at": {
        "type": datetime.fromisoformat,
        "help": "the time that reports state",
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "change a feature setting, such as rsi_period=21 or sma_windows=10,30",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the stages that a stopped run finished",
    },
    "--resumable": {
        "action": "store_true",
        "help": "let a refresh skip the unchanged history",
    },
    "--reuse-raw": {
        "action": "store_true",
        "help": "use the rows that an earlier run fetched",
    },
    "--features": {"help": "saved feature table to bring up to date"},
    "--reports": {"help": "saved reports to bring up to date"},
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}
_REQUEST_ARGS = ("--requests", "--symbol", "--start", "--end", "--interval")
_CLEANING_ARGS = ("--fill-order", "--date-format")
_RUN_ARGS = ("--set", *_CLEANING_ARGS, "--format", "--generated-at", "--resume")

Command = Callable[[SparkSession, Namespace], None]
_COMMAND_REGISTRY: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(f"barloom {args.name}"), args)
    except (OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("%s failed", args.name)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "barloom", description="Price-bar analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, (command, arg_names) in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMAND_REGISTRY[name] = command, arg_names
        return command

    return register


@_register_command("fetch", "history", "destination", *_REQUEST_ARGS)
def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Serve download requests from the stored history, as CSV."""
    inputs = _load_requests(spark, args), read_bars(spark, args.history, args.symbol)
    _require_rows(fetch.fetch(*inputs, args.destination))


@_register_command(
    "clean", "source", "destination", *_CLEANING_ARGS, "--infer-dates", "--format"
)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a table of downloaded rows."""
    options = args.fill_order, args.format, args.date_format, args.infer_dates
    clean.clean_table(spark, args.source, args.destination, *options)


@_register_command(
    "clean-files",
    "source",
    "destination",
    "--symbol",
    *_CLEANING_ARGS,
    "--extra-columns",
)
def _clean_files(spark: SparkSession, args: Namespace) -> None:
    """Clean downloaded CSV files."""
    options = args.symbol, args.fill_order, args.date_format, args.extra_columns
    _require_rows(clean.clean_files(spark, args.source, args.destination, *options))


@_register_command("quarantine", "source", "destination")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Save the downloaded rows that cleaning drops, with the reasons."""
    clean.quarantine_rejected_rows(spark, args.source, args.destination)


@_register_command(
    "features", "source", "destination", "--set", "--format", "--symbol", "--resumable"
)
def _features(spark: SparkSession, args: Namespace) -> None:
    """Add all indicators to clean bars."""
    paths = (args.source, args.destination)
    settings = _parse_feature_settings(args)
    publish.publish_features(
        spark, *paths, settings, args.format, args.symbol, args.resumable
    )


@_register_command("analyze", "source", "destination", "--format", "--symbol")
def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Save return statistics, market statistics and seasonality as one table."""
    publish.publish_analysis(
        spark, args.source, args.destination, args.format, args.symbol
    )


@_register_command("dashboard", "source", "destination", "--set", "--symbol")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Save the data behind each symbol's charts and headline cards."""
    publish.publish_dashboard(
        spark, args.source, args.destination, _parse_feature_settings(args), args.symbol
    )


@_register_command(
    "report", "source", "destination", "--generated-at", "--set", "--symbol"
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Save one text report per symbol."""
    paths = args.source, args.destination
    publish.publish_reports(
        spark, *paths, args.generated_at, _parse_feature_settings(args), args.symbol
    )


@_register_command("export", "source", "destination", "--set", "--format", "--symbol")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Save six summary tables."""
    paths = args.source, args.destination
    publish.export_summary(
        spark, *paths, _parse_feature_settings(args), args.format, args.symbol
    )


@_register_command("run", "source", "destination", *_RUN_ARGS)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run every stage on a table of downloaded rows."""
    runs.run_from_raw(spark, args.source, args.destination, _build_run_options(args))


@_register_command(
    "run-files", "source", "destination", "--symbol", *_RUN_ARGS, "--extra-columns"
)
def _run_files(spark: SparkSession, args: Namespace) -> None:
    """Run every stage on downloaded CSV files."""
    paths = args.source, args.destination
    _require_rows(
        runs.run_from_files(spark, *paths, _build_run_options(args), args.symbol)
    )


@_register_command(
    "run-requests", "history", "destination", *_REQUEST_ARGS, *_RUN_ARGS, "--reuse-raw"
)
def _run_requests(spark: SparkSession, args: Namespace) -> None:
    """Fetch each request, then run every stage on it."""
    inputs = _load_requests(spark, args), read_bars(spark, args.history, args.symbol)
    options = _build_run_options(args)
    _require_rows(
        runs.run_from_requests(*inputs, args.destination, options, args.reuse_raw)
    )


@_register_command("store", "source", "history")
def _store(spark: SparkSession, args: Namespace) -> None:
    """Save clean bars as a new history by month, so that a refresh reads only its own months."""
    Folder(spark, args.history).require_apart(args.source)
    KeyedTable(spark, args.history, BAR_KEY).create(read_bars(spark, args.source))


@_register_command("refresh", "history", "updates", "--features", "--reports", "--set")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge new and revised bars into the history, its features and its reports."""
    updates = read_table(spark, args.updates)
    refresh.refresh_all(
        spark,
        args.history,
        updates,
        args.features,
        args.reports,
        _parse_feature_settings(args),
    )


@_register_command(
    "catch-up", "outputs", "updates", "--period", "--create-from", "--set"
)
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Refresh all outputs once for each period of downloads that is due, and log each run."""
    outputs = schedule.Outputs(spark, args.outputs, _parse_feature_settings(args))
    if args.create_from:
        outputs.create(read_bars(spark, args.create_from))
    outputs.catch_up(read_table(spark, args.updates), args.period)


@_register_command("versions", "history", "updates", "destination")
def _versions(spark: SparkSession, args: Namespace) -> None:
    """Save every version of the re-downloaded bars."""
    refresh.save_versions(
        spark, args.history, read_table(spark, args.updates), args.destination
    )


@_register_command("report-as-of", "history", "versions", "moment", "destination")
def _report_as_of(spark: SparkSession, args: Namespace) -> None:
    """Save the reports as they stood at an earlier moment."""
    publish.publish_reports_as_of(
        spark, args.history, args.versions, args.moment, args.destination
    )


@_register_command("copy", "source", "destination", "--format")
def _copy(spark: SparkSession, args: Namespace) -> None:
    """Save a table, with all its upserts applied, as plain files for other tools."""
    Folder(spark, args.destination).require_apart(args.source)
    write_table(read_table(spark, args.source), args.destination, args.format)


@_register_command("stream", "job", "inbox", "destination", "--every")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current as files arrive."""
    job = _STREAM_JOBS[args.job](spark, args.destination)
    job.start(args.inbox, args.every).awaitTermination()


@_register_command("stream-kpis", "history", "inbox", "destination", "--every")
def _stream_kpis(spark: SparkSession, args: Namespace) -> None:
    """Keep the headline figures of a stored history current as updates arrive."""
    job = SymbolKpis(spark, args.destination, read_bars(spark, args.history))
    job.start(args.inbox, args.every).awaitTermination()


def _load_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    if (args.requests is None) == (args.symbol is None):
        raise ValueError("give either --requests or --symbol")
    if args.requests:
        return read_table(spark, args.requests)
    return single_request(spark, args.symbol, args.start, args.end, args.interval)


def _parse_feature_settings(args: Namespace) -> FeatureSettings:
    defaults, overrides = asdict(DEFAULT_FEATURES), {}
    for name, _, text in (assignment.partition("=") for assignment in args.set or ()):
        if name not in defaults:
            raise ValueError(f"unknown setting {name!r}; known: {', '.join(defaults)}")
        field_type = type(defaults[name])
        overrides[name] = (
            tuple(map(int, text.split(",")))
            if field_type is tuple
            else field_type(text)
        )
    return replace(DEFAULT_FEATURES, **overrides)


def _build_run_options(args: Namespace) -> runs.RunOptions:
    return runs.RunOptions(
        _parse_feature_settings(args),
        args.fill_order,
        args.generated_at,
        tuple(args.date_format),
        extra_columns=getattr(args, "extra_columns", False),
        file_format=args.format,
        resume=args.resume,
    )


def _require_rows(df: DataFrame) -> None:
    """Fail the job if its output is empty. Individual bad requests or files are only reported."""
    if df.isEmpty():
        raise ValueError("the input gave no bars")
