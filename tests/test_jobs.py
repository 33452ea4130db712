"""Tests for batch job outputs, reruns and failure handling, mostly through the CLI."""

import csv
from dataclasses import replace
from itertools import groupby
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, count, isnull, lit

from barloom.cli import main
from barloom.jobs import runs
from barloom.plans import slicing
from barloom.sources.tables import read_table, table_path, write_table
from tests.builders import (
    make_bars,
    day,
    get_file_mtimes,
    random_walk,
    collect_rows,
    table,
    update,
)
from tests.compare import assert_same_rows


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_csv_rows(folder) -> list[dict]:
    texts = [path.read_text(encoding="utf-8") for path in sorted(folder.glob("*.csv"))]
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def list_subfolders(folder) -> set[str]:
    return {path.name for path in folder.iterdir() if path.is_dir()}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("history")
    write_table(
        make_bars(spark, {"A": random_walk(300, seed=1), "B": [5]}), str(folder)
    )
    return folder


@pytest.mark.parametrize(
    "command",
    "clean clean-files features analyze dashboard report export run run-files".split(),
)
def test_missing_input_fails_without_writing_output(spark, tmp_path, caplog, command):
    assert run(command, tmp_path / "absent", tmp_path / "out") == 1
    assert "input not found" in caplog.text
    assert not (tmp_path / "out").exists()


def test_run_validates_required_columns_first(spark, history, tmp_path, caplog):
    assert run("run", history, tmp_path / "out") == 1
    assert "missing columns: seq, date_text" in caplog.text


def test_single_symbol_csv_pipeline_from_fetch_to_report(spark, history, tmp_path):
    fetch_dir = tmp_path / "fetched"
    clean_dir = tmp_path / "clean"
    features_dir = tmp_path / "features"
    period_args = "--start", "2024-01-01", "--end", "2024-07-01", "--interval", "1wk"
    assert run("fetch", history, fetch_dir, "--symbol", "A", *period_args) == 0
    assert run("clean", fetch_dir / "bars", clean_dir, "--format", "csv") == 0
    assert (
        run(
            "features",
            clean_dir,
            features_dir,
            "--format",
            "csv",
            "--set",
            "sma_windows=3,4",
        )
        == 0
    )
    assert run("report", features_dir, tmp_path / "reports") == 0
    rows = read_csv_rows(features_dir)
    assert (len(rows), sum(row["sma_4"] == "" for row in rows)) == (26, 3)
    (report_path,) = (tmp_path / "reports/text").glob("*/*.txt")
    assert "(26 bars)" in report_path.read_text()


def test_failed_requests_are_reported_without_blocking_others(spark, history, tmp_path):
    requests = [
        (1, "B", None, None, None, day(9)),
        (2, "nobody", None, None, None, day(9)),
    ]
    write_table(
        table(spark, "fetch_requests", requests), str(tmp_path / "requests"), "csv"
    )
    assert (
        run("fetch", history, tmp_path / "out", "--requests", tmp_path / "requests")
        == 0
    )
    assert [row["request_id"] for row in read_csv_rows(tmp_path / "out/bars")] == ["1"]
    assert [row["status"] for row in read_csv_rows(tmp_path / "out/failed")] == [
        "unknown_symbol"
    ]
    assert run("fetch", history, tmp_path / "out", "--symbol", "nobody") == 1


def test_cleaned_files_are_time_ordered_and_overwritten_on_rerun(
    spark, small_data, tmp_path
):
    for _ in range(2):
        assert run("clean-files", table_path(small_data, "raw_files"), tmp_path) == 0
    bar_keys = [(row["symbol"], row["ts"]) for row in read_csv_rows(tmp_path / "bars")]
    assert bar_keys == sorted(set(bar_keys))
    assert len(bar_keys) == sum(
        int(row["rows_out"]) for row in read_csv_rows(tmp_path / "audit")
    )
    assert all(row["missing"] for row in read_csv_rows(tmp_path / "refused"))


def test_dashboard_charts_only_available_features(spark, history, tmp_path):
    write_table(
        read_table(spark, str(history)).withColumn("rsi_14", lit(50.0)),
        f"{tmp_path}/in",
    )
    assert run("dashboard", tmp_path / "in", tmp_path / "out") == 0
    expected_tables = {
        "series",
        "kpi_cards",
        "monthly_compound_return",
        "return_histogram",
        "guide_levels",
    }
    assert list_subfolders(tmp_path / "out") == expected_tables
    series_df = read_table(spark, f"{tmp_path}/out/series").select("series").distinct()
    assert {name for (name,) in series_df.collect()} == {
        "open",
        "high",
        "low",
        "close",
        "rsi_14",
    }
    assert collect_rows(read_table(spark, f"{tmp_path}/out/guide_levels"), "level") == [
        (30,),
        (70,),
    ]


def test_export_writes_six_tables_including_sample_with_all_features(
    spark, history, tmp_path
):
    assert run("export", history, tmp_path, "--format", "csv") == 0
    calendar_tables = {"by_year", "by_month", "by_weekday"}
    assert (
        list_subfolders(tmp_path)
        == {"return_stats", "market_stats", "data_sample"} | calendar_tables
    )
    sample = read_csv_rows(tmp_path / "data_sample")
    assert (len(sample), len(sample[0])) == (250 + 1, 8 + 24)


def test_run_requests_can_reuse_raw_stage(spark, history, tmp_path, caplog):
    command = (
        "run-requests",
        history,
        tmp_path,
        "--symbol",
        "A",
        "--start",
        "2024-01-01",
    )
    assert run(*command, "--reuse-raw") == 1
    assert "no finished raw stage" in caplog.text
    assert run(*command) == 0
    outputs = {"analysis", "dashboard", "reports"}
    assert list_subfolders(tmp_path) == {"raw", "failed", "clean", "features"} | outputs
    raw_mtimes = get_file_mtimes(tmp_path / "raw")
    assert run(*command, "--reuse-raw", "--set", "rsi_period=5") == 0
    assert get_file_mtimes(tmp_path / "raw") == raw_mtimes
    assert "rsi_5" in read_table(spark, f"{tmp_path}/features").columns


@pytest.mark.parametrize("saving", ["copy", "store"])
def test_refresh_versions_and_streaming_upsert_apply_bar_correction(
    spark, history, tmp_path, saving
):
    updates_dir = tmp_path / "updates"
    stored_dir = tmp_path / "stored"
    write_table(
        table(spark, "bar_updates", [update(1, "B", 0, 9, fetched=3)]), str(updates_dir)
    )
    assert run(saving, history, stored_dir) == 0
    assert run("versions", stored_dir, updates_dir, tmp_path / "versions") == 0
    assert run("stream", "upsert", updates_dir, tmp_path / "live") == 0
    assert run("refresh", stored_dir, updates_dir) == 0
    assert run("copy", stored_dir, tmp_path / "plain", "--format", "csv") == 0
    assert [
        row["close"]
        for row in read_csv_rows(tmp_path / "plain")
        if row["symbol"] == "B"
    ] == ["9.0"]
    assert collect_rows(read_table(spark, f"{tmp_path}/versions"), "close") == [
        (5,),
        (9,),
    ]
    assert collect_rows(read_table(spark, f"{tmp_path}/live/bars"), "close") == [(9,)]


def test_failed_run_resumes_and_ignores_stale_outputs(spark, small_data, tmp_path):
    def run_pipeline(options):
        runs.run_from_files(
            spark, table_path(small_data, "raw_files"), str(tmp_path), options
        )

    def fail_after_warmup(features_df):
        return features_df.filter(
            assert_true(isnull("sma_20"), "stopped on purpose").isNull()
        )

    options = runs.RunOptions(generated_at=day(0), outputs=())
    run_pipeline(options)
    expected_summary = runs.summarize_run(spark, str(tmp_path)).toArrow()
    previous_report_mtimes = get_file_mtimes(tmp_path / "reports", "*.txt")

    with pytest.raises(PySparkException, match="stopped on purpose"):
        run_pipeline(replace(options, extend_features=fail_after_warmup))
    clean_mtimes = get_file_mtimes(tmp_path / "clean")
    run_pipeline(replace(options, resume=True))
    assert get_file_mtimes(tmp_path / "clean") == clean_mtimes
    assert not set(get_file_mtimes(tmp_path / "reports")) & set(previous_report_mtimes)
    assert_same_rows(runs.summarize_run(spark, str(tmp_path)), expected_summary)

    completed_mtimes = get_file_mtimes(tmp_path)
    run_pipeline(replace(options, resume=True))
    assert get_file_mtimes(tmp_path) == completed_mtimes


def write_download(folder, close):
    folder.mkdir(exist_ok=True)
    (folder / "A.csv").write_text(
        f"Date,Open,High,Low,Close,Volume,Split\n02/01/2024,1,99,1,{close},1,2:1"
    )


@pytest.mark.parametrize("step", ["Downloads", "clean_bars", "market_report"])
def test_resume_never_returns_stale_results_from_previous_run(
    spark, tmp_path, monkeypatch, step
):
    options = runs.RunOptions(date_formats=("dd/MM/yyyy",), outputs=())

    def run_pipeline(**overrides):
        paths = str(tmp_path / "in"), str(tmp_path / "out")
        return runs.run_from_files(spark, *paths, replace(options, **overrides))

    write_download(tmp_path / "in", close=1)
    run_pipeline()
    write_download(tmp_path / "in", close=70)
    with pytest.raises(ValueError, match="cannot resume"):
        run_pipeline(resume=True)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        error = OSError("stopped on purpose")
        patch.setattr(
            runs, step, Mock(side_effect=error, **{"read.side_effect": error})
        )
        run_pipeline()
    with pytest.raises(ValueError, match="cannot resume"):
        run_pipeline(resume=True, fill_order="time")
    assert collect_rows(run_pipeline(resume=True), "latest_close") == [(70,)]


def test_run_parses_vendor_dates_and_preserves_extra_columns_in_csv_stages(
    spark, tmp_path
):
    write_download(tmp_path / "in", close=5)
    options = "--date-format", "dd/MM/yyyy", "--extra-columns", "--format", "csv"
    assert run("run-files", tmp_path / "in", tmp_path / "out", *options) == 0
    for stage in ("clean", "features"):
        (row,) = read_csv_rows(tmp_path / "out" / stage)
        assert (row["ts"], row["Split"]) == ("2024-01-02 00:00:00", "2:1")


def test_clean_infers_date_format_and_counts_unparseable_dates(spark, tmp_path):
    rows = [
        (seq, "A", text, 1, 1, 1, 1, 1, 1)
        for seq, text in enumerate(["13.01.2024", "2024-01-14"])
    ]
    write_table(table(spark, "raw_bars", rows), str(tmp_path / "raw"))
    assert run("clean", tmp_path / "raw", tmp_path / "clean", "--infer-dates") == 0
    assert collect_rows(read_table(spark, f"{tmp_path}/clean"), "ts") == [(day(12),)]
    assert [
        row["unreadable"] for row in read_csv_rows(tmp_path / "clean/_layouts/dates")
    ] == ["1"]


@pytest.mark.parametrize("command", ["copy", "features", "report", "run-files"])
def test_rejects_destination_overlapping_input(spark, history, caplog, command):
    original_mtimes = get_file_mtimes(history)
    for destination in (history, history / "inside", history.parent):
        assert run(command, history, destination) == 1
    assert caplog.text.count("overlaps the input") == 3
    assert get_file_mtimes(history) == original_mtimes


def test_requests_for_same_symbol_stay_isolated_through_cleaning_and_features(
    spark, history, tmp_path
):
    requests = [
        (n, "A", None, None, interval, day(21))
        for n, interval in enumerate(["1wk", "1d"])
    ]
    write_table(table(spark, "fetch_requests", requests), str(tmp_path / "requests"))
    assert (
        run("fetch", history, tmp_path / "out", "--requests", tmp_path / "requests")
        == 0
    )
    assert run("clean", tmp_path / "out/bars", tmp_path / "clean") == 0
    assert run("features", tmp_path / "clean", tmp_path / "features") == 0
    by_request = read_table(spark, f"{tmp_path}/features").groupBy("request_id")
    assert collect_rows(by_request.agg(count("ts"), count("ret"))) == [
        (0, 3, 2),
        (1, 21, 20),
    ]


def test_chart_series_are_clustered_by_symbol_regardless_of_input_order(
    spark, tmp_path
):
    bars = make_bars(spark, {f"s{i}": random_walk(20, seed=i) for i in range(12)})
    write_table(
        bars.withColumn("rsi_14", lit(50.0)).repartition(4, "ts"), f"{tmp_path}/in"
    )
    assert run("dashboard", tmp_path / "in", tmp_path / "out") == 0
    symbols = pq.read_table(tmp_path / "out/series")["symbol"].to_pylist()
    assert len(list(groupby(symbols))) == 12


@pytest.mark.parametrize(
    "command, source", [("run", "raw_bars"), ("export", "price_bars")]
)
def test_job_computes_slice_bounds_once(
    spark, small_data, tmp_path, monkeypatch, command, source
):
    bounds_spy = Mock(wraps=slicing.slice_row_bounds)
    monkeypatch.setattr(slicing, "slice_row_bounds", bounds_spy)
    assert run(command, table_path(small_data, source), tmp_path) == 0
    assert bounds_spy.call_count == 1
