"""Test streaming jobs with late data, empty micro-batches and batch replay after a crash."""

import pytest
from pyspark.errors import StreamingQueryException

from barloom.operators.features import add_features
from barloom.sources.tables import read_table, write_table
from barloom.streaming.downloads import CleanBars, FileIngest
from barloom.streaming.features import Indicators
from barloom.streaming.trades import RollingStats, TickBars, TradingSessions
from barloom.streaming.updates import SymbolKpis, UpsertBars
from tests.builders import (
    NAN,
    make_bars,
    day,
    corrupt_month_partition,
    random_walk,
    collect_rows,
    table,
    update,
)
from tests.compare import assert_same_rows


def feed_with_crash_and_retry(job, *batches):
    """Process each list of rows as a micro-batch and return the job's result.

    The second batch crashes after writing its output and is then replayed.
    """
    input_dir = f"{job.folder}/inbox"
    save_batch = job.save_batch

    def save_and_crash(batch_df, batch_id):
        save_batch(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    for batch_index, rows in enumerate(batches):
        table(job.spark, job.source_table, rows).write.parquet(input_dir, mode="append")
        if batch_index == 1:
            job.save_batch = save_and_crash
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.catch_up(input_dir)
            job.save_batch = save_batch
        job.catch_up(input_dir)
    return job.result()


def make_trade(trade_id, minute, price):
    return trade_id, "A", day(minute / 1440), price, 1, day(9)


def test_tick_bars_include_late_trades_and_ignore_duplicates(spark, tmp_path):
    bars = feed_with_crash_and_retry(
        TickBars(spark, str(tmp_path)),
        [make_trade(2, 30, 10), make_trade(3, 6000, 50)],
        [make_trade(1, 30, 7), make_trade(2, 30, 10)],
        [make_trade(1, 30, 7), make_trade(4, 45, 12), make_trade(5, 45, NAN)],
    )
    assert collect_rows(bars, "open", "close", "trades") == [(7, 12, 3), (50, 50, 1)]


def test_running_job_processes_new_files_and_preserves_spark_conf(spark, tmp_path):
    job = TickBars(spark, f"{tmp_path}/out")
    input_dir = tmp_path / "in"
    original_conf = spark.conf.getAll
    input_dir.mkdir()
    query = job.start(str(input_dir), every="100 milliseconds", files_per_batch=1)
    try:
        for rows in (
            [make_trade(1, 0, 5)] * 500,
            [make_trade(1, 0, 5), make_trade(2, 1, 6)],
        ):
            table(spark, "ticks", rows).coalesce(1).write.parquet(
                str(input_dir), mode="append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result(), "close", "trades") == [(6, 2)]
    assert spark.conf.getAll == original_conf


def test_late_trade_merges_two_sessions(spark, tmp_path):
    sessions = feed_with_crash_and_retry(
        TradingSessions(spark, str(tmp_path)),
        [make_trade(1, 1410, 1), make_trade(2, 1470, 2), make_trade(3, 1500.01, 3)],
        [make_trade(4, 1440, 4)],
    )
    assert collect_rows(sessions, "open", "close", "trades") == [(1, 2, 3), (3, 3, 1)]


def test_sessions_are_persisted_and_batch_rewrites_only_affected_sessions(
    spark, tmp_path
):
    sessions = feed_with_crash_and_retry(
        TradingSessions(spark, str(tmp_path)),
        [make_trade(1, 0, 1), make_trade(5, 100, 2)],
        [make_trade(3, 90, 3), make_trade(4, 100, 4)],
        [make_trade(3, 90, 3)],
    )
    assert collect_rows(sessions, "open", "close", "trades") == [(1, 1, 1), (3, 2, 3)]
    rewritten = spark.read.parquet(f"{tmp_path}/sessions/_changes/change_no=1")
    assert collect_rows(rewritten, "start_ts", "trades") == [
        (day(90 / 1440), 3),
        (day(100 / 1440), None),
    ]


def test_trade_is_counted_in_every_sliding_window_containing_it(spark, tmp_path):
    job = RollingStats(spark, str(tmp_path), minutes=10, slide_minutes=5)
    windows = feed_with_crash_and_retry(
        job, [make_trade(1, 5, 2), make_trade(2, 10, 4), make_trade(3, 14, 6)]
    )
    assert collect_rows(windows.drop("symbol")) == [
        (day(0), 1, 2, None, 2, 2),
        (day(5 / 1440), 3, 4, 2, 6, 2),
        (day(10 / 1440), 2, 5, pytest.approx(2**0.5), 6, 4),
    ]


def test_cleaning_deduplicates_and_forward_fills_across_batches(spark, tmp_path):
    bars = feed_with_crash_and_retry(
        CleanBars(spark, str(tmp_path)),
        [(1, "A", "2024-01-05", None, 9, 1, 5, None, 1)],
        [
            (3, "A", "2024-01-01", 2, 9, 1, NAN, 1, None),
            (2, "A", "2024-01-05", 7, 9, 1, 7, 7, 7),
        ],
        [(4, "A", "n/a", 8, 9, 1, 8, None, 1)],
        [
            (5, "A", "2024-01-01", 6, 9, 1, 6, 6, 6),
            (6, "A", "2024-01-02", None, 9, 1, None, 1, 1),
        ],
    )
    assert collect_rows(bars, "seq", "open", "close", "volume") == [
        (3, 2, 5, 0),
        (6, 2, 5, 1),
    ]


def test_ingest_counts_each_file_once_and_records_rejected_files(spark, tmp_path):
    body = "Date,Open,High,Low,Close,Volume\n2024-01-02,1,1,1,1,1\nn/a,1,1,1,1,1\n"
    counts = feed_with_crash_and_retry(
        FileIngest(spark, str(tmp_path)),
        [(1, "A", body), (2, "B", None)],
        [(3, "A", body), (4, "A", body.replace(",Volume", ""))],
    )
    assert collect_rows(counts) == [
        ("A", 3, 1, 4, 2, day(1), day(1)),
        ("B", 1, 1, 0, 0, None, None),
    ]
    assert read_table(spark, f"{tmp_path}/raw").count() == 4
    rejected = collect_rows(
        read_table(spark, f"{tmp_path}/refused"), "file_id", "missing"
    )
    assert rejected == [(2, "Date,Open,High,Low,Close,Volume"), (4, "Volume")]


def test_streaming_indicators_match_batch_results(spark, tmp_path):
    closes_with_gap = [*random_walk(30, seed=2), *[None] * 40, *random_walk(30, seed=3)]
    late_start_closes = [*[None] * 99, 1]
    bars = make_bars(
        spark,
        {
            "A": random_walk(100, seed=1),
            "silent": closes_with_gap,
            "late": late_start_closes,
        },
    )
    rows = bars.collect()
    day_ranges = (0, 55), (55, 56), (56, 100)
    batches = [
        [row for row in rows if day(start) <= row.ts < day(end)]
        for start, end in day_ranges
    ]
    streamed = feed_with_crash_and_retry(Indicators(spark, str(tmp_path)), *batches)
    assert_same_rows(streamed, add_features(bars))


def test_late_stale_update_does_not_overwrite_newer_bar(spark, tmp_path):
    bars = feed_with_crash_and_retry(
        UpsertBars(spark, str(tmp_path)),
        [update(1, "A", 0, 10, fetched=5), update(4, "A", 0, NAN, fetched=6)],
        [update(2, "A", 0, 20, fetched=4), update(3, None, 0, 30, fetched=9)],
    )
    assert collect_rows(bars, "update_id", "close") == [(1, 10)]
    invalid = read_table(spark, f"{tmp_path}/invalid")
    assert collect_rows(invalid, "batch_no", "so_far") == [(0, 1), (1, 2)]


def test_kpis_are_recomputed_after_price_spike_is_corrected(spark, tmp_path):
    history = make_bars(spark, {"A": [10, 1000, 40], "quiet": [3]}, step_days=31)
    kpis = feed_with_crash_and_retry(
        SymbolKpis(spark, str(tmp_path), history),
        [update(1, "A", 63, 80, fetched=70)],
        [update(2, "A", 31, 20, fetched=71)],
    )
    assert collect_rows(kpis) == [
        ("A", 4, day(63), 80, 80, 10, 100, 2),
        ("quiet", 1, day(0), 3, 3, 3, None, 2),
    ]


def test_kpi_batch_reads_only_affected_month_partitions(spark, tmp_path):
    job = SymbolKpis(
        spark, str(tmp_path), make_bars(spark, {"A": [10, 1000]}, step_days=31)
    )
    job.prepare()
    corrupt_month_partition(tmp_path / "prices", 1)
    write_table(
        table(spark, "bar_updates", [update(1, "A", 31, 20, 70)]), f"{tmp_path}/inbox"
    )
    job.catch_up(f"{tmp_path}/inbox")
    assert collect_rows(job.result()) == [("A", 2, day(31), 20, 20, 10, 100, 2)]
