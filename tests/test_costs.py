"""Tests for job costs: shuffle volume, recomputation, input scans and output size."""

from barloom.jobs import runs
from barloom.operators.cleaning import to_raw_rows
from barloom.operators.episodes import stale_price_runs
from barloom.operators.features import add_features, feature_set
from barloom.operators.indicators import add_indicators
from barloom.operators.requests import serve_requests, single_request
from barloom.sources.parquet import save_parquet
from barloom.sources.tables import write_table
from tests.builders import (
    make_bars,
    day,
    random_walk,
    collect_rows,
    count_shuffled_rows,
    collect_stage_metrics,
    table,
    update,
)
from tests.compare import assert_same_rows


def test_stale_price_runs_filters_out_changing_prices_before_aggregation(spark, sliced):
    closes = random_walk(2000, seed=1)
    halts = [
        (0, 5),
        (100, 4),
        (300, 130),
        *((offset, 5) for offset in range(500, 800, 7)),
        (1995, 5),
    ]
    for start, length in halts:
        closes[start : start + length] = [7.0] * length
    stale_runs = stale_price_runs(make_bars(spark, {"A": closes}))
    assert count_shuffled_rows(spark, stale_runs.collect) < 1.5 * len(closes)
    assert collect_rows(stale_runs, "start_ts", "bars") == [
        (day(offset), n) for offset, n in halts if n >= 5
    ]


def test_requests_resample_without_extra_shuffle_and_across_year_boundary(spark):
    bars = make_bars(spark, {"A": random_walk(700, seed=1)})
    daily_request = single_request(spark, "A", day(0).date(), day(700).date(), "1d")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert (
            count_shuffled_rows(spark, serve_requests(daily_request, bars).collect)
            < 2.5 * 700
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for start, volume in ((364, 700), (367, 400)):
        weekly_request = single_request(
            spark, "A", day(start).date(), day(373).date(), "1wk"
        )
        result = collect_rows(serve_requests(weekly_request, bars), "ts", "volume")
        assert result == [(day(364), volume), (day(371), 200)]


def test_time_ordered_indicators_reshuffle_only_long_series(spark, sliced):
    short_series = {f"s{i}": random_walk(30, seed=i) for i in range(30)}
    bars = make_bars(spark, {"long": random_walk(200, 1), **short_series})
    ema = feature_set(["ema_20"])
    unordered_df, ordered_df = (
        add_indicators(bars, ema, in_time_order=ordered) for ordered in (False, True)
    )
    assert (
        count_shuffled_rows(spark, ordered_df.collect)
        - count_shuffled_rows(spark, unordered_df.collect)
        < 300
    )
    timestamps = ordered_df.toPandas().groupby("symbol")["ts"]
    assert timestamps.is_monotonic_increasing.all()
    assert_same_rows(ordered_df, unordered_df)


def test_feature_table_compression_is_lossless_and_smaller_than_snappy(spark, tmp_path):
    closes = [round(close, 2) for close in random_walk(5000, seed=1)]
    features_df = add_features(make_bars(spark, {"A": closes}))
    save_parquet(features_df, str(tmp_path / "snappy"))
    assert_same_rows(
        write_table(features_df, str(tmp_path / "saved")), features_df, tolerance=0
    )
    saved_bytes, snappy_bytes = (
        sum(path.stat().st_size for path in (tmp_path / name).glob("*.parquet"))
        for name in ("saved", "snappy")
    )
    assert saved_bytes < 0.95 * snappy_bytes


def test_run_scans_feature_csv_once(spark, tmp_path):
    raw_df = to_raw_rows(
        make_bars(spark, {"A": random_walk(2000, 1)}).selectExpr("*", "1L request_id")
    )
    source = str(tmp_path / "raw")
    destination = tmp_path / "run"
    write_table(raw_df.drop("request_id"), source)
    options = runs.RunOptions(file_format="csv")
    stages = collect_stage_metrics(
        spark, lambda: runs.run_from_raw(spark, source, str(destination), options)
    )
    csv_bytes = sum(
        path.stat().st_size for path in (destination / "features").glob("*.csv")
    )
    assert sum(stage.inputBytes() >= csv_bytes for stage in stages) == 1
