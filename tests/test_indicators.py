"""Tests for indicators: hand-calculated values, warm-up periods, invariants and query plans."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import rand

from barloom.operators import features
from barloom.operators import indicators as ta
from barloom.plans import scan
from barloom.plans.slicing import SLICE_ROWS_SETTING
from barloom.settings import FeatureSettings
from barloom.sources.tables import load
from tests.builders import (
    NAN,
    make_bars,
    collect_column,
    day,
    random_walk,
    collect_rows,
    table,
)
from tests.compare import assert_same_rows


def test_sma_and_ema_of_short_series(spark):
    result = ta.add_indicators(
        make_bars(spark, {"A": [10, 20, 30, 20]}), ta.sma(3), ta.ema(3)
    )
    assert collect_column(result, "sma_3") == pytest.approx([None, None, 20, 70 / 3])
    assert collect_column(result, "ema_3") == [10, 15, 22.5, 21.25]


def test_rsi_of_mixed_rising_falling_and_flat_series(spark):
    closes = {"a": [10, 12, 11, 14], "b": [1, 2, 3], "c": [3, 2, 1], "d": [5, 5, 5]}
    result = collect_column(
        ta.add_indicators(make_bars(spark, closes), ta.rsi(2)),
        "rsi_2",
        ["symbol", "ts"],
    )
    warmup_nulls = [None, None]
    expected = [
        *warmup_nulls,
        200 / 3,
        800 / 9,
        *warmup_nulls,
        100,
        *warmup_nulls,
        0,
        *warmup_nulls,
        None,
    ]
    assert result == pytest.approx(expected)


def test_atr_adx_and_supertrend_match_hand_calculated_values(spark):
    hlc_prices = [
        (11, 9, 10),
        (12, 10, 11),
        (13, 11, 12),
        (9, 7, 8),
        (8, 6, 7),
        (14, 12, 13),
    ]
    schema = "symbol string, ts timestamp_ntz, high double, low double, close double"
    bars = table(
        spark, schema, [("A", day(i), *bar) for i, bar in enumerate(hlc_prices)]
    )
    result = ta.add_indicators(bars, ta.atr(2), ta.adx(2), ta.supertrend(2, 1.0))
    result = result.orderBy("ts").toArrow().to_pydict()
    expected = {
        "true_range": [2, 2, 2, 5, 2, 7],
        "atr_2": [None, 2, 2, 3.5, 2.75, 4.875],
        "plus_dm": [0, 1, 1, 0, 0, 6],
        "minus_dm": [0, 0, 0, 4, 1, 0],
        "dx": [None, 100, 100, 68.421053, 77.777778, 60.975610],
        "adx_2": [None, None, 100, 84.210526, 80.994152, 70.984881],
        "upper_band": [None, 13, 13, 11.5, 9.75, 9.75],
        "lower_band": [None, 9, 10, 10, 4.25, 8.125],
        "supertrend": ["Bullish"] * 3 + ["Bearish"] * 2 + ["Bullish"],
    }
    for name, values in expected.items():
        assert result[name] == pytest.approx(values), name


def test_zero_and_negative_closes_return_nulls_without_raising(spark):
    bars = make_bars(spark, {"A": [4, 0, 2, -2, -4]})
    result = ta.add_indicators(
        bars, ta.simple_return(), ta.log_return(), ta.rolling_volatility(2)
    )
    assert collect_column(result, "ret") == [None, -1, None, -2, 1]
    assert collect_column(result, "log_ret") == pytest.approx(
        [None, None, None, None, np.log(2)]
    )
    assert collect_column(result, "roll_vol_2") == pytest.approx(
        [None, None, None, None, 4.5**0.5]
    )


def test_each_feature_has_expected_warmup_period(spark):
    bars = make_bars(spark, {"A": random_walk(300, seed=1)})
    result = features.add_features(bars).drop(*bars.columns).toArrow()
    columns_by_warmup = {
        0: "bar_range body_size ema_20 ema_50 ema_200 macd macd_signal macd_hist supertrend",
        1: "ret log_ret",
        10: "roc_10",
        13: "atr_14",
        14: "rsi_14",
        19: "sma_20 bb_mid bb_upper bb_lower roll_mean_20 roll_std_20",
        20: "hist_vol_20 roll_vol_20",
        26: "adx_14",
        49: "sma_50",
    }
    expected = {
        name: null_count
        for null_count, names in columns_by_warmup.items()
        for name in names.split()
    }
    assert {name: result[name].null_count for name in result.column_names} == expected
    assert set(result["supertrend"].to_pylist()) == {"Bullish", "Bearish"}


def test_features_are_independent_of_future_bars_other_symbols_and_row_order(spark):
    closes = random_walk(120, seed=2)
    expected = features.add_features(make_bars(spark, {"A": closes[:80]}))
    mixed_bars = make_bars(spark, {"B": random_walk(90, seed=3), "A": closes}).orderBy(
        rand(1)
    )
    result = features.add_features(mixed_bars).filter(
        f"symbol = 'A' and ts < '{day(80)}'"
    )
    assert_same_rows(result, expected, tolerance=0)


@pytest.mark.parametrize("chain_length", [3, 64])
def test_sliced_features_match_unsliced_for_path_dependent_series(
    spark, request, monkeypatch, chain_length
):
    monkeypatch.setattr(scan, "CHAIN_LENGTH", chain_length)
    closes = {
        "halted after a fall": [*np.linspace(150, 90, 60), *[90.0] * 400],
        "steady climb": (100 + 0.37 * np.arange(400)).tolist(),
        "creeping inside its bands": (100 + 1e-3 * np.arange(400)).tolist(),
        "flat": [5.0] * 200,
        "single": [1.0],
    }
    unsliced = features.add_features(make_bars(spark, closes)).toArrow()
    request.getfixturevalue("sliced")
    assert_same_rows(features.add_features(make_bars(spark, closes)), unsliced)


@pytest.mark.parametrize("slice_rows", [32_768, 300])
def test_sliced_ratios_match_unsliced_when_long_halt_causes_underflow(
    spark, slice_rows
):
    pre_halt_closes = random_walk(300, seed=5)
    bars = make_bars(
        spark, {"A": [*pre_halt_closes, *pre_halt_closes[-1:] * 90_000]}, step_days=0.01
    )

    def compute_ratios(rows_per_slice: int):
        spark.conf.set(SLICE_ROWS_SETTING, str(rows_per_slice))
        try:
            result = ta.add_indicators(bars, ta.rsi(), ta.adx())
            return result.select("ts", "rsi_14", "dx", "adx_14").toArrow()
        finally:
            spark.conf.unset(SLICE_ROWS_SETTING)

    assert_same_rows(compute_ratios(slice_rows), compute_ratios(1_000_000))


def test_sliced_features_rescan_source_once_and_shuffle_short_series_once(
    spark, small_data, sliced, capsys
):
    features.add_features(load(spark, small_data, "price_bars")).explain("formatted")
    plan = capsys.readouterr().out
    short_series_plan = plan[: plan.index("FlatMapCoGroupsInArrow")]
    assert plan.count("price_bars.parquet") == 1
    assert (
        short_series_plan.count(" Exchange"),
        short_series_plan.count("InArrow"),
    ) == (1, 1)


def test_latest_features_match_full_history_computation(spark, either_layout):
    bars = make_bars(spark, {"A": random_walk(200, seed=6), "B": [*[None] * 198, 1, 2]})
    expected = features.add_features(bars).filter(f"ts >= '{day(195)}'")
    assert_same_rows(features.latest_features(bars, 5), expected)


def test_task_retries_do_not_change_results(spark, sliced):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    bars = make_bars(spark, {"A": random_walk(300, seed=4), "B": [1, 2]}).coalesce(2)
    flaky_bars = bars.mapInArrow(fail_on_first_attempt, bars.schema)
    assert_same_rows(features.add_features(flaky_bars), features.add_features(bars))


def test_settings_determine_column_names_and_are_validated(spark):
    settings = FeatureSettings(
        sma_windows=(3,), ema_spans=(4,), rsi_period=5, roc_period=2
    )
    columns = features.feature_set(settings=settings).columns
    assert {"sma_3", "ema_4", "rsi_5", "roc_2"} <= set(columns)
    assert "sma_20" not in columns
    with pytest.raises(ValueError, match="sma_windows"):
        FeatureSettings(sma_windows=(20, 0))


def test_rolling_features_use_supplied_returns(spark):
    schema = "symbol string, ts timestamp_ntz, close double, ret double"
    bars = table(
        spark, schema, [("A", day(i), 10, ret) for i, ret in enumerate([1, 3, NAN])]
    )
    result = features.add_rolling_features(bars, FeatureSettings(rolling_window=2))
    assert collect_column(result, "roll_vol_2") == pytest.approx([None, 2**0.5, None])


def test_supports_custom_series_keys_and_date_typed_time_column(spark):
    schema = "venue string, code int, ts date, close int"
    rows = [
        ("X", code, day(i).date(), 10 * code + i) for code in (1, 2) for i in range(2)
    ]
    result = ta.add_indicators(
        table(spark, schema, rows), ta.ema(3), keys=("venue", "code")
    )
    assert collect_rows(result, "code", "ema_3") == [
        (1, 10),
        (1, 10.5),
        (2, 20),
        (2, 20.5),
    ]


def test_timezone_aware_timestamps_and_nested_columns_pass_through(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    bars = make_bars(session, {"A": [1, 2]}).selectExpr(
        "symbol",
        "timestamp(ts) ts",
        "decimal(close) close",
        "map('k', array(1)) `my.tags`",
    )
    result = ta.add_indicators(bars, ta.ema(3))
    assert collect_column(result, "ema_3") == [1, 1.5]
    assert result.drop("ema_3").orderBy("ts").collect() == bars.orderBy("ts").collect()


def test_all_features_use_one_shuffle_and_one_python_stage(spark, small_data, capsys):
    features.add_features(load(spark, small_data, "price_bars")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("InArrow")) == (
        1,
        1,
        1,
    )


def test_window_indicators_use_no_python_stage(spark, small_data, capsys):
    ta.add_indicators(
        load(spark, small_data, "price_bars"), ta.bollinger_bands()
    ).explain()
    assert "Arrow" not in capsys.readouterr().out


def test_range_query_pushes_down_symbol_and_end_time_filters(spark, small_data, capsys):
    bars = load(spark, small_data, "price_bars")
    march_df = features.select_range_with_warmup(
        bars, ta.ema(5), "2024-03-01", "2024-04-01", ["A"]
    )
    march_df.explain("formatted")
    (pushed_filters,) = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert "EqualTo(symbol,A)" in pushed_filters
    assert "LessThan(ts" in pushed_filters
    assert "GreaterThan" not in pushed_filters
