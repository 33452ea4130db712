"""Test statistics and report formatting on small series, and sketches against exact values."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barloom.functions.text import format_decimal
from barloom.operators import episodes, profiling, statistics
from barloom.operators.clipping import clipped_return_stats
from barloom.operators.returns import with_returns
from barloom.schema import BAR_VALUES
from barloom.sources.tables import load
from tests.builders import NAN, make_bars, collect_column, day, collect_rows, table


def make_bars_with_returns(spark, returns):
    schema = (
        "symbol string, ts timestamp_ntz, close double, ret double, bar_range double"
    )
    rows = [
        (s, day(i), 1.0, r, 3.0)
        for s, values in returns.items()
        for i, r in enumerate(values)
    ]
    return table(spark, schema, rows)


def assert_rank_is_close(values, estimate, probability):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - probability * len(values)).min() <= 0.002 * len(values) + 1


def test_return_stats_use_sample_stddev_and_population_skewness_and_kurtosis(spark):
    returns = {"a": [1, 2, NAN, 4, 9], "b": [0.1] * 7, "c": [5], "d": [None]}
    stats = statistics.return_stats(
        make_bars_with_returns(spark, returns).repartition(3)
    )
    actual = collect_rows(
        stats, "symbol", "n", "median_return", "std_dev", "skewness", "kurtosis"
    )
    assert actual[0] == pytest.approx(("a", 4, 3, 3.559026, 0.768417, -1))
    assert actual[1:] == [
        ("b", 7, 0.1, 0, None, None),
        ("c", 1, 5, None, None, None),
        ("d", 0, None, None, None, None),
    ]


def test_return_summary_accepts_bars_with_or_without_returns_and_ranges(spark):
    precomputed = statistics.return_summary(
        make_bars_with_returns(spark, {"A": [0.5, 0.5]}), window=2
    )
    derived = statistics.return_summary(make_bars(spark, {"A": [1, 2, 4]}), window=2)
    assert collect_rows(precomputed) == [("A", 2, 0.5, 0.5, day(0), 3, 0)]
    assert collect_rows(derived) == [("A", 2, 1, 1, day(1), 2, 0)]


def test_largest_gain_and_loss_break_ties_by_earliest_timestamp(spark):
    stats = statistics.market_stats(make_bars(spark, {"A": [1, 2, 1, 2, 1], "B": [3]}))
    actual = collect_rows(stats, "symbol", "largest_gain_ts", "largest_loss_ts")
    assert actual == [("A", day(1), day(2)), ("B", None, None)]


def test_exactly_five_percent_change_is_classified_as_sideways(spark):
    closes = {
        "a": [100, 106],
        "b": [100, 105],
        "c": [100, 95],
        "d": [100, 94],
        "e": [0, 1],
    }
    trends = collect_column(
        statistics.overall_trend(make_bars(spark, closes)), "trend", "symbol"
    )
    sideways = [statistics.SIDEWAYS] * 2
    assert trends == [statistics.UPTREND, *sideways, statistics.DOWNTREND, None]


def test_drawdown_starts_at_latest_tied_peak(spark):
    closes = {
        "a": [10, 8, 10, 5, 5, 9, 10, 12],
        "b": [1, 2, 3],
        "c": [-1, -5],
        "d": [2, -2],
    }
    assert collect_rows(episodes.max_drawdown(make_bars(spark, closes))) == [
        ("a", -0.5, 10, day(2), day(3), day(6)),
        ("b", 0, None, None, None, None),
        ("c", 0, None, None, None, None),
        ("d", -2, 2, day(0), day(1), None),
    ]


def test_sigma_clipping_matches_numpy_reference(spark, either_layout):
    rng = np.random.default_rng(4)
    returns = {
        "a": (rng.standard_cauchy(1500) ** 3).tolist(),
        "b": [0.0] * 90 + [1.0],
        "c": [0.3],
    }
    actual = collect_rows(clipped_return_stats(make_bars_with_returns(spark, returns)))
    for row, (symbol, values) in zip(actual, returns.items(), strict=True):
        sample, iterations = np.array(values), 0
        while np.ptp(sample) > 0 and np.any(
            is_outlier := abs(sample - sample.mean()) > 3 * sample.std(ddof=1)
        ):
            sample = sample[~is_outlier]
            iterations = iterations + 1
        std_dev = sample.std(ddof=1) if len(sample) > 1 else None
        assert row == pytest.approx(
            (symbol, len(values), len(sample), iterations, sample.mean(), std_dev)
        )


def test_format_decimal_rounds_half_away_from_zero(spark):
    cases = {
        2.675: "$2.68",
        -3.195: "$-3.20",
        -0.001: "$0.00",
        1234.5: "$1234.50",
        None: "n/a",
    }
    cases[1e30] = f"${10**30}.00"
    numbers = table(spark, "x double", [(x,) for x in cases])
    assert (
        dict(numbers.select("x", format_decimal(col("x"), 2, prefix="$")).collect())
        == cases
    )


def test_approx_return_quantiles_are_observed_values_within_rank_tolerance(
    spark, medium_data
):
    bars = load(spark, medium_data, "price_bars")
    returns_pdf = with_returns(bars).select("symbol", "ret").dropna().toPandas()
    returns = returns_pdf.groupby("symbol")["ret"]
    actual = statistics.approx_return_quantiles(bars).collect()
    assert len(actual) == 7 * returns.ngroups
    for symbol, percent, count, quantile in actual:
        assert count == len(returns.get_group(symbol))
        assert_rank_is_close(returns.get_group(symbol), quantile, percent / 100)


def test_approx_profile_is_close_to_exact_profile(spark, medium_data):
    raw_df = load(spark, medium_data, "raw_bars").withColumn("empty", lit(NAN))
    raw_pdf = raw_df.toPandas()
    actual = {
        row[0]: row
        for row in profiling.approx_profile(raw_df, (*BAR_VALUES, "empty")).collect()
    }
    assert tuple(actual["empty"]) == ("empty", 0, 0, None, None, None, None, None)
    for name in BAR_VALUES:
        row, values = actual[name], raw_pdf[name].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.05)
        for quartile, probability in profiling.QUARTILES.items():
            assert_rank_is_close(values, row[quartile], probability)
