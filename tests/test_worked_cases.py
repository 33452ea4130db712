"""Test market-wide and multi-timeframe views against small, hand-calculated examples."""

import pytest

from barloom.operators import dates, market
from barloom.operators import indicators as ta
from barloom.operators.episodes import unusual_moves
from barloom.operators.features import add_weekly_context
from barloom.operators.macro import rolling_macro_correlation
from barloom.operators.risk import value_at_risk
from tests.builders import make_bars, collect_column, day, collect_rows, table


@pytest.fixture
def catalog(spark):
    rows = [("a", "Alpha", " Fund "), ("b", "Beta", "fund")]
    return table(spark, "symbol string, title string, asset_class string", rows)


def test_top_movers_rank_by_magnitude_then_symbol_and_exclude_unchanged(spark, catalog):
    closes = {"b": [4, 6], "a": [2, 3], "c": [4, 5], "flat": [1, 1], "down": [4, 1]}
    actual = market.top_movers(make_bars(spark, closes), catalog, count=2)
    assert collect_rows(actual.drop("trade_date")) == [
        ("gain", 1, "a", "Alpha", 0.5),
        ("gain", 2, "b", "Beta", 0.5),
        ("loss", 1, "down", None, -0.75),
    ]


def test_seasonality_rollup_weights_by_day_and_counts_distinct_symbols(spark, catalog):
    bars = make_bars(
        spark, {"a": [4, 8, 4], "b": [4, 5], "unlisted": [4, 3]}, step_days=31
    )
    assert collect_rows(market.seasonality_rollup(bars, catalog)) == [
        ("class", "fund", 0, 2, 3, 0.25, 2 / 3),
        ("class", "fund", 2, 2, 2, 0.625, 1),
        ("class", "fund", 3, 1, 1, -0.5, 0),
        ("class", "unknown", 0, 1, 1, -0.25, 0),
        ("class", "unknown", 2, 1, 1, -0.25, 0),
        ("market", "all", 0, 3, 4, 0.125, 0.5),
        ("market", "all", 2, 3, 3, 1 / 3, 2 / 3),
        ("market", "all", 3, 1, 1, -0.5, 0),
    ]


def test_weekly_context_uses_last_completed_week_with_bars(spark):
    bars = make_bars(spark, {"A": [1, 2, 3, 4, None, None, 7]}, step_days=3.5)
    actual = add_weekly_context(bars, ta.ema(3))
    assert collect_column(actual, "week_close") == [None, None, 2, 2, 4]
    assert collect_column(actual, "week_ema_3") == [None, None, 2, 2, 3]


def test_unusual_moves_are_scored_against_preceding_returns(spark):
    actual = unusual_moves(make_bars(spark, {"A": [1, 1, 2, 6, 42, 42]}), period=3)
    # The returns are 0, 1, 2, 6 and 0.
    assert collect_rows(actual.drop("symbol")) == [(day(4), 6, 1, 1, 5)]


def test_rolling_correlation_and_beta_over_three_days(spark):
    yields = [
        ("real_yield", day(i).date(), level, day(i))
        for i, level in enumerate([0, 1, 3, 6])
    ]
    bars = make_bars(spark, {"A": [1, 2, 8, 24]})
    actual = rolling_macro_correlation(
        bars, table(spark, "macro_series", yields), days=3
    )
    # Returns (1, 3, 2) and yield changes (1, 2, 3) have covariance 1/3; both variances are 2/3.
    assert collect_rows(actual, "correlation", "beta") == [pytest.approx((0.5, 0.5))]


def test_value_at_risk_uses_only_preceding_days(spark):
    actual = value_at_risk(
        make_bars(spark, {"A": [64, 32, 24, 48, 48, 36, 9]}), days=4, tail_share=0.3
    )
    # The returns are -0.5, -0.25, 1, 0, -0.25 and -0.75; each window's tail is the worst 2 of 4.
    assert collect_rows(
        actual, "ret", "value_at_risk", "expected_shortfall", "breach"
    ) == [
        (-0.75, 0.25, 0.25, True),
        (-0.25, 0.25, 0.375, False),
    ]


def test_date_format_is_inferred_from_first_parseable_date(spark):
    date_strings = {
        "doubt": ["n/a", "01/02/2024", "13/01/2024"],
        "dotted": [" 13.01.2024 06:00:00 ", "02.01.2024", "2024-01-03"],
        "alike": ["01/01/2024"],
        "none": ["1/2/2024", "31/02/2024"],
    }
    rows = [(symbol, text) for symbol, texts in date_strings.items() for text in texts]
    raw_df = table(
        spark,
        "seq int, symbol string, date_text string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    inferred = dates.infer_date_layouts(raw_df)
    assert collect_column(inferred, "ts", "seq") == [
        None,
        day(1),
        None,
        day(12.25),
        day(1),
        None,
        day(0),
        None,
        None,
    ]
    assert collect_rows(dates.layout_summary(inferred)) == [
        ("alike", "MM/dd/yyyy", False, 1, 0),
        ("dotted", "dd.MM.yyyy", False, 3, 1),
        ("doubt", "MM/dd/yyyy", True, 3, 2),
        ("none", None, False, 2, 2),
    ]
