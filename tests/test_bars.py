"""Tests for trade-to-bar aggregation, resampling, history selection and request serving."""

from datetime import date, datetime

import pytest

from barloom.operators import history, requests
from barloom.operators.bars import bars_at_intervals, resample
from barloom.operators.gaps import missing_trading_days
from tests.builders import NAN, make_bars, collect_column, day, collect_rows, table
from tests.compare import assert_same_rows


@pytest.fixture
def zone_with_clock_changes(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_trades_are_deduplicated_and_ordered_by_id_regardless_of_time_zone(
    spark, zone_with_clock_changes
):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    trades = [(2, 11, 5), (1, 10, None), (2, 11, 5), (3, NAN, 9), (4, None, 9)]
    ticks = table(
        spark, "ticks", [(i, "A", dst_gap_ts, *rest, day(99)) for i, *rest in trades]
    )
    assert collect_rows(bars_at_intervals(ticks).drop("symbol", "high", "low")) == [
        ("1d", datetime(2024, 3, 10), 10, 11, 5, 2),
        ("1h", datetime(2024, 3, 10, 2), 10, 11, 5, 2),
        ("1wk", datetime(2024, 3, 4), 10, 11, 5, 2),
    ]


def test_resample_is_idempotent_except_for_bar_count(spark):
    weekly = resample(make_bars(spark, {"A": range(1, 11)}), "1wk")
    assert collect_rows(weekly, "ts", "open", "close", "bars") == [
        (day(0), 1, 7, 7),
        (day(7), 8, 10, 3),
    ]
    assert_same_rows(resample(weekly, "1wk").drop("bars"), weekly.drop("bars"))
    with pytest.raises(ValueError, match="interval"):
        resample(weekly, "1mo")


def test_lookback_excludes_end_date(spark):
    bars = make_bars(spark, {"A": range(10)})
    assert collect_column(
        history.select_lookback(bars, date(2024, 1, 8), days=3), "close"
    ) == [4, 5, 6]


@pytest.mark.parametrize("count", [2, 1001])
def test_selects_earliest_and_latest_bars_per_symbol(spark, count):
    bars = make_bars(spark, {"A": range(1100), "B": [-1]})
    earliest = history.earliest_bars(bars, count)
    latest = history.latest_bars(bars, count)
    assert collect_column(earliest, "close", "close") == [-1, *range(count)]
    assert collect_column(latest, "close", "close") == [-1, *range(1100 - count, 1100)]


def test_partial_weeks_include_only_requested_days_across_many_requests(spark):
    request_rows = [
        (i, "A", day(2).date(), day(9).date(), "1wk", day(50)) for i in range(300)
    ]
    bars = make_bars(spark, {"A": range(20), "B": range(20)})
    responses = requests.serve_requests(
        table(spark, "fetch_requests", request_rows + request_rows[:5]), bars
    )
    weekly_counts = responses.groupBy("ts", "open", "close", "volume").count()
    assert collect_rows(weekly_counts) == [
        (day(0), 2, 6, 500, 300),
        (day(7), 7, 8, 200, 300),
    ]


def test_request_outcomes_report_status_for_each_failure_type(spark):
    request_rows = [
        (1, "A", None, None, None, day(3.5)),
        (2, "A", day(5).date(), day(2).date(), "1d", day(9)),
        (3, "a", None, None, "1d", day(9)),
        (4, None, None, None, "1h", day(9)),
        (5, "A", None, None, "1D", day(9)),
    ]
    bars = make_bars(spark, {"A": range(7)})
    outcomes = requests.request_outcomes(
        table(spark, "fetch_requests", request_rows + request_rows[:1]), bars
    )
    assert collect_rows(
        outcomes, "request_id", "attempts", "status", "source_bars"
    ) == [
        (1, 2, "ok", 3),
        (2, 1, "no_data", 0),
        (3, 1, "unknown_symbol", 0),
        (4, 1, "unknown_symbol", 0),
        (5, 1, "bad_interval", 7),
    ]


def test_bars_on_closed_days_or_outside_calendar_bound_gaps_without_splitting_them(
    spark,
):
    trading_days = [("V", day(offset).date()) for offset in (3, 4, 4, 7, 8, 9, 10)]
    closes = [1 if offset in (0, 5, 8, 20) else None for offset in range(21)]
    gaps = missing_trading_days(
        make_bars(spark, {"A": closes, "unlisted": closes}),
        table(spark, "symbol string, venue string", [("A", "V")]),
        table(spark, "trading_days", trading_days),
    )
    assert collect_rows(gaps) == [
        ("A", day(3).date(), day(7).date(), 3),
        ("A", day(9).date(), day(10).date(), 2),
    ]
