"""Queries that compute technical indicators on the stored bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.publish import publish_features
from barloom.operators import features
from barloom.operators import indicators as ta
from barloom.operators.bars import bars_from_ticks
from barloom.plans.scratch import scratch_path
from barloom.plans.series import Series
from barloom.plans.slicing import SliceLayout
from barloom.schema import BAR_KEY, OHLCV, SYMBOL
from barloom.sources.tables import load, table_path

_CLOSE_COLUMNS = ("close",)
_HLC_COLUMNS = ("high", "low", "close")


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all 24 features to every stored bar and save the feature table."""
    return publish_features(
        spark, table_path(data_dir, "price_bars"), scratch_path(spark, "features")
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log returns, rate of change, range, candle body and midpoint."""
    returns = ta.simple_return(), ta.log_return(), ta.rate_of_change()
    return _compute_on_stored_bars(spark, data_dir, OHLCV, *returns, ta.bar_shape())


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMAs over 20 and 50 bars, and EMAs with spans of 20, 50 and 200."""
    return _compute_on_stored_bars(
        spark, data_dir, _CLOSE_COLUMNS, *features.average_features()
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and its underlying gains and losses."""
    return _compute_on_stored_bars(spark, data_dir, _CLOSE_COLUMNS, ta.rsi())


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal and histogram."""
    return _compute_on_stored_bars(spark, data_dir, _CLOSE_COLUMNS, ta.macd())


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and its 14-bar average."""
    return _compute_on_stored_bars(spark, data_dir, _HLC_COLUMNS, ta.atr())


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bands two standard deviations above and below the 20-bar mean close."""
    return _compute_on_stored_bars(
        spark, data_dir, _CLOSE_COLUMNS, ta.bollinger_bands()
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar mean and standard deviation of the close, and two return volatilities."""
    indicators = *features.rolling_features(), ta.historical_volatility()
    return _compute_on_stored_bars(spark, data_dir, _CLOSE_COLUMNS, *indicators)


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directional movement, directional indicators and the average directional index."""
    return _compute_on_stored_bars(spark, data_dir, _HLC_COLUMNS, ta.adx())


def supertrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SuperTrend trailing bands and the Bullish or Bearish label."""
    return _compute_on_stored_bars(spark, data_dir, _HLC_COLUMNS, ta.supertrend())


def momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the momentum features: RSI, MACD and rate of change."""
    return _compute_on_stored_bars(
        spark, data_dir, _CLOSE_COLUMNS, *features.momentum_features()
    )


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility features: ATR, Bollinger bands and historical volatility."""
    return _compute_on_stored_bars(
        spark, data_dir, _HLC_COLUMNS, *features.volatility_features()
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend features: ADX and the SuperTrend label."""
    return _compute_on_stored_bars(
        spark, data_dir, _HLC_COLUMNS, *features.trend_features()
    )


def wilder_smooth(
    spark: SparkSession, data_dir: str, column: str = "adj_close", period: int = 14
) -> DataFrame:
    """Apply Wilder smoothing to a column that may have missing values."""
    bars = load(spark, data_dir, "price_bars").select(*BAR_KEY, column)
    return ta.wilder_smooth(bars, column, period).drop(column)


def indicator_period_sweep(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (10, 50, 200)
) -> DataFrame:
    """Compute the main indicators for each of the given periods."""
    return ta.period_sweep(load(spark, data_dir, "price_bars"), periods)


def history_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-07-01",
    end: str = "2024-12-02",
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the bars in a date range, with SMA(50) and EMA(200) warmed up on all earlier bars."""
    bars = load(spark, data_dir, "price_bars").select(*BAR_KEY, *OHLCV)
    averages = ta.combine_indicators([ta.sma(50), ta.ema(200)])
    return features.select_range_with_warmup(bars, averages, start, end, symbols)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's first five and last ten bars with the key indicators."""
    feature_names = (
        "sma_20",
        "ema_20",
        "rsi_14",
        "macd",
        "atr_14",
        "adx_14",
        "supertrend",
    )
    bars = load(spark, data_dir, "price_bars").select(*BAR_KEY, *_HLC_COLUMNS)
    preview = features.preview(bars, features.feature_set(feature_names))
    return preview.select("symbol", "edge", "ts", "bar_no", "close", *feature_names)


def ticks_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into hourly bars and compute their indicators."""
    feature_names = (
        "ret",
        "sma_20",
        "ema_20",
        "rsi_14",
        "macd",
        "atr_14",
        "hist_vol_20",
        "supertrend",
    )
    bars = bars_from_ticks(load(spark, data_dir, "ticks"), "1h").select(
        *BAR_KEY, *_HLC_COLUMNS, "volume"
    )
    # A symbol has at most one bar per hour regardless of trade count, so no slicing is needed.
    hourly = ta.compute(
        Series.laid_out(bars, SliceLayout(SYMBOL)), features.feature_set(feature_names)
    )
    return hourly.rows.select(*BAR_KEY, "close", "volume", *feature_names)


def weekly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar's close with the close, EMA and RSI of the latest completed week."""
    closes = load(spark, data_dir, "price_bars").select(*BAR_KEY, "close")
    return features.add_weekly_context(
        closes, ta.combine_indicators([ta.ema(20), ta.rsi().only("rsi_14")])
    )


def _compute_on_stored_bars(
    spark: SparkSession,
    data_dir: str,
    input_columns: Sequence[str],
    *indicators: ta.Indicator
) -> DataFrame:
    bars = load(spark, data_dir, "price_bars").select(*BAR_KEY, *input_columns)
    return ta.add_indicators(bars, *indicators).drop(*input_columns)
