"""Statistics, seasonality and episode queries over each symbol's stored price history."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import analysis, clipping, episodes, seasonality, statistics
from barloom.operators.returns import with_adjusted_returns
from barloom.sources.tables import load


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine return, market and seasonal (year, month, weekday) statistics in long format."""
    return analysis.build_analysis_table(load(spark, data_dir, "price_bars")).drop(
        "position"
    )


def return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each symbol's return distribution."""
    return statistics.return_stats(load(spark, data_dir, "price_bars"))


def market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min and max close, mean range, and the largest gain and loss with their timestamps."""
    return statistics.market_stats(load(spark, data_dir, "price_bars"))


def overall_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's date range and overall trend (up, down or sideways)."""
    return statistics.overall_trend(load(spark, data_dir, "price_bars"))


def adjusted_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns computed from the adjusted close instead of the close."""
    return statistics.return_summary(
        with_adjusted_returns(load(spark, data_dir, "price_bars"))
    )


def clipped_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of returns after sigma clipping to convergence."""
    return clipping.clipped_return_stats(load(spark, data_dir, "price_bars"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, quartiles and tail quantiles of each symbol's returns."""
    return statistics.approx_return_quantiles(load(spark, data_dir, "price_bars"))


def calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean returns by year, month, weekday and hour."""
    return seasonality.calendar_returns(load(spark, data_dir, "price_bars"))


def best_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the calendar months with the highest and lowest mean return."""
    return seasonality.best_worst_month(load(spark, data_dir, "price_bars"))


def monthly_compound_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compounded return for each month, including months with no bars."""
    return seasonality.monthly_compound_returns(load(spark, data_dir, "price_bars"))


def supertrend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each symbol's history into Bullish and Bearish Supertrend regimes."""
    return episodes.supertrend_spells(load(spark, data_dir, "price_bars"))


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overbought (RSI above 70) and oversold (RSI below 30) episodes."""
    return episodes.rsi_zone_episodes(load(spark, data_dir, "price_bars"))


def band_breach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of closes outside the Bollinger bands, per symbol and year."""
    return episodes.band_breach_rates(load(spark, data_dir, "price_bars"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown."""
    return episodes.max_drawdown(load(spark, data_dir, "price_bars"))


def unusual_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier returns using a rolling z-score per symbol."""
    return episodes.unusual_moves(load(spark, data_dir, "price_bars"))
