"""Queries that fit descriptive models to the stored price history."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import (
    anomalies,
    factors,
    garch,
    macro_factors,
    neighbors,
    regimes,
    seasonal_clusters,
    trends,
)
from barloom.sources.tables import load


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear trend to each symbol's full price history."""
    return trends.fit_price_trend(load(spark, data_dir, "price_bars"))


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's history into up to five segments at trend change points."""
    return trends.trend_change_points(load(spark, data_dir, "price_bars"))


def macro_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's daily returns jointly on changes in the three macro series."""
    bars = load(spark, data_dir, "price_bars")
    macro = load(spark, data_dir, "macro_series")
    return macro_factors.fit_macro_factor_model(bars, macro)


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH per symbol to estimate the strength and persistence of volatility clustering."""
    return garch.garch_fit(load(spark, data_dir, "price_bars"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with its volatility regime: calm, normal or turbulent."""
    return regimes.volatility_regimes(load(spark, data_dir, "price_bars"))


def seasonality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into up to six clusters by monthly seasonality."""
    return seasonal_clusters.seasonality_clusters(load(spark, data_dir, "price_bars"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three common factors that explain the most variance in daily returns."""
    return factors.return_factors(load(spark, data_dir, "price_bars"))


def approx_similar_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbors by monthly returns, market-wide."""
    return neighbors.similar_instruments(load(spark, data_dir, "price_bars"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bar."""
    return anomalies.score_anomalies(load(spark, data_dir, "price_bars"))
