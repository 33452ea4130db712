"""Queries that compare symbols with each other and with the macro series."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import macro, market, peers, renames, risk
from barloom.sources.tables import load


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count symbols advancing, declining and above their moving average, by day and asset class."""
    return market.market_breadth(*_load_bars_and_table(spark, data_dir, "instruments"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.top_movers(*_load_bars_and_table(spark, data_dir, "instruments"))


def seasonality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily returns by asset class and month, with all subtotals."""
    return market.seasonality_rollup(
        *_load_bars_and_table(spark, data_dir, "instruments")
    )


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by volatility within each asset class and year."""
    return market.volatility_ranking(
        *_load_bars_and_table(spark, data_dir, "instruments")
    )


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's five most correlated peers."""
    return peers.top_correlated_peers(
        *_load_bars_and_table(spark, data_dir, "instruments")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into connected components of strongly correlated peers."""
    return peers.correlation_clusters(
        *_load_bars_and_table(spark, data_dir, "instruments")
    )


def stitch_renamed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each instrument's history across symbol changes into a single series."""
    return renames.stitch_history(*_load_bars_and_table(spark, data_dir, "instruments"))


def macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each symbol with each macro series."""
    return macro.macro_correlation(
        *_load_bars_and_table(spark, data_dir, "macro_series")
    )


def rolling_macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling 60-day correlation and beta against each macro series."""
    return macro.rolling_macro_correlation(
        *_load_bars_and_table(spark, data_dir, "macro_series")
    )


def _load_bars_and_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "price_bars"), load(spark, data_dir, table_name)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily VaR and expected shortfall over the trailing trading year."""
    return risk.value_at_risk(load(spark, data_dir, "price_bars"))
