"""Detect trend regimes, stale prices, band breaches, drawdowns and outlier returns."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    year,
)

from barloom.functions import prices
from barloom.functions.numeric import (
    NOISE_TOLERANCE,
    relative_change,
    rolling_deviation,
    rolling_mean,
)
from barloom.operators import indicators as ta
from barloom.operators.features import trend_features
from barloom.plans import measures
from barloom.plans.runs import label_runs
from barloom.plans.series import Measures, Series
from barloom.schema import SYMBOL, Keys
from barloom.settings import (
    DEFAULT_FEATURES,
    RSI_OVERBOUGHT,
    RSI_OVERSOLD,
    FeatureSettings,
)

# Returns with a standard deviation below this threshold are treated as constant.
_MIN_DEVIATION = 1e-9


def stale_price_runs(
    bars: DataFrame, min_bars: int = 5, keys: Keys = SYMBOL
) -> DataFrame:
    """Find runs of bars with the same close, such as those from trading halts or forward fills."""
    volume_measures = {"zero_volume_bars": measures.count(col("volume") == 0)}
    runs = label_runs(
        Series.of(bars, keys), "close", _run_span_measures() | volume_measures, min_bars
    )
    return runs.select(*keys, *_run_span_measures(), "close", *volume_measures)


def supertrend_spells(
    bars: DataFrame, settings: FeatureSettings = DEFAULT_FEATURES, keys: Keys = SYMBOL
) -> DataFrame:
    """Split each series into Bullish and Bearish runs, with their price change and mean ADX."""
    series = Series.of(bars.select(*keys, "ts", "high", "low", "close"), keys)
    adx = col(f"adx_{settings.adx_period}")
    trend_measures = {
        "first_close": measures.first_non_null("close"),
        "last_close": measures.last_non_null("close"),
        "adx_sum": measures.total(adx),
        "adx_bars": measures.count(adx.isNotNull()),
    }
    labelled_series = ta.compute(series, *trend_features(settings))
    return label_runs(
        labelled_series, "supertrend", _run_span_measures() | trend_measures
    ).select(
        *keys,
        "start_ts",
        "end_ts",
        "supertrend",
        "bars",
        (relative_change("last_close", "first_close") * 100).alias("change_pct"),
        try_divide("adx_sum", "adx_bars").alias("mean_adx"),
        "is_current",
    )


def rsi_zone_episodes(
    bars: DataFrame,
    period: int = 14,
    oversold: float = RSI_OVERSOLD,
    overbought: float = RSI_OVERBOUGHT,
    keys: Keys = SYMBOL,
) -> DataFrame:
    """Find runs of bars where the relative strength index stayed overbought or oversold."""
    rsi_column = f"rsi_{period}"
    closes = Series.of(bars.select(*keys, "ts", "close"), keys)
    series = ta.compute(closes, ta.rsi(period).only(rsi_column))
    zone = when(col(rsi_column) > overbought, "overbought").when(
        col(rsi_column) < oversold, "oversold"
    )
    rsi_measures = {
        "highest": measures.maximum(rsi_column),
        "lowest": measures.minimum(rsi_column),
    }
    labelled_series = series.with_rows(series.rows.withColumn("zone", zone))
    extreme_rsi = when(col("zone") == "overbought", col("highest")).otherwise(
        col("lowest")
    )
    return (
        label_runs(labelled_series, "zone", _run_span_measures() | rsi_measures)
        .filter(isnotnull("zone"))
        .withColumn("extreme_rsi", extreme_rsi)
        .select(
            *keys, "start_ts", "end_ts", "zone", "bars", "extreme_rsi", "is_current"
        )
    )


def band_breach_rates(
    bars: DataFrame, period: int = 20, width: float = 2.0, keys: Keys = SYMBOL
) -> DataFrame:
    """Compute the count and rate of closes outside the Bollinger bands, per series and year."""
    close = col("close")
    return (
        ta.add_indicators(bars, ta.bollinger_bands(period, width), keys=keys)
        .filter(isnotnull("bb_mid"))
        .groupBy(*keys, year("ts").alias("year"))
        .agg(
            count("*").alias("bars"),
            count_if(close - col("bb_upper") > NOISE_TOLERANCE).alias("above"),
            count_if(col("bb_lower") - close > NOISE_TOLERANCE).alias("below"),
        )
        .withColumn("breach_rate", expr("(above + below) / bars"))
    )


def max_drawdown(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Return each series' maximum drawdown from a positive peak, with peak, trough and recovery.

    Bars are grouped by their preceding peak. A group ends with the bar that recovers to that
    peak, so one aggregation finds every trough together with its recovery.
    """
    running_peak = measures.maximum(struct("close", "ts"))
    rows = Series.of(bars, keys).accumulate(before={"peak": running_peak}).rows
    close = col("close")
    peak_close = col("peak.close")
    drawdown = when(peak_close > 0, relative_change(close, peak_close))
    drawdowns_df = rows.groupBy(*keys, "peak").agg(
        F.min(when(drawdown < 0, struct(drawdown.alias("depth"), "ts"))).alias(
            "trough"
        ),
        F.min(when(close >= peak_close, col("ts"))).alias("recovery_ts"),
    )
    worst_drawdown = min_by(struct("peak", "trough", "recovery_ts"), "trough")
    return drawdowns_df.groupBy(*keys).agg(
        coalesce(worst_drawdown["trough"]["depth"], lit(0.0)).alias("max_drawdown"),
        worst_drawdown["peak"]["close"].alias("peak_close"),
        worst_drawdown["peak"]["ts"].alias("peak_ts"),
        worst_drawdown["trough"]["ts"].alias("trough_ts"),
        worst_drawdown["recovery_ts"].alias("recovery_ts"),
    )


def unusual_moves(
    bars: DataFrame, period: int = 20, threshold: float = 4.0, keys: Keys = SYMBOL
) -> DataFrame:
    """Find returns whose absolute z-score over the prior `period` returns exceeds `threshold`."""

    def build_return_stats(window: WindowSpec) -> dict[str, Column]:
        previous_return = relative_change(
            prices.previous_close(window), lag("close", 2).over(window)
        )
        return {
            "ret": prices.simple_return(window),
            "prior_mean": rolling_mean(previous_return, period, window),
            "prior_std": rolling_deviation(previous_return, period, window),
        }

    return (
        Series.of(bars.select(*keys, "ts", "close"), keys)
        .look_back(period + 1, build_return_stats)
        .rows.filter(col("prior_std") >= _MIN_DEVIATION)
        .withColumn("z_score", try_divide(col("ret") - col("prior_mean"), "prior_std"))
        .filter(F.abs("z_score") > threshold)
        .select(*keys, "ts", "ret", "prior_mean", "prior_std", "z_score")
    )


def _run_span_measures() -> Measures:
    return {
        "start_ts": measures.minimum("ts"),
        "end_ts": measures.maximum("ts"),
        "bars": measures.count(),
    }
