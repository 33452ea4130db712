"""Summary metrics per series: return distribution, price extremes and overall trend.

The `*_metrics` functions return named aggregates over bars with `ret` and `bar_range`, so that
any combination of them can be computed in a single aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    inline,
    isnotnull,
    kurtosis,
    lit,
    max_by,
    min_by,
    percentile_approx,
    skewness,
    sqrt,
    struct,
    try_divide,
    when,
)

from barloom.functions.numeric import annualize_volatility, sample_variance, varies
from barloom.operators import indicators as ta
from barloom.operators.profiling import SKETCH_ACCURACY
from barloom.operators.returns import return_series, with_returns
from barloom.plans.quantiles import aggregate_with_quantiles
from barloom.plans.series import Series
from barloom.schema import SYMBOL, Keys
from barloom.settings import PERIODS_PER_YEAR, TREND_THRESHOLD_PCT

Metrics = Mapping[str, Column]

# Labels for a series' overall trend.
UPTREND = "Uptrend"
DOWNTREND = "Downtrend"
SIDEWAYS = "Sideways / Range-bound"


def return_metrics(periods_per_year: int = PERIODS_PER_YEAR) -> dict[str, Column]:
    """Build aggregates that describe the return distribution.

    These are the count, mean, min/max, sample dispersion, and population skewness and excess
    kurtosis.
    """
    variance = sample_variance("ret")
    return {
        "n": count("ret"),
        "mean_return": avg("ret"),
        "max_return": F.max("ret"),
        "min_return": F.min("ret"),
        "std_dev": sqrt(variance),
        "variance": variance,
        "annual_vol_pct": annualize_volatility(sqrt(variance), periods_per_year) * 100,
        "skewness": when(varies("ret"), skewness("ret")),
        "kurtosis": when(varies("ret"), kurtosis("ret")),
    }


def market_metrics() -> dict[str, Column]:
    """Build aggregates for min/max close, mean range, and min/max return with its earliest `ts`."""
    ret = col("ret")
    return {
        "highest_close": F.max("close"),
        "lowest_close": F.min("close"),
        "avg_range": avg("bar_range"),
        "largest_gain": F.max(ret),
        "largest_gain_ts": F.min(when(ret.isNotNull(), struct(-ret, "ts")))["ts"],
        "largest_loss": F.min(ret),
        "largest_loss_ts": F.min(when(ret.isNotNull(), struct(ret, "ts")))["ts"],
    }


def trend_metrics(threshold_pct: float = TREND_THRESHOLD_PCT) -> dict[str, Column]:
    """Build aggregates for the time range, first-to-last close change and trend label."""
    first_close = min_by("close", "ts")
    last_close = max_by("close", "ts")
    change_pct = try_divide(last_close - first_close, first_close) * 100
    trend = (
        when(change_pct > threshold_pct, UPTREND)
        .when(change_pct < -threshold_pct, DOWNTREND)
        .when(change_pct.isNotNull(), SIDEWAYS)
    )
    return {
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "bars": count("*"),
        "first_close": first_close,
        "latest_close": last_close,
        "change_pct": change_pct,
        "trend": trend,
    }


def summarize(df: DataFrame, metrics: Metrics, keys: Keys = SYMBOL) -> DataFrame:
    """Aggregate to one row per series with the given metrics."""
    return df.groupBy(*keys).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def summarize_with_median(returns: Series, metrics: Metrics) -> DataFrame:
    """Aggregate to one row per series with the given metrics and the exact `median_return`."""
    return aggregate_with_quantiles(returns, "ret", {"median_return": 0.5}, metrics)


def return_stats(
    bars: DataFrame, keys: Keys = SYMBOL, periods_per_year: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Compute descriptive statistics for each series' returns."""
    metrics = return_metrics(periods_per_year)
    count_col, mean_col, *other_cols = metrics
    stats = summarize_with_median(return_series(bars, keys), metrics)
    return stats.select(*keys, count_col, mean_col, "median_return", *other_cols)


def market_stats(bars: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Compute each series' min/max close and return. `largest_loss` is > 0 if it only rises."""
    return summarize(with_returns(bars, keys), market_metrics(), keys)


def overall_trend(
    bars: DataFrame, keys: Keys = SYMBOL, threshold_pct: float = TREND_THRESHOLD_PCT
) -> DataFrame:
    """Classify each series as an uptrend or downtrend, or sideways if within the threshold."""
    return summarize(bars, trend_metrics(threshold_pct), keys)


def return_summary(bars: DataFrame, window: int = 20, keys: Keys = SYMBOL) -> DataFrame:
    """Summarize each series' returns, including the volatility over its last `window` bars."""
    volatility = ta.rolling_volatility(window, returns="ret")
    (vol_col,) = volatility.columns
    available = return_metrics() | market_metrics()
    selected = ("n", "mean_return", "largest_gain", "largest_gain_ts", "avg_range")
    metrics = {name: available[name] for name in selected} | {
        vol_col: max_by(vol_col, "ts")
    }
    return summarize(
        ta.compute(return_series(bars, keys), volatility).rows, metrics, keys
    )


def approx_return_quantiles(
    bars: DataFrame,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    keys: Keys = SYMBOL,
) -> DataFrame:
    """Estimate return quantiles per series with a mergeable sketch; each is an observed return."""
    returns = with_returns(bars, keys).filter(isnotnull("ret"))
    quantiles = percentile_approx(
        "ret", [percent / 100 for percent in percents], SKETCH_ACCURACY
    )
    summary = summarize(returns, {"n": count("*"), "quantile": quantiles}, keys)
    pairs = arrays_zip(lit(list(percents)).alias("percent"), "quantile")
    return summary.select(*keys, "n", inline(pairs)).select(
        *keys, "percent", "n", "quantile"
    )
