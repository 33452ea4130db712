"""Volatility regime classification (calm, normal, turbulent), fitted across all symbols."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, width_bucket

from barloom.functions.numeric import clamp
from barloom.operators import indicators as ta
from barloom.plans import measures
from barloom.plans.scratch import materialize
from barloom.plans.series import Series
from barloom.schema import SYMBOL, Keys

REGIMES = ("calm", "normal", "turbulent")

_MIN_VOLATILITY = 1e-6
_HISTOGRAM_BINS = 1024


def volatility_regimes(
    bars: DataFrame, window: int = 20, keys: Keys = SYMBOL
) -> DataFrame:
    """Assign each bar a regime using the nearest of three centroids fitted to `excess` volatility.

    `excess` is the log volatility minus its mean for the series, clamped to [-1, 1] so that bad
    prices cannot form their own cluster.
    """
    volatility = col(f"hist_vol_{window}")
    closes = Series.of(bars.select(*keys, "ts", "close"), keys)
    series = ta.compute(closes, ta.historical_volatility(window))
    series = series.with_rows(
        series.rows.filter(volatility > _MIN_VOLATILITY)
    ).accumulate(
        overall={"total": measures.total(log(volatility)), "bars": measures.count()}
    )
    excess = clamp(log(volatility) - col("total") / col("bars"), -1.0, 1.0)
    df = materialize(series.rows.select(*keys, "ts", excess.alias("excess")), "excess")

    centroids = _fit_centroids(df)
    nearest_idx = lit(0)
    for lower, upper in zip(centroids, centroids[1:]):
        nearest_idx += (col("excess") > (lower + upper) / 2).cast("int")
    names = {1: REGIMES[1:2], 2: REGIMES[::2], 3: REGIMES}[len(centroids)]
    labels = {
        "regime": lit(list(names))[nearest_idx],
        "centre": lit(centroids)[nearest_idx],
    }
    return df.withColumns(labels)


def _fit_centroids(df: DataFrame) -> list[float]:
    """Fit 1-D k-means (k=3) by exhaustive search over a fine histogram instead of iterating."""
    low, high = df.agg(F.min("excess"), F.max("excess")).first()
    if low == high:
        return [low or 0.0]
    bucket = width_bucket("excess", lit(low), lit(high), _HISTOGRAM_BINS).alias(
        "bucket"
    )
    histogram = (
        df.groupBy(bucket).agg(count("*"), F.sum("excess")).toArrow().sort_by("bucket")
    )
    counts = histogram[1].to_numpy()
    sums = histogram[2].to_numpy()
    if len(counts) <= len(REGIMES):
        return (sums / counts).tolist()
    first_split, second_split = np.array(np.triu_indices(len(counts) - 1, k=1)) + 1
    edges = np.array(
        [
            np.zeros_like(first_split),
            first_split,
            second_split,
            np.full_like(first_split, len(counts)),
        ]
    )
    sizes, totals = (
        np.diff(np.append(0, np.cumsum(x))[edges], axis=0) for x in (counts, sums)
    )
    best_idx = (totals**2 / sizes).sum(axis=0).argmax()
    return (totals[:, best_idx] / sizes[:, best_idx]).tolist()
