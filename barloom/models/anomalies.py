"""Per-bar anomaly scoring to detect bad prices that pass the cleaning rules."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    covar_pop,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from barloom.operators.profiling import SKETCH_ACCURACY
from barloom.plans.scratch import materialize
from barloom.plans.series import Series
from barloom.schema import OHLCV, PRICES, SYMBOL, Keys

ANOMALY_FEATURES = ("close_move", "open_gap", "range", "outside_range", "volume")

# Training excludes bars with any feature beyond this limit (about 15 robust standard deviations).
_TRAINING_LIMIT = 3.4
# Added to each feature's variance so that features that are almost always 0 have a usable scale.
_RIDGE_PENALTY = 0.1
# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349
# Lookback, in bars, for the closes used to compute a bar's reference price.
_LEVEL_BARS = 8
_MIN_PRICE_SCALE = 1e-5
_MIN_VOLUME_SCALE = 0.25


def score_anomalies(
    bars: DataFrame, threshold: float = 6.0, keys: Keys = SYMBOL
) -> DataFrame:
    """Return each bar's anomaly `score`, dominant feature (`main_trait`) and `is_anomaly` flag.

    Features are first scaled using the median and quartiles of their series. The mean and
    covariance are then estimated from the inliers of all series, and the score is a bar's
    Mahalanobis distance from that mean.
    """
    features = materialize(_standardize_features(bars, keys), "traits")
    means, whitening = _fit_inlier_distribution(features)
    deviations = [
        col(name) - mean for name, mean in zip(ANOMALY_FEATURES, means.tolist())
    ]
    squared_distance = sum(
        sum(
            weight * deviation
            for weight, deviation in zip(weights, deviations)
            if weight
        )
        ** 2
        for weights in np.tril(whitening).tolist()
    )
    magnitudes = (
        struct(F.abs(name).alias("size"), lit(name).alias("name"))
        for name in ANOMALY_FEATURES
    )
    scored = features.select(
        *keys,
        "ts",
        sqrt(squared_distance).alias("score"),
        greatest(*magnitudes)["name"].alias("main_trait"),
    )
    return scored.withColumn("is_anomaly", col("score") > threshold)


def _standardize_features(bars: DataFrame, keys: Keys) -> DataFrame:
    series = Series.of(bars.select(*keys, "ts", *OHLCV), keys).look_back(
        _LEVEL_BARS, _build_feature_columns
    )
    centered_features = ("close_move", "range", "volume")
    sketches = (
        percentile_approx(name, [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias(f"{name}_q")
        for name in centered_features
    )
    quartiles = series.rows.groupBy(*keys).agg(*sketches)

    def median(name: str) -> Column:
        return col(f"{name}_q")[1]

    def robust_stddev(name: str) -> Column:
        return (col(f"{name}_q")[2] - col(f"{name}_q")[0]) / _STANDARD_NORMAL_IQR

    price_scale = greatest(
        robust_stddev("close_move"), robust_stddev("range"), lit(_MIN_PRICE_SCALE)
    )
    volume_scale = greatest(robust_stddev("volume"), lit(_MIN_VOLUME_SCALE))

    def standardize(name: str) -> Column:
        deviation = col(name) - median(name) if name in centered_features else col(name)
        # Returns are heavy-tailed; asinh compresses the tails while preserving order.
        compressed = asinh(
            deviation / (volume_scale if name == "volume" else price_scale)
        )
        return coalesce(compressed, lit(0.0)).alias(name)

    return series.join(quartiles).rows.select(
        *keys, "ts", *map(standardize, ANOMALY_FEATURES)
    )


def _build_feature_columns(window: WindowSpec) -> dict[str, Column]:
    open_, high, low, close = map(col, PRICES)
    # Use the median of the last three positive closes as the reference price, so the bar after a
    # spike is not flagged but a run of negative prices stays anomalous throughout.
    positive_closes = collect_list(when(close > 0, close)).over(
        window.rowsBetween(-_LEVEL_BARS, -1)
    )
    a, b, c = (try_element_at(positive_closes, lit(-lag)) for lag in (1, 2, 3))
    reference_price = greatest(least(a, b), least(greatest(a, b), c))
    max_price = greatest(open_, close, high)
    min_price = least(open_, close, low)
    return {
        "close_move": _symmetric_relative_difference(close, reference_price),
        "open_gap": _symmetric_relative_difference(open_, reference_price),
        "range": _symmetric_relative_difference(high, low),
        "outside_range": greatest(
            _symmetric_relative_difference(max_price, high),
            _symmetric_relative_difference(low, min_price),
        ),
        "volume": asinh("volume"),
    }


def _symmetric_relative_difference(price: Column, other: Column) -> Column:
    """Return a relative difference bounded to [-2, 2], even for zero and negative prices."""
    return try_divide(2 * (price - other), F.abs(price) + F.abs(other))


def _fit_inlier_distribution(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and whitening matrix of the inliers' features."""
    inliers = features.filter(greatest(*map(F.abs, ANOMALY_FEATURES)) < _TRAINING_LIMIT)
    pairs = combinations_with_replacement(ANOMALY_FEATURES, 2)
    moments = inliers.agg(
        *map(avg, ANOMALY_FEATURES), *(covar_pop(a, b) for a, b in pairs)
    ).first()
    means, upper_triangle = np.split(
        np.array([value or 0.0 for value in moments]), [len(ANOMALY_FEATURES)]
    )
    covariance = np.zeros((len(ANOMALY_FEATURES), len(ANOMALY_FEATURES)))
    covariance.T[np.triu_indices(len(ANOMALY_FEATURES))] = upper_triangle
    return means, np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE_PENALTY * np.eye(len(ANOMALY_FEATURES)))
    )
