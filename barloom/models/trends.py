"""Linear and piecewise linear trends fitted to log prices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    log,
    max_by,
    try_divide,
    var_pop,
    when,
)

from barloom.functions.calendar import seconds_between
from barloom.functions.numeric import varies
from barloom.operators.returns import daily_closes
from barloom.plans.joins import LookupTable
from barloom.plans.scratch import materialize
from barloom.schema import SYMBOL, Keys

_SECONDS_PER_YEAR = 365 * 24 * 3600


def fit_price_trend(
    bars: DataFrame, min_bars: int = 20, keys: Keys = SYMBOL
) -> DataFrame:
    """Fit a least-squares regression of log close on years since the first positive close.

    `slope` is the annual growth rate and `latest_gap` is the residual of the last close.
    Requires two aggregations and no sort.
    """
    positive_closes = bars.select(*keys, "ts", "close").filter(col("close") > 0)
    starts = positive_closes.groupBy(*keys).agg(
        count("*").alias("n"), F.min("ts").alias("start")
    )
    eligible_series = LookupTable(
        materialize(starts.filter(col("n") >= min_bars), "starts"), keys
    )
    years = seconds_between(col("start"), col("ts")) / _SECONDS_PER_YEAR
    points = eligible_series.join(positive_closes).withColumns(
        {"x": years, "y": log("close")}
    )

    covariance = covar_pop("x", "y")
    close_varies = varies("close")
    slope = when(close_varies, try_divide(covariance, var_pop("x"))).otherwise(0.0)
    intercept = avg("y") - slope * avg("x")
    return points.groupBy(*keys, "n").agg(
        intercept.alias("intercept"),
        slope.alias("slope"),
        when(close_varies, try_divide(slope * covariance, var_pop("y"))).alias(
            "r_squared"
        ),
        (max_by("y", "ts") - intercept - slope * F.max("x")).alias("latest_gap"),
    )


def trend_change_points(
    bars: DataFrame, max_phases: int = 5, min_days: int = 20
) -> DataFrame:
    """Split each symbol's daily log closes into phases, each with its own linear trend.

    Each symbol gets one phase per `2 * min_days` closes, up to `max_phases`. Change points are
    added greedily where they reduce the squared error the most (binary segmentation).
    """

    def fit_phases(closes: pa.Table) -> pa.Table:
        if len(closes) < min_days:
            return pa.table({})
        closes = closes.sort_by("trade_date")
        y = np.log(closes["close"].to_numpy())
        breakpoints = _find_phase_breakpoints(
            y, min(max(len(y) // (2 * min_days), 1), max_phases), min_days
        )
        slopes, phase_residuals = zip(
            *(_fit_line(phase) for phase in np.split(y, breakpoints[1:-1]))
        )
        return pa.table(
            {
                "symbol": closes["symbol"].take(breakpoints[:-1]),
                "phase_no": np.arange(1, len(breakpoints), dtype=np.int32),
                "first_date": closes["trade_date"].take(breakpoints[:-1]),
                "last_date": closes["trade_date"].take(breakpoints[1:] - 1),
                "days": np.diff(breakpoints),
                "slope": slopes,
                "squared_error": [
                    np.sum(residuals**2) for residuals in phase_residuals
                ],
            }
        )

    schema = (
        "symbol string, phase_no int, first_date date, last_date date, days bigint, slope double, "
        "squared_error double"
    )
    positive_closes = daily_closes(bars).filter(col("close") > 0)
    return positive_closes.groupBy("symbol").applyInArrow(fit_phases, schema)


def _find_phase_breakpoints(
    y: np.ndarray, num_phases: int, min_days: int
) -> np.ndarray:
    breakpoints = [0, len(y)]
    while len(breakpoints) <= num_phases:
        gains = np.full(len(y) + 1, -np.inf)
        for start, end in zip(breakpoints, breakpoints[1:]):
            _, residuals = _fit_line(y[start:end])
            left_sizes = np.arange(min_days, end - start - min_days + 1)
            right_sizes = end - start - left_sizes
            gains[start + left_sizes] = _explained_sum_of_squares(
                residuals, left_sizes
            ) + _explained_sum_of_squares(residuals[::-1], right_sizes)
        breakpoints = sorted([*breakpoints, gains.argmax()])
    return np.array(breakpoints)


def _fit_line(y: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a least-squares line to equally spaced values and return its slope and residuals."""
    x = np.arange(len(y)) - (len(y) - 1) / 2
    y_centered = y - y.mean()
    slope = np.sum(x * y_centered) / np.sum(x * x)
    return slope, y_centered - slope * x


def _explained_sum_of_squares(y: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of squares explained by a linear fit to each prefix of the given lengths."""
    sum_y = np.cumsum(y)[lengths - 1]
    sum_xy = np.cumsum(y * np.arange(len(y)))[lengths - 1]
    n = lengths.astype(float)
    return sum_y**2 / n + (sum_xy - sum_y * (n - 1) / 2) ** 2 / (n * (n * n - 1) / 12)
