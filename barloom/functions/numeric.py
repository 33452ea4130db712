"""Numeric expressions that return null for undefined results, never NaN, infinity or an error."""

import math
from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lag,
    least,
    lit,
    log,
    nanvl,
    row_number,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from barloom.settings import PERIODS_PER_YEAR

ColumnOrName = Column | str

# Differences below this tolerance are floating-point error, not price moves.
NOISE_TOLERANCE = 1e-8

_SHORT_FRAME_ROWS = 32


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. NaN marks a missing value, but Spark sorts it above every number."""
    return nanvl(value, lit(None).cast("double"))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return `new / old - 1`, or null if `old` is 0."""
    return try_divide(new, old) - 1


def log_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the natural logarithm of `new / old`, or null unless the ratio is positive."""
    return log(try_divide(new, old))


def clamp(value: ColumnOrName, lower: float | Column, upper: float | Column) -> Column:
    """Clamp `value` to the range [`lower`, `upper`]. The value must not be null."""
    return least(greatest(value, lit(lower)), lit(upper))


def annualize_volatility(
    stddev: Column, periods_per_year: int = PERIODS_PER_YEAR
) -> Column:
    """Annualize a per-bar standard deviation."""
    return stddev * math.sqrt(periods_per_year)


def varies(value: ColumnOrName) -> Column:
    """Return whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.max(value) > F.min(value)


def sample_variance(value: ColumnOrName) -> Column:
    """Return a group's sample variance, exactly 0 for equal values regardless of partitioning."""
    return var_samp(value) * varies(value).cast("int")


def rolling_mean(value: ColumnOrName, rows: int, window: WindowSpec) -> Column:
    """Return the mean of the `rows` values ending at the current row; null if any is missing."""
    subframe_size = optimal_subframe_size(rows)
    subtotal = _aggregate_full_frame(F.sum, value, subframe_size, window)
    lagged_subtotals = (
        lag(subtotal, offset).over(window)
        for offset in range(subframe_size, rows, subframe_size)
    )
    return sum(lagged_subtotals, subtotal) / rows


def rolling_deviation(value: ColumnOrName, rows: int, window: WindowSpec) -> Column:
    """Return the sample standard deviation of the last `rows` values; exactly 0 if all equal."""
    return _aggregate_full_frame(stddev_samp, value, rows, window)


def optimal_subframe_size(rows: int) -> int:
    """Return the size of the equal subframes that minimize the cost of a sliding window frame.

    Spark recomputes the aggregate for every frame, while reusing a subframe result costs one lag.
    """
    divisors = (size for size in range(1, rows + 1) if rows % size == 0)
    best_size = min(divisors, key=lambda size: size + 2 * rows // size)
    return best_size if rows > _SHORT_FRAME_ROWS else rows


def _aggregate_full_frame(
    agg_func: Callable[[Column], Column],
    value: ColumnOrName,
    rows: int,
    window: WindowSpec,
) -> Column:
    # NaN propagation detects frames with missing values at half the cost of counting non-nulls.
    nan_filled = coalesce(value, lit(math.nan))
    result = agg_func(nan_filled).over(window.rowsBetween(1 - rows, 0))
    return when(row_number().over(window) >= rows, nan_to_null(result))
