"""Price expressions derived from the current and previous bars.

A `window` argument must be partitioned by series and ordered by time.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, least, lit, when

from barloom.functions.numeric import log_change, relative_change


def bar_range() -> Column:
    """Return high minus low."""
    return col("high") - col("low")


def body_size() -> Column:
    """Return the absolute difference between open and close."""
    return F.abs(col("close") - col("open"))


def midpoint() -> Column:
    """Return the average of high and low."""
    return (col("high") + col("low")) / 2


def previous_close(window: WindowSpec) -> Column:
    """Return the previous bar's close, or null on the first bar."""
    return lag("close").over(window)


def simple_return(window: WindowSpec, bars: int = 1) -> Column:
    """Return the fractional change in close over the given number of bars."""
    return relative_change("close", lag("close", bars).over(window))


def log_return(window: WindowSpec) -> Column:
    """Return the natural logarithm of the close divided by the previous close."""
    return log_change("close", previous_close(window))


def gain(window: WindowSpec) -> Column:
    """Return the increase in close, 0 if it did not rise, or null on the first bar."""
    return _positive_part(col("close") - previous_close(window))


def loss(window: WindowSpec) -> Column:
    """Return the decrease in close, 0 if it did not fall, or null on the first bar."""
    return _positive_part(previous_close(window) - col("close"))


def true_range(window: WindowSpec) -> Column:
    """Return the high-low range, extended to include the previous close if there is one."""
    prev_close = previous_close(window)
    return greatest("high", prev_close) - least("low", prev_close)


def plus_movement(window: WindowSpec) -> Column:
    """Return +DM: the increase in the high if it exceeds the decrease in the low, otherwise 0."""
    up_move, down_move = _directional_moves(window)
    return _dominant_move_or_zero(up_move, down_move)


def minus_movement(window: WindowSpec) -> Column:
    """Return -DM: the decrease in the low if it exceeds the increase in the high, otherwise 0."""
    up_move, down_move = _directional_moves(window)
    return _dominant_move_or_zero(down_move, up_move)


def _positive_part(change: Column) -> Column:
    return (change + F.abs(change)) / 2


def _directional_moves(window: WindowSpec) -> tuple[Column, Column]:
    return col("high") - lag("high").over(window), lag("low").over(window) - col("low")


def _dominant_move_or_zero(move: Column, opposite_move: Column) -> Column:
    return when(move > greatest(opposite_move, lit(0.0)), move).otherwise(0.0)
