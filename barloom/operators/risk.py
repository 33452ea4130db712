"""Tail risk estimated from each symbol's historical daily returns."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    row_number,
    sort_array,
)

from barloom.functions.numeric import optimal_subframe_size
from barloom.operators.returns import daily_returns, days_in_order
from barloom.settings import PERIODS_PER_YEAR


def value_at_risk(
    bars: DataFrame, days: int = PERIODS_PER_YEAR, tail_share: float = 0.05
) -> DataFrame:
    """Compute daily historical VaR and expected shortfall from the preceding `days` returns.

    VaR is the smallest loss in the worst `tail_share` of those returns, and expected shortfall is
    the mean loss in that tail. `breach` flags days whose own loss exceeds VaR. Days with too few
    preceding returns are dropped.
    """
    if days < 1 or not 0 < tail_share <= 1:
        raise ValueError(
            "days must be at least 1, and tail_share above 0 and at most 1"
        )
    tail_size = math.ceil(Fraction(str(tail_share)) * days)
    subframe_size = optimal_subframe_size(days)
    window = days_in_order()

    def lower_tail(returns: Column) -> Column:
        return F.slice(sort_array(returns), 1, tail_size)

    subframe_tail = lower_tail(
        collect_list("ret").over(window.rowsBetween(1 - subframe_size, 0))
    )
    prior_tails = (
        F.lag("of_piece", lag).over(window) for lag in range(1, days + 1, subframe_size)
    )
    cutoff = element_at("tail", tail_size)
    tail_sum = aggregate("tail", lit(0.0), lambda acc, x: acc + x)
    return (
        daily_returns(bars)
        .withColumn("of_piece", subframe_tail)
        .withColumns(
            {"tail": lower_tail(concat(*prior_tails)), "day": row_number().over(window)}
        )
        .filter(col("day") > days)
        .select(
            *("symbol", "trade_date", "ret"),
            (-cutoff).alias("value_at_risk"),
            (-tail_sum / tail_size).alias("expected_shortfall"),
            (col("ret") < cutoff).alias("breach"),
        )
    )
