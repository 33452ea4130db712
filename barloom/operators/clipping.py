"""Compute return statistics with iterative sigma clipping, trimming until no outliers remain.

The retained values always form an interval, and trimming only moves its bounds. A long series is
therefore sliced by value, and a task receives individual values for the outermost slices but only
moments for the rest. If a bound falls inside a summarized slice, another pass expands that slice.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, least, lit, var_pop, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.operators.returns import return_series
from barloom.plans.scratch import materialize
from barloom.plans.series import Series
from barloom.schema import SYMBOL, Keys

_OPEN_SLICES = 4
_RESULT_COLUMNS = ("n", "kept", "rounds", "mean_return", "std_dev")
_TRIM_RESULT_SCHEMA = (
    "n bigint, kept bigint, rounds int, mean_return double, std_dev double, finished boolean, "
    "floor double, ceiling double, first_slice int, last_slice int"
)


def clipped_return_stats(
    bars: DataFrame, num_std: float = 3.0, keys: Keys = SYMBOL
) -> DataFrame:
    """Compute the mean and sample standard deviation of each series' sigma-clipped returns.

    Each iteration removes all returns more than `num_std` standard deviations from the mean of
    those remaining. `n` and `kept` count the returns before and after clipping, and `rounds`
    counts the iterations that removed at least one.
    """
    if num_std < 1:
        raise ValueError(
            "trimming at less than one deviation could remove every return"
        )
    returns = return_series(bars, keys)
    non_null_df = returns.rows.where(isnotnull("ret")).select(*returns.parts, "ret")
    sorted_returns = returns.with_rows(non_null_df).reordered("ret")
    initial_state = dict.fromkeys(("n", "rounds", "first_slice"), lit(0))
    rows = sorted_returns.rows.withColumns(
        initial_state | {"last_slice": sorted_returns.slice_count - 1}
    )

    finished_dfs = []
    while True:
        result_df = _run_trim_pass(sorted_returns.with_rows(rows), num_std)
        result_df = (
            materialize(result_df, "trimmed") if sorted_returns.cuts else result_df
        )
        finished_dfs.append(result_df.where("finished").select(*keys, *_RESULT_COLUMNS))
        unfinished_df = result_df.where("not finished")
        if not sorted_returns.cuts or unfinished_df.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs)
        rows = sorted_returns.join(unfinished_df).rows.where(
            "ret between floor and ceiling"
        )


def _run_trim_pass(returns: Series, num_std: float) -> DataFrame:
    """Return one `_TRIM_RESULT_SCHEMA` row per series, resuming from the input rows' state."""
    keys = returns.keys
    slice_number = returns.slice_number
    schema = StructType(
        [*returns.rows.select(*keys).schema, *StructType.fromDDL(_TRIM_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def trim_series(blocks: pa.Table) -> pa.Table:
        (previous_state,) = blocks.slice(0, 1).to_pylist()
        result = _trim_outliers(blocks.sort_by("low"), num_std)
        result["rounds"] += previous_state["rounds"]
        result["n"] = previous_state["n"] or result["n"]
        return pa.Table.from_pylist([previous_state | result], arrow_schema)

    edge_distance = least(
        slice_number - col("first_slice"), col("last_slice") - slice_number
    )
    value_key = when(edge_distance < _OPEN_SLICES, col("ret")).alias("value")
    blocks = returns.rows.groupBy(
        *keys, "n", "rounds", slice_number.alias("slice"), value_key
    ).agg(
        F.min("ret").alias("low"),
        F.max("ret").alias("high"),
        count("*").alias("count"),
        avg("ret").alias("mean"),
        var_pop("ret").alias("variance"),
    )
    return blocks.groupBy(*keys).applyInArrow(trim_series, schema)


def _trim_outliers(blocks: pa.Table, num_std: float) -> dict:
    """Trim sorted blocks of values until no outliers remain or a bound falls inside a block."""
    column_names = ("slice", "low", "high", "count", "mean", "variance")
    block_stats = np.array([blocks[name].to_numpy() for name in column_names])
    state = {"n": int(block_stats[3].sum()), "rounds": 0}
    while True:
        slices, lows, highs, counts, block_means, variances = block_stats
        total_count = int(counts.sum())
        final_state = state | {"finished": True, "kept": total_count}
        if lows[0] == highs[-1]:
            return final_state | {
                "mean_return": lows[0],
                "std_dev": 0.0 if total_count > 1 else None,
            }
        mean = np.average(block_means, weights=counts)
        std_dev = np.sqrt(
            np.sum(counts * (variances + (block_means - mean) ** 2)) / (total_count - 1)
        )
        lower = max(lows[0], mean - num_std * std_dev)
        upper = min(highs[-1], mean + num_std * std_dev)
        in_bounds = (lows >= lower) & (highs <= upper)
        overlaps = (highs >= lower) & (lows <= upper)
        if in_bounds.all():
            return final_state | {"mean_return": mean, "std_dev": std_dev}
        state["rounds"] += 1
        if (overlaps != in_bounds).any():
            slice_range = {
                "first_slice": int(slices[overlaps][0]),
                "last_slice": int(slices[overlaps][-1]),
            }
            return (
                state
                | slice_range
                | {"finished": False, "floor": lower, "ceiling": upper}
            )
        block_stats = block_stats[:, in_bounds]
