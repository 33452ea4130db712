"""GARCH(1,1) with variance targeting, fitted per series by grid search on the Gaussian likelihood.

Relative to the base variance, the conditional variance is `1 + alpha / (1 - beta) * s`, where `s`
is an exponential moving average of past shocks that depends only on `beta`. One smoother per `beta`
therefore covers the whole grid. The loss is additive over rows, so slices are scored independently.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import StructType

from barloom.functions.numeric import varies
from barloom.operators.recurrences import Smoother
from barloom.operators.returns import return_series
from barloom.plans.scan import State, map_slices
from barloom.plans.series import Series
from barloom.schema import SYMBOL, Keys

_CHUNK_ROWS = 1024


def garch_fit(
    bars: DataFrame, min_returns: int = 100, grid_steps: int = 50, keys: Keys = SYMBOL
) -> DataFrame:
    """Fit GARCH(1,1) per series, estimating shock sensitivity (`alpha`) and persistence (`beta`).

    Both are multiples of `1 / grid_steps` and sum to less than 1. `loss` is the mean of
    `ln(v) + x**2 / v` over the demeaned returns, and `latest_vol` is the square root of the last
    conditional variance.
    """
    base_variance = col("base_variance")
    return (
        _score_slices(_compute_shocks(bars, min_returns, keys), grid_steps)
        .groupBy(*keys, "n", base_variance, "alpha", "beta")
        .agg(
            (log(base_variance) + F.sum("loss") / col("n")).alias("loss"),
            sqrt(base_variance * max_by("last_variance", "ts")).alias("latest_vol"),
        )
        .groupBy(*keys, "n", base_variance)
        .agg(F.min(struct("loss", "alpha", "beta", "latest_vol")).alias("best"))
        .select(
            *keys,
            "n",
            base_variance,
            "best.alpha",
            "best.beta",
            "best.loss",
            "best.latest_vol",
        )
    )


def _compute_shocks(bars: DataFrame, min_returns: int, keys: Keys) -> Series:
    """Compute the `square` and `shock` terms for each return.

    `square` is the squared demeaned return divided by the base variance. `shock` is the previous
    row's `square` minus 1, or 0 for the first row.
    """
    returns = return_series(bars, keys)
    non_null_returns = returns.rows.filter(isnotnull("ret")).select(
        *returns.parts, "ts", "ret"
    )
    returns = returns.with_rows(non_null_returns).reordered("ts")
    moments = (
        returns.rows.groupBy(*keys)
        .agg(
            count("*").alias("n"),
            avg("ret").alias("mean"),
            when(varies("ret"), var_pop("ret")).alias("base_variance"),
        )
        .filter((col("n") >= min_returns) & (col("base_variance") > 0))
    )

    def squared_z_score(name: str) -> Column:
        return (col(name) - col("mean")) ** 2 / col("base_variance")

    lagged = returns.look_back(1, lambda window: {"before": lag("ret").over(window)})
    terms = {
        "square": squared_z_score("ret"),
        "shock": coalesce(squared_z_score("before") - 1, lit(0.0)),
    }
    df = lagged.join(moments).rows.withColumns(terms)
    return returns.with_rows(df.drop("ret", "before", "mean"))


def _score_slices(shocks: Series, grid_steps: int) -> DataFrame:
    """Score all grid points per slice, keeping only the best if the slice is an entire series."""
    smoothers = [
        Smoother(f"beta_{i}", "shock", 1 - i / grid_steps) for i in range(grid_steps)
    ]
    id_columns = [*shocks.keys, "n", "base_variance", "ts"]

    def score_slice(table: pa.Table, states: Sequence[State]) -> pa.Table:
        grid = _score_grid(
            table["square"].to_numpy(), table["shock"].to_numpy(), smoothers, states
        )
        if len(table) == table["n"][0].as_py():
            grid = grid.take([grid["loss"].to_numpy().argmin()])
        ids = table.select(id_columns).take(np.zeros(len(grid), dtype=int))
        return pa.table(
            [*ids.columns, *grid.columns], [*id_columns, *grid.column_names]
        )

    score_schema = StructType.fromDDL(
        "alpha double, beta double, loss double, last_variance double"
    )
    schema = StructType([*shocks.rows.select(*id_columns).schema, *score_schema])
    return map_slices(shocks, smoothers, score_slice, schema)


def _score_grid(
    squares: np.ndarray,
    shocks: np.ndarray,
    smoothers: Sequence[Smoother],
    states: Sequence[State],
) -> pa.Table:
    """Return the total loss and last variance per grid point, in units of the base variance."""
    grid_steps, columns = len(smoothers), []
    for step, (smoother, state) in enumerate(zip(smoothers, states)):
        _, (smoothed_shocks,) = smoother.run(state, shocks)
        alphas = np.arange(grid_steps - step) / grid_steps
        loss = np.zeros(len(alphas))
        for start in range(0, len(squares), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            variance = 1 + np.outer(alphas / smoother.alpha, smoothed_shocks[chunk])
            loss += (np.log(variance) + squares[chunk] / variance).sum(axis=1)
        columns.append(
            [alphas, np.full(len(alphas), step / grid_steps), loss, variance[:, -1]]
        )
    return pa.table(
        list(np.hstack(columns)), ["alpha", "beta", "loss", "last_variance"]
    )
