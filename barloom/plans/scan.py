"""Evaluate recurrences over ordered series with a parallel prefix scan across slices.

Spark has no recursive window functions, so recurrences run on Arrow batches in NumPy. Each slice of
a long series depends on the final state of the preceding slices. To avoid running sequentially,
every slice first computes a compact summary of how it transforms *any* initial state. A tree-based
scan over the summaries gives each slice its actual initial state, and then all slices run in
parallel. Recurrences that depend on other recurrences need one more such pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barloom.plans.scratch import materialize
from barloom.plans.series import Series
from barloom.plans.slicing import LONG, SLICE

STATES = "_states"
# Tree fan-in: the maximum number of summaries that one task scans or merges.
CHAIN_LENGTH = 64

_SUMMARIES = "_summaries"
_PER_STEP_TYPE = ArrayType(ArrayType(DoubleType()))

State = Sequence[float]
Columns = dict[str, np.ndarray]


class Recurrence(Protocol):
    """A computation that carries a small numeric state between rows. Nulls are passed as NaN."""

    inputs: tuple[str, ...]
    outputs: tuple[str, ...]
    start: State

    def run(
        self, state: State, *inputs: np.ndarray
    ) -> tuple[State, Sequence[np.ndarray]]:
        """Return the state after these rows and one array per output."""

    def summarize(self, *inputs: np.ndarray) -> Sequence[float]:
        """Summarize the state transition over these rows for use by `skip`."""

    def skip(self, state: State, summary: Sequence[float]) -> State:
        """Return the state that `run` would reach over the summarized rows."""

    def join(self, earlier: Sequence[float], later: Sequence[float]) -> Sequence[float]:
        """Merge the summaries of two consecutive row ranges."""


@dataclass(frozen=True)
class Formula:
    """A stateless derived column that connects one recurrence's output to another's input."""

    output: str
    inputs: tuple[str, ...]
    compute: Callable[..., np.ndarray]
    start = ()

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.output,)

    def run(
        self, state: State, *inputs: np.ndarray
    ) -> tuple[State, Sequence[np.ndarray]]:
        with np.errstate(divide="ignore", invalid="ignore"):
            values = self.compute(*inputs)
        return state, [np.where(np.isfinite(values), values, np.nan)]


Step = Recurrence | Formula


def scan(
    series: Series,
    steps: Sequence[Step],
    resume_from: DataFrame | None = None,
    state_offsets: Sequence[int] = (),
    tail: int | None = None,
) -> Series:
    """Add the outputs of `steps`, which may read input columns and outputs of earlier steps.

    Args:
        series: The input rows; the order column must be unique within a series.
        steps: The recurrences, in dependency order.
        resume_from: The final `STATES` of a previous scan, one row per series.
        state_offsets: If given, add a `STATES` column that is populated on the last row of each
            slice and on the rows at these offsets before it.
        tail: Return only this many trailing rows per slice.
    """
    # `applyInArrow` cannot resolve a column with a dot or a backtick in its name.
    names = enumerate(series.rows.columns)
    aliases = {name: f"_column_{i}" for i, name in names if not name.isidentifier()}
    sanitized = series.with_rows(series.rows.withColumnsRenamed(aliases))
    outputs = [name for step in steps for name in step.outputs]
    schema = StructType(
        [*sanitized.rows.schema, *(StructField(n, DoubleType()) for n in outputs)]
    )
    if state_offsets:
        schema.add(STATES, _PER_STEP_TYPE)
    arrow_schema = to_arrow_schema(schema)

    def append_outputs(rows: pa.Table, states: Sequence[State]) -> pa.Table:
        stops = sorted(
            {len(rows) - offset for offset in (0, *state_offsets) if offset < len(rows)}
        )
        chunks, state_snapshots = [], [None] * len(rows)
        for start, stop in zip([0, *stops], stops):
            columns = _read_inputs(rows[start:stop], steps)
            states = [
                _run_step(step, state, columns) for step, state in zip(steps, states)
            ]
            chunks.append(columns)
            state_snapshots[stop - 1] = states
        computed = (
            np.concatenate([columns[name] for columns in chunks]) for name in outputs
        )
        arrays = [
            *rows.columns,
            *(pa.array(values, from_pandas=True) for values in computed),
        ]
        if state_offsets:
            arrays.append(_per_step_array(state_snapshots))
        return pa.table(arrays, schema=arrow_schema).slice(
            max(len(rows) - (tail or len(rows)), 0)
        )

    result = map_slices(sanitized, steps, append_outputs, schema, resume_from)
    return series.with_rows(
        result.withColumnsRenamed({v: k for k, v in aliases.items()})
    )


def map_slices(
    series: Series,
    steps: Sequence[Step],
    func: Callable[[pa.Table, Sequence[State]], pa.Table],
    schema: StructType | str,
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Call `func` with each slice's sorted rows and each step's state at the start of the slice."""
    states = None if resume_from is None else series.per_slice(resume_from)
    if not (series.cuts and steps):
        return _apply_with_states(series, steps, states, func, schema)

    short_states = long_states = None
    if states is not None:
        short_states = states.where(~series.is_long)
        long_states = states.where(series.is_long)
    short_series, long_series = series.split()
    long_series = long_series.with_rows(materialize(long_series.rows, "slices"))
    depths = _dependency_depths(steps)
    for depth in range(1, max(depths) + 1):
        summaries = _summarize_slices(long_series, steps, depths, depth, long_states)
        long_states = _propagate_states(long_series, steps, summaries)
    short_df = _apply_with_states(short_series, steps, short_states, func, schema)
    long_df = _apply_with_states(long_series, steps, long_states, func, schema)
    if LONG in short_df.columns:
        # Restore the flag as a literal so a filter on it can prune the other branch of the union.
        short_df = short_df.withColumn(LONG, lit(False))
        long_df = long_df.withColumn(LONG, lit(True))
    return short_df.unionByName(long_df)


def _dependency_depths(steps: Sequence[Step]) -> list[int]:
    """Return the length of the longest dependency chain of recurrences ending at each step."""
    depth_by_column: dict[str, int] = {}
    depths = []
    for step in steps:
        input_depth = max(depth_by_column.get(name, 0) for name in step.inputs)
        depths.append(input_depth + (1 if step.start else 0))
        depth_by_column.update(dict.fromkeys(step.outputs, depths[-1]))
    return depths


def _summarize_slices(
    series: Series,
    steps: Sequence[Step],
    depths: list[int],
    depth: int,
    states: DataFrame | None,
) -> DataFrame:
    """Return the known states and the step summaries at `depth` for each slice of a long series."""
    partition_cols = series.parts

    def summarize_slice(rows: pa.Table, known_states: Sequence[State]) -> pa.Table:
        columns = _read_inputs(rows, steps)
        summaries = [None] * len(steps)
        for index, step in enumerate(steps):
            if depths[index] < depth:
                _run_step(step, known_states[index], columns)
            elif depths[index] == depth and step.start:
                summaries[index] = step.summarize(
                    *(columns[name] for name in step.inputs)
                )
        state_row = (
            rows.select(partition_cols)
            .slice(0, 1)
            .append_column(STATES, _per_step_array([known_states]))
        )
        return state_row.append_column(_SUMMARIES, _per_step_array([summaries]))

    df = series.rows.where(series.is_long).select(
        *partition_cols, series.order, *_row_inputs(steps)
    )
    schema = StructType([df.schema[name] for name in partition_cols])
    schema = schema.add(STATES, _PER_STEP_TYPE).add(_SUMMARIES, _PER_STEP_TYPE)
    return _apply_with_states(
        series.with_rows(df), steps, states, summarize_slice, schema
    )


def _propagate_states(
    series: Series, steps: Sequence[Step], summaries: DataFrame, slices_per_row: int = 1
) -> DataFrame:
    """Compute the initial states for each row of `summaries`.

    If a series has too many rows for one task, each group of rows is first merged into a single
    summary. Scanning those recursively gives each group its initial states.
    """
    schema = summaries.drop(_SUMMARIES).schema
    slices_per_group = slices_per_row * CHAIN_LENGTH

    def group_slices(df: DataFrame) -> GroupedData:
        numbered = df.withColumn("_group", floor(col(SLICE) / slices_per_group))
        return numbered.toDF(*numbered.columns).groupBy(*series.keys, "_group")

    def scan_group(group: pa.Table, seed: pa.Table) -> pa.Table:
        group, initial_states = group.sort_by(SLICE), []
        carry = dict(enumerate(seed.sort_by(SLICE)[STATES][0].as_py()))
        for row_states, row_summaries in zip(group[STATES], group[_SUMMARIES]):
            initial_states.append(
                [carry.get(i, state) for i, state in enumerate(row_states.as_py())]
            )
            pending = enumerate(zip(steps, initial_states[-1], row_summaries.as_py()))
            carry = {
                i: step.skip(state, summary)
                for i, (step, state, summary) in pending
                if summary
            }
        return group.select(schema.names[:-1]).append_column(
            STATES, _per_step_array(initial_states)
        )

    def merge_summaries(group: pa.Table) -> pa.Table:
        group = group.sort_by(SLICE)
        rows = (row_summaries.as_py() for row_summaries in group[_SUMMARIES])
        acc = next(rows)
        for row in rows:
            acc = [
                left and list(step.join(left, right))
                for step, left, right in zip(steps, acc, row)
            ]
        first_row = group.select(schema.names).slice(0, 1)
        return first_row.append_column(_SUMMARIES, _per_step_array([acc]))

    if series.cuts.longest < slices_per_group:
        return group_slices(summaries).applyInArrow(
            lambda group: scan_group(group, group), schema
        )
    summaries = materialize(summaries, "summaries")
    group_summaries = group_slices(summaries).applyInArrow(
        merge_summaries, summaries.schema
    )
    seeds = _propagate_states(series, steps, group_summaries, slices_per_group)
    return (
        group_slices(summaries)
        .cogroup(group_slices(seeds))
        .applyInArrow(scan_group, schema)
    )


def _apply_with_states(
    series: Series,
    steps: Sequence[Step],
    states: DataFrame | None,
    func: Callable[[pa.Table, Sequence[State]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    order, partition_cols = series.order, series.parts
    default_states = [step.start for step in steps]

    def apply_from_start(rows: pa.Table) -> pa.Table:
        return func(rows.sort_by(order), default_states)

    def apply_from_state(rows: pa.Table, seed: pa.Table) -> pa.Table:
        if len(rows) == 0:
            return pa.table({})
        return func(
            rows.sort_by(order),
            seed[STATES][0].as_py() if len(seed) else default_states,
        )

    if states is None:
        return series.rows.groupBy(*partition_cols).applyInArrow(
            apply_from_start, schema
        )
    # The states share lineage with these rows; new expression IDs avoid ambiguous references.
    slices = series.rows.toDF(*series.rows.columns).groupBy(*partition_cols)
    return slices.cogroup(states.groupBy(*partition_cols)).applyInArrow(
        apply_from_state, schema
    )


def _row_inputs(steps: Sequence[Step]) -> list[str]:
    computed = {name for step in steps for name in step.outputs}
    return sorted({name for step in steps for name in step.inputs} - computed)


def _read_inputs(rows: pa.Table, steps: Sequence[Step]) -> Columns:
    return {
        name: np.asarray(rows[name].to_numpy(), dtype=float)
        for name in _row_inputs(steps)
    }


def _run_step(step: Step, state: State, columns: Columns) -> State:
    state, arrays = step.run(state, *(columns[name] for name in step.inputs))
    columns.update(zip(step.outputs, arrays))
    return state


def _per_step_array(rows: list) -> pa.Array:
    return pa.array(rows, pa.list_(pa.list_(pa.float64())))
