"""Recurrences used by the indicators: an exponential smoother and a trailing band."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from barloom.plans.scan import State

Numbers = np.ndarray | float

# The natural log of the ratio of the largest double to the smallest positive one, rounded up.
_DOUBLE_RANGE = 1500


@dataclass(frozen=True)
class Smoother:
    """An exponential moving average with smoothing factor `alpha`, seeded with the first input.

    A null input carries the level forward but decays its weight, so the next input has more
    influence. The output is null until `warm_up` non-null inputs have been seen. The state is the
    level, the non-null input count, and the number of nulls since the last non-null input.
    """

    output: str
    source: str
    alpha: float
    warm_up: int = 1
    start = (np.nan, 0.0, 0.0)

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.source,)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.output,)

    def run(
        self, state: State, values: np.ndarray
    ) -> tuple[State, Sequence[np.ndarray]]:
        level, count, gap = state
        is_valid = ~np.isnan(values)
        counts = count + np.cumsum(is_valid)
        levels = np.full(len(values), level)
        if is_valid.any():
            first_idx = is_valid.argmax()
            seeded = values[first_idx:].copy()
            seeded[0] = self._blend(level, gap + first_idx, seeded[0])
            levels[first_idx:] = (
                pd.Series(seeded).ewm(alpha=self.alpha, adjust=False).mean().to_numpy()
            )
            gap = float(is_valid[::-1].argmax())
        else:
            gap += len(values)
        return (levels[-1], counts[-1], gap), [
            np.where(counts >= self.warm_up, levels, np.nan)
        ]

    def summarize(self, values: np.ndarray) -> Sequence[float]:
        """Return the last value, its trailing run length, and the effect of the earlier values."""
        run_start = np.flatnonzero(values != values[-1]).max(initial=-1) + 1
        return [
            values[-1],
            len(values) - run_start,
            *self._linear_effect(values[:run_start]),
        ]

    def skip(self, state: State, summary: Sequence[float]) -> State:
        """Advance the state past the summarized rows.

        The trailing run is replayed row by row for as long as it can affect the level. In a long
        trading halt, rounding stops the level just short of 0, and ratios of levels depend on that.
        """
        last_value, run_length, *effect = summary
        state = self._apply(state, effect)
        if not run_length:
            return state
        steps = int(min(run_length, _DOUBLE_RANGE / self.alpha))
        (level, count, gap), _ = self.run(state, np.full(steps, last_value))
        return level, count + run_length - steps, gap

    def join(self, left: Sequence[float], right: Sequence[float]) -> Sequence[float]:
        (left_value, left_repeats, *effect), (
            right_value,
            right_repeats,
            *right_effect,
        ) = (left, right)
        if left_value == right_value and right_effect == [0]:
            return [right_value, left_repeats + right_repeats, *effect]
        if left_repeats:
            run_effect = [
                0,
                left_value,
                (1 - self.alpha) ** (left_repeats - 1),
                left_value,
                left_repeats,
                0,
            ]
            effect = self._join_effects(effect, run_effect)
        return [right_value, right_repeats, *self._join_effects(effect, right_effect)]

    def _join_effects(
        self, left: Sequence[float], right: Sequence[float]
    ) -> Sequence[float]:
        if len(left) == 1:
            return [left[0] + right[0], *right[1:]]
        leading_nulls, first_value, weight, *end_state = left
        if len(right) > 1:
            decay = (1 - self.alpha) ** (end_state[-1] + right[0] + 1)
            weight *= decay / (decay + self.alpha) * right[2]
        return [leading_nulls, first_value, weight, *self._apply(end_state, right)]

    def _linear_effect(self, values: np.ndarray) -> Sequence[float]:
        """Summarize the effect of `values` on the level as a weight and an offset.

        The final level is a linear function of the level after the first non-null input.
        """
        valid_idx = np.flatnonzero(~np.isnan(values))
        if len(valid_idx) == 0:
            return [len(values)]
        end_state, _ = self.run(self.start, values)
        decay = (1 - self.alpha) ** np.diff(valid_idx)
        return [
            valid_idx[0],
            values[valid_idx[0]],
            np.prod(decay / (decay + self.alpha)),
            *end_state,
        ]

    def _apply(self, state: State, effect: Sequence[float]) -> State:
        level, count, gap = state
        leading_nulls, *rest = effect
        if not rest:
            return level, count, gap + leading_nulls
        first_value, weight, end_level, input_count, end_gap = rest
        seed_delta = self._blend(level, gap + leading_nulls, first_value) - first_value
        return end_level + weight * seed_delta, count + input_count, end_gap

    def _blend(self, level: float, gap: float, value: float) -> float:
        if np.isnan(level) or level == value:
            return value
        # pandas derives alpha from the center of mass; do the same to get bit-identical results.
        alpha = 1 / (1 + (1 - self.alpha) / self.alpha)
        decay = (1 - alpha) ** (gap + 1)
        return (decay * level + alpha * value) / (decay + alpha)


@dataclass(frozen=True)
class TrailingBand:
    """A band that carries forward while it lies between the previous close and the candidate band.

    Otherwise it resets to the candidate. `side` is 1 for an upper band and -1 for a lower band.
    The inputs are the candidate, the previous close and the close. The outputs, which are also
    the state, are the band and the number of bars since the last breakout (a close beyond it).
    """

    outputs: tuple[str, str]
    inputs: tuple[str, str, str]
    side: int
    start = (np.nan, np.inf)

    def run(
        self, state: State, *inputs: np.ndarray
    ) -> tuple[State, Sequence[np.ndarray]]:
        candidates, prev_close, close = (self.side * values for values in inputs)
        band, age = self.side * state[0], state[1]
        band_history = [band]
        for upper, lower in zip(candidates.tolist(), prev_close.tolist()):
            if not lower <= band <= upper:
                band = upper
            band_history.append(band)
        bands = np.array(band_history)
        rows = np.arange(len(close))
        ages = rows - np.maximum.accumulate(
            np.where(close > bands[:-1], rows, -1 - age)
        )
        return (self.side * band, ages[-1]), [self.side * bands[1:], ages]

    def summarize(self, *inputs: np.ndarray) -> Sequence[float]:
        """Return the rows at which an incoming band could first reset, with the outcome of each.

        An incoming band carries forward while it stays within bounds that can only tighten, so it
        can reset only on a row that tightens them. It has no effect on the band after that.
        """
        candidates, prev_close, close = (self.side * values for values in inputs)
        rows = _narrowing_rows(candidates, prev_close)
        columns = (
            candidates,
            prev_close,
            close,
            *_proposal_outcomes(candidates, prev_close, close),
        )
        no_reset_sentinel = [len(close), np.nan, close[-1], np.nan, np.nan, -np.inf]
        return np.append(
            np.column_stack([rows, *(c[rows] for c in columns)]), no_reset_sentinel
        )

    def skip(self, state: State, summary: Sequence[float]) -> State:
        table = np.reshape(summary, (-1, 6))
        (band,), (last_breakout,) = _apply_band_summary(
            table, np.array([self.side * state[0]])
        )
        return self.side * band, table[-1, 0] - 1 - max(-1 - state[1], last_breakout)

    def join(self, left: Sequence[float], right: Sequence[float]) -> Sequence[float]:
        """Merge consecutive summaries by propagating each outcome of `left` through `right`."""
        left_table, right_table = (
            np.array(summary).reshape(-1, 6) for summary in (left, right)
        )
        row_offset = left_table[-1, 0]
        left_table = left_table[:-1]
        left_table[:, 4], breakouts = _apply_band_summary(right_table, left_table[:, 4])
        left_table[:, 5] = np.maximum(left_table[:, 5], breakouts + row_offset)
        right_table[:, [0, 5]] += row_offset
        table = np.vstack([left_table, right_table])
        return table[
            np.append(_narrowing_rows(table[:-1, 1], table[:-1, 2]), -1)
        ].ravel()


def _narrowing_rows(candidates: np.ndarray, prev_close: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and rows that tighten a band's bounds until they cross."""
    upper = np.minimum.accumulate(candidates)
    lower = np.maximum.accumulate(prev_close)
    bounds_changed = (upper[1:] != upper[:-1]) | (lower[1:] != lower[:-1])
    return np.flatnonzero(np.append(True, bounds_changed & (lower <= upper)[:-1]))


def _apply_band_summary(
    table: np.ndarray, bands: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply a summary to each incoming band, returning the final band and last breakout row."""
    # NaN sorts last, so a row with a missing value resets every band.
    upper = np.minimum.accumulate(table[:, 1])
    lower = np.maximum.accumulate(table[:, 2])
    crossings = np.searchsorted(-upper, -bands, "right"), np.searchsorted(
        lower, bands, "right"
    )
    reset_idx = np.where(np.isnan(bands), 0, np.minimum(*crossings))
    reset_row, _, prev_close, close, final_band, later_breakout = table[reset_idx].T
    last_breakout = np.maximum(
        _last_break(bands, -1, reset_row, prev_close, close), later_breakout
    )
    return np.where(reset_row == table[-1, 0], bands, final_band), last_breakout


def _proposal_outcomes(
    candidates: np.ndarray, prev_close: np.ndarray, close: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final band and last breakout row that would result from a reset at each row.

    All candidates are tracked in one pass. Active ones stay sorted by level in a monotonic deque,
    so they are evicted from either end. Pointer jumping then resolves each chain of resets.
    """
    num_rows, levels = len(close), candidates.tolist()
    reset_at = [num_rows] * num_rows
    active: deque[int] = deque()
    for row, (upper, lower) in enumerate(zip(levels, prev_close.tolist())):
        while active and not levels[active[-1]] <= upper:
            reset_at[active.pop()] = row
        while active and not lower <= levels[active[0]]:
            reset_at[active.popleft()] = row
        active.append(row)

    rows = np.arange(num_rows)
    reset_rows = np.array(reset_at)
    breakouts = _last_break(
        candidates,
        rows,
        reset_rows,
        close[reset_rows - 1],
        np.append(close, np.nan)[reset_rows],
    )
    successor = np.where(reset_rows < num_rows, reset_rows, rows)
    for _ in range(num_rows.bit_length()):
        breakouts = np.maximum(breakouts, breakouts[successor])
        successor = successor[successor]
    return candidates[successor], breakouts


def _last_break(
    band: Numbers,
    start_row: Numbers,
    reset_row: Numbers,
    prev_close: Numbers,
    close: Numbers,
) -> Numbers:
    """Return the row of the last close beyond a band, or -inf if there is none.

    A breakout resets the band by the next row, so only `reset_row` and the row before are checked.
    """
    is_prev_breakout = (prev_close > band) & (reset_row - 1 > start_row)
    prev_breakout_row = np.where(is_prev_breakout, reset_row - 1, -np.inf)
    return np.where(close > band, reset_row, prev_breakout_row)
