"""Unit tests for recurrences: known values and equivalence of chunk summaries to a single pass."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.operators.recurrences import Smoother, TrailingBand
from tests.builders import NAN

SPLIT_POINTS = st.sets(st.integers(1, 59), max_size=8)


def assert_chunked_matches_single_pass(recurrence, inputs, split_points):
    boundaries = sorted(point for point in split_points if point < len(inputs[0]))
    final_state, expected_output = recurrence.run(recurrence.start, *inputs)
    state = recurrence.start
    outputs = []
    start_states = []
    summaries = []
    for chunk in zip(*(np.split(values, boundaries) for values in inputs)):
        expected_state, output = recurrence.run(state, *chunk)
        start_states.append(state)
        summaries.append(list(recurrence.summarize(*chunk)))
        state = recurrence.skip(state, summaries[-1])
        np.testing.assert_allclose(state, expected_state, atol=1e-9)
        outputs.append(output)
    np.testing.assert_allclose(state, final_state, atol=1e-9)
    np.testing.assert_allclose(np.hstack(outputs), expected_output, atol=1e-9)

    def merge(partials):
        mid = len(partials) // 2
        return (
            recurrence.join(merge(partials[:mid]), merge(partials[mid:]))
            if mid
            else partials[0]
        )

    for i, start_state in enumerate(start_states):
        np.testing.assert_allclose(
            recurrence.skip(start_state, merge(summaries[i:])), final_state, atol=1e-9
        )


def test_smoother_starts_at_first_input_and_decays_over_gaps():
    smoother = Smoother("y", "x", alpha=0.25, warm_up=2)
    _, (levels,) = smoother.run(smoother.start, np.array([NAN, 10, 20, NAN, 30]))
    np.testing.assert_allclose(levels, [NAN, NAN, 12.5, 12.5, 17.884615])


def test_smoother_uses_same_gap_weighting_at_alpha_one_half():
    smoother = Smoother("y", "x", alpha=0.5)
    _, (levels,) = smoother.run(smoother.start, np.array([6, NAN, 12]))
    assert levels[-1] == pytest.approx((0.25 * 6 + 0.5 * 12) / 0.75)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.floats(-100, 100) | st.just(NAN) | st.just(3.0), min_size=1, max_size=60
    ),
    st.integers(1, 20),
    SPLIT_POINTS,
)
def test_chunked_smoother_matches_single_pass(values, period, split_points):
    assert_chunked_matches_single_pass(
        Smoother("y", "x", 1 / period, period), [np.array(values)], split_points
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-3, 3), st.integers(-2, 9)), min_size=1, max_size=60
    ),
    st.integers(0, 5),
    st.sampled_from([1, -1]),
    SPLIT_POINTS,
)
def test_chunked_trailing_band_matches_single_pass(moves, warm_up, side, split_points):
    price_changes, band_offsets = np.array(moves, dtype=float).T
    close = price_changes.cumsum()
    proposed = close + side * band_offsets
    proposed[:warm_up] = NAN
    band = TrailingBand(("band", "age"), ("proposed", "previous", "close"), side)
    assert_chunked_matches_single_pass(
        band, [proposed, np.append(NAN, close[:-1]), close], split_points
    )


def test_merged_summary_stops_growing_once_all_incoming_bands_are_replaced():
    close = np.arange(20_001) / 1000
    band = TrailingBand(("band", "age"), ("proposed", "previous", "close"), side=1)
    chunks = zip(
        *(np.split(values, 20) for values in (close[1:] + 3, close[:-1], close[1:]))
    )
    summaries = [band.summarize(*chunk) for chunk in chunks]
    assert len(reduce(band.join, summaries)) == len(reduce(band.join, summaries[:4]))
