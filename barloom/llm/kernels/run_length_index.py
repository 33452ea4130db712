"""A run-length compressed Burrows-Wheeler (BWT) index with suffix samples at run boundaries.

Based on Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space" (2018),
with the one-pass matching statistics of Boucher et al., "PHONI" (2021).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.kernels.arrays import (
    run_start_mask,
    find_equal_runs,
    expand_ranges,
    offsets,
    stable_argsort,
)

_ALPHABET_SIZE = 256
_LANE_BYTES = 208


class ByteRanges(NamedTuple):
    """Ranges of a byte array. Strings match only within the same group."""

    starts: np.ndarray
    ends: np.ndarray
    groups: np.ndarray


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    rows = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(rows):
        key_order = stable_argsort(keys)
        order[rows] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class RunLengthIndex:
    """An index of reference strings that computes match lengths up to `max_length` bytes.

    Stores the text, a bit vector of BWT run starts and a few values per run, but not the full
    suffix array. Each group uses a disjoint alphabet, so one index can serve many groups.
    """

    def __init__(self, data: np.ndarray, references: ByteRanges, max_length: int):
        sizes = references.ends - references.starts + 1
        reference_ids, positions = expand_ranges(sizes)
        terminators = offsets(sizes)[1:] - 1
        text = data[references.starts[reference_ids] + positions].astype(np.int16)
        self._first_letter = len(sizes)
        self._size = len(text)
        self._limit = max_length
        symbols = self._alphabets(references.groups)[reference_ids] + text
        text[terminators], symbols[terminators] = _ALPHABET_SIZE, np.arange(len(sizes))
        self._prefixes = sliding_window_view(
            np.pad(text, (0, max_length), "edge"), max_length
        )

        suffixes = suffix_array(symbols).astype(np.int32)
        bwt = symbols[suffixes - 1]
        run_starts, run_lengths = find_equal_runs(bwt)
        is_run_start = np.pad(run_start_mask(bwt), (0, -self._size % 64))
        self._top_bits = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._tops_before = offsets(np.bitwise_count(self._top_bits))

        # Sorting the runs by symbol puts them in the order of their LF-mapped rows.
        symbol_order = stable_argsort(bwt[run_starts])
        self._runs_by_row = np.empty(len(run_starts), np.int32)
        self._runs_by_row[symbol_order] = np.arange(len(run_starts))
        run_starts = run_starts[symbol_order]
        run_lengths = run_lengths[symbol_order]
        self._tops = run_starts
        self._bottoms = run_starts + run_lengths - 1
        self._symbols = bwt[run_starts]
        self._keys = self._symbols * self._size + run_starts
        self._shifts = (offsets(run_lengths)[:-1] - run_starts).astype(np.int32)
        self._top_samples, self._bottom_samples = (
            suffixes[run_starts],
            suffixes[self._bottoms],
        )

    @property
    def runs(self) -> int:
        """The number of BWT runs, which grows with distinct content rather than duplicates."""
        return len(self._tops)

    def matching_statistics(self, data: np.ndarray, queries: ByteRanges) -> np.ndarray:
        """Return the length of the longest reference match starting at each query position.

        Queries are split into overlapping lanes, which run a backward search in lockstep.
        Positions outside the queries get 0.
        """
        query_ids, lane_ids = expand_ranges(
            -((queries.starts - queries.ends) // _LANE_BYTES)
        )
        starts = queries.starts[query_ids] + lane_ids * _LANE_BYTES
        ends = np.minimum(
            starts + _LANE_BYTES + self._limit - 1, queries.ends[query_ids]
        )
        size_order = stable_argsort(ends - starts)
        sizes, positions = (ends - starts)[size_order], ends[size_order]
        alphabet_offsets = self._alphabets(queries.groups[query_ids][size_order])
        empty_match = self._tops[0], self._top_samples[0], 0
        row, suffix, match_length = (
            np.full(len(positions), value, np.int64) for value in empty_match
        )
        statistics = np.zeros(len(data), np.int32)
        for step in range(sizes.max(initial=0)):
            num_active = len(sizes) - np.searchsorted(sizes, step, "right")
            positions = positions[-num_active:] - 1
            symbol = alphabet_offsets[-num_active:] + data[positions]
            state = row[-num_active:], suffix[-num_active:], match_length[-num_active:]
            row, suffix, match_length = self._extend_left(symbol, *state)
            statistics[positions] = np.maximum(statistics[positions], match_length)
        return statistics

    def _extend_left(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        suffix: np.ndarray,
        match_length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prepend a symbol to each match, given as its BWT row, text position and length.

        On a mismatch, jump to the nearest run boundary with the target symbol, above or below,
        choosing the one whose sampled suffix has the longer common prefix (LCP) with the match.
        """
        run = self._run_of(row)
        mismatches = np.flatnonzero(self._symbols[run] != symbol)
        target = symbol[mismatches]
        prefixes = self._prefixes[suffix[mismatches]]
        prev_run = (
            np.searchsorted(self._keys, target * self._size + row[mismatches]) - 1
        )
        next_run = (prev_run + 1) % self.runs
        prev_lcp = self._shared(prefixes, self._bottom_samples[prev_run])
        next_lcp = self._shared(prefixes, self._top_samples[next_run])
        prev_lcp[self._symbols[prev_run] != target] = next_lcp[
            self._symbols[next_run] != target
        ] = -1
        use_prev = prev_lcp > next_lcp
        run[mismatches] = np.where(use_prev, prev_run, next_run)
        row[mismatches] = np.where(
            use_prev, self._bottoms[prev_run], self._tops[next_run]
        )
        suffix[mismatches] = np.where(
            use_prev, self._bottom_samples[prev_run], self._top_samples[next_run]
        )
        match_length[mismatches] = np.minimum(
            match_length[mismatches], np.maximum(prev_lcp, next_lcp)
        )
        suffix[suffix == 0] = self._size
        return (
            row + self._shifts[run],
            suffix - 1,
            np.minimum(match_length + 1, self._limit),
        )

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        prefix_bits = self._top_bits[word_idx] << (~rows & 63).view(np.uint64)
        return self._runs_by_row[
            self._tops_before[word_idx] + np.bitwise_count(prefix_bits) - 1
        ]

    def _shared(self, prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return each pair's longest common prefix length, capped at `max_length - 1`."""
        differs = prefixes != self._prefixes[suffixes]
        differs[:, -1] = True
        return differs.argmax(axis=1)

    def _alphabets(self, groups: np.ndarray) -> np.ndarray:
        return self._first_letter + groups * _ALPHABET_SIZE
