"""Sorting, grouping and range utilities for flat arrays."""

import numpy as np
import pyarrow as pa


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end of the last range."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand range lengths into each element's range index and position within that range."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) - offsets(lengths)[range_ids]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of every run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions in any range. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    When a key and its index fit into 64 bits, sorting the packed values is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def build_struct_lists(
    row_ids: np.ndarray, num_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build one list of structs per row. The field arrays must be sorted by `row_ids`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    list_offsets = offsets(np.bincount(row_ids, minlength=num_rows)).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, structs)


class HashIndex:
    """A sorted index of hashes, with a bitmap that rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = stable_argsort(hashes)
        self._sorted = hashes[self._order]
        self._present = np.zeros(16 << len(hashes).bit_length(), bool)
        self._present[self._slots(hashes)] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching probes, in order, and their first positions in `hashes`."""
        candidates = np.flatnonzero(self._present[self._slots(probes)])
        positions = np.searchsorted(self._sorted, probes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[positions] == probes[candidates]
        return candidates[is_match], self._order[positions[is_match]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._present) - 1)
