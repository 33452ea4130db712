"""Platform-independent 64-bit hashes of byte ranges and sliding windows."""

import numpy as np

# The SplitMix64 finaliser multipliers and increment.
_FIRST, _SECOND, _GOLDEN = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_CACHE_BLOCK = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start as a uint64. Seven more bytes must follow every start."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte range."""
    lengths = ends - starts
    hashes = mix64(
        leading_bytes(data, starts, lengths) + lengths.view(np.uint64) * _GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * (
        np.arange(len(span_ids))
        - np.repeat(np.cumsum(tail_counts) - tail_counts, tail_counts)
        + 1
    )
    tail_words = leading_bytes(
        data, starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
    )
    np.add.at(
        hashes,
        span_ids,
        mix64(mix64(tail_words) + byte_offsets.view(np.uint64) * _GOLDEN),
    )
    return hashes


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of `width` values. Different seeds give unrelated hashes."""
    multipliers = mix64((np.arange(1, 65, dtype=np.uint64) + 64 * seed) * _GOLDEN) | 1
    hashes = values
    for step, multiplier in zip(_doubling_steps(width), multipliers):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return mix64(hashes + multipliers[-1])


def minimizers(data: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Return the minimum hash of any `gram` consecutive bytes in each window of `width` bytes.

    Identical windows have the same minimizer, and adjacent windows usually do too.
    """
    min_hashes = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for start in range(0, len(min_hashes), _CACHE_BLOCK):
        hashes = window_hashes(data[start : start + _CACHE_BLOCK + width - 1], gram)
        for step in _doubling_steps(width - gram + 1):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        min_hashes[start : start + _CACHE_BLOCK] = hashes
    return min_hashes


def _doubling_steps(width: int) -> list[int]:
    """Return the offsets of the successive pairwise merges that grow a window from 1 to `width`."""
    window_sizes = (1 << level for level in range((width - 1).bit_length()))
    return [min(size, width - size) for size in window_sizes]
