"""Text batches stored as one byte array, with words stored as arrays of offsets and hashes."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.kernels.arrays import (
    range_coverage_mask,
    expand_ranges,
    offsets,
    find_true_runs,
)
from barloom.llm.kernels.hashing import leading_bytes, span_hashes, window_hashes

_FOLDED_ASCII = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class TextBatch:
    """Space-separated UTF-8 texts in one byte array, padded with eight trailing spaces."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        bounds = offsets(np.fromiter(map(len, values), np.int64, len(values)) + 1)
        data = np.frombuffer(b" ".join([*values, b" " * 8]), np.uint8)
        return TextBatch(data, bounds[:-1], bounds[1:] - 1)

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to character offsets within their respective texts."""
        starts = self.starts[self.owner(positions)]
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - skipped

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return each text with the given byte ranges removed. The ranges must not overlap."""
        size = len(self.data)
        keep_mask = range_coverage_mask(
            self.starts, self.ends, size
        ) & ~range_coverage_mask(starts, ends, size)
        lengths = self.ends - self.starts
        np.subtract.at(lengths, self.owner(starts), ends - starts)
        buffers = map(
            pa.py_buffer, (offsets(lengths).astype(np.int32), self.data[keep_mask])
        )
        return pa.Array.from_buffers(pa.binary(), len(self), [None, *buffers])

    def ascii_lower(self) -> TextBatch:
        """Return the batch with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.starts, self.ends
        )

    def folded(self) -> TextBatch:
        """Lowercase texts and replace non-alphanumerics with spaces, preserving byte offsets."""
        data = np.frombuffer(bytearray(self.data).translate(_FOLDED_ASCII), np.uint8)
        char_starts = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
        packed_chars = leading_bytes(data, char_starts, widths)
        encoded = pa.array(packed_chars).dictionary_encode()
        folded = np.fromiter(
            map(_casefold_character, encoded.dictionary.to_pylist()), np.uint64
        )
        folded = folded[encoded.indices.to_numpy()]
        changed = np.flatnonzero(folded != packed_chars)
        char_idx, byte_idx = expand_ranges(widths[changed])
        data[char_starts[changed][char_idx] + byte_idx] = folded[changed][char_idx] >> (
            8 * byte_idx
        ).view(np.uint64)
        return TextBatch(data, self.starts, self.ends)

    def words(self) -> WordBatch:
        """Split the texts into words on ASCII whitespace."""
        starts, ends = find_true_runs(
            (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        )
        bounds = np.append(np.searchsorted(starts, self.starts), len(starts))
        return WordBatch(starts, ends, span_hashes(self.data, starts, ends), bounds)


@dataclass(frozen=True)
class WordBatch:
    """Word offsets and hashes for a text batch. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owner(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a `width`-word window fits within one text."""
        first_words = self.bounds[:-1]
        return range_coverage_mask(
            first_words, np.maximum(self.bounds[1:] - width + 1, first_words), len(self)
        )

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return the hashes of each text's `width`-word shingles.

        A shorter text yields a single hash of all its words, or none if it has no words.
        """
        counts = self.counts
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], width - 1), 0)
        hashes = window_hashes(padded, width)
        starts = offsets(counts + width - 1)[:-1]
        ends = starts + np.maximum(counts - width + 1, counts > 0)
        return [hashes[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _casefold_character(packed: int) -> int:
    encoded = packed.to_bytes((packed.bit_length() + 7) // 8, "little")
    character = encoded.decode(errors="replace")[0]
    is_word_char = unicodedata.category(character)[0] in "LMN"
    folded = character.lower().encode() if is_word_char else b" " * len(encoded)
    return int.from_bytes(folded, "little") if len(folded) == len(encoded) else packed
