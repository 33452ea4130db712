"""Batched Smith-Waterman local alignment of pairs of token sequences."""

from typing import NamedTuple

import numpy as np

from barloom.llm.kernels.arrays import (
    HashIndex,
    find_equal_runs,
    expand_ranges,
    offsets,
    stable_argsort,
)
from barloom.llm.kernels.hashing import mix64

MATCH, MISMATCH, GAP = 2, -1, -1

# Each matrix cell packs its alignment's start column into these low bits and its score above them.
_ORIGIN_BITS = 32
_CELLS_PER_STEP = 1 << 16


class Ranges(NamedTuple):
    """Sequences stored as ranges of one token array."""

    tokens: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Ranges":
        """Return the sequences at the given indices."""
        return Ranges(self.tokens, self.starts[indices], self.ends[indices])

    def tagged(self) -> np.ndarray:
        """Hash every token together with the index of its sequence."""
        seq_ids, positions = expand_ranges(self.ends - self.starts)
        return self.tokens[self.starts[seq_ids] + positions] + mix64(
            seq_ids.view(np.uint64)
        )

    def hashes(self) -> np.ndarray:
        """Hash each sequence. All sequences must be non-empty."""
        seq_ids, positions = expand_ranges(self.ends - self.starts)
        token_hashes = mix64(
            self.tokens[self.starts[seq_ids] + positions]
            + mix64(positions.view(np.uint64) + 1)
        )
        return np.add.reduceat(token_hashes, np.flatnonzero(positions == 0))

    def padded(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected sequences as rows of a padded matrix, and its validity mask."""
        starts = self.starts[indices, None]
        ends = self.ends[indices, None]
        positions = starts + np.arange((ends - starts).max())
        return self.tokens.take(positions, mode="clip"), positions < ends


def find_best_alignments(patterns: Ranges, texts: Ranges) -> np.ndarray:
    """Find the best local alignment of each pattern with its text. Both must be non-empty.

    Returns three rows: the score, and the start and end offsets into `texts.tokens`. Pairs of
    similar lengths are aligned in the same batch.
    """
    pattern_bits, text_bits = (
        np.frexp(side.ends - side.starts)[1] for side in (patterns, texts)
    )
    order = stable_argsort(shape_keys := pattern_bits * 64 + text_bits)
    alignments = np.empty((3, len(order)), np.int64)
    for start, count in zip(*find_equal_runs(shape_keys[order])):
        batch_size = max(_CELLS_PER_STEP >> int(text_bits[order[start]]), 1)
        for batch in np.array_split(
            order[start : start + count], -(-count // batch_size)
        ):
            alignments[:, batch] = _align(*patterns.padded(batch), *texts.padded(batch))
    alignments[1:] += texts.starts
    return alignments


def good_alignments(
    patterns: Ranges, texts: Ranges, min_scores: np.ndarray
) -> np.ndarray:
    """Run `find_best_alignments` for pairs that reach `min_scores`. Other pairs score below it.

    Both sides are first trimmed to the span that could contain a qualifying alignment. Pairs with
    no such span are skipped, and pairs with identical trimmed spans are aligned only once.
    """
    alignments = np.zeros((3, len(min_scores)), np.int64)
    pair_idx, texts = _prune_candidates(texts, patterns, min_scores)
    remaining_idx, patterns = _prune_candidates(
        patterns.take(pair_idx), texts, min_scores[pair_idx]
    )
    pair_idx = pair_idx[remaining_idx]
    texts = texts.take(remaining_idx)
    dedup_keys = np.stack(
        [texts.starts, texts.ends, patterns.hashes().view(np.int64)], axis=1
    )
    _, unique_idx, inverse = np.unique(
        dedup_keys, axis=0, return_index=True, return_inverse=True
    )
    alignments[:, pair_idx] = find_best_alignments(
        patterns.take(unique_idx), texts.take(unique_idx)
    )[:, inverse.ravel()]
    return alignments


def _prune_candidates(
    side: Ranges, other: Ranges, min_scores: np.ndarray
) -> tuple[np.ndarray, Ranges]:
    """Return the pairs that may reach `min_scores` and the span of `side` with their best alignment.

    Uses an upper bound: a token scores at most a match, and is always penalised if not in `other`.
    """
    lengths = side.ends - side.starts
    score_bounds = np.full(lengths.sum(), max(MISMATCH, GAP))
    score_bounds[HashIndex(other.tagged()).find(side.tagged())[0]] = MATCH
    starts = side.starts + _prunable_prefix_lengths(score_bounds, lengths, min_scores)
    ends = (
        side.ends
        - _prunable_prefix_lengths(score_bounds[::-1], lengths[::-1], min_scores[::-1])[
            ::-1
        ]
    )
    pair_idx = np.flatnonzero(starts < ends)
    return pair_idx, Ranges(side.tokens, starts, ends).take(pair_idx)


def _prunable_prefix_lengths(
    scores: np.ndarray, lengths: np.ndarray, min_scores: np.ndarray
) -> np.ndarray:
    """Find each sequence's first offset whose running sum hits `min_scores` without going negative."""
    seq_ids, positions = expand_ranges(lengths)
    # Offset each sequence below all earlier sums to reset the running minimum.
    prefix_sums = np.cumsum(scores) - seq_ids * (MATCH * lengths.max(initial=0) + 1)
    running_min = np.minimum.accumulate(prefix_sums - scores)
    run_starts, run_lengths = find_equal_runs(running_min)
    prefix_lengths = np.where(
        prefix_sums - running_min >= min_scores[seq_ids],
        np.repeat(positions[run_starts], run_lengths),
        lengths[seq_ids],
    )
    return np.minimum.reduceat(prefix_lengths, offsets(lengths)[:-1])


def _align(
    patterns: np.ndarray,
    pattern_mask: np.ndarray,
    texts: np.ndarray,
    text_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    match, mismatch, gap = (score << _ORIGIN_BITS for score in (MATCH, MISMATCH, GAP))
    columns = np.arange(texts.shape[1] + 1)
    row = np.tile(columns, (len(texts), 1))
    best = row.copy()
    for token, is_valid in zip(patterns.T, pattern_mask.T):
        is_match = (texts == token[:, None]) & text_mask & is_valid[:, None]
        diagonal = row[:, :-1] + np.where(is_match, match, mismatch)
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] + gap), columns[1:])
        # With a linear gap penalty, one running maximum covers horizontal gaps of every length.
        row = np.maximum.accumulate(row - gap * columns, axis=1) + gap * columns
        np.maximum(best, row, out=best)
    ends = (best >> _ORIGIN_BITS).argmax(axis=1)
    return *np.divmod(best[np.arange(len(best)), ends], 1 << _ORIGIN_BITS), ends
