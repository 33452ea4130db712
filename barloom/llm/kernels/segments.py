"""Maximal scoring segments of a score sequence and their statistical significance.

Based on Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences"
(1999), and Karlin and Altschul, "Applications and statistics for multiple high-scoring segments in
molecular sequences" (1993).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A range of scores, with the cumulative sum before it (`low`) and after it (`high`)."""

    start: int
    end: int
    low: float
    high: float

    @property
    def score(self) -> float:
        """The sum of the segment's scores."""
        return self.high - self.low


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in one linear scan (Ruzzo-Tompa)."""
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores)))
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one that starts at a lower cumulative sum.
    predecessors: list[int] = []
    for pos in np.flatnonzero(scores > 0).tolist():
        segment = Segment(pos, pos + 1, *prefix_sums[pos : pos + 2].tolist())
        prev_idx = len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].low >= segment.low:
                prev_idx = predecessors[prev_idx]
            if prev_idx < 0 or segments[prev_idx].high >= segment.high:
                break
            segment = segments[prev_idx]._replace(end=segment.end, high=segment.high)
            merge_idx = prev_idx
            prev_idx = predecessors[prev_idx]
            del segments[merge_idx:], predecessors[merge_idx:]
        segments.append(segment)
        predecessors.append(prev_idx)
    return segments


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: `rate` segments per token reach `threshold`, with exponential `decay` above it."""

    threshold: float
    rate: float
    decay: float

    @staticmethod
    def fit(
        num_tokens: int, scores: list[float], threshold: float
    ) -> ExtremeValueDistribution:
        """Fit to segment scores from background text, using their excesses over `threshold`.

        A pseudo-observation of 1 is added, so with no excesses the decay is that of exact log-odds.
        """
        excesses = [1.0, *(score - threshold for score in scores if score >= threshold)]
        decay = len(excesses) / math.fsum(excesses)
        return ExtremeValueDistribution(
            threshold, len(excesses) / (num_tokens + 1), decay
        )

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return -log of the E-value, the expected number of chance segments reaching `score`."""
        return self.decay * (score - self.threshold) - math.log(self.rate * num_tokens)


def joint_surprise(normalized_scores: list[float]) -> float:
    """Return the negative log p-value of the top segments, given their negative log E-values.

    The top score alone follows a Gumbel distribution; the sum of the top `r` follows the
    Karlin-Altschul sum statistic.
    """
    sorted_scores = sorted(normalized_scores, reverse=True)
    if not sorted_scores:
        return 0.0
    total = sorted_scores[0]
    best = total if total > 30 else -math.log(-math.expm1(-math.exp(-total)))
    for count, score in enumerate(sorted_scores[1:], 2):
        if score < 1:
            break
        total += score
        correction = (
            math.lgamma(count + 1) + math.lgamma(count) - (count - 1) * math.log(total)
        )
        best = max(best, total + correction)
    return best
