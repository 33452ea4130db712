"""Set similarity join that finds all similar pairs by traversing two signature trees."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_FAN_OUT = 4
_WORDS_PER_STEP = 1 << 18


class TokenSets(NamedTuple):
    """Sets of tokens. `sizes` may also count unique tokens omitted from `tokens`."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray


class _Nodes(NamedTuple):
    """One tree level, holding the OR-ed bitmaps and size range of the sets below each node."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Nodes":
        group_starts = np.arange(0, len(self.smallest), _FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return _Nodes(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            )
        )


def find_similar_pairs(
    sets: TokenSets, threshold: Fraction, is_left: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both indices and the overlap of every pair with Jaccard similarity >= `threshold`.

    If `is_left` is given, only pairs of a left and a non-left set are returned. Each shared token
    has its own bit, so the number of bits two nodes have in common is an upper bound on the overlap
    of any sets below them, and is exact at the leaves.
    """
    leaves, order = _leaves(sets)
    left = right = order
    if is_left is not None:
        left, right = order[is_left[order]], order[~is_left[order]]
    levels = [
        tuple(_Nodes(*(values[side] for values in leaves)) for side in (left, right))
    ]
    while max(len(nodes.smallest) for nodes in levels[-1]) > _FAN_OUT:
        levels.append(tuple(nodes.parents() for nodes in levels[-1]))

    i = j = overlap = np.zeros(1, np.int32)
    child_i, child_j = np.divmod(np.arange(_FAN_OUT**2, dtype=np.int32), _FAN_OUT)
    for left_nodes, right_nodes in reversed(levels):
        i = (i[:, None] * _FAN_OUT + child_i).ravel()
        j = (j[:, None] * _FAN_OUT + child_j).ravel()
        is_candidate = (i < len(left_nodes.smallest)) & (j < len(right_nodes.smallest))
        if is_left is None:
            is_candidate &= i <= j
        i, j = i[is_candidate], j[is_candidate]
        max_overlap = np.minimum(left_nodes.largest[i], right_nodes.largest[j])
        is_candidate = _can_meet_threshold(
            max_overlap, left_nodes.smallest[i], right_nodes.smallest[j], threshold
        )
        i, j = i[is_candidate], j[is_candidate]
        overlap = np.minimum(
            max_overlap[is_candidate],
            _count_common_bits(left_nodes.bitmaps, i, right_nodes.bitmaps, j),
        )
        is_candidate = _can_meet_threshold(
            overlap, left_nodes.smallest[i], right_nodes.smallest[j], threshold
        )
        i = i[is_candidate]
        j = j[is_candidate]
        overlap = overlap[is_candidate]
    is_distinct = left[i] != right[j]
    return left[i[is_distinct]], right[j[is_distinct]], overlap[is_distinct]


def connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given undirected `src`-`dst` edges."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _leaves(sets: TokenSets) -> tuple[_Nodes, np.ndarray]:
    """Return one leaf per set and an order, by minimum token and size, that clusters similar sets."""
    set_ids = np.repeat(
        np.arange(len(sets.sizes)), [len(tokens) for tokens in sets.tokens]
    )
    token_ids = (
        pa.array(np.concatenate(sets.tokens)).dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(token_ids) > 1
    set_ids = set_ids[is_shared[token_ids]]
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    num_words = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros(len(sets.sizes) * num_words, np.uint64)
    np.add.at(
        bitmaps,
        set_ids * num_words + bit_idx // 64,
        np.uint64(1) << (bit_idx % 64).view(np.uint64),
    )
    order = np.lexsort((sets.sizes, [tokens.min() for tokens in sets.tokens]))
    return _Nodes(bitmaps.reshape(-1, num_words), sets.sizes, sets.sizes), order


def _count_common_bits(
    left_bitmaps: np.ndarray, i: np.ndarray, right_bitmaps: np.ndarray, j: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(i), np.int64)
    batch_size = max(_WORDS_PER_STEP // left_bitmaps.shape[1], 1)
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left_bitmaps[i[batch]] & right_bitmaps[j[batch]]
        ).sum(axis=1)
    return counts


def _can_meet_threshold(
    max_overlap: np.ndarray,
    left_min_size: np.ndarray,
    right_min_size: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Check whether sets with these minimum sizes and maximum overlap can reach `threshold`."""
    min_union = (
        np.maximum(left_min_size, max_overlap)
        + np.maximum(right_min_size, max_overlap)
        - max_overlap
    )
    return max_overlap * threshold.denominator >= min_union * threshold.numerator
