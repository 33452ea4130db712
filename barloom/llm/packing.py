"""Pack documents into training sequences using online sum-of-squares bin packing.

Based on Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006).
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.llm.tokens import Piece, Vocabulary, map_token_streams

_NUMERIC_COLUMNS = ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")
_PIECE_SCHEMA = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"
_PIECES_PER_BATCH = 1024

Sequence = list[Piece]


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, max_open: int = 4096
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most `capacity` tokens.

    Each partition is packed independently, in one pass and without a shuffle. A document longer
    than `capacity` is split into full sequences and a remainder. When the partition ends, or more
    than `max_open` sequences are open, the emptiest ones are split to fill the others, so at most
    one of them is left partially filled.

    Returns one row per piece: `sequence_id` and `offset` in that sequence, `doc_id` and `start` in
    that document, `length`, the document's `doc_tokens`, and the token `ids` as little-endian
    uint32 values. Every token belongs to exactly one piece. A null or empty text yields only the
    end-of-text token. Rows with a null `doc_id` are dropped, duplicate rows are each packed, and
    other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least one token, not {capacity}")
    return map_token_streams(
        docs, vocabulary, partial(_pack_stream, capacity, max_open), _PIECE_SCHEMA
    )


class OpenSequencePool:
    """Partially filled sequences, indexed by fill level (token count)."""

    def __init__(self, capacity: int):
        self.open = 0
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._sequences: dict[int, list[Sequence]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding `size` tokens minimizes the sum of squared counts.

        Level 0 opens a new sequence. Empty and full sequences are excluded from the per-level
        counts, and ties go to the highest level.
        """
        source_counts = self._counts[: self._capacity - size + 1]
        target_counts = self._counts[size:]
        cost_delta = 2 * (target_counts - source_counts + 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int32).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Sequence | None:
        """Add a piece at its best fill level, and return the sequence if it is now full."""
        level = self.best_level(len(piece.ids))
        sequence = self._take(level) if level else []
        sequence.append(piece)
        level += len(piece.ids)
        if level == self._capacity:
            return sequence
        self._sequences[level].append(sequence)
        self._counts[level] += 1
        self.open += 1
        return None

    def close(self) -> Iterator[Sequence]:
        """Flush all open sequences, filling the fullest with pieces split from the emptiest."""
        levels = np.repeat(np.arange(len(self._counts)), self._counts)
        pending = deque(map(self._take, levels.tolist()))
        while pending:
            sequence = pending.pop()
            remaining_capacity = self._capacity - sum(
                len(piece.ids) for piece in sequence
            )
            while remaining_capacity and pending:
                piece = pending[0].pop()
                if len(piece.ids) > remaining_capacity:
                    pending[0].append(piece.part(remaining_capacity))
                    piece = piece.part(0, remaining_capacity)
                elif not pending[0]:
                    pending.popleft()
                sequence.append(piece)
                remaining_capacity -= len(piece.ids)
            yield sequence

    def _take(self, level: int) -> Sequence:
        self._counts[level] -= 1
        self.open -= 1
        return self._sequences[level].pop()


def pack_sum_of_squares(
    documents: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[Sequence]:
    """Pack a stream of documents, yielding each sequence as soon as it is full."""
    pool = OpenSequencePool(capacity)
    for document in documents:
        yield from filter(None, map(pool.place, document.split(capacity)))
        if pool.open > max_open:
            yield from pool.close()
    yield from pool.close()


def _pack_stream(
    capacity: int, max_open: int, documents: Iterator[Piece], first_id: int
) -> Iterator[pa.RecordBatch]:
    rows = _piece_rows(pack_sum_of_squares(documents, capacity, max_open), first_id)
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch)], [*_NUMERIC_COLUMNS, "ids"]
        )


def _piece_rows(sequences: Iterable[Sequence], first_id: int) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for doc_id, start, ids, doc_tokens in sequence:
            yield sequence_id, offset, doc_id, start, len(
                ids
            ), doc_tokens, ids.tobytes()
            offset += len(ids)
