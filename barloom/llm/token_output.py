"""Sequence packing into training matrices, using best-fit decreasing to reduce truncation.

Based on Ding et al., "Fewer truncations improve language modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.llm.kernels.arrays import offsets
from barloom.llm.tokens import Piece, Vocabulary, map_token_streams

MATRIX_COLUMNS = ("input_ids", "position_ids")

_SEQUENCE_SCHEMA = (
    "sequence_id long, dtype string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)
_TOKENS_PER_BATCH = 1 << 20
# Keep row groups small: both the writer and the trainer hold a whole row group in memory.
_ROW_GROUP_BYTES = 16 << 20


def write_token_matrices(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    width: int = 2048,
    pad_id: int = 0,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize and pack all documents, write them to a new `path`, and return the written data.

    Each partition is packed in pools of about `pool_tokens` tokens, without a shuffle. Only
    documents longer than `width` are split, into full rows and a remainder. No tokens are dropped.

    The Parquet output has one row per sequence. `input_ids` and `position_ids` each hold one matrix
    row of `width` values of the NumPy type `dtype`; use `to_matrices` to decode them. Positions
    restart at 0 in each segment. `cu_seqlens` holds the segment boundaries, from 0 to the start of
    the padding. `doc_ids` and `doc_starts` give each segment's source document and token offset.

    A null or empty text produces only the EOS token. Rows with a null id are dropped, duplicate
    rows are each packed, and other columns are ignored. Pieces of equal length are placed in
    document id order.
    """
    if width < 1:
        raise ValueError(f"width must be at least one token, not {width}")
    dtype = (
        "<u2" if max(vocabulary.largest_id(), pad_id, width - 1) <= 0xFFFF else "<u4"
    )
    pack = partial(_pack_stream, _MatrixFormat(width, pad_id, dtype), pool_tokens)
    packed_df = map_token_streams(docs, vocabulary, pack, _SEQUENCE_SCHEMA)
    write_options = {
        f"parquet.enable.dictionary#{name}": False for name in MATRIX_COLUMNS
    }
    packed_df.write.options(**write_options).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    ).parquet(path)
    return docs.sparkSession.read.schema(_SEQUENCE_SCHEMA).parquet(path)


def to_matrices(sequences: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """Decode saved sequences into token id and position matrices. Requires at least one row."""
    dtype = sequences["dtype"][0].as_py()
    buffers = {name: b"".join(sequences[name].to_pylist()) for name in MATRIX_COLUMNS}
    return {
        name: np.frombuffer(buffers[name], dtype).reshape(len(sequences), -1)
        for name in buffers
    }


class CapacityTree:
    """A max segment tree that indexes partially filled sequences by remaining capacity."""

    def __init__(self, width: int):
        self._leaves = 1 << width.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, seq_idx: int, capacity: int) -> None:
        """Register a sequence with its remaining capacity."""
        self._sequences[capacity].append(seq_idx)
        self._update(capacity)

    def take_best_fit(self, size: int) -> tuple[int, int] | None:
        """Pop the tightest fit for `size` tokens as (index, capacity), or None if nothing fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        capacity = node - self._leaves
        seq_idx = self._sequences[capacity].pop()
        self._update(capacity)
        return seq_idx, capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            self._largest[node] = self._largest[2 * node + 1] or self._largest[2 * node]


def best_fit_decreasing(pieces: Iterable[Piece], width: int) -> list[list[Piece]]:
    """Pack each piece, longest first, into the sequence where it leaves the least free capacity."""
    sequences: list[list[Piece]] = []
    tree = CapacityTree(width)
    for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
        seq_idx, capacity = tree.take_best_fit(len(piece.ids)) or (
            len(sequences),
            width,
        )
        if seq_idx == len(sequences):
            sequences.append([])
        sequences[seq_idx].append(piece)
        if capacity > len(piece.ids):
            tree.add(seq_idx, capacity - len(piece.ids))
    return sequences


@dataclass(frozen=True)
class _MatrixFormat:
    width: int
    pad_id: int
    dtype: str

    def batch(
        self, sequences: list[list[Piece]], first_sequence_id: int
    ) -> pa.RecordBatch:
        ids = np.full((len(sequences), self.width), self.pad_id, self.dtype)
        positions = np.zeros_like(ids)
        pos_range = np.arange(self.width, dtype=self.dtype)
        bounds = [
            offsets([len(piece.ids) for piece in row]).tolist() for row in sequences
        ]
        for row, sequence in enumerate(sequences):
            for piece, start, end in zip(sequence, bounds[row], bounds[row][1:]):
                ids[row, start:end], positions[row, start:end] = (
                    piece.ids,
                    pos_range[: end - start],
                )
        return pa.record_batch(
            {
                "sequence_id": first_sequence_id + np.arange(len(sequences)),
                "dtype": [self.dtype] * len(sequences),
                "input_ids": [row.tobytes() for row in ids],
                "position_ids": [row.tobytes() for row in positions],
                "cu_seqlens": pa.array(bounds, pa.list_(pa.int32())),
                "doc_ids": [[piece.doc_id for piece in row] for row in sequences],
                "doc_starts": [[piece.start for piece in row] for row in sequences],
            }
        )


def _pack_stream(
    matrix_format: _MatrixFormat,
    pool_tokens: int,
    documents: Iterator[Piece],
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    width = matrix_format.width
    batch_size = max(_TOKENS_PER_BATCH // matrix_format.width, 1)
    while sequences := best_fit_decreasing(
        _fill_piece_pool(documents, width, pool_tokens), width
    ):
        for start in range(0, len(sequences), batch_size):
            yield matrix_format.batch(
                sequences[start : start + batch_size], first_sequence_id + start
            )
        first_sequence_id += len(sequences)
        sequences.clear()


def _fill_piece_pool(
    documents: Iterator[Piece], width: int, token_budget: int
) -> Iterator[Piece]:
    """Yield the pieces of whole documents until at least `token_budget` tokens are consumed."""
    for document in documents:
        yield from document.split(width)
        token_budget -= len(document.ids)
        if token_budget <= 0:
            return
