"""Tokenization of whole documents within a Spark task."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, spark_partition_id
from tokenizers import Tokenizer

from barloom.llm.frames import select_doc_texts, text_slices
from barloom.llm.kernels.arrays import offsets, stable_argsort

TOKEN_ID_DTYPE = np.dtype("<u4")

_SEQUENCE_BITS = 33
_WORDS_PER_CALL = 64
_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = (
    " It's the 42nd Naïve try, (really) .\nWhy?\t \r\n\x0b\x0cSO: one; two! The end. "
)


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def part(self, start: int, end: int | None = None) -> Piece:
        """Return a copy of the given slice of this piece."""
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())

    def split(self, size: int) -> Iterator[Piece]:
        """Split into pieces of `size` tokens. The last piece may be shorter."""
        return (
            self.part(start, start + size) for start in range(0, len(self.ids), size)
        )


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and the EOS token id appended to every document."""

    definition: str
    end_id: int

    @staticmethod
    def from_file(path: str, end_id: int) -> Vocabulary:
        """Read a `tokenizers` JSON file on the driver. Executors do not need access to the file."""
        return Vocabulary(Path(path).read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the largest possible token id, including the EOS id."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


def map_token_streams(
    docs: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[Iterator[Piece], int], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Tokenize each partition in `doc_id` order and apply `func` to its documents.

    `func` also receives the start of a sequence id range that is unique to the partition. No
    shuffle is needed, and a retried task produces the same rows.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        vocabulary.definition
    )
    eos = np.array([vocabulary.end_id], TOKEN_ID_DTYPE)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encode = _Encoder(tokenizer_broadcast.value)
        for batch in filter(len, batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
            ):
                yield Piece(
                    doc_id,
                    0,
                    np.concatenate([ids, eos], dtype=TOKEN_ID_DTYPE),
                    len(ids) + 1,
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(filter(len, batches), None)) is not None:
            first_sequence_id = first_batch["stream"][0].as_py() << _SEQUENCE_BITS
            yield from func(
                tokenize_batches(chain([first_batch], batches)), first_sequence_id
            )

    sorted_df = select_doc_texts(docs).sortWithinPartitions("doc_id", "text")
    columns = {"text": make_valid_utf8("text"), "stream": spark_partition_id()}
    return sorted_df.withColumns(columns).mapInArrow(process_partition, schema)


class _Encoder:
    """Encodes batches of texts.

    If the tokenizer ignores case and whitespace and marks word endings, each distinct word in a
    batch is encoded only once. A probe text is used to check whether this fast path applies.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The word cache outlives its model, so a reused Python worker would leak memory per task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        self._by_word = next(
            _encode_by_distinct_words([probe], self._words)
        ) == self._one_by_one(probe)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        batches = [texts[part].cast(pa.string()) for part in text_slices(texts)]
        if self._by_word:
            encoded = _encode_by_distinct_words(batches, self._words)
        else:
            encoded = map(self._one_by_one, batches)
        return (ids.values.to_numpy() for id_lists in encoded for ids in id_lists)

    def _words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, reusing ids for those that differ only in case or trailing punctuation."""
        stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        has_one_punct = pc.equal(
            pc.subtract(pc.binary_length(words), pc.binary_length(stripped)), 1
        )
        separated = pc.binary_join_element_wise(
            stripped, pc.utf8_slice_codeunits(words, -1), " "
        )
        spaced = pc.if_else(
            pc.and_(has_one_punct, pc.utf8_is_alpha(stripped)), separated, words
        )
        normalized = pc.if_else(
            pc.utf8_is_alpha(stripped), pc.ascii_lower(spaced), spaced
        )
        return next(_encode_by_distinct_words([normalized], self._bare_words))

    def _bare_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching alphabetic ones and splitting their ids at end-of-word tokens."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        bounds = np.append(
            np.arange(0, len(alpha_words), _WORDS_PER_CALL), len(alpha_words)
        ).astype(np.int32)
        ids = self._one_by_one(
            pc.binary_join(pa.ListArray.from_arrays(bounds, alpha_words), " ")
        ).values
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(word_ends) != len(alpha_words):
            return self._one_by_one(words)
        alpha_ids = pa.ListArray.from_arrays(
            np.append(0, word_ends).astype(np.int32), ids
        )
        combined_ids = pa.concat_arrays(
            [self._one_by_one(words.filter(~is_alpha)), alpha_ids]
        )
        return combined_ids.take(stable_argsort(stable_argsort(is_alpha)))

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = array("I")
        bounds = [0]
        for text in texts.to_pylist():
            ids.fromlist(encode([text], add_special_tokens=False)[0].ids)
            bounds.append(len(ids))
        return pa.ListArray.from_arrays(bounds, np.asarray(ids, np.uint32))


def _encode_by_distinct_words(
    batches: list[pa.Array], encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Yield token ids for each batch of texts, encoding each distinct word once across batches."""
    word_lists = pc.ascii_split_whitespace(pa.chunked_array(batches))
    word_counts = pc.list_value_length(word_lists).to_numpy()
    words = pc.list_flatten(word_lists).dictionary_encode()
    del word_lists
    ids = encode(words.chunk(0).dictionary)
    word_idx = pa.chunked_array([chunk.indices for chunk in words.chunks])
    for batch in batches:
        bounds = offsets(word_counts[: len(batch)])
        word_counts = word_counts[len(batch) :]
        encoded = ids.take(word_idx[: bounds[-1]].to_numpy())
        word_idx = word_idx[bounds[-1] :]
        yield pa.ListArray.from_arrays(encoded.offsets.take(bounds), encoded.values)
