"""Text fingerprints built from Lempel-Ziv phrase dictionaries.

Based on Raff and Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard distance"
(2017): texts that compress well together share many phrases.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    col,
    least,
    lit,
    sort_array,
    try_divide,
)

from barloom.llm.frames import text_slices
from barloom.llm.kernels.arrays import run_start_mask, expand_ranges, offsets
from barloom.llm.kernels.hashing import span_hashes
from barloom.llm.kernels.texts import TextBatch

SIGNATURE_SIZE = 256

_HASH_BITS = 31
_TRIE_BYTES = 1 << 20


def add_fingerprints(
    rows: DataFrame, columns: dict[str, str] | None = None, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add a bottom-k MinHash fingerprint of each full text: its `size` smallest phrase hashes, sorted.

    `columns` maps output column names to text columns and defaults to `{"fingerprint": "text"}`.
    Identical texts have identical fingerprints and are parsed once per Arrow batch. Null or empty
    text has an empty fingerprint. All rows are preserved and no shuffle is needed.
    """
    columns = columns or {"fingerprint": "text"}
    fields = [f"of_{i}" for i in range(len(columns))]

    @arrow_udf(", ".join(f"{field} array<int>" for field in fields))
    def compute_fingerprints(*texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _compute_signature_columns(texts, size), fields
        )

    fingerprints = compute_fingerprints(
        *(col(name).cast("binary") for name in columns.values())
    )
    return rows.withColumns(
        {name: fingerprints[field] for name, field in zip(columns, fields)}
    )


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Exact if the union has at most `size` phrases, and unbiased otherwise. Two empty texts score 1.
    """
    union_sketch = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection = array_intersect(left, right)
    sample_size = least(F.size(left) + F.size(right) - F.size(intersection), lit(size))
    return coalesce(
        try_divide(F.size(array_intersect(intersection, union_sketch)), sample_size),
        lit(1.0),
    )


def lz78_phrase_boundaries(text: bytes) -> list[int]:
    """Parse a text into LZ78 phrases, each the shortest phrase not seen before.

    Returns 0 followed by each phrase's end offset. Any trailing bytes repeat an earlier phrase.
    """
    bounds = [0]
    if len(text) <= _TRIE_BYTES:
        node = root = {}
        for end, byte in enumerate(text, 1):
            if byte in node:
                node = node[byte]
            else:
                node[byte], node = {}, root
                bounds.append(end)
        return bounds
    # A set of phrases is slower than the trie, but takes a third of the memory.
    seen = set()
    for end in range(1, len(text) + 1):
        if (phrase := text[bounds[-1] : end]) not in seen:
            seen.add(phrase)
            bounds.append(end)
    return bounds


def _compute_signatures(column: pa.Array, size: int) -> pa.ListArray:
    texts = TextBatch.of(column)
    bounds_per_text = [
        np.array(lz78_phrase_boundaries(text), np.int64) for text in column.to_pylist()
    ]
    text_idx = np.repeat(
        np.arange(len(texts)), [len(bounds) - 1 for bounds in bounds_per_text]
    )
    starts = (
        np.concatenate([bounds[:-1] for bounds in bounds_per_text])
        + texts.starts[text_idx]
    )
    ends = (
        np.concatenate([bounds[1:] for bounds in bounds_per_text])
        + texts.starts[text_idx]
    )
    hashes = span_hashes(texts.data, starts, ends) >> (64 - _HASH_BITS)
    packed_keys = np.sort(text_idx << _HASH_BITS | hashes.view(np.int64))
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    counts = np.bincount(packed_keys >> _HASH_BITS, minlength=len(texts))
    min_hashes = packed_keys[expand_ranges(counts)[1] < size] & ((1 << _HASH_BITS) - 1)
    list_offsets = offsets(np.minimum(counts, size))
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), min_hashes.astype(np.int32)
    )


def _compute_signature_columns(
    columns: tuple[pa.Array, ...], size: int
) -> list[pa.Array]:
    encoded = pa.chunked_array(
        [column.fill_null(b"") for column in columns]
    ).dictionary_encode()
    unique_texts = encoded.chunk(0).dictionary
    signature_batches = [
        _compute_signatures(unique_texts[batch_slice], size)
        for batch_slice in text_slices(unique_texts)
    ]
    signatures = pa.concat_arrays(signature_batches)
    return [signatures.take(column.indices) for column in encoded.chunks]
