"""Word-level substring deduplication using fixed-block anchors.

1. Split every document into non-overlapping, half-window blocks (the anchors). The first
   occurrence of any repeated window contains a complete anchor.
2. Probe the anchors of the whole corpus with every block-sized sliding window.
3. Extend each hit to the full windows around it, and merge those that also occur earlier into
   maximal duplicate spans. Extended hits are compared in bulk by fingerprint, since pairwise
   comparison would take quadratic time for a passage shared by many documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.llm.chunks import (
    CHUNK_BYTES,
    NO_RESULT,
    HashLookup,
    DuplicateHashIndex,
    Chunk,
    ChunkedCorpus,
    HashCounts,
    assign_buckets,
)
from barloom.llm.kernels.arrays import (
    run_start_mask,
    range_coverage_mask,
    find_equal_runs,
    expand_ranges,
    stable_argsort,
    build_struct_lists,
    find_true_runs,
)
from barloom.llm.kernels.hashing import window_hashes
from barloom.llm.kernels.texts import WordBatch
from barloom.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleExchange, unpack_blocks

_ANCHOR, _PROBE = 0, 1
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs at an earlier position.

    Earlier means in a document with a smaller ID, or at a lower offset in the same document. Words
    are split on ASCII whitespace and compared exactly; windows are matched against the original
    input, not the text left after removal.

    Returns the documents with the remaining `text`, the input's `n_words`, `n_removed`, and the
    maximal `removed` ranges as word offsets. Whitespace outside those ranges is preserved. Null and
    empty texts are returned as empty strings. Rows with a null ID are dropped. Rows that share an
    ID are ordered by text, so only one copy of a duplicate row keeps its passages.
    """
    if window < 1:
        raise ValueError(f"window must be at least one word, not {window}")
    anchor_size = (window + 1) // 2
    corpus = ChunkedCorpus.of(docs, chunk_bytes)
    hits = DuplicateHashIndex.take(
        corpus, partial(_hash_anchors_and_probes, anchor_size), _find_matched_anchors
    )
    exchange = corpus.post
    extended = hits.map(
        partial(_extend_hits, anchor_size, window, corpus.buckets, exchange),
        SHUFFLE_BLOCK_SCHEMA,
    )
    grouped = exchange.deliver(extended).groupBy("address")
    duplicates = grouped.applyInArrow(
        lambda blocks: _find_duplicate_occurrences(exchange, blocks),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return corpus.rewrite(
        exchange.deliver(duplicates),
        partial(_remove_duplicate_spans, window),
        _RESULT_SCHEMA,
    )


def _hash_probes(words: WordBatch, anchor_size: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(words.fits(anchor_size))
    return starts, window_hashes(words.hashes, anchor_size)[starts]


def _hash_anchors_and_probes(
    anchor_size: int, chunk: Chunk
) -> tuple[np.ndarray, np.ndarray]:
    words = chunk.texts.words()
    starts, hashes = _hash_probes(words, anchor_size)
    doc_idx, anchor_idx = expand_ranges(words.counts // anchor_size)
    marks = np.full(len(words), _PROBE, np.uint16)
    marks[words.bounds[doc_idx] + anchor_idx * anchor_size] = _ANCHOR
    return hashes, marks[starts]


def _find_matched_anchors(hash_counts: HashCounts) -> np.ndarray:
    return np.where(hash_counts.marks == _ANCHOR, _ANCHOR, NO_RESULT)


def _extend_hits(
    anchor_size: int,
    window: int,
    buckets: int,
    exchange: ShuffleExchange,
    chunk: Chunk,
    lookup: HashLookup,
) -> pa.Table:
    """Extend hits to full windows and send each one's first occurrence in the chunk to its bucket.

    Later occurrences in the chunk are known duplicates. They are sent to a negative address unique
    to the chunk, which returns them without comparison.
    """
    words = chunk.texts.words()
    probes, hashes = _hash_probes(words, anchor_size)
    hits = probes[lookup(hashes) != NO_RESULT]
    candidate_mask = range_coverage_mask(
        np.maximum(hits - anchor_size + 1, 0), hits + 1, len(words)
    )
    starts = np.flatnonzero(candidate_mask & words.fits(window))
    fingerprints = window_hashes(words.hashes, window)[starts]
    order = stable_argsort(fingerprints)
    starts = starts[order].astype(np.uint32)
    fingerprints = fingerprints[order]
    bucket = assign_buckets(
        window_hashes(words.hashes, window, seed=1)[starts], buckets
    )
    is_first = run_start_mask(fingerprints, bucket)
    doc_ids = np.repeat(chunk.doc_ids, words.counts)[starts[is_first]]
    candidate_blocks = exchange.pack(
        bucket[is_first],
        chunk.number,
        fingerprints[is_first],
        doc_ids,
        starts[is_first],
    )
    duplicates = np.sort(starts[~is_first])
    duplicate_blocks = exchange.pack(
        np.full(len(duplicates), ~chunk.number), chunk.number, duplicates
    )
    return pa.concat_tables([candidate_blocks, duplicate_blocks])


def _find_duplicate_occurrences(
    exchange: ShuffleExchange, blocks: pa.Table
) -> pa.Table:
    bucket = blocks["address"][0].as_py()
    if bucket < 0:
        senders, starts = unpack_blocks(blocks, np.uint32)
        return exchange.pack(senders, ~bucket, starts)
    senders, fingerprints, doc_ids, starts = unpack_blocks(
        blocks, np.uint64, np.int64, np.uint32
    )
    order = np.argsort(fingerprints)
    run_starts, run_lengths = find_equal_runs(fingerprints[order])
    min_doc_ids = np.minimum.reduceat(doc_ids[order], run_starts)
    duplicate_idx = order[doc_ids[order] > np.repeat(min_doc_ids, run_lengths)]
    return exchange.pack(senders[duplicate_idx], bucket, starts[duplicate_idx])


def _remove_duplicate_spans(
    window: int, chunk: Chunk, blocks: pa.Table
) -> dict[str, pa.Array]:
    texts, words = chunk.texts, chunk.texts.words()
    starts = np.sort(unpack_blocks(blocks, np.uint32)[1]).astype(np.int64)
    # Pad each document with one empty position so spans cannot merge across document boundaries.
    padded_starts = starts + words.owner(starts)
    padded_bounds = words.bounds + np.arange(len(texts) + 1)
    span_starts, span_ends = find_true_runs(
        range_coverage_mask(padded_starts, padded_starts + window, padded_bounds[-1])
    )
    doc_idx = np.searchsorted(padded_bounds, span_starts, "right") - 1
    span_starts = span_starts - doc_idx
    span_ends = span_ends - doc_idx
    doc_starts = words.bounds[doc_idx]
    # Extend each removed span to include its trailing whitespace.
    next_word_starts = np.append(words.starts, len(texts.data))[span_ends]
    deduped = texts.without(
        words.starts[span_starts], np.minimum(next_word_starts, texts.ends[doc_idx])
    )
    return {
        "text": deduped.view(pa.string()),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            np.bincount(doc_idx, span_ends - span_starts, len(texts)).astype(np.int64)
        ),
        "removed": build_struct_lists(
            doc_idx,
            len(texts),
            start=span_starts - doc_starts,
            end=span_ends - doc_starts,
        ),
    }
