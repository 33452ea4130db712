"""Corpus-wide n-gram counts that avoid shuffling one row per occurrence.

Documents are shuffled once into chunks that fit in memory, and every pass reuses that exchange.
Each chunk pre-aggregates its n-gram hashes and sends each distinct hash to a bucket, packed into
shuffle blocks. The bucket sums the counts and returns results only for duplicate hashes. This
limits skew: a phrase that makes up a third of the corpus still costs just one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from barloom.functions.text import column_named
from barloom.llm.frames import (
    select_doc_texts,
    estimate_num_partitions,
    estimate_text_bytes,
)
from barloom.llm.kernels.arrays import HashIndex, find_equal_runs, stable_argsort
from barloom.llm.kernels.texts import TextBatch
from barloom.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleExchange, unpack_blocks

CHUNK_BYTES = 4 << 20
NO_RESULT = -1

_TAG_BITS = 32


@dataclass(frozen=True)
class Chunk:
    """The documents in one chunk, sorted by ID and text for a deterministic order across passes."""

    number: int
    doc_ids: np.ndarray
    texts: TextBatch
    other_columns: pa.ChunkedArray

    @staticmethod
    def of(table: pa.Table) -> Chunk:
        """Build a chunk from an Arrow table whose rows may be in any order."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        chunk_id = table["chunk"][0].as_py()
        doc_ids = table["doc_id"].to_numpy()
        return Chunk(chunk_id, doc_ids, TextBatch.of(table["text"]), table["others"])


@dataclass(frozen=True)
class ChunkedCorpus:
    """Documents hash-partitioned into chunks by ID, with the number of aggregation buckets."""

    rows: DataFrame
    buckets: int
    post: ShuffleExchange

    @staticmethod
    def of(docs_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> ChunkedCorpus:
        """Size the corpus and partition it into chunks of about `chunk_bytes`, dropping null IDs."""
        spark = docs_df.sparkSession
        total_bytes = estimate_text_bytes(docs_df)
        passthrough = struct(*map(column_named, docs_df.drop("text").columns)).alias(
            "others"
        )
        num_chunks = estimate_num_partitions(spark, total_bytes, chunk_bytes)
        chunk_id = pmod(xxhash64("doc_id"), lit(num_chunks))
        chunked_df = select_doc_texts(
            docs_df, passthrough, chunk_id.alias("chunk")
        ).repartition("chunk")
        return ChunkedCorpus(
            chunked_df,
            estimate_num_partitions(spark, total_bytes, 2 * chunk_bytes),
            ShuffleExchange.between(num_chunks),
        )

    def map(self, chunk_fn: Callable[[Chunk], pa.Table], schema: str) -> DataFrame:
        """Apply a function to each chunk."""
        grouped = self.rows.groupBy("chunk")
        return grouped.applyInArrow(lambda table: chunk_fn(Chunk.of(table)), schema)

    def map_with(
        self,
        messages_df: DataFrame,
        chunk_fn: Callable[[Chunk, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply a function to each chunk, cogrouped with the messages whose `address` is its ID."""
        cogrouped = self.rows.groupBy("chunk").cogroup(messages_df.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda table, messages: chunk_fn(Chunk.of(table), messages), schema
        )

    def rewrite(
        self,
        messages_df: DataFrame,
        chunk_fn: Callable[[Chunk, pa.Table], dict[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Return the documents with `text` replaced by the columns that `chunk_fn` produces."""
        added_schema = StructType.fromDDL(schema)

        def apply_with_passthrough(chunk: Chunk, messages: pa.Table) -> pa.Table:
            return pa.table(
                {"others": chunk.other_columns, **chunk_fn(chunk, messages)}
            )

        passthrough_field = self.rows.schema["others"]
        passthrough_names = (
            name
            for name in passthrough_field.dataType.names
            if name.lower() not in added_schema.names
        )
        result_df = self.map_with(
            messages_df,
            apply_with_passthrough,
            StructType([passthrough_field, *added_schema]),
        )
        return result_df.select(
            *(col("others")[name].alias(name) for name in passthrough_names),
            *added_schema.names,
        )


@dataclass(frozen=True)
class HashCounts:
    """For each duplicate hash: its count, its minimum mark, and a chunk containing that mark."""

    counts: np.ndarray
    marks: np.ndarray
    chunks: np.ndarray


HashLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DuplicateHashIndex:
    """A result for every duplicate hash in the corpus, routed to the chunks that contain it.

    Within a bucket, hashes are keyed by a 32-bit tag. The few that collide share one result based
    on their combined count, so the index can prune candidates but cannot prove equality.
    """

    chunks: ChunkedCorpus
    replies: DataFrame

    @staticmethod
    def take(
        corpus: ChunkedCorpus,
        extract_hashes: Callable[[Chunk], tuple[np.ndarray, np.ndarray]],
        compute_results: Callable[[HashCounts], np.ndarray],
    ) -> DuplicateHashIndex:
        """Build the index by counting hashes across all chunks.

        Args:
            corpus: The chunked corpus.
            extract_hashes: Returns the hashes to count in a chunk and a 16-bit mark for each.
            compute_results: Returns an integer for each duplicate hash, or `NO_RESULT`.
        """
        num_buckets = corpus.buckets
        exchange = corpus.post

        def count_chunk(chunk: Chunk) -> pa.Table:
            hashes, marks = extract_hashes(chunk)
            keys = _pack_bucket_and_tag(hashes, num_buckets)
            order = stable_argsort(keys)
            run_starts, counts = find_equal_runs(keys := keys[order])
            marks = np.minimum.reduceat(marks.astype(np.uint16)[order], run_starts)
            keys = keys[run_starts]
            counts = counts.clip(max=0xFFFF).astype(np.uint16)
            return exchange.pack(
                keys >> _TAG_BITS, chunk.number, keys.astype(np.uint32), counts, marks
            )

        def count_bucket(blocks: pa.Table) -> pa.Table:
            chunk_ids, tags, counts, marks = unpack_blocks(
                blocks, np.uint32, np.uint16, np.uint16
            )
            order = stable_argsort(tags)
            run_lengths = find_equal_runs(tags[order])[1]
            order = order[np.repeat(run_lengths > 1, run_lengths) | (counts[order] > 1)]
            chunk_ids = chunk_ids[order]
            tags = tags[order]
            marks = marks[order].astype(np.int64)
            run_starts, run_lengths = find_equal_runs(tags)
            totals = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
            min_mark_and_chunk = np.minimum.reduceat(
                marks << 32 | chunk_ids, run_starts
            )
            results = np.repeat(
                compute_results(
                    HashCounts(totals, *np.divmod(min_mark_and_chunk, 1 << 32))
                ),
                run_lengths,
            )
            has_result = results != NO_RESULT
            bucket_id = blocks["address"][0].as_py()
            return exchange.pack(
                chunk_ids[has_result],
                bucket_id,
                tags[has_result],
                results[has_result].astype(np.int64),
            )

        counts_by_bucket = exchange.deliver(
            corpus.map(count_chunk, SHUFFLE_BLOCK_SCHEMA)
        ).groupBy("address")
        return DuplicateHashIndex(
            corpus,
            exchange.deliver(
                counts_by_bucket.applyInArrow(count_bucket, SHUFFLE_BLOCK_SCHEMA)
            ),
        )

    def map(
        self,
        chunk_fn: Callable[[Chunk, HashLookup], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply a function to each chunk, passing it a lookup from hashes to their results."""
        num_buckets = self.chunks.buckets

        def apply_with_lookup(chunk: Chunk, blocks: pa.Table) -> pa.Table:
            bucket_ids, tags, values = unpack_blocks(blocks, np.uint32, np.int64)
            index = HashIndex(bucket_ids.astype(np.uint64) << _TAG_BITS | tags)

            def look_up(hashes: np.ndarray) -> np.ndarray:
                matched, value_idx = index.find(
                    _pack_bucket_and_tag(hashes, num_buckets)
                )
                results = np.full(len(hashes), NO_RESULT)
                results[matched] = values[value_idx]
                return results

            return chunk_fn(chunk, look_up)

        return self.chunks.map_with(self.replies, apply_with_lookup, schema)


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to a bucket using its upper 32 bits."""
    return (hashes >> 32) * num_buckets >> 32


def _pack_bucket_and_tag(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return assign_buckets(hashes, num_buckets) << _TAG_BITS | hashes.astype(np.uint32)
