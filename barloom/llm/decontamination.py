"""Detect exact and fuzzy matches of benchmark items in training text.

Short n-grams of the items serve as seeds. The first pass over the corpus computes each seed's
document frequency. The second joins passages to items on those seeds and scores each candidate
pair by word-level Smith-Waterman alignment. Pairs with only common or shared seeds are first
pruned by an upper bound on their score, which drops no true matches. Neither pass shuffles text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from barloom.llm.frames import select_doc_texts, split_batches, estimate_text_bytes
from barloom.llm.kernels.alignment import (
    MATCH,
    Ranges,
    find_best_alignments,
    good_alignments,
)
from barloom.llm.kernels.arrays import (
    HashIndex,
    run_start_mask,
    find_equal_runs,
    expand_ranges,
    offsets,
    stable_argsort,
)
from barloom.llm.kernels.hashing import window_hashes
from barloom.llm.kernels.texts import TextBatch, WordBatch
from barloom.plans.scratch import materialize

_MATCH_SCHEMA = (
    "doc_id long, item_id long, start long, end long, score long, similarity double"
)
# Approximate number of (hit, item) pairs or candidate words held in memory at once.
_STEP = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for a contamination match. Words are lowercased runs of letters and digits.

    An alignment scores +2 per matching word and -1 per substitution, deletion or insertion. A match
    must score at least as high as an exact quote of `min_share` of the item, with the quote length
    clamped between `min_words` and `enough_words` and capped at the item length.

    Attributes:
        seed_words: Seed n-gram length. A match needs this many consecutive exact words to be found.
        rare_share: A seed is rare if it occurs in at most this fraction of all documents.
        rare_documents: A seed is also rare if it occurs in at most this many documents.
        band_words: Maximum shift from insertions and deletions between two seeds of a match.
        block_bytes: Maximum size of the benchmark text broadcast at once.
    """

    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    rare_share: float = 0.001
    rare_documents: int = 100
    band_words: int = 12
    block_bytes: int = 8 << 20

    def quote_words(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the exact-quote length that sets the score threshold for each item length."""
        quote_lengths = np.ceil(self.min_share * item_lengths).clip(
            self.min_words, self.enough_words
        )
        return np.minimum(quote_lengths, item_lengths)


def find_contamination(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find every passage that matches an item in `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `item_id`, the passage's `start` and `end` character offsets, its alignment
    `score`, and `similarity`, which is 1 for an exact match of the whole item. Each benchmark block
    after the first costs two more passes over the corpus.

    Null and empty texts match nothing, rows with a null ID are dropped, matches from duplicate rows
    are deduplicated, and other columns are ignored. If alignments tie, the first is used.
    """
    items_df = benchmark.select(col("item_id").cast("long"), "text").dropna().distinct()
    num_blocks = max(math.ceil(estimate_text_bytes(items_df) / config.block_bytes), 1)
    block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    texts_df = select_doc_texts(docs_df)
    max_rare_doc_freq = max(config.rare_share * texts_df.count(), config.rare_documents)
    match_dfs = (
        _search(
            texts_df,
            SeedIndex(items_df.filter(block_col == block_id).toArrow(), config),
            max_rare_doc_freq,
        )
        for block_id in range(num_blocks)
    )
    return reduce(lambda left, right: left.union(right), match_dfs)


def decontaminate(
    docs_df: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents whose ID is reported by `find_contamination`, preserving all columns."""
    contaminated_df = find_contamination(docs_df, benchmark, config).select(
        col("doc_id").alias("leak")
    )
    return docs_df.join(
        contaminated_df, docs_df["doc_id"] == contaminated_df["leak"], "anti"
    )


class SeedIndex:
    """Inverted index from seeds to the items and positions where they occur in a benchmark block."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._item_ids = items["item_id"].to_numpy()
        words = TextBatch.of(items["text"]).folded().words()
        self._tokens = words.hashes
        self._bounds = words.bounds
        self._lengths = words.counts
        positions, hashes = self._ngrams(words)
        unique_hashes, seed = np.unique(hashes, return_inverse=True)
        item = words.owner(positions)
        first_idx = np.unique(seed * len(items) + item, return_index=True)[1]
        last_idx = (
            len(seed)
            - 1
            - np.unique((seed * len(items) + item)[::-1], return_index=True)[1]
        )
        self.seed_count = len(unique_hashes)
        self._seeds = HashIndex(unique_hashes)
        self._postings = offsets(
            np.bincount(seed[first_idx], minlength=len(unique_hashes))
        )
        self._items = item[first_idx]
        self._places = (positions - words.bounds[item])[first_idx]
        self._spreads = positions[last_idx] - positions[first_idx]

    def seeds_by_document(self, texts: TextBatch) -> np.ndarray:
        """Return each seed once per document that contains it."""
        words = texts.folded().words()
        positions, seed = self._hits(words)
        return np.unique(seed * len(texts) + words.owner(positions)) // len(texts)

    def copies(self, batch: pa.RecordBatch, is_rare: np.ndarray) -> pa.RecordBatch:
        """Return the matches in a batch of documents as `_MATCH_SCHEMA` rows."""
        texts = TextBatch.of(batch["text"])
        words = texts.folded().words()
        matches = [
            self._aligned(*candidates)
            for candidates in self._candidates(words, is_rare)
        ]
        item, scores, first_word_idx, ends = _drop_nested_matches(
            np.hstack([np.empty((4, 0), np.int64), *matches])
        )
        starts, ends = texts.characters_before(
            np.stack([words.starts[first_word_idx], words.ends[ends - 1]])
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(words.owner(first_word_idx)),
                "item_id": self._item_ids[item],
                "start": starts,
                "end": ends,
                "score": scores,
                "similarity": scores / (MATCH * self._lengths[item]),
            }
        )

    def _ngrams(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(words.fits(self._matching.seed_words))
        return (
            positions,
            window_hashes(words.hashes, self._matching.seed_words)[positions],
        )

    def _hits(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        positions, hashes = self._ngrams(words)
        matched, seed = self._seeds.find(hashes)
        return positions[matched], seed

    def _pairs(
        self, words: WordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Join hits to postings on seed and yield (position, seed, posting) in batches of items."""
        positions, seed = self._hits(words)
        order = stable_argsort(seed)
        positions, seed = positions[order], seed[order]
        run_starts, hit_counts = find_equal_runs(seed)
        posting_starts = self._postings[seed[run_starts]]
        run_idx, offset = expand_ranges(
            self._postings[seed[run_starts] + 1] - posting_starts
        )
        order = stable_argsort(self._items[posting_starts[run_idx] + offset])
        run_idx, posting = run_idx[order], (posting_starts[run_idx] + offset)[order]
        item_bounds = np.append(find_equal_runs(self._items[posting])[0], len(posting))
        for item_slice in _batch_slices(
            np.diff(offsets(hit_counts[run_idx])[item_bounds])
        ):
            posting_slice = slice(
                item_bounds[item_slice.start], item_bounds[item_slice.stop]
            )
            posting_idx, offset = expand_ranges(hit_counts[run_idx[posting_slice]])
            hit_idx = run_starts[run_idx[posting_slice]][posting_idx] + offset
            yield positions[hit_idx], seed[hit_idx], posting[posting_slice][posting_idx]

    def _candidates(
        self, words: WordBatch, is_rare: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Ranges, np.ndarray]]:
        """Yield the items with a seed hit in the texts, each paired with its candidate passage.

        The third array flags passages with a selective seed: one both rare and unique to the item.
        """
        band = self._matching.band_words
        for positions, seed, posting in self._pairs(words):
            document, item = words.owner(positions), self._items[posting]
            diagonal = positions - self._places[posting]
            order = np.lexsort((diagonal, item, document))
            document, item, diagonal, seed = (
                array[order] for array in (document, item, diagonal, seed)
            )
            first_hit_idx = np.flatnonzero(
                run_start_mask(document, item) | (np.diff(diagonal, prepend=0) > band)
            )
            is_unique_to_item = self._postings[seed + 1] - self._postings[seed] == 1
            has_selective_seed = np.logical_or.reduceat(
                is_rare[seed] & is_unique_to_item, first_hit_idx
            )
            last_hit_idx = np.append(first_hit_idx[1:], len(order)) - 1
            # If all of these seeds repeat in the item, the hits may match their last occurrences.
            min_spread = np.minimum.reduceat(
                self._spreads[posting[order]], first_hit_idx
            )
            document, item = document[first_hit_idx], item[first_hit_idx]
            starts = np.maximum(
                diagonal[first_hit_idx] - min_spread - band, words.bounds[document]
            )
            ends = diagonal[last_hit_idx] + self._lengths[item] + band
            passages = Ranges(
                words.hashes, starts, np.minimum(ends, words.bounds[document + 1])
            )
            for batch_slice in _batch_slices(
                passages.ends - starts + self._lengths[item]
            ):
                yield item[batch_slice], passages.take(batch_slice), has_selective_seed[
                    batch_slice
                ]

    def _aligned(
        self, item: np.ndarray, passages: Ranges, has_selective_seed: np.ndarray
    ) -> np.ndarray:
        """Align candidates and return the matches as four rows: item, score, start and end word.

        The few candidates with a selective seed are aligned directly. The rest are mostly spurious
        hits or a span shared by many items, so pruning them first saves work.
        """
        patterns = Ranges(self._tokens, self._bounds[item], self._bounds[item + 1])
        min_scores = MATCH * self._matching.quote_words(self._lengths[item])
        needs_pruning = ~has_selective_seed
        alignments = np.empty((3, len(item)), np.int64)
        alignments[:, has_selective_seed] = find_best_alignments(
            patterns.take(has_selective_seed), passages.take(has_selective_seed)
        )
        alignments[:, needs_pruning] = good_alignments(
            patterns.take(needs_pruning),
            passages.take(needs_pruning),
            min_scores[needs_pruning],
        )
        return np.vstack([item, alignments])[:, alignments[0] >= min_scores]


def _drop_nested_matches(matches: np.ndarray) -> np.ndarray:
    """Drop matches nested in another match of the same item, caused by nearby spurious seed hits."""
    item, _, starts, ends = matches
    order = np.lexsort((-ends, starts, item))
    running_max_end = np.maximum.accumulate(
        (item * (ends.max(initial=0) + 1) + ends)[order]
    )
    return matches[:, order[run_start_mask(running_max_end)]]


def _batch_slices(sizes: np.ndarray) -> list[slice]:
    """Split rows into consecutive slices, each with a total size of about `_STEP`."""
    starts, counts = find_equal_runs(offsets(sizes)[:-1] // _STEP)
    return [
        slice(start, start + count)
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _search(
    texts_df: DataFrame, seed_index: SeedIndex, max_rare_doc_freq: float
) -> DataFrame:
    def count_docs_per_seed(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(seed_index.seed_count, np.int64)
        for batch in split_batches(batches):
            np.add.at(
                doc_freqs, seed_index.seeds_by_document(TextBatch.of(batch["text"])), 1
            )
        seen_seeds = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"seed": seen_seeds, "documents": doc_freqs[seen_seeds]})

    counts_by_seed = (
        texts_df.select("text")
        .mapInArrow(count_docs_per_seed, "seed long, documents long")
        .groupBy("seed")
    )
    common_seeds_df = counts_by_seed.agg(F.sum("documents").alias("total")).filter(
        col("total") > max_rare_doc_freq
    )
    is_rare = np.ones(seed_index.seed_count, bool)
    is_rare[common_seeds_df.toArrow()["seed"].to_numpy()] = False

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (seed_index.copies(batch, is_rare) for batch in split_batches(batches))

    return materialize(
        texts_df.mapInArrow(find_matches, _MATCH_SCHEMA).distinct(), "leaks"
    )
