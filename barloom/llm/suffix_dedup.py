"""Exact substring deduplication across documents, using run-length indexes.

An index of the whole corpus would not fit in a single task, so it is sharded by content:

1. Compute a minimizer for every window of the minimum length and count them across the corpus. A
   window with a unique minimizer cannot be a duplicate and is skipped.
2. Assign each remaining window a route, a partition key that depends only on its content, so that
   identical windows are co-located. The route is usually the first page of text containing the
   minimizer, which keeps a copied passage contiguous. A common minimizer gets its own route.
3. Within each route, index the passages of earlier documents and query the index with those of
   later ones. Mark bytes as duplicates where the matching statistics reach the minimum length.
4. Handle skew from hot minimizers, which would overload a task. Their passages are first
   deduplicated by exact match. The rest repeat step 3, with each window routed by its content hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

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
)
from barloom.llm.frames import rebatch_by_key
from barloom.llm.kernels.arrays import (
    HashIndex,
    run_start_mask,
    range_coverage_mask,
    find_equal_runs,
    expand_ranges,
    build_struct_lists,
    find_true_runs,
)
from barloom.llm.kernels.hashing import minimizers, mix64, span_hashes
from barloom.llm.kernels.run_length_index import RunLengthIndex, ByteRanges
from barloom.llm.kernels.texts import TextBatch

_BY_MINIMIZER, _BY_CONTENT = -2, -3
# A passage with empty text is a confirmed duplicate. Offsets are relative to its chunk.
_PASSAGE_SCHEMA = (
    "route long, hot boolean, doc_id long, address long, start long, end long, weight long, "
    "text binary"
)
_RESULT_SCHEMA = "kept binary, n_bytes long, removed array<struct<start:long,end:long>>"
_ROW_BYTES = 16
# A hot passage may occur in every chunk. Salting limits a first-pass route to this many chunks.
_CHUNKS_PER_SALT = 4096


@dataclass(frozen=True)
class IndexLayout:
    """Partitioning and batch size settings. These do not affect the results.

    Attributes:
        chunk_bytes: Bytes of text that a task reads at a time.
        index_bytes: Bytes of passages per index. One index may cover any number of routes.
        page_bytes: Size of a page, a section of one document whose copies share a route.
        common_pages: Page count above which a minimizer gets its own route.
        hot_pages: Page count above which a minimizer is treated as a hot key.
    """

    chunk_bytes: int = CHUNK_BYTES
    index_bytes: int = 2 << 20
    page_bytes: int = 2048
    common_pages: int = 1024
    hot_pages: int = 16384


def remove_earlier_matches(
    docs: DataFrame, min_length: int = 50, layout: IndexLayout = IndexLayout()
) -> DataFrame:
    """Remove all substrings of at least `min_length` bytes that also occur in an earlier document.

    A document is earlier if it has a smaller id. Texts are compared as UTF-8 bytes. Matches never
    cross document boundaries and are computed on the original input, not the deduplicated output.

    Returns the documents with `text` replaced by `kept` (binary, as a removal may split a
    character), the input size `n_bytes`, and the maximal `removed` byte ranges. Null and empty
    texts have zero bytes. Rows with a null id are dropped. Rows with the same id are not
    deduplicated against each other, so duplicate rows get identical results.
    """
    if min_length < 1:
        raise ValueError(f"min_length must be at least one byte, not {min_length}")
    chunks = ChunkedCorpus.of(docs, layout.chunk_bytes)
    minimizer_index = DuplicateHashIndex.take(
        chunks,
        partial(_page_minimizers, min_length, layout),
        partial(_choose_routes, layout),
    )
    passages_df = minimizer_index.map(
        partial(_route_passages, min_length, layout), _PASSAGE_SCHEMA
    )

    def match_passages(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartition("route").sortWithinPartitions("route", "doc_id")
        return partitioned_df.mapInArrow(
            partial(_match_routes, min_length, layout), _PASSAGE_SCHEMA
        )

    matches_df = match_passages(match_passages(passages_df)).select(
        "address", "start", "end"
    )
    return chunks.rewrite(matches_df, _remove_matched_spans, _RESULT_SCHEMA)


class _MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that start in the same page and share a minimizer."""

    starts: np.ndarray
    ends: np.ndarray
    pages: np.ndarray
    hashes: np.ndarray


def _minimizer_runs(texts: TextBatch, length: int, page_bytes: int) -> _MinimizerRuns:
    min_hashes = minimizers(texts.data, length, gram=length - 2 * length // 5)
    window_counts = np.maximum(texts.ends - texts.starts - length + 1, 0)
    doc_idx, page_idx = expand_ranges(-(-window_counts // page_bytes))
    page_starts = texts.starts[doc_idx] + page_idx * page_bytes
    page_ends = np.minimum(
        page_starts + page_bytes, (texts.starts + window_counts)[doc_idx]
    )
    is_boundary = run_start_mask(min_hashes)
    is_boundary[page_starts] = is_boundary[page_ends] = True
    bounds = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(bounds, page_starts)
    pages, run_idx = expand_ranges(np.searchsorted(bounds, page_ends) - first_runs)
    run_idx += first_runs[pages]
    return _MinimizerRuns(
        bounds[run_idx], bounds[run_idx + 1], pages, mix64(min_hashes[bounds[run_idx]])
    )


def _page_minimizers(
    length: int, layout: IndexLayout, chunk: Chunk
) -> tuple[np.ndarray, ...]:
    runs = _minimizer_runs(chunk.texts, length, layout.page_bytes)
    # Count each minimizer once per page, so text that only repeats within a page is not indexed.
    pairs = pa.table({"hash": runs.hashes, "page": runs.pages})
    distinct_pairs = pairs.group_by(["hash", "page"], use_threads=False).aggregate([])
    return distinct_pairs["hash"].to_numpy(), distinct_pairs["page"].to_numpy()


def _choose_routes(layout: IndexLayout, stats: HashCounts) -> np.ndarray:
    skew_conditions = [
        stats.counts > layout.hot_pages,
        stats.counts > layout.common_pages,
    ]
    return np.select(
        skew_conditions, [_BY_CONTENT, _BY_MINIMIZER], stats.chunks << 16 | stats.marks
    )


class _SourceTexts(NamedTuple):
    """A batch of texts with the document id, chunk number and offset in the chunk for each."""

    texts: TextBatch
    doc_ids: np.ndarray
    chunks: np.ndarray
    origins: np.ndarray

    def routed(
        self, starts: np.ndarray, ends: np.ndarray, routes: np.ndarray, hot: np.ndarray
    ) -> pa.Table:
        """Convert byte ranges to `_PASSAGE_SCHEMA` rows.

        Ranges identical to one from an earlier document in this batch are marked as duplicates
        before the shuffle.
        """
        hashes = span_hashes(self.texts.data, starts, ends)
        text_idx = self.texts.owner(starts)
        is_dup = _has_earlier_duplicate(hashes, self.doc_ids[text_idx])
        duplicates = self.settled(
            range_coverage_mask(starts[is_dup], ends[is_dup], len(self.texts.data))
        )
        salts = hot * (self.chunks[text_idx] // _CHUNKS_PER_SALT)
        routes = np.where(routes == _BY_CONTENT, hashes.view(np.int64) + salts, routes)
        starts, ends, routes, hot = (
            values[~is_dup] for values in (starts, ends, routes, hot)
        )
        contents = [
            self.texts.data[a:b].tobytes()
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
        return pa.concat_tables(
            [duplicates, self._rows(starts, ends, routes, hot, contents)]
        )

    def settled(self, duplicate_mask: np.ndarray) -> pa.Table:
        """Convert a mask of confirmed duplicate bytes to `_PASSAGE_SCHEMA` rows with empty text."""
        starts, ends = find_true_runs(duplicate_mask)
        routes = mix64(self.doc_ids[self.texts.owner(starts)].view(np.uint64)).view(
            np.int64
        )
        return self._rows(
            starts, ends, routes, np.zeros(len(starts), bool), [b""] * len(starts)
        )

    def _rows(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        routes: np.ndarray,
        hot: np.ndarray,
        texts: list,
    ) -> pa.Table:
        text_idx = self.texts.owner(starts)
        shift = (self.origins - self.texts.starts)[text_idx]
        return pa.table(
            {
                "route": routes,
                "hot": hot,
                "doc_id": self.doc_ids[text_idx],
                "address": self.chunks[text_idx],
                "start": starts + shift,
                "end": ends + shift,
                "weight": np.fromiter(map(len, texts), np.int64) + _ROW_BYTES,
                "text": pa.array(texts, pa.binary()),
            }
        )


def _route_passages(
    length: int, layout: IndexLayout, chunk: Chunk, lookup: HashLookup
) -> pa.Table:
    texts = chunk.texts
    runs = _minimizer_runs(texts, length, layout.page_bytes)
    route_codes = lookup(runs.hashes)
    routes = np.where(route_codes < NO_RESULT, runs.hashes.view(np.int64), route_codes)
    first_runs, sizes = find_equal_runs(routes, runs.pages)
    is_shared = route_codes[first_runs] != NO_RESULT
    first_runs, last_runs = first_runs[is_shared], (first_runs + sizes - 1)[is_shared]
    hot = route_codes[first_runs] == _BY_CONTENT
    source = _SourceTexts(
        texts, chunk.doc_ids, np.full(len(texts), chunk.number), texts.starts
    )
    starts = runs.starts[first_runs]
    ends = runs.ends[last_runs] + length - 1
    return source.routed(
        starts, ends, np.where(hot, _BY_CONTENT, routes[first_runs]), hot
    )


def _has_earlier_duplicate(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that also occur in a document with a smaller id."""
    hash_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, hash_ids, doc_ids)
    return doc_ids > min_doc_ids[hash_ids]


def _match_routes(
    length: int, layout: IndexLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each route's duplicate spans, and reroute the unmatched windows of hot passages."""
    for passages in rebatch_by_key(batches, "route", layout.index_bytes):
        texts = TextBatch.of(passages["text"])
        source = _SourceTexts(
            texts, *(passages[n].to_numpy() for n in ("doc_id", "address", "start"))
        )
        runs = _minimizer_runs(texts, length, layout.page_bytes)
        routes = passages["route"].to_numpy()
        is_dup = _find_duplicate_windows(texts, runs, routes, source.doc_ids, length)
        starts, ends = find_true_runs(is_dup)
        yield from passages.filter(texts.starts == texts.ends).to_batches()
        yield from source.settled(
            range_coverage_mask(starts, ends + length - 1, len(is_dup))
        ).to_batches()

        hot = passages["hot"].to_numpy()
        passage_idx, offsets = expand_ranges(
            (texts.ends - texts.starts)[hot] - length + 1
        )
        windows = texts.starts[hot][passage_idx] + offsets
        windows = windows[~is_dup[windows]]
        next_routing = np.full(len(windows), _BY_CONTENT), np.zeros(len(windows), bool)
        yield from source.routed(windows, windows + length, *next_routing).to_batches()


def _find_duplicate_windows(
    texts: TextBatch,
    runs: _MinimizerRuns,
    routes: np.ndarray,
    doc_ids: np.ndarray,
    length: int,
) -> np.ndarray:
    """Flag the start of each window that also occurs in an earlier document on the same route.

    Most windows match the first document containing their minimizer, so those are indexed first.
    For the rest, each route's documents are repeatedly bisected, so every pair is compared once.
    """
    passage_idx = texts.owner(runs.starts)
    is_dup = np.zeros(len(texts.data), bool)
    routes = routes[passage_idx]
    doc_ids = doc_ids[passage_idx]

    def get_unmatched_ranges(
        selected_runs: np.ndarray, groups: np.ndarray
    ) -> ByteRanges:
        """Return the byte ranges of the unmatched windows in the selected runs.

        A matched window can be skipped because its earlier occurrence covers it.
        """
        run_idx, offsets = expand_ranges((runs.ends - runs.starts)[selected_runs])
        windows = runs.starts[selected_runs][run_idx] + offsets
        run_idx = run_idx[~is_dup[windows]]
        windows = windows[~is_dup[windows]]
        first_idx, sizes = find_equal_runs(windows - np.arange(len(windows)))
        starts = windows[first_idx]
        return ByteRanges(
            starts,
            starts + sizes + length - 1,
            groups[selected_runs[run_idx[first_idx]]],
        )

    def mark_duplicates(
        references: np.ndarray, queries: np.ndarray, groups: np.ndarray
    ) -> None:
        keys = runs.hashes + groups.view(np.uint64)
        query_ranges = get_unmatched_ranges(
            queries[HashIndex(keys[references]).find(keys[queries])[0]], groups
        )
        ref_ranges = get_unmatched_ranges(
            references[HashIndex(keys[queries]).find(keys[references])[0]], groups
        )
        if len(query_ranges.starts) and len(ref_ranges.starts):
            index = RunLengthIndex(texts.data, ref_ranges, length)
            is_dup[index.matching_statistics(texts.data, query_ranges) == length] = True

    is_group_start = run_start_mask(routes)
    doc_rank = np.cumsum(run_start_mask(routes, doc_ids))
    groups = np.cumsum(is_group_start) - 1
    is_pending = _has_earlier_duplicate(runs.hashes + groups.view(np.uint64), doc_ids)
    mark_duplicates(np.flatnonzero(~is_pending), np.flatnonzero(is_pending), groups)
    is_pending &= (
        np.add.reduceat(is_dup, runs.starts, dtype=np.int64) < runs.ends - runs.starts
    )
    while True:
        first_idx, sizes = find_equal_runs(groups)
        is_later = (
            doc_rank
            > ((doc_rank[first_idx] + doc_rank[first_idx + sizes - 1]) // 2)[groups]
        )
        if not is_later.any():
            return is_dup
        mark_duplicates(
            np.flatnonzero(is_pending & ~is_later),
            np.flatnonzero(is_pending & is_later),
            groups,
        )
        is_group_start |= run_start_mask(is_later)
        groups = np.cumsum(is_group_start) - 1


def _remove_matched_spans(chunk: Chunk, spans: pa.Table) -> dict[str, pa.Array]:
    texts = chunk.texts
    duplicate_mask = range_coverage_mask(
        spans["start"].to_numpy(), spans["end"].to_numpy(), len(texts.data)
    )
    starts, ends = find_true_runs(duplicate_mask)
    doc_idx = texts.owner(starts)
    doc_starts = texts.starts[doc_idx]
    return {
        "kept": texts.without(starts, ends),
        "n_bytes": pa.array(texts.ends - texts.starts),
        "removed": build_struct_lists(
            doc_idx, len(texts), start=starts - doc_starts, end=ends - doc_starts
        ),
    }
