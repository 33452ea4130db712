"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs are found with signature trees. To fit each tree into one task, the documents are
first partitioned into cells (blocks) such that every similar pair shares at least one cell:

1. Count the document frequency of every shingle. Prune documents with too many unique shingles to
   match anything, and keep only the shared shingles of the rest.
2. Deduplicate documents with identical shingle sets.
3. Apply prefix filtering: two similar sets share one of their rarest shingles. Each such shingle
   maps to one cell, based on the first document that has it, so near duplicates span few cells.
4. Split large cells into tiles by set size. Each tile is self-joined, and a document probes another
   tile only if that tile's size range allows a match.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.chunks import (
    CHUNK_BYTES,
    NO_RESULT,
    HashLookup,
    DuplicateHashIndex,
    Chunk,
    ChunkedCorpus,
    HashCounts,
)
from barloom.llm.frames import salt_column, rebatch_by_key, with_salted_aggregates
from barloom.llm.kernels.arrays import run_start_mask, offsets
from barloom.llm.kernels.signature_tree import (
    TokenSets,
    connected_components,
    find_similar_pairs,
)
from barloom.plans.graphs import merge_overlapping_sets
from barloom.plans.scratch import materialize, materialize_with_cleanup

# `shingles` holds only those that also occur in other documents, and `shared` is their count.
# `typical` is the mean frequency level. Any similar set contains one of the `rarest` shingles.
_SET_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "size", "shared"), pa.int64()),
        **dict.fromkeys(("digest", "shingles"), pa.binary()),
        **dict.fromkeys(("rarest", "levels"), pa.list_(pa.int64())),
        "typical": pa.float64(),
    }
)
_LABEL_SCHEMA = "node long, label long"
_EDGE_SCHEMA = "doc_id long, other_id long, similarity double"
# Fixed weight added to each set's shingle count, to bound the pairs in a tile of short texts.
_SET_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and partitioning settings for the similarity join.

    A document's shingle set is its distinct n-grams of `width` words, or its whole word sequence if
    it is shorter. Text is split on ASCII whitespace, and only A to Z are lowercased.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity (intersection size over union size).
        chunk_bytes: Bytes of text that a task reads at once. Does not affect results.
        tile_shingles: Approximate maximum number of shingles per tree. Does not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    chunk_bytes: int = CHUNK_BYTES
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id connected to it.

    In a very large group of near duplicates, only the few documents that remain unconnected within
    their own tile and come close to the threshold are compared with other tiles.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id are
    dropped, rows with the same id share a component, and other columns are ignored.
    """

    def build_groups() -> DataFrame:
        join = _Join.prepare(docs, similarity)
        within_df = join.within_tiles(
            _label_tiles, f"tile long, {_LABEL_SCHEMA}, settled boolean"
        )
        within_df = materialize(within_df, "within")
        unresolved_df = within_df.where(~col("settled")).select(
            "tile", col("node").alias("doc_id")
        )
        probes_df = join.members.join(unresolved_df, ["tile", "doc_id"], "semi")
        across_df = join.across_tiles(probes_df, _label_local_components, _LABEL_SCHEMA)
        local_labels_df = within_df.select("node", "label").union(across_df).distinct()
        labels_df = merge_overlapping_sets(materialize(local_labels_df, "linked"))
        # Salt the join key to avoid skew: one canonical document may represent a third of all rows.
        copies_df = join.copies.withColumnRenamed("original", "node")
        copies_df = copies_df.withColumn("salt", salt_column(copies_df, "doc_id"))
        salted_labels_df = (
            copies_df.select("node", "salt").distinct().join(labels_df, "node")
        )
        return copies_df.join(salted_labels_df, ["node", "salt"], "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("label", "node").alias("component_id"),
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups, "groups")


def find_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair once, as `doc_id`, a larger `other_id` and their `similarity`.

    Among documents with identical sets, the smallest id is canonical: it is paired with each of its
    duplicates, and only it is paired with different sets. Null or empty texts and null or repeated
    ids are handled as in `near_duplicate_groups`.
    """

    def build_links() -> DataFrame:
        join = _Join.prepare(docs, similarity)
        duplicates_df = join.copies.where("original < doc_id").select(
            "original", "doc_id", lit(1.0)
        )
        return join.links().union(duplicates_df).distinct()

    return materialize_with_cleanup(docs.sparkSession, build_links, "links")


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with `n_links`, the number of other documents that are similar to it.

    Documents with identical sets are counted without generating their pairs; all similar pairs of
    different sets are enumerated. A text without words has no links. Rows with a null id are
    dropped, duplicate rows count once, and an id with several different sets gets one row per set.
    """

    def build_counts() -> DataFrame:
        join = _Join.prepare(docs, similarity)
        links_df = materialize(
            join.links().select("doc_id", "other_id").distinct(), "links"
        )
        symmetric_df = links_df.union(links_df.select("other_id", "doc_id")).toDF(
            "original", "doc_id"
        )
        members_df = join.copies.select("original", "doc_id").distinct()
        group_sizes_df = (
            members_df.groupBy("original").count().toDF("doc_id", "documents")
        )
        # A duplicate group's total is its own member count plus the size of every linked group.
        own_counts_df = members_df.selectExpr(
            "*", "1L as documents", "true as is_member"
        )
        linked_counts_df = symmetric_df.join(group_sizes_df, "doc_id").withColumn(
            "is_member", lit(False)
        )
        totals_df = with_salted_aggregates(
            own_counts_df.unionByName(linked_counts_df),
            "original",
            "doc_id",
            total=(F.sum, "documents"),
        )
        return totals_df.where("is_member").selectExpr("doc_id", "total - 1 as n_links")

    return materialize_with_cleanup(docs.sparkSession, build_counts, "counts")


_TreeJoin = Callable[[Fraction, pa.Table], pa.Table]


@dataclass(frozen=True)
class _Join:
    """Intermediate DataFrames of one similarity join.

    Attributes:
        similarity: The join configuration.
        sets: The `size` and shared `shingles` of each candidate document.
        copies: Every document with its `size` and `original`, the canonical id for its set.
        members: Tile assignments of the canonical documents. A cell's `pivot` is in all its tiles.
    """

    similarity: SimilarityConfig
    sets: DataFrame
    copies: DataFrame
    members: DataFrame

    @staticmethod
    def prepare(docs: DataFrame, similarity: SimilarityConfig) -> "_Join":
        corpus = ChunkedCorpus.of(docs.select("doc_id", "text"), similarity.chunk_bytes)
        frequency_index = DuplicateHashIndex.take(
            corpus, partial(_all_shingles, similarity.width), _frequency_levels
        )
        all_sets_df = frequency_index.map(
            partial(_build_set_rows, similarity), from_arrow_schema(_SET_SCHEMA)
        )
        all_sets_df = materialize(all_sets_df, "sets")
        digests_df = all_sets_df.select("doc_id", "size", "digest")
        copies_df = with_salted_aggregates(
            digests_df, "digest", "doc_id", original=(F.min, "doc_id")
        )
        copies_df = materialize(copies_df.drop("digest"), "copies")
        candidates_df = all_sets_df.where(col("shared") > 0).drop("digest")
        canonical_df = copies_df.where("doc_id = original")
        sets_df = materialize(
            candidates_df.join(canonical_df, ["doc_id", "size"], "semi"), "originals"
        )
        set_stats_df = sets_df.select("doc_id", "size", "shared", "typical")
        cells_df = materialize(
            _assign_cells(sets_df).join(set_stats_df, "doc_id"), "cells"
        )
        members_df = materialize(
            _split_cells_into_tiles(cells_df, similarity.tile_shingles), "tiles"
        )
        return _Join(
            similarity,
            sets_df.select("doc_id", "size", "shingles"),
            copies_df,
            members_df,
        )

    def links(self) -> DataFrame:
        """Return similar pairs of canonical documents, once per tile in which they are found."""
        within_df = self.within_tiles(_build_edges, _EDGE_SCHEMA)
        across_df = self.across_tiles(self.members, _build_edges, _EDGE_SCHEMA)
        return within_df.union(across_df).where("doc_id < other_id")

    def within_tiles(self, join_fn: _TreeJoin, schema: str) -> DataFrame:
        """Self-join each tile. Small tiles are batched into one tree."""
        threshold = self.similarity.fraction
        batch_weight = self.similarity.tile_shingles // 4

        def join_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in rebatch_by_key(batches, "tile", batch_weight):
                yield from join_fn(threshold, tiles).to_batches()

        tile_sets_df = self.members.select("tile", "doc_id", "pivot", "weight").join(
            self.sets, "doc_id"
        )
        sorted_df = tile_sets_df.repartition("tile").sortWithinPartitions(
            "tile", "doc_id"
        )
        return sorted_df.mapInArrow(join_partition, schema)

    def across_tiles(
        self, probes_df: DataFrame, join_fn: _TreeJoin, schema: str
    ) -> DataFrame:
        """Join the members in `probes_df` with the other tiles of their cells."""
        threshold = self.similarity.fraction
        split_df = self.members.where("split")
        probes_df = probes_df.where("split and not pivot")
        bounds_df = _aggregate_tile_bounds(split_df.where("not pivot")).toDF(
            "cell", "host", "smallest", "longest_reach"
        )
        max_overlap = least("reach", "longest_reach")
        min_union = col("size") + greatest("smallest", max_overlap) - max_overlap
        can_match = (
            max_overlap * threshold.denominator >= min_union * threshold.numerator
        )
        tile_pairs_df = (
            _aggregate_tile_bounds(probes_df)
            .join(bounds_df, "cell")
            .where(can_match)
            .where("tile != host")
        )
        routed_df = probes_df.join(
            tile_pairs_df.drop("cell", "size", "reach"), "tile"
        ).where(can_match)
        routed_df = routed_df.select(col("host").alias("tile"), "doc_id", "weight")
        routed_df = with_salted_aggregates(
            routed_df, "tile", "doc_id", load=(F.sum, "weight")
        )
        num_buckets = ceil(col("load") / self.similarity.tile_shingles)
        bucket = pmod(xxhash64("doc_id"), num_buckets).alias("party")
        routed_df = materialize(routed_df.select("tile", bucket, "doc_id"), "visits")
        if routed_df.isEmpty():
            return routed_df.sparkSession.createDataFrame([], schema)
        targets_df = (
            routed_df.drop("doc_id")
            .distinct()
            .join(split_df.select("tile", "doc_id"), "tile")
        )
        combined_df = routed_df.selectExpr("*", "true as visits").union(
            targets_df.selectExpr("*", "false")
        )
        grouped = combined_df.join(self.sets, "doc_id").groupBy("tile", "party")
        return grouped.applyInArrow(lambda group: join_fn(threshold, group), schema)


def _shingle_sets(chunk: Chunk, width: int) -> list[np.ndarray]:
    sorted_shingles = map(np.sort, chunk.texts.ascii_lower().words().shingles(width))
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def _all_shingles(width: int, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.concatenate(_shingle_sets(chunk, width))
    return shingles, np.zeros(len(shingles), np.uint16)


def _frequency_levels(hash_counts: HashCounts) -> np.ndarray:
    """Bucket frequencies by log2, so that near duplicates agree on their rarest shingles."""
    return np.log2(hash_counts.counts).astype(np.int64)


def _build_set_rows(
    similarity: SimilarityConfig, chunk: Chunk, lookup_levels: HashLookup
) -> pa.Table:
    """Build one `_SET_SCHEMA` row per document. Non-candidates get only an id, size and digest."""
    sets = _shingle_sets(chunk, similarity.width)
    threshold = similarity.fraction
    levels_by_doc = np.split(
        lookup_levels(np.concatenate(sets)), offsets(list(map(len, sets)))[1:-1]
    )
    rows = []
    for doc_id, shingles, levels in zip(chunk.doc_ids, sets, levels_by_doc):
        rows.append(
            {"doc_id": doc_id, "size": len(shingles), "digest": doc_id.tobytes()}
        )
        shared_idx = np.flatnonzero(levels != NO_RESULT)
        slack = len(shared_idx) - max(math.ceil(threshold * len(shingles)), 1)
        if slack >= 0:
            prefix_idx = shared_idx[
                np.argsort(levels[shared_idx], kind="stable")[: slack + 1]
            ]
            rows[-1] |= {
                "digest": blake2b(shingles, digest_size=16).digest(),
                "shingles": shingles[shared_idx].tobytes(),
                "shared": len(shared_idx),
                "typical": levels.mean(),
                "rarest": shingles[prefix_idx].view(np.int64),
                "levels": levels[prefix_idx],
            }
    return pa.Table.from_pylist(rows, _SET_SCHEMA)


def _assign_cells(sets_df: DataFrame) -> DataFrame:
    """Assign each `doc_id` to the `cell` of every prefix shingle that is also in another prefix.

    A pair only needs to be found in the cell of its rarest common shingle. Within a cell, a
    document's overlap is therefore bounded by `reach`: the number of its shingles, in rarity order,
    from the first one in that cell onward.
    """
    ranked_entries = posexplode(arrays_zip("rarest", "levels")).alias("rank", "entry")
    prefixes_df = sets_df.select("doc_id", "shared", ranked_entries).selectExpr(
        "doc_id",
        "entry.rarest as shingle",
        "entry.levels as level",
        "shared - rank as reach",
    )
    doc_id_aggs = {"first": (F.min, "doc_id"), "last": (F.max, "doc_id")}
    initial_cells_df = with_salted_aggregates(
        prefixes_df, "shingle", "doc_id", **doc_id_aggs
    ).where("first < last")
    initial_cells_df = initial_cells_df.groupBy("doc_id", "level", "first").agg(
        F.max("reach").alias("reach")
    )
    initial_cells_df = materialize(initial_cells_df, "homes")
    # The first few near duplicates in a group each introduce some equally rare shingles, creating
    # separate cells. Merge them by remapping each to that document's earliest cell at that level.
    remap_df = initial_cells_df.groupBy("doc_id", "level").agg(
        F.min("first").alias("first")
    )
    remap_df = remap_df.selectExpr(
        "xxhash64(doc_id, level) as home", "xxhash64(first, level) as target"
    )
    members_df = initial_cells_df.selectExpr(
        "xxhash64(first, level) as home", "doc_id", "reach"
    )
    combined_df = members_df.unionByName(remap_df, allowMissingColumns=True)
    remapped_df = with_salted_aggregates(
        combined_df, "home", "doc_id", target_of_home=(F.min, "target")
    )
    cell = coalesce("target_of_home", "home").alias("cell")
    return (
        remapped_df.where("doc_id is not null")
        .groupBy(cell, "doc_id")
        .agg(F.max("reach").alias("reach"))
    )


def _split_cells_into_tiles(cells_df: DataFrame, target_weight: int) -> DataFrame:
    """Split each cell, ordered by set size, into tiles of roughly `target_weight`.

    A cell's `pivot` is its member with the highest mean frequency level. Most members of a large
    cell are near duplicates of the pivot, so replicating it to every tile connects them without
    cross-tile comparisons.
    """
    cells_df = cells_df.withColumns(
        {"weight": col("shared") + _SET_WEIGHT, "salt": salt_column(cells_df, "doc_id")}
    )
    stratum_keys = ["cell", "size", "salt"]
    cell_window = Window.partitionBy("cell")
    strata_df = cells_df.groupBy(*stratum_keys).agg(
        F.sum("weight").alias("load"), F.max(struct("typical", "doc_id")).alias("best")
    )
    strata_df = strata_df.withColumns(
        {
            "before": F.sum("load").over(cell_window.orderBy("size", "salt"))
            - col("load"),
            "tiles": ceil(F.sum("load").over(cell_window) / target_weight),
            "best": F.max("best").over(cell_window),
        }
    )
    assigned_tile = floor(
        (col("before") + pmod(xxhash64("doc_id"), "load")) / target_weight
    )
    is_pivot = col("doc_id") == col("best.doc_id")
    tile_numbers = when(is_pivot, sequence(lit(0), col("tiles") - 1)).otherwise(
        array(assigned_tile)
    )
    tiled_df = cells_df.join(strata_df, stratum_keys).withColumn(
        "number", explode(tile_numbers)
    )
    return tiled_df.select(
        *("cell", "doc_id", "size", "reach", "weight"),
        xxhash64("cell", "number").alias("tile"),
        is_pivot.alias("pivot"),
        (col("tiles") > 1).alias("split"),
    )


def _aggregate_tile_bounds(members_df: DataFrame) -> DataFrame:
    """Return the minimum `size` and maximum `reach` of the given members in each tile."""
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    return members_df.groupBy("cell", "tile").agg(*bounds)


def _find_similar_rows(
    threshold: Fraction, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles = [
        np.frombuffer(packed.as_buffer(), np.int64) for packed in rows["shingles"]
    ]
    is_left = rows["visits"].to_numpy() if "visits" in rows.column_names else None
    return find_similar_pairs(
        TokenSets(shingles, rows["size"].to_numpy()), threshold, is_left
    )


def _build_edges(threshold: Fraction, rows: pa.Table) -> pa.Table:
    left, right, overlap = _find_similar_rows(threshold, rows)
    doc_ids = rows["doc_id"].to_numpy()
    sizes = rows["size"].to_numpy()
    return pa.table(
        {
            "doc_id": np.minimum(doc_ids[left], doc_ids[right]),
            "other_id": np.maximum(doc_ids[left], doc_ids[right]),
            "similarity": overlap / (sizes[left] + sizes[right] - overlap),
        }
    )


def _label_local_components(threshold: Fraction, rows: pa.Table) -> pa.Table:
    """Return each row's id as `node` and the smallest id in its local component as `label`."""
    left, right, _ = _find_similar_rows(threshold, rows)
    doc_ids, node_idx = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
    labels = connected_components(len(doc_ids), node_idx[left], node_idx[right])
    return pa.table({"node": rows["doc_id"], "label": doc_ids[labels[node_idx]]})


def _label_tiles(threshold: Fraction, rows: pa.Table) -> pa.Table:
    """Label components in complete tiles and mark rows connected to their pivot as `settled`."""
    labelled = _label_local_components(threshold, rows)
    labels = labelled["label"].to_numpy()
    is_pivot = rows["pivot"].to_numpy()
    tile_idx = np.cumsum(run_start_mask(rows["tile"].to_numpy())) - 1
    pivot_labels = np.empty(tile_idx[-1] + 1, np.int64)
    pivot_labels[tile_idx[is_pivot]] = labels[is_pivot]
    connected_to_pivot = pa.array(labels == pivot_labels[tile_idx])
    return labelled.add_column(0, "tile", rows["tile"]).append_column(
        "settled", connected_to_pivot
    )
