"""Approximate nearest neighbor search over the monthly returns of all instruments.

An inverted file (IVF) index assigns symbols to cells using centroids trained on all symbols. Each
query probes its nearest cells, then doubles the number of probes until the additional cells barely
improve the results. The search therefore probes few cells when the data is well clustered and more
when it is not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lag,
    lit,
    max_by,
    month,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
    year,
)

from barloom.functions.numeric import log_change
from barloom.plans.joins import LookupTable
from barloom.plans.scratch import materialize, materialize_with_cleanup
from barloom.plans.vectors import (
    ENTRIES,
    dense_matrix,
    index_axis,
    sparse_vector,
    sum_over_batches,
)

_KMEANS_ITERATIONS = 3
# Use large cells: shuffling a vector to a cell costs far more than comparing it with a candidate.
_CELLS_PER_SQRT_N = 0.25
_INITIAL_PROBES = 2
_MIN_MONTHS = 3
_MATCH_SCHEMA = "symbol string, neighbor string, similarity double, probe int"


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index, holding the vectors' month axis and one unit-length centroid per cell."""

    months: np.ndarray
    centroids: np.ndarray

    def unit_vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return L2-normalized row vectors, so that dot products equal cosine similarities."""
        return _l2_normalize(dense_matrix(rows, self.months))

    def nearest_cells(self, rows: pa.RecordBatch, probes: range) -> np.ndarray:
        """Return each row's cells at the distance ranks in `probes`; rank 0 is its own cell."""
        return _top_k_indices(self.unit_vectors(rows) @ self.centroids.T, probes.stop)[
            :, probes.start :
        ]


def similar_instruments(
    bars: DataFrame, count: int = 5, tolerance: float = 0.04, task_symbols: int = 2048
) -> DataFrame:
    """Find each symbol's `count` nearest neighbors by cosine similarity of monthly log returns.

    Similarities are exact, but the search is approximate. It stops once the farther half of the
    probed cells contributes at most a `tolerance` fraction of the neighbors, so a similar fraction
    of the true nearest neighbors may be missed. Each task compares about `task_symbols` queries
    with the same number of candidates from a cell.
    """

    def search() -> DataFrame:
        vectors = materialize(_monthly_vectors(bars), "monthly")
        num_symbols = vectors.count()
        top_k = _top_k_matches(
            bars.sparkSession.createDataFrame([], _MATCH_SCHEMA), count
        )
        index = _train_index(vectors, num_symbols)
        probes = range(min(_INITIAL_PROBES, len(index.centroids)))
        while probes:
            matches = _search(vectors, index, probes, count, task_symbols)
            top_k = materialize(
                _top_k_matches(top_k.drop("rank").union(matches), count), "neighbors"
            )
            far_count_expr = count_if(col("probe") >= probes.stop // 2)
            num_matches, num_far_matches = top_k.agg(
                F.count("*"), far_count_expr
            ).first()
            if (
                num_matches == num_symbols * count
                and num_far_matches <= tolerance * num_matches
            ):
                break
            probes = range(probes.stop, min(2 * probes.stop, len(index.centroids)))
        return top_k.select("symbol", "rank", "neighbor", "similarity")

    return materialize_with_cleanup(bars.sparkSession, search, "similar")


def _monthly_vectors(bars: DataFrame) -> DataFrame:
    window = Window.partitionBy("symbol").orderBy("month")
    is_consecutive = lag("month").over(window) == col("month") - 1
    return (
        bars.groupBy("symbol", (year("ts") * 12 + month("ts")).alias("month"))
        .agg(max_by("close", "ts").alias("close"))
        .filter(col("close") > 0)
        .withColumn(
            "change",
            when(is_consecutive, log_change("close", lag("close").over(window))),
        )
        .filter(col("change") != 0)
        .groupBy("symbol")
        .agg(sparse_vector(col("month"), col("change")))
        .filter(size(ENTRIES) >= _MIN_MONTHS)
    )


def _train_index(vectors: DataFrame, symbols: int) -> IvfIndex:
    """Train centroids with k-means on all vectors, initializing assignments by symbol hash."""
    num_cells = math.ceil(_CELLS_PER_SQRT_N * math.sqrt(symbols)) + _INITIAL_PROBES
    hashed = vectors.withColumn("cell", pmod(xxhash64("symbol"), lit(num_cells)))
    index = IvfIndex(index_axis(vectors), centroids=np.empty(0))

    def sum_by_cell(batch: pa.RecordBatch) -> np.ndarray:
        is_trained = len(index.centroids) > 0
        assignments = (
            index.nearest_cells(batch, range(1))[:, 0] if is_trained else batch["cell"]
        )
        sums = np.zeros((num_cells, len(index.months)))
        np.add.at(sums, np.asarray(assignments), index.unit_vectors(batch))
        return sums

    for _ in range(_KMEANS_ITERATIONS + 1 if symbols else 0):
        index = IvfIndex(
            index.months,
            _l2_normalize(sum_over_batches(hashed, sum_by_cell).reshape(num_cells, -1)),
        )
    return index


def _search(
    vectors: DataFrame, index: IvfIndex, probes: range, count: int, task_symbols: int
) -> DataFrame:
    """Find each symbol's best matches in the probed cells.

    Skewed cells are salted: candidates are split by `shard` and queries by `lane`.
    """
    first_probe = range(1)
    num_cells = len(index.centroids)

    def count_by_cell(batch: pa.RecordBatch) -> np.ndarray:
        assignments = (
            index.nearest_cells(batch, ranks).ravel() for ranks in (first_probe, probes)
        )
        return np.array(
            [np.bincount(cell_ids, minlength=num_cells) for cell_ids in assignments]
        )

    candidate_splits, query_splits = (
        sum_over_batches(vectors, count_by_cell).reshape(2, -1).astype(int)
        // task_symbols
        + 1
    )
    splits = pa.table(
        {
            "cell": np.arange(num_cells),
            "shards": candidate_splits,
            "lanes": query_splits,
        }
    )
    splits = LookupTable(vectors.sparkSession.createDataFrame(splits), ["cell"])

    def group_by_salted_cell(
        ranks: range, hashed_col: str, replicated_col: str
    ) -> GroupedData:
        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cells", pa.array(list(index.nearest_cells(batch, ranks)))
                )

        schema = vectors.withColumn("cells", lit(None).cast("array<bigint>")).schema
        assigned = vectors.mapInArrow(assign_cells, schema)
        assigned = assigned.select(
            "symbol", ENTRIES, posexplode("cells").alias("step", "cell")
        )
        return (
            splits.join(assigned, order="symbol")
            .withColumn(hashed_col, pmod(xxhash64("symbol"), f"{hashed_col}s") + 1)
            .withColumn(replicated_col, explode(sequence(lit(1), f"{replicated_col}s")))
            .select("cell", "shard", "lane", "step", "symbol", ENTRIES)
            .groupBy("cell", "shard", "lane")
        )

    def find_matches(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        similarity = index.unit_vectors(queries) @ index.unit_vectors(candidates).T
        # Take one extra match because a symbol matches itself in its own cell.
        top_k = _top_k_indices(similarity, count + 1)
        query_idx = np.repeat(np.arange(len(top_k)), top_k.shape[1])
        candidate_idx = top_k.ravel()
        return pa.table(
            {
                "symbol": queries["symbol"].take(query_idx),
                "neighbor": candidates["symbol"].take(candidate_idx),
                "similarity": similarity[query_idx, candidate_idx].clip(-1, 1),
                "probe": queries["step"].to_numpy()[query_idx] + probes.start,
            }
        )

    queries = group_by_salted_cell(probes, "lane", "shard")
    candidates = group_by_salted_cell(first_probe, "shard", "lane")
    return queries.cogroup(candidates).applyInArrow(find_matches, _MATCH_SCHEMA)


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return each symbol's top `count` matches.

    Ties favor the nearer cell so that the search converges when there are duplicate vectors.
    """
    window = Window.partitionBy("symbol").orderBy(
        desc("similarity"), "probe", "neighbor"
    )
    candidates = matches.filter("symbol != neighbor")
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= count
    )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return indices of each row's top `count` scores, best first; ties favor the lower index."""
    if count >= min(scores.shape[1], 32):
        return np.argsort(-scores, axis=1, kind="stable")[:, :count]
    scores, indices = scores.copy(), np.empty((len(scores), count), np.int64)
    for rank in range(count):
        indices[:, rank] = scores.argmax(axis=1)
        scores[np.arange(len(scores)), indices[:, rank]] = -np.inf
    return indices


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )
