"""Correlations between the daily returns of instruments in the same peer group.

Each group is split into tiles with a fixed number of symbols. A task correlates two tiles using a
few matrix products and emits only the required results, such as each symbol's top peers. This
avoids materializing a row per symbol pair and distributes groups of any size across tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    unix_date,
)

from barloom.operators.returns import daily_returns
from barloom.plans import measures
from barloom.plans.graphs import merge_overlapping_sets
from barloom.plans.scratch import materialize
from barloom.plans.series import Series
from barloom.plans.vectors import ENTRIES, dense_matrix, sparse_entries, sparse_vector

TILE_SYMBOLS = 512

# Round correlations to this many decimals so that ties do not depend on summation order.
_TIE_DECIMALS = 12
# A variance this small relative to its sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TileCorrelations:
    """The sorted symbols of two tiles and their pairwise matrices, with NaN for uncompared pairs."""

    symbols: pa.ChunkedArray
    correlation: np.ndarray
    common_days: np.ndarray


def top_correlated_peers(
    bars: DataFrame,
    instruments: DataFrame,
    count: int = 5,
    min_days: int = 60,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Return each symbol's most correlated peers with at least `min_days` overlapping days."""

    def select_top_peers(tiles: TileCorrelations) -> pa.Table:
        scores = np.round(tiles.correlation, _TIE_DECIMALS)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        symbol_idx, rank_idx = np.nonzero(
            ~np.isnan(np.take_along_axis(scores, top_indices, axis=1))
        )
        peer_idx = top_indices[symbol_idx, rank_idx]
        return pa.table(
            {
                "symbol": tiles.symbols.take(symbol_idx),
                "peer": tiles.symbols.take(peer_idx),
                "common_days": tiles.common_days[symbol_idx, peer_idx].astype(np.int64),
                "correlation": scores[symbol_idx, peer_idx],
            }
        )

    schema = "symbol string, peer string, common_days bigint, correlation double"
    rank_window = Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    return (
        _correlate_tiles(
            bars, instruments, min_days, tile_symbols, select_top_peers, schema
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= count)
        .select("symbol", "peer", "rank", "common_days", "correlation")
    )


def correlation_clusters(
    bars: DataFrame,
    instruments: DataFrame,
    threshold: float = 0.7,
    min_days: int = 60,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Cluster symbols into connected components of peers correlated at or above `threshold`.

    `cluster_id` is the cluster's smallest symbol; `links` counts a symbol's direct neighbors.
    """

    def find_local_components(tiles: TileCorrelations) -> pa.Table:
        adjacency = tiles.correlation >= threshold
        node_indices = np.flatnonzero(adjacency.any(axis=1))
        return pa.table(
            {
                "node": tiles.symbols.take(node_indices),
                "label": tiles.symbols.take(
                    _label_connected_components(adjacency)[node_indices]
                ),
                "links": adjacency.sum(axis=1)[node_indices],
            }
        )

    schema = "node string, label string, links bigint"
    local_components = _correlate_tiles(
        bars, instruments, min_days, tile_symbols, find_local_components, schema
    )
    local_components = materialize(local_components, "linked")
    degrees = local_components.groupBy("node").agg(F.sum("links").alias("links"))
    components = merge_overlapping_sets(local_components.drop("links")).join(
        degrees, "node"
    )
    clusters = Series.of(components, ["label"], "node").accumulate(
        overall={"size": measures.count()}
    )
    return (
        bars.select(col("symbol").alias("node"))
        .distinct()
        .join(clusters.frame(), "node", "left")
        .select(
            col("node").alias("symbol"),
            coalesce("label", "node").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
            coalesce("links", lit(0)).alias("links"),
        )
    )


def _correlate_tiles(
    bars: DataFrame,
    instruments: DataFrame,
    min_days: int,
    tile_symbols: int,
    reducer: Callable[[TileCorrelations], pa.Table],
    schema: str,
) -> DataFrame:
    vectors = (
        daily_returns(bars)
        .groupBy("symbol")
        .agg(sparse_vector(unix_date("trade_date"), col("ret")))
        .filter(size(ENTRIES) >= min_days)
        .join(instruments.select("symbol", "peer_group").dropna(), "symbol")
    )
    peer_groups = Series.of(materialize(vectors, "returns"), ["peer_group"], "symbol")
    numbered = peer_groups.numbered("position", "members")
    tile_id, tile_count = (
        ceil(col(name) / tile_symbols) for name in ("position", "members")
    )
    tile_pairs = numbered.rows.select(
        "peer_group",
        "symbol",
        ENTRIES,
        tile_id.alias("tile"),
        explode(sequence(lit(1), tile_count)).alias("other"),
    ).withColumns(
        {"first": least("tile", "other"), "second": greatest("tile", "other")}
    )

    def process_tile_pair(table: pa.Table) -> pa.Table:
        return reducer(_correlate_tile_pair(table.sort_by("symbol"), min_days))

    return tile_pairs.groupBy("peer_group", "first", "second").applyInArrow(
        process_tile_pair, schema
    )


def _correlate_tile_pair(table: pa.Table, min_days: int) -> TileCorrelations:
    returns = dense_matrix(table, np.unique(sparse_entries(table)[1]), fill=np.nan)
    tile_ids = table["tile"].to_numpy()
    left_mask = tile_ids == tile_ids.min()
    right_mask = tile_ids == tile_ids.max()
    correlation, common_days = _pearson(
        returns[left_mask], returns[right_mask], min_days
    )

    def to_symmetric_matrix(block: np.ndarray) -> np.ndarray:
        matrix = np.full((len(table), len(table)), np.nan)
        matrix[np.ix_(left_mask, right_mask)], matrix[np.ix_(right_mask, left_mask)] = (
            block,
            block.T,
        )
        np.fill_diagonal(matrix, np.nan)
        return matrix

    return TileCorrelations(
        table["symbol"],
        to_symmetric_matrix(correlation),
        to_symmetric_matrix(common_days),
    )


def _pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation and overlap count for each pair of left and right rows.

    Each pair uses only the columns in which neither row is NaN.
    """
    has_x, has_y = (1.0 - np.isnan(matrix) for matrix in (left, right))
    x, y = (
        np.nan_to_num(matrix - np.nanmedian(matrix, axis=1)[:, None])
        for matrix in (left, right)
    )
    common_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ y.T**2
    with np.errstate(divide="ignore", invalid="ignore"):
        m2_x = sum_sq_x - sum_x**2 / common_days
        m2_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(m2_x * m2_y)
    is_unstable = (m2_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        m2_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for i, j in np.argwhere(is_unstable & (common_days >= min_days)):
        pair = np.array([left[i], right[j]])[:, (has_x[i] * has_y[j]) > 0]
        correlation[i, j] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return (
        np.where(common_days >= min_days, np.clip(correlation, -1, 1), np.nan),
        common_days,
    )


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest node index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
