"""Clustering of symbols by monthly return seasonality."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    from_json,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from barloom.operators.returns import with_returns
from barloom.operators.seasonality import mean_return_by_month
from barloom.plans.scratch import materialize
from barloom.plans.vectors import sum_over_batches

_MONTHS = 12
_MIN_NORM = 1e-9
# K-means stops when the relative decrease in inertia (sum of squared distances) is below this.
_TOLERANCE = 1e-6


def seasonality_clusters(
    bars: DataFrame, clusters: int = 6, min_months: int = 6
) -> DataFrame:
    """Cluster symbols with k-means on their L2-normalized mean returns by month.

    Clusters are initialized from each symbol's best month, so results are deterministic and cluster
    numbers roughly follow calendar order. `distance` is measured from a profile to its centroid.
    """
    means = (
        with_returns(bars).groupBy("symbol").agg(mean_return_by_month().alias("means"))
    )
    non_null_means = array_compact("means")
    normalized = transform(
        "means", lambda mean: coalesce(mean, lit(0.0)) / col("length")
    )
    profiles = materialize(
        means.withColumns(
            {"months": size(non_null_means), "length": _l2_norm(non_null_means)}
        )
        .filter((col("months") >= min_months) & (col("length") > _MIN_NORM))
        .select("symbol", "months", normalized.alias("profile")),
        "profiles",
    )
    if profiles.isEmpty():
        prev_centroids = centroids = np.zeros((1, _MONTHS))
    else:
        prev_centroids, centroids = _k_means(profiles.select("profile"), clusters)
    distances = transform(_matrix_literal(prev_centroids), _distance_to)
    nearest_idx = array_position("distances", array_min("distances")).cast("int") - 1
    return (
        profiles.withColumn("distances", distances)
        .withColumn("cluster_no", nearest_idx)
        .withColumn(
            "distance", _distance_to(_matrix_literal(centroids)[col("cluster_no")])
        )
        .select("symbol", "months", "cluster_no", "distance")
    )


def _k_means(profiles: DataFrame, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids used for the final assignment and the centroids recomputed from it."""
    prev_centroids, inertia = None, np.inf
    while True:
        sizes, sums = _cluster_totals(profiles, clusters, prev_centroids)
        non_empty = sizes > 0
        centroids = sums[non_empty] / sizes[non_empty, None]
        inertia, prev_inertia = (
            sizes.sum() - np.sum(centroids * sums[non_empty]),
            inertia,
        )
        if prev_inertia - inertia <= _TOLERANCE * abs(inertia):
            return prev_centroids[non_empty], centroids
        prev_centroids = centroids
        clusters = len(centroids)


def _cluster_totals(
    profiles: DataFrame, clusters: int, centroids: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        points = batch["profile"].flatten().to_numpy().reshape(-1, _MONTHS)
        if centroids is None:
            labels = points.argmax(axis=1) * clusters // _MONTHS
        else:
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        return np.eye(clusters)[labels].T @ np.column_stack(
            [np.ones(len(points)), points]
        )

    totals = sum_over_batches(profiles, sum_by_cluster).reshape(clusters, -1)
    return totals[:, 0], totals[:, 1:]


def _matrix_literal(matrix: np.ndarray) -> Column:
    return from_json(lit(str(matrix.tolist())), "array<array<double>>")


def _distance_to(point: Column) -> Column:
    return _l2_norm(zip_with("profile", point, lambda x, y: x - y))


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
