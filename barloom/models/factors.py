"""Principal component analysis (PCA) of daily returns across all symbols."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    stddev,
    try_divide,
    unix_date,
    when,
)

from barloom.operators.returns import daily_returns
from barloom.plans.scratch import materialize
from barloom.plans.vectors import (
    dense_matrix,
    index_axis,
    sparse_vector,
    sum_over_batches,
)

_SCHEMA = "factor int, trade_date date, score double, explained double"
# Tracking extra dimensions makes the requested components converge in a few passes.
_OVERSAMPLING_DIMS = 45
_TOLERANCE = 1e-4
_CHUNK_SYMBOLS = 512


def return_factors(
    bars: DataFrame, num_factors: int = 3, min_days: int = 60
) -> DataFrame:
    """Return each factor's `score` per date and its explained variance ratio (`explained`).

    Returns are standardized per symbol. Factors are computed with a block Krylov method: each pass
    multiplies the distributed returns by a tall-and-skinny matrix with one row per date.
    """
    window = Window.partitionBy("symbol")
    z_score = try_divide(
        col("ret") - avg("ret").over(window), stddev("ret").over(window)
    )
    vectors = materialize(
        daily_returns(bars)
        .withColumn("z", when(count("*").over(window) >= min_days, z_score))
        .filter(isnotnull("z"))
        .groupBy("symbol")
        .agg(sparse_vector(unix_date("trade_date"), col("z")))
        .drop("symbol"),
        "returns",
    )
    days = index_axis(vectors)
    if len(days) == 0:
        return bars.sparkSession.createDataFrame([], _SCHEMA)
    variance_ratios, components = _compute_principal_components(
        vectors, days, num_factors
    )
    scores = {
        "factor": np.repeat(
            np.arange(1, len(variance_ratios) + 1, dtype=np.int32), len(days)
        ),
        "trade_date": pa.array(np.tile(days, len(variance_ratios)), pa.date32()),
        "score": components.T.ravel(),
        "explained": np.repeat(variance_ratios, len(days)),
    }
    return bars.sparkSession.createDataFrame(pa.table(scores), _SCHEMA)


def _compute_principal_components(
    vectors: DataFrame, days: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    basis = cov_products = np.empty((len(days), 0))
    block = np.random.default_rng(0).standard_normal(
        (len(days), num_components + _OVERSAMPLING_DIMS)
    )
    variance_ratios = 0.0
    while True:
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        block = _multiply_by_covariance(vectors, days, block)
        cov_products = np.hstack([cov_products, block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ cov_products)
        variance_ratios, prev_ratios = (
            eigenvalues[::-1][:num_components].clip(min=0),
            variance_ratios,
        )
        if basis.shape[1] == len(days) or np.allclose(
            prev_ratios, variance_ratios, _TOLERANCE, atol=1e-12
        ):
            components = basis @ eigenvectors[:, ::-1][:, :num_components]
            # Signs are arbitrary; make the largest-magnitude score positive for stable output.
            peak_scores = components[
                np.abs(components).argmax(axis=0), np.arange(len(variance_ratios))
            ]
            return variance_ratios, components * np.sign(peak_scores)


def _multiply_by_covariance(
    vectors: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the unit-trace date covariance matrix by `block` without forming the matrix."""

    def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
        product, trace = np.zeros_like(block), 0.0
        for start in range(0, len(batch), _CHUNK_SYMBOLS):
            returns = dense_matrix(batch.slice(start, _CHUNK_SYMBOLS), days)
            product += returns.T @ (returns @ block)
            trace += np.sum(returns**2)
        return np.append(product, trace)

    total = sum_over_batches(vectors, compute_partial_product)
    return total[:-1].reshape(block.shape) / total[-1]
