"""Linear algebra on a table of vectors, one Arrow batch at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, explode, struct

ENTRIES = "entries"

# Maximum number of partial sums collected to the driver.
_FAN_IN = 64


def sparse_vector(index: Column, value: Column) -> Column:
    """Aggregate a group into an `ENTRIES` column. Group size must be bounded by the calendar."""
    return collect_list(struct(index.alias("index"), value.alias("value"))).alias(
        ENTRIES
    )


def sparse_entries(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an `ENTRIES` column as row, index and value arrays (COO format)."""
    entries = pc.list_flatten(batch[ENTRIES])
    lengths = pc.list_value_length(batch[ENTRIES]).to_numpy()
    indices, values = (
        pc.struct_field(entries, name).to_numpy() for name in ("index", "value")
    )
    return np.repeat(np.arange(len(batch)), lengths), indices, values


def dense_matrix(
    batch: pa.Table | pa.RecordBatch, axis: np.ndarray, fill: float = 0.0
) -> np.ndarray:
    """Convert an `ENTRIES` column to a dense matrix with one column per sorted index in `axis`."""
    row_indices, indices, values = sparse_entries(batch)
    matrix = np.full((len(batch), len(axis)), fill)
    matrix[row_indices, np.searchsorted(axis, indices)] = values
    return matrix


def index_axis(vectors: DataFrame) -> np.ndarray:
    """Collect the sorted distinct indices of all vectors (at most one per calendar day)."""
    indices = vectors.select(explode(f"{ENTRIES}.index")).distinct()
    return np.sort(indices.toArrow()[0].to_numpy())


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Flatten and sum the fixed-size array `batch_fn` returns per batch. `df` must not be empty."""

    def sum_per_partition(
        input_df: DataFrame, fn: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(fn(batch).ravel() for batch in batches)
            if isinstance(total, np.ndarray):
                yield pa.record_batch({"total": [total.astype(float)]})

        return input_df.mapInArrow(sum_batches, "total array<double>")

    partial_sums = sum_per_partition(df, batch_fn)
    if df.rdd.getNumPartitions() > _FAN_IN:
        partial_sums = sum_per_partition(partial_sums.repartition(_FAN_IN), _add_totals)
    return _add_totals(partial_sums.toArrow())


def _add_totals(partial_sums: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(partial_sums["total"])
        .to_numpy()
        .reshape(len(partial_sums), -1)
        .sum(axis=0)
    )
