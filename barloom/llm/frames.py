"""DataFrame and Arrow helpers shared by the text operators."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod

from barloom.llm.kernels.arrays import find_equal_runs, offsets

_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_PARTS_PER_CORE = 8
# Capped because a single task merges the partial aggregates from all salts of a key.
_MAX_SALTS = 1 << 14


def select_doc_texts(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` (null becomes empty) and `extra_columns` for rows with an ID."""
    return docs_df.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def estimate_text_bytes(rows: DataFrame) -> int:
    """Estimate the total text size in bytes, including per-row overhead. Triggers a Spark job."""
    row_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def estimate_num_partitions(
    spark: SparkSession, total_bytes: int, partition_bytes: int
) -> int:
    """Choose a partition count so that each partition fits in memory and every core has several."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(math.ceil(total_bytes / partition_bytes), _PARTS_PER_CORE * num_cores)


def salt_column(rows: DataFrame, salt_by: str) -> Column:
    """Return a salt expression that distributes the rows of one key across shuffle partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(F.hash(salt_by), lit(min(num_partitions, _MAX_SALTS)))


def with_salted_aggregates(
    rows: DataFrame, key: str, salt_by: str, **values: tuple[Callable, Column | str]
) -> DataFrame:
    """Add per-`key` aggregates to each row, using salting to handle skewed keys.

    Each value pairs `F.min`, `F.max` or `F.sum` with its input. Rows are salted by `salt_by`, so
    the final merge for a key sees only one partial aggregate per salt. Keys must not be null.
    """
    salted_df = rows.withColumn("_salt", salt_column(rows, salt_by))
    partial_aggs_df = salted_df.groupBy(key, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in values.items())
    )
    key_window = Window.partitionBy(key)
    final_aggs_df = partial_aggs_df.withColumns(
        {name: agg_fn(name).over(key_window) for name, (agg_fn, _) in values.items()}
    )
    return salted_df.join(final_aggs_df, [key, "_salt"]).drop("_salt")


def text_slices(texts: pa.Array) -> list[slice]:
    """Split a batch into slices of about 1 MiB of text to keep intermediate arrays small."""
    row_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts, counts = find_equal_runs(offsets(row_bytes)[:-1] // _SLICE_BYTES)
    return [
        slice(start, start + count)
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about 1 MiB of `text`."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in text_slices(batch["text"])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_weight: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables, keeping all rows of a key in the same table.

    A table ends at the first key boundary after its `weight` column sums to at least `target_weight`.
    """
    buffer, buffered_weight, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        cumulative_weights = offsets(batch["weight"].to_numpy())
        key_starts = find_equal_runs(keys)[0][int(keys[0] == last_key) :]
        weight_before_key = cumulative_weights[key_starts]
        start = 0
        while True:
            split_idx = np.searchsorted(
                weight_before_key,
                cumulative_weights[start] + target_weight - buffered_weight,
            )
            if split_idx == len(key_starts):
                break
            yield pa.Table.from_batches([*buffer, batch[start : key_starts[split_idx]]])
            buffer = []
            buffered_weight = 0
            start = key_starts[split_idx]
        buffer.append(batch[start:])
        buffered_weight = (
            buffered_weight + cumulative_weights[-1] - cumulative_weights[start]
        )
        last_key = keys[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)
