"""Shuffle a corpus into shards of equal row counts using a two-pass external shuffle."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from barloom.llm.frames import estimate_num_partitions, estimate_text_bytes
from barloom.llm.kernels.arrays import offsets
from barloom.plans.scratch import materialize

_BUCKETS_PER_BAND = 4096


def shuffle_into_shards(
    docs: DataFrame, shards: int = 8, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Randomly order all rows and split them into shards whose row counts differ by at most one.

    The first pass partitions the rows by a seeded hash into buckets of about `bucket_bytes` of
    text. The second shuffles each bucket in memory. The order depends on the rows, the seed and the
    number of buckets, not on the input partitioning, so a retried task produces the same rows.

    Returns the documents with their `shard` and their `slot` in it, numbered consecutively from 0.
    All rows are kept, including those with a null ID or text; duplicate rows each get a slot.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    docs = docs.drop("shard", "slot")
    num_buckets = estimate_num_partitions(
        docs.sparkSession, estimate_text_bytes(docs), bucket_bytes
    )
    bucketed = docs.select(
        struct("*").alias("row"), xxhash64(lit(seed), "doc_id", "text").alias("draw")
    ).withColumn("bucket", pmod("draw", lit(num_buckets)))
    counts = materialize(
        bucketed.groupBy(col("bucket").alias("number")).count(), "buckets"
    )
    bucket_offsets = _compute_bucket_offsets(counts)
    rows_per_shard, remainder = divmod(
        counts.agg(F.sum("count")).first()[0] or 0, shards
    )
    shard_offsets = offsets(rows_per_shard + (np.arange(shards) < remainder))
    schema = (
        StructType([bucketed.schema["row"]]).add("shard", "integer").add("slot", "long")
    )
    shuffle = partial(_shuffle_bucket, seed, shard_offsets)
    cogrouped = bucketed.groupBy("bucket").cogroup(bucket_offsets.groupBy("number"))
    shuffled = cogrouped.applyInArrow(lambda rows, start: shuffle(rows, start), schema)
    return shuffled.select("row.*", "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Write shuffled documents to a new `path`, partitioned by shard, and read them back."""
    shuffled = shuffle_into_shards(docs, shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(size: int, rng: random.Random) -> list[int]:
    """Return a uniformly random permutation of `range(size)`."""
    order = list(range(size))
    for i in range(size - 1, 0, -1):
        j = rng.randrange(i + 1)
        order[i], order[j] = order[j], order[i]
    return order


def _compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Compute each bucket's row offset using prefix sums within and across bands of buckets."""

    def exclusive_cumsum(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("count")

    banded = counts.withColumn("band", floor(col("number") / _BUCKETS_PER_BAND))
    band_counts = banded.groupBy("band").agg(F.sum("count").alias("count"))
    return banded.join(
        band_counts.select("band", exclusive_cumsum("band").alias("earlier")), "band"
    ).select(
        "number", (col("earlier") + exclusive_cumsum("number", "band")).alias("start")
    )


def _shuffle_bucket(
    seed: int, shard_offsets: np.ndarray, rows: pa.Table, start: pa.Table
) -> pa.Table:
    rng = random.Random(f"{seed}/{rows['bucket'][0]}")
    order = np.argsort(rows["draw"].to_numpy())[fisher_yates(len(rows), rng)]
    positions = start["start"][0].as_py() + np.arange(len(rows))
    shard = np.searchsorted(shard_offsets, positions, "right") - 1
    return pa.table(
        {
            "row": rows["row"].take(order),
            "shard": shard.astype(np.int32),
            "slot": positions - shard_offsets[shard],
        }
    )
