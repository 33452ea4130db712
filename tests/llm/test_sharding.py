"""Tests that the external shuffle is lossless, balanced, reproducible and uniform."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from barloom.llm import sharding
from barloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    preserves_extra_columns,
    make_corpus_with_duplicates,
)


def test_shards_contain_every_row_once_in_contiguous_slots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "_BUCKETS_PER_BAND", 5)
    rows = [
        *make_corpus_with_duplicates(0),
        (None, None),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = make_documents(spark, rows).selectExpr("*", "'old' as shard")
    saved = write_shards(docs, str(tmp_path / "shards")).toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in saved) == Counter(rows)
    assert preserves_extra_columns(saved)
    slots_by_shard = [
        sorted(row["slot"] for row in saved if row["shard"] == shard)
        for shard in range(8)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert {len(slots) for slots in slots_by_shard} <= {
        len(rows) // 8,
        len(rows) // 8 + 1,
    }
    assert len(pq.read_table(tmp_path / "shards/shard=3")) == len(slots_by_shard[3])


def test_order_depends_on_seed_not_id_order_or_partitioning(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'same' as text")

    def collect_shuffled_ids(df, seed):
        shuffled_df = shuffle_into_shards(df, seed=seed).select(
            "shard", "slot", "doc_id"
        )
        return [row.doc_id for row in sorted(shuffled_df.collect())]

    baseline_ids = collect_shuffled_ids(docs, 1)
    assert baseline_ids == collect_shuffled_ids(docs.repartition(5), 1)
    correlations = np.corrcoef(
        [baseline_ids, collect_shuffled_ids(docs, 2), range(2000)]
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.1


def test_every_permutation_is_equally_likely():
    rng = random.Random(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(counts) == 24 and all(880 < count < 1120 for count in counts.values())


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert (
        write_shards(make_documents(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
