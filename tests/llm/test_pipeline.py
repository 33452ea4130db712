"""Tests for the corpus pipeline: per stage on synthetic documents, end to end on sample data."""

import random
from unittest.mock import Mock

import pytest

import corpus_pipeline
from barloom.plans.scratch import materialize
from barloom.sources.tables import table_path
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    preserves_extra_columns,
    random_words,
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(0)
    benchmark_item = random_words(rng, 30)
    passage = random_words(rng, 60)
    # Every tenth document gets two made-up insults.
    word_lists = [
        random_words(rng, 150) + ["grobnik", "snarfle"] * (doc_id % 10 == 0)
        for doc_id in range(300)
    ]
    word_lists[1] += passage
    word_lists += [
        word_lists[2],
        apply_random_edits(rng, word_lists[3], 1),
        ["kept", *passage],
        passage[:30],
        [*benchmark_item, "end"],
    ]
    rows = [
        *enumerate(map(" ".join, word_lists)),
        (400, None),
        (401, ""),
        (None, "no id"),
        (401, ""),
    ]
    tables = {
        "labels": (
            [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(300)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(0, " ".join(benchmark_item))], "item_id long, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(table_path(str(tmp_path), name))
    docs = make_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) as n_chars"
    )
    expected_dtypes, expected_texts = docs.dtypes, dict(rows)
    dropped_ids_by_stage = [range(0, 300, 10), [300, 301, None], [303], [304]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        actual = docs.toArrow().to_pylist()
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids
        }
        if name == "repeated_passages":
            expected_texts[302] = "kept "
        assert {row["doc_id"]: row["text"] for row in actual} == expected_texts
        assert docs.dtypes == expected_dtypes and preserves_extra_columns(actual)
        assert all(
            row["text"] is None or row["n_chars"] == len(row["text"]) for row in actual
        )
    pieces = (
        corpus_pipeline.pack(spark, docs, str(tmp_path)).filter("start = 0").collect()
    )
    assert sorted(piece.doc_id for piece in pieces) == sorted(expected_texts)


def test_all_stages_handle_empty_input(spark, small_data):
    docs = make_documents(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_data), name)
    assert docs.collect() == []


def test_end_to_end_run_packs_most_input_documents(spark, small_data):
    input_count = spark.read.parquet(table_path(small_data, "documents")).count()
    assert (
        0.6 * input_count
        < corpus_pipeline.run(spark, small_data).filter("start = 0").count()
        < input_count
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_data, medium_data, tmp_path, monkeypatch
):
    def fail_during_write(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 50, 'stopped on purpose') is null")

    first_stage = Mock(wraps=corpus_pipeline.drop_contaminated)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("last", fail_during_write)]
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.save(spark, small_data, str(tmp_path))
    corpus_pipeline.STAGES[1] = "last", corpus_pipeline.pack
    paths = corpus_pipeline.save(spark, small_data, str(tmp_path))
    assert corpus_pipeline.save(spark, small_data, str(tmp_path)) == paths
    assert first_stage.call_count == 1
    uninterrupted_df = corpus_pipeline.run(spark, small_data)
    assert sorted(spark.read.parquet(paths["last"]).collect()) == sorted(
        uninterrupted_df.collect()
    )
    with pytest.raises(ValueError, match="cannot resume"):
        corpus_pipeline.save(spark, medium_data, str(tmp_path))
