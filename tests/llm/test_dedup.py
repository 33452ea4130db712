"""Test word-level and byte-level passage deduplication against brute-force implementations."""

import pytest
from pyspark import TaskContext

from barloom.llm import parcels, suffix_dedup
from barloom.llm.substring_dedup import remove_repeated_passages
from barloom.llm.suffix_dedup import IndexLayout, remove_earlier_matches
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    preserves_extra_columns,
    make_corpus_with_duplicates,
    split_words,
)

PASSAGE = " ".join(f"word{i}" for i in range(30))


def merge_into_ranges(positions: set[int]) -> list[dict]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


@pytest.mark.parametrize(
    ("window", "direct"), [(20, True), (20, False), (7, True), (1, True)]
)
def test_removed_words_match_brute_force(spark, monkeypatch, window, direct):
    if not direct:
        monkeypatch.setattr(parcels, "DIRECT_ADDRESSES", 0)
    rows = make_corpus_with_duplicates(window)
    actual = collect_by_id(
        remove_repeated_passages(make_documents(spark, rows), window)
    )
    seen = set()
    assert len(actual) == len(rows) and preserves_extra_columns(list(actual.values()))
    for doc_id, text in sorted(rows):
        words, removed, row = split_words(text), set(), actual[doc_id]
        for pos in range(len(words) - window + 1):
            if (passage := tuple(words[pos : pos + window])) in seen:
                removed.update(range(pos, pos + window))
            seen.add(passage)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert row["removed"] == merge_into_ranges(removed)
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row["text"] == (text or "")


@pytest.mark.parametrize(
    ("length", "layout"),
    [
        (50, IndexLayout()),
        (
            50,
            IndexLayout(
                index_bytes=20_000, page_bytes=100, common_pages=3, hot_pages=12
            ),
        ),
        (9, IndexLayout()),
    ],
)
def test_removed_bytes_match_brute_force_for_all_routing_strategies(
    spark, monkeypatch, length, layout
):
    monkeypatch.setattr(suffix_dedup, "_CHUNKS_PER_SALT", 10)
    rows = make_corpus_with_duplicates(length)
    actual = collect_by_id(
        remove_earlier_matches(make_documents(spark, rows), length, layout)
    )
    seen = set()
    assert len(actual) == len(rows) and preserves_extra_columns(list(actual.values()))
    for doc_id, text in sorted(rows):
        data, row = (text or "").encode(), actual[doc_id]
        windows = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        starts = [pos for pos, window in enumerate(windows) if window in seen]
        removed = {pos + offset for pos in starts for offset in range(length)}
        seen.update(windows)
        assert row["n_bytes"] == len(data)
        assert row["removed"] == merge_into_ranges(removed)
        assert row["kept"] == bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_documents(
        spark, [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, f"a\n{PASSAGE} b")]
    )
    word_results = sorted(
        (row.doc_id, row.text) for row in remove_repeated_passages(docs).collect()
    )
    assert word_results == [(1, ""), (1, PASSAGE), (2, "a\nb")]
    byte_results = sorted(
        (row.doc_id, row.kept.decode())
        for row in remove_earlier_matches(docs).collect()
    )
    assert byte_results == [(1, PASSAGE), (1, PASSAGE), (2, "a\n b")]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_earlier_matches])
def test_handles_empty_input_and_overwrites_existing_output_columns(spark, operator):
    result = operator(make_documents(spark, []).withColumnRenamed("row", "removed"))
    assert result.columns.count("removed") == 1
    assert result.collect() == []


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_earlier_matches])
def test_scans_input_once_and_reuses_shuffle_exchange(spark, small_data, operator):
    result = operator(spark.read.parquet(f"{small_data}/documents.parquet"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_task_retries_do_not_change_results(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    def inject_task_failures(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    docs = make_documents(spark, make_corpus_with_duplicates(3)).select(
        "doc_id", "text"
    )
    retried = inject_task_failures(
        remove_repeated_passages(inject_task_failures(docs.repartition(2)))
    )
    assert collect_by_id(retried) == collect_by_id(remove_repeated_passages(docs))
