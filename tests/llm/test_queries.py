"""Tests for the built-in text queries on sample data, against SQL and pure-Python references."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries, queries_sql
from barloom.sources.tables import table_path
from tests.compare import assert_same_rows


def load_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(
        zip(
            table[0].to_pylist(),
            table["html" if table_name == "pages" else "text"].to_pylist(),
        )
    )


@pytest.mark.parametrize(
    ("query", "sql", "size"),
    [
        (
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            "medium_data",
        ),
        (
            queries.repeated_passages_removed,
            queries_sql.REPEATED_PASSAGES_REMOVED,
            "medium_data",
        ),
        (
            queries.earlier_matches_removed,
            queries_sql.EARLIER_MATCHES_REMOVED,
            "small_data",
        ),
    ],
    ids=["groups", "passages", "matches"],
)
def test_query_matches_reference_sql(spark, request, query, sql, size):
    data_dir = request.getfixturevalue(size)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        assert_same_rows(query(spark, data_dir), connection.sql(sql).to_arrow_table())


def test_verbatim_benchmark_items_are_reported_as_leaks(spark, medium_data):
    items = load_texts(medium_data, "benchmark").items()
    docs = load_texts(medium_data).items()
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    leaks = queries.benchmark_leaks(spark, medium_data).collect()
    assert exact_matches and exact_matches <= {
        (row.doc_id, row.item_id) for row in leaks if row.similarity == 1
    }


def test_shard_and_archive_checksums_match_input_texts(spark, small_data):
    shards = queries.shuffled_shards(spark, small_data).collect()
    docs = {doc_id: text.encode() for doc_id, text in load_texts(small_data).items()}
    assert sorted(row[:3] for row in shards) == sorted(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in docs.items()
    )
    archived = queries.archived_pages(spark, small_data).collect()
    assert sorted((row.page_id, row.payload_digest) for row in archived) == sorted(
        (page_id, hashlib.sha1(html.encode()).hexdigest())
        for page_id, html in load_texts(small_data, "pages").items()
    )


def test_both_packers_have_equal_token_counts_and_low_padding(spark, medium_data):
    pieces = queries.packed_pieces(spark, medium_data).collect()
    sequences = queries.token_matrices(spark, medium_data).collect()
    token_count = sum(piece.length for piece in pieces)
    assert token_count == sum(row.cu_seqlens[-1] for row in sequences)
    assert token_count > 0.99 * 2048 * max(
        len(sequences), len({piece.sequence_id for piece in pieces})
    )
