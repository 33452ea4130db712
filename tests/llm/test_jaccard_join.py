"""Tests for near-duplicate links and groups against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import chain, combinations

import pytest

from barloom.llm.jaccard_join import (
    SimilarityConfig,
    count_links,
    near_duplicate_groups,
    find_similar_documents,
)
from tests.llm.corpus import (
    Rows,
    collect_by_id,
    make_documents,
    make_corpus_with_duplicates,
    split_words,
)

SMALL_TILES = SimilarityConfig(tile_shingles=4000)


def build_shingle_sets(rows: Rows, width: int) -> dict[int, frozenset]:
    shingle_sets = {}
    for doc_id, text in sorted(rows):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = frozenset(
            tuple(words[start : start + width]) for start in starts
        )
    return shingle_sets


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], similarity: SimilarityConfig
) -> dict[tuple[int, int], float]:
    links = {}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        union_size = (
            len(shingles_a)
            + len(shingles_b)
            - (overlap := len(shingles_a & shingles_b))
        )
        if overlap and overlap >= similarity.fraction * union_size:
            links[a, b] = overlap / union_size
    return links


@pytest.mark.parametrize("similarity", [SimilarityConfig(3, 0.5), SMALL_TILES])
def test_groups_match_brute_force(spark, similarity):
    rows = make_corpus_with_duplicates(1)
    shingle_sets = build_shingle_sets(rows, similarity.width)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in brute_force_similar_pairs(shingle_sets, similarity):
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    actual = collect_by_id(
        near_duplicate_groups(make_documents(spark, rows), similarity)
    )
    assert {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    }


def test_finds_all_links_between_distinct_shingle_sets(spark):
    rows = make_corpus_with_duplicates(2)
    shingle_sets = build_shingle_sets(rows, 5)
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    expected = [
        (a, b, jaccard)
        for (a, b), jaccard in brute_force_similar_pairs(
            shingle_sets, SMALL_TILES
        ).items()
        if a == canonical_ids[shingle_sets[a]]
        and canonical_ids[shingle_sets[b]] in (a, b)
    ]
    actual = find_similar_documents(make_documents(spark, rows), SMALL_TILES).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_link_counts_match_brute_force_and_ignore_duplicate_rows(spark):
    rows = make_corpus_with_duplicates(3)
    shingle_sets = build_shingle_sets(rows, 5)
    link_counts = Counter(
        chain.from_iterable(brute_force_similar_pairs(shingle_sets, SMALL_TILES))
    )
    docs = make_documents(spark, [*rows, *rows[::7], (None, rows[0][1])])
    actual = count_links(docs, SMALL_TILES).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, link_counts[doc_id]) for doc_id in shingle_sets
    ]


def test_groups_handle_exact_threshold_duplicate_rows_and_null_ids(spark):
    eight_words, nine_words, ten_words = (
        " ".join("abcdefghij"[:count]) for count in (8, 9, 10)
    )
    rows = [
        (5, eight_words),
        (7, nine_words),
        (7, nine_words),
        (None, nine_words),
        (9, ten_words[::-1]),
        (3, ten_words[:3:-1]),
    ]
    actual = sorted(
        map(tuple, near_duplicate_groups(make_documents(spark, rows)).collect())
    )
    assert actual == [(3, 4, 3), (5, 4, 5), (7, 5, 5), (7, 5, 5), (9, 6, 9)]


@pytest.mark.parametrize("operator", [near_duplicate_groups, count_links])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
