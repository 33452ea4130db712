"""Tests for the array kernels against pure-Python reference implementations."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.frames import rebatch_by_key
from barloom.llm.kernels.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    Ranges,
    find_best_alignments,
)
from barloom.llm.kernels.arrays import offsets
from barloom.llm.kernels.hashing import minimizers, window_hashes
from barloom.llm.kernels.run_length_index import RunLengthIndex, ByteRanges
from barloom.llm.kernels.segments import find_maximal_segments
from barloom.llm.kernels.signature_tree import TokenSets, find_similar_pairs
from barloom.llm.kernels.texts import TextBatch
from barloom.llm.parcels import ShuffleExchange, unpack_blocks
from tests.llm.corpus import split_words

hypothesis_settings = settings(max_examples=150, deadline=None)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab\0é \t\n\x0b\x1c ", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = TextBatch.of(pa.array(texts, pa.string())).words()
    words = [word for text in texts for word in split_words(text)]
    assert actual.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


def test_case_folding_preserves_alphanumeric_offsets():
    texts = TextBatch.of(pa.array(["«Éa—B», 日本 4😀İ"]))
    assert texts.folded().data.tobytes().decode().split() == [
        "éa",
        "b",
        "日本",
        "4",
        "İ",
    ]
    assert texts.characters_before(texts.folded().words().starts).tolist() == [
        1,
        4,
        8,
        11,
        13,
    ]


def test_minimizers_match_sliding_window_minimum_across_blocks():
    data = np.random.default_rng(0).integers(0, 256, 70_000, np.uint8)
    hash_windows = np.lib.stride_tricks.sliding_window_view(window_hashes(data, 30), 21)
    assert (minimizers(data, 50, 30) == hash_windows.min(axis=1)).all()


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.integers(0, 5), st.integers(-(2**63), 2**63 - 1), st.integers(0, 9)
        )
    )
)
def test_shuffle_blocks_round_trip_grouped_by_destination(entries):
    destinations, wide_values, narrow_values = (
        np.array(entries, np.int64).reshape(-1, 3).T
    )
    blocks = ShuffleExchange(band=1).pack(
        destinations, 7, wide_values, narrow_values.astype(np.uint16)
    )
    expected = [
        (7, *entry[1:]) for entry in sorted(entries, key=lambda entry: entry[0])
    ]
    assert list(zip(*unpack_blocks(blocks, np.int64, np.uint16))) == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 9), min_size=1), st.integers(1, 6), st.integers(1, 12))
def test_rebatch_splits_at_first_key_boundary_after_target_weight(
    keys, batch_rows, target_weight
):
    batches = pa.table({"key": sorted(keys), "weight": [1] * len(keys)}).to_batches(
        batch_rows
    )
    tables = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_weight)
    ]
    assert sum(tables, []) == sorted(keys)
    assert all(
        prev[-1] != curr[0] and len(prev) >= target_weight
        for prev, curr in zip(tables, tables[1:])
    )
    assert all(table.index(table[-1]) < target_weight for table in tables)


grouped_strings = st.lists(
    st.tuples(
        st.text("abc", min_size=1, max_size=30),
        st.sampled_from([1, 30]),
        st.integers(0, 2),
    ),
    min_size=1,
    max_size=4,
)


@hypothesis_settings
@given(grouped_strings, grouped_strings, st.integers(1, 12))
def test_matching_statistics_match_brute_force_substring_search(
    references, queries, limit
):
    strings = [(text * repeats, group) for text, repeats, group in references + queries]
    texts = TextBatch.of(pa.array(text for text, _ in strings))
    num_refs = len(references)
    columns = texts.starts, texts.ends, np.array([group for _, group in strings])
    index = RunLengthIndex(
        texts.data, ByteRanges(*(column[:num_refs] for column in columns)), limit
    )
    actual = index.matching_statistics(
        texts.data, ByteRanges(*(column[num_refs:] for column in columns))
    )
    for (query, group), start in zip(strings[num_refs:], texts.starts[num_refs:]):
        ref_text = "|".join(
            text for text, ref_group in strings[:num_refs] if ref_group == group
        )
        for pos in range(len(query)):
            lengths = range(min(limit, len(query) - pos) + 1)
            assert actual[start + pos] == max(
                n for n in lengths if query[pos : pos + n] in ref_text
            )


def test_duplicate_texts_add_few_runs_to_index():
    def count_runs(copies: int) -> int:
        texts = TextBatch.of(pa.array([np.random.default_rng(0).bytes(2000)] * copies))
        byte_ranges = ByteRanges(texts.starts, texts.ends, np.zeros(copies, int))
        return RunLengthIndex(texts.data, byte_ranges, 50).runs

    assert count_runs(40) <= count_runs(1) + 40


@hypothesis_settings
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_recursive_definition(scores):
    def reference_segments(low: int, high: int) -> list[tuple[int, int]]:
        spans = list(combinations(range(low, high + 1), 2))
        best = max(
            spans,
            key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
            default=None,
        )
        if best is None or sum(scores[slice(*best)]) <= 0:
            return []
        return [
            *reference_segments(low, best[0]),
            best,
            *reference_segments(best[1], high),
        ]

    actual = find_maximal_segments(np.array(scores, float))
    assert [segment[:2] for segment in actual] == reference_segments(0, len(scores))
    assert all(
        segment.score == sum(scores[segment.start : segment.end]) for segment in actual
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 8), min_size=1), st.booleans()),
        min_size=1,
        max_size=70,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_signature_tree_pairs_match_brute_force(rows, threshold):
    sets = [tokens for tokens, _ in rows]
    is_left = np.array([left for _, left in rows])
    token_sets = TokenSets(
        [np.array(list(tokens)) for tokens in sets], np.array(list(map(len, sets)))
    )
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]

    def find_sorted_pairs(*sides: np.ndarray) -> list[tuple]:
        return sorted(
            (*sorted(pair), n)
            for *pair, n in zip(*find_similar_pairs(token_sets, threshold, *sides))
        )

    assert find_sorted_pairs() == expected
    assert find_sorted_pairs(is_left) == [
        link for link in expected if is_left[link[0]] != is_left[link[1]]
    ]


def reference_alignment_score(pattern: list[int], text: list[int]) -> int:
    row, best = [0] * (len(text) + 1), 0
    for pattern_token in pattern:
        prev_row, row = row, [0]
        for pos, text_token in enumerate(text):
            diagonal = prev_row[pos] + (
                MATCH if pattern_token == text_token else MISMATCH
            )
            row.append(max(0, diagonal, prev_row[pos + 1] + GAP, row[-1] + GAP))
        best = max(best, *row)
    return best


sequences = st.lists(st.integers(0, 3), min_size=1, max_size=20)


@hypothesis_settings
@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=8))
def test_alignment_scores_match_reference_and_spans_reproduce_scores(pairs):
    def to_ranges(token_lists: tuple[list[int], ...]) -> Ranges:
        bounds = offsets(list(map(len, token_lists)))
        return Ranges(np.concatenate(token_lists), bounds[:-1], bounds[1:])

    patterns, texts = map(to_ranges, zip(*pairs))
    for (pattern, text), (score, start, end) in zip(
        pairs, find_best_alignments(patterns, texts).T
    ):
        assert score == reference_alignment_score(pattern, text)
        assert score == reference_alignment_score(
            pattern, texts.tokens[start:end].tolist()
        )
