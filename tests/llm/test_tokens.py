"""Tests for both packers: placement against reference implementations, and token ID round trips."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm.packing import OpenSequencePool, pack_documents, pack_sum_of_squares
from barloom.llm.tables import load_default_vocabulary
from barloom.llm.token_output import (
    best_fit_decreasing,
    to_matrices,
    write_token_matrices,
)
from barloom.llm.tokens import TOKEN_ID_DTYPE, Piece, Vocabulary, _Encoder
from tests.llm.corpus import Rows, make_documents, make_edge_case_texts, random_words

CAPACITY = 12
sizes = st.lists(st.integers(1, CAPACITY), max_size=60)


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, 0, np.arange(size), size) for doc_id, size in enumerate(lengths)
    ]


def make_mixed_rows() -> Rows:
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, rng.randint(1, 90))) for _ in range(150)]
    tokenizer_edge_cases = [
        "It's <|endoftext|> á ́b ΟΔΟΣ İ\x1cx y 's",
        "a,\n\n.b\t12 😀",
    ]
    return [
        *enumerate([*texts, *tokenizer_edge_cases, *make_edge_case_texts(rng)]),
        (None, "no id"),
    ]


def expected_token_ids(rows: Rows, vocabulary: Vocabulary) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return {
        doc_id: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        for doc_id, text in rows
        if doc_id is not None
    }


def reassemble_pieces(pieces: list[tuple[int, int, list[int]]]) -> dict[int, list[int]]:
    tokens_by_doc = defaultdict(list)
    for doc_id, start, ids in sorted(pieces):
        assert start == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += ids
    return tokens_by_doc


@settings(deadline=None)
@given(sizes)
def test_placement_minimizes_sum_of_squared_level_counts(lengths):
    pool, level_counts = OpenSequencePool(CAPACITY), Counter()
    for piece in make_pieces(lengths):
        candidates = {
            level: level_counts
            + Counter([level + len(piece.ids)])
            - Counter([level, CAPACITY])
            for level in (0, *level_counts)
            if level + len(piece.ids) <= CAPACITY
        }
        best_level = min(
            candidates,
            key=lambda level: (sum(n * n for n in candidates[level].values()), -level),
        )
        assert pool.best_level(len(piece.ids)) == best_level
        pool.place(piece)
        level_counts = candidates[best_level]


def test_partial_sequences_are_flushed_when_max_open_is_exceeded():
    consumed = []
    stream = (consumed.append(piece) or piece for piece in make_pieces([7] * 1000))
    next(pack_sum_of_squares(stream, CAPACITY, max_open=20))
    assert len(consumed) == 21


@settings(deadline=None)
@given(sizes)
def test_segment_tree_finds_best_fit(lengths):
    free_capacities = []
    for size in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size),
            default=CAPACITY,
        )
        if best_fit < CAPACITY:
            free_capacities.remove(best_fit)
        free_capacities.append(best_fit - size)
    packed = best_fit_decreasing(make_pieces(lengths), CAPACITY)
    assert sorted(
        CAPACITY - sum(len(piece.ids) for piece in sequence) for sequence in packed
    ) == sorted(free_capacities)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces_round_trip_token_ids_and_fill_sequences(spark, file):
    vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file), end_id=1
    )
    rows = make_mixed_rows()
    pieces = sorted(
        pack_documents(make_documents(spark, rows), vocabulary, capacity=256).collect()
    )
    decoded_pieces = [
        (row.doc_id, row.start, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in pieces
    ]
    expected = expected_token_ids(rows, vocabulary)
    sequence_lengths = Counter()
    assert reassemble_pieces(decoded_pieces) == expected
    for piece in pieces:
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(piece.ids) // 4,
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 256
    assert sum(length < 256 for length in sequence_lengths.values()) <= 3


def test_token_matrices_round_trip_every_document(spark, tmp_path):
    rows = make_mixed_rows()
    vocabulary = load_default_vocabulary()
    path = str(tmp_path / "tokens")
    write_token_matrices(
        make_documents(spark, rows), path, vocabulary, 256, pad_id=9, pool_tokens=4000
    )
    saved = pq.read_table(path)
    matrices, pieces = to_matrices(saved), []
    assert matrices["input_ids"].shape == (
        len(set(saved["sequence_id"].to_pylist())),
        256,
    )
    for row, ids, positions in zip(saved.to_pylist(), *matrices.values()):
        bounds = row["cu_seqlens"]
        assert bounds[0] == 0 and (ids[bounds[-1] :] == 9).all()
        for doc_id, start, low, high in zip(
            row["doc_ids"], row["doc_starts"], bounds, bounds[1:]
        ):
            assert positions[low:high].tolist() == list(range(high - low))
            assert start % 256 == 0
            pieces.append((doc_id, start, ids[low:high].tolist()))
    assert reassemble_pieces(pieces) == expected_token_ids(rows, vocabulary)


def test_duplicate_rows_are_packed_and_large_token_ids_do_not_overflow(spark, tmp_path):
    docs = make_documents(spark, [(1, None), (1, None)]).coalesce(1)
    vocabulary = Vocabulary(load_default_vocabulary().definition, end_id=70_000)
    assert sorted(row.offset for row in pack_documents(docs, vocabulary).collect()) == [
        0,
        1,
    ]
    saved = write_token_matrices(
        docs, str(tmp_path / "tokens"), vocabulary, width=3
    ).toArrow()
    assert to_matrices(saved)["input_ids"].tolist() == [[70_000, 70_000, 0]]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    docs = make_documents(spark, [])
    vocabulary = load_default_vocabulary()
    assert pack_documents(docs, vocabulary).collect() == []
    assert (
        write_token_matrices(docs, str(tmp_path / "tokens"), vocabulary).collect() == []
    )


def test_encoder_does_not_leak_memory_across_tasks():
    rng = random.Random(0)
    definition = load_default_vocabulary().definition
    # Use random words long enough to split into many tokens each.
    words = ("".join(rng.choices(ascii_lowercase, k=24)) for _ in range(10_000))
    texts, rss_bytes = pa.array([" ".join(words)]), []
    for _ in range(10):
        list(_Encoder(definition)(texts))
        rss_pages = int(Path("/proc/self/statm").read_text().split()[1])
        rss_bytes.append(rss_pages * os.sysconf("SC_PAGE_SIZE"))
    assert np.median(np.diff(rss_bytes)) < 2 << 20
