"""Test decontamination by injecting exact and edited copies of synthetic benchmark items."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import decontamination
from barloom.llm.decontamination import (
    MatchConfig,
    SeedIndex,
    decontaminate,
    find_contamination,
)
from barloom.llm.kernels.alignment import find_best_alignments
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    preserves_extra_columns,
    make_edge_case_texts,
    random_words,
)

BENCHMARK_ITEMS = [random_words(random.Random(i), 20 + 5 * i) for i in range(12)]


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.fixture
def benchmark(spark):
    edge_cases = [
        (90, None),
        (91, ""),
        (92, "one"),
        (None, "two words here"),
        (0, " ".join(BENCHMARK_ITEMS[0])),
    ]
    return make_benchmark(
        spark, [*enumerate(map(" ".join, BENCHMARK_ITEMS)), *edge_cases]
    )


def pad_with_random_words(rng: random.Random, words: list[str]) -> str:
    return " ".join(
        [
            *random_words(rng, rng.randint(0, 60)),
            *words,
            *random_words(rng, rng.randint(0, 60)),
        ]
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(rare_documents=0, block_bytes=4000)]
)
def test_finds_fuzzy_matches_with_rare_or_common_seeds(spark, benchmark, matching):
    rng = random.Random(100)
    contaminated = [
        pad_with_random_words(rng, apply_random_edits(rng, item, len(item) // 6))
        for item in BENCHMARK_ITEMS * 3
    ]
    clean = [
        pad_with_random_words(rng, item[:5] + rng.sample(item, len(item))[:3])
        for item in BENCHMARK_ITEMS
    ]
    docs = make_documents(
        spark, list(enumerate([*contaminated, *clean, *make_edge_case_texts(rng)]))
    )
    matches = find_contamination(docs, benchmark, matching).collect()
    assert sorted(row[:2] for row in matches) == [
        (i, i % len(BENCHMARK_ITEMS)) for i in range(len(contaminated))
    ]
    assert all(0.5 < row.similarity <= 1 for row in matches)


def test_finds_match_offsets_ignoring_case_and_punctuation(spark, benchmark):
    rng = random.Random(101)
    excerpts = [
        ", ".join(BENCHMARK_ITEMS[2]).replace("é", "É"),
        "\n".join(BENCHMARK_ITEMS[2]),
        " ".join(BENCHMARK_ITEMS[11][30:43]),
    ]
    text = " ".join(
        [
            *random_words(rng, 20_000),
            *(pad_with_random_words(rng, [excerpt]) for excerpt in excerpts),
        ]
    )
    rows = [(1, text), (1, text), (None, text)]
    matches = sorted(
        find_contamination(make_documents(spark, rows), benchmark).collect()
    )
    assert [text[row.start : row.end] for row in matches] == excerpts
    assert [(row.item_id, row.similarity) for row in matches] == [
        (2, 1),
        (2, 1),
        (11, 13 / 75),
    ]


def test_drops_only_contaminated_documents(spark, benchmark):
    docs = make_documents(
        spark, [(1, " ".join(BENCHMARK_ITEMS[3])), (2, "clean"), (3, None)]
    )
    clean_rows = decontaminate(docs, benchmark).toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in clean_rows) == [
        2,
        3,
    ] and preserves_extra_columns(clean_rows)
    assert decontaminate(docs, make_benchmark(spark, [])).count() == 3
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []


def test_shared_passage_matches_every_item_containing_it(spark):
    rng = random.Random(102)
    passage = random_words(rng, 60)
    items = [" ".join([*passage, *(f"q{n}w{i}" for i in range(8))]) for n in range(40)]
    excerpts = [" ".join(passage), " ".join(passage[20:33])]
    texts = [
        *(pad_with_random_words(rng, [excerpt]) for excerpt in excerpts),
        " ".join(passage[20:32]),
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    benchmark = make_benchmark(spark, list(enumerate(items)))
    matches = sorted(find_contamination(docs, benchmark).collect())
    assert [
        (*row[:2], texts[row.doc_id][row.start : row.end], row.score) for row in matches
    ] == [
        (doc_id, n, excerpts[doc_id], score)
        for doc_id, score in enumerate([120, 26])
        for n in range(40)
    ]
    assert [row.doc_id for row in decontaminate(docs, benchmark).collect()] == [2]


def test_finds_all_items_differing_only_in_last_word(spark):
    rng = random.Random(103)
    prefix = random_words(rng, 29)
    items = [(n, " ".join([*prefix, f"end{n}"])) for n in range(40)]
    docs = make_documents(spark, [(1, pad_with_random_words(rng, [items[7][1]]))])
    matches = sorted(find_contamination(docs, make_benchmark(spark, items)).collect())
    assert [(row.item_id, row.similarity) for row in matches] == [
        (n, 1 if n == 7 else 29 / 30) for n in range(40)
    ]


@pytest.mark.parametrize("vocabulary", [4, 30, 1000])
def test_alignment_pruning_and_step_size_do_not_change_results(monkeypatch, vocabulary):
    rng = random.Random(104)
    base_words = [f"w{rng.randrange(vocabulary)}" for _ in range(50)]
    items = [
        " ".join(
            apply_random_edits(rng, base_words[rng.randrange(30) :], rng.randrange(4))
        )
        for _ in range(40)
    ]
    texts = [
        pad_with_random_words(
            rng, apply_random_edits(rng, base_words, rng.randrange(40))
        )
        for _ in range(30)
    ]
    seed_index = SeedIndex(
        pa.table({"item_id": range(40), "text": items}), MatchConfig()
    )
    batch = pa.record_batch({"doc_id": range(30), "text": texts})

    def find_matches():
        rows = seed_index.copies(
            batch, np.zeros(seed_index.seed_count, bool)
        ).to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    with monkeypatch.context() as patch:
        patch.setattr(
            decontamination,
            "good_alignments",
            lambda *args: find_best_alignments(*args[:2]),
        )
        expected = find_matches()
    assert expected and find_matches() == expected
    monkeypatch.setattr(decontamination, "_STEP", 1000)
    assert find_matches() == expected


@pytest.mark.parametrize("exact_copies", [0, 101])
def test_single_intact_seed_matches_regardless_of_document_frequency(
    spark, exact_copies
):
    item = [f"word{i}" for i in range(24)]
    # Synthetic edits: replace seven words, leaving either two intact trigrams or one.
    edit_positions = [
        {3, 7, 10, 13, 16, 19, 22},
        {3, 6, 9, 12, 15, 18, 21},
        *[set()] * exact_copies,
    ]
    texts = [
        " ".join("x" if i in positions else item[i] for i in range(24))
        for positions in edit_positions
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    matches = sorted(
        find_contamination(docs, make_benchmark(spark, [(0, " ".join(item))])).collect()
    )
    expected_scores = [27, 27, *[48] * exact_copies]
    assert [(row.doc_id, row.score) for row in matches] == list(
        enumerate(expected_scores)
    )


def find_matching_passages(text: str, item: list[str]) -> list[str]:
    seed_index = SeedIndex(
        pa.table({"item_id": [0], "text": [" ".join(item)]}), MatchConfig()
    )
    batch = pa.record_batch({"doc_id": [0], "text": [text]})
    rows = seed_index.copies(batch, np.ones(seed_index.seed_count, bool)).to_pylist()
    return [text[row["start"] : row["end"]] for row in rows]


def test_extra_seed_hit_does_not_produce_duplicate_partial_match():
    item = [f"word{i}" for i in range(40)]
    assert find_matching_passages(" ".join([*item, "x", *item[10:13]]), item) == [
        " ".join(item)
    ]


def test_finds_match_when_only_intact_seed_also_occurs_earlier_in_item():
    item = [f"word{i}" for i in [*range(57), 0, 1, 2]]
    # Synthetic edits: replace every third word, leaving only the final trigram intact.
    text = " ".join(
        "x" if i % 3 == 2 and i < 57 else word for i, word in enumerate(item)
    )
    assert find_matching_passages(text, item) == [text]
