"""Tests for phrase fingerprints against the exact Jaccard similarity of the phrase sets."""

import random

import pytest

from barloom.llm import fingerprints
from barloom.llm.fingerprints import (
    SIGNATURE_SIZE,
    add_fingerprints,
    estimate_jaccard_similarity,
    lz78_phrase_boundaries,
)
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    preserves_extra_columns,
    make_edge_case_texts,
    random_words,
)


def extract_phrases(text: str | None) -> set[bytes]:
    phrases, phrase = set(), b""
    for byte in (text or "").encode():
        phrase += bytes([byte])
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = b""
    return phrases


@pytest.mark.parametrize("trie_bytes", [0, 1000])
def test_lz78_splits_at_shortest_unseen_phrase(monkeypatch, trie_bytes):
    monkeypatch.setattr(fingerprints, "_TRIE_BYTES", trie_bytes)
    assert lz78_phrase_boundaries(b"aababcbab") == [0, 1, 3, 6, 7]


def test_jaccard_estimate_is_exact_for_short_texts_and_approximate_for_long_texts(
    spark,
):
    rng = random.Random(0)
    pairs = [(None, ""), (None, "a"), ("abc", "abc")]
    for word_count in (5, 30, 400, 3000):
        words = random_words(rng, word_count)
        variants = (
            apply_random_edits(rng, words, 2),
            words[: word_count // 2],
            random_words(rng, word_count),
        )
        pairs += [(" ".join(words), " ".join(variant)) for variant in variants]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = add_fingerprints(pairs_df, {"left": "one", "right": "other"})
    for left, right, estimate in fingerprints_df.select(
        "one", "other", estimate_jaccard_similarity("left", "right")
    ).collect():
        union_size = len(extract_phrases(left) | extract_phrases(right))
        exact = (
            len(extract_phrases(left) & extract_phrases(right)) / union_size
            if union_size
            else 1
        )
        assert estimate == pytest.approx(
            exact, abs=1e-9 if union_size <= SIGNATURE_SIZE else 0.1
        )


def test_fingerprints_are_deterministic_and_preserve_all_rows(spark):
    rows = [
        (None, "one"),
        (1, "one"),
        *enumerate(make_edge_case_texts(random.Random(0))),
    ]
    actual = add_fingerprints(make_documents(spark, rows)).toArrow().to_pylist()
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    text_fingerprints = {
        (row["text"] or "", tuple(row["fingerprint"])) for row in actual
    }
    assert len(text_fingerprints) == len({text or "" for _, text in rows})
    assert all(
        len(fingerprint) == min(len(extract_phrases(text)), SIGNATURE_SIZE)
        for text, fingerprint in text_fingerprints
    )
    assert add_fingerprints(make_documents(spark, [])).collect() == []
