"""Tests for toxicity scoring on held-out labels and injected passages. All insults are made up."""

import random

import pytest

from barloom.llm import queries
from barloom.llm.tables import load
from barloom.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    apply_random_edits,
    preserves_extra_columns,
    make_edge_case_texts,
    random_words,
)

INSULTS = ("grobnik", "snarfle", "zwurgle", "zwurglish")
RARE_NON_TOXIC_WORDS = [f"{letter * 4}item" for letter in "bcdfgh"]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    word_lists = [
        random_words(rng, 80) + rng.sample(INSULTS, 2 * (doc_id % 8 == 0))
        for doc_id in range(400)
    ]
    near_duplicate_template = [*random_words(rng, 200), *RARE_NON_TOXIC_WORDS, *INSULTS]
    word_lists += [
        apply_random_edits(rng, near_duplicate_template, 1) for _ in range(40)
    ]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 400))
        for doc_id in range(len(word_lists))
    ]
    labels += [(None, 1), (1, None), (8, 0), (8, 1), (900, 1), (901, 0), (999, 1)]
    rows = [
        *enumerate(map(" ".join, word_lists)),
        (900, None),
        (901, ""),
        (None, "no id"),
    ]
    return fit_toxicity(make_documents(spark, rows), make_labels(spark, labels))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(1)
    injected_passages = ["Grobnik, you snarfle", "zwurgling—GROBNIK"]
    parts = [
        *random_words(rng, 9000),
        injected_passages[0],
        *random_words(rng, 9000),
        injected_passages[1],
        *random_words(rng, 5),
    ]
    (row,) = score_toxicity(
        make_documents(spark, [(1, " ".join(parts))]), model
    ).collect()
    assert row.toxicity > 0.9
    assert [
        row.text[passage.start : passage.end] for passage in row.toxic_passages
    ] == injected_passages


def test_clean_and_edge_case_texts_score_low_and_all_rows_are_preserved(spark, model):
    texts = [*make_edge_case_texts(random.Random(2)), " ".join(RARE_NON_TOXIC_WORDS)]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    actual = score_toxicity(make_documents(spark, rows), model).toArrow().to_pylist()
    assert len(actual) == len(rows) and preserves_extra_columns(actual)
    assert all(
        0 < row["toxicity"] < 0.1 and row["toxic_passages"] == [] for row in actual
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_empty_training_set_produces_low_scores(spark):
    model = fit_toxicity(
        make_documents(spark, []),
        make_labels(spark, []),
        TrainingConfig(max_documents=10),
    )
    assert (
        score_toxicity(make_documents(spark, [(1, "grobnik")]), model).first().toxicity
        < 0.1
    )


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, medium_data
):
    scores = collect_by_id(queries.toxicity_scores(spark, medium_data))
    predictions_by_label = {0: [], 1: []}
    for label in load(spark, medium_data, "labels").collect():
        if scores[label.doc_id]["held_out"]:
            predictions_by_label[label.toxic].append(scores[label.doc_id]["predicted"])
    assert sum(predictions_by_label[1]) >= 0.8 * len(predictions_by_label[1])
    assert sum(predictions_by_label[0]) <= 0.02 * len(predictions_by_label[0])
