"""Toxic passage detection using maximal-scoring segments of token log-odds.

A document-level score would dilute a single toxic paragraph in a long, otherwise clean text.
Instead, each word is scored, a linear scan finds all high-scoring passages, and extreme-value
statistics estimate how unlikely those passages are in a clean text of the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    log,
    pmod,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from barloom.llm.frames import select_doc_texts, split_batches, text_slices
from barloom.llm.kernels.arrays import HashIndex
from barloom.llm.kernels.hashing import mix64, span_hashes
from barloom.llm.kernels.segments import (
    ExtremeValueDistribution,
    Segment,
    joint_surprise,
    find_maximal_segments,
)
from barloom.llm.kernels.texts import TextBatch, WordBatch
from barloom.plans.scratch import materialize, scratch_scope

# Word prefixes of these byte lengths count as stems, so that unseen inflections still get a score.
_STEM_BYTES = (4, 5, 7)
_MINHASH_BANDS = 4
# One fold is held out from a preliminary lexicon, so the model is calibrated on unseen text.
_CALIBRATION_FOLDS = 4
# Prior intercept and slope, which give a toxicity of 0.7 to passages with a p-value of 1/400.
_PRIOR_COEFFICIENTS = (-5.0, 3.0)

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "expected": pa.float64(),
    }
)
_SCORE_TYPE = pa.struct(
    {"toxicity": pa.float64(), "toxic_passages": pa.list_(_PASSAGE_TYPE)}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_documents: Maximum number of labelled documents to use, sampled by hash.
        max_terms: Maximum size of the lexicon, which is broadcast. The terms with the highest
            G-statistic are kept.
        prior_count: Pseudocount per term for a Dirichlet prior under which the term is equally
            frequent in toxic and clean texts.
        min_evidence: Likelihood-ratio statistic (G) below which a term is treated as neutral.
        min_log_odds: Absolute log-odds below which a term is treated as neutral.
        neutral_score: Score of a neutral word. Controls how far a passage extends.
    """

    max_documents: int = 30_000
    max_terms: int = 200_000
    prior_count: float = 2.0
    min_evidence: float = 16.0
    min_log_odds: float = 2.5
    neutral_score: float = -0.1


@dataclass(frozen=True)
class Lexicon:
    """Toxic-versus-clean log-odds of discriminative words and stems, keyed by hash."""

    terms: HashIndex
    log_odds: np.ndarray
    neutral_score: float

    def segments(self, texts: TextBatch) -> tuple[WordBatch, dict[int, list[Segment]]]:
        """Return the batch's words and the maximal segments of each text that has any."""
        normalized = texts.folded()
        words = normalized.words()
        scores = np.full(len(words), np.nan)
        for hashes in (
            words.hashes,
            *_stem_hashes(normalized, words.starts, words.ends),
        ):
            matched, term_idx = self.terms.find(hashes)
            scores[matched] = np.fmax(scores[matched], self.log_odds[term_idx])
        scores[np.isnan(scores)] = self.neutral_score
        candidates = np.unique(words.owner(np.flatnonzero(scores > 0))).tolist()
        bounds = words.bounds
        return words, {
            i: find_maximal_segments(scores[bounds[i] : bounds[i + 1]])
            for i in candidates
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its segment score distribution in clean text, and a logistic fit on surprisal."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    intercept: float
    slope: float

    def judge(self, texts: TextBatch, max_expected: float) -> pa.StructArray:
        """Return each text's toxicity probability and statistically significant passages."""
        words, segments = self.lexicon.segments(texts)
        word_counts, evidence, significant = words.counts, np.zeros(len(texts)), []
        for i, text_segments in segments.items():
            surprisals = [
                self.chance.surprise(segment.score, word_counts[i])
                for segment in text_segments
            ]
            evidence[i] = joint_surprise(surprisals)
            significant += [
                (i, segment, math.exp(-surprisal))
                for segment, surprisal in zip(text_segments, surprisals)
                if surprisal >= -math.log(max_expected)
            ]
        word_spans = [
            words.bounds[i] + (segment.start, segment.end - 1)
            for i, segment, _ in significant
        ]
        first_words, last_words = np.array(word_spans, np.int64).reshape(-1, 2).T
        starts, ends = texts.characters_before(
            np.stack([words.starts[first_words], words.ends[last_words]])
        )
        passages: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (i, segment, expected), start, end in zip(significant, starts, ends):
            passages[i].append((start, end, segment.score, expected))
        toxicity = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        columns = [pa.array(toxicity), pa.array(passages, pa.list_(_PASSAGE_TYPE))]
        return pa.StructArray.from_arrays(columns, fields=list(_SCORE_TYPE))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

    Null labels are ignored, and an id with conflicting labels is treated as toxic. Near-duplicates
    count only once; otherwise their rare words would all look toxic. If either class has no
    examples, the model finds no passages and gives every text the same score.
    """
    with scratch_scope(docs.sparkSession):
        examples_df = _drop_near_duplicates(
            materialize(_sample_labelled_docs(docs, labels, config), "sample")
        )
        counts_df = materialize(_term_counts(examples_df), "terms")
        calibration_lexicon = _build_lexicon(counts_df.where(~col("unseen")), config)
        holdout = (
            _segment_scores(examples_df.where("unseen"), calibration_lexicon)
            .toArrow()
            .to_pylist()
        )
        lexicon = _build_lexicon(counts_df, config)
    clean_rows = [row for row in holdout if not row["toxic"]]
    clean_scores = [score for row in clean_rows for score in row["scores"]]
    num_tokens = sum(row["words"] for row in clean_rows)
    null_dist = ExtremeValueDistribution.fit(
        num_tokens, clean_scores, config.min_log_odds
    )
    surprisals = (
        [null_dist.surprise(s, row["words"]) for s in row["scores"]] for row in holdout
    )
    samples = sorted(
        zip(map(joint_surprise, surprisals), (row["toxic"] for row in holdout))
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_logistic_regression(*np.array(samples).reshape(-1, 2).T),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_expected: float = 0.05
) -> DataFrame:
    """Add a document-level `toxicity` score, from 0 to 1, and a `toxic_passages` column.

    Each passage has `start` and `end` character offsets, a `score`, and an E-value, `expected`: the
    expected number of passages scoring at least as high in a clean text of the same length. Only
    passages with an E-value of at most `max_expected` are reported.

    Scores depend only on the text, so duplicate rows score the same. A null or empty text gets the
    lowest score. All rows are kept, and no shuffle is needed.
    """

    @arrow_udf(from_arrow_type(_SCORE_TYPE))
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = (TextBatch.of(texts[part]) for part in text_slices(texts))
        return pa.concat_arrays([model.judge(batch, max_expected) for batch in batches])

    score_col = score_texts("text")
    return docs.withColumns(
        {field.name: score_col[field.name] for field in _SCORE_TYPE}
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels_df = grouped_labels.agg(
        (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    )
    doc_labels_df = doc_labels_df.orderBy(xxhash64("doc_id")).limit(
        config.max_documents
    )
    is_holdout = pmod(F.hash("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
    sample_df = select_doc_texts(docs).join(broadcast(doc_labels_df), "doc_id")
    return sample_df.withColumn("unseen", is_holdout).distinct()


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Keep documents with the smallest id for their label in each of their MinHash LSH buckets.

    Each band combines two MinHash values.
    """

    @arrow_udf("array<long>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        seeds = np.arange(2 * _MINHASH_BANDS, dtype=np.uint64).reshape(-1, 2, 1)
        keys = [
            mix64(shingles ^ seeds)
            .min(axis=2, initial=2**64 - 1)
            .sum(axis=1)
            .view(np.int64)
            for part in text_slices(texts)
            for shingles in TextBatch.of(texts[part]).words().shingles(3)
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    bands_df = sample_df.select(
        "doc_id", "toxic", posexplode(hash_bands("text")).alias("band", "key")
    )
    min_ids_df = bands_df.groupBy("toxic", "band", "key").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_df = (
        min_ids_df.groupBy("doc_id").count().where(col("count") == _MINHASH_BANDS)
    )
    return sample_df.join(
        broadcast(materialize(canonical_df, "originals")), "doc_id", "semi"
    )


def _stem_hashes(
    normalized: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    for size in _STEM_BYTES:
        yield span_hashes(
            normalized.data, starts, np.minimum(starts + size, ends)
        ) + size


def _term_counts(examples_df: DataFrame) -> DataFrame:
    """Count each `term` in `toxic` and `clean` texts. A word counts once per document."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            normalized = TextBatch.of(batch["text"]).folded()
            words = normalized.words()
            doc_idx = np.repeat(np.arange(len(batch)), words.counts)
            unique_idx = np.unique(
                words.hashes + doc_idx.view(np.uint64), return_index=True
            )[1]
            stems = _stem_hashes(
                normalized, words.starts[unique_idx], words.ends[unique_idx]
            )
            hashes = [words.hashes[unique_idx], *stems]
            terms = batch.select(["toxic", "unseen"]).take(
                np.tile(doc_idx[unique_idx], len(hashes))
            )
            terms = pa.table(terms).append_column(
                "term", [np.concatenate(hashes).view(np.int64)]
            )
            grouped = terms.group_by(terms.column_names, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    partial_df = examples_df.mapInArrow(
        count_terms, "toxic boolean, unseen boolean, term long, count_all long"
    )
    count = col("count_all")
    is_toxic = col("toxic").cast("int")
    return partial_df.groupBy("term", "unseen").agg(
        F.sum(count * is_toxic).alias("toxic"),
        F.sum(count * (1 - is_toxic)).alias("clean"),
    )


def _build_lexicon(counts_df: DataFrame, config: TrainingConfig) -> Lexicon:
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    total_toxic, total_clean = (
        1 + (total or 0) for total in counts_df.agg(*sum_exprs).first()
    )
    toxic_rate = total_toxic / (total_toxic + total_clean)
    toxic = col("toxic")
    clean = col("clean")
    prior = config.prior_count

    def deviance(observed: Column, expected_rate: float) -> Column:
        ratio = observed / ((toxic + clean) * expected_rate)
        return when(observed > 0, 2 * observed * log(ratio)).otherwise(0.0)

    terms_df = (
        counts_df.groupBy("term")
        .agg(*sum_exprs)
        .select(
            "term",
            log(
                (toxic / toxic_rate + prior) / (clean / (1 - toxic_rate) + prior)
            ).alias("log_odds"),
            (deviance(toxic, toxic_rate) + deviance(clean, 1 - toxic_rate)).alias(
                "evidence"
            ),
        )
    )
    significant_df = terms_df.where(
        (col("evidence") >= config.min_evidence)
        & (F.abs("log_odds") >= config.min_log_odds)
    )
    top_terms = (
        significant_df.orderBy(desc("evidence"), "term")
        .limit(config.max_terms)
        .toArrow()
    )
    hashes = top_terms["term"].to_numpy().view(np.uint64)
    return Lexicon(
        HashIndex(hashes), top_terms["log_odds"].to_numpy(), config.neutral_score
    )


def _segment_scores(examples_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, segments = lexicon.segments(TextBatch.of(batch["text"]))
            score_lists = [
                [seg.score for seg in segments.get(i, ())] for i in range(len(batch))
            ]
            scores = pa.array(score_lists, pa.list_(pa.float64()))
            yield pa.record_batch(
                {"toxic": batch["toxic"], "words": words.counts, "scores": scores}
            )

    return examples_df.mapInArrow(
        score_batches, "toxic boolean, words long, scores array<double>"
    )


def _fit_logistic_regression(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression by damped Newton steps, with unit-variance Gaussian priors."""
    features = np.stack([np.ones_like(evidence), np.log1p(evidence)], axis=1)
    weights = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - (weights - _PRIOR_COEFFICIENTS)
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, 2 * np.linalg.norm(step))
    return [float(weights[0]), max(float(weights[1]), 0.0)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))
