"""Queries that run each text operator on a data folder, replacing long texts with digests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from barloom.llm import jaccard_join, warc
from barloom.llm.decontamination import find_contamination
from barloom.llm.packing import pack_documents
from barloom.llm.sharding import write_shards
from barloom.llm.substring_dedup import remove_repeated_passages
from barloom.llm.suffix_dedup import remove_earlier_matches
from barloom.llm.tables import load, load_default_vocabulary
from barloom.llm.token_output import write_token_matrices
from barloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from barloom.plans.scratch import scratch_path

TOXICITY_THRESHOLD = 0.7
# The pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURE_TIME = datetime(2025, 1, 1)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the held-out test split (one third of all documents)."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on `docs` using the folder's labels, excluding the held-out split."""
    return fit_toxicity(docs, load(spark, folder, "labels").filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic passage count."""
    docs = load(spark, folder, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("toxic_passages").alias("n_passages"),
    )


def earlier_matches_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and return per-document statistics."""
    return remove_earlier_matches(
        load(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token IDs with a CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each piece's position."""
    return checksum_pieces(
        pack_documents(load(spark, folder, "documents"), load_default_vocabulary())
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 over 5-word shingles."""
    return jaccard_join.near_duplicate_groups(load(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return a per-page index."""
    path = scratch_path(spark, "archives")
    warc.write_archives(load(spark, folder, "pages"), path, CAPTURE_TIME)
    return warc.build_page_index(warc.read_archives(spark, path))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document passage that matches a benchmark item, with its alignment score."""
    return find_contamination(
        load(spark, folder, "documents"), load(spark, folder, "benchmark")
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word passages that also occur earlier and return per-document statistics."""
    deduped = remove_repeated_passages(
        load(spark, folder, "documents").select("doc_id", "text")
    )
    # Skip single spaces, which make up nearly all whitespace and are already normalized.
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write shuffled documents to eight shards of equal row counts and return their assignments."""
    sharded_docs = write_shards(
        load(spark, folder, "documents"), scratch_path(spark, "shards")
    )
    text = coalesce("text", lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as packed rows of 2048 token IDs and return the written rows."""
    docs = load(spark, folder, "documents")
    path = scratch_path(spark, "tokens")
    return write_token_matrices(docs, path, load_default_vocabulary())
