"""Convert raw documents into packed training sequences in five materialized stages.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains `labels` and `benchmark`. The second stage drops rows with a null ID and deduplicates rows
by ID. Every stage accepts null or empty text.

When run as a script, it takes the data directory and a destination for the stage outputs.
"""

import uuid
from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    isnull,
    length,
    row_number,
    struct,
    when,
)

from barloom.functions.text import column_named
from barloom.jobs.stages import StageCheckpoints
from barloom.llm.decontamination import decontaminate
from barloom.llm.jaccard_join import near_duplicate_groups
from barloom.llm.packing import pack_documents
from barloom.llm.queries import TOXICITY_THRESHOLD, train_toxicity_model
from barloom.llm.substring_dedup import remove_repeated_passages
from barloom.llm.tables import load, load_default_vocabulary
from barloom.llm.toxicity import score_toxicity
from barloom.plans.scratch import lean_scope, materialize_with_cleanup
from barloom.session import build_session
from barloom.sources.folders import Folder
from barloom.sources.parquet import save_parquet
from barloom.sources.tables import table_path

# Success marker prefix, followed by the name of the directory with the stage's complete output.
_FINISHED = "_FINISHED-"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    wrapped = docs.select("text", struct("*").alias("row"))
    scored = score_toxicity(wrapped, train_toxicity_model(spark, docs, sf_dir))
    return scored.filter(col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    canonical_ids = near_duplicate_groups(docs).filter("doc_id = component_id")
    wrapped = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("row.text")))
    ranked = wrapped.join(canonical_ids, "doc_id", "semi").withColumn("copy", row_num)
    return ranked.filter("copy = 1").select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents emptied by this."""
    metadata = struct(*map(column_named, docs.drop("text").columns)).alias("row")
    was_null = isnull("text").alias("was_null")
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", metadata, was_null)
    )
    is_modified = col("n_removed") > 0
    columns = {name: col("row")[name] for name in docs.columns}
    columns["text"] = when(~col("was_null"), col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered = deduplicated.filter(~is_modified | (col("n_removed") < col("n_words")))
    return filtered.select(*(expr.alias(name) for name, expr in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences, one row per document segment."""
    return pack_documents(docs, load_default_vocabulary()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output for the next stage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def save(spark: SparkSession, sf_dir: str, destination: str) -> dict[str, str]:
    """Like `run`, but write each stage's output under `destination` and return the paths.

    A rerun resumes from the first incomplete stage, or fails if an input has changed. Each stage
    attempt writes to a new directory, so nothing is ever overwritten.
    """
    input_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    Folder(spark, destination).require_apart(*input_paths)
    fingerprints = [Folder(spark, path).fingerprint() for path in input_paths]
    checkpoints = StageCheckpoints.begin(spark, destination, fingerprints, resume=True)
    docs, paths = load(spark, sf_dir, "documents"), {}
    for name, stage in STAGES:
        stage_dir = Folder(spark, checkpoints.path(name))
        if not stage_dir.has_child(_FINISHED):
            attempt_id = uuid.uuid4().hex[:12]
            with lean_scope(spark):
                save_parquet(stage(spark, docs, sf_dir), (stage_dir / attempt_id).path)
            stage_dir.mark(_FINISHED + attempt_id)
        paths[name] = (
            stage_dir / stage_dir.children(_FINISHED)[0].removeprefix(_FINISHED)
        ).path
        docs = spark.read.parquet(paths[name])
    return paths


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and path."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("destination", help="folder in which every stage is kept")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    for name, path in save(spark, args.data, args.destination).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
