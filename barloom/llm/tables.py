"""Loaders for the standard text tables and the default tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.tokens import Vocabulary
from barloom.sources.tables import table_path

_TOKENIZER_FILE = "word_bpe_49k.json"
_EOS_TOKEN_ID = 1


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    return Vocabulary.from_file(path, _EOS_TOKEN_ID)
