"""Synthetic test corpora: random words with duplicates, shared passages and edge cases."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "chunk",
    "others",
    "row",
    "size",
    "weight",
    "start",
    "stream",
    "bucket",
    "_salt",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "Mi", "ne", "su", "ré", "to", "ß", "an", "el", "qu", "日")


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate `count` random words."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[pos : pos + num_deleted] = random_words(rng, num_inserted)
    return words


def make_edge_case_texts(rng: random.Random) -> list[str | None]:
    """Return null, empty, blank, short, repetitive and very long texts, most of them duplicated."""
    duplicated = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "two words here",
        "ab " * 400,
        "x" * 3000,
    ]
    return [
        *duplicated,
        *duplicated,
        "ONE",
        "É",
        "é",
        " ".join(random_words(rng, 20_000)),
    ]


def make_corpus_with_duplicates(seed: int) -> Rows:
    """Generate documents with duplicates, near-duplicate chains, shared passages and random IDs."""
    rng = random.Random(seed)
    passages = [random_words(rng, count) for count in (4, 7, 10, 19, 20, 21, 60)]
    docs = [random_words(rng, rng.randint(1, 150)) for _ in range(60)]
    for words in docs[:45]:
        for passage in rng.choices(passages, k=2):
            pos = rng.randint(0, len(words))
            words[pos:pos] = passage
    base_doc = edited_doc = random_words(rng, 120)
    docs += [base_doc] * 15 + [
        apply_random_edits(rng, base_doc, rng.randint(1, 4)) for _ in range(50)
    ]
    docs += [edited_doc := apply_random_edits(rng, edited_doc, 2) for _ in range(25)]
    docs += [
        apply_random_edits(rng, words, 1)
        for words in rng.sample(docs[:60], 20)
        if len(words) > 1
    ]
    separators = [" "] * 60 + ["\n", "  ", "\t"]
    texts = [
        "".join(word + rng.choice(separators) for word in words) for words in docs[::2]
    ]
    texts += [*map(" ".join, docs[1::2]), *make_edge_case_texts(rng)]
    ids = [2**62, *rng.sample(range(-50, 10_000), len(texts) - 1)]
    return list(zip(ids, texts))


def make_documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).coalesce(3)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by `doc_id`, asserting that IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def preserves_extra_columns(rows: list[dict]) -> bool:
    """Return whether the extra columns added by `make_documents` are unchanged."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
