"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import count_values

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  two  words\n",
    "12 345 !?",
    "nul\x00byte and\u00a0no-break\u2003spaces\x1cstay",
    "e\u0301 é İ ß ẞ ΟΔΟΣ 한글 語 🦜 \U0010ffff",
    "it's <|endoftext|> <s> ▁marker",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row count digest content salt start topic size block cell tokens a.b".split()
)


def make_corpus(
    spark: SparkSession, rows: dict | list, partitions: int = 3
) -> DataFrame:
    """Build a corpus DataFrame from an ID-to-text dict or ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(zip(SCHEMA.names, row))
        for row in (rows.items() if isinstance(rows, dict) else rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    return documents.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def conflicting_columns_preserved(df: DataFrame) -> bool:
    return set(count_values(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.selectExpr("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{rng.randrange(10**6)}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def random_syllable_text(rng: random.Random, syllables: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
