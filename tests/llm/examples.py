"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.frames import create_small_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "start",
    "end",
    "spans",
    "content",
    "score",
    "label",
    "bucket",
    "row",
    "count",
]


def words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from a ``{doc_id: text}`` dict.

    Pass ``(doc_id, text)`` pairs instead to include duplicate or null IDs.
    """
    pairs = rows.items() if isinstance(rows, dict) else rows
    return create_small_df(spark, pairs, "doc_id long, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in rows.columns
    }
    return rows.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def collect_by_doc_id(rows: DataFrame) -> dict:
    return {row.doc_id: row for row in rows.collect()}
