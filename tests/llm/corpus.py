"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import create_df

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = """doc row node chunk block length count rank seed at words item score spans cuts rest
    host template part place participant offset""".split()


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
        for _ in range(num_words)
    ]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    words: list[str], positions: Iterable[int], seed: object = "changed"
) -> list[str]:
    """Return a copy of ``words`` with random replacements at the given positions."""
    replacements, positions = generate_words(seed, len(words)), set(positions)
    return [replacements[i] if i in positions else word for i, word in enumerate(words)]


def tokenize_words(doc_text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (doc_text or "").lower())


def build_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, non-word and very long texts, a duplicate row, and duplicate and null IDs."""
    duplicate_row = (first_id + 5, text(generate_words("repeated", 70)))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t"),
        (first_id + 3, "?! 😀"),
        (first_id + 4, text(generate_words("long", 80_000))),
        duplicate_row,
        duplicate_row,
        (first_id + 6, "one text of this id"),
        (first_id + 6, "another, quite unlike it"),
        (None, "a text without an id"),
    ]
