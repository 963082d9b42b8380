"""Parse model response lines into label dictionaries and use them to look up categories."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when

from watchmill.domain import GENRES, LABEL_DELIMITER, PERIOD_LABELS
from watchmill.functions.expressions import pushdown_barrier, min_nulls_first
from watchmill.functions.labels import (
    entry_fields,
    is_valid_genre_entry,
    is_entry,
    parse_response_entries,
)
from watchmill.operators.lookup import Lookup
from watchmill.operators.search import trim_columns, top_keyword_columns


def drop_noise_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and batch headings."""
    return lines.filter(is_entry(col("line")))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add each line's untrimmed ``keyword`` and ``category``. Missing fields are null."""
    parsed = lines.withColumn("_fields", pushdown_barrier(entry_fields(col("line"))))
    return parsed.select(*lines.columns, "_fields.*")


def parse_label_entries(lines: DataFrame) -> DataFrame:
    """Parse a label file into *entries*: a trimmed ``keyword`` and ``category`` per line."""
    entries = split_lines(drop_noise_lines(lines)).select("keyword", "category")
    return trim_columns(entries, entries.columns)


def filter_successful_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(col("error").isNull() & col("response").isNotNull())


def call_entries(calls: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Extract the label entries from the responses of successful model calls."""
    return filter_successful_calls(calls).select(
        *keep_cols, inline(parse_response_entries(col("response")))
    )


def dedupe_labels(
    entries: DataFrame, allowed_categories: Collection[str] | None = None
) -> DataFrame:
    """Keep one category per keyword: the first in byte order, regardless of line order.

    Nulls sort first, so an entry without a category takes precedence over a labelled one, unless
    ``allowed_categories`` is given to filter the entries.
    """
    if allowed_categories is not None:
        entries = entries.filter(col("category").isin(*allowed_categories))
    return entries.groupBy("keyword").agg(
        min_nulls_first(col("category")).alias("category")
    )


def filter_genre_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that map a ``keyword`` to a known ``genre``."""
    valid_entries = entries.filter(
        is_valid_genre_entry(col("keyword"), col("category"))
    )
    return valid_entries.withColumnRenamed("category", "genre")


def resolve_keyword_genres(entries: DataFrame) -> DataFrame:
    """Return one ``genre`` per keyword, taking the alphabetically first if its entries conflict."""
    return (
        filter_genre_entries(entries)
        .groupBy("keyword")
        .agg(F.min("genre").alias("genre"))
    )


def build_genre_lookup(entries: DataFrame) -> Lookup:
    """Build a lookup from :func:`resolve_keyword_genres` for joining to searches."""
    return Lookup(resolve_keyword_genres(entries), "keyword")


def lookup_categories(
    comparison: DataFrame, dictionary: DataFrame, labels: Sequence[str] = PERIOD_LABELS
) -> DataFrame:
    """Trim each period's top keyword and left-join its category, which is null if unmatched."""
    category_lookup = Lookup(dictionary.select("keyword", "category"), "keyword")
    keyword_cols = top_keyword_columns(labels)
    aliases = {
        key: {"category": f"{label}_Category"}
        for key, label in zip(keyword_cols, labels)
    }
    return category_lookup.attach_each(trim_columns(comparison, keyword_cols), aliases)


def validate_label_lines(lines: DataFrame) -> DataFrame:
    """Add each line's fields, its ``verdict`` and, if it is quarantined, the ``reason``.

    The verdict is ``skipped`` for noise, ``quarantined`` for an invalid entry, else ``accepted``.
    """
    line = col("line")
    keyword = col("keyword")
    category = col("category")
    reason = (
        when(~line.contains(LABEL_DELIMITER), "no_delimiter")
        .when(keyword.isNull() | (keyword == ""), "no_keyword")
        .when(category.isNull() | (category == ""), "no_category")
        .when(~category.isin(*GENRES), "unknown_genre")
    )
    verdict = (
        when(col("reason").isNotNull(), "quarantined")
        .when(is_entry(line), "accepted")
        .otherwise("skipped")
    )
    parsed = trim_columns(split_lines(lines), ["keyword", "category"])
    return parsed.withColumn("reason", when(is_entry(line), reason)).withColumn(
        "verdict", verdict
    )
