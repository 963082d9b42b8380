"""Validate model-generated label files and maintain the genre dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, desc, inline, struct, when

from watchmill.functions.labels import is_valid_genre_entry, parse_response_entries
from watchmill.operators.labels import (
    validate_label_lines,
    resolve_keyword_genres,
    parse_label_entries,
    filter_successful_calls,
)
from watchmill.operators.ranking import first_per_group
from watchmill.sources.tables import KeyedTable, write_by_outcome


def validate_label_file(lines: DataFrame, folder: str) -> DataFrame:
    """Write a label file's lines partitioned by ``verdict`` and return the quarantined ones.

    The partitions are ``verdict=accepted``, ``verdict=quarantined`` and ``verdict=skipped``.
    """
    written = write_by_outcome(lines, validate_label_lines(lines), folder, ["verdict"])
    return written.filter(col("verdict") == "quarantined").select(
        *lines.columns, "reason"
    )


def latest_genres(calls: DataFrame) -> DataFrame:
    """Return each keyword's genre from the latest call that requested it and got a valid answer."""

    def is_valid_requested_entry(entry: Column) -> Column:
        keyword = entry["keyword"]
        return is_valid_genre_entry(keyword, entry["category"]) & array_contains(
            "keywords", keyword
        )

    entries = inline(
        F.filter(parse_response_entries(col("response")), is_valid_requested_entry)
    )
    answers = filter_successful_calls(calls).select(
        entries.alias("keyword", "genre"), "finished_at", "call_id"
    )
    return first_per_group(
        answers, ["keyword"], [desc("finished_at"), desc("call_id"), "genre"]
    )


class GenreDictionary:
    """Persistent keyword-to-genre table. Keywords are upserted but never deleted.

    Each row records the call that produced its genre, so replayed or out-of-order calls
    cannot overwrite a newer answer.
    """

    _SCHEMA = "keyword string, genre string, finished_at timestamp_ntz, call_id bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, self._SCHEMA, ["keyword"])

    def read(self) -> DataFrame:
        return self._table.read().select("keyword", "genre")

    def add_label_file(self, lines: DataFrame) -> None:
        """Insert the keywords from a label file that are not yet in the dictionary."""
        genres = resolve_keyword_genres(parse_label_entries(lines))
        self._table.upsert(genres.join(self.read(), "keyword", "left_anti"))

    def merge_calls(self, calls: DataFrame) -> DataFrame:
        """Merge model calls; return every keyword with its ``previous_genre`` and ``action``."""
        existing = self._table.read()
        call_version = struct("finished_at", "call_id")
        updates = (
            latest_genres(calls)
            .join(
                existing.select("keyword", call_version.alias("stored")),
                "keyword",
                "left",
            )
            .filter(col("stored").isNull() | (call_version > col("stored")))
        )
        self._table.upsert(updates.drop("stored"))

        previous_genres = existing.select(
            "keyword", col("genre").alias("previous_genre")
        )
        action = (
            when(col("previous_genre").isNull(), "inserted")
            .when(col("previous_genre") != col("genre"), "updated")
            .otherwise("kept")
        )
        return (
            self.read()
            .join(previous_genres, "keyword", "left")
            .withColumn("action", action)
        )
