"""Keyword transitions and sessionization over each user's search history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lead, lit, sequence, when

from watchmill.functions.dates import time_bucket
from watchmill.operators.search import filter_signed_in, clean_keywords

MAX_REFORMULATION_GAP = timedelta(seconds=300)
SESSION_GAP_MINUTES = 30
_SLOT_MINUTES = 30


def filter_timestamped_searches(searches: DataFrame) -> DataFrame:
    """Keep the searches that have a signed-in user, a timestamp and a non-empty keyword."""
    timestamped = clean_keywords(filter_signed_in(searches)).filter(
        col("searched_at").isNotNull()
    )
    return timestamped.select("user_id", "searched_at", "keyword")


def keyword_transitions(
    searches: DataFrame, max_gap: timedelta = MAX_REFORMULATION_GAP
) -> DataFrame:
    """Return ``user_id``, ``keyword`` and ``next_keyword`` per keyword change within ``max_gap``.

    A shared account's history is too large for one task, so the window is also partitioned by
    30-minute slot. A search within ``max_gap`` of an earlier slot is replicated into that slot,
    where it serves only as a lookahead row.
    """
    searched_at = col("searched_at")
    event_slot = time_bucket(searched_at, _SLOT_MINUTES)
    slots = sequence(time_bucket(searched_at - lit(max_gap), _SLOT_MINUTES), event_slot)
    slot_window = Window.partitionBy("user_id", "slot").orderBy(
        "searched_at", "keyword"
    )
    return (
        searches.distinct()
        .withColumn("slot", explode(slots))
        .withColumn("next_keyword", lead("keyword").over(slot_window))
        .withColumn("next_at", lead("searched_at").over(slot_window))
        .filter(col("slot") == event_slot)
        .filter(col("next_keyword") != col("keyword"))
        .filter(col("next_at") <= searched_at + lit(max_gap))
        .select("user_id", "keyword", "next_keyword")
    )


def aggregate_by_time_slot(
    searches: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate timestamped searches to a count and time range per user, keyword and time slot.

    A slot is no longer than the session gap, so a user's searches in it all belong to one session.
    """
    slot = time_bucket(col("searched_at"), gap_minutes).alias("slot")
    return searches.groupBy("user_id", slot, "keyword").agg(
        F.min("searched_at").alias("first_at"),
        F.max("searched_at").alias("last_at"),
        count("*").alias("searches"),
    )


def with_session_start(
    intervals: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Add ``session_start``, starting a new session after more than ``gap_minutes`` of inactivity.

    Intervals run from ``first_at`` to ``last_at`` and may overlap. Pass time slots or existing
    sessions rather than individual searches, so that the time range bounds the rows per user.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("first_at") <= max_previous_end + lit(
        timedelta(minutes=gap_minutes)
    )
    with_starts = intervals.withColumn(
        "opens_at", when(is_same_session, None).otherwise(col("first_at"))
    )
    return with_starts.withColumn(
        "session_start", F.max("opens_at").over(user_window)
    ).drop("opens_at")
