"""Streaming sessionization of the search log.

Spark's built-in session windows are unsuitable here. They do not emit open sessions, they drop rows
behind the watermark, and they would collect all keywords of a shared account's unbounded session
in a single state row.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, struct, to_date

from watchmill.operators.lookup import Lookup
from watchmill.operators.search import filter_signed_in
from watchmill.operators.sequences import (
    SESSION_GAP_MINUTES,
    aggregate_by_time_slot,
    with_session_start,
)
from watchmill.sources import schemas
from watchmill.sources.tables import KeyedTable
from watchmill.streaming.base import StreamJob
from watchmill.streaming.search import flag_on_time
from watchmill.workspace import materialize, materialize_with_metrics

_SESSION_KEYS = ["user_id", "session_start"]

# A partial session is either a time slot with new searches or a previously stored session.
_PARTIAL_SESSION_KEYS = ["user_id", "slot", "stored_start"]


class SearchSessions(StreamJob):
    """Group each user's on-time searches into sessions, including sessions that are still open.

    New searches can start a session, extend a stored one or merge two. Bounds and counts are
    aggregated from the partial sessions, and a batch skips ``end_day`` partitions before its
    lookback window. Distinct keywords are tracked in a second table with one row per session and
    keyword, from which a batch reads only the ``start_day`` partitions of the affected sessions.
    """

    input_schema = schemas.SEARCH_LOG

    _SESSIONS = (
        "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "searches bigint, keywords bigint, end_day date"
    )
    _KEYWORDS = (
        "user_id string, session_start timestamp_ntz, keyword string, start_day date"
    )

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = SESSION_GAP_MINUTES
    ) -> None:
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self._sessions = KeyedTable(
            spark,
            self._path("sessions"),
            self._SESSIONS,
            _SESSION_KEYS,
            partition_by="end_day",
        )
        key_columns = [*_SESSION_KEYS, "keyword"]
        self._keywords = KeyedTable(
            spark,
            self._path("keywords"),
            self._KEYWORDS,
            key_columns,
            partition_by="start_day",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return flag_on_time(filter_signed_in(df)).filter("timely")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        slot_keywords, metrics = materialize_with_metrics(
            aggregate_by_time_slot(batch_df, self.gap_minutes),
            first_day=F.min("first_at").cast("date"),
        )
        if metrics["first_day"] is None:
            return
        partial_sessions = self._parts(slot_keywords, metrics["first_day"], batch_id)
        keywords = self._session_keywords(slot_keywords, partial_sessions, batch_id)

        new_keywords = keywords.filter(~col("is_stored")).drop("is_stored")
        keyword_upserts = new_keywords.withColumn(
            "start_day", col("session_start").cast("date")
        )
        self._keywords.upsert(keyword_upserts, batch_id)

        sessions = (
            partial_sessions.rows.unionByName(keywords, allowMissingColumns=True)
            .groupBy(*_SESSION_KEYS)
            .agg(
                F.max("last_at").alias("session_end"),
                F.sum("searches").alias("searches"),
                count("keyword").alias("keywords"),
                F.max("last_at").cast("date").alias("end_day"),
            )
        )
        superseded = partial_sessions.rows.filter(
            col("stored_start") != col("session_start")
        )
        session_deletes = superseded.withColumns(
            {
                "session_start": col("stored_start"),
                "end_day": col("last_at").cast("date"),
            }
        )
        self._sessions.upsert(sessions, batch_id, session_deletes)

    def result(self) -> DataFrame:
        return self._sessions.read().drop("end_day")

    def _parts(
        self, slot_keywords: DataFrame, first_day: date, batch_id: int
    ) -> Lookup:
        """Map each partial session to its ``session_start``, for sessions with new searches."""
        slots = slot_keywords.groupBy("user_id", "slot").agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("searches").alias("searches"),
        )
        lookback_start = lit(first_day).cast("timestamp_ntz") - timedelta(
            minutes=self.gap_minutes
        )
        recent_sessions = self._sessions.read(
            before=batch_id,
            matching=slots.select("user_id"),
            where=col("session_end") >= lookback_start,
            partitions=col("end_day") >= lookback_start.cast("date"),
        ).select(
            "user_id",
            col("session_start").alias("stored_start"),
            col("session_start").alias("first_at"),
            col("session_end").alias("last_at"),
            "searches",
        )
        intervals = slots.unionByName(recent_sessions, allowMissingColumns=True)
        affected_df = (
            with_session_start(intervals, self.gap_minutes)
            .withColumn(
                "new_slots", count("slot").over(Window.partitionBy(*_SESSION_KEYS))
            )
            .filter(col("new_slots") > 0)
            .withColumn("part", struct(*_PARTIAL_SESSION_KEYS))
        )
        return Lookup(
            affected_df, "part", stored_days=collect_set(to_date("stored_start"))
        )

    def _session_keywords(
        self, slot_keywords: DataFrame, partial_sessions: Lookup, batch_id: int
    ) -> DataFrame:
        """Return each changed session's distinct keywords; ``is_stored`` flags existing rows."""
        partition_filter = col("start_day").isin(
            partial_sessions.measures["stored_days"]
        )
        stored_keywords = self._keywords.read(
            before=batch_id, partitions=partition_filter
        ).select("user_id", col("session_start").alias("stored_start"), "keyword")
        batch_keywords = slot_keywords.filter(col("keyword").isNotNull()).select(
            "user_id", "slot", "keyword"
        )
        all_keywords = batch_keywords.unionByName(
            stored_keywords, allowMissingColumns=True
        )
        joined_df = partial_sessions.attach(
            all_keywords,
            struct(*_PARTIAL_SESSION_KEYS),
            "inner",
            names=["session_start"],
        )
        is_stored = bool_or(col("stored_start").eqNullSafe(col("session_start")))
        return materialize(
            joined_df.groupBy(*_SESSION_KEYS, "keyword").agg(
                is_stored.alias("is_stored")
            )
        )
