"""Streaming jobs over the daily search log folders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    datediff,
    lit,
    trim,
    when,
)

from watchmill.domain import UNLABELLED
from watchmill.functions.dates import truncate_to_hour, parse_date_key, with_date_column
from watchmill.operators.lookup import Lookup
from watchmill.operators.search import (
    MONTH_USER_KEYS,
    keyword_counts,
    clean_keywords,
    top_keyword_counts,
    with_month,
)
from watchmill.sources import schemas
from watchmill.sources.tables import VersionedTable
from watchmill.streaming.base import StatefulAggregationJob, StreamJob, with_month_start
from watchmill.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

ALLOWED_DELAY_DAYS = 2


def flag_on_time(log_df: DataFrame, delay_days: int = ALLOWED_DELAY_DAYS) -> DataFrame:
    """Add ``timely``: whether a search occurred on its folder date or up to ``delay_days`` earlier.

    This detects incorrect device clocks from the row alone, independent of processing time.
    """
    dated_df = with_date_column(log_df, "arrived", parse_date_key(col("folder")))
    delay = datediff("arrived", col("searched_at").cast("date"))
    is_on_time = coalesce(delay.between(0, delay_days), lit(False))
    return dated_df.withColumn("timely", is_on_time).drop("arrived")


class TopKeywords(StatefulAggregationJob):
    """Track each user's top keyword per month. A batch reads only the month partitions it affects."""

    input_schema = schemas.SEARCH_LOG

    def __init__(
        self, spark: SparkSession, folder: str, late_months: int | None = None
    ) -> None:
        schema = "month string, user_id string, keyword string, TotalSearch bigint"
        super().__init__(spark, folder, schema, MONTH_USER_KEYS, partition_by="month")
        self.late_months = late_months

    def transform(self, df: DataFrame) -> DataFrame:
        first_day = col("month").cast("int") * 100 + 1
        dated_df = with_date_column(with_month(df), "first_day", first_day)
        searches = with_month_start(dated_df, col("first_day"), self.late_months)
        # Keep one state row per keyword rather than a map per user to avoid skew from heavy users.
        return keyword_counts(searches, ["month_start", *MONTH_USER_KEYS]).drop(
            "month_start"
        )

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Counts only increase, so the top keyword is either the stored one or one this batch updated.
        batch_top, metrics = materialize_with_metrics(
            top_keyword_counts(batch_df, MONTH_USER_KEYS), months=collect_set("month")
        )
        stored_top = self._table.read(
            before=batch_id,
            matching=batch_top.select(*MONTH_USER_KEYS),
            partitions=col("month").isin(metrics["months"]),
        )
        candidates = batch_top.withColumn("changed", lit(True)).unionByName(
            stored_top, allowMissingColumns=True
        )
        return (
            top_keyword_counts(candidates, MONTH_USER_KEYS)
            .filter("changed")
            .drop("changed")
        )

    def result(self) -> DataFrame:
        return super().result().withColumnRenamed("keyword", "Most_Search")


class HourlyGenres(StreamJob):
    """Count on-time searches by hour and genre."""

    input_schema = schemas.SEARCH_LOG

    def __init__(self, spark: SparkSession, folder: str, genres: Lookup) -> None:
        super().__init__(spark, folder)
        self.genres = genres
        schema = (
            "hour_start timestamp_ntz, genre string, searches bigint, anonymous bigint"
        )
        self._hours = VersionedTable(spark, self._path("hours"), schema)

    def transform(self, df: DataFrame) -> DataFrame:
        # Excluded rows are grouped under a null hour so that they are also counted exactly once.
        hour = when(col("timely"), truncate_to_hour(col("searched_at"))).alias(
            "hour_start"
        )
        return flag_on_time(df).select(
            hour, trim("keyword").alias("keyword"), "user_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_by_keyword = batch_df.groupBy("hour_start", "keyword").agg(
            count("*").alias("searches"),
            count_if(col("user_id").isNull()).alias("anonymous"),
        )
        batch_counts = (
            self.genres.attach(counts_by_keyword)
            .drop("keyword")
            .fillna({"genre": UNLABELLED})
        )
        hourly_totals = (
            batch_counts.unionByName(self._hours.read_latest(before=batch_id))
            .groupBy("hour_start", "genre")
            .agg(
                F.sum("searches").alias("searches"),
                F.sum("anonymous").alias("anonymous"),
            )
        )
        self._hours.write_once(hourly_totals, batch_id)
        excluded_count = self.rows_left_out(before=batch_id + 1)
        logger.info("Searches left out so far as late or untimed: %d", excluded_count)

    def result(self) -> DataFrame:
        return self._hours.read_latest().filter(col("hour_start").isNotNull())

    def rows_left_out(self, before: int | None = None) -> int:
        excluded_df = self._hours.read_latest(before).filter(col("hour_start").isNull())
        return excluded_df.agg(F.sum("searches")).first()[0] or 0


class NewKeywordQueue(StreamJob):
    """Enqueue each searched keyword that has no genre, exactly once.

    The state store tracks the first and latest batch containing each keyword, so batches never read
    the queue. Streaming deduplication would cause skew by shuffling every search for a popular
    keyword to one task.
    """

    input_schema = schemas.SEARCH_LOG

    def __init__(self, spark: SparkSession, folder: str, genres: Lookup) -> None:
        super().__init__(spark, folder)
        self.genres = genres
        self._queue = VersionedTable(
            spark, self._path("queue"), "keyword string, folder string"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
        timestamped_df = clean_keywords(df).withColumn("batch", current_timestamp())
        is_new = (F.min("batch") == F.max("batch")).alias("is_new")
        seen_keywords = timestamped_df.groupBy("keyword").agg(
            F.min("folder").alias("folder"), is_new
        )
        return seen_keywords.filter("is_new").drop("is_new")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        unlabelled_df = self.genres.attach(
            materialize(batch_df), how="left_anti", stored=True
        )
        self._queue.write_once(unlabelled_df, batch_id)

    def result(self) -> DataFrame:
        return self._queue.read_all()
