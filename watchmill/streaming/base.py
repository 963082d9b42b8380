"""Shared building blocks for streaming jobs: file sources, checkpointing and idempotent writes."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from watchmill import files
from watchmill.session import session_settings
from watchmill.sources import schemas
from watchmill.sources.logs import DAY_FILE_PATTERN, parent_folder_name, with_file_name
from watchmill.sources.tables import KeyedTable
from watchmill.workspace import scratch_scope

logger = logging.getLogger(__name__)

_PROGRESS_INTERVAL_SECONDS = 30
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Use RocksDB because state has one row per contract, user or keyword and outgrows the executor heap.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    return _file_stream_reader(spark, schema, files_per_batch).parquet(folder)


def read_viewing_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw viewing log from the ``yyyyMMdd.json`` files arriving in ``folder``.

    A truncated line or a type mismatch fails the stream before the affected batch is committed.
    """
    reader = _file_stream_reader(spark, schemas.VIEWING_RECORD, files_per_batch).option(
        "mode", "FAILFAST"
    )
    return with_file_name(
        reader.json(files.join(files.escape_glob(folder), DAY_FILE_PATTERN))
    )


def read_search_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw search log from the daily Parquet subfolders arriving in ``folder``."""
    reader = _file_stream_reader(spark, schemas.SEARCH_RECORD, files_per_batch)
    searches = reader.parquet(files.join(files.escape_glob(folder), "*", "*.parquet"))
    return searches.select(parent_folder_name().alias("folder"), "*")


def with_month_start(
    df: DataFrame, first_day: Column, late_months: int | None
) -> DataFrame:
    """Add ``month_start``, the event-time column to include in monthly grouping keys.

    If ``late_months`` is set, also apply a watermark. A month closes once rows arrive that are more
    than ``late_months`` months newer: its state is evicted and any further rows for it are dropped.
    """
    event_time_df = df.withColumn("month_start", first_day.cast("timestamp"))
    if late_months is None:
        return event_time_df
    # The extra half month keeps the watermark between two month starts, regardless of month length.
    return event_time_df.withWatermark(
        "month_start", f"{int((late_months + 0.5) * 365 / 12)} days"
    )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables in one shared ``folder``.

    Spark replays an interrupted micro-batch with the same batch ID, and each table is updated at
    most once per ID. A job restarted on the same folder therefore has exactly-once semantics.

    Watermarks are opt-in. Files can be redelivered days later, and a watermark would silently drop
    rows that the results must include.
    """

    input_schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the groups a batch updated."""
        return df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output to the tables as version ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches written so far."""

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if there is none.

        The shuffle partition count on the first run permanently sets the number of state partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._path("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._process)
        )
        has_provider = self.spark.conf.get(_STATE_PROVIDER_KEY, None) is not None
        # The query copies the session config on start, so a temporary override is enough.
        with session_settings(self.spark, {} if has_provider else _ROCKSDB_STATE_CONF):
            return writer.start()

    def follow(self, df: DataFrame, interval: str | None) -> int:
        """Run the query until it terminates, logging a warning for each batch that drops late data.

        Return the number of updates dropped by the watermark. All rows in a batch with the same key
        and month count as one update.
        """
        query = self.start(df, interval)
        total_dropped = 0
        last_logged_id = -1
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                dropped = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                if dropped and progress.batchId > last_logged_id:
                    total_dropped = total_dropped + dropped
                    last_logged_id = progress.batchId
                    logger.warning(
                        "Batch %d dropped %d updates to closed months",
                        last_logged_id,
                        dropped,
                    )
        return total_dropped

    def catch_up(self, df: DataFrame) -> int:
        """Like :meth:`follow`, but stop after processing the input that arrived since the last run."""
        return self.follow(df, None)

    def _path(self, name: str) -> str:
        return files.join(self.folder, name)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch_df, batch_id)


class StatefulAggregationJob(StreamJob):
    """A stateful aggregation that upserts its updated groups into a single table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, self._path("table"), schema, key, partition_by=partition_by
        )

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a micro-batch. ``batch_df`` must be evaluated only once."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # This replayed batch is already written, but must still run to rebuild its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self._table.upsert(self.changed_rows(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()
