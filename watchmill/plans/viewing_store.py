"""Viewing data storage: the valid views table, late deliveries, and the corrected raw log."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, collect_set, lit, substring, when

from watchmill import files
from watchmill.domain import DEFAULT_RULES, ViewingRules
from watchmill.errors import ConfigurationError
from watchmill.functions.dates import day_file_name, day_of_file_name
from watchmill.operators.deliveries import (
    RECORD_COLUMNS,
    filter_valid_records,
    dedupe_by_record_id,
    parse_corrections,
    parse_viewing_lines,
    rejected_lines,
)
from watchmill.operators.lookup import Lookup
from watchmill.operators.sieve import KeyBloomFilter
from watchmill.operators.viewing import (
    flatten_envelope,
    has_valid_contract,
    has_known_app,
    with_file_date,
    extract_valid_views,
)
from watchmill.sources.tables import (
    VersionedTable,
    digest,
    overwrite_partitions,
    write_by_outcome,
)
from watchmill.workspace import (
    create_empty_dataframe,
    materialize,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)


def load_clean_views(
    log: DataFrame, folder: str, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Write a raw log's valid views, overwriting only its date partitions, and return the table."""
    views = extract_valid_views(log, rules)
    for day in _days_without_valid_views(log, folder, rules):
        partition_path = files.join(folder, f"Date={day}")
        views.drop("Date").limit(0).write.parquet(partition_path, mode="overwrite")
    return overwrite_partitions(views, folder, "Date")


def _days_without_valid_views(
    log: DataFrame, folder: str, rules: ViewingRules
) -> list[date]:
    """Return stored days that reappear in the log with no valid views, and so no rows to write."""
    partitions = files.find(log.sparkSession, folder, "Date=*")
    stored_files = [
        day_file_name(date.fromisoformat(name.partition("=")[2])) for name in partitions
    ]
    if not stored_files:
        return []
    files_without_views = (
        flatten_envelope(
            log.filter(col("file_name").isin(stored_files)), keep=["file_name"]
        )
        .groupBy("file_name")
        .agg(
            bool_or(has_valid_contract(rules) & has_known_app(rules)).alias("has_views")
        )
        .filter(~col("has_views"))
    )
    return [day_of_file_name(row["file_name"]) for row in files_without_views.collect()]


def ingest_viewing_lines(
    lines: DataFrame, folder: str, delivery: str | None = None
) -> DataFrame:
    """Parse one delivery of raw lines into ``folder`` and return the status of each line.

    Each delivery is written to ``delivery=<name>`` and overwrites only an earlier load with that
    name. The name defaults to a digest of the lines, which makes reloading them idempotent.
    Valid records go under ``outcome=loaded``, partitioned by date. Invalid lines go under
    ``outcome=quarantined`` with their raw text and the rejection reason in ``status``.
    """
    if delivery is None:
        delivery = digest(lines)
    elif not re.fullmatch(r"[\w-]+", delivery):
        raise ConfigurationError(
            f"Name a delivery by letters, digits and dashes, not {delivery!r}"
        )
    folder = files.join(folder, f"delivery={delivery}")
    is_ok = col("status") == "ok"
    parsed = parse_viewing_lines(lines).withColumns(
        {
            "outcome": when(is_ok, "loaded").otherwise("quarantined"),
            "line": when(~is_ok, col("line")),
        }
    )
    stored = write_by_outcome(
        lines, parsed.drop("has_text_id"), folder, ["outcome", "Date"]
    )
    return stored.select("line_id", "status", "Date", *RECORD_COLUMNS)


def _partition_date() -> Column:
    """Return a raw record's partition value. Files without a valid date share one partition."""
    return when(col("Date").isNull(), "stray").otherwise(substring("file_name", 1, 8))


class ViewingLogStore:
    """A flattened copy of the raw viewing log that supports upserting late and corrected records.

    A merge writes a new version containing only the affected day partitions. Readers load each
    partition from the latest committed version that contains it, so merges are atomic.
    """

    _SCHEMA = (
        "file_name string, record_id string, Contract string, AppName string, "
        "TotalDuration bigint, received_at timestamp_ntz, line_id bigint, action string, "
        "version bigint, day string"
    )
    _COLUMNS = ("file_name", *RECORD_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._versions = VersionedTable(spark, files.join(folder, "records"))
        self._rejects = VersionedTable(spark, files.join(folder, "rejected_lines"))

    def load(self, log: DataFrame) -> None:
        """Store a raw log unfiltered, replacing any existing partitions for the same dates."""
        records = flatten_envelope(log, ["file_name", "_id"]).withColumnRenamed(
            "_id", "record_id"
        )
        by_day = with_file_date(records).select(
            *self._COLUMNS, _partition_date().alias("day")
        )
        self._write(by_day.withColumn("action", lit("kept")).hint("rebalance", "day"))

    def merge(self, lines: DataFrame) -> None:
        """Upsert the latest valid line per record id, replacing all stored records with that id.

        Stored corrections keep their received timestamp, so merges are idempotent and
        order-independent. Stored records that the Bloom filter rules out have no correction and
        are copied to the new version without a shuffle.
        """
        parsed = materialize(parse_corrections(lines))
        self._rejects.write(rejected_lines(parsed), self._versions.next_number())
        log = self._current()
        incoming = (
            filter_valid_records(parsed)
            .withColumn("day", _partition_date())
            .drop("Date")
        )
        ids = incoming.select("record_id").distinct()
        prior_corrections = log.filter(col("line_id").isNotNull()).join(
            ids, "record_id", "left_semi"
        )
        latest = dedupe_by_record_id(
            incoming.unionByName(prior_corrections.select(*incoming.columns))
        )
        corrections = Lookup(latest, "record_id", days=collect_set("day"))

        candidates, non_candidates = KeyBloomFilter(corrections).split(
            log.drop("version")
        )
        candidates = materialize(candidates)
        candidate_keys = candidates.select("record_id", "day")
        matches = corrections.attach(candidate_keys, how="left_semi", stored=True)
        replaced, metrics = materialize_with_metrics(
            matches.distinct(), days=collect_set("day")
        )
        affected_days = sorted({*corrections.measures["days"], *metrics["days"]})
        logger.info(
            "Merging %d records into %d days", corrections.row_count, len(affected_days)
        )

        updated_ids = (
            replaced.select("record_id").distinct().withColumn("action", lit("updated"))
        )
        upserts = corrections.rows.join(updated_ids, "record_id", "left").fillna(
            {"action": "inserted"}
        )
        is_affected = col("day").isin(affected_days)
        kept_action = {"action": lit("kept")}
        unmatched = corrections.attach(
            candidates.filter(is_affected), how="left_anti", stored=True
        )
        merged = self._by_day(
            unmatched.withColumns(kept_action).unionByName(upserts), affected_days
        )
        self._write(
            non_candidates.filter(is_affected)
            .withColumns(kept_action)
            .unionByName(merged)
        )

    def read(self) -> DataFrame:
        """Return all records, with the ``action`` that the latest merge applied to each."""
        is_latest = col("version") == self._versions.next_number() - 1
        action = when(is_latest, col("action")).otherwise("kept")
        return self._current().select(*self._COLUMNS, action.alias("action"))

    def rejected_lines(self) -> DataFrame:
        """Return the lines rejected by past merges, each with its rejection reason."""
        return self._rejects.read_all(before=self._versions.next_number())

    def _current(self) -> DataFrame:
        latest_paths = {}
        for version in self._versions.numbers():
            folder = self._versions.path(version)
            for partition in files.find(self.spark, folder, "day=*"):
                latest_paths[partition] = files.escape_glob(
                    files.join(folder, partition)
                )
        if not latest_paths:
            return materialize(create_empty_dataframe(self.spark, self._SCHEMA))
        reader = self.spark.read.schema(self._SCHEMA).option(
            "basePath", self._versions.folder
        )
        return reader.parquet(*latest_paths.values()).filter(col("action").isNotNull())

    def _by_day(self, records: DataFrame, days: Collection[str]) -> DataFrame:
        # A null-action row ensures a partition is written even if all its records moved elsewhere.
        placeholders = self.spark.createDataFrame(
            pa.table({"day": pa.array(days, pa.string())})
        )
        return records.unionByName(placeholders, allowMissingColumns=True).hint(
            "rebalance", "day"
        )

    def _write(self, records: DataFrame) -> None:
        self._versions.write(records, self._versions.next_number(), ["day"])
