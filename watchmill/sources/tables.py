"""Parquet tables that jobs update incrementally across runs.

Each update is written to a new version folder, which readers ignore until it is committed. A
failure at any point therefore leaves the previous state readable, and retrying an update with the
same version is idempotent. Each table supports one writer at a time. Cleanup of superseded
versions is left to the storage retention policy.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from watchmill import files
from watchmill.errors import IncompleteRunError, MissingInputError
from watchmill.operators.ranking import first_per_group
from watchmill.workspace import create_empty_dataframe, read_with_schema_of

logger = logging.getLogger(__name__)

# Maximum number of versions to check individually before falling back to a directory listing,
# which gets more expensive with every version written.
_MAX_PROBES = 64
_PARTITION_MANIFEST = "_PARTITIONS"


def digest(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows in ``df``."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28, 0)")
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}-rows-{int(hash_sum or 0) % 2**64:016x}"


def overwrite_partitions(df: DataFrame, folder: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table.

    The rebalance hint writes a small partition as one file and splits a large one across tasks.
    """
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(folder, mode="overwrite", partitionBy=partition_col)
    return read_with_schema_of(df, folder)


def write_by_outcome(
    source_df: DataFrame,
    classified_df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
) -> DataFrame:
    """Overwrite ``folder`` in one pass, partitioned by outcome, and return the written rows.

    ``classified_df`` has one row per row of ``source_df``, with its outcome in the first column of
    ``partition_by``. Raises :class:`IncompleteRunError` if the written and source counts differ.
    """
    writer = classified_df.hint("rebalance", *partition_by).write.partitionBy(
        *partition_by
    )
    writer.option("partitionOverwriteMode", "static").parquet(folder, mode="overwrite")
    written_df = read_with_schema_of(classified_df, folder)
    outcome_counts = dict(written_df.groupBy(partition_by[0]).count().collect())
    source_count = source_df.count()
    if sum(outcome_counts.values()) != source_count:
        raise IncompleteRunError(
            f"{folder} holds {outcome_counts} of {source_count} rows"
        )
    logger.info("Of %d rows, %s holds %s", source_count, folder, outcome_counts)
    return written_df


class VersionedTable:
    """A Parquet table with one subfolder per version. The schema is inferred if not provided."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def path(self, version: int) -> str:
        return files.join(self.folder, f"version={version}")

    def numbers(self, before: int | None = None, after: int = -1) -> list[int]:
        """List committed versions strictly between ``after`` and ``before``, in ascending order."""
        if before is not None and before - after <= _MAX_PROBES:
            return [
                version for version in range(after + 1, before) if self.has(version)
            ]
        names = files.list_committed_folders(self.spark, self.folder, "version=*")
        versions = sorted(int(name.partition("=")[2]) for name in names)
        return [v for v in versions if after < v and (before is None or v < before)]

    def latest(self, before: int | None = None) -> list[int]:
        """Return the latest committed version as a one-element list, or an empty list if none."""
        for version in reversed(range(before or 0)[-_MAX_PROBES:]):
            if self.has(version):
                return [version]
        return self.numbers(before)[-1:]

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def has(self, version: int) -> bool:
        return files.is_committed(self.spark, self.path(version))

    def write(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write and commit a version, overwriting any output from a previous attempt."""
        self._write_files(df, version, partition_by)
        files.mark_finished(self.spark, self.path(version))

    def write_once(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a version unless it is already committed."""
        if not self.has(version):
            self.write(df, version, partition_by)

    def write_partitions_once(
        self, df: DataFrame, version: int, partition_col: str
    ) -> None:
        """Write a version that inherits partitions absent from ``df`` from the previous version.

        A manifest maps each partition to the version that stores it, so readers need not search
        earlier versions. Does nothing if the version is already committed.
        """
        if self.has(version):
            return
        self._write_files(df, version, [partition_col])
        partitions = files.find(self.spark, self.path(version), f"{partition_col}=*")
        manifest = json.dumps(
            self._partition_holders(version) | dict.fromkeys(partitions, version)
        )
        files.write_text(
            self.spark, files.join(self.path(version), _PARTITION_MANIFEST), manifest
        )
        files.mark_finished(self.spark, self.path(version))

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        return self._read([self.path(version) for version in versions])

    def read_partitions(self, before: int | None = None) -> DataFrame:
        """Read a table written by :meth:`write_partitions_once`, with the ``version`` column."""
        entries = self._partition_holders(before).items()
        return self._read(
            [files.join(self.path(version), name) for name, version in entries]
        )

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read the union of all versions, treating each as an append."""
        return self.read(self.numbers(before)).drop("version")

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest version, treating each as a full overwrite."""
        return self.read(self.latest(before)).drop("version")

    def _write_files(
        self, df: DataFrame, version: int, partition_by: Sequence[str]
    ) -> None:
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.path(version), mode="overwrite", partitionBy=list(partition_by)
        )

    def _partition_holders(self, before: int | None) -> dict[str, int]:
        manifest_paths = [
            files.join(self.path(v), _PARTITION_MANIFEST) for v in self.latest(before)
        ]
        return (
            json.loads(files.read_text(self.spark, *manifest_paths))
            if manifest_paths
            else {}
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.folder)
        if self.schema is not None:
            schema = f"{self.schema}, version bigint"
            if not folders:
                return create_empty_dataframe(self.spark, schema)
            reader = reader.schema(schema)
        elif not folders:
            raise MissingInputError(f"{self.folder} holds no table")
        return reader.parquet(*map(files.escape_glob, folders))


class KeyedTable:
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    Reads take the latest row per key from the last snapshot and subsequent changes. Changes are
    compacted into a new snapshot every ``snapshot_every`` updates to keep reads fast.

    ``partition_by`` names a column, such as a date, whose value never decreases for a given key.
    Readers can then prune partitions, and a snapshot skips those before the first changed one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 16,
        partition_by: str | None = None,
    ) -> None:
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self._partition_by = [partition_by] if partition_by else []
        self._columns = StructType.fromDDL(schema).names
        storage_schema = f"{schema}, withdrawn boolean"
        self._changes = VersionedTable(
            spark, files.join(folder, "changes"), storage_schema
        )
        self._snapshots = VersionedTable(
            spark, files.join(folder, "snapshots"), storage_schema
        )

    def next_version(self) -> int:
        return self._changes.next_number()

    def has(self, version: int) -> bool:
        return self._changes.has(version)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
        partitions: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table state just prior to version ``before``.

        Three optional filters are applied before versions are merged. ``matching`` contains some
        or all of the key columns and is applied as a null-safe semi join. ``where`` is a predicate
        that, once true for a key, must stay true across all its updates. ``partitions`` is such a
        predicate on the partition column and is used for partition pruning.
        """
        df = self._history(before)
        if partitions is not None:
            df = df.filter(partitions)
        if where is not None:
            df = df.filter(where | col("withdrawn"))
        if matching is not None:
            keys_df = matching.toDF(*(f"_wanted_{name}" for name in matching.columns))
            join_cond = [
                col(name).eqNullSafe(col(f"_wanted_{name}"))
                for name in matching.columns
            ]
            df = df.join(keys_df, join_cond, "left_semi")
        return self._newest(df).filter(~col("withdrawn")).select(*self._columns)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Atomically upsert the rows in ``df`` and delete the keys in ``withdrawn``.

        Keys must be unique across both inputs. For a partitioned table, ``withdrawn`` must also
        include the partition column. An already committed ``version`` is left unchanged.
        """
        version = self.next_version() if version is None else version
        changes_df = df.withColumn("withdrawn", lit(False))
        if withdrawn is not None:
            tombstone_cols = dict.fromkeys([*self.key, *self._partition_by])
            tombstones_df = withdrawn.select(
                *tombstone_cols, lit(True).alias("withdrawn")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes.write_once(
            self._arranged(changes_df), version, self._partition_by
        )

        _, pending_versions = self._live_versions(before=version + 1)
        if len(pending_versions) < self.snapshot_every:
            return
        snapshot_df = self._arranged(self._snapshot(pending_versions))
        if self._partition_by:
            self._snapshots.write_partitions_once(
                snapshot_df, version, *self._partition_by
            )
        else:
            self._snapshots.write_once(snapshot_df, version)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self._partition_by) if self._partition_by else df

    def _snapshot(self, pending_versions: Sequence[int]) -> DataFrame:
        history_df = self._history(before=pending_versions[-1] + 1)
        if not self._partition_by:
            return self._newest(history_df).filter(~col("withdrawn"))
        # Keep tombstones, because a skipped partition may contain an older row for the same key.
        partition_col = col(*self._partition_by)
        (first_changed,) = (
            self._changes.read(pending_versions).agg(F.min(partition_col)).first()
        )
        return self._newest(history_df.filter(partition_col >= first_changed))

    def _history(self, before: int | None) -> DataFrame:
        snapshot_versions, change_versions = self._live_versions(before)
        df = self._changes.read(change_versions)
        if snapshot_versions and self._partition_by:
            return df.unionByName(self._snapshots.read_partitions(before))
        return (
            df.unionByName(self._snapshots.read(snapshot_versions))
            if snapshot_versions
            else df
        )

    def _newest(self, history_df: DataFrame) -> DataFrame:
        return first_per_group(history_df, self.key, [desc("version")]).drop("version")

    def _live_versions(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions after it."""
        snapshot_versions = self._snapshots.latest(before)
        return snapshot_versions, self._changes.numbers(
            before, after=max(snapshot_versions, default=-1)
        )
