"""Persisted HyperLogLog sketches for estimating any period's reach from kilobytes of data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union_agg

from watchmill.reports.estimates import daily_reach_sketches, type_reach
from watchmill.sources.tables import VersionedTable


class ReachSketchStore:
    """Versioned store with one fixed-size HyperLogLog sketch per day and content type."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._versions = VersionedTable(
            spark, folder, "Date date, Type string, sketch binary"
        )

    def add(self, views: DataFrame) -> None:
        """Merge views into the daily sketches. This operation is idempotent."""
        merged = (
            daily_reach_sketches(views)
            .unionByName(self._versions.read_latest())
            .groupBy("Date", "Type")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )
        self._versions.write(merged, self._versions.next_number())

    def reach(self) -> DataFrame:
        return type_reach(self._versions.read_latest())
