"""Contract profile history: incremental daily loads and weekly snapshot backfills."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lit,
    next_day,
    sequence,
    struct,
    when,
)

from watchmill import files
from watchmill.domain import DEFAULT_RULES, DateRange, ViewingRules
from watchmill.operators.viewing import (
    with_profile_attributes,
    pivot_duration,
    profile_schema,
    roll_up_totals,
    totals_with_active_days,
    extract_valid_views,
)
from watchmill.sources.logs import list_available_days, read_day_files
from watchmill.sources.tables import KeyedTable, VersionedTable, overwrite_partitions
from watchmill.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


class IncrementalProfiles:
    """Cumulative profiles, updated incrementally without rereading previously loaded days.

    Each day is loaded in full exactly once, so totals and active days are additive. The list of
    loaded days is written first, under the next profile version, and takes effect only once that
    version is committed. The two tables therefore stay consistent if a run fails at any point.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ViewingRules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.rules = rules
        schema = f"{profile_schema(rules)}, ActiveDays bigint"
        self._profiles = KeyedTable(
            spark, files.join(folder, "profiles"), schema, ["Contract"]
        )
        self._ledger = VersionedTable(
            spark, files.join(folder, "loaded_days"), "days array<date>"
        )

    def read(self) -> DataFrame:
        return self._profiles.read()

    def loaded_days(self) -> set[date]:
        ledger_row = self._ledger.read_latest(
            before=self._profiles.next_version()
        ).first()
        return set(ledger_row["days"]) if ledger_row else set()

    def load(
        self,
        available_days: Iterable[date],
        read_days: Callable[[Sequence[date]], DataFrame],
    ) -> list[date]:
        """Load the available days that have not been loaded yet, and return them.

        ``read_days`` must return the raw viewing log for exactly the requested days.
        """
        loaded_days = self.loaded_days()
        new_days = sorted(set(available_days) - loaded_days)
        if not new_days:
            return []
        views = extract_valid_views(read_days(new_days), self.rules)
        span = DateRange(new_days[0], new_days[-1]).length
        new_totals = materialize(
            totals_with_active_days(views, span=span, rules=self.rules)
        )
        existing_totals = self._profiles.read(
            matching=new_totals.select("Contract")
        ).select(*new_totals.columns)
        updates = with_profile_attributes(
            roll_up_totals(new_totals.unionByName(existing_totals), self.rules),
            self.rules,
        )

        version = self._profiles.next_version()
        all_days = pa.table({"days": [sorted(loaded_days.union(new_days))]})
        self._ledger.write(self.spark.createDataFrame(all_days), version)
        self._profiles.upsert(updates, version)
        logger.info("Loaded %d new days, up to %s", len(new_days), new_days[-1])
        return new_days

    def load_folder(self, input_folder: str) -> list[date]:
        """Load every daily file in a folder that has not been loaded yet."""
        available_days = list_available_days(self.spark, input_folder)
        return self.load(
            available_days, partial(read_day_files, self.spark, input_folder)
        )


def weekly_snapshots(
    views: DataFrame,
    snapshot_range: DateRange | None = None,
    window_days: int = 30,
    rules: ViewingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build trailing ``window_days`` profiles ``as_of`` each Sunday up to the latest view date.

    Views are pre-aggregated by contract and day, so only those rows are exploded into their four
    or five overlapping windows. ``snapshot_range`` restricts the snapshot dates.
    """
    if snapshot_range is not None:
        views = views.filter(
            col("Date") > snapshot_range.start - timedelta(days=window_days)
        )
    daily_totals, metrics = materialize_with_metrics(
        pivot_duration(views, ["Contract", "Date"], rules), last_day=F.max("Date")
    )
    day, as_of = col("Date"), col("as_of")
    weeks_ahead = explode(sequence(lit(0), lit((window_days - 1) // 7)))
    windowed = (
        daily_totals.withColumn("weeks_ahead", weeks_ahead)
        .withColumn("as_of", next_day(day - 1, "Sunday") + col("weeks_ahead") * 7)
        .filter(
            (as_of < day + window_days)
            & (as_of <= lit(metrics["last_day"]).cast("date"))
        )
    )
    if snapshot_range is not None:
        windowed = windowed.filter(
            as_of.between(snapshot_range.start, snapshot_range.end)
        )
    with_active_days = windowed.withColumn("ActiveDays", lit(1))
    totals = roll_up_totals(with_active_days, rules, by=["as_of", "Contract"])
    return with_profile_attributes(totals, rules).drop("ActiveDays")


def backfill_snapshots(
    views: DataFrame,
    folder: str,
    snapshot_range: DateRange | None = None,
    rules: ViewingRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite one partition per snapshot, preserving the others, and return the full history."""
    return overwrite_partitions(
        weekly_snapshots(views, snapshot_range, rules=rules), folder, "as_of"
    )


def collapse_snapshots_to_intervals(snapshots: DataFrame) -> DataFrame:
    """Collapse weekly snapshots into intervals with unchanged ``MostWatch`` and ``Active``.

    Each interval runs from ``first_as_of`` to ``last_as_of``; a week without a profile ends it.
    """
    tracked_columns = ["MostWatch", "Active"]
    contract_window = Window.partitionBy("Contract").orderBy("as_of")
    current_state = struct("as_of", *tracked_columns)
    expected_next_state = struct((col("as_of") + 7).alias("as_of"), *tracked_columns)
    is_continuation = lag(expected_next_state).over(contract_window) == current_state
    return (
        snapshots.withColumn(
            "opens", when(is_continuation, None).otherwise(col("as_of"))
        )
        .withColumn("first_as_of", F.max("opens").over(contract_window))
        .groupBy("Contract", *tracked_columns, "first_as_of")
        .agg(F.max("as_of").alias("last_as_of"))
    )
