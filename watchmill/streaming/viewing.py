"""Streaming jobs over viewing log files and late-arriving viewing records."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    date_add,
    explode,
    get,
    getbit,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from watchmill.domain import DEFAULT_RULES, ViewingRules
from watchmill.functions.dates import MAX_DAYS_IN_MONTH, month_label
from watchmill.functions.expressions import bitmask_agg, null_to_zero
from watchmill.operators.deliveries import parse_corrections
from watchmill.operators.viewing import (
    filter_profile_records,
    with_profile_attributes,
    profile_schema,
    duration_aggs_by_type,
    extract_valid_views,
)
from watchmill.sources import schemas
from watchmill.sources.tables import KeyedTable, VersionedTable
from watchmill.streaming.base import StatefulAggregationJob, StreamJob, with_month_start
from watchmill.workspace import materialize


class _ContractMonthJob(StatefulAggregationJob):
    """Base class for aggregating valid views by contract and month, with fixed-size state rows."""

    input_schema = schemas.VIEWING_LOG

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: ViewingRules = DEFAULT_RULES,
        late_months: int | None = None,
    ) -> None:
        self.rules = rules
        self.late_months = late_months
        super().__init__(
            spark, folder, f"month string, {self._columns()}", ["month", "Contract"]
        )

    @abstractmethod
    def _columns(self) -> str:
        """Return the DDL schema of the result columns that follow ``month``."""

    def _aggregate(self, log_df: DataFrame, *aggs: Column) -> DataFrame:
        """Compute ``aggs`` and a bitmask of active ``days`` per ``Contract`` and ``first_day``."""
        views = extract_valid_views(log_df, self.rules).withColumn(
            "first_day", trunc("Date", "month")
        )
        return (
            with_month_start(views, col("first_day"), self.late_months)
            .groupBy("month_start", "first_day", "Contract")
            .agg(*aggs, bitmask_agg(F.day("Date") - 1).alias("days"))
            .withColumn("month", month_label(col("first_day")))
            .drop("month_start")
        )


class MonthlyProfiles(_ContractMonthJob):
    """Maintain month-to-date contract profiles. Late rows count towards their event-time month."""

    def _columns(self) -> str:
        return profile_schema(self.rules)

    def transform(self, df: DataFrame) -> DataFrame:
        totals = self._aggregate(df, *duration_aggs_by_type(self.rules))
        profiles = with_profile_attributes(
            totals.withColumn("ActiveDays", bit_count("days")), self.rules
        )
        return profiles.drop("first_day", "days", "ActiveDays")


class HighActivity(_ContractMonthJob):
    """Track each month's highly active contracts and the date each one exceeded the threshold."""

    def _columns(self) -> str:
        return "Contract string, high_since date"

    def transform(self, df: DataFrame) -> DataFrame:
        threshold = self.rules.active_threshold
        active_offsets = F.filter(
            sequence(lit(0), lit(MAX_DAYS_IN_MONTH - 1)),
            lambda bit: getbit("days", bit) == 1,
        )
        high_since = date_add("first_day", get(active_offsets, threshold))
        high_activity_df = self._aggregate(df).filter(bit_count("days") > threshold)
        return high_activity_df.select(
            "month", "Contract", high_since.alias("high_since")
        )


class CorrectedDailyTotals(StreamJob):
    """Maintain daily totals over delivered lines, counting only the latest version of each record.

    The state store holds the latest version of each record ID and every date it has had. Current
    records are also stored in a table partitioned by date. A batch reads only the partitions for
    its record IDs, subtracts the previous versions from the totals and adds the new ones.
    """

    input_schema = schemas.VIEWING_LINES

    _RECORDS = "record_id string, Date date, Contract string, AppName string, TotalDuration bigint"
    _TOTALS = "Date date, Type string, records bigint, timed bigint, duration bigint"

    def __init__(
        self, spark: SparkSession, folder: str, rules: ViewingRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self._records = KeyedTable(
            spark,
            self._path("records"),
            self._RECORDS,
            ["Date", "record_id"],
            partition_by="Date",
        )
        self._totals = VersionedTable(spark, self._path("totals"), self._TOTALS)
        self._quarantine = VersionedTable(
            spark, self._path("quarantine"), f"{schemas.VIEWING_LINES}, reason string"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        is_valid = col("status") == "ok"
        error_record = struct(*df.columns, col("status").alias("reason"))
        record = struct("Date", "Contract", "AppName", "TotalDuration").alias("record")
        # Each invalid line forms its own group, so it passes through the aggregation to quarantine.
        keyed_df = parse_corrections(df).withColumns(
            {
                "record_id": when(is_valid, col("record_id")),
                "fault": when(~is_valid, error_record),
            }
        )
        return keyed_df.groupBy("record_id", "fault").agg(
            F.max(struct("received_at", "line_id", record))["record"].alias("record"),
            collect_set(when(is_valid, col("Date"))).alias("days"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        invalid_df = updates_df.filter(col("fault").isNotNull())
        self._quarantine.write_once(invalid_df.select("fault.*"), batch_id)

        affected_days = [
            day for (day,) in updates_df.select(explode("days")).distinct().collect()
        ]
        new_df = updates_df.filter(col("fault").isNull()).select(
            "record_id", "record.*"
        )
        old_df = materialize(
            self._records.read(
                batch_id,
                new_df.select("record_id"),
                partitions=col("Date").isin(affected_days),
            )
        )
        self._records.upsert(
            new_df,
            batch_id,
            withdrawn=old_df.join(new_df, self._records.key, "left_anti"),
        )

        totals = (
            self._totals.read_latest(before=batch_id)
            .unionByName(self._contribution(new_df, 1))
            .unionByName(self._contribution(old_df, -1))
            .groupBy("Date", "Type")
            .agg(
                *(F.sum(name).alias(name) for name in ("records", "timed", "duration"))
            )
        )
        self._totals.write_once(totals.filter(col("records") > 0), batch_id)

    def result(self) -> DataFrame:
        duration = when(col("timed") > 0, col("duration"))
        return self._totals.read_latest().withColumn("duration", duration).drop("timed")

    def quarantined_lines(self) -> DataFrame:
        return self._quarantine.read_all()

    def _contribution(self, records: DataFrame, sign: int) -> DataFrame:
        return filter_profile_records(records, self.rules).select(
            "Date",
            "Type",
            lit(sign).alias("records"),
            (col("TotalDuration").isNotNull().cast("int") * sign).alias("timed"),
            (null_to_zero("TotalDuration") * sign).alias("duration"),
        )
