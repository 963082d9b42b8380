"""Queries for contract profiles and each intermediate transformation of the raw viewing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from watchmill.domain import APRIL, MAY
from watchmill.functions.dates import MAX_DAYS_IN_MONTH
from watchmill.operators import viewing
from watchmill.plans.content_summary import refresh_summary_table, build_profiles
from watchmill.plans.profile_history import (
    backfill_snapshots,
    collapse_snapshots_to_intervals,
    weekly_snapshots,
)
from watchmill.queries import sql_fragments as sql
from watchmill.sources.data_folder import DataFolder
from watchmill.sources.database import get_dashboard_database
from watchmill.workspace import create_scratch_folder


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw record into contract, app code and duration columns."""
    return viewing.flatten_envelope(DataFolder(spark, data_dir).table("viewing_log"))


FLATTEN_ENVELOPE_SQL = (
    f"WITH {sql.RECORDS} SELECT Contract, AppName, TotalDuration FROM records"
)


def stamp_file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date parsed from each raw record's file name, or null if the name is invalid."""
    log_df = DataFolder(spark, data_dir).table("viewing_log")
    return viewing.with_file_date(viewing.flatten_envelope(log_df, keep=["file_name"]))


STAMP_FILE_DATE_SQL = f"""
WITH {sql.RECORDS} SELECT * EXCLUDE (_id), {sql.FILE_DAY} AS Date FROM records
"""


def map_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw record's app code to a content type, or null if the code is unmapped."""
    return viewing.map_content_type(flatten_envelope(spark, data_dir))


MAP_CONTENT_TYPE_SQL = (
    f"SELECT *, {sql.CONTENT_TYPE_EXPR} AS Type FROM ({FLATTEN_ENVELOPE_SQL})"
)


def drop_invalid_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that have a valid subscriber contract."""
    return viewing.drop_invalid_contracts(flatten_envelope(spark, data_dir))


DROP_INVALID_CONTRACTS_SQL = f"{FLATTEN_ENVELOPE_SQL} WHERE Contract <> '0'"


def drop_unmapped_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records whose app code maps to a content type."""
    return viewing.drop_unmapped_types(map_content_type(spark, data_dir))


DROP_UNMAPPED_TYPES_SQL = f"{MAP_CONTENT_TYPE_SQL} WHERE Type IS NOT NULL"


def _april_profiles_sql(columns: str) -> str:
    return f"WITH {sql.VIEWS} SELECT Contract, {columns} FROM {sql.APRIL_PROFILES}"


def pivot_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each contract's April watch time into one column per content type."""
    return viewing.pivot_duration(DataFolder(spark, data_dir).views(APRIL))


PIVOT_DURATION_SQL = _april_profiles_sql(sql.TOTAL_COLUMNS)


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contract's active days in April."""
    return viewing.count_active_days(
        DataFolder(spark, data_dir).views(APRIL), span=APRIL.length
    )


ACTIVE_DAYS_SQL = _april_profiles_sql("ActiveDays")


def totals_with_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's April totals and active days in a single aggregation."""
    views = DataFolder(spark, data_dir).views(APRIL)
    return viewing.totals_with_active_days(views, span=APRIL.length)


TOTALS_WITH_ACTIVE_DAYS_SQL = _april_profiles_sql(f"{sql.TOTAL_COLUMNS}, ActiveDays")


def most_watched_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's most-watched content type in April."""
    most_watched = viewing.most_watched_type().alias("MostWatch")
    return pivot_duration(spark, data_dir).select("Contract", most_watched)


MOST_WATCHED_TYPE_SQL = _april_profiles_sql("MostWatch")


def taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the content types that each contract watched in April."""
    return pivot_duration(spark, data_dir).select(
        "Contract", viewing.watched_types().alias("Taste")
    )


TASTE_PROFILE_SQL = _april_profiles_sql("Taste")


def activity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contract's April activity level as High or Low."""
    return active_days(spark, data_dir).withColumn("Active", viewing.activity_level())


ACTIVITY_LEVEL_SQL = _april_profiles_sql("ActiveDays, Active")


def contract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each contract's April profile from the raw log without publishing it."""
    return build_profiles(DataFolder(spark, data_dir).table("viewing_log"), APRIL)


CONTRACT_PROFILES_SQL = _april_profiles_sql(
    f"{sql.TOTAL_COLUMNS}, MostWatch, Taste, Active"
)


def contract_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly totals into one profile per contract covering the whole log."""
    views = (
        DataFolder(spark, data_dir).views().withColumn("month", trunc("Date", "month"))
    )
    monthly_totals = viewing.totals_with_active_days(
        views, ["Contract", "month"], MAX_DAYS_IN_MONTH
    )
    return viewing.with_profile_attributes(viewing.roll_up_totals(monthly_totals)).drop(
        "ActiveDays"
    )


CONTRACT_ROLLUP_SQL = (
    f"WITH {sql.VIEWS} SELECT * EXCLUDE (ActiveDays) FROM {sql.profiles('views')}"
)


def published_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish April's profiles to the dashboard database and read the table back."""
    log_df = DataFolder(spark, data_dir).table("viewing_log")
    return refresh_summary_table(log_df, APRIL, get_dashboard_database(spark))


PUBLISHED_PROFILES_SQL = CONTRACT_PROFILES_SQL


def summary_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish April's profiles, overwrite them with May's, and read the table back."""
    log_df = DataFolder(spark, data_dir).table("viewing_log")
    database = get_dashboard_database(spark)
    refresh_summary_table(log_df, APRIL, database)
    return refresh_summary_table(log_df, MAY, database)


SUMMARY_TABLE_REFRESH_SQL = f"""
WITH {sql.VIEWS} SELECT * EXCLUDE (ActiveDays) FROM {sql.MAY_PROFILES}
"""


def content_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a profile snapshot for every Sunday, each covering the trailing 30 days."""
    views = DataFolder(spark, data_dir).views()
    return backfill_snapshots(views, create_scratch_folder(spark, "snapshots"))


CONTENT_SUMMARY_BACKFILL_SQL = f"""
WITH {sql.VIEWS}, calendar AS (
    SELECT unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY))::DATE AS as_of FROM views
), windowed AS (
    SELECT * FROM calendar JOIN views ON Date BETWEEN as_of - 29 AND as_of WHERE isodow(as_of) = 7
)
SELECT * EXCLUDE (ActiveDays) FROM {sql.profiles("windowed", "as_of, Contract")}
"""


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's weekly intervals of unchanged most-watched type and activity level."""
    return collapse_snapshots_to_intervals(
        weekly_snapshots(DataFolder(spark, data_dir).views())
    )


PROFILE_CHANGE_HISTORY_SQL = f"""
SELECT Contract, MostWatch, Active, min(as_of) AS first_as_of, max(as_of) AS last_as_of
FROM (
    SELECT *, as_of - 7 * row_number() OVER (
        PARTITION BY Contract, MostWatch, Active ORDER BY as_of)::INT AS spell
    FROM ({CONTENT_SUMMARY_BACKFILL_SQL})
) GROUP BY Contract, MostWatch, Active, spell
"""
