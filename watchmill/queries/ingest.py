"""Queries that ingest, export and audit the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmill.plans.viewing_store import (
    ViewingLogStore,
    ingest_viewing_lines,
    load_clean_views,
)
from watchmill.queries import sql_fragments as sql
from watchmill.reports.activity import audit_days
from watchmill.reports.search import arrival_delays, audit_folders
from watchmill.sources.data_folder import DataFolder
from watchmill.sources.text_files import read_csv, write_csv
from watchmill.workspace import create_scratch_folder


def clean_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid views to a date-partitioned table and read it back."""
    log = DataFolder(spark, data_dir).table("viewing_log")
    return load_clean_views(log, create_scratch_folder(spark, "views"))


CLEAN_VIEWS_SQL = f"WITH {sql.VIEWS} SELECT * EXCLUDE (month) FROM views"


def viewing_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid late-arriving lines, quarantine invalid ones, and return each line's status."""
    lines = DataFolder(spark, data_dir).table("viewing_lines")
    return ingest_viewing_lines(lines, create_scratch_folder(spark, "delivery"))


VIEWING_LINES_INGEST_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT line_id, status, day AS Date, record_id, Contract, AppName, TotalDuration
FROM parsed_lines WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, status FROM parsed_lines WHERE status <> 'ok'
"""


def viewing_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late records and corrections into a stored copy of the viewing log and return it."""
    data = DataFolder(spark, data_dir)
    store = ViewingLogStore(spark, create_scratch_folder(spark, "viewing-log"))
    store.load(data.table("viewing_log"))
    store.merge(data.table("viewing_lines"))
    return store.read()


VIEWING_LOG_UPSERT_SQL = f"""
WITH {sql.RECORDS}, {sql.CORRECTIONS}
SELECT file_name, _id AS record_id, Contract, AppName, TotalDuration, 'kept' AS action
FROM records ANTI JOIN corrections ON _id = corrections.record_id
UNION ALL
SELECT file_name, record_id, Contract, AppName, TotalDuration,
    CASE WHEN record_id IN (SELECT _id FROM records) THEN 'updated' ELSE 'inserted' END
FROM corrections
"""


def exported_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each search's folder, user and keyword to CSV and read the export back."""
    searches = DataFolder(spark, data_dir).searches().drop("searched_at")
    folder = create_scratch_folder(spark, "searches")
    write_csv(searches, folder)
    return read_csv(spark, folder, searches.schema.toDDL())


EXPORTED_SEARCHES_SQL = "SELECT * EXCLUDE (searched_at) FROM search_log"


def viewing_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day whether the file arrived and how many records profiles exclude, by reason."""
    return audit_days(DataFolder(spark, data_dir).table("viewing_log"))


VIEWING_DAY_AUDIT_SQL = f"""
WITH {sql.RECORDS}, judged AS (
    SELECT {sql.FILE_DAY} AS Date, _id, TotalDuration,
        CASE WHEN coalesce(Contract, '0') = '0' THEN 'contract'
            WHEN {sql.CONTENT_TYPE_EXPR} IS NULL THEN 'app' ELSE 'valid' END AS verdict
    FROM records
), calendar AS (
    SELECT unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY))::DATE AS Date FROM judged
)
SELECT Date, count(verdict) AS records, count(*) FILTER (verdict = 'contract') AS bad_contract,
    count(*) FILTER (verdict = 'app') AS unknown_app,
    count(*) FILTER (verdict = 'valid') AS valid_records,
    count(*) FILTER (verdict = 'valid' AND coalesce(TotalDuration, -1) < 0) AS odd_duration,
    count(_id) - count(DISTINCT _id) AS repeated_ids, count(verdict) = 0 AS missing
FROM calendar LEFT JOIN judged USING (Date) GROUP BY Date
"""


def search_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anonymous, empty, duplicate, missing-timestamp and late searches per folder."""
    return audit_folders(DataFolder(spark, data_dir).searches())


SEARCH_FOLDER_AUDIT_SQL = f"""
SELECT folder, count(*) AS searches, count(DISTINCT user_id) AS users,
    count(*) - count(user_id) AS anonymous,
    count(*) FILTER (coalesce(trim(keyword, ' '), '') = '') AS empty_keywords,
    count(*) - count(DISTINCT (searched_at, user_id, keyword)) AS repeats,
    count(*) - count(searched_at) AS untimed,
    CASE WHEN day IS NOT NULL THEN count(*) FILTER (searched_at < day) END AS late
FROM (SELECT *, {sql.FOLDER_DAY} AS day FROM search_log) GROUP BY folder, day
"""


def search_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by arrival delay, with the share captured at each allowed lateness."""
    return arrival_delays(DataFolder(spark, data_dir).searches())


SEARCH_ARRIVAL_DELAYS_SQL = f"""
SELECT *, sum(CASE WHEN delay_days >= 0 THEN searches ELSE 0 END) OVER (ORDER BY delay_days)
    / sum(searches) OVER () AS captured
FROM (
    SELECT ({sql.FOLDER_DAY} - searched_at::DATE)::INT AS delay_days, count(*) AS searches
    FROM search_log WHERE delay_days IS NOT NULL GROUP BY ALL
)
"""
