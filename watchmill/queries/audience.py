"""Audience and activity reports over the viewing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmill.domain import APRIL, MAY
from watchmill.operators.viewing import extract_valid_views
from watchmill.queries import sql_fragments as sql
from watchmill.reports import activity, audience
from watchmill.sources.data_folder import DataFolder


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate April's contracts by favourite type, taste and activity level, with subtotals."""
    return audience.segment_sizes(
        DataFolder(spark, data_dir).views(APRIL), APRIL.length
    )


AUDIENCE_SEGMENTS_SQL = f"""
WITH {sql.VIEWS}, profiles AS (
    SELECT coalesce(MostWatch, 'None') AS favourite, Taste AS types, Active AS level,
        list_sum([{sql.TOTAL_COLUMNS}]) AS watched
    FROM {sql.APRIL_PROFILES}
)
SELECT coalesce(favourite, 'ALL') AS MostWatch, coalesce(types, 'ALL') AS Taste,
    coalesce(level, 'ALL') AS Active, count(*) AS contracts, sum(watched)::BIGINT AS duration,
    count(*) / (SELECT count(*) FROM profiles) AS share
FROM profiles GROUP BY CUBE (favourite, types, level) HAVING count(*) > 0
"""


def daily_type_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily audience, watch time and week-over-week audience change per content type."""
    return audience.daily_audience(DataFolder(spark, data_dir).views())


DAILY_TYPE_AUDIENCE_SQL = f"""
WITH {sql.VIEWS}, daily AS (
    SELECT Date, Type, count(DISTINCT Contract) AS contracts, sum(TotalDuration)::BIGINT AS duration
    FROM views GROUP BY ALL
), everybody AS (SELECT Date, count(DISTINCT Contract) AS contracts FROM views GROUP BY ALL)
SELECT d.*, d.contracts / e.contracts AS reach, d.contracts - w.contracts AS week_change
FROM daily d JOIN everybody e ON e.Date = d.Date
LEFT JOIN daily w ON w.Type = d.Type AND w.Date = d.Date - 7
"""


def viewing_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's favourite type and activity level between April and May."""
    data = DataFolder(spark, data_dir)
    return audience.compare_months(data.views(APRIL), data.views(MAY), ("April", "May"))


VIEWING_MONTH_COMPARISON_SQL = f"""
WITH {sql.VIEWS}
SELECT Contract, april.MostWatch AS April_MostWatch, may.MostWatch AS May_MostWatch,
    april.Active AS April_Active, may.Active AS May_Active,
    CASE WHEN april.Active IS NULL THEN 'new' WHEN may.Active IS NULL THEN 'lost'
        WHEN april.MostWatch IS NOT DISTINCT FROM may.MostWatch THEN 'same'
        ELSE 'changed' END AS trend
FROM {sql.APRIL_PROFILES} april FULL JOIN {sql.MAY_PROFILES} may USING (Contract)
"""


def top_contracts_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 contracts by watch time for each content type and month."""
    return audience.top_viewers(DataFolder(spark, data_dir).views())


TOP_CONTRACTS_PER_TYPE_SQL = f"""
WITH {sql.VIEWS}, monthly AS (
    SELECT month, Type, Contract, sum(TotalDuration)::BIGINT AS duration,
        count(DISTINCT Date) AS ActiveDays
    FROM views GROUP BY ALL HAVING duration IS NOT NULL
)
SELECT month, Type,
    row_number() OVER (PARTITION BY month, Type ORDER BY duration DESC, Contract)::INT AS place,
    Contract, duration, ActiveDays
FROM monthly QUALIFY place <= 100
"""


def watch_time_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's rank and decile by total watch time."""
    return audience.watch_time_tiers(DataFolder(spark, data_dir).views())


WATCH_TIME_DECILES_SQL = f"""
WITH {sql.VIEWS}, totals AS (
    SELECT Contract, sum(TotalDuration)::BIGINT AS duration
    FROM views GROUP BY ALL HAVING duration IS NOT NULL
)
SELECT Contract, duration, rank() OVER (ORDER BY duration DESC) AS place,
    (1 + 10 * (place - 1) // count(*) OVER ())::INT AS decile,
    (rank() OVER (ORDER BY duration) - 1) / count(*) OVER () AS share_below
FROM totals
"""


def type_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for co-watched content types, as a basis for bundles."""
    return audience.type_affinity(DataFolder(spark, data_dir).views())


TYPE_AFFINITY_SQL = f"""
WITH {sql.VIEWS}, watched AS (
    SELECT Contract, Type, count(*) OVER (PARTITION BY Type) AS watchers
    FROM (SELECT DISTINCT Contract, Type FROM views WHERE TotalDuration IS NOT NULL)
)
SELECT a.Type AS type_a, b.Type AS type_b, count(*) AS contracts,
    count(*) / a.watchers AS confidence,
    count(*) / a.watchers / (b.watchers / (SELECT count(DISTINCT Contract) FROM watched)) AS lift
FROM watched a JOIN watched b ON a.Contract = b.Contract AND a.Type <> b.Type
GROUP BY a.Type, b.Type, a.watchers, b.watchers
"""


def rolling_active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 30-day active contracts, and highly active ones, for each day."""
    return activity.rolling_active_counts(DataFolder(spark, data_dir).views())


ROLLING_ACTIVE_CONTRACTS_SQL = f"""
WITH {sql.VIEWS}, visits AS (SELECT DISTINCT Contract, Date AS day FROM views), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS Date FROM visits
), windows AS (
    SELECT Date, Contract, Date - max(day) AS idle, count(day) AS days
    FROM calendar LEFT JOIN visits ON day BETWEEN Date - 29 AND Date GROUP BY Date, Contract
)
SELECT Date, count(*) FILTER (idle < 1) AS active_1d, count(*) FILTER (idle < 7) AS active_7d,
    count(Contract) AS active_30d, count(*) FILTER (days > 4) AS high_30d
FROM windows GROUP BY Date
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping contracts by their first active week."""
    return activity.weekly_retention(DataFolder(spark, data_dir).views())


WEEKLY_RETENTION_SQL = f"""
WITH {sql.VIEWS}, visits AS (
    SELECT Contract, week, min(week) OVER (PARTITION BY Contract) AS cohort_week
    FROM (SELECT DISTINCT Contract, date_trunc('week', Date)::DATE AS week FROM views)
), grid AS (
    SELECT cohort_week, count(DISTINCT Contract) AS cohort_size, unnest(generate_series(
        cohort_week, (SELECT max(week) FROM visits), INTERVAL 7 DAYS))::DATE AS week
    FROM visits GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(Contract) AS retained, count(Contract) / cohort_size AS retention
FROM grid LEFT JOIN visits USING (cohort_week, week) GROUP BY cohort_week, week, cohort_size
"""


def contract_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's active days, longest streak, longest gap and days since last seen."""
    return activity.activity_streaks(DataFolder(spark, data_dir).views())


CONTRACT_ACTIVITY_STREAKS_SQL = f"""
WITH {sql.VIEWS}, visits AS (
    SELECT Contract, Date, Date - row_number() OVER history::INT AS streak,
        Date - lag(Date) OVER history - 1 AS pause
    FROM (SELECT DISTINCT Contract, Date FROM views)
    WINDOW history AS (PARTITION BY Contract ORDER BY Date)
)
SELECT Contract, count(*) AS ActiveDays, min(Date) AS first_day, max(Date) AS last_day,
    max(length)::INT AS longest_streak, coalesce(max(pause), 0)::INT AS longest_pause,
    ((SELECT max(Date) FROM visits) - max(Date))::INT AS idle_days
FROM (SELECT *, count(*) OVER (PARTITION BY Contract, streak) AS length FROM visits)
GROUP BY Contract
"""


def activity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute April's High/Low activity split for each candidate threshold."""
    return activity.threshold_sweep(
        DataFolder(spark, data_dir).views(APRIL), APRIL.length
    )


ACTIVITY_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.VIEWS}, contracts AS (
    SELECT count(DISTINCT Date) AS days, sum(TotalDuration) AS duration
    FROM views WHERE month = '202204' GROUP BY Contract
)
SELECT threshold::INT AS threshold, count(days) AS high_contracts,
    (SELECT count(*) FROM contracts) - count(days) AS low_contracts,
    coalesce(sum(duration), 0)::BIGINT AS high_duration
FROM range(31) thresholds(threshold) LEFT JOIN contracts ON days > threshold GROUP BY threshold
"""


def viewing_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contract's unusually high watch time days using median absolute deviation."""
    return activity.outlier_days(DataFolder(spark, data_dir).views())


VIEWING_OUTLIER_DAYS_SQL = f"""
WITH {sql.VIEWS}, daily AS (
    SELECT Contract, Date, sum(TotalDuration)::BIGINT AS duration
    FROM views GROUP BY ALL HAVING duration IS NOT NULL
), centred AS (
    SELECT *, median(duration::DOUBLE) OVER (PARTITION BY Contract) AS median_duration
    FROM daily QUALIFY count(*) OVER (PARTITION BY Contract) > 4
)
SELECT *, median(abs(duration - median_duration)) OVER (PARTITION BY Contract) AS deviation
FROM centred QUALIFY deviation > 0 AND duration - median_duration > 10 * deviation
"""


def viewing_resend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile contracts with resent April records, before and after deduplication."""
    log = DataFolder(spark, data_dir).table("viewing_log")
    return audience.duplicate_export_impact(
        extract_valid_views(log, keep=["_id"]), APRIL
    )


VIEWING_RESEND_IMPACT_SQL = f"""
WITH {sql.RECORDS}, dated AS (
    SELECT *, {sql.CONTENT_TYPE_EXPR} AS Type, {sql.FILE_DAY} AS Date,
        strftime(Date, '%Y%m') = '202204' AS in_april
    FROM records WHERE Contract <> '0' AND Type IS NOT NULL AND Date IS NOT NULL
), marked AS (
    SELECT *, _id IS NOT NULL AND row_number() OVER copies > 1 AS resent,
        first(in_april) OVER copies AS from_april
    FROM dated WINDOW copies AS (PARTITION BY _id, Contract, Type, TotalDuration ORDER BY Date)
), resends AS (
    SELECT Contract, count(*) AS resent_records,
        coalesce(sum(TotalDuration), 0)::BIGINT AS resent_duration
    FROM marked WHERE resent AND (in_april OR from_april) GROUP BY Contract
)
SELECT resends.*, sent.MostWatch AS Sent_MostWatch, once.MostWatch AS Once_MostWatch,
    sent.Active AS Sent_Active, once.Active AS Once_Active
FROM resends JOIN {sql.profiles("(FROM marked WHERE in_april)")} sent USING (Contract)
LEFT JOIN {sql.profiles("(FROM marked WHERE in_april AND NOT resent)")} once USING (Contract)
"""
