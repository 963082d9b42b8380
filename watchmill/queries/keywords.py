"""Search log queries: top keywords per user, their intermediate steps, and other reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from watchmill.domain import JULY, JUNE
from watchmill.operators import search
from watchmill.plans.search_comparison import (
    export_comparison,
    export_sorted_counts,
    quarantine_load_rejects,
)
from watchmill.queries import sql_fragments as sql
from watchmill.reports import search as reports
from watchmill.sources.data_folder import DataFolder
from watchmill.workspace import create_scratch_folder


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per user and raw keyword."""
    return search.keyword_counts(DataFolder(spark, data_dir).searches())


KEYWORD_COUNTS_SQL = (
    "SELECT user_id, keyword, count(*) AS TotalSearch FROM search_log GROUP BY ALL"
)


def sorted_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each month's keyword counts in descending user order and read them back."""
    log = DataFolder(spark, data_dir).searches()
    return export_sorted_counts(log, create_scratch_folder(spark, "counts"))


SORTED_KEYWORD_COUNTS_SQL = f"""
WITH {sql.KEYWORD_COUNTS}
SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY user_id DESC NULLS LAST) AS user_position
FROM counts
"""


def top_keyword_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most searched keyword per month."""
    searches = search.with_month(DataFolder(spark, data_dir).searches())
    return search.top_keyword_per_user(searches, search.MONTH_USER_KEYS)


TOP_KEYWORD_PER_USER_SQL = f"""
WITH {sql.TOP_KEYWORDS} SELECT month, user_id, keyword AS Most_Search FROM winners
"""


def project_period_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return June's top keywords under the period-prefixed column name used in comparisons."""
    top_keywords = search.top_keyword_per_user(
        DataFolder(spark, data_dir).searches(JUNE)
    )
    return search.prefix_columns(top_keywords, JUNE.label)


PROJECT_PERIOD_COLUMNS_SQL = f"""
WITH {sql.TOP_KEYWORDS} SELECT user_id, keyword AS June_Most_Search FROM winners WHERE month = '202206'
"""


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top keywords for June and July, side by side."""
    return DataFolder(spark, data_dir).comparison()


COMPARE_PERIODS_SQL = f"WITH {sql.COMPARISON} SELECT * FROM comparison"


def distinct_period_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values in the comparison's June column, including null."""
    return search.vocabulary(compare_periods(spark, data_dir), [JUNE.label])


DISTINCT_PERIOD_KEYWORDS_SQL = f"""
WITH {sql.COMPARISON} SELECT DISTINCT June_Most_Search AS keyword FROM comparison
"""


def export_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comparison and its vocabulary, and return the row count of each export."""
    counts = export_comparison(
        compare_periods(spark, data_dir),
        create_scratch_folder(spark, "comparison"),
        create_scratch_folder(spark, "vocabulary"),
    )
    return spark.range(1).select(
        lit(counts.users).cast("long").alias("users"),
        lit(counts.keywords).cast("long").alias("keywords"),
    )


EXPORT_ROW_COUNTS_SQL = f"""
WITH {sql.COMPARISON}, vocabulary AS (
    SELECT June_Most_Search FROM comparison UNION SELECT July_Most_Search FROM comparison
)
SELECT (SELECT count(*) FROM comparison) AS users, (SELECT count(*) FROM vocabulary) AS keywords
"""


def monthly_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three keywords per month, to show the top keyword's margin."""
    return reports.monthly_top_keywords(DataFolder(spark, data_dir).searches())


MONTHLY_TOP_KEYWORDS_SQL = f"""
WITH {sql.KEYWORD_COUNTS}
SELECT month, user_id, row_number() OVER (
        PARTITION BY month, user_id ORDER BY TotalSearch DESC, keyword NULLS LAST)::INT AS place,
    keyword, TotalSearch,
    TotalSearch / sum(TotalSearch) OVER (PARTITION BY month, user_id) AS share,
    count(*) OVER (PARTITION BY month, user_id, TotalSearch) > 1 AS tied
FROM counts QUALIFY place <= 3
"""


def winner_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per month whose top keyword is tied, based on a single search, or clear."""
    return reports.top_keyword_confidence(DataFolder(spark, data_dir).searches())


WINNER_CONFIDENCE_SQL = f"""
SELECT month, count(*) AS users, count(*) FILTER (tied) AS tied,
    count(*) FILTER (TotalSearch = 1 AND NOT tied) AS single_search,
    count(*) FILTER (TotalSearch > 1 AND NOT tied) AS clear
FROM ({MONTHLY_TOP_KEYWORDS_SQL}) WHERE place = 1 AND user_id IS NOT NULL GROUP BY month
"""


def keyword_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a keyword's user count is at least three times its prior 7-day average."""
    return reports.keyword_spikes(DataFolder(spark, data_dir).searches())


KEYWORD_DAILY_SPIKES_SQL = f"""
WITH {sql.SEARCHES}, daily AS (
    SELECT keyword, {sql.FOLDER_DAY} AS Date, count(DISTINCT user_id) AS users
    FROM searches WHERE user_id IS NOT NULL AND Date IS NOT NULL GROUP BY ALL
)
SELECT day.*, coalesce(sum(earlier.users), 0) / 7 AS usual_users
FROM daily day LEFT JOIN daily earlier
    ON earlier.keyword = day.keyword AND day.Date - earlier.Date BETWEEN 1 AND 7
WHERE day.Date >= (SELECT min(Date) + 7 FROM daily)
GROUP BY day.keyword, day.Date, day.users
HAVING 7 * day.users >= 3 * coalesce(sum(earlier.users), 0)
"""


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 rising and top 100 falling keywords by user count from June to July."""
    data = DataFolder(spark, data_dir)
    return reports.trending_keywords(
        data.searches(JUNE), data.searches(JULY)
    ).withColumnsRenamed(
        {"previous_users": "june_users", "current_users": "july_users"}
    )


TRENDING_KEYWORDS_SQL = f"""
WITH {sql.SEARCHES}, moves AS (
    SELECT keyword, count(DISTINCT user_id) FILTER (month = '202206') AS june_users,
        count(DISTINCT user_id) FILTER (month = '202207') AS july_users,
        july_users - june_users AS gain
    FROM searches GROUP BY keyword
)
SELECT CASE WHEN gain > 0 THEN 'up' ELSE 'down' END AS direction,
    row_number() OVER (PARTITION BY gain > 0 ORDER BY abs(gain) DESC, keyword)::INT AS place, *
FROM moves WHERE gain <> 0 QUALIFY place <= 100
"""


def keyword_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the follow-up keywords that users search within five minutes of each keyword."""
    return reports.reformulations(DataFolder(spark, data_dir).searches())


KEYWORD_REFORMULATIONS_SQL = f"""
WITH {sql.KEYWORD_TRANSITIONS}
SELECT keyword, next_keyword, count(*) AS steps, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share
FROM steps GROUP BY keyword, next_keyword QUALIFY users >= 2
"""


def related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's top five related keywords by Jaccard similarity of their users."""
    return reports.related_keywords(DataFolder(spark, data_dir).searches())


RELATED_KEYWORDS_SQL = f"""
WITH {sql.SEARCHES}, audiences AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS size
    FROM (SELECT DISTINCT user_id, keyword FROM searches WHERE user_id IS NOT NULL)
), pairs AS (
    SELECT a.keyword, b.keyword AS related_keyword, count(*) AS shared_users,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.keyword <> b.keyword
    GROUP BY a.keyword, b.keyword, a.size, b.size HAVING count(*) >= 3
)
SELECT keyword, row_number() OVER (
        PARTITION BY keyword ORDER BY similarity DESC, related_keyword)::INT AS place,
    related_keyword, shared_users, similarity
FROM pairs QUALIFY place <= 5
"""


def category_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine users that violate the target schema: unique INT id, 255-character keywords."""
    comparison = compare_periods(spark, data_dir)
    return quarantine_load_rejects(comparison, create_scratch_folder(spark, "rejects"))


CATEGORY_LOAD_REJECTS_SQL = f"""
WITH {sql.COMPARISON}, users AS (
    SELECT *, CASE WHEN regexp_full_match(user_id, '[0-9]+')
        THEN try_cast(user_id AS INT) END AS number
    FROM comparison WHERE user_id IS NOT NULL
)
SELECT user_id, number IS NULL AS bad_id, count(number) OVER (PARTITION BY number) > 1 AS id_clash,
    greatest(length(trim(June_Most_Search, ' ')), length(trim(July_Most_Search, ' ')), 0) > 255
        AS long_keyword
FROM users QUALIFY bad_id OR id_clash OR long_keyword
"""
