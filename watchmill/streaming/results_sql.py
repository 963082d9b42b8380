"""DuckDB reference queries used in tests: each job's expected result after consuming all input."""

from watchmill.queries import sql_fragments as sql

MONTHLY_PROFILES_SQL = f"""
WITH {sql.VIEWS} SELECT * EXCLUDE (ActiveDays) FROM {sql.profiles("views", "month, Contract")}
"""

HIGH_ACTIVITY_SQL = f"""
WITH {sql.VIEWS}
SELECT month, Contract, Date AS high_since FROM (SELECT DISTINCT month, Contract, Date FROM views)
QUALIFY row_number() OVER (PARTITION BY month, Contract ORDER BY Date) = 5
"""

CORRECTED_DAILY_TOTALS_SQL = f"""
WITH {sql.CORRECTIONS}
SELECT day AS Date, {sql.CONTENT_TYPE_EXPR} AS Type, count(*) AS records,
    sum(TotalDuration)::BIGINT AS duration
FROM corrections WHERE Contract <> '0' AND Type IS NOT NULL GROUP BY ALL
"""

TOP_KEYWORDS_SQL = f"""
WITH {sql.TOP_KEYWORDS} SELECT month, user_id, keyword AS Most_Search, TotalSearch FROM winners
"""

_ON_TIME_CTE = f"""timely AS (
    SELECT * FROM search_log WHERE {sql.FOLDER_DAY} - searched_at::DATE BETWEEN 0 AND 2
)"""

HOURLY_GENRES_SQL = f"""
WITH {_ON_TIME_CTE}, {sql.GENRES}
SELECT date_trunc('hour', searched_at) AS hour_start, coalesce(genres.genre, 'Unlabelled') AS genre,
    count(*) AS searches, count(*) - count(user_id) AS anonymous
FROM timely LEFT JOIN genres ON genres.keyword = trim(timely.keyword, ' ') GROUP BY ALL
"""

# Returns all candidate rows; the queue contains exactly one of them per keyword.
UNLABELLED_SIGHTINGS_SQL = f"""
WITH {sql.SEARCHES}, {sql.GENRES}
SELECT DISTINCT keyword, folder FROM searches ANTI JOIN genres USING (keyword)
"""

SEARCH_SESSIONS_SQL = f"""
WITH {_ON_TIME_CTE}, marked AS (
    SELECT *, coalesce(searched_at > lag(searched_at) OVER (
        PARTITION BY user_id ORDER BY searched_at) + INTERVAL 30 MINUTES, true) AS opens
    FROM timely WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY searched_at) AS number FROM marked
)
SELECT user_id, min(searched_at) AS session_start, max(searched_at) AS session_end,
    count(*) AS searches, count(DISTINCT keyword) AS keywords
FROM numbered GROUP BY user_id, number
"""

RESPONSE_DICTIONARY_SQL = f"""
WITH {sql.RESPONSE_ENTRIES}
SELECT keyword, first(category ORDER BY category NULLS FIRST) AS category,
    count(DISTINCT call_id) AS calls
FROM call_entries WHERE keyword <> '' GROUP BY keyword
"""
