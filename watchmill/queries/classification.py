"""Keyword classification queries, using rules or a language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmill.errors import ConfigurationError
from watchmill.functions.labels import is_sendable_keyword
from watchmill.language_models import HintModel, LanguageModel, configured_model
from watchmill.operators import inference
from watchmill.operators.search import distinct_keywords
from watchmill.plans.classification import (
    CallPolicy,
    query_model,
    classify_by_normalized_form,
    classify_genres,
    normalize_titles,
)
from watchmill.queries import sql_fragments as sql
from watchmill.reports.labelling import rule_categories, run_progress
from watchmill.sources.data_folder import DataFolder
from watchmill.sources.response_log import ResponseLog
from watchmill.workspace import create_scratch_folder


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a genre to each searched keyword using only the lexical hints."""
    return rule_categories(DataFolder(spark, data_dir).searches())


CLASSIFY_BY_RULES_SQL = f"""
SELECT keyword, count(*) AS searches, {sql.hinted_genre("keyword")} AS category
FROM search_log WHERE keyword IS NOT NULL GROUP BY keyword
"""


def batch_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the keyword list and split it into batches of at most 100."""
    keywords = DataFolder(spark, data_dir).table("keyword_list")
    return inference.batch_keywords(distinct_keywords(keywords))


def keyword_batch_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the keyword list and render a genre classification prompt for each batch."""
    return inference.render_prompts(batch_keywords(spark, data_dir))


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a first run's prompts, skipping keywords that do not fit the response line format."""
    keywords = distinct_keywords(DataFolder(spark, data_dir).table("keyword_list"))
    sendable = keywords.filter(is_sendable_keyword(col("keyword")))
    return inference.render_prompts(inference.batch_keywords(sendable))


def worked_example_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render few-shot prompts for unlabelled keywords, with seven popular keywords as examples."""
    data = DataFolder(spark, data_dir)
    keywords = data.table("keyword_list")
    return inference.render_few_shot_prompts(keywords, data.entries(), data.searches())


def _call_stub_model(spark: SparkSession, data_dir: str) -> DataFrame:
    concurrency = CallPolicy.unthrottled(spark).concurrency
    return inference.call_model(
        render_prompts(spark, data_dir), HintModel(), concurrency
    )


def classify_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stub model's raw response to each batch."""
    return _call_stub_model(spark, data_dir).drop("call_id", "finished_at")


def _resume_response_log(spark: SparkSession, data_dir: str) -> ResponseLog:
    """Create a response log that resumes from the data folder's log without modifying it."""
    previous_log_path = DataFolder(spark, data_dir).path("response_log")
    return ResponseLog(
        spark,
        create_scratch_folder(spark, "responses"),
        earlier_logs=[previous_log_path],
    )


def append_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one stub model pass over the keyword list to the response log and return the log."""
    log = _resume_response_log(spark, data_dir)
    log.append(_call_stub_model(spark, data_dir))
    return log.read().drop("call_id", "finished_at")


def classification_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted run with the stub model, sending only unanswered keywords."""
    keywords = DataFolder(spark, data_dir).table("keyword_list")
    log = _resume_response_log(spark, data_dir)
    return query_model(
        keywords, HintModel(), log, CallPolicy.unthrottled(spark)
    ).answers


CLASSIFICATION_RESUME_SQL = f"""
WITH {sql.LISTED_KEYWORDS}, {sql.RESPONSE_ENTRIES}, answers AS (
    SELECT keyword, min(category) AS stored FROM call_entries WHERE category <> '' GROUP BY keyword
)
SELECT keyword, coalesce(stored, {sql.stub_model_answer("keyword")}) AS category,
    CASE WHEN stored IS NOT NULL THEN 'log' WHEN category IS NULL THEN 'unsent'
        ELSE 'new' END AS source
FROM listed LEFT JOIN answers USING (keyword)
"""


def classification_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the interrupted run's daily calls, failures, and answered and remaining keywords."""
    data = DataFolder(spark, data_dir)
    return run_progress(data.table("keyword_list"), data.table("response_log"))


CLASSIFICATION_PROGRESS_SQL = f"""
WITH {sql.LISTED_KEYWORDS}, {sql.RESPONSE_ENTRIES}, answered AS (
    SELECT min(finished_at)::DATE AS day FROM call_entries JOIN listed USING (keyword)
    WHERE category <> '' GROUP BY keyword
), days AS (
    SELECT finished_at::DATE AS Date, count(*) AS calls, count(error) AS failed_calls
    FROM response_log GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM answered WHERE day = Date) AS newly_answered,
    (SELECT count(*) FROM listed) - (SELECT count(*) FROM answered WHERE day <= Date) AS remaining
FROM days
"""


def classification_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all searched keywords, sending the stub model one spelling per normalized form."""
    searches = DataFolder(spark, data_dir).searches()
    log = ResponseLog(spark, create_scratch_folder(spark, "responses"))
    return classify_by_normalized_form(
        searches, HintModel(), log, CallPolicy.unthrottled(spark)
    )


CLASSIFICATION_BY_FORM_SQL = f"""
WITH {sql.SEARCHES}, spellings AS (
    SELECT keyword, coalesce(nullif({sql.normalized_form("keyword")}, ''), keyword) AS title, count(*) AS n,
        {sql.stub_model_answer("keyword")} AS answer
    FROM searches GROUP BY keyword
)
SELECT keyword, first(keyword) OVER best AS asked_keyword, first(answer) OVER best AS category
FROM spellings WINDOW best AS (PARTITION BY title ORDER BY answer IS NULL, n DESC, keyword)
"""


def _require_model(spark: SparkSession) -> LanguageModel:
    model = configured_model(spark)
    if model is None:
        raise ConfigurationError(
            "This query needs a language model: set model.url and model.name"
        )
    return model


def model_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed keyword by genre using the configured language model."""
    model = _require_model(spark)
    keywords = DataFolder(spark, data_dir).table("keyword_list")
    return classify_genres(
        keywords, model, ResponseLog(spark, create_scratch_folder(spark, "responses"))
    )


def model_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed keyword to its intended title using the configured language model."""
    model = _require_model(spark)
    keywords = DataFolder(spark, data_dir).table("keyword_list")
    return normalize_titles(
        keywords, model, ResponseLog(spark, create_scratch_folder(spark, "responses"))
    )
