"""Classify keywords with a language model in a resumable job that may run for days.

Model calls are side effects, so responses are persisted before anything reads them. A retried
task may repeat a call, but duplicate answers do not change the resulting dictionary.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    nullif,
    pmod,
    struct,
    when,
)

from watchmill.domain import GENRES
from watchmill.errors import ConfigurationError, IncompleteRunError
from watchmill.functions.labels import is_sendable_keyword
from watchmill.functions.text import keyword_form
from watchmill.language_models import LanguageModel, SamplingParams
from watchmill.operators.inference import (
    DEFAULT_BATCH_SIZE,
    batch_keywords,
    call_model,
    render_prompts,
)
from watchmill.operators.labels import call_entries, dedupe_labels
from watchmill.operators.lookup import Lookup
from watchmill.operators.search import distinct_keywords, clean_keywords
from watchmill.prompts import GENRE_INSTRUCTIONS, TITLE_INSTRUCTIONS
from watchmill.sources.response_log import ResponseLog
from watchmill.sources.text_files import CsvFormat, read_keyword_list
from watchmill.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CallPolicy:
    """Batching, concurrency, commit and sampling settings for model calls.

    Responses are committed to the log whenever each of the ``concurrency`` tasks has made about
    ``calls_per_commit`` calls, which bounds the work lost if the job is interrupted.
    """

    batch_size: int = DEFAULT_BATCH_SIZE
    concurrency: int = 4
    calls_per_commit: int = 25
    sampling: SamplingParams = SamplingParams()

    def __post_init__(self) -> None:
        if min(self.batch_size, self.concurrency, self.calls_per_commit) < 1:
            raise ConfigurationError(f"Sizes and counts must be positive: {self}")

    @classmethod
    def unthrottled(cls, spark: SparkSession) -> CallPolicy:
        """Return a policy for a low-latency model that runs locally on the executors."""
        return cls(
            concurrency=spark.sparkContext.defaultParallelism, calls_per_commit=10_000
        )


@dataclass(frozen=True)
class ModelRun:
    """The result of :func:`query_model`.

    ``answers`` has one row per ``keyword``, with its ``category`` and that answer's ``source``:
    ``log`` if it was already cached, ``new`` if this run obtained it, ``unanswered`` if this run
    got no valid answer, and ``unsent`` if the keyword cannot be echoed in a response line.
    """

    answers: DataFrame
    calls: int
    failed_calls: int
    unanswered: int

    def require_complete(self) -> None:
        """Raise if any keyword is unanswered, whether from a failure, refusal or truncation."""
        if self.unanswered:
            raise IncompleteRunError(
                f"{self.unanswered} keywords are unanswered and {self.failed_calls} of "
                f"{self.calls} model calls failed; run the job again or allow gaps"
            )


def read_cached_answers(
    log: ResponseLog, allowed: Collection[str] | None = None
) -> DataFrame:
    """Return the first non-empty ``category``, in byte order, logged for each ``keyword``."""
    return dedupe_labels(
        call_entries(log.read()).filter(col("category") != ""), allowed
    )


def query_model(
    keywords: DataFrame,
    model: LanguageModel,
    log: ResponseLog,
    policy: CallPolicy = CallPolicy(),
    instructions: str = GENRE_INSTRUCTIONS,
    allowed: Collection[str] | None = None,
) -> ModelRun:
    """Query the model for keywords with no cached answer and append the responses to the log.

    If ``allowed`` is set, any other category is treated as unanswered.
    """
    is_pending = col("source").isNull()
    source = when(col("category").isNotNull(), "log").when(
        ~is_sendable_keyword(col("keyword")), "unsent"
    )
    cache_results = distinct_keywords(keywords).join(
        read_cached_answers(log, allowed), "keyword", "left"
    )
    cache_results, cache_metrics = materialize_with_metrics(
        cache_results.withColumn("source", source), pending=count_if(is_pending)
    )
    pending = cache_results.filter(is_pending).select("keyword")

    calls = failed_calls = 0
    for batches in _iter_commit_chunks(pending, cache_metrics["pending"], policy):
        prompts = render_prompts(batches, instructions)
        observation = Observation()
        log.append(
            call_model(prompts, model, policy.concurrency, policy.sampling).observe(
                observation, count("*").alias("calls"), count("error").alias("failed")
            )
        )
        calls += observation.get["calls"]
        failed_calls += observation.get["failed"]
        logger.info(
            "Stored %d calls to %s, of which %d failed", calls, model.name, failed_calls
        )

    outcome = when(col("category").isNotNull(), "new").otherwise("unanswered")
    new_answers = pending.join(read_cached_answers(log, allowed), "keyword", "left")
    new_answers, unanswered_metrics = materialize_with_metrics(
        new_answers.withColumn("source", outcome),
        count=count_if(col("category").isNull()),
    )
    logger.info(
        "%d of the %d keywords asked are unanswered",
        unanswered_metrics["count"],
        cache_metrics["pending"],
    )
    return ModelRun(
        cache_results.filter(~is_pending).unionByName(new_answers),
        calls,
        failed_calls,
        unanswered_metrics["count"],
    )


def query_model_with_retries(
    keywords: DataFrame,
    model: LanguageModel,
    log: ResponseLog,
    policy: CallPolicy = CallPolicy(),
    allowed: Collection[str] | None = None,
    max_attempts: int = 3,
) -> ModelRun:
    """Query the model and retry unanswered keywords, halving the batch size on each retry.

    A smaller batch changes the prompt and shortens the response, which helps with refusals and
    truncation. Retries stop after an attempt with failed calls, since the client has already
    retried those. The result counts calls across all attempts; ``source`` reflects the last one.
    """
    run = query_model(keywords, model, log, policy, allowed=allowed)
    for _ in range(max_attempts - 1):
        if run.failed_calls or not run.unanswered:
            break
        policy = replace(policy, batch_size=max(policy.batch_size // 2, 1))
        retry_run = query_model(keywords, model, log, policy, allowed=allowed)
        run = replace(retry_run, calls=run.calls + retry_run.calls)
    return run


def _iter_commit_chunks(
    keywords: DataFrame, num_keywords: int, policy: CallPolicy
) -> Iterator[DataFrame]:
    """Batch the keywords and yield one chunk of batches per commit."""
    batches = batch_keywords(keywords, policy.batch_size)
    keywords_per_commit = (
        policy.batch_size * policy.concurrency * policy.calls_per_commit
    )
    num_commits = math.ceil(num_keywords / keywords_per_commit)
    if num_commits == 1:
        yield batches
    elif num_commits > 1:
        chunked = batches.withColumn(
            "instalment", pmod(F.hash("batch_id"), lit(num_commits))
        )
        materialized = materialize(
            chunked.hint("rebalance", "instalment"), partition_by="instalment"
        )
        for chunk_id in range(num_commits):
            yield materialized.filter(col("instalment") == chunk_id)


def run_classification(
    spark: SparkSession,
    keyword_file: str,
    response_log: str,
    model: LanguageModel,
    batch_size: int = CallPolicy.batch_size,
    concurrency: int = CallPolicy.concurrency,
    calls_per_commit: int = CallPolicy.calls_per_commit,
    csv_format: CsvFormat = CsvFormat(),
) -> ModelRun:
    """Classify the keywords in a CSV file. Rerun with the same response log to resume."""
    policy = CallPolicy(batch_size, concurrency, calls_per_commit)
    keywords = read_keyword_list(spark, keyword_file, csv_format)
    return query_model_with_retries(
        keywords, model, ResponseLog(spark, response_log), policy
    )


def classify_by_normalized_form(
    searches: DataFrame,
    model: LanguageModel,
    log: ResponseLog,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Assign each keyword the ``category`` of its most frequent spelling, ``asked_keyword``.

    This reduces model calls and also covers spellings that cannot be sent themselves. A keyword
    in another script has an empty normalized form, so the keyword itself is the grouping key.
    """
    keyword = col("keyword")
    normalized_form = coalesce(nullif(keyword_form(keyword), lit("")), keyword)
    counts = clean_keywords(searches).groupBy("keyword").count()
    spellings = materialize(counts.withColumn("form", normalized_form))
    canonical_spelling = min_by(
        keyword, struct(~is_sendable_keyword(keyword), -col("count"), keyword)
    )
    canonical_keywords = materialize(
        spellings.groupBy("form").agg(canonical_spelling.alias("keyword"))
    )
    answers = canonical_keywords.join(
        query_model(canonical_keywords, model, log, policy).answers, "keyword"
    )
    aliases = {"keyword": "asked_keyword", "category": "category"}
    return (
        Lookup(answers, "form")
        .attach(spellings, names=aliases, stored=True)
        .drop("count", "form")
    )


def classify_genres(
    keywords: DataFrame,
    model: LanguageModel,
    log: ResponseLog,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Assign each keyword a ``genre``. Invalid genres count as unanswered; the next run retries."""
    answers = query_model(keywords, model, log, policy, allowed=GENRES).answers
    return answers.withColumnRenamed("category", "genre").withColumn(
        "model", lit(model.name)
    )


def normalize_titles(
    keywords: DataFrame,
    model: LanguageModel,
    log: ResponseLog,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Resolve each keyword to its canonical ``title``. Requires a dedicated response log."""
    answers = query_model(keywords, model, log, policy, TITLE_INSTRUCTIONS).answers
    return answers.withColumnRenamed("category", "title").withColumn(
        "model", lit(model.name)
    )
