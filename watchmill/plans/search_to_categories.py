"""Resumable search pipeline: read logs, extract the vocabulary, classify it and publish."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from watchmill import files
from watchmill.domain import GENRES, Period
from watchmill.language_models import LanguageModel
from watchmill.operators.search import vocabulary
from watchmill.plans.category_comparison import CATEGORY_TABLE, publish_categories
from watchmill.plans.classification import CallPolicy, query_model_with_retries
from watchmill.plans.search_comparison import compare_period_folders
from watchmill.sources.database import Database
from watchmill.sources.logs import list_period_files
from watchmill.sources.response_log import ResponseLog
from watchmill.sources.tables import digest

logger = logging.getLogger(__name__)

PUBLISHED_CATEGORIES = (*GENRES, "Other")


def _load_or_compute_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read a stage's checkpoint, computing it first unless a previous run committed it."""
    if files.is_committed(spark, folder):
        logger.info("Skipping the finished stage %s", folder)
    else:
        compute().write.parquet(folder, mode="overwrite")
        files.mark_finished(spark, folder)
    return spark.read.parquet(files.escape_glob(folder))


def run_search_to_categories(
    spark: SparkSession,
    log_folder: str,
    previous: Period,
    current: Period,
    work_folder: str,
    model: LanguageModel,
    database: Database,
    table: str = CATEGORY_TABLE,
    policy: CallPolicy = CallPolicy(),
    allow_gaps: bool = False,
    allowed: Collection[str] | None = PUBLISHED_CATEGORIES,
) -> DataFrame:
    """Build and publish the category table for two periods.

    Rerun with the same ``work_folder`` to resume. Stage checkpoints are keyed by a digest of the
    input files, so late-arriving data or a different log triggers recomputation. The response log
    is shared across runs, so even then only new keywords are sent to the model.

    A category outside ``allowed``, such as a truncated one, is treated as unanswered. If any
    keyword is unanswered, the published table is left unchanged unless ``allow_gaps`` is set.
    """
    database.check()
    labels = (previous.label, current.label)
    run_name = "_".join(
        f"{period.prefix}-{period.label}" for period in (previous, current)
    )
    run_folder = files.join(work_folder, run_name)
    previous_files, current_files = (
        list_period_files(spark, log_folder, period.prefix)
        for period in (previous, current)
    )
    checkpoint_folder = files.join(
        run_folder, f"input-{digest(previous_files.union(current_files))}"
    )

    comparison = _load_or_compute_stage(
        spark,
        files.join(checkpoint_folder, "comparison"),
        lambda: compare_period_folders(spark, log_folder, previous, current),
    )
    keywords = _load_or_compute_stage(
        spark,
        files.join(checkpoint_folder, "vocabulary"),
        lambda: vocabulary(comparison, labels),
    )
    response_log = ResponseLog(spark, files.join(work_folder, "responses"))
    run = query_model_with_retries(keywords, model, response_log, policy, allowed)
    if not allow_gaps:
        run.require_complete()
    export_folder = files.join(run_folder, "categories")
    return publish_categories(
        comparison, run.answers, labels, export_folder, database, table
    )
