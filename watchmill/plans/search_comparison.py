"""Compare each user's top search keyword across two periods and export the vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from watchmill.domain import PERIOD_LABELS, Period
from watchmill.operators.search import top_keyword_comparison, vocabulary
from watchmill.reports.search import find_load_rejects, counts_with_user_position
from watchmill.sources.logs import scan_period_parquet
from watchmill.sources.text_files import write_csv
from watchmill.workspace import materialize, read_with_schema_of


@dataclass(frozen=True)
class ExportCounts:
    """Row counts of the comparison and vocabulary exports."""

    users: int
    keywords: int


def compare_period_folders(
    spark: SparkSession, log_folder: str, previous: Period, current: Period
) -> DataFrame:
    """Read the search logs of two periods and compare each user's top keyword."""
    return top_keyword_comparison(
        scan_period_parquet(spark, log_folder, previous.prefix),
        scan_period_parquet(spark, log_folder, current.prefix),
        (previous.label, current.label),
    )


def export_comparison(
    comparison: DataFrame,
    comparison_folder: str,
    vocabulary_folder: str,
    labels: Sequence[str] = PERIOD_LABELS,
    single_file: bool = False,
) -> ExportCounts:
    """Materialize a comparison once, then overwrite the comparison and vocabulary CSV exports."""
    materialized = materialize(comparison)
    return ExportCounts(
        users=write_csv(materialized, comparison_folder, single_file),
        keywords=write_csv(
            vocabulary(materialized, labels), vocabulary_folder, single_file
        ),
    )


def run_search_comparison(
    spark: SparkSession,
    log_folder: str,
    previous: Period,
    current: Period,
    comparison_folder: str,
    vocabulary_folder: str,
    single_file: bool = False,
) -> ExportCounts:
    """Export each user's top keywords for two periods, and the keywords to be classified."""
    return export_comparison(
        compare_period_folders(spark, log_folder, previous, current),
        comparison_folder,
        vocabulary_folder,
        (previous.label, current.label),
        single_file,
    )


def export_sorted_counts(search_log: DataFrame, folder: str) -> DataFrame:
    """Write each month's keyword counts sorted by ``user_id`` descending, and read them back.

    Each month partition is globally sorted when its files are read in name order. The sort key
    includes the keyword so that a skewed user's rows can be split across tasks.
    """
    counts = counts_with_user_position(search_log)
    sorted_counts = counts.orderBy("month", desc_nulls_last("user_id"), "keyword")
    writer = sorted_counts.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, mode="overwrite", partitionBy="month")
    return read_with_schema_of(counts, folder)


def quarantine_load_rejects(
    comparison: DataFrame, folder: str, labels: Sequence[str] = PERIOD_LABELS
) -> DataFrame:
    """Quarantine users that would be rejected or collide in a table with narrow column types."""
    rejects = find_load_rejects(comparison, labels)
    rejects.write.parquet(folder, mode="overwrite")
    return read_with_schema_of(rejects, folder)
