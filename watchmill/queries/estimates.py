"""Approximate reports computed from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmill.domain import JULY, JUNE
from watchmill.plans.reach import ReachSketchStore
from watchmill.reports import estimates
from watchmill.sources.data_folder import DataFolder
from watchmill.workspace import create_scratch_folder


def approx_type_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contracts per content type by day, week and month from daily sketches."""
    sketch_store = ReachSketchStore(spark, create_scratch_folder(spark, "reach"))
    sketch_store.add(DataFolder(spark, data_dir).views())
    return sketch_store.reach()


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily watch time per contract, for each content type and month."""
    return estimates.watch_time_quantiles(DataFolder(spark, data_dir).views())


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords with at least 0.2% of a month's searches, without counting every keyword."""
    return estimates.frequent_keywords(DataFolder(spark, data_dir).searches())


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each June genre and each July genre."""
    data = DataFolder(spark, data_dir)
    overlap = estimates.genre_overlap(
        data.searches(JUNE), data.searches(JULY), data.genres()
    )
    return overlap.toDF(
        "June_Genre", "July_Genre", "june_users", "july_users", "shared_users"
    )
