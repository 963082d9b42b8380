"""Segments, genres, churn risk and recommendations from models trained on the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmill.domain import APRIL, JULY, JUNE, MAY
from watchmill.learning.accents import restore_accents
from watchmill.learning.keyword_genres import label_all_keywords
from watchmill.learning.lapse import predict_churn_risk
from watchmill.learning.next_genre import predict_next_genre
from watchmill.learning.recommendations import recommend_keywords
from watchmill.learning.spreading import propagate_genres
from watchmill.learning.tastes import cluster_viewing_preferences
from watchmill.operators.labels import resolve_keyword_genres
from watchmill.sources.data_folder import DataFolder
from watchmill.workspace import create_scratch_folder


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contracts into eight audience segments by their watch time distribution."""
    return cluster_viewing_preferences(DataFolder(spark, data_dir).views())


def contract_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each April contract's churn risk, where churn means no views in May."""
    data = DataFolder(spark, data_dir)
    return predict_churn_risk(data.views(APRIL), APRIL, data.views(MAY))


def keyword_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each keyword a genre using a text classifier trained on language model labels."""
    data = DataFolder(spark, data_dir)
    genres = resolve_keyword_genres(data.entries())
    return label_all_keywords(
        data.searches(), genres, create_scratch_folder(spark, "genre-model")
    )


def genre_label_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate genres to unlabelled keywords from other searches by the same users."""
    data = DataFolder(spark, data_dir)
    return propagate_genres(data.searches(), data.genres())


def next_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each June user's most searched genre in July."""
    data = DataFolder(spark, data_dir)
    return predict_next_genre(data.searches(JUNE), data.searches(JULY), data.genres())


def keyword_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new keywords to each June user, based on similar users' June searches."""
    return recommend_keywords(DataFolder(spark, data_dir).searches(JUNE))


def keyword_accent_restoration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each normalized keyword's accents and word breaks, learned from accented searches."""
    return restore_accents(DataFolder(spark, data_dir).searches())
