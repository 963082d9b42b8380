"""Audience segmentation based on each contract's share of watch time per content type."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from watchmill.domain import DEFAULT_RULES, ViewingRules, type_column_name
from watchmill.functions.expressions import add_ignoring_nulls, null_to_zero
from watchmill.learning.training import feature_vector
from watchmill.operators.viewing import pivot_duration
from watchmill.workspace import materialize_with_metrics


def compute_watch_time_shares(
    views: DataFrame, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each content type's share of a contract's watch time, using positive durations only."""
    totals = pivot_duration(views.filter(col("TotalDuration") > 0), rules=rules)
    total_duration = add_ignoring_nulls(*map(col, rules.total_columns))
    shares = (
        (null_to_zero(total_column) / total_duration).alias(
            type_column_name("Share", content_type)
        )
        for content_type, total_column in zip(rules.types, rules.total_columns)
    )
    return totals.select("Contract", *shares)


def cluster_viewing_preferences(
    views: DataFrame,
    num_clusters: int = 8,
    seed: int = 1,
    rules: ViewingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each contract's watch time shares and its k-means ``cluster``."""
    shares, metrics = materialize_with_metrics(
        compute_watch_time_shares(views, rules), contracts=count("*")
    )
    if not metrics["contracts"]:
        return shares.withColumn("cluster", lit(0))
    features_df = shares.withColumn(
        "features", feature_vector(list(map(col, shares.columns[1:])))
    )
    kmeans = KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster")
    return kmeans.fit(features_df).transform(features_df).drop("features")
