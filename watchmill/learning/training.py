"""Shared training utilities: a deterministic holdout split, feature vectors and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, md5, when


def holdout_split(key: Column) -> Column:
    """Deterministically assign a quarter of the keys to ``test`` and the rest to ``train`` by hash."""
    return when(md5(key) < "4", "test").otherwise("train")


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def fit_logistic_probability(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on the rows whose ``split`` is ``train``.

    ``label`` is boolean, or null when unknown. Returns the predicted probability as a native column
    expression, so scoring benefits from code generation. If there are no training rows, the
    probability is 0.5.
    """
    train_df = examples.filter((col("split") == "train") & label.isNotNull()).select(
        feature_vector(features).alias("features"), label.cast("double").alias("label")
    )
    if train_df.isEmpty():
        return lit(0.5)
    model = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(train_df)
    terms = (
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
