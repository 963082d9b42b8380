"""Churn prediction: the probability that a contract has no views in the next period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, log, log1p, when

from watchmill.domain import DateRange
from watchmill.functions.dates import count_distinct_days
from watchmill.functions.expressions import null_to_zero
from watchmill.learning.training import holdout_split, fit_logistic_probability
from watchmill.workspace import materialize


def compute_viewing_features(views: DataFrame, date_range: DateRange) -> DataFrame:
    """Compute recency, frequency and duration features per contract from the views in ``date_range``."""
    days_ago = datediff(lit(date_range.end), "Date")
    return views.groupBy("Contract").agg(
        F.min(days_ago).alias("idle"),
        F.max(days_ago).alias("known_for"),
        count_distinct_days(col("Date"), date_range.length).alias("days"),
        null_to_zero(count_distinct_days(when(days_ago < 7, col("Date")), 7)).alias(
            "recent_days"
        ),
        F.sum(greatest("TotalDuration", lit(0))).alias("duration"),
    )


def _build_feature_columns() -> list[Column]:
    idle_days = col("idle")
    visit_rate = col("days") / (col("known_for") - idle_days + 7)
    return [
        idle_days,
        log1p(idle_days),
        # Expected visits missed: an inactive week is a stronger churn signal for a daily viewer.
        log1p(idle_days * visit_rate),
        log("days"),
        log1p("recent_days"),
        log1p("duration"),
    ]


def predict_churn_risk(
    history: DataFrame, date_range: DateRange, next_period_views: DataFrame
) -> DataFrame:
    """Score the churn risk of each contract in ``history``, the views within ``date_range``.

    ``next_period_views`` is used only to derive the ``lapsed`` label, and the model is fitted only
    on labels from the train split.
    """
    retained = (
        next_period_views.select("Contract").distinct().withColumn("lapsed", lit(False))
    )
    examples = materialize(
        compute_viewing_features(history, date_range)
        .join(retained, "Contract", "left")
        .fillna({"lapsed": True})
        .withColumn("split", holdout_split(col("Contract")))
    )
    risk = fit_logistic_probability(examples, _build_feature_columns(), col("lapsed"))
    return examples.select("Contract", "split", "lapsed", risk.alias("risk"))
