"""Prediction of each user's most searched genre in the next period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    log1p,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
)

from watchmill.domain import GENRES, PERIOD_LABELS
from watchmill.functions.expressions import null_to_zero
from watchmill.learning.training import holdout_split, fit_logistic_probability
from watchmill.operators.lookup import Lookup
from watchmill.operators.ranking import first_per_group
from watchmill.reports.genres import favourite_genres, user_genre_counts
from watchmill.workspace import materialize


def predict_next_genre(
    previous: DataFrame,
    current: DataFrame,
    genres: Lookup,
    period_labels: Sequence[str] = PERIOD_LABELS,
) -> DataFrame:
    """Predict each user's favourite genre in ``current``, using features from ``previous`` only.

    One logistic regression scores all 13 candidate genres per user, based on each genre's share of
    the user's searches and a per-genre bias. Sharing weights across genres lets it train on a few
    hundred users. The model uses ``current`` only for the labels of the train split.
    """
    history = (
        user_genre_counts(previous, genres)
        .groupBy("user_id")
        .agg(
            map_from_entries(collect_list(struct("genre", "searches"))).alias(
                "by_genre"
            ),
            F.sum("searches").alias("total"),
            F.max("searches").alias("most"),
            min_by("genre", struct(-col("searches"), "genre")).alias("before"),
        )
    )
    targets = favourite_genres(user_genre_counts(current, genres)).select(
        "user_id", col("genre").alias("after")
    )
    split = holdout_split(col("user_id"))
    users = materialize(
        history.join(targets, "user_id", "left").withColumn("split", split)
    )

    candidate = col("predicted_genre")
    search_count = null_to_zero(try_element_at("by_genre", candidate))
    features = [
        search_count / col("total"),
        log1p(search_count),
        search_count == col("most"),
        log("total"),
        *(candidate == genre for genre in GENRES),
    ]
    candidates = users.withColumn("predicted_genre", explode(lit(list(GENRES))))
    probability = fit_logistic_probability(
        candidates, features, candidate == col("after")
    )
    columns = ["user_id", "split", "before", "after", "predicted_genre"]
    scored = candidates.select(*columns, probability.alias("chance"))
    predictions = first_per_group(
        scored, ["user_id"], [desc("chance"), candidate]
    ).select(*columns)
    return predictions.withColumnsRenamed(
        {"before": f"{period_labels[0]}_Genre", "after": f"{period_labels[1]}_Genre"}
    )
