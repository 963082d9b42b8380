"""User segmentation with a mixture model over searched keywords.

Expectation maximisation (EM) alternates between two aggregations of the user-keyword table, one by
keyword and one by user. No user pairs or keyword pairs are generated. To avoid skew, the totals of
the few hot keywords are broadcast. Every other keyword is small relative to a partition, so it is
aggregated with a window in the partition that scores its rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    log,
    transform,
)

from watchmill.operators.lookup import Lookup
from watchmill.session import get_shuffle_partitions
from watchmill.workspace import materialize

# Weight of the global keyword prior in each segment, as a fraction of an average segment's searches.
_SMOOTHING = 0.3
# A user's initial weight in segments whose seed keyword they have not searched.
_MIN_MEMBERSHIP = 0.01
_HOT_KEYWORDS_PER_TASK = 16


def segment_users(
    user_keywords: DataFrame, num_segments: int, num_iterations: int = 3
) -> DataFrame:
    """Return each user's keyword count (``known``) and most likely ``segment`` (zero-based).

    ``user_keywords`` must be a materialized table of distinct ``user_id`` and ``keyword`` pairs.
    Each segment is seeded with the users of one of the most popular keywords, so there are never
    more segments than keywords.
    """
    order = [desc("count"), "keyword"]
    max_hot_keywords = max(
        num_segments,
        _HOT_KEYWORDS_PER_TASK * get_shuffle_partitions(user_keywords.sparkSession),
    )
    hot_keywords = materialize(
        user_keywords.groupBy("keyword").count().orderBy(*order).limit(max_hot_keywords)
    )
    seed_keywords = [
        keyword for keyword, _ in hot_keywords.orderBy(*order).take(num_segments)
    ] or [""]
    initial_weights = [
        count_if(col("keyword") == seed) + _MIN_MEMBERSHIP for seed in seed_keywords
    ]
    users = _normalize_memberships(
        user_keywords, [log(weight) for weight in initial_weights]
    )
    for _ in range(num_iterations if users.row_count else 0):
        users = _update_memberships(
            user_keywords, users, hot_keywords.select("keyword")
        )
    best_segment = array_position("membership", array_max("membership")) - 1
    return users.rows.select(
        "user_id", "known", best_segment.cast("int").alias("segment")
    )


def _update_memberships(
    user_keywords: DataFrame, users: Lookup, hot_keywords: DataFrame
) -> Lookup:
    """Run one EM iteration, weighting each segment by the likelihood of the user's keywords.

    The likelihood is leave-one-out: it excludes the user's own searches. Otherwise rare keywords
    would keep users in their current segment.
    """
    sizes = users.measures["sizes"]
    volumes = users.measures["volumes"]
    num_segments, zero = len(sizes), lit(0.0)
    weighted_df = materialize(users.attach(user_keywords, stored=True))

    def log_posterior(segment: int) -> Column:
        own_weight = col("membership")[segment]
        smoothing = _SMOOTHING / num_segments
        smoothed_count = greatest(
            col("fans")[segment] - own_weight, zero
        ) + smoothing * col("audience")
        volume = greatest(volumes[segment] - own_weight * col("known"), zero)
        probability = smoothed_count / (volume + smoothing * sum(volumes))
        return F.sum(log(probability)) + math.log1p(sizes[segment])

    return _normalize_memberships(
        _with_segment_weights(weighted_df, hot_keywords, num_segments),
        [*map(log_posterior, range(num_segments))],
    )


def _with_segment_weights(
    weighted_df: DataFrame, hot_keywords: DataFrame, num_segments: int
) -> DataFrame:
    """Add each keyword's user count (``audience``) and total weight per segment (``fans``)."""
    hot_totals = materialize(
        weighted_df.join(broadcast(hot_keywords), "keyword", "left_semi")
        .groupBy("keyword")
        .agg(count("*").alias("audience"), _sum_memberships(num_segments).alias("fans"))
    )
    keyword_window = Window.partitionBy("keyword")
    segment_weights = array(
        *(F.sum(col("membership")[i]).over(keyword_window) for i in range(num_segments))
    )
    return (
        weighted_df.join(broadcast(hot_keywords), "keyword", "left_anti")
        .repartition("keyword")
        .withColumns(
            {"audience": count("*").over(keyword_window), "fans": segment_weights}
        )
        .unionByName(weighted_df.join(broadcast(hot_totals), "keyword"))
    )


def _normalize_memberships(
    user_keywords: DataFrame, logits: Sequence[Column]
) -> Lookup:
    """Aggregate one logit per segment for each user and apply softmax to get membership weights."""
    odds = transform("evidence", lambda x: exp(x - array_max("evidence")))
    total = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    membership = transform("odds", lambda x: (x / total).cast("float"))
    users = (
        user_keywords.groupBy("user_id")
        .agg(count("*").alias("known"), array(*logits).alias("evidence"))
        .withColumn("odds", odds)
        .select("user_id", "known", membership.alias("membership"))
    )
    sizes, volumes = (
        _sum_memberships(len(logits), weight) for weight in (1, col("known"))
    )
    return Lookup(users, "user_id", sizes=sizes, volumes=volumes)


def _sum_memberships(num_segments: int, weight: Column | int = 1) -> Column:
    return array(*(F.sum(col("membership")[i] * weight) for i in range(num_segments)))
