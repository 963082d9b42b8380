"""Approximate reports based on fixed-size sketches, for when exact results would shuffle the log.

Ids are hashed before being added to a sketch because the sketches ignore empty strings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from watchmill.domain import GENRES
from watchmill.functions.dates import month_label
from watchmill.operators.lookup import Lookup
from watchmill.operators.search import (
    filter_signed_in,
    union_periods,
    clean_keywords,
    with_month,
)
from watchmill.workspace import materialize

# 2 ** 15 registers: 16 KB per sketch, with a standard error of 0.6%.
_REACH_PRECISION = 15
# 2 ** 16 retained hashes: a standard error of 0.4% of the union size, even for intersections.
_OVERLAP_PRECISION = 16
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_MERGE_SALT_BUCKETS = 256


def _with_merge_salt(df: DataFrame) -> DataFrame:
    """Add a salt column, ``lane``, for merging sketches in two stages.

    With only a few groups, a single task would otherwise merge a sketch from every input split.
    """
    return df.withColumn("lane", spark_partition_id() % _MERGE_SALT_BUCKETS)


def daily_reach_sketches(views: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of contracts for each ``Date`` and ``Type``."""
    sketch = hll_sketch_agg(xxhash64("Contract"), _REACH_PRECISION)
    return views.groupBy("Date", "Type").agg(sketch.alias("sketch"))


def type_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct contracts per type and overall (``ALL``) by day, week and month."""
    period_starts = {
        "day": col("Date"),
        "week": trunc("Date", "week"),
        "month": trunc("Date", "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select(inline(array(*periods)), "Type", "sketch")
        .withColumn("Type", explode(array("Type", lit("ALL"))))
        .groupBy("grain", "period_start", "Type")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("contracts"))
    )


def watch_time_quantiles(
    views: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of daily watch time per contract, for each month and type."""
    daily_totals = (
        views.filter(col("TotalDuration").isNotNull())
        .groupBy("Contract", "Date", "Type")
        .agg(F.sum("TotalDuration").alias("duration"))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("duration", fractions, _QUANTILE_ACCURACY)
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        daily_totals.groupBy(month_label(col("Date")).alias("month"), "Type")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            "month", "Type", "n", explode(percentile_map).alias("percent", "duration")
        )
        .select("month", "Type", "percent", "n", "duration")
    )


def frequent_keywords(log_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find keywords with at least ``min_share`` of a month's searches via a frequent-items sketch.

    The error in a keyword's estimated share is below ``min_share / 4``. A cutoff of
    ``0.75 * min_share`` therefore keeps every keyword that reaches ``min_share`` and excludes
    every keyword below ``min_share / 2``.
    """
    cutoff = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    sketch = call_function("approx_top_k_accumulate", col("keyword"), lit(max_tracked))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_keywords = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        _with_merge_salt(clean_keywords(with_month(log_df)).select("month", "keyword"))
        .groupBy("month", "lane")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("month")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("month_searches"))
        .select(
            "month", inline(top_keywords).alias("keyword", "searches"), "month_searches"
        )
        .filter(col("searches") >= col("month_searches") * cutoff)
    )


def genre_overlap(
    previous_df: DataFrame, current_df: DataFrame, genres: Lookup
) -> DataFrame:
    """Estimate the user overlap between each genre in one period and each genre in the next.

    Both periods are deduplicated together to distinct (keyword, user) pairs before the join with
    the genre lookup. Only one sketch per period and genre is materialized.
    """
    keyword_users = (
        clean_keywords(filter_signed_in(union_periods(previous_df, current_df)))
        .groupBy("keyword", xxhash64("user_id").alias("user"))
        .agg(F.min("is_current").alias("first"), F.max("is_current").alias("last"))
    )
    partial_sketches = (
        _with_merge_salt(genres.attach(keyword_users, how="inner"))
        .withColumn("is_current", explode(array_distinct(array("first", "last"))))
        .groupBy("is_current", "genre", "lane")
        .agg(theta_sketch_agg("user", _OVERLAP_PRECISION).alias("sketch"))
    )
    merged_sketch = theta_union_agg("sketch", _OVERLAP_PRECISION).alias("sketch")
    genre_sketches = materialize(
        partial_sketches.groupBy("is_current", "genre").agg(merged_sketch)
    )
    previous_sketches, current_sketches = (
        genre_sketches.filter(predicate)
        .drop("is_current")
        .toDF(f"{period}_genre", period)
        for period, predicate in (
            ("previous", "NOT is_current"),
            ("current", "is_current"),
        )
    )
    genre_pairs = previous_sketches.withColumn(
        "current_genre", explode(lit(list(GENRES)))
    )
    return genre_pairs.join(current_sketches, "current_genre").select(
        "previous_genre",
        "current_genre",
        theta_sketch_estimate("previous").alias("previous_users"),
        theta_sketch_estimate("current").alias("current_users"),
        theta_sketch_estimate(theta_intersection("previous", "current")).alias(
            "shared_users"
        ),
    )
