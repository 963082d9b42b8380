"""Reports on search behavior and search log data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    count_if,
    datediff,
    desc_nulls_last,
    lag,
    lead,
    length,
    lit,
    struct,
    trim,
    unix_date,
    when,
)

from watchmill.domain import PERIOD_LABELS
from watchmill.functions.dates import parse_date_key, with_date_column
from watchmill.functions.expressions import any_of, null_to_zero
from watchmill.operators.audiences import find_similar_keywords
from watchmill.operators.lookup import Lookup
from watchmill.operators.ranking import with_running_totals, top_n_per_group
from watchmill.operators.search import (
    MONTH_USER_KEYS,
    keyword_counts,
    keyword_rank_order,
    distinct_user_keywords,
    filter_signed_in,
    union_periods,
    clean_keywords,
    top_keyword_columns,
    with_month,
)
from watchmill.operators.sequences import (
    keyword_transitions,
    filter_timestamped_searches,
)
from watchmill.workspace import materialize, materialize_with_metrics


def audit_folders(log_df: DataFrame) -> DataFrame:
    """Count anonymous, empty, duplicate, missing-timestamp and late searches per folder."""

    def count_rows_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, F.col("count"))))

    keyword = F.col("keyword")
    searched_at = F.col("searched_at")
    day = F.col("day")
    row_counts_df = log_df.groupBy(
        "folder", "searched_at", "user_id", "keyword"
    ).count()
    dated_df = with_date_column(row_counts_df, "day", parse_date_key(F.col("folder")))
    return dated_df.groupBy("folder").agg(
        F.sum("count").alias("searches"),
        count_distinct("user_id").alias("users"),
        count_rows_where(F.col("user_id").isNull()).alias("anonymous"),
        count_rows_where(keyword.isNull() | (trim(keyword) == "")).alias(
            "empty_keywords"
        ),
        (F.sum("count") - F.count("*")).alias("repeats"),
        count_rows_where(searched_at.isNull()).alias("untimed"),
        when(F.count(day) > 0, count_rows_where(searched_at.cast("date") < day)).alias(
            "late"
        ),
    )


def arrival_delays(log_df: DataFrame) -> DataFrame:
    """Count timestamped searches by arrival delay in days. A negative delay indicates clock skew.

    ``captured`` is the share of these searches that a stream would count with that much allowed
    lateness. There is only one row per delay in days, so the unpartitioned windows stay small.
    """
    delay = F.col("delay_days")
    searches = F.col("searches")
    histogram_df = (
        with_date_column(log_df, "day", parse_date_key(F.col("folder")))
        .groupBy(datediff("day", F.col("searched_at").cast("date")).alias("delay_days"))
        .agg(F.count("*").alias("searches"))
        .filter(delay.isNotNull())
    )
    on_time = null_to_zero(
        F.sum(when(delay >= 0, searches)).over(Window.orderBy(delay))
    )
    return histogram_df.withColumn(
        "captured", on_time / F.sum(searches).over(Window.partitionBy())
    )


def counts_with_user_position(log_df: DataFrame) -> DataFrame:
    """Return monthly keyword counts with ``user_position``, the rank by descending user ID."""
    counts_df = materialize(keyword_counts(with_month(log_df), MONTH_USER_KEYS))
    users_df = counts_df.select(*MONTH_USER_KEYS).distinct()
    ranked_df = with_running_totals(
        users_df,
        [desc_nulls_last("user_id")],
        {"user_position": lit(1)},
        within=["month"],
    )
    # A struct join key is null-safe, so rows with a null user_id still match.
    join_key = struct(*MONTH_USER_KEYS)
    position_lookup = Lookup(
        ranked_df.select(join_key.alias("user"), "user_position"), "user"
    )
    return position_lookup.attach(counts_df, join_key, stored=True)


def monthly_top_keywords(log_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each user's top keywords per month, with their share of searches and a tie flag."""
    counts_df = materialize(keyword_counts(with_month(log_df), MONTH_USER_KEYS))
    totals_df = counts_df.groupBy(*MONTH_USER_KEYS).agg(
        F.sum("TotalSearch").alias("all_searches")
    )
    # Union in the user's total as a row that sorts first, so one window computes both share and
    # ties. Keep one more row to detect a tie at the last rank.
    ranked_df = top_n_per_group(
        counts_df.unionByName(totals_df, allowMissingColumns=True),
        MONTH_USER_KEYS,
        [desc_nulls_last("all_searches"), *keyword_rank_order()],
        top_n + 2,
    )
    window = Window.partitionBy(*MONTH_USER_KEYS).orderBy("place")
    count = F.col("TotalSearch")
    is_tied = any_of(
        count.eqNullSafe(shift(count).over(window)) for shift in (lag, lead)
    )
    return ranked_df.select(
        *MONTH_USER_KEYS,
        (F.col("place") - 1).alias("place"),
        "keyword",
        "TotalSearch",
        (count / F.max("all_searches").over(window)).alias("share"),
        is_tied.alias("tied"),
    ).filter(F.col("place").between(1, top_n))


def top_keyword_confidence(log_df: DataFrame) -> DataFrame:
    """Count signed-in users per month whose top keyword is a tie, a single search or a clear win."""
    counts_df = keyword_counts(filter_signed_in(with_month(log_df)), MONTH_USER_KEYS)
    count = F.col("TotalSearch")
    top_two_df = (
        top_n_per_group(counts_df, MONTH_USER_KEYS, keyword_rank_order(), 2)
        .groupBy(*MONTH_USER_KEYS)
        .agg(
            F.max(count).alias("first"),
            F.max(when(F.col("place") == 2, count)).alias("second"),
        )
    )
    first_count = F.col("first")
    second_count = null_to_zero("second")
    return top_two_df.groupBy("month").agg(
        F.count("*").alias("users"),
        count_if(first_count == second_count).alias("tied"),
        count_if((first_count == 1) & (second_count == 0)).alias("single_search"),
        count_if((first_count > 1) & (first_count > second_count)).alias("clear"),
    )


def keyword_spikes(
    log_df: DataFrame, factor: float = 3, baseline_days: int = 7
) -> DataFrame:
    """Find days when a keyword's user count is at least ``factor`` times its trailing average.

    Counts are of distinct signed-in users, and a day without any counts as 0. A single user after
    an empty baseline window is therefore a spike, with ``usual_users`` 0. The first
    ``baseline_days`` days of the log lack a full window, so they only contribute to baselines.
    """
    dated_df = with_date_column(
        clean_keywords(filter_signed_in(log_df)),
        "Date",
        parse_date_key(F.col("folder")),
    )
    daily_df, metrics = materialize_with_metrics(
        dated_df.filter(F.col("Date").isNotNull())
        .groupBy("keyword", "Date")
        .agg(count_distinct("user_id").alias("users")),
        first_day=F.min("Date"),
    )
    keyword_window = Window.partitionBy("keyword").orderBy(unix_date("Date"))
    baseline_window = keyword_window.rangeBetween(-baseline_days, -1)
    users = F.col("users")
    baseline_total = F.col("before")
    return (
        daily_df.withColumn("before", null_to_zero(F.sum(users).over(baseline_window)))
        .filter(F.col("Date") >= lit(metrics["first_day"]).cast("date") + baseline_days)
        .filter(users * baseline_days >= baseline_total * factor)
        .select(
            "keyword",
            "Date",
            "users",
            (baseline_total / baseline_days).alias("usual_users"),
        )
    )


def trending_keywords(
    previous_df: DataFrame, current_df: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the keywords that gained or lost the most distinct users between two periods."""
    searches_df = clean_keywords(
        filter_signed_in(union_periods(previous_df, current_df))
    )
    is_current = F.col("is_current")
    gain = F.col("gain")
    changes_df = (
        searches_df.select("keyword", "user_id", "is_current")
        .distinct()
        .groupBy("keyword")
        .agg(
            count_if(~is_current).alias("previous_users"),
            count_if(is_current).alias("current_users"),
        )
        .withColumn("gain", F.col("current_users") - F.col("previous_users"))
        .filter(gain != 0)
        .withColumn("direction", when(gain > 0, "up").otherwise("down"))
    )
    top_df = top_n_per_group(
        changes_df, ["direction"], [F.abs(gain).desc(), "keyword"], top_n
    )
    return top_df.select(
        "direction", "place", "keyword", "previous_users", "current_users", "gain"
    )


def reformulations(log_df: DataFrame, min_users: int = 2) -> DataFrame:
    """Return keyword-to-next-keyword transitions made by at least ``min_users`` users.

    ``share`` is the pair's fraction of all transitions from that keyword.
    """
    pairs_df = materialize(
        keyword_transitions(filter_timestamped_searches(log_df))
        .groupBy("keyword", "next_keyword")
        .agg(F.count("*").alias("steps"), count_distinct("user_id").alias("users"))
    )
    total_lookup = Lookup(
        pairs_df.groupBy("keyword").agg(F.sum("steps").alias("leaving")), "keyword"
    )
    return (
        total_lookup.attach(pairs_df.filter(F.col("users") >= min_users), stored=True)
        .withColumn("share", F.col("steps") / F.col("leaving"))
        .drop("leaving")
    )


def related_keywords(
    log_df: DataFrame, top_n: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return the most similar keywords for each keyword, ranked by user overlap."""
    return find_similar_keywords(
        distinct_user_keywords(log_df), top_n, min_shared
    ).drop("audience")


def find_load_rejects(
    comparison_df: DataFrame,
    labels: Sequence[str] = PERIOD_LABELS,
    max_length: int = 255,
) -> DataFrame:
    """Find users in a keyword comparison that do not fit a unique INT ID and VARCHAR keywords."""
    user_id = F.col("user_id")
    numeric_id = F.col("number")
    is_too_long = any_of(
        length(trim(col)) > max_length for col in top_keyword_columns(labels)
    )
    # IDs that cast to the same integer differ only in leading zeros, so partitions stay small.
    # Each invalid ID gets its own partition.
    id_window = Window.partitionBy(coalesce(numeric_id.cast("string"), user_id))
    return (
        filter_signed_in(comparison_df)
        .withColumn(
            "number", when(user_id.rlike(r"\A[0-9]+\z"), user_id.try_cast("int"))
        )
        .select(
            "user_id",
            numeric_id.isNull().alias("bad_id"),
            (F.count("*").over(id_window) > 1).alias("id_clash"),
            coalesce(is_too_long, lit(False)).alias("long_keyword"),
        )
        .filter(F.col("bad_id") | F.col("id_clash") | F.col("long_keyword"))
    )
