"""Compute each user's top keyword per period from raw searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from watchmill.domain import PERIOD_LABELS, Period
from watchmill.errors import ConfigurationError
from watchmill.operators.ranking import first_per_group

USER_KEYS = ("user_id",)
MONTH_USER_KEYS = ("month", "user_id")


def filter_period(search_log: DataFrame, period: Period) -> DataFrame:
    """Keep the searches whose source folder belongs to ``period``."""
    return search_log.filter(col("folder").startswith(period.prefix))


def with_month(search_log: DataFrame) -> DataFrame:
    """Add ``month`` from the folder name's six-digit prefix, dropping rows without one."""
    folder = col("folder")
    return search_log.filter(folder.rlike(r"\A[0-9]{6}")).withColumn(
        "month", folder.substr(1, 6)
    )


def filter_signed_in(searches: DataFrame) -> DataFrame:
    return searches.filter(col("user_id").isNotNull())


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces, but no other whitespace, from string columns."""
    return df.withColumns({name: trim(name) for name in columns})


def clean_keywords(df: DataFrame) -> DataFrame:
    """Trim ``keyword`` and drop rows where it is null or empty."""
    return trim_columns(df, ["keyword"]).filter(col("keyword") != "")


def distinct_keywords(df: DataFrame) -> DataFrame:
    """Return the distinct trimmed, non-empty keywords."""
    return clean_keywords(df).select("keyword").distinct()


def distinct_user_keywords(searches: DataFrame) -> DataFrame:
    """Return the distinct pairs of signed-in user and trimmed, non-empty keyword."""
    return (
        clean_keywords(filter_signed_in(searches))
        .select("user_id", "keyword")
        .distinct()
    )


def keyword_counts(
    searches: DataFrame, group_by: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Count searches per user and raw keyword as ``TotalSearch``, including null keys."""
    return searches.groupBy(*group_by, "keyword").agg(F.count("*").alias("TotalSearch"))


def keyword_rank_order() -> list[Column]:
    """Return the keyword sort order: count descending, then byte order with nulls last."""
    return [desc("TotalSearch"), asc_nulls_last("keyword")]


def top_keyword_value(value: Column | str, count_col: str = "TotalSearch") -> Column:
    """Aggregate to the ``value`` of the top-ranked keyword, ignoring rows with a zero count."""
    count = col(count_col)
    keyword = col("keyword")
    return min_by(value, when(count > 0, struct(-count, keyword.isNull(), keyword)))


def top_keyword_counts(
    counts: DataFrame, group_by: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Keep each user's top-ranked row of :func:`keyword_counts`."""
    return first_per_group(counts, group_by, keyword_rank_order())


def top_keyword_per_user(
    searches: DataFrame, group_by: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Return each user's most frequent raw keyword, which may be null, as ``Most_Search``."""
    top_keywords = top_keyword_counts(keyword_counts(searches, group_by), group_by)
    return top_keywords.select(*group_by, col("keyword").alias("Most_Search"))


def prefix_columns(df: DataFrame, label: str, key: str = "user_id") -> DataFrame:
    """Prefix every column except the key with a period's label."""
    renames = {name: f"{label}_{name}" for name in df.columns if name != key}
    return df.withColumnsRenamed(renames)


def compare_periods(
    previous: DataFrame,
    current: DataFrame,
    labels: Sequence[str] = PERIOD_LABELS,
    key: str = "user_id",
) -> DataFrame:
    """Full outer join two periods' tables, each of which has one row per key.

    Anonymous searches do not belong to a single user, so null keys are not matched and produce a
    separate row for each period.
    """
    previous_label, current_label = labels
    if previous_label == current_label:
        raise ConfigurationError(f"Both periods have the label {previous_label!r}")
    return prefix_columns(previous, previous_label, key).join(
        prefix_columns(current, current_label, key), key, "full"
    )


def union_periods(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Union two periods' rows, adding an ``is_current`` flag to distinguish them."""
    return previous.withColumn("is_current", lit(False)).unionByName(
        current.withColumn("is_current", lit(True))
    )


def top_keyword_comparison(
    previous: DataFrame, current: DataFrame, labels: Sequence[str] = PERIOD_LABELS
) -> DataFrame:
    """Compare the top keywords of two periods' searches.

    Both rankings are already partitioned and sorted by user, so the join adds no shuffle.
    """
    return compare_periods(
        top_keyword_per_user(previous), top_keyword_per_user(current), labels
    )


def top_keyword_columns(labels: Sequence[str] = PERIOD_LABELS) -> list[str]:
    return [f"{label}_Most_Search" for label in labels]


def comparison_schema(labels: Sequence[str] = PERIOD_LABELS) -> str:
    """Return the DDL schema of an exported comparison. Ids are strings to keep leading zeros."""
    return ", ".join(
        f"`{name}` string" for name in ["user_id", *top_keyword_columns(labels)]
    )


def vocabulary(
    comparison: DataFrame, labels: Sequence[str] = PERIOD_LABELS
) -> DataFrame:
    """Return a comparison's distinct raw top keywords for the given periods, including null."""
    top_keywords = explode(array(*top_keyword_columns(labels)))
    return comparison.select(top_keywords.alias("keyword")).distinct()
