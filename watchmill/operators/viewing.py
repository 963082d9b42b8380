"""Transformations that aggregate raw viewing records into one profile per contract."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    explode,
    getbit,
    greatest,
    lit,
    sequence,
    shiftright,
    unix_date,
    when,
)

from watchmill.domain import DEFAULT_RULES, DateRange, ViewingRules, type_column_name
from watchmill.functions.dates import (
    day_file_name,
    count_distinct_days,
    parse_file_date_key,
    with_date_column,
)
from watchmill.functions.expressions import bitmask_agg, first_match

CONTRACT_KEYS = ("Contract",)


def filter_files_by_date(raw_log: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter a raw log to a date range by file name, so the predicate is pushed to the scan."""
    return raw_log.filter(
        col("file_name").between(
            day_file_name(date_range.start), day_file_name(date_range.end)
        )
    )


def flatten_envelope(raw_log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``_source`` struct into columns, dropping all other columns except ``keep``."""
    return raw_log.select(*keep, "_source.*")


def with_file_date(records: DataFrame) -> DataFrame:
    """Add ``Date``, parsed from ``file_name``; it is null if the name is not a valid date."""
    return with_date_column(records, "Date", parse_file_date_key(col("file_name")))


def has_valid_contract(rules: ViewingRules = DEFAULT_RULES) -> Column:
    contract = col("Contract")
    return contract.isNotNull() & ~contract.isin(*rules.placeholder_contracts)


def has_known_app(rules: ViewingRules = DEFAULT_RULES) -> Column:
    app = col("AppName")
    return app.isNotNull() & app.isin(*rules.app_types)


def drop_invalid_contracts(
    records: DataFrame, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Drop records whose contract is null or a placeholder."""
    return records.filter(has_valid_contract(rules))


def map_content_type(
    records: DataFrame, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``Type`` by exact match on the app code; unknown codes map to null."""
    app = col("AppName")
    cases = (
        (app == code, content_type) for code, content_type in rules.app_types.items()
    )
    return records.withColumn("Type", first_match(cases))


def drop_unmapped_types(
    records: DataFrame, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Drop records without a content type, filtering on the app code for predicate pushdown."""
    return records.filter(has_known_app(rules))


def filter_profile_records(
    records: DataFrame, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Filter flattened records to those with a valid contract and known app, and add ``Type``."""
    valid_records = drop_unmapped_types(drop_invalid_contracts(records, rules), rules)
    return map_content_type(valid_records, rules)


def extract_valid_views(
    raw_log: DataFrame, rules: ViewingRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract valid views from a raw log: ``Contract``, ``Type``, ``TotalDuration``, ``Date``."""
    records = filter_profile_records(
        flatten_envelope(raw_log, keep=["file_name", *keep]), rules
    )
    dated_records = with_file_date(records).filter(col("Date").isNotNull())
    return dated_records.select("Contract", "Type", "TotalDuration", "Date", *keep)


def duration_aggs_by_type(rules: ViewingRules = DEFAULT_RULES) -> list[Column]:
    """Build a watch time sum per content type. A type with no durations yields null, not 0."""
    type_col = col("Type")
    duration_col = col("TotalDuration")
    return [
        F.sum(when(type_col == content_type, duration_col)).alias(name)
        for content_type, name in zip(rules.types, rules.total_columns)
    ]


def pivot_duration(
    views: DataFrame,
    by: Sequence[str] = CONTRACT_KEYS,
    rules: ViewingRules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot watch time into one ``Total`` column per configured type, even if it has no views."""
    return views.groupBy(*by).agg(*duration_aggs_by_type(rules))


def count_active_days(
    views: DataFrame, by: Sequence[str] = CONTRACT_KEYS, span: int | None = None
) -> DataFrame:
    """Count distinct viewing days as ``ActiveDays``, including views with a null duration."""
    return views.groupBy(*by).agg(
        count_distinct_days(col("Date"), span).alias("ActiveDays")
    )


def distinct_contract_days(views: DataFrame) -> DataFrame:
    """Return the distinct ``Contract`` and ``Date`` pairs, partitioned by contract.

    Days are shuffled as bitmasks, 64 per row, and exploded back into rows only after
    repartitioning. Downstream windows and aggregations by contract need no further shuffle.
    """
    epoch_day = unix_date("Date")
    bitmasks = views.groupBy("Contract", shiftright(epoch_day, 6).alias("word")).agg(
        bitmask_agg(epoch_day.bitwiseAND(63)).alias("days")
    )
    return (
        bitmasks.repartition("Contract")
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit("days", "bit") == 1)
        .select(
            "Contract", date_from_unix_date(col("word") * 64 + col("bit")).alias("Date")
        )
    )


def totals_with_active_days(
    views: DataFrame,
    by: Sequence[str] = CONTRACT_KEYS,
    span: int | None = None,
    rules: ViewingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute watch time totals and ``ActiveDays`` in a single aggregation.

    Map-side partial aggregation reduces each group to one small buffer per task before the only
    shuffle, so even a contract with a third of the log causes no skew. ``span`` is the maximum
    number of calendar days that a group can cover, if known.
    """
    active_days = count_distinct_days(col("Date"), span).alias("ActiveDays")
    return views.groupBy(*by).agg(*duration_aggs_by_type(rules), active_days)


def roll_up_totals(
    totals: DataFrame,
    rules: ViewingRules = DEFAULT_RULES,
    by: Sequence[str] = CONTRACT_KEYS,
) -> DataFrame:
    """Sum partial totals and ``ActiveDays`` per group. A group's rows must cover disjoint days."""
    measures = [*rules.total_columns, "ActiveDays"]
    return totals.groupBy(*by).agg(*(F.sum(name).alias(name) for name in measures))


def most_watched_type(rules: ViewingRules = DEFAULT_RULES) -> Column:
    """Return the content type with the largest total, or null if all totals are null."""
    totals = {
        name: col(type_column_name("Total", name)) for name in rules.types_by_priority
    }
    max_total = reduce(greatest, totals.values())
    return first_match((total == max_total, name) for name, total in totals.items())


def watched_types(rules: ViewingRules = DEFAULT_RULES) -> Column:
    """Concatenate the types with a non-null total (even zero) alphabetically, using ``-``."""
    type_names = (
        when(col(total_column).isNotNull(), content_type)
        for content_type, total_column in zip(rules.types, rules.total_columns)
    )
    return concat_ws("-", *type_names)


def activity_level(rules: ViewingRules = DEFAULT_RULES) -> Column:
    """Return ``High`` if ``ActiveDays`` exceeds the threshold, otherwise ``Low``."""
    return when(col("ActiveDays") > rules.active_threshold, "High").otherwise("Low")


def with_profile_attributes(
    totals: DataFrame, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``MostWatch``, ``Taste`` and ``Active``, derived from the totals and ``ActiveDays``."""
    return totals.withColumns(
        {
            "MostWatch": most_watched_type(rules),
            "Taste": watched_types(rules),
            "Active": activity_level(rules),
        }
    )


def contract_profiles(
    views: DataFrame,
    by: Sequence[str] = CONTRACT_KEYS,
    span: int | None = None,
    rules: ViewingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build dashboard profiles: watch time per type, most watched type, taste, activity level."""
    totals = totals_with_active_days(views, by, span, rules)
    return with_profile_attributes(totals, rules).drop("ActiveDays")


def profile_schema(rules: ViewingRules = DEFAULT_RULES) -> str:
    """Return the DDL schema for tables that store contract profiles."""
    total_fields = ", ".join(f"`{name}` bigint" for name in rules.total_columns)
    return f"Contract string, {total_fields}, MostWatch string, Taste string, Active string"
