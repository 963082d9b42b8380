"""Contract activity reports: viewing patterns, retention and outlier days.

Views are first reduced to at most one row per contract and day. A window partitioned by contract
is therefore bounded by the number of calendar days, and an unpartitioned window only processes
one row per day or week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    median,
    sequence,
    stack,
    struct,
    trunc,
    try_element_at,
    when,
)

from watchmill.domain import DEFAULT_RULES, ViewingRules
from watchmill.functions.dates import count_distinct_days
from watchmill.functions.expressions import null_to_zero
from watchmill.operators.viewing import (
    distinct_contract_days,
    flatten_envelope,
    has_valid_contract,
    has_known_app,
    with_file_date,
)
from watchmill.session import get_shuffle_partitions
from watchmill.workspace import materialize_with_metrics

_IDS_PER_TASK = 1_000_000


def _fill_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Forward-fill gaps between dates, flagging the generated rows as ``missing``."""
    fill_end = coalesce(lead("Date").over(Window.orderBy("Date")) - 1, col("Date"))
    return (
        daily_df.withColumn("until", fill_end)
        .withColumn("day", explode(sequence("Date", "until")))
        .withColumns({"Date": col("day"), "missing": col("day") != col("Date")})
        .drop("until", "day")
    )


def audit_days(log_df: DataFrame, rules: ViewingRules = DEFAULT_RULES) -> DataFrame:
    """Audit a raw log by calendar day, flagging missing files and counting invalid records."""
    is_valid = has_valid_contract(rules) & has_known_app(rules)
    duration = col("TotalDuration")
    count_exprs = {
        "records": count("*"),
        "bad_contract": count_if(~has_valid_contract(rules)),
        "unknown_app": count_if(has_valid_contract(rules) & ~has_known_app(rules)),
        "valid_records": count_if(is_valid),
        "odd_duration": count_if(is_valid & (duration.isNull() | (duration < 0))),
        "ids": count("_id"),
    }
    file_counts, metrics = materialize_with_metrics(
        flatten_envelope(log_df, keep=["file_name", "_id"])
        .groupBy("file_name")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items())),
        ids=null_to_zero(F.sum("ids")),
    )
    audit_df = (
        file_counts.join(
            _count_distinct_ids(log_df, metrics["ids"]), "file_name", "left"
        )
        .withColumn("repeated_ids", col("ids") - null_to_zero("distinct_ids"))
        .drop("ids", "distinct_ids")
    )
    count_cols = audit_df.drop("file_name").columns
    daily_df = (
        with_file_date(audit_df)
        .filter(col("Date").isNotNull())
        .select("Date", *count_cols)
    )
    zero_filled = {
        name: when(col("missing"), 0).otherwise(col(name)) for name in count_cols
    }
    return _fill_missing_dates(daily_df).withColumns(zero_filled)


def _count_distinct_ids(log_df: DataFrame, ids: int) -> DataFrame:
    """Count ``distinct_ids`` per file, using enough partitions to bound the ids held per task.

    Nearly all ids are unique, so repartition before deduplicating to limit per-task memory.
    """
    num_partitions = max(
        get_shuffle_partitions(log_df.sparkSession), ids // _IDS_PER_TASK + 1
    )
    return (
        log_df.select("file_name", "_id")
        .dropna()
        .repartition(num_partitions, "file_name", "_id")
        .distinct()
        .groupBy("file_name")
        .agg(count("*").alias("distinct_ids"))
    )


def rolling_active_counts(
    views: DataFrame, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact rolling counts of daily, weekly, monthly and highly active contracts per day.

    To avoid exploding each active day into the 30 windows that contain it, emit +1/-1 deltas on
    the dates a contract enters or leaves a count, then take their cumulative sums.
    """
    # Metric name -> (window length in days, minimum active days within the window).
    metric_specs = {
        "active_1d": (1, 1),
        "active_7d": (7, 1),
        "active_30d": (30, 1),
        "high_30d": (30, rules.active_threshold + 1),
    }
    contract_window = Window.partitionBy("Contract").orderBy("Date")
    date_col = col("Date")

    def interval_end(name: str, window_days: int, min_active_days: int) -> Column:
        """Return the exclusive end date of an active day's qualifying interval, or null if none."""
        expiry = lag("Date", min_active_days - 1).over(contract_window) + window_days
        return when(expiry > date_col, least(expiry, col("next_day"))).alias(name)

    intervals = (
        distinct_contract_days(views)
        .withColumn("next_day", lead("Date").over(contract_window))
        .select(
            "Date", *(interval_end(name, *spec) for name, spec in metric_specs.items())
        )
        .unpivot("Date", list(metric_specs), "name", "until")
        .filter(col("until").isNotNull())
    )
    deltas = stack(lit(2), "Date", lit(1), "until", lit(-1)).alias("Date", "change")
    delta_aggs = (
        F.sum(when(col("name") == name, col("change"))).alias(name)
        for name in metric_specs
    )
    daily_deltas = intervals.select("name", deltas).groupBy("Date").agg(*delta_aggs)
    running_counts = daily_deltas.select(
        "Date",
        *(
            null_to_zero(F.sum(name).over(Window.orderBy("Date"))).alias(name)
            for name in metric_specs
        ),
    )
    last_day = F.max(when(col("active_1d") > 0, date_col)).over(Window.partitionBy())
    filled_df = _fill_missing_dates(running_counts.withColumn("last_day", last_day))
    return filled_df.filter(date_col <= col("last_day")).select("Date", *metric_specs)


def weekly_retention(views: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new contracts through the log's last week."""
    active_counts = (
        distinct_contract_days(views)
        .select("Contract", trunc("Date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("Contract")))
        .groupBy("cohort_week", "week")
        .count()
    )
    cohorts = active_counts.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("week", "count"))).alias("active_in"),
        F.max("week").alias("last_week"),
    )
    return (
        cohorts.withColumn("last_week", F.max("last_week").over(Window.partitionBy()))
        .withColumn(
            "week",
            explode(sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))),
        )
        .select(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
            try_element_at("active_in", "cohort_week").alias("cohort_size"),
            null_to_zero(try_element_at("active_in", "week")).alias("retained"),
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def activity_streaks(views: DataFrame) -> DataFrame:
    """Compute each contract's active days, longest streak, longest gap and days since last seen."""
    contract_window = Window.partitionBy("Contract").orderBy("Date")
    gap_days = datediff("Date", lag("Date").over(contract_window)) - 1
    streak_start = when(col("pause") == 0, None).otherwise(col("Date"))
    streak_stats = (
        distinct_contract_days(views)
        .withColumn("pause", gap_days)
        .withColumn(
            "streak", datediff("Date", F.max(streak_start).over(contract_window)) + 1
        )
        .groupBy("Contract")
        .agg(
            count("*").alias("ActiveDays"),
            F.min("Date").alias("first_day"),
            F.max("Date").alias("last_day"),
            F.max("streak").alias("longest_streak"),
            null_to_zero(F.max("pause")).alias("longest_pause"),
        )
    )
    streak_stats, metrics = materialize_with_metrics(
        streak_stats, last_day=F.max("last_day")
    )
    log_end = lit(metrics["last_day"]).cast("date")
    return streak_stats.withColumn("idle_days", datediff(log_end, "last_day"))


def threshold_sweep(views: DataFrame, span: int) -> DataFrame:
    """Compute the High/Low activity split at each threshold from 0 to ``span``.

    ``views`` must fall within ``span`` consecutive days.
    """
    per_contract = views.groupBy("Contract").agg(
        count_distinct_days(col("Date"), span).alias("days"),
        lit(1).alias("contracts"),
        F.sum("TotalDuration").alias("duration"),
    )
    thresholds = views.sparkSession.range(span + 1, numPartitions=1).toDF("days")
    histogram = (
        per_contract.unionByName(thresholds, allowMissingColumns=True)
        .groupBy("days")
        .agg(F.sum("contracts").alias("contracts"), F.sum("duration").alias("duration"))
    )
    high_window = Window.orderBy("days").rowsBetween(1, Window.unboundedFollowing)
    low_window = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return histogram.select(
        col("days").cast("int").alias("threshold"),
        null_to_zero(F.sum("contracts").over(high_window)).alias("high_contracts"),
        null_to_zero(F.sum("contracts").over(low_window)).alias("low_contracts"),
        null_to_zero(F.sum("duration").over(high_window)).alias("high_duration"),
    )


def outlier_days(
    views: DataFrame, mad_threshold: float = 10, min_days: int = 5
) -> DataFrame:
    """Find days with unusually high watch time, using the median absolute deviation (MAD).

    A day is an outlier if it exceeds the contract's median by more than ``mad_threshold`` MADs.
    """
    daily_totals = (
        views.filter(col("TotalDuration").isNotNull())
        .groupBy("Contract", "Date")
        .agg(F.sum("TotalDuration").alias("duration"))
    )
    contract_window = Window.partitionBy("Contract")
    residual = col("duration") - col("median_duration")
    return (
        daily_totals.withColumn("days", count("*").over(contract_window))
        .withColumn("median_duration", median("duration").over(contract_window))
        .filter(col("days") >= min_days)
        .withColumn("deviation", median(F.abs(residual)).over(contract_window))
        .filter((col("deviation") > 0) & (residual > col("deviation") * mad_threshold))
        .drop("days")
    )
