"""Audience reports: segments, rankings and content types. All reports expect validated views."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from watchmill.domain import DEFAULT_RULES, DateRange, ViewingRules, type_column_name
from watchmill.functions.dates import (
    MAX_DAYS_IN_MONTH,
    count_distinct_days,
    month_label,
)
from watchmill.functions.expressions import add_ignoring_nulls, null_to_zero
from watchmill.operators.lookup import Lookup
from watchmill.operators.ranking import with_running_totals, top_n_per_group
from watchmill.operators.search import compare_periods
from watchmill.operators.viewing import (
    contract_profiles,
    pivot_duration,
    duration_aggs_by_type,
)
from watchmill.workspace import materialize


def segment_sizes(
    views: DataFrame, span: int | None = None, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Count contracts by most-watched type, taste and activity level; ``ALL`` marks a subtotal.

    Contracts are aggregated first, so the cube only runs over a few hundred rows.
    """
    dimensions = ["MostWatch", "Taste", "Active"]
    watch_time = add_ignoring_nulls(*map(col, rules.total_columns))
    segments = (
        contract_profiles(views, span=span, rules=rules)
        .fillna({"MostWatch": "None"})
        .groupBy(*dimensions)
        .agg(count("*").alias("contracts"), F.sum(watch_time).alias("duration"))
    )
    with_subtotals = segments.cube(*dimensions).agg(
        F.sum("contracts").alias("contracts"), F.sum("duration").alias("duration")
    )
    total_contracts = F.max("contracts").over(Window.partitionBy())
    return with_subtotals.fillna("ALL", dimensions).withColumn(
        "share", col("contracts") / total_contracts
    )


def daily_audience(views: DataFrame, rules: ViewingRules = DEFAULT_RULES) -> DataFrame:
    """Compute daily contracts, watch time, audience share and week-over-week change per type."""
    seen_cols = {name: type_column_name("Seen", name) for name in rules.types}
    total_cols = dict(zip(rules.types, rules.total_columns))
    per_contract = views.groupBy("Date", "Contract").agg(
        *duration_aggs_by_type(rules),
        *(
            bool_or(col("Type") == name).alias(column)
            for name, column in seen_cols.items()
        ),
    )
    type_aggs = [
        struct(
            lit(name).alias("Type"),
            count_if(seen_cols[name]).alias("contracts"),
            F.sum(total_cols[name]).alias("duration"),
        )
        for name in rules.types
    ]
    prior_week_window = (
        Window.partitionBy("Type").orderBy(unix_date("Date")).rangeBetween(-7, -7)
    )
    contracts = col("contracts")
    return (
        per_contract.groupBy("Date")
        .agg(count("*").alias("audience"), array(*type_aggs).alias("types"))
        .select("Date", inline("types"), "audience")
        .filter(contracts > 0)
        .withColumn("reach", contracts / col("audience"))
        .withColumn("week_change", contracts - F.max(contracts).over(prior_week_window))
        .drop("audience")
    )


def compare_months(
    previous_views: DataFrame,
    current_views: DataFrame,
    labels: Sequence[str],
    rules: ViewingRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each contract's most-watched type and activity level between two months."""
    previous_profiles, current_profiles = (
        contract_profiles(views, span=MAX_DAYS_IN_MONTH, rules=rules)
        for views in (previous_views, current_views)
    )
    most_watched_cols = [col(f"{label}_MostWatch") for label in labels]
    activity_cols = [col(f"{label}_Active") for label in labels]
    trend = (
        when(activity_cols[0].isNull(), "new")
        .when(activity_cols[1].isNull(), "lost")
        .when(most_watched_cols[0].eqNullSafe(most_watched_cols[1]), "same")
        .otherwise("changed")
    )
    comparison = compare_periods(
        previous_profiles, current_profiles, labels, key="Contract"
    )
    return comparison.select(
        "Contract", *most_watched_cols, *activity_cols, trend.alias("trend")
    )


def top_viewers(views: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` contracts by watch time for each month and content type."""
    monthly_totals = views.groupBy(
        month_label(col("Date")).alias("month"), "Type", "Contract"
    ).agg(
        F.sum("TotalDuration").alias("duration"),
        count_distinct_days(col("Date"), MAX_DAYS_IN_MONTH).alias("ActiveDays"),
    )
    non_null_df = monthly_totals.filter(col("duration").isNotNull())
    ranked_df = top_n_per_group(
        non_null_df, ["month", "Type"], [desc("duration"), "Contract"], top_n
    )
    return ranked_df.select(
        "month", "Type", "place", "Contract", "duration", "ActiveDays"
    )


def watch_time_tiers(views: DataFrame) -> DataFrame:
    """Compute each contract's exact rank and decile by watch time.

    Ranks are computed on a histogram of totals, which has far fewer rows than there are contracts.
    """
    totals = (
        views.filter(col("TotalDuration").isNotNull())
        .groupBy("Contract")
        .agg(F.sum("TotalDuration").alias("duration"))
    )
    totals = materialize(totals)
    histogram = totals.groupBy("duration").agg(count("*").alias("tied"))
    cumulative_df = with_running_totals(
        histogram, [desc("duration")], {"ranked": col("tied")}
    )
    contracts_above = col("ranked") - col("tied")
    total_contracts = col("ranked_overall")
    tiers = cumulative_df.select(
        "duration",
        (contracts_above + 1).alias("place"),
        (floor(contracts_above * 10 / total_contracts) + 1).cast("int").alias("decile"),
        ((total_contracts - col("ranked")) / total_contracts).alias("share_below"),
    )
    return Lookup(tiers, "duration").attach(totals, stored=True)


def type_affinity(views: DataFrame, rules: ViewingRules = DEFAULT_RULES) -> DataFrame:
    """Compute confidence and lift for content type pairs from one row of co-occurrence counts."""
    has_watched = {
        name: col(type_column_name("Total", name)).isNotNull() for name in rules.types
    }

    def pair_column_name(type_a: str, type_b: str) -> str:
        return "watch_{}_{}".format(*sorted(map(rules.types.index, (type_a, type_b))))

    def build_pair_struct(type_a: str, type_b: str) -> Column:
        return struct(
            lit(type_a).alias("type_a"),
            lit(type_b).alias("type_b"),
            col(pair_column_name(type_a, type_b)).alias("contracts"),
            col(pair_column_name(type_a, type_a)).alias("watch_a"),
            col(pair_column_name(type_b, type_b)).alias("watch_b"),
        )

    pair_counts = pivot_duration(
        views.filter(col("TotalDuration").isNotNull()), rules=rules
    ).agg(
        count("*").alias("watch_any"),
        *(
            count_if(has_watched[type_a] & has_watched[type_b]).alias(
                pair_column_name(type_a, type_b)
            )
            for type_a, type_b in combinations_with_replacement(rules.types, 2)
        ),
    )
    pairs = array(*(build_pair_struct(*pair) for pair in permutations(rules.types, 2)))
    return (
        pair_counts.select(inline(pairs), "watch_any")
        .filter(col("contracts") > 0)
        .withColumn("confidence", col("contracts") / col("watch_a"))
        .withColumn("lift", col("confidence") / (col("watch_b") / col("watch_any")))
        .drop("watch_a", "watch_b", "watch_any")
    )


def duplicate_export_impact(
    views: DataFrame, date_range: DateRange, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare profiles before and after deduplication for contracts with duplicate exports.

    ``views`` must be the whole log, including ``_id``. A duplicate has the same id, contract, type
    and duration as a view on the same or an earlier day; views with a null id are never duplicates.
    ``resent_records`` and ``resent_duration`` cover duplicates where either the duplicate or its
    original falls in ``date_range``. The ``Sent`` columns profile that range as exported. The
    ``Once`` columns profile only the original records in the range, and are null if there are none.
    """
    in_range = col("Date").between(date_range.start, date_range.end)

    def build_profiles(df: DataFrame) -> DataFrame:
        profiles = contract_profiles(
            df.filter(in_range), span=date_range.length, rules=rules
        )
        return profiles.select("Contract", "MostWatch", "Active")

    has_id = col("_id").isNotNull()
    originals = materialize(
        views.filter(has_id)
        .groupBy("_id", "Contract", "Type", "TotalDuration")
        .agg(
            F.min("Date").alias("Date"),
            count("*").alias("copies"),
            count_if(in_range).alias("copies_in_days"),
        )
        .filter(col("copies_in_days") > 0)
        .drop("_id")
    )
    duplicate_count = when(in_range, col("copies") - 1).otherwise(col("copies_in_days"))
    duplicate_stats = (
        originals.filter(duplicate_count > 0)
        .groupBy("Contract")
        .agg(
            F.sum(duplicate_count).alias("resent_records"),
            null_to_zero(F.sum(duplicate_count * col("TotalDuration"))).alias(
                "resent_duration"
            ),
        )
    )
    deduped_df = originals.unionByName(views.filter(~has_id), allowMissingColumns=True)
    comparison = compare_periods(
        build_profiles(views),
        build_profiles(deduped_df),
        ("Sent", "Once"),
        key="Contract",
    )
    return duplicate_stats.join(comparison, "Contract").select(
        *duplicate_stats.columns,
        "Sent_MostWatch",
        "Once_MostWatch",
        "Sent_Active",
        "Once_Active",
    )
