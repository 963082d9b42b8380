"""Aggregate daily viewing files into one profile per contract and publish the result."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from watchmill.domain import DEFAULT_RULES, DateRange, ViewingRules
from watchmill.errors import ConfigurationError, CorruptInputError
from watchmill.functions.dates import count_distinct_days
from watchmill.functions.expressions import null_to_zero
from watchmill.operators.deliveries import parse_day_lines
from watchmill.operators.viewing import (
    contract_profiles,
    with_profile_attributes,
    filter_files_by_date,
    has_valid_contract,
    has_known_app,
    map_content_type,
    duration_aggs_by_type,
    extract_valid_views,
)
from watchmill.sources.database import Database
from watchmill.sources.logs import scan_daily_lines
from watchmill.sources.text_files import write_csv
from watchmill.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

SUMMARY_TABLE = "customer_content_stats_summary"


@dataclass(frozen=True)
class SummaryRun:
    """The published ``profiles`` and the input line counts by outcome.

    Each line is ``kept`` for a profile, ``filtered`` out by contract or app code, or ``unusable``.
    """

    profiles: DataFrame
    kept: int
    filtered: int
    unusable: int


def build_profiles(
    raw_log: DataFrame, date_range: DateRange, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Build a profile for each contract with views in ``date_range``, in one scan and shuffle."""
    return contract_profiles(
        extract_valid_views(filter_files_by_date(raw_log, date_range), rules),
        span=date_range.length,
        rules=rules,
    )


def aggregate_line_outcomes(
    parsed_lines: DataFrame, span: int | None, rules: ViewingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate all parsed lines in a single pass, tagging each group with its ``outcome``.

    Kept lines are summed per contract and filtered lines collapse into a single row. Unusable
    lines are grouped only with their duplicates, which preserves their raw text in ``fault``.
    """
    is_usable = col("status") == "ok"
    is_kept = is_usable & has_valid_contract(rules) & has_known_app(rules)
    error_details = struct("file_name", "line", col("status").alias("reason"))
    with_outcome = map_content_type(parsed_lines, rules).select(
        when(is_kept, "kept")
        .when(is_usable, "filtered")
        .otherwise("unusable")
        .alias("outcome"),
        when(~is_usable, error_details).alias("fault"),
        *(when(is_kept, col(name)).alias(name) for name in ("Contract", "Type")),
        "TotalDuration",
        "Date",
    )
    return with_outcome.groupBy("outcome", "fault", "Contract").agg(
        *duration_aggs_by_type(rules),
        count_distinct_days(col("Date"), span).alias("ActiveDays"),
        count("*").alias("lines"),
    )


def run_content_summary(
    spark: SparkSession,
    start: date | None,
    end: date | None,
    input_folder: str,
    output_folder: str,
    database: Database,
    table: str = SUMMARY_TABLE,
    skip_missing: bool = False,
    single_file: bool = False,
    rules: ViewingRules = DEFAULT_RULES,
    duration_type: str = "bigint",
    quarantine_folder: str | None = None,
) -> SummaryRun:
    """Build contract profiles from a range of daily files, export them as CSV and publish them.

    Without ``start`` and ``end`` the whole folder is read. Durations are summed as
    ``duration_type``, which must be ``double`` or a decimal type for fractional values.

    Unusable lines overwrite ``quarantine_folder``, with their file name, raw text, reason and
    duplicate count (``lines``). If that folder is not set, they fail the job before it publishes.
    The database connection is checked first, so bad credentials fail fast without a log scan.
    """
    if (start is None) != (end is None):
        raise ConfigurationError("Give both the first and the last day, or neither")
    date_range = DateRange(start, end) if start else None
    database.check()
    lines = scan_daily_lines(spark, input_folder, date_range, skip_missing)
    outcome = col("outcome")
    aggregated, line_counts = materialize_with_metrics(
        aggregate_line_outcomes(
            parse_day_lines(lines, duration_type),
            date_range.length if date_range else None,
            rules,
        ),
        **{
            name: null_to_zero(F.sum(when(outcome == name, col("lines"))))
            for name in ("kept", "filtered", "unusable")
        },
    )
    logger.info("The lines of %s: %s", input_folder, line_counts)

    bad_records = aggregated.filter(outcome == "unusable")
    if quarantine_folder is not None:
        bad_records.select("fault.*", "lines").write.parquet(
            quarantine_folder, mode="overwrite"
        )
    elif line_counts["unusable"]:
        file_name, reason = bad_records.select(
            "fault.file_name", "fault.reason"
        ).first()
        raise CorruptInputError(
            f"{line_counts['unusable']} lines cannot be used, such as one in {file_name} ({reason}). "
            "Choose another duration type or a quarantine folder."
        )

    totals = aggregated.filter(outcome == "kept").drop("outcome", "fault", "lines")
    profiles = with_profile_attributes(totals, rules).drop("ActiveDays")
    write_csv(profiles, output_folder, single_file)
    database.replace(table, profiles)
    return SummaryRun(profiles, **line_counts)


def refresh_summary_table(
    raw_log: DataFrame,
    date_range: DateRange,
    database: Database,
    table: str = SUMMARY_TABLE,
    rules: ViewingRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the dashboard table with the log's profiles for ``date_range`` and read it back."""
    database.check()
    database.replace(table, materialize(build_profiles(raw_log, date_range, rules)))
    return database.read(table)
