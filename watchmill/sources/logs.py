"""Readers for the service's raw log exports: daily JSON files and daily Parquet folders."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from watchmill import files
from watchmill.domain import DateRange
from watchmill.errors import MissingInputError
from watchmill.functions.dates import (
    day_file_name,
    day_of_file_name,
    parse_file_date_key,
)
from watchmill.sources import schemas

logger = logging.getLogger(__name__)

DAY_FILE_PATTERN = "[0-9]" * 8 + ".json"


def list_available_days(spark: SparkSession, folder: str) -> list[date]:
    """List the dates that have a viewing file in ``folder``."""
    days = map(day_of_file_name, files.find(spark, folder, DAY_FILE_PATTERN))
    return [day for day in days if day is not None]


def parent_folder_name() -> Column:
    """Return the parent folder name of each row's source file."""
    return substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)


def with_file_name(df: DataFrame) -> DataFrame:
    """Prepend a ``file_name`` column with the name of each record's daily file.

    A day that is too large for one file may be a folder of the same name containing part files.
    """
    name = col("_metadata.file_name")
    day_file = when(parse_file_date_key(name) >= 0, name).otherwise(
        parent_folder_name()
    )
    return df.select(day_file.alias("file_name"), "*")


def _day_paths(folder: str, days: Sequence[date]) -> list[str]:
    return [files.escape_glob(files.join(folder, day_file_name(day))) for day in days]


def read_day_files(
    spark: SparkSession,
    folder: str,
    days: Sequence[date],
    schema: str = schemas.VIEWING_RECORD,
) -> DataFrame:
    """Read the JSON Lines files for the given days as a raw viewing log, in a single scan.

    A truncated line or a value that does not match ``schema`` fails the scan.
    """
    return with_file_name(
        spark.read.json(_day_paths(folder, days), schema, mode="FAILFAST")
    )


def scan_daily_json(
    spark: SparkSession,
    folder: str,
    days: DateRange,
    skip_missing: bool = False,
    schema: str = schemas.VIEWING_RECORD,
) -> DataFrame:
    """Read the viewing files for a date range.

    A missing day raises an error, or logs a warning if ``skip_missing`` is set. A range with no
    files always raises, so that a wrong input path cannot empty the dashboard.
    """
    return read_day_files(
        spark, folder, _resolve_days(spark, folder, days, skip_missing), schema
    )


def scan_daily_lines(
    spark: SparkSession, folder: str, days: DateRange | None, skip_missing: bool = False
) -> DataFrame:
    """Read the same files as :func:`scan_daily_json`, but as ``file_name`` and unparsed ``line``.

    If ``days`` is None, read every JSON file in the folder, including those not named by date.
    """
    if days is not None:
        paths = _day_paths(folder, _resolve_days(spark, folder, days, skip_missing))
    elif list_available_days(spark, folder):
        paths = [files.join(files.escape_glob(folder), "*.json")]
    else:
        raise MissingInputError(f"{folder} has no viewing file")
    return with_file_name(spark.read.schema("line string").text(paths, lineSep="\n"))


def _resolve_days(
    spark: SparkSession, folder: str, days: DateRange, skip_missing: bool
) -> list[date]:
    available_days = set(list_available_days(spark, folder))
    present_days = [day for day in days.days() if day in available_days]
    missing = ", ".join(
        day_file_name(day) for day in days.days() if day not in available_days
    )
    if not present_days:
        raise MissingInputError(
            f"{folder} has no viewing file from {days.start} to {days.end}"
        )
    if missing and not skip_missing:
        raise MissingInputError(f"Viewing files are missing from {folder}: {missing}")
    if missing:
        logger.warning(
            "Skipping viewing files that are missing from %s: %s", folder, missing
        )
    return present_days


def scan_period_parquet(
    spark: SparkSession, folder: str, prefix: str, schema: str | None = None
) -> DataFrame:
    """Read all Parquet subfolders of ``folder`` whose names start with ``prefix``, in one scan.

    Top-level files are skipped and columns are resolved by name. If ``schema`` is None, column
    types are inferred from the files.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*_period_paths(spark, folder, prefix))


def list_period_files(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """List the path, size and modification time of a period's files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(_period_paths(spark, folder, prefix)).drop("content")


def _period_paths(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    names = files.find(
        spark, folder, f"{files.escape_glob(prefix)}*", folders_only=True
    )
    if not names:
        raise MissingInputError(f"No folder in {folder} starts with {prefix!r}")
    return [files.escape_glob(files.join(folder, name)) for name in names]
