"""Access to a data folder, where each service log has been landed as a Parquet table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmill import files
from watchmill.domain import JULY, JUNE, DateRange, Period
from watchmill.functions.dates import day_file_name
from watchmill.operators.labels import build_genre_lookup, parse_label_entries
from watchmill.operators.lookup import Lookup
from watchmill.operators.search import filter_period, top_keyword_comparison
from watchmill.operators.viewing import (
    filter_files_by_date,
    with_file_date,
    extract_valid_views,
)
from watchmill.sources import schemas


@dataclass(frozen=True)
class DataFolder:
    """Reader for ``<folder>/<table>.parquet`` tables and the common report inputs."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return files.join(self.folder, f"{table}.parquet")

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.TABLES[name])
        return reader.parquet(files.escape_glob(self.path(name)))

    def viewing_days(self) -> list[date]:
        """Return the sorted dates present in the viewing log."""
        names_df = self.table("viewing_log").select("file_name").distinct()
        return sorted(
            day for (day,) in with_file_date(names_df).select("Date").dropna().collect()
        )

    def viewing_log_of(self, days: Sequence[date]) -> DataFrame:
        """Read the raw viewing log for the given days. The filter is pushed down to the scan."""
        return self.table("viewing_log").filter(
            col("file_name").isin(*map(day_file_name, days))
        )

    def views(self, days: DateRange | None = None) -> DataFrame:
        """Return valid views, optionally filtered to a date range."""
        log_df = self.table("viewing_log")
        return extract_valid_views(
            log_df if days is None else filter_files_by_date(log_df, days)
        )

    def searches(self, period: Period | None = None) -> DataFrame:
        """Return the search log, optionally filtered to a period."""
        log_df = self.table("search_log")
        return log_df if period is None else filter_period(log_df, period)

    def comparison(self, previous: Period = JUNE, current: Period = JULY) -> DataFrame:
        """Compare each user's top keywords across two periods."""
        labels = (previous.label, current.label)
        return top_keyword_comparison(
            self.searches(previous), self.searches(current), labels
        )

    def entries(self) -> DataFrame:
        """Return the parsed entries of the label file."""
        return parse_label_entries(self.table("label_lines"))

    def genres(self) -> Lookup:
        """Build the keyword-to-genre lookup from the label file."""
        return build_genre_lookup(self.entries())
