"""Enrich a keyword comparison with categories from a label file and publish the result."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from watchmill.domain import PERIOD_LABELS
from watchmill.operators.column_types import type_violation_reason, cast_integer_ids
from watchmill.operators.labels import (
    dedupe_labels,
    parse_label_entries,
    lookup_categories,
)
from watchmill.operators.search import comparison_schema, top_keyword_columns
from watchmill.sources.database import Database
from watchmill.sources.tables import write_by_outcome
from watchmill.sources.text_files import (
    CsvFormat,
    read_csv,
    read_label_lines,
    write_csv,
)
from watchmill.workspace import materialize

CATEGORY_TABLE = "customer_most_searched_categories"


@dataclass(frozen=True)
class TypedLoad:
    """SQL column types for a new category table, and a quarantine folder for invalid rows.

    Rows that violate the types are written unchanged, with a ``reason``, to the
    ``outcome=rejected`` partition. Valid rows are written to ``outcome=loaded``.
    """

    column_types: Mapping[str, str]
    quarantine_folder: str


def category_column_types(
    id_type: str = "INT",
    text_type: str = "VARCHAR(255)",
    labels: Sequence[str] = PERIOD_LABELS,
) -> dict[str, str]:
    """Map ``user_id`` to the SQL type ``id_type`` and the four text columns to ``text_type``."""
    text_columns = [
        *top_keyword_columns(labels),
        *(f"{label}_Category" for label in labels),
    ]
    return {"user_id": id_type, **dict.fromkeys(text_columns, text_type)}


def read_comparison(
    spark: SparkSession,
    comparison_file: str,
    labels: Sequence[str] = PERIOD_LABELS,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read an exported keyword comparison, with user ids as strings."""
    return read_csv(spark, comparison_file, comparison_schema(labels), csv_format)


def read_dictionary(
    spark: SparkSession, label_file: str, allowed: Collection[str] | None = None
) -> DataFrame:
    """Read one ``category`` per ``keyword`` from a label file, limited to ``allowed`` if set."""
    return dedupe_labels(
        parse_label_entries(read_label_lines(spark, label_file)), allowed
    )


def publish_categories(
    comparison: DataFrame,
    dictionary: DataFrame,
    labels: Sequence[str],
    output_folder: str,
    database: Database,
    table: str = CATEGORY_TABLE,
    single_file: bool = False,
    typed_load: TypedLoad | None = None,
) -> DataFrame:
    """Look up both periods' categories, export all rows as CSV and publish them.

    With ``typed_load``, publish only the rows that pass type validation and return the table as
    read back from the database.
    """
    categories = materialize(lookup_categories(comparison, dictionary, labels))
    write_csv(categories, output_folder, single_file)
    if typed_load is None:
        database.replace(table, categories)
        return categories

    outcome = when(col("reason").isNull(), "loaded").otherwise("rejected")
    validated = categories.withColumn(
        "reason", type_violation_reason(typed_load.column_types)
    )
    with_outcome = validated.withColumn("outcome", outcome)
    written = write_by_outcome(
        categories, with_outcome, typed_load.quarantine_folder, ["outcome"]
    )
    valid_rows = written.filter(col("outcome") == "loaded").select(*categories.columns)
    database.replace(
        table,
        cast_integer_ids(valid_rows, typed_load.column_types),
        typed_load.column_types,
    )
    return database.read(table)


def run_category_comparison(
    spark: SparkSession,
    comparison_file: str,
    label_file: str,
    output_folder: str,
    database: Database,
    table: str = CATEGORY_TABLE,
    labels: Sequence[str] = PERIOD_LABELS,
    allowed: Collection[str] | None = None,
    single_file: bool = False,
    csv_format: CsvFormat = CsvFormat(),
    typed_load: TypedLoad | None = None,
) -> DataFrame:
    """Categorize each user's top keywords in an exported comparison and publish the result."""
    database.check()
    comparison = read_comparison(spark, comparison_file, labels, csv_format)
    dictionary = read_dictionary(spark, label_file, allowed)
    return publish_categories(
        comparison,
        dictionary,
        labels,
        output_folder,
        database,
        table,
        single_file,
        typed_load,
    )
