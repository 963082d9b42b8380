"""Lossless CSV export and import, and a reader for the model's label file.

Exports write null as ``\\N`` and the empty string as ``""``. Text that collides with the null
marker is escaped with an extra backslash, which is removed on read. Spaces, quotes and line breaks
are preserved.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, regexp_replace, when

from watchmill.errors import ConfigurationError
from watchmill.sources import schemas

logger = logging.getLogger(__name__)

_COMMON_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
DIALECTS = {
    "export": {**_COMMON_OPTIONS, "escape": '"', "nullValue": r"\N"},
    "backslash": {**_COMMON_OPTIONS, "escape": "\\", "nullValue": ""},
}


@dataclass(frozen=True)
class CsvFormat:
    """Format options for a CSV input.

    ``dialect`` is ``export`` for files written by this library, or ``backslash`` for Spark's
    default format, where a backslash escapes quotes and an empty field is null. ``line_breaks``
    allows multiline fields, which makes a file non-splittable, so a single task reads it.
    """

    dialect: str = "export"
    line_breaks: bool = True

    def __post_init__(self) -> None:
        if self.dialect not in DIALECTS:
            raise ConfigurationError(f"The CSV dialects are {', '.join(DIALECTS)}")


def _rewrite_null_marker_collisions(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    columns = []
    for name, data_type in df.dtypes:
        value = col(f"`{name}`")
        if data_type == "string":
            rewritten = regexp_replace(value, pattern, replacement)
            value = when(value.endswith(r"\N"), rewritten).otherwise(value).alias(name)
        columns.append(value)
    return df.select(*columns)


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> int:
    """Overwrite a CSV export and return the row count observed during the write.

    Each task writes a part file with its own header. Use ``single_file`` for small exports that
    are opened manually.
    """
    escaped_df = _rewrite_null_marker_collisions(df, r"\A(\\+N)\z", r"\\$1")
    if single_file:
        escaped_df = escaped_df.repartition(1)
    observation = Observation()
    observed_df = escaped_df.observe(observation, count("*").alias("rows"))
    observed_df.write.options(lineSep="\n", **DIALECTS["export"]).csv(
        folder, mode="overwrite"
    )
    row_count = observation.get["rows"]
    logger.info("Exported %d rows to %s", row_count, folder)
    return row_count


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read a CSV file or export with a header. An unescaped quote or missing field fails the scan.

    If ``schema`` is given, the header must match its columns in order. Otherwise the schema is
    inferred, which costs an extra pass over the files and turns the ID ``0012`` into the number 12.
    """
    reader = spark.read.options(
        multiLine=csv_format.line_breaks,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        **DIALECTS[csv_format.dialect],
    )
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    df = reader.csv(path)
    if csv_format.dialect == "export":
        return _rewrite_null_marker_collisions(df, r"\A\\(\\+N)\z", "$1")
    return df


def read_keyword_list(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read a single-column CSV with the header ``keyword``."""
    return read_csv(spark, path, schemas.KEYWORD_LIST, csv_format)


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 label text into a ``line`` column. Accepts CR, LF and CRLF line endings."""
    return spark.read.text(path).select(col("value").alias("line"))
