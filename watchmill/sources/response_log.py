"""Log of every model call, with its request and its response or error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from watchmill import files
from watchmill.operators.labels import filter_successful_calls
from watchmill.sources import schemas
from watchmill.workspace import create_empty_dataframe


class ResponseLog:
    """An append-only Parquet table of model calls.

    ``earlier_logs`` are paths to additional read-only logs that are included in reads.
    """

    def __init__(
        self, spark: SparkSession, folder: str, earlier_logs: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.earlier_logs = list(earlier_logs)

    def read(self) -> DataFrame:
        """Read all logged calls, including those in ``earlier_logs``."""
        current_paths = [self.folder] if files.exists(self.spark, self.folder) else []
        paths = [files.escape_glob(path) for path in self.earlier_logs + current_paths]
        if not paths:
            return create_empty_dataframe(self.spark, schemas.RESPONSE_LOG)
        return self.spark.read.schema(schemas.RESPONSE_LOG).parquet(*paths)

    def append(self, calls_df: DataFrame) -> None:
        calls_df.write.parquet(self.folder, mode="append")

    def export_label_text(self, folder: str) -> None:
        """Overwrite a label file with each successful response under a ``# Batch`` heading."""
        text = format_string("# Batch %s\n%s\n", "batch_id", "response")
        filter_successful_calls(self.read()).select(text).write.mode("overwrite").text(
            folder
        )
