"""Shared helpers for multi-pass operators: document keys and scratch storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from watchmill.session import session_settings
from watchmill.workspace import (
    read_with_schema_of,
    create_scratch_folder,
    scratch_scope,
)

_JOB_SETTINGS = {
    # Passes join materialized tables, never an aggregate directly, so AQE can split skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a pass is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def document_key() -> Column:
    """Return a key that identifies a document even if ``doc_id`` is null or not unique.

    Keys sort by ``doc_id``, nulls first. Rows with the same id and text share a key.
    """
    return struct("doc_id", F.hash("text").alias("variant")).alias("doc")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return the ``doc`` key with all columns nested in a ``row`` struct to avoid name clashes."""
    return documents.select(document_key(), struct("*").alias("row"))


def create_integer_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame of ``bigint`` columns from rows computed on the driver."""
    arrays = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(columns))
    ]
    return spark.createDataFrame(pa.table(arrays, names=list(columns)))


def stored_result(passes: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(passes)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = create_scratch_folder(df.sparkSession, "table")
        with session_settings(df.sparkSession, _JOB_SETTINGS), scratch_scope():
            result = passes(df, *args, **kwargs)
            result.write.parquet(result_path, mode="append")
        return read_with_schema_of(result, result_path)

    return wrapper
