"""Materialize intermediate tables in the cluster's shared checkpoint folder.

DataFrames that are used more than once are written there and read back. This truncates their
lineage and, unlike caching, survives executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from watchmill import files
from watchmill.errors import ConfigurationError

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may lack it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ConfigurationError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder that is deleted when the current scope or application ends."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark), purpose)
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit.

    Required for long-running applications. DataFrames built in the block must not be used after it.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def read_with_schema_of(rows: DataFrame, folder: str) -> DataFrame:
    """Read back the Parquet table written from ``rows``, preserving its schema and column order."""
    df = rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(folder))
    # Spark moves partition columns to the end on read, so restore the original order.
    return df if df.columns == rows.columns else df.select(*rows.columns)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and return a DataFrame that reads it."""
    folder = create_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(folder, mode="append", partitionBy=partition_by)
    return read_with_schema_of(rows, folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` over all rows in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    row = lit(None).cast(f"struct<{schema}>")
    return spark.range(1).select(row.alias("row")).select("row.*").limit(0)
