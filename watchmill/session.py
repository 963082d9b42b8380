"""SparkSession creation and configuration helpers."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.app.name": "watchmill",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With isolation enabled, executors look up each codegen class over the network.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession for the CLI. The jobs themselves run in any session."""
    return SparkSession.builder.config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    ).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Read a setting from the Spark conf, falling back to an environment variable.

    For example, ``jdbc.url`` resolves to ``spark.watchmill.jdbc.url`` or ``WATCHMILL_JDBC_URL``.
    """
    env_var = f"WATCHMILL_{name.upper().replace('.', '_')}"
    return (
        spark.conf.get(f"spark.watchmill.{name}", None)
        or os.environ.get(env_var)
        or None
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
