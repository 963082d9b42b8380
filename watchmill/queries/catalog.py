"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from watchmill.queries import (
    audience,
    classification,
    estimates,
    genres,
    ingest,
    keywords,
    labels,
    predictions,
    profiles,
    spelling,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    profiles,
    ingest,
    audience,
    keywords,
    labels,
    classification,
    genres,
    spelling,
    estimates,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
