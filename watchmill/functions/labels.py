"""Expressions over the ``keyword ### category`` lines in which a model answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv, split, struct, transform, trim

from watchmill.domain import GENRES, LABEL_DELIMITER


def is_entry(line: Column) -> Column:
    """Check that a label file line is neither blank nor a ``# Batch`` header."""
    return ~line.rlike(r"(?iU)\A\s*+(?:\z|# batch)")


def entry_fields(line: Column) -> Column:
    """Parse an entry as a CSV record into a struct of untrimmed ``keyword`` and ``category``."""
    return from_csv(line, "keyword string, category string", {"sep": LABEL_DELIMITER})


def trim_fields(fields: Column) -> Column:
    return struct(*(trim(fields[name]).alias(name) for name in ("keyword", "category")))


def parse_response_entries(response: Column) -> Column:
    """Parse a model response into an array of structs with trimmed ``keyword`` and ``category``."""
    lines = F.filter(split(response, "\n"), is_entry)
    return transform(transform(lines, entry_fields), trim_fields)


def is_valid_genre_entry(keyword: Column, category: Column) -> Column:
    """Check that an entry has a non-empty keyword and a known genre."""
    return (keyword != "") & category.isin(*GENRES)


def is_sendable_keyword(keyword: Column) -> Column:
    """Check that a keyword can round-trip through a response: no ``#``, double quote or line break."""
    return ~keyword.rlike(r'[#"\r\n]')
