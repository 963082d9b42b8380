"""Validate string columns against the narrower column types of a database table."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, length, when

from watchmill.errors import ConfigurationError
from watchmill.functions.expressions import first_match

_INTEGER_TYPES = ("INT", "BIGINT")


def type_violation_reason(column_types: Mapping[str, str]) -> Column:
    """Return why a row violates its INT, BIGINT or VARCHAR(n) column types, or null if it is valid.

    Integer columns are ids. They must contain only digits and stay unique after casting, so
    ``0012`` and ``12`` conflict. Lengths are counted in code points. Null is valid for every type.
    """
    return first_match(
        check for item in column_types.items() for check in _column_violations(*item)
    )


def cast_integer_ids(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the id columns from strings to their integer types. The rows must already be valid."""
    id_types = {
        name: dtype
        for name, dtype in column_types.items()
        if dtype.upper() in _INTEGER_TYPES
    }
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in id_types.items()}
    )


def _column_violations(name: str, dtype: str) -> Iterator[tuple[Column, str]]:
    text = col(name).cast("string")
    if dtype.upper() in _INTEGER_TYPES:
        number = when(text.rlike(r"\A[0-9]+\z"), text.try_cast(dtype))
        # Ids with the same value differ only in leading zeros, so window partitions stay small.
        # Invalid ids are partitioned by their raw text rather than all under null.
        value_window = Window.partitionBy(coalesce(number.cast("string"), text))
        yield text.isNotNull() & number.isNull(), f"{name} is no {dtype}"
        yield count(number).over(value_window) > 1, f"{name} has the value of another"
    elif varchar_match := re.fullmatch(r"VARCHAR\((\d+)\)", dtype.upper()):
        yield length(text) > int(varchar_match[1]), f"{name} is too long for {dtype}"
    else:
        raise ConfigurationError(
            f"{name} must be INT, BIGINT or VARCHAR(n), not {dtype}"
        )
