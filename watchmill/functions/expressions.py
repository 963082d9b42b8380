"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    explode,
    lit,
    when,
)


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return the value of the first matching ``(condition, value)`` case, or null if none match."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def add_ignoring_nulls(*values: Column) -> Column:
    """Add columns row-wise, ignoring nulls. Like ``sum``, return null if all values are null."""
    total = reduce(operator.add, (coalesce(value, lit(0)) for value in values))
    return when(coalesce(*values).isNotNull(), total)


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def min_nulls_first(value: Column) -> Column:
    """Return the minimum value in a group, or null if the group contains any null."""
    return when(~bool_or(value.isNull()), F.min(value))


def bitmask_agg(position: Column) -> Column:
    """Aggregate a group's bit positions (0 to 63) into a 64-bit mask."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), position))


def pushdown_barrier(expr: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression in downstream filters.

    The optimizer pushes filters through projections by inlining their expressions, but cannot do
    so through a generator.
    """
    return explode(array(expr))


def change_status(before: Column, after: Column) -> Column:
    """Return ``same`` or ``changed``, or ``unknown`` if either value is null."""
    return (
        when(before == after, "same")
        .when(before != after, "changed")
        .otherwise("unknown")
    )
