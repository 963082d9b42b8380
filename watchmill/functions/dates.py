"""Date and time helpers. Log dates come from file and folder names, not from the records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    concat,
    floor,
    hour,
    last_day,
    lit,
    lpad,
    make_date,
    make_timestamp_ntz,
    minute,
    octet_length,
    pmod,
    size,
    unix_date,
    when,
)

from watchmill.functions.expressions import bitmask_agg, pushdown_barrier

MAX_DAYS_IN_MONTH = 31
_MASK_BITS = 64


def day_file_name(day: date) -> str:
    """Return the viewing log file name for a date."""
    return f"{day.year:04d}{day:%m%d}.json"


def day_of_file_name(name: str) -> date | None:
    """Parse a name produced by :func:`day_file_name`; return ``None`` for any other name."""
    try:
        day = datetime.strptime(name, "%Y%m%d.json").date()
    except ValueError:
        return None
    return day if day_file_name(day) == name else None


def parse_date_key(name: Column) -> Column:
    """Parse a name's first eight characters as an integer; negative or null unless all are digits."""
    # Prefix a 1 so that the cast cannot accept a leading sign or space.
    return concat(lit("1"), name.substr(1, 8)).try_cast("int") - 10**8


def parse_file_date_key(file_name: Column) -> Column:
    """Apply :func:`parse_date_key` to names shaped like ``yyyyMMdd.json``; otherwise return null."""
    is_day_file = (
        octet_length(file_name) == len("yyyyMMdd.json")
    ) & file_name.endswith(".json")
    return when(is_day_file, parse_date_key(file_name))


def date_key_to_date(date_key: Column) -> Column:
    """Convert an integer ``yyyyMMdd`` key to a date, or null if it is not a valid date.

    This runs on every log record, so it uses integer arithmetic, which is much cheaper than date
    parsing. ``date_key`` should be a plain column reference, since it is evaluated more than once.
    """
    year = (date_key / 10_000).cast("int")
    month = (date_key / 100).cast("int") % 100
    day = date_key % 100
    month_start = make_date(year, month, lit(1))
    is_valid_day = (day >= 1) & ((day <= 28) | (day <= F.day(last_day(month_start))))
    return when(
        (year >= 1) & (month >= 1) & (month <= 12),
        when(is_valid_day, month_start + (day - 1)),
    )


def with_date_column(df: DataFrame, name: str, date_key: Column) -> DataFrame:
    """Add the date column ``name`` from a ``yyyyMMdd`` key expression, evaluating the key once."""
    day = pushdown_barrier(date_key_to_date(col(name)))
    return df.withColumn(name, date_key).withColumn(name, day)


def month_label(day: Column) -> Column:
    """Format a date as ``yyyyMM``."""
    return lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour without converting to the session time zone."""
    parts = (F.year(timestamp), F.month(timestamp), F.day(timestamp), hour(timestamp))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def time_bucket(timestamp: Column, minutes: int) -> Column:
    """Return the index of the ``minutes``-long tumbling window containing a ``TIMESTAMP_NTZ``."""
    epoch_day = unix_date(timestamp.cast("date")).cast("long")
    return floor(
        (epoch_day * 1440 + hour(timestamp) * 60 + minute(timestamp)) / minutes
    )


def count_distinct_days(day: Column, span: int | None = None) -> Column:
    """Count the exact distinct days per group, avoiding ``count_distinct``'s extra shuffle.

    If ``span`` is given, each group's dates must lie within that many consecutive days. Spans of
    up to 64 days use a bitmask; otherwise ``collect_set`` is used, bounded by the date range.
    """
    if span is not None and span <= _MASK_BITS:
        return bit_count(bitmask_agg(pmod(unix_date(day), lit(_MASK_BITS)))).cast(
            "long"
        )
    return size(collect_set(day)).cast("long")
