"""Many-to-one joins that stay balanced under key skew."""

from __future__ import annotations

import copy
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from watchmill.functions.expressions import null_to_zero
from watchmill.session import get_shuffle_partitions
from watchmill.workspace import materialize_with_metrics

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_SALT_BUCKETS_PER_TASK = 4

# The fact-side join key, and a mapping from the lookup columns to add to their output names.
_JoinSpec = tuple[Column | str, Mapping[str, str]]


class Lookup:
    """A lookup table with one row per key, materialized and sized once for reuse across joins.

    If its estimated size is within ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast.
    Otherwise the join shuffles, and each hot key is salted into as many buckets as it needs.
    Adaptive query execution alone is not enough: it does not handle skew when one side of the
    join comes directly from an aggregation.

    Additional aggregates passed as keyword arguments are computed during materialization and
    exposed in ``measures``.
    """

    def __init__(self, rows: DataFrame, key: str, **metrics: Column) -> None:
        sizes = {
            f"bytes of {field.name}": F.sum(_estimate_field_bytes(field))
            for field in rows.schema
        }
        self.key = key
        self.rows, self.measures = materialize_with_metrics(
            rows, row_count=count("*"), **sizes, **metrics
        )
        self.row_count: int = self.measures["row_count"]

    def keyed_by(self, key: str) -> Lookup:
        """Return a lookup over the same materialized table, keyed by another unique column."""
        rekeyed = copy.copy(self)
        rekeyed.key = key
        return rekeyed

    def attach(
        self,
        facts: DataFrame,
        on: Column | str | None = None,
        how: str = "left",
        names: Mapping[str, str] | Sequence[str] | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Join ``facts`` to the lookup table. Null keys never match.

        ``on`` is the join key in ``facts`` and defaults to the column named after the lookup key.
        ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``names`` lists the lookup
        columns to add, or maps them to new names; by default all but the key are added.

        A salted join scans ``facts`` twice and therefore materializes it first. Set ``stored`` to
        skip that step when ``facts`` is read directly from Parquet files.
        """
        if how in ("left_semi", "left_anti"):
            names = []
        elif names is None:
            names = [name for name in self.rows.columns if name != self.key]
        if not isinstance(names, Mapping):
            names = {name: name for name in names}
        return self._join(facts, [(self.key if on is None else on, names)], how, stored)

    def attach_each(
        self, facts: DataFrame, names: Mapping[str, Mapping[str, str]]
    ) -> DataFrame:
        """Left-join the lookup table on each of several key columns of ``facts``.

        ``names`` maps each key column to the lookup columns to add and their output names. Salted
        joins materialize ``facts`` once and find the hot keys of all key columns in one pass.
        """
        return self._join(facts, list(names.items()), "left", stored=False)

    def _join(
        self, facts: DataFrame, specs: Sequence[_JoinSpec], how: str, stored: bool
    ) -> DataFrame:
        tables, sizes = {}, []
        for index, (on, names) in enumerate(specs):
            key = f"_key{index}"
            facts = facts.withColumn(key, col(on) if isinstance(on, str) else on)
            tables[key] = self.rows.select(self.key, *names).toDF(key, *names.values())
            sizes.append(self._bytes_of([self.key, *names]))

        if all(size <= _broadcast_threshold(facts.sparkSession) for size in sizes):
            for key, table in tables.items():
                facts = facts.join(broadcast(table), key, how).drop(key)
            return facts
        if stored:
            return _apply_salted_joins(facts, facts.count(), tables, how)
        facts, metrics = materialize_with_metrics(facts, count=count("*"))
        return _apply_salted_joins(facts, metrics["count"], tables, how)

    def _bytes_of(self, columns: Sequence[str]) -> int:
        field_bytes = sum(self.measures[f"bytes of {name}"] or 0 for name in columns)
        return field_bytes + self.row_count * _ROW_OVERHEAD_BYTES


def _apply_salted_joins(
    facts: DataFrame, fact_count: int, tables: Mapping[str, DataFrame], how: str
) -> DataFrame:
    """Join the materialized facts to each of ``tables``, a mapping of join key to lookup table."""
    max_hot_keys = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    rows_per_bucket = fact_count // max_hot_keys + 1

    # The broadcast is bounded: per key column, fewer than max_hot_keys keys can have more than
    # rows_per_bucket rows, and each broadcast row is only two integers.
    hot_keys = broadcast(
        facts.select(explode(array(*map(xxhash64, tables))).alias("_hash"))
        .groupBy("_hash")
        .count()
        .filter(col("count") > rows_per_bucket)
        .select("_hash", ceil(col("count") / rows_per_bucket).alias("_parts"))
    )
    num_buckets = coalesce("_parts", lit(1))

    def add_salt(df: DataFrame, key: str, salt: Column) -> DataFrame:
        with_hot_keys = df.join(hot_keys, xxhash64(key) == col("_hash"), "left")
        return with_hot_keys.withColumn("_salt", salt).drop("_hash", "_parts")

    # Salting by file position spreads out identical rows and is deterministic across retries.
    rows = facts.withColumn(
        "_position", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    for key, table in tables.items():
        salted = add_salt(rows, key, pmod("_position", num_buckets))
        replicated = add_salt(table, key, explode(sequence(lit(0), num_buckets - 1)))
        # Without the hint, the planner would estimate the table from its file size and broadcast it.
        rows = salted.join(replicated.hint("merge"), [key, "_salt"], how).drop(
            key, "_salt"
        )
    return rows.drop("_position")


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a value's in-memory size, which file sizes would greatly understate."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        payload_bytes = octet_length(field.name)
    elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
        payload_bytes = octet_length(to_json(field.name))
    else:
        payload_bytes = lit(0)
    return null_to_zero(payload_bytes) + _FIELD_BYTES


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    conf_value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", conf_value).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
