"""Parse raw viewing lines from full daily files and from late-arriving records and corrections."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from watchmill.errors import ConfigurationError
from watchmill.functions.expressions import pushdown_barrier
from watchmill.operators.ranking import first_per_group
from watchmill.operators.viewing import with_file_date

RECORD_COLUMNS = ("record_id", "Contract", "AppName", "TotalDuration")

# The id is a variant to distinguish 7 from "7". A field of the wrong type is read as null and
# populates ``mistyped``, the corrupt-record column.
_LINE_SCHEMA = (
    "_id variant, _source struct<Contract: string, AppName: string, TotalDuration: {duration}>, "
    "mistyped string"
)
_WELL_FORMED_LINE_SCHEMA = (
    "records array<struct<_source: struct<Contract: string, AppName: string, "
    "TotalDuration: {duration}>>>, complete boolean, mistyped string"
)
_NUMERIC_TYPE = re.compile(
    r"(tiny|small|big)?int|long|float|double|decimal\(\d+, ?\d+\)"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}


def _is_single_json_object(line: Column) -> Column:
    """Check that a line is exactly one complete JSON object.

    Spark's parser stops after the first value and recovers from errors inside it. The line is
    therefore wrapped in an array with its own hash as a trailing sentinel, which is parsed as the
    second element only if the line is well formed.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(","), sentinel, lit("]"))
    trailing = F.slice(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2)
    return line.rlike(r"\A[ \t\r\n]*+\{") & trailing.eqNullSafe(array(sentinel))


def _ensure_min_partitions(lines: DataFrame) -> DataFrame:
    """Repartition a batch input that has fewer partitions than there are cores.

    Lines compress very well and parse slowly, so a few small files can take minutes to process.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.isStreaming or lines.rdd.getNumPartitions() >= parallelism:
        return lines
    return lines.repartition(parallelism)


def _parse_json_line(line: Column, duration_type: str = "bigint") -> Column:
    return from_json(
        line, _LINE_SCHEMA.format(duration=duration_type), _STRICT_JSON_OPTIONS
    )


def _parse_status(line: Column, record: Column) -> Column:
    source = record["_source"]
    return (
        when(col("Date").isNull(), "bad_file")
        .when(~line.rlike(r"(?U)\S"), "blank")
        .when(~_is_single_json_object(line), "malformed")
        .when(source.isNull(), "no_source")
        .when(
            record["mistyped"].isNotNull() & source["TotalDuration"].isNull(),
            "bad_duration",
        )
        .otherwise("ok")
    )


def parse_day_lines(lines: DataFrame, duration_type: str = "bigint") -> DataFrame:
    """Add ``Date``, ``status`` and the fields of ``_source`` to the lines of full daily files.

    Statuses match :func:`parse_viewing_lines`, with durations parsed as ``duration_type``. Daily
    files are large and almost entirely valid, so the fast path parses each line once, inside a
    JSON envelope that parses completely only if the line is well formed. Lines that fail are
    parsed again to classify the error.
    """
    if not _NUMERIC_TYPE.fullmatch(duration_type.lower()):
        raise ConfigurationError(
            f"Durations need a numeric type, not {duration_type!r}"
        )
    line, envelope = col("line"), col("_envelope")
    wrapped = concat(lit('{"records":['), line, lit('],"complete":true}'))
    parsed = from_json(
        wrapped,
        _WELL_FORMED_LINE_SCHEMA.format(duration=duration_type),
        _STRICT_JSON_OPTIONS,
    )
    source = get(envelope["records"], 0)["_source"]
    is_valid = (
        envelope["complete"]
        & envelope["mistyped"].isNull()
        & (size(envelope["records"]) == 1)
        & source.isNotNull()
        & col("Date").isNotNull()
    )
    reparsed = _parse_json_line(line, duration_type)
    return (
        with_file_date(lines)
        .withColumn("_envelope", pushdown_barrier(parsed))
        .withColumn("_source", when(is_valid, source).otherwise(reparsed["_source"]))
        .withColumn(
            "status", when(is_valid, "ok").otherwise(_parse_status(line, reparsed))
        )
        .select(*lines.columns, "Date", "status", "_source.*")
    )


def parse_viewing_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``Date``, the record's fields and ``has_text_id`` to raw lines.

    ``status`` is the first error that applies among ``bad_file``, ``blank``, ``malformed``,
    ``no_source`` and ``bad_duration``, or ``ok``. The date and fields are null unless the status
    is ``ok``. Invalid lines never raise an exception.
    """
    line, record = col("line"), col("_parsed")
    source = record["_source"]
    fields = {
        "Date": col("Date"),
        "record_id": record["_id"].try_cast("string"),
        "Contract": source["Contract"],
        "AppName": source["AppName"],
        "TotalDuration": source["TotalDuration"],
    }
    is_ok = col("status") == "ok"
    return (
        with_file_date(_ensure_min_partitions(lines))
        .withColumn("_parsed", _parse_json_line(line))
        .withColumn("status", pushdown_barrier(_parse_status(line, record)))
        .withColumns({name: when(is_ok, value) for name, value in fields.items()})
        .withColumn(
            "has_text_id", schema_of_variant(record["_id"]).eqNullSafe("STRING")
        )
        .drop("_parsed")
    )


def parse_corrections(lines: DataFrame) -> DataFrame:
    """Parse lines to be merged by record id. Records without a string id get status ``no_id``."""
    is_missing_id = (col("status") == "ok") & ~col("has_text_id")
    status = when(is_missing_id, "no_id").otherwise(col("status"))
    return parse_viewing_lines(lines).withColumn("status", status).drop("has_text_id")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines as received, each with its rejection ``reason``."""
    return parsed.filter(col("status") != "ok").select(
        "line_id", "file_name", "received_at", "line", col("status").alias("reason")
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") == "ok").drop("line", "status")


def dedupe_by_record_id(records: DataFrame) -> DataFrame:
    """Keep the most recently received record for each ``record_id``."""
    return first_per_group(
        records, ["record_id"], [desc("received_at"), desc("line_id")]
    )
