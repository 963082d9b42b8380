"""Tests for JSON line parsing. All lines are synthetic, and most are deliberately malformed."""

import json
import random
from datetime import date

from tests.comparison import assert_rows_equal, create_df
from watchmill.operators.deliveries import parse_corrections, parse_viewing_lines

VALID_LINE = '{"_id": "r1", "x": [1, {"y": "}"}], "_source": {"Contract": "c", "TotalDuration": 45}}'


def create_lines_df(spark, lines, file_name="20220401.json"):
    return create_df(
        spark, "file_name string, line string", [(file_name, line) for line in lines]
    )


def reference_line_status(line):
    if not line.strip():
        return "blank"
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(record, dict):
        return "malformed"
    if not isinstance(record.get("_source"), dict):
        return "no_source"
    duration = record["_source"].get("TotalDuration")
    is_valid_duration = duration is None or (
        type(duration) is int and -(2**63) <= duration < 2**63
    )
    return "ok" if is_valid_duration else "bad_duration"


def test_statuses_match_strict_json_parser(spark):
    rng = random.Random(3)
    lines = {VALID_LINE[:end] for end in range(len(VALID_LINE) + 1)}
    for _ in range(3000):
        position = rng.randrange(len(VALID_LINE))
        replacement = rng.choice([*'{}[]",: .e-0x\\', ""])
        lines.add(
            VALID_LINE[:position]
            + replacement
            + VALID_LINE[position + rng.randint(0, 2) :]
        )
    durations = [
        '"45"',
        '""',
        "4.0",
        "4e1",
        "true",
        "null",
        "[]",
        "{}",
        '{"a": 1, "a": 2}',
    ]
    durations += [str(2**63), str(2**63 - 1), str(-(2**63)), "9" * 50]
    lines |= {VALID_LINE.replace("45", duration) for duration in durations}
    lines |= {
        VALID_LINE + suffix
        for suffix in (
            " ",
            " x",
            VALID_LINE,
            f",{VALID_LINE}",
            "]",
            '],"complete":true}',
        )
    }
    lines |= {
        f"[{VALID_LINE}]",
        "null",
        "7",
        '"text"',
        VALID_LINE.replace('"', "'"),
        '{"_source": []}',
    }
    lines |= {'{"mistyped": "x", "_source": {}}', '{"_source": {"TotalDuration": NaN}}'}

    parsed_df = parse_viewing_lines(create_lines_df(spark, lines)).select(
        "line", "status"
    )
    assert_rows_equal(
        parsed_df, [(line, reference_line_status(line)) for line in lines]
    )


def test_numbers_in_string_fields_are_cast_to_string(spark):
    line = '{"_id": 7, "_source": {"Contract": 12, "AppName": "caf\\u00e9"}}'
    parsed_df = parse_viewing_lines(create_lines_df(spark, [line]))
    fields_df = parsed_df.select(
        "status", "Date", "record_id", "Contract", "AppName", "TotalDuration"
    )
    assert_rows_equal(fields_df, [("ok", date(2022, 4, 1), "7", "12", "café", None)])


def test_invalid_file_name_takes_precedence_and_nulls_fields(spark):
    parsed_df = parse_viewing_lines(
        create_lines_df(spark, [VALID_LINE, ""], "20220431.json")
    )
    assert_rows_equal(parsed_df.select("status", "record_id"), [("bad_file", None)] * 2)


def test_correction_requires_string_id(spark):
    lines = [
        VALID_LINE,
        VALID_LINE.replace('"r1"', "1"),
        VALID_LINE.replace('"r1"', "null"),
        '{"_source": {}}',
    ]
    statuses_df = parse_corrections(create_lines_df(spark, lines)).select(
        "line", "status"
    )
    assert_rows_equal(statuses_df, zip(lines, ["ok", "no_id", "no_id", "no_id"]))
