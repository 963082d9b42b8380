import csv
import itertools
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import examples
from tests.comparison import assert_rows_equal, create_df
from watchmill.domain import APRIL, MAY, DateRange
from watchmill.errors import MissingInputError
from watchmill.session import session_settings
from watchmill.sources.logs import (
    list_available_days,
    scan_daily_json,
    scan_period_parquet,
)
from watchmill.sources.text_files import (
    CsvFormat,
    read_csv,
    read_keyword_list,
    read_label_lines,
    write_csv,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "keyword",
    "null",
    r"\N",
    r"\\N",
    'a"b',
    "\\",
    "a,b",
    "a\r\nb",
]
EDGE_CASE_TEXTS += [
    "\r",
    "\n",
    " padded ",
    "\t",
    "#1",
    "\ufeffa",
    "0012",
    "bóng đá 🎬",
    "x" * 50_000,
]


def test_reads_daily_files_in_date_range_with_file_names(spark, tmp_path):
    invalid_file_rows = [
        (name, None, ("c9", "VOD", 1))
        for name in ("20220403_copy.json", "20220431.json")
    ]
    folder = examples.write_day_files(
        tmp_path / "logs [2022]", examples.VIEWING_LOG + invalid_file_rows
    )
    assert list_available_days(spark, folder) == APRIL.days()[:5]
    log_df = scan_daily_json(
        spark, folder, DateRange(date(2022, 4, 2), date(2022, 4, 4))
    )
    assert_rows_equal(
        log_df,
        [row for row in examples.VIEWING_LOG if "20220402" < row[0] < "20220405"],
    )


def test_reads_day_stored_as_directory_of_part_files(spark, tmp_path):
    parts = [(f"part-{n}.json", f"r{n}", ("c", "VOD", n)) for n in range(2)]
    examples.write_day_files(tmp_path / "20220401.json", parts)
    log_df = scan_daily_json(spark, str(tmp_path), DateRange(APRIL.start, APRIL.start))
    assert_rows_equal(log_df, [("20220401.json", *row[1:]) for row in parts])


def test_missing_days_raise_or_are_logged_when_skipped(spark, tmp_path, caplog):
    folder = examples.write_day_files(tmp_path)
    with pytest.raises(MissingInputError, match="20220406.json"):
        scan_daily_json(spark, folder, APRIL)
    assert_rows_equal(
        scan_daily_json(spark, folder, APRIL, skip_missing=True), examples.VIEWING_LOG
    )
    assert "20220430.json" in caplog.text


def test_date_range_without_files_raises_even_with_skip_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no viewing file"):
        scan_daily_json(
            spark, examples.write_day_files(tmp_path), MAY, skip_missing=True
        )


def test_period_scan_resolves_columns_by_name_and_skips_plain_files(spark, tmp_path):
    folder = examples.write_search_folders(tmp_path)
    (tmp_path / "202206_notes.txt").write_text("not a table")
    june_rows = [row[2:] for row in examples.SEARCH_LOG if row[0].startswith("202206")]
    assert_rows_equal(
        scan_period_parquet(spark, folder, "202206").select("user_id", "keyword"),
        june_rows,
    )
    with pytest.raises(MissingInputError, match="202208"):
        scan_period_parquet(spark, folder, "202208")


def test_single_column_csv_round_trips(spark, tmp_path):
    keywords_df = create_df(spark, "keyword string", zip(EDGE_CASE_TEXTS))
    assert write_csv(keywords_df, str(tmp_path)) == len(EDGE_CASE_TEXTS)
    assert_rows_equal(read_keyword_list(spark, str(tmp_path)), zip(EDGE_CASE_TEXTS))


CSV_TEXT = st.none() | st.text(' ,"\\N\r\n\t#aé', max_size=6)


@settings(max_examples=8, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(CSV_TEXT, st.none() | st.integers(-9, 9), CSV_TEXT), min_size=60
    )
)
def test_arbitrary_rows_round_trip_through_csv(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("csv"))
    schema = "a string, n bigint, b string"
    write_csv(create_df(spark, schema, rows), folder, single_file=True)
    assert_rows_equal(read_csv(spark, folder, schema), rows)


def test_write_csv_overwrites_previous_export_with_standard_csv(spark, tmp_path):
    schema = "user_id string, keyword string"
    write_csv(create_df(spark, schema, [("old", "old")] * 9), str(tmp_path))
    write_csv(
        create_df(spark, schema, [("007", 'say "hi", ')]),
        str(tmp_path),
        single_file=True,
    )
    (part_file,) = tmp_path.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["user_id", "keyword"],
            ["007", 'say "hi", '],
        ]


def test_write_csv_returns_zero_for_empty_dataframe(spark, tmp_path):
    assert write_csv(create_df(spark, "keyword string", []), str(tmp_path)) == 0
    assert_rows_equal(read_keyword_list(spark, str(tmp_path)), [])


def test_types_are_inferred_only_without_a_schema(spark, tmp_path):
    path = tmp_path / "ids.csv"
    path.write_text("user_id\n0012\n")
    assert_rows_equal(read_csv(spark, str(path)), [(12,)])
    assert_rows_equal(read_csv(spark, str(path), "user_id string"), [("0012",)])


def test_reads_files_with_bom_and_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "keywords.csv"
    path.write_bytes("\ufeffkeyword\r\nbóng đá\r\nvtv3\r\n".encode())
    assert_rows_equal(read_keyword_list(spark, str(path)), [("bóng đá",), ("vtv3",)])
    assert_rows_equal(
        read_label_lines(spark, str(path)), [("keyword",), ("bóng đá",), ("vtv3",)]
    )


def test_rejects_header_that_does_not_match_schema(spark, tmp_path):
    path = tmp_path / "comparison.csv"
    path.write_text("user_id,May_Most_Search\n1,a\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(path), "user_id string, June_Most_Search string").collect()


def test_reads_csv_in_spark_default_dialect(spark, tmp_path):
    char_combinations = map("".join, itertools.product('a"\\,\n\r ', repeat=4))
    texts = [*EDGE_CASE_TEXTS, 'say "hi", ok', *char_combinations]
    schema = "a string, b string"
    create_df(spark, schema, zip(texts, texts)).write.csv(
        str(tmp_path / "csv"), header=True
    )
    stripped = [
        (text or "").strip("".join(map(chr, range(33)))) or None for text in texts
    ]
    result_df = read_csv(spark, str(tmp_path / "csv"), schema, CsvFormat("backslash"))
    assert_rows_equal(result_df, zip(stripped, stripped))


# The malformed CSV rows and JSON lines below are synthetic test data.
@pytest.mark.parametrize(
    ("dialect", "row"),
    [
        *[("export", r'1,"say \"hi\", ok"'), ("export", "1")],
        *[("backslash", '1,"a"b"'), ("backslash", "1,2,3")],
    ],
)
def test_malformed_csv_row_fails_scan(spark, tmp_path, dialect, row):
    (tmp_path / "rows.csv").write_text(f"a,b\n{row}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), "a string, b string", CsvFormat(dialect)
        ).collect()


@pytest.mark.parametrize(
    "line", ['{"_source": {"TotalDuration": 12.5}}', '{"_source": {"Contr']
)
def test_malformed_json_line_fails_daily_scan(spark, tmp_path, line):
    (tmp_path / "20220401.json").write_text(line)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_daily_json(spark, str(tmp_path), APRIL, skip_missing=True).collect()


def test_csv_without_multiline_values_is_split_into_partitions(spark, tmp_path):
    keywords = [(f'say "{n}", ok',) for n in range(2000)]
    write_csv(
        create_df(spark, "keyword string", keywords), str(tmp_path), single_file=True
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        result_df = read_keyword_list(
            spark, str(tmp_path), CsvFormat(line_breaks=False)
        )
        assert result_df.rdd.getNumPartitions() > 4
        assert_rows_equal(result_df, keywords)
