"""Streaming jobs must converge to the batch result regardless of arrival order or restarts."""

import random
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import examples
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    fetch_sql_rows,
)
from watchmill.sources import schemas
from watchmill.sources.data_folder import DataFolder
from watchmill.streaming import results_sql
from watchmill.streaming.base import (
    read_viewing_stream,
    read_parquet_stream,
    read_search_stream,
)
from watchmill.streaming.responses import ResponseDictionary
from watchmill.streaming.search import HourlyGenres, NewKeywordQueue, TopKeywords
from watchmill.streaming.sessions import SearchSessions
from watchmill.streaming.viewing import (
    CorrectedDailyTotals,
    HighActivity,
    MonthlyProfiles,
)


@pytest.fixture
def replay(spark, odd_data, tmp_path):
    """Replay a table in random order as three micro-batches and return the restarted job.

    The second batch is written but fails before its commit, which forces the restart.
    """

    def run(make_job, table):
        arrow_table = pq.read_table(f"{odd_data}/{table}.parquet")
        indices = random.Random(5).sample(range(len(arrow_table)), len(arrow_table))
        (tmp_path / "inbox").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table.take(indices[part::3]),
                tmp_path / "inbox" / f"{part}.parquet",
            )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), schemas.TABLES[table], 1
        )

        failing_job = make_job(spark, str(tmp_path / "job"))
        original_store = failing_job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        failing_job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            failing_job.catch_up(stream_df)
        restarted_job = make_job(spark, str(tmp_path / "job"))
        restarted_job.catch_up(stream_df)
        return restarted_job

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on the given rows as one micro-batch and return its result."""

    def run(job, rows):
        input_dir = str(tmp_path / "inbox")
        create_df(spark, job.input_schema, rows).write.parquet(input_dir, mode="append")
        job.catch_up(read_parquet_stream(spark, input_dir, job.input_schema))
        return job.result()

    return run


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (MonthlyProfiles, "viewing_log", results_sql.MONTHLY_PROFILES_SQL),
        (HighActivity, "viewing_log", results_sql.HIGH_ACTIVITY_SQL),
        (CorrectedDailyTotals, "viewing_lines", results_sql.CORRECTED_DAILY_TOTALS_SQL),
        (TopKeywords, "search_log", results_sql.TOP_KEYWORDS_SQL),
        (SearchSessions, "search_log", results_sql.SEARCH_SESSIONS_SQL),
        (ResponseDictionary, "response_log", results_sql.RESPONSE_DICTIONARY_SQL),
    ],
    ids=[
        "profiles",
        "high activity",
        "daily totals",
        "top keywords",
        "sessions",
        "dictionary",
    ],
)
def test_streaming_result_matches_batch_result(replay, odd_data, job, table, statement):
    assert_matches_sql(replay(job, table).result(), statement, odd_data)


def test_hourly_counts_and_excluded_rows_sum_to_input_count(
    spark, replay, odd_data, as_if_large
):
    data = DataFolder(spark, odd_data)
    job = replay(partial(HourlyGenres, genres=data.genres()), "search_log")
    assert_matches_sql(job.result(), results_sql.HOURLY_GENRES_SQL, odd_data)
    included_count = sum(row["searches"] for row in job.result().collect())
    assert 0 < job.rows_left_out() == data.searches().count() - included_count


def test_each_unlabelled_keyword_is_queued_once(spark, replay, odd_data):
    genres = DataFolder(spark, odd_data).genres()
    job = replay(partial(NewKeywordQueue, genres=genres), "search_log")
    occurrences = set(fetch_sql_rows(results_sql.UNLABELLED_SIGHTINGS_SQL, odd_data))
    queue = job.result().collect()
    assert set(map(tuple, queue)) <= occurrences
    assert sorted(keyword for keyword, _ in queue) == sorted(
        {keyword for keyword, _ in occurrences}
    )


def test_fifth_active_day_is_emitted_immediately_and_updated_by_late_data(
    spark, tmp_path, deliver
):
    def make_views(*days):
        return [(f"202205{day:02d}.json", None, ("c", "VOD", None)) for day in days]

    job = HighActivity(spark, str(tmp_path / "job"))
    assert_rows_equal(deliver(job, make_views(3, 5, 7, 9, 9)), [])
    assert_rows_equal(
        deliver(job, make_views(31)), [("202205", "c", date(2022, 5, 31))]
    )
    assert_rows_equal(deliver(job, make_views(1)), [("202205", "c", date(2022, 5, 9))])


def test_month_closes_only_when_late_months_is_set_and_exceeded(
    spark, tmp_path, deliver
):
    def make_searches(*folders):
        return [(folder, None, "u", "k") for folder in folders]

    unbounded_job = TopKeywords(spark, str(tmp_path / "patient"))
    bounded_job = TopKeywords(spark, str(tmp_path / "strict"), late_months=1)
    for batch_folders in (
        ["20220101", "20220201", "20220301"],
        ["20220302"],
        ["20220131", "20220228"],
    ):
        deliver(unbounded_job, make_searches(*batch_folders))
        deliver(bounded_job, [])
    for job, january_count in ((unbounded_job, 2), (bounded_job, 1)):
        counts_df = job.result().select("month", "TotalSearch")
        assert_rows_equal(
            counts_df, [("202201", january_count), ("202202", 2), ("202203", 2)]
        )


def test_dropped_updates_to_closed_month_are_counted(spark, tmp_path, caplog):
    job = TopKeywords(spark, str(tmp_path / "job"), late_months=0)
    input_dir = str(tmp_path / "inbox")

    def run_and_count_dropped(folder, *keywords):
        rows = [(folder, None, "u", keyword) for keyword in keywords]
        create_df(spark, job.input_schema, rows).write.parquet(input_dir, mode="append")
        return job.catch_up(read_parquet_stream(spark, input_dir, job.input_schema))

    assert (
        run_and_count_dropped("20220301", "a")
        == run_and_count_dropped("20220302", "a")
        == 0
    )
    assert run_and_count_dropped("20220131", "a", "a", "b") == 2
    assert "dropped 2 updates" in caplog.text


def test_late_search_merges_two_sessions(spark, tmp_path, deliver, as_if_large):
    start = datetime(2022, 6, 1, 23, 20)
    middle = start + timedelta(minutes=30)
    end = start + timedelta(minutes=60)
    job = SearchSessions(spark, str(tmp_path / "job"))
    unmerged_df = deliver(
        job, [("20220601", start, "u", "a"), ("20220602", end, "u", "a")]
    )
    assert_rows_equal(unmerged_df, [("u", start, start, 1, 1), ("u", end, end, 1, 1)])
    assert_rows_equal(
        deliver(job, [("20220603", middle, "u", None)]), [("u", start, end, 3, 1)]
    )


def test_superseded_line_is_retracted_from_totals(spark, tmp_path, deliver):
    def make_line(line_id, day, source):
        text = f'{{"_id": "r", "_source": {source}}}'
        return line_id, f"2022040{day}.json", datetime(2022, 4, 9), text

    job = CorrectedDailyTotals(spark, str(tmp_path / "job"))
    deliver(
        job,
        [make_line(1, 1, '{"Contract": "c", "AppName": "VOD", "TotalDuration": 5}')],
    )
    totals_df = deliver(
        job,
        [
            make_line(2, 2, '{"Contract": "c", "AppName": "CHILD"}'),
            make_line(3, 3, "null"),
        ],
    )
    assert_rows_equal(totals_df, [(date(2022, 4, 2), "Thieu Nhi", 1, None)])
    assert_rows_equal(
        job.quarantined_lines().select("line_id", "reason"), [(3, "no_source")]
    )


def test_streams_from_raw_daily_files(spark, tmp_path):
    job = MonthlyProfiles(spark, str(tmp_path / "job"))
    job.catch_up(
        read_viewing_stream(spark, examples.write_day_files(tmp_path / "logs"))
    )
    assert_rows_equal(
        job.result(), [("202204", *profile) for profile in examples.EXPECTED_PROFILES]
    )


def test_streams_from_raw_search_folders(spark, tmp_path):
    job = TopKeywords(spark, str(tmp_path / "job"))
    job.catch_up(
        read_search_stream(spark, examples.write_search_folders(tmp_path / "logs"))
    )
    top_keywords_df = job.result().filter("user_id = '01'")
    assert_rows_equal(
        top_keywords_df, [("202206", "01", "vtv3", 3), ("202207", "01", "running", 2)]
    )


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt the matching Parquet files so that any attempt to read them fails."""
    contents = {
        file: file.read_bytes() for file in folder.rglob(f"{pattern}/*.parquet")
    }
    assert contents
    for file in contents:
        file.write_bytes(bytes(len(contents[file])))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def test_batch_prunes_top_keyword_partitions_of_other_months(spark, tmp_path, deliver):
    job = TopKeywords(spark, str(tmp_path / "job"))
    deliver(
        job,
        [(folder, None, "u", "b") for folder in ("20220601", "20220701", "20220702")],
    )
    with unreadable(tmp_path / "job", "month=202206"):
        top_keywords_df = deliver(job, [("20220703", None, "u", "a")])
    assert_rows_equal(
        top_keywords_df, [("202206", "u", "b", 1), ("202207", "u", "b", 2)]
    )


def test_batch_prunes_session_partitions_of_earlier_days(spark, tmp_path, deliver):
    first_ts = datetime(2022, 6, 1)
    second_ts = datetime(2022, 6, 5, 9)
    third_ts = datetime(2022, 6, 5, 9, 10)
    job = SearchSessions(spark, str(tmp_path / "job"))
    deliver(job, [("20220601", first_ts, "u", "a"), ("20220605", second_ts, "u", "a")])
    with unreadable(tmp_path / "job", "*_day=2022-06-01"):
        sessions_df = deliver(job, [("20220605", third_ts, "u", "b")])
    assert_rows_equal(
        sessions_df, [("u", first_ts, first_ts, 1, 1), ("u", second_ts, third_ts, 2, 2)]
    )


def test_batch_prunes_record_partitions_of_unaffected_days(spark, tmp_path, deliver):
    def make_line(line_id, day, record_id):
        text = f'{{"_id": "{record_id}", "_source": {{"Contract": "c", "AppName": "VOD"}}}}'
        return line_id, f"2022040{day}.json", datetime(2022, 4, 9), text

    job = CorrectedDailyTotals(spark, str(tmp_path / "job"))
    deliver(job, [make_line(1, 1, "untouched"), make_line(2, 2, "moved")])
    with unreadable(tmp_path / "job", "Date=2022-04-01"):
        totals_df = deliver(job, [make_line(3, 3, "moved")])
    assert_rows_equal(
        totals_df.select("Date", "records"),
        [(date(2022, 4, 1), 1), (date(2022, 4, 3), 1)],
    )


def test_batch_does_not_read_existing_queue(spark, odd_data, tmp_path, deliver):
    job = NewKeywordQueue(
        spark, str(tmp_path / "job"), DataFolder(spark, odd_data).genres()
    )
    deliver(job, [("20220601", None, "u", "seen before")])
    with unreadable(tmp_path / "job" / "queue", "version=0"):
        queue_df = deliver(
            job,
            [("20220501", None, "u", keyword) for keyword in ("seen before", "unseen")],
        )
    assert_rows_equal(queue_df, [("seen before", "20220601"), ("unseen", "20220501")])
