import json
from datetime import date, datetime

import pytest

from tests import examples
from tests.comparison import assert_rows_equal, create_df, physical_plan
from tests.shuffles import measured_shuffles
from watchmill import files
from watchmill.domain import APRIL, DateRange
from watchmill.errors import CorruptInputError, DatabaseError
from watchmill.operators.deliveries import parse_day_lines, parse_viewing_lines
from watchmill.operators.viewing import with_profile_attributes, totals_with_active_days
from watchmill.plans.content_summary import (
    SUMMARY_TABLE,
    run_content_summary,
    aggregate_line_outcomes,
)
from watchmill.plans.profile_history import IncrementalProfiles, backfill_snapshots
from watchmill.plans.viewing_store import (
    ViewingLogStore,
    ingest_viewing_lines,
    load_clean_views,
)
from watchmill.reports import activity
from watchmill.sources import schemas
from watchmill.sources.data_folder import DataFolder
from watchmill.sources.database import (
    FolderDatabase,
    JdbcDatabase,
    create_temp_database,
)
from watchmill.sources.logs import scan_daily_lines
from watchmill.sources.text_files import read_csv


def simulate_crash_before_commit(monkeypatch, table):
    """Make a job fail after it writes a new table version but before it commits that version."""
    original_mark_finished = files.mark_finished

    def failing_mark_finished(spark, folder):
        if f"/{table}/" in folder:
            raise InterruptedError
        original_mark_finished(spark, folder)

    monkeypatch.setattr(files, "mark_finished", failing_mark_finished)


def delivery(spark, *lines):
    """Build a delivery DataFrame from ``(file_name, record_id, duration)`` tuples in arrival order."""
    rows = []
    for line_id, (file_name, record_id, duration) in enumerate(lines):
        source = {"Contract": "c", "AppName": "VOD", "TotalDuration": duration}
        text = json.dumps({"_id": record_id, "_source": source})
        rows.append((line_id, file_name, datetime(2022, 4, 9), text))
    return create_df(spark, schemas.VIEWING_LINES, rows)


def test_summary_is_exported_and_published(spark, tmp_path):
    log_dir = examples.write_day_files(tmp_path / "logs")
    export_dir = str(tmp_path / "export")
    database = create_temp_database(spark)
    run = run_content_summary(
        spark, APRIL.start, date(2022, 4, 5), log_dir, export_dir, database
    )
    profiles = run.profiles
    assert (run.kept, run.filtered, run.unusable) == (21, 5, 0)
    assert_rows_equal(profiles, examples.EXPECTED_PROFILES)
    assert_rows_equal(
        read_csv(spark, export_dir, profiles.schema.toDDL()), examples.EXPECTED_PROFILES
    )
    assert_rows_equal(database.read(SUMMARY_TABLE), examples.EXPECTED_PROFILES)


def test_summary_sums_fractional_durations_and_quarantines_invalid_lines(
    spark, tmp_path
):
    def make_line(duration, contract="c"):
        source = {"Contract": contract, "AppName": "VOD", "TotalDuration": duration}
        return json.dumps({"_source": source})

    # These corrupt lines are synthetic test data.
    corrupt_lines = {
        make_line(1)[:-1]: "malformed",
        make_line(1) * 2: "malformed",
        "": "blank",
        "{}": "no_source",
    }
    corrupt_lines |= {make_line("7"): "bad_duration", make_line(True): "bad_duration"}
    log_dir, export_dir, quarantine_dir = (
        tmp_path / name for name in ("logs", "export", "quarantine")
    )
    log_dir.mkdir()
    lines = [
        *map(make_line, (12.5, 30.0, 2, None)),
        make_line(9, "0"),
        *corrupt_lines,
        *corrupt_lines,
    ]
    (log_dir / "20220401.json").write_text("\n".join(lines))
    (log_dir / "20220431.json").write_text(make_line(5))
    args = (
        spark,
        None,
        None,
        str(log_dir),
        str(export_dir),
        FolderDatabase(spark, str(tmp_path)),
    )

    with pytest.raises(CorruptInputError, match="^15 lines"):
        run_content_summary(*args)
    assert not export_dir.exists() and not (tmp_path / SUMMARY_TABLE).exists()

    run = run_content_summary(
        *args, duration_type="double", quarantine_folder=str(quarantine_dir)
    )
    assert (run.kept, run.filtered, run.unusable) == (4, 1, 13)
    exported = read_csv(spark, str(export_dir), run.profiles.schema.toDDL())
    assert_rows_equal(exported.select("Contract", "Total_Phim_Truyen"), [("c", 44.5)])
    expected_quarantined = [
        ("20220401.json", text, reason, 2) for text, reason in corrupt_lines.items()
    ]
    expected_quarantined.append(("20220431.json", make_line(5), "bad_file", 1))
    assert_rows_equal(spark.read.parquet(str(quarantine_dir)), expected_quarantined)


def test_daily_file_and_delivery_parsers_assign_same_status(spark, data_dir):
    lines = DataFolder(spark, data_dir).table("viewing_lines")
    parsed_dfs = parse_day_lines(lines), parse_viewing_lines(lines)
    assert_rows_equal(*(df.select("line_id", "status") for df in parsed_dfs))


def test_summary_plan_has_single_scan_and_shuffle(spark, tmp_path):
    lines = scan_daily_lines(
        spark, examples.write_day_files(tmp_path / "logs"), APRIL, True
    )
    plan = physical_plan(aggregate_line_outcomes(parse_day_lines(lines), APRIL.length))
    assert plan.count(") Scan text") == plan.count(") Exchange") == 1


def test_database_connection_is_checked_before_reading_logs(spark, tmp_path):
    missing_path = str(tmp_path / "nowhere")
    unreachable_db = JdbcDatabase(spark, "jdbc:none:")
    with pytest.raises(DatabaseError):
        run_content_summary(
            spark, APRIL.start, APRIL.end, missing_path, missing_path, unreachable_db
        )


def test_incremental_profiles_read_each_day_once_in_any_order(
    spark, odd_data, tmp_path
):
    data = DataFolder(spark, odd_data)
    days, loaded_days = data.viewing_days(), []

    def read_days(requested_days):
        loaded_days.extend(requested_days)
        return data.viewing_log_of(requested_days)

    for available_days in (days[::3], days[:8], days, days):
        IncrementalProfiles(spark, str(tmp_path)).load(available_days, read_days)
    assert sorted(loaded_days) == days
    expected = with_profile_attributes(totals_with_active_days(data.views()))
    assert_rows_equal(
        IncrementalProfiles(spark, str(tmp_path)).read().select(*expected.columns),
        expected,
    )


def test_retry_after_interrupted_update_counts_each_day_exactly_once(
    spark, tmp_path, monkeypatch
):
    early_rows = [row for row in examples.VIEWING_LOG if row[0] < "20220403"]
    late_rows = [row for row in examples.VIEWING_LOG if row[0] > "20220403"]
    profiles = IncrementalProfiles(spark, str(tmp_path / "state"))
    profiles.load_folder(examples.write_day_files(tmp_path / "logs", early_rows))
    log_dir = examples.write_day_files(tmp_path / "logs", late_rows)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        simulate_crash_before_commit(patch, "profiles")
        profiles.load_folder(log_dir)
    assert profiles.load_folder(log_dir) == APRIL.days()[2:5]
    assert_rows_equal(profiles.read().drop("ActiveDays"), examples.EXPECTED_PROFILES)


def test_backfill_overwrites_only_snapshots_in_range(spark, odd_data, tmp_path):
    views = DataFolder(spark, odd_data).views(APRIL)
    sunday = date(2022, 4, 17)
    before = backfill_snapshots(views, str(tmp_path)).collect()
    after = backfill_snapshots(
        views.filter("Contract = 'hot'"), str(tmp_path), DateRange(sunday, sunday)
    )
    assert_rows_equal(
        after, [row for row in before if row.as_of != sunday or row.Contract == "hot"]
    )


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path):
    def load(*records):
        rows = [
            (f"2022040{day}.json", None, (contract, "VOD", 1))
            for day, contract in records
        ]
        views = load_clean_views(
            create_df(spark, schemas.VIEWING_LOG, rows), str(tmp_path)
        )
        return sorted((row["Date"].day, row["Contract"]) for row in views.collect())

    assert load((1, "a"), (2, "b"), (2, "b")) == [(1, "a"), (2, "b"), (2, "b")]
    assert load((2, "b"), (2, "b")) == [(1, "a"), (2, "b"), (2, "b")]
    assert load((2, "c"), (3, "d")) == [(1, "a"), (2, "c"), (3, "d")]
    assert load((2, "0")) == [(1, "a"), (3, "d")]


def test_ingest_partitions_valid_lines_by_date_and_quarantines_invalid_lines(
    spark, tmp_path
):
    lines = delivery(spark, ("20220401.json", "r1", 5), ("20220402.json", "r2", "five"))
    ingest_viewing_lines(lines, str(tmp_path), "first")
    delivery_dir = tmp_path / "delivery=first"
    loaded = spark.read.parquet(
        str(delivery_dir / "outcome=loaded" / "Date=2022-04-01")
    )
    assert_rows_equal(loaded.select("record_id", "TotalDuration"), [("r1", 5)])
    quarantined = spark.read.parquet(str(delivery_dir / "outcome=quarantined"))
    assert_rows_equal(
        quarantined.select("line", "status"),
        [(lines.collect()[1].line, "bad_duration")],
    )


def test_reingesting_a_delivery_is_idempotent(spark, tmp_path):
    first = delivery(spark, ("20220401.json", "r1", 5), ("20220401.json", "r2", 6))
    for lines in (
        first,
        delivery(spark, ("20220401.json", "r3", 7)),
        first.repartition(3),
    ):
        ingest_viewing_lines(lines, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("record_id"), zip(["r1", "r2", "r3"])
    )


@pytest.fixture
def stored_log(spark, tmp_path):
    log = [
        ("20220401.json", "moved", ("c", "VOD", 1)),
        ("20220402.json", "twice", ("c", "VOD", 2)),
        ("20220402_copy.json", "twice", ("c", "VOD", 2)),
        ("20220402.json", None, None),
        ("20220409.json", "untouched", ("c", "VOD", 9)),
    ]
    store = ViewingLogStore(spark, str(tmp_path))
    store.load(create_df(spark, schemas.VIEWING_LOG, log))
    return store


CORRECTIONS = [
    ("20220403.json", "moved", 10),
    ("20220402.json", "twice", 20),
    ("20220402.json", "twice", 21),
    ("20220402.json", "twice", "unusable"),
    ("20220403.json", "new", 30),
]
EXPECTED_MERGED = [
    ("20220403.json", "moved", "c", "VOD", 10, "updated"),
    ("20220402.json", "twice", "c", "VOD", 21, "updated"),
    ("20220403.json", "new", "c", "VOD", 30, "inserted"),
    ("20220402.json", None, None, None, None, "kept"),
    ("20220409.json", "untouched", "c", "VOD", 9, "kept"),
]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, stored_log, tmp_path
):
    stored_log.merge(delivery(spark, *CORRECTIONS))
    assert_rows_equal(stored_log.read(), EXPECTED_MERGED)
    assert_rows_equal(
        stored_log.rejected_lines().select("line_id", "reason"), [(3, "bad_duration")]
    )
    assert len(list(tmp_path.glob("records/*/day=20220409"))) == 1
    stored_log.merge(delivery(spark, *CORRECTIONS))
    assert_rows_equal(
        stored_log.read().drop("action"), [row[:-1] for row in EXPECTED_MERGED]
    )


def test_stale_delivery_does_not_overwrite_newer_records(spark, stored_log):
    stored_log.merge(delivery(spark, *CORRECTIONS))
    stored_log.merge(delivery(spark, *CORRECTIONS[:2]))
    assert_rows_equal(
        stored_log.read().drop("action"), [row[:-1] for row in EXPECTED_MERGED]
    )


def test_interrupted_merge_leaves_previous_version_readable(
    spark, stored_log, monkeypatch
):
    before = stored_log.read().collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        simulate_crash_before_commit(patch, "records")
        stored_log.merge(delivery(spark, *CORRECTIONS))
    assert_rows_equal(stored_log.read(), before)
    stored_log.merge(delivery(spark, *CORRECTIONS))
    assert_rows_equal(stored_log.read(), EXPECTED_MERGED)


def test_second_merge_deduplicates_hot_key_before_joining(
    spark, stored_log, monkeypatch, as_if_large
):
    stored_log.merge(delivery(spark, ("20220401.json", "hot", 1)))
    join_input_counts = []
    original_join = type(spark.range(0)).join

    def join_spy(left, right, *args):
        join_input_counts.extend(side.count() for side in (left, right))
        return original_join(left, right, *args)

    monkeypatch.setattr(type(spark.range(0)), "join", join_spy)
    stored_log.merge(
        delivery(spark, *(("20220401.json", "hot", n) for n in range(3000)))
    )
    assert max(join_input_counts) < 100
    assert_rows_equal(
        stored_log.read().filter("record_id = 'hot'").select("TotalDuration"), [(2999,)]
    )


def test_audit_distributes_ids_of_skewed_day_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(activity, "_IDS_PER_TASK", 1000, raising=False)
    log = [("20220401.json", f"r{n % 19_000}", ("c", "VOD", 1)) for n in range(20_000)]
    log.append(("20220402.json", None, ("c", "VOD", 1)))
    with measured_shuffles(spark) as shuffle_metrics:
        audit = activity.audit_days(create_df(spark, schemas.VIEWING_LOG, log))
        assert_rows_equal(
            audit.select("records", "repeated_ids"), [(20_000, 1000), (1, 0)]
        )
    assert 0 < shuffle_metrics.most_rows_to_a_task < 1200


def test_merge_does_not_shuffle_unchanged_records(spark, as_if_large, tmp_path):
    log = [("20220402.json", f"r{n}", ("c", "VOD", n)) for n in range(5000)]
    store = ViewingLogStore(spark, str(tmp_path))
    store.load(create_df(spark, schemas.VIEWING_LOG, log))
    with measured_shuffles(spark) as shuffle_metrics:
        store.merge(
            delivery(spark, *(("20220403.json", f"r{n}", -1) for n in range(15)))
        )
    updated = [("20220403.json", f"r{n}", "c", "VOD", -1, "updated") for n in range(15)]
    assert_rows_equal(
        store.read(), updated + [(*row[:2], *row[2], "kept") for row in log[15:]]
    )
    assert 0 < shuffle_metrics.rows < len(log) / 5
