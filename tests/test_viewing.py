import re
from datetime import date

import pytest

from tests import examples
from tests.comparison import assert_rows_equal, create_df, physical_plan
from watchmill.domain import APRIL, DateRange, ViewingRules
from watchmill.errors import ConfigurationError
from watchmill.operators.viewing import (
    distinct_contract_days,
    contract_profiles,
    extract_valid_views,
)
from watchmill.plans.content_summary import build_profiles
from watchmill.reports.activity import (
    outlier_days,
    rolling_active_counts,
    activity_streaks,
)
from watchmill.sources import schemas
from watchmill.sources.data_folder import DataFolder

VIEWS_SCHEMA = "Contract string, Type string, TotalDuration bigint, Date date"


@pytest.fixture
def log(spark):
    return create_df(spark, schemas.VIEWING_LOG, examples.VIEWING_LOG)


def create_april_views_df(spark, durations_by_day):
    rows = [
        ("c", "The Thao", duration, date(2022, 4, day))
        for day, duration in durations_by_day.items()
    ]
    return create_df(spark, VIEWS_SCHEMA, rows)


def test_profiles_handle_ties_nulls_and_active_threshold(log):
    assert_rows_equal(build_profiles(log, APRIL), examples.EXPECTED_PROFILES)


def test_profiles_are_independent_of_partitioning_and_span_hint(log):
    assert_rows_equal(
        contract_profiles(extract_valid_views(log.repartition(7))),
        examples.EXPECTED_PROFILES,
    )


def test_profiles_include_columns_for_unwatched_types(log):
    assert_rows_equal(
        build_profiles(log.filter("_source.Contract = 'c1'"), APRIL),
        examples.EXPECTED_PROFILES[:1],
    )


def test_date_range_is_inclusive(log):
    profiles = build_profiles(log, DateRange(date(2022, 4, 2), date(2022, 4, 4)))
    assert_rows_equal(
        profiles.filter("Contract = 'c1'").select("Total_Truyen_Hinh"), [(30,)]
    )


def test_profiles_use_custom_viewing_rules(log):
    rules = ViewingRules(
        {"APP": "Games"}, placeholder_contracts=("c1",), active_threshold=0
    )
    profiles = build_profiles(log, APRIL, rules)
    assert profiles.columns == [
        "Contract",
        "Total_Games",
        "MostWatch",
        "Taste",
        "Active",
    ]
    assert_rows_equal(profiles, [("c2", 99, "Games", "Games", "High")])


def test_reversed_date_range_raises():
    with pytest.raises(ConfigurationError, match="reversed"):
        DateRange(APRIL.end, APRIL.start)


def test_profile_plan_has_pruned_scan_and_single_shuffle(spark, small_data):
    plan = physical_plan(
        build_profiles(DataFolder(spark, small_data).table("viewing_log"), APRIL)
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "Join" not in plan and "ObjectHashAggregate" not in plan
    assert "GreaterThanOrEqual(file_name,20220401.json)" in plan
    assert "In(_source.AppName" in plan
    assert "_id:string" not in plan


def test_distinct_contract_days_handles_bitmask_boundaries(spark):
    days = [
        date.fromordinal(date(1970, 1, 1).toordinal() + n)
        for n in (-65, -1, 0, 63, 64, 19000)
    ]
    views = create_df(
        spark, VIEWS_SCHEMA, [("c", "The Thao", 1, day) for day in days * 2]
    )
    assert_rows_equal(distinct_contract_days(views), [("c", day) for day in days])


def test_activity_streaks_and_gaps(spark):
    streaks = activity_streaks(
        create_april_views_df(spark, dict.fromkeys([1, 2, 6, 7, 8, 10], None))
    )
    assert_rows_equal(streaks, [("c", 6, date(2022, 4, 1), date(2022, 4, 10), 3, 3, 0)])


def test_rolling_counts_include_days_without_views(spark):
    counts = rolling_active_counts(
        create_april_views_df(spark, dict.fromkeys([1, 2, 3, 4, 13], 1))
    )
    by_day = {row[0].day: row[1:] for row in counts.collect()}
    assert sorted(by_day) == list(range(1, 14))
    assert (by_day[4], by_day[10], by_day[11]) == (
        (1, 1, 1, 0),
        (0, 1, 1, 0),
        (0, 0, 1, 0),
    )
    assert by_day[13] == (1, 1, 1, 1)


def test_outliers_must_exceed_ten_deviations(spark):
    outliers = outlier_days(
        create_april_views_df(spark, {1: 9, 2: 10, 3: 10, 4: 10, 5: 11, 6: 20, 7: 21})
    )
    assert_rows_equal(outliers, [("c", date(2022, 4, 7), 21, 10.0, 1.0)])
