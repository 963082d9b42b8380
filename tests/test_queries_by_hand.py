"""Test reports on a small synthetic dataset against hand-computed results.

The reference SQL can share the implementation's misreading of a rule, so these expected rows are
derived directly from the rules for ties, nulls and boundaries.
"""

from datetime import date, datetime, timedelta

import pytest

from tests import odd_tables
from tests.comparison import assert_rows_equal, create_df
from watchmill.domain import GENRES
from watchmill.plans.profile_history import collapse_snapshots_to_intervals
from watchmill.queries.catalog import QUERIES

TV = "Truyen Hinh"
FILM = "Phim Truyen"
KIDS = "Thieu Nhi"
BOTH = "Phim Truyen-Truyen Hinh"
APRIL_1, APRIL_3, APRIL_8, MAY_2 = (
    date(2022, *day) for day in ((4, 1), (4, 3), (4, 8), (5, 2))
)
TITLE = "Tây Du Ký"
SLIP = "tay du kyy"
FAR = "TAYDUKYYZ"


def at(minute: int) -> datetime:
    return datetime(2022, 6, 1, 12) + timedelta(minutes=minute)


TABLES = {
    "viewing_log": [
        *[("20220401.json", "r1", ("a", "CHANNEL", 10))] * 2,
        ("20220401.json", None, ("b", "CHANNEL", 45)),
        ("20220401.json", None, ("0", "VOD", 1)),
        ("20220403.json", None, ("c", "CHILD", None)),
        ("20220403.json", None, ("a", "vod", 1)),
        ("20220403.json", None, None),
        ("20220408.json", None, ("a", "VOD", 20)),
        ("20220408.json", None, ("b", "CHANNEL", None)),
        ("20220431.json", None, ("a", "VOD", 99)),
        ("20220502.json", None, ("a", "VOD", 5)),
        ("20220502.json", None, ("c", "CHILD", None)),
        ("20220502.json", None, ("d", "FIMS", -3)),
    ],
    "search_log": [
        *(("20220601", at(0), user, SLIP) for user in ("12", "012", "x")),
        *[("20220601", at(5), "12", TITLE)] * 2,
        ("20220601", at(1), "012", TITLE),
        *[("20220601", None, "012", "vtv3 ")] * 2,
        ("20220601", at(1), "x", "love"),
        ("20220601", at(7), "x", None),
        ("20220601", datetime(2022, 5, 30), None, " "),
        *(("20220701", None, "12", keyword) for keyword in ("vtv3", "vtv3", TITLE)),
        ("20220701", None, "012", "vtv3 "),
        *(("20220701", None, "y", keyword) for keyword in ("potter", FAR)),
        ("old_1", at(0), "z", "tayduky"),
    ],
    "label_lines": [
        *enumerate(
            ["# Batch 1", "vtv3 ### TV Channel", "vtv3 ### TV Channel", "vtv3 ### News"]
        ),
        *enumerate(
            [f"{TITLE} ### C Drama", "love ### Romance", "love", "potter ### Fantasy"],
            4,
        ),
    ],
    "keyword_list": list(zip(["love", "potter", " a", "b", None])),
    "response_log": [
        (
            1,
            "b1",
            datetime(2022, 8, 3),
            ["love", "love", "potter"],
            "love ### Drama\npotter ### Fantasy\nLove ### Drama",
            None,
        ),
        (2, "b2", datetime(2022, 8, 3), ["a"], None, "timeout"),
        (3, "b2", datetime(2022, 8, 4), ["a"], "a ### News\na ### News", None),
    ],
}

_EXPECTED_AUDIT = {
    APRIL_1: (4, 1, 0, 3, 0, 1, False),
    APRIL_3: (3, 1, 1, 1, 1, 0, False),
    APRIL_8: (2, 0, 0, 2, 1, 0, False),
    MAY_2: (3, 0, 0, 3, 2, 0, False),
}
_EXPECTED_SEGMENTS = [
    *((favourite, BOTH, 1, 40) for favourite in (TV, "ALL")),
    *((favourite, TV, 1, 45) for favourite in (TV, "ALL")),
    *((favourite, "", 1, None) for favourite in ("None", "ALL")),
    *[(TV, "ALL", 2, 85), ("None", "ALL", 1, None), ("ALL", "ALL", 3, 85)],
]


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, odd_tables.write(tmp_path, tables)
    )


def test_spike_detection_has_no_minimum_user_count(query):
    def make_searches(keyword, users_by_day):
        for day, user_count in users_by_day.items():
            yield from [
                (f"202206{day:02d}", None, f"u{n}", keyword) for n in range(user_count)
            ] * 2

    baseline = dict.fromkeys(range(1, 8), 1)
    log_rows = [
        *make_searches("tripled", {**baseline, 8: 3}),
        *make_searches("doubled", {**baseline, 8: 2}),
        *make_searches("too early to judge", {7: 9}),
        *make_searches("back after a week", {1: 9, 9: 1}),
        ("20220608", None, None, "doubled"),
    ]
    assert_rows_equal(
        query("keyword_daily_spikes", search_log=log_rows),
        [
            ("tripled", date(2022, 6, 8), 3, 1.0),
            ("back after a week", date(2022, 6, 9), 1, 0.0),
        ],
    )


def test_resends_are_detected_across_both_month_boundaries(query):
    def make_views(contract, record_id, app, duration, *days):
        return [
            (f"2022{day}.json", record_id, (contract, app, duration)) for day in days
        ]

    log_rows = [
        *make_views("from march", "r1", "VOD", 30, "0331", "0401"),
        *make_views("from march", None, "CHANNEL", 1, "0402", "0403", "0404", "0405"),
        *make_views("only resent", "r2", "VOD", None, "0331", "0331", "0401"),
        *make_views("into may", "r3", "VOD", 7, "0430", "0430", "0501"),
        *make_views("other month", "r4", "VOD", 7, "0501", "0502"),
        *make_views("corrected", "r5", "VOD", 7, "0410"),
        *make_views("corrected", "r5", "VOD", 8, "0411"),
    ]
    assert_rows_equal(
        query("viewing_resend_impact", viewing_log=log_rows),
        [
            ("from march", 1, 30, FILM, TV, "High", "Low"),
            ("only resent", 1, 0, None, None, "Low", None),
            ("into may", 2, 14, FILM, FILM, "Low", "Low"),
        ],
    )


def test_profile_change_or_missing_week_closes_interval(spark):
    sundays = [APRIL_3 + timedelta(weeks=week) for week in range(6)]
    favourites = {0: TV, 1: TV, 2: None, 3: TV, 5: TV}
    rows = [
        (sundays[week], "a", favourite, "Low") for week, favourite in favourites.items()
    ]
    snapshots_df = create_df(
        spark, "as_of date, Contract string, MostWatch string, Active string", rows
    )
    assert_rows_equal(
        collapse_snapshots_to_intervals(snapshots_df),
        [
            ("a", favourites[first], "Low", sundays[first], sundays[last])
            for first, last in ((0, 1), (2, 2), (3, 3), (5, 5))
        ],
    )
