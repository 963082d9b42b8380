import re
import sys
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, create_df
from watchmill.functions.dates import (
    day_of_file_name,
    count_distinct_days,
    truncate_to_hour,
    time_bucket,
)
from watchmill.operators.viewing import with_file_date
from watchmill.session import session_settings


def test_file_dates_match_python_date_parsing(spark):
    file_names = [
        f"{year:04d}{month:02d}{day:02d}.json"
        for year in (0, 999, 1900, 2000, 2022, 2024, 9999)
        for month in range(14)
        for day in range(33)
    ]
    file_names += [
        "+2022041.json",
        " 2022041.json",
        "2022041 .json",
        "2022.401.json",
        "2022041.json",
    ]
    file_names += [
        "20220401.JSON",
        "20220401.json\n",
        "20220401_copy.json",
        "２0220401.json",
        "",
    ]
    dated_df = with_file_date(
        create_df(spark, "file_name string", zip(file_names)).repartition(2)
    )
    assert_rows_equal(dated_df, [(name, day_of_file_name(name)) for name in file_names])


@pytest.mark.parametrize("span", [64, 65, None])
def test_count_distinct_days_at_and_beyond_bitmask_width(spark, span):
    days = [date(1969, 12, 1) + timedelta(days=offset) for offset in range(span or 200)]
    count_df = create_df(spark, "day date", zip(days * 2)).agg(
        count_distinct_days(col("day"), span)
    )
    assert_rows_equal(count_df, [(len(days),)])


def test_hour_truncation_and_time_buckets_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2022, 3, 27, 2, 45)
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        times_df = create_df(spark, "time timestamp_ntz", [(dst_gap_time,)])
        result_df = times_df.select(
            truncate_to_hour(col("time")), time_bucket(col("time"), 30)
        )
        expected_bucket = (dst_gap_time - datetime(1970, 1, 1)) // timedelta(minutes=30)
        assert_rows_equal(result_df, [(datetime(2022, 3, 27, 2), expected_bucket)])
