"""Handwritten sample logs for a few contracts and users, with their expected results."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# (contract, app, duration, days in April 2022), expanded to one record per day.
_VIEWING_SPECS = [
    ("c1", "CHANNEL", 10, [1, 2, 3, 4, 5]),
    ("c2", "VOD", 5, [1, 2, 3, 4]),
    ("c2", "FIMS", 7, [4]),
    ("c2", "APP", 99, [5]),
    ("c3", "KPLUS", 10, [1]),
    ("c3", "SPORT", 20, [1]),
    ("c3", "CHILD", 30, [2]),
    ("c3", "RELAX", 30, [2]),
    ("c4", "RELAX", 0, [1]),
    ("c4", "CHILD", None, [2]),
    ("c5", "CHANNEL", None, [1, 2, 3, 4, 5]),
    ("c6", "channel", 10, [1]),
    ("c6", None, 10, [1]),
    ("0", "CHANNEL", 10, [1]),
    (None, "CHANNEL", 10, [1]),
]
VIEWING_LOG = [
    (f"202204{day:02d}.json", None, (contract, app, duration))
    for contract, app, duration, days in _VIEWING_SPECS
    for day in days
]
EXPECTED_PROFILES = [
    ("c1", None, None, None, None, 50, "Truyen Hinh", "Truyen Hinh", "High"),
    ("c2", None, 27, None, None, None, "Phim Truyen", "Phim Truyen", "Low"),
    ("c3", 30, None, 30, 30, None, "The Thao", "Giai Tri-The Thao-Thieu Nhi", "Low"),
    ("c4", 0, None, None, None, None, "Giai Tri", "Giai Tri", "Low"),
    ("c5", None, None, None, None, None, None, "", "High"),
]

# (folder, user, keyword, search count)
_SEARCH_SPECS = [
    ("20220601", "01", "vtv3", 2),
    ("20220602_retry", "01", "vtv3", 1),
    ("20220601", "01", "potter", 2),
    ("20220701", "01", "running", 2),
    ("20220601", "2", "beta", 2),
    ("20220601", "2", "alpha", 2),
    ("20220701", "3", "bóng đá ", 1),
    ("20220601", "4", None, 2),
    ("20220601", "4", "love", 1),
    ("20220701", "4", "VTV3", 1),
    ("20220701", "4", None, 1),
    ("20220601", "5", "love", 2),
    ("20220601", "5", "love ", 2),
    ("20220601", "5", "potter", 3),
    ("20220701", "5", "vtv3", 1),
    ("20220601", None, "vtv3", 1),
    ("20220701", None, "running", 1),
    ("old_20220610", "01", "stray", 9),
]
SEARCH_LOG = [
    (folder, None, user, keyword)
    for folder, user, keyword, n in _SEARCH_SPECS
    for _ in range(n)
]
EXPECTED_COMPARISON = [
    ("01", "vtv3", "running"),
    ("2", "alpha", None),
    ("3", None, "bóng đá "),
    ("4", None, "VTV3"),
    ("5", "potter", "vtv3"),
    (None, "vtv3", None),
    (None, None, "running"),
]
VOCABULARY = [
    ("vtv3",),
    ("VTV3",),
    ("running",),
    ("alpha",),
    ("potter",),
    ("bóng đá ",),
    (None,),
]

# Mock model responses.
LABEL_TEXT = """\
# Batch 1
vtv3 ### TV Channel
running ### Sports
running ### Reality Show

  # BATCH 2
bóng đá ### Sports ### extra
alpha
alpha ### Action
"potter" ### Fantasy
Here is the list
"""
DICTIONARY = [
    ("vtv3", "TV Channel"),
    ("running", "Reality Show"),
    ("bóng đá", "Sports"),
    ("alpha", None),
    ("potter", "Fantasy"),
    ("Here is the list", None),
]
EXPECTED_CATEGORIES = [
    ("01", "vtv3", "running", "TV Channel", "Reality Show"),
    ("2", "alpha", None, None, None),
    ("3", None, "bóng đá", None, "Sports"),
    ("4", None, "VTV3", None, None),
    ("5", "potter", "vtv3", "Fantasy", "TV Channel"),
    (None, "vtv3", None, "TV Channel", None),
    (None, None, "running", None, "Reality Show"),
]
EXPECTED_HINTED_CATEGORIES = [
    ("01", "vtv3", "running", "TV Channel", "Reality Show"),
    ("2", "alpha", None, "Other", None),
    ("3", None, "bóng đá", None, "Other"),
    ("4", None, "VTV3", None, "TV Channel"),
    ("5", "potter", "vtv3", "Drama", "TV Channel"),
    (None, "vtv3", None, "TV Channel", None),
    (None, None, "running", None, "Reality Show"),
]


def write_day_files(output_dir: Path, log: list[tuple] = VIEWING_LOG) -> str:
    output_dir.mkdir(exist_ok=True)
    for file_name, record_id, values in log:
        source = dict(
            zip(("Contract", "AppName", "TotalDuration"), values), Mac="unread"
        )
        with (output_dir / file_name).open("a", encoding="utf-8") as day_file:
            print(json.dumps({"_id": record_id, "_source": source}), file=day_file)
    return str(output_dir)


def write_search_folders(output_dir: Path, log: list[tuple] = SEARCH_LOG) -> str:
    """Write the search log as Parquet, reversing the column order in every other folder."""
    rows_by_folder = defaultdict(list)
    for name, _, user, keyword in log:
        rows_by_folder[name].append({"user_id": user, "keyword": keyword})
    for index, (name, rows) in enumerate(rows_by_folder.items()):
        (output_dir / name).mkdir(parents=True)
        columns = ["keyword", "user_id"] if index % 2 else ["user_id", "keyword"]
        pq.write_table(
            pa.Table.from_pylist(rows).select(columns),
            output_dir / name / "part.parquet",
        )
    return str(output_dir)


def write_label_file(path: Path) -> str:
    path.write_text(LABEL_TEXT, encoding="utf-8")
    return str(path)
