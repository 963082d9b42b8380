"""Small edge-case tables with nulls, ties, duplicates, unmatched keys and malformed text.

All values are synthetic, including the malformed JSON and the extra text in model responses.
"""

from __future__ import annotations

import json
import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from watchmill.domain import APP_TYPES

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_SOURCE_TYPE = pa.struct({"Contract": _TEXT, "AppName": _TEXT, "TotalDuration": _LONG})
_COLUMNS = {
    "viewing_log": {"file_name": _TEXT, "_id": _TEXT, "_source": _SOURCE_TYPE},
    "viewing_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "received_at": _TIME,
        "line": _TEXT,
    },
    "search_log": {
        "folder": _TEXT,
        "searched_at": _TIME,
        "user_id": _TEXT,
        "keyword": _TEXT,
    },
    "keyword_list": {"keyword": _TEXT},
    "label_lines": {"line_no": _LONG, "line": _TEXT},
    "response_log": {
        "call_id": _LONG,
        "batch_id": _TEXT,
        "finished_at": _TIME,
        "keywords": pa.list_(_TEXT),
        "response": _TEXT,
        "error": _TEXT,
    },
}

_DAYS = (
    "0331 0401 0402 0403 0404 0410 0411 0430 0501 0502 0503 0508 0509 0531 0720".split()
)
_INVALID_FILE_NAMES = [
    "20220431.json",
    "20220402_copy.json",
    "20220403.json\n",
    "2022040.json",
    "",
]
_FILES = [f"2022{day}.json" for day in _DAYS] * 3 + _INVALID_FILE_NAMES
_CONTRACTS = [
    None,
    "",
    "0",
    "00",
    " 0",
    "c1 ",
    "C1",
    "x" * 400,
    *(f"c{n}" for n in range(25)),
]
_APPS = [*APP_TYPES, *APP_TYPES, None, "channel", "VOD ", "APP"]
_DURATIONS = [None, None, None, 0, -5, 10, 10, 10, 20, 30, 2**33]

_FOLDER_DAYS = [
    "20220531",
    "20220601",
    "20220602",
    "20220630",
    "20220701",
    "20220702",
    "20220801",
]
_IRREGULAR_FOLDER_NAMES = [
    "20220601_retry",
    "old_20220610",
    "20220631",
    "202207",
    "2022",
]
_USERS = [
    None,
    None,
    "",
    "12",
    "0012",
    "2147483647",
    "2147483648",
    "guest",
    "12\n",
    "-1",
    "१२",
]
_KEYWORDS = [
    *[
        None,
        "",
        "  ",
        "\t",
        "null",
        r"\N",
        r"\\N",
        "keyword",
        "???",
        "星雨",
        "a,b",
        "back\\slash",
    ],
    *[
        '"quoted"',
        'say "hi"',
        "two\nlines",
        "carriage\rreturn",
        "a ### b",
        "# batch 3",
        "love 🎬",
    ],
    *[
        "love",
        "love ",
        " love",
        "LOVE",
        "love\xa0",
        "iron glove",
        "VTV3",
        "vtv running",
        "potter",
    ],
    *[
        "bóng đá anh",
        "bong da anh",
        "BÓNG ĐÁ ANH",
        "bongdaanh",
        "bong da an",
        "bong da a",
    ],
    *[
        unicodedata.normalize("NFD", "bóng đá anh"),
        "bong ba anh",
        "hong ba anh",
        "bong da anh 2",
    ],
    *[
        "master key",
        "masterkey",
        "master kex",
        "long title " * 30,
        "long title " * 30 + "x",
    ],
]
_CATEGORIES = [
    "Sports",
    "Sports",
    "Romance",
    "Action",
    "C Drama",
    "Comedy",
    "Other",
    "drama",
]


def _generate_viewing_log(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(600):
        contract = "hot" if rng.random() < 0.3 else rng.choice(_CONTRACTS)
        source = (contract, rng.choice(_APPS), rng.choice(_DURATIONS))
        record_id = rng.choice(
            [None, "", f"r{rng.randrange(9)}", f"r{rng.randrange(300)}"]
        )
        rows.append(
            (rng.choice(_FILES), record_id, None if rng.random() < 0.03 else source)
        )
    return rows + rng.choices(rows, k=60)


def _generate_viewing_lines(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        duration = rng.choice(
            [*_DURATIONS, *_DURATIONS, "45", 12.5, True, 2**63, -(2**63)]
        )
        source = {
            "Contract": rng.choice([*_CONTRACTS, 7]),
            "AppName": rng.choice(_APPS),
        }
        if rng.random() < 0.9:
            source["TotalDuration"] = duration
        record = {
            "_source": rng.choice([source] * 12 + [None, "withheld", [1], {}]),
            "note": 'a "quoted" {note}',
            "_id": rng.choice([f"r{rng.randrange(60)}"] * 9 + [None, 5, ""]),
        }
        if duration == -(2**63):
            record["_id"] = None
        text = json.dumps(record)
        return rng.choice(
            [text] * 20 + [f" {text} ", text[:-1], text + " x", "", " \t", "[1]"]
        )

    received_times = [
        datetime(2022, 4, 20),
        datetime(2022, 4, 21),
        datetime(2022, 6, 1),
    ]
    return [
        (n * 3, rng.choice(_FILES), rng.choice(received_times), generate_line())
        for n in range(250)
    ]


def _generate_search_log(rng: random.Random) -> list[tuple]:
    users = [*_USERS, *(str(n) for n in range(100, 125))]
    gap_seconds = [0, 0, 20, 60, 300, 300.000001, 1800, 1800.000001, 5000]
    rows = []
    for _ in range(260):
        day = rng.choice(_FOLDER_DAYS)
        user = "shared" if rng.random() < 0.3 else rng.choice(users)
        start_offset = timedelta(
            days=-rng.choice([0, 0, 0, 1, 2, 3]), minutes=rng.choice([0, 27, 1438])
        )
        event_time = datetime.strptime(day, "%Y%m%d") + start_offset
        for _ in range(rng.randint(1, 6)):
            folder = rng.choice([day] * 25 + _IRREGULAR_FOLDER_NAMES)
            keyword = rng.choice(_KEYWORDS[rng.choice([0, 0, 28]) :])
            searched_at = rng.choice(
                [event_time] * 25 + [None, datetime(1969, 12, 31, 23, 58)]
            )
            rows.append((folder, searched_at, user, keyword))
            event_time += timedelta(seconds=rng.choice(gap_seconds))
    return rows + rng.choices(rows, k=60)


def _generate_response_line(rng: random.Random, keyword: str) -> str:
    category = rng.choice(_CATEGORIES)
    well_formed = f"{keyword} ### {category}"
    malformed = [
        keyword,
        f"{keyword} ###",
        f"{keyword} ### ",
        f"### {category}",
        f" ### {category}",
    ]
    edge_cases = [
        f"  {well_formed}",
        f"{well_formed} ### extra",
        f'"{keyword}" ### {category}',
    ]
    noise = ["", " \t", "# Batch 2", "\t# BATCH ### Sports", "Here is the list:"]
    return rng.choice([well_formed] * 25 + malformed + edge_cases + noise)


def _get_sendable_keywords() -> list[str]:
    return [
        keyword for keyword in _KEYWORDS if keyword and not set(keyword) & set('#"\r\n')
    ]


def _generate_response_log(rng: random.Random) -> list[tuple]:
    rows = []
    for call_id in range(14):
        requested = [
            keyword.strip(" ")
            for keyword in rng.choices(_get_sendable_keywords()[::2], k=call_id % 6)
        ]
        lines = [
            _generate_response_line(rng, keyword)
            for keyword in [*requested, *requested[:2], "unasked"]
        ]
        failures = [(None, "timeout"), (None, None), (lines[0], "cut off")]
        response, error = rng.choice([("\n".join(lines), None)] * 8 + failures)
        finished_at = datetime(2022, 8, rng.choice([3, 4, 6]))
        keywords = requested + [None] * (call_id % 5 == 1)
        rows.append(
            (call_id, f"b{call_id // 2}", finished_at, keywords, response, error)
        )
    return rows


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    labelled_keywords = rng.sample(_get_sendable_keywords(), 16)
    return {
        "viewing_log": _generate_viewing_log(rng),
        "viewing_lines": _generate_viewing_lines(rng),
        "search_log": _generate_search_log(rng),
        "keyword_list": [(keyword,) for keyword in _KEYWORDS * 2],
        "label_lines": [
            (n * 2, _generate_response_line(rng, rng.choice(labelled_keywords)))
            for n in range(70)
        ],
        "response_log": _generate_response_log(rng),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table. Tables missing from ``tables`` are written with no rows."""
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
