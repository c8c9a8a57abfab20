"""Edge-case rows for every table. All texts, including malformed ones, are synthetic."""

import json
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    START_EPOCH_SECONDS,
    TABLES,
    make_feed_line,
    append_rows,
    line,
    message,
    post,
)

# Midnight UTC in the middle of the sample data: a window, hour and day boundary.
MIDNIGHT_OFFSET_SECONDS = 1710028800 - START_EPOCH_SECONDS

EDGE_CASE_TEXTS = [
    "",
    " ",
    "#a  b ",
    "#a\n#b",
    "#a\r\n#b\r#c\r",
    "#b\r\r",
    "\n#c\n",
    "#a\t#b #a\u00a0#b #a\u2028#b",
    "#a #A #a, c# # #a#b #a #1 #_ plain",
    "#\uffff #\U0001f600 #z #é #e\u0301 ＃Ｗｉｄｅ ﹟small",
    "THE Cat's @name http://made.up/#x 3d-print a:/b",
    " ".join(f"#many{n}" for n in range(80)),
    " ".join(f"#many{n}" for n in range(10, 90)),
    "filler " * 3000 + "#last",
]
_BOUNDARY_OFFSETS = [
    MIDNIGHT_OFFSET_SECONDS - 30,
    MIDNIGHT_OFFSET_SECONDS - 0.000001,
    MIDNIGHT_OFFSET_SECONDS,
    MIDNIGHT_OFFSET_SECONDS + 30.000001,
]
_OFFSET_TEXT_PAIRS = [
    (seconds, text) for text in EDGE_CASE_TEXTS for seconds in _BOUNDARY_OFFSETS
]
_EDGE_CASE_COORDINATES = [
    (-130, 50),
    (180, 90),
    (-180, -90),
    (0, 0),
    (-0.5, -0.5),
    (nan, 1),
    (1, None),
    (inf, 1),
]

EDGE_CASE_ROWS = {
    "posts": [
        *(
            post(n, seconds, text)
            for n, (seconds, text) in enumerate(_OFFSET_TEXT_PAIRS)
        ),
        *(
            post(100 + n, MIDNIGHT_OFFSET_SECONDS, "#here", lon=x, lat=y)
            for n, (x, y) in enumerate(_EDGE_CASE_COORDINATES)
        ),
        *(
            post(150 + n, MIDNIGHT_OFFSET_SECONDS, "there", lon=x, lat=y)
            for n, (x, y) in enumerate(_EDGE_CASE_COORDINATES)
        ),
        *[post(-5, MIDNIGHT_OFFSET_SECONDS, "#copy #a", user_id=None, lang=None)] * 3,
        post(
            200,
            MIDNIGHT_OFFSET_SECONDS - 1,
            "#first #a",
            received=MIDNIGHT_OFFSET_SECONDS + 59.999999,
            lon=5,
            lat=5,
        ),
        post(
            200,
            MIDNIGHT_OFFSET_SECONDS - 1,
            "#second #a",
            received=MIDNIGHT_OFFSET_SECONDS + 60,
            lang="*",
        ),
        post(
            200,
            MIDNIGHT_OFFSET_SECONDS + 70,
            "#third #a",
            received=MIDNIGHT_OFFSET_SECONDS + 80,
            lang="EN",
        ),
        post(
            200,
            MIDNIGHT_OFFSET_SECONDS + 130,
            "#a",
            received=MIDNIGHT_OFFSET_SECONDS + 90,
            lang="",
        ),
        post(
            201,
            MIDNIGHT_OFFSET_SECONDS,
            "untagged at first",
            received=MIDNIGHT_OFFSET_SECONDS - 5,
        ),
        post(
            201,
            MIDNIGHT_OFFSET_SECONDS,
            "#tagged later",
            received=MIDNIGHT_OFFSET_SECONDS + 5,
        ),
    ],
    "feed_lines": [
        *(
            make_feed_line(
                n, seconds, json.dumps({"id": n // 2, "text": text, "lang": "en"})
            )
            for n, (seconds, text) in enumerate(_OFFSET_TEXT_PAIRS)
        ),
        make_feed_line(
            100,
            MIDNIGHT_OFFSET_SECONDS,
            '{"text":"","lang":"en","coordinates":[100,-20.0]}',
        ),
        make_feed_line(
            101,
            MIDNIGHT_OFFSET_SECONDS,
            '{"text":"x","lang":"en","coordinates":["1",2],"id":1.0}',
        ),
        make_feed_line(
            102,
            MIDNIGHT_OFFSET_SECONDS,
            '{"id":300,"text":"#new","delete":{"status":{"id":200}}}',
        ),
        make_feed_line(
            103, MIDNIGHT_OFFSET_SECONDS, '{"\\u0064elete":{"status":{"id":-5}}}'
        ),
        make_feed_line(
            104, MIDNIGHT_OFFSET_SECONDS, '{"delete":{"status":{"id":"9"}}}'
        ),
        make_feed_line(105, MIDNIGHT_OFFSET_SECONDS - 70, '{"limit":{"track":9}}'),
        make_feed_line(106, MIDNIGHT_OFFSET_SECONDS, '{"limit":{"track":4}}'),
        make_feed_line(107, MIDNIGHT_OFFSET_SECONDS + 70, '{"limit":{"track":-1}}'),
        make_feed_line(108, MIDNIGHT_OFFSET_SECONDS + 4000, "   "),
        make_feed_line(109, MIDNIGHT_OFFSET_SECONDS + 4010, "\t"),
        make_feed_line(110, MIDNIGHT_OFFSET_SECONDS + 4050, '{"text":"cut\r\noff'),
    ],
    "socket_lines": [line(seconds, text) for seconds, text in _OFFSET_TEXT_PAIRS],
    "topic_messages": [
        *(
            message(n * 2, seconds, text.encode())
            for n, (seconds, text) in enumerate(_OFFSET_TEXT_PAIRS)
        ),
        *[message(1, MIDNIGHT_OFFSET_SECONDS, b"#twice", key=b"7")] * 2,
        message(3, MIDNIGHT_OFFSET_SECONDS, None),
        message(5, MIDNIGHT_OFFSET_SECONDS, b"#a \xc3"),
        message(7, MIDNIGHT_OFFSET_SECONDS, b"#a \xed\xa0\x80"),
        message(9, MIDNIGHT_OFFSET_SECONDS, b"#a \xc0\xaf"),
        message(-1, MIDNIGHT_OFFSET_SECONDS, b"#elsewhere", topic="other"),
    ],
    "feed_selections": [
        (-1, None, None, None, True),
        (101, [None], [None], ["", None], False),
        (102, None, [(0, 0, nan, nan)], None, False),
        (103, None, [(-inf, -inf, inf, inf)], ["#here"], True),
        (104, ["", "EN"], None, ["#last", "\n#", "#a"], False),
    ],
    "stop_words": [("en", "The"), ("en", "the"), ("und", "filler")],
}


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    for table in TABLES:
        append_rows(output_dir, table, pq.read_table(sample_dir / f"{table}.parquet"))
        append_rows(output_dir, table, EDGE_CASE_ROWS[table])
