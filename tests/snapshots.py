"""Snapshot test data. All rows are synthetic, and many are intentionally malformed."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.snapshot import TABLES, table_path
from tests.builders import at, message, payload


def write_snapshot(folder: Path, **tables: list[tuple]) -> str:
    """Write a snapshot with the given rows. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            table_path(str(folder), name),
        )
    return str(folder)


_MULTIBYTE_ID = "\N{CLAPPER BOARD}" * 21
_NBSP = "\N{NO-BREAK SPACE}"

_EVENTS = [
    ("like", "bob", "p1", at("02:05")),
    ("like", "bob", "p1", at("02:05")),
    ("like", "Bob", "p1 ", at("02:06")),
    ("repost", "cy", "p1", at("02:59:59.999999")),
    ("like", "ann", "p1", at("03:00")),
    ("repost", "bob", "p9", at("03:10", day=9)),
    ("like ", "bob", "p2", at("01:00")),
    ("LIKE", "", "", at("05:00")),
    ("view", "cy", "p8", at("06:00", day=8)),
    ("repost", "ann", "p3", at("23:59:59")),
    ("repost", "cy", _MULTIBYTE_ID, at("00:00", day=11)),
    ("repost", _MULTIBYTE_ID, "p3", at("00:00", day=11)),
    ("like", "", "p2", datetime(1969, 12, 31, 23, 30)),
]

_PAYLOADS = [
    payload("like", "bob", "p1", at("02:30")),
    payload("like", "bob", "p1", at("02:30")),
    payload("repost", "bob", "p7", at("03:00")),
    payload("like", "bob", "p7", "2024-03-10T03:30:00.000001999Z"),
    payload("like", "dee", "p5", "2024-03-11T05:15+05:30"),
    payload("like", "dee", "p5", "2024-03-10 16:15:00-08:00"),
    payload("new_post", "eve", "p9", at("14:00")),
    payload("new_post", "fay", "p9", at("01:00")),
    payload("new_post", "fay", "p1"),
    payload("new_post", "gus", "p7", "2024-03-12"),
    payload("new_post", "gus", "p8", ""),
    payload("new_post", "gus", "p6", "yesterday"),
    payload("new_post", None, "p6"),
    payload("new_post", "x" * 22, "y" * 22),
    payload("like", 7, -8),
    payload("like", "", "", "1582-10-10T01:00"),
    payload("like", _MULTIBYTE_ID, _MULTIBYTE_ID, at("00:10", day=11)),
    payload("like", 1.5, ["p1"]),
    payload("like", "bob", "p1", "2024-02-30T10:00"),
    payload("like", "bob", "p1", 1710000000),
    payload("view", "bob", "p1"),
    payload("like", "bob", "p1") + b" again",
    b'{"event_type": "view", "event_type": "\\u006cike", "user_id": "a\\"b\\\\", "post_id": "p2", "timestamp": null}',
    b'{"event_type": "like", "user_id": "bob", "post_id": "p1",}',
    b'{"event_type": "like", "user_id": "\xff", "post_id": "p1"}',
    b"[1]",
    b"",
    None,
]

_TAG_TEXTS = [
    "Great film",
    " great\tFILM! ",
    "the dull, dull film",
    "",
    " ",
    _NBSP,
    "x",
    "NULL",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
]

EDGE_CASE_ROWS = {
    "raw_events": [(3 * index - 5, *event) for index, event in enumerate(_EVENTS)],
    "dm_posts": [
        ("p1", "ann", at("02:00")),
        ("p2", "dee", at("13:30")),
        ("p3", "cy", at("04:00", day=11)),
        ("", "", at("05:00")),
        (_MULTIBYTE_ID, _MULTIBYTE_ID, at("07:00", day=7)),
    ],
    "topic_messages": [
        message(
            2**31 - 9 + 2 * index,
            value,
            at(f"{2 + 7 * index % 5:02d}:00"),
            partition=index % 3,
        )
        for index, value in enumerate(_PAYLOADS)
    ],
    "movie_ratings": [
        (1, 10, 4.0, 1000),
        (1, 10, 4.0, 1000),
        (1, 10, 2.5, 5_000_000),
        (1, 20, 10.0, 1710036000),
        (2, 10, 0.25, None),
        (2, 30, None, 50),
        (-4, 20, 3.0, -86400),
        (2**40, 99, 5.0, 7),
        (None, 10, 1.0, 9),
        (5, None, 1.0, 9),
        (6, 40, None, None),
        (None, None, None, None),
    ],
    "movie_tags": [
        *[(1, 10, text, 400_000 * index) for index, text in enumerate(_TAG_TEXTS)],
        (1, 10, "Great film", 0),
        (1, 20, "great great cast", 1710037800),
        (2, 10, "dull", 4),
        (2, 30, "dull film", None),
        (-4, 20, None, 3),
        (3, 50, "dull film", 1),
        (2**40, 99, "unique", 8),
        (None, 10, "great", 1),
        (5, None, "great", 1),
    ],
    "movies": [
        (10, "First (2001)", "Drama|Drama||Comedy "),
        (20, None, None),
        (30, "Third ", "(no genres listed)"),
        (40, "Fourth", "|"),
        (60, "Unrated", "Drama"),
    ],
    "stop_words": [("the",), ("don't",), ("c++",), ("--",), ("",), ("é",)],
    "ratings_csv": list(
        enumerate(
            [
                "userId,movieId,rating,timestamp",
                "1,10,3.5,5000000",
                '"1","20","4","1"',
                "+7,010,-1.5,-3",
                "7,10,4.5,-3",
                ',,"",',
                "",
                " ",
                "userId,movieId,rating,timestamp",
                "1,10,4,5,6",
                "1;10;4;5",
                "1,10,1e3,5",
                "1,10,NaN,5",
                "1, 10,4.0,5",
                "9223372036854775808,10,4.0,5",
            ]
        )
    ),
    "tags_csv": list(
        enumerate(
            [
                "userId,movieId,tag,timestamp",
                '1,10,"dark, ""slow""",7',
                '1,10,"back\\",8',
                "1,20, padded ,",
                '1,20,"",9',
                '1,20,"""",9',
                '1,20,"never closed,9',
                '1,20,in"side,9',
                '1,20,"a"b,9',
                "1,20",
            ]
        )
    ),
    "text_lines": list(
        enumerate(
            [
                "\N{BYTE ORDER MARK}The Innsmouth Innsmouth, old-Innsmouth Innsmouths INNSMOUTH! _Innsmouth",
                "",
                " \t\f",
                f"Innsmouth/Innsmouth the{_NBSP}the the\vend\r",
                "don't DON'T don'ts C++ c++17 -- a--b ?--? é É éInnsmouth \N{MATHEMATICAL BOLD CAPITAL A}Innsmouth",
                '"quoted" back\\slash NULL \N{CLAPPER BOARD} \N{FULLWIDTH TILDE}',
            ]
        )
    ),
    "documents": [
        (1, "a b a\nc", "en"),
        (2, "a b a\nc", "en"),
        (3, None, "de"),
        (4, "x  y", None),
        (5, " ", "fr"),
    ],
}
