"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import warc_records
from tallyhouse.llm.steps import settle
from tallyhouse.llm.warc import (
    ArchiveLayout,
    mark_revisits,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpora import generate_text, to_multiset

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
FORGED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\x00é😀"
PAGES = [
    (1, None, None),
    (2, "http://example.com/a b\r\nWARC-Type: x", ""),
    (3, "http://example.com/é", FORGED_WARC_RECORD * 30),
    (3, "http://example.com/é", FORGED_WARC_RECORD * 30),
    (3, "http://example.com/other", "same id"),
    (None, "http://example.com/", "same id"),
    (None, "http://example.com/", "no id"),
    (-4, "", generate_text(1, 30_000)),
    *[(10 + n, f"http://example.com/{n}", generate_text(2, 200)) for n in range(20)],
]


def build_segments(record_id, block, segment_size=40):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024",
        "WARC-Target-URI": "about:blank",
    }
    return [
        gzip.decompress(member)
        for member in warc_records.compressed_segments(headers, block, segment_size)
    ]


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        warc_records.http_payload(
            CHUNKED_RESPONSE_HEADER + warc_records.encode_chunked(payload, chunk_size)
        )
        == payload
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADER
            + b"A;name=value\r\n0123456789\r\n1\nx\n0\r\nTrailer: yes\r\n\r\n",
            b"0123456789x",
        ),
        (
            b"HTTP/1.1 200 OK\r\n\r\n1\r\nTransfer-Encoding: chunked\r\n",
            b"1\r\nTransfer-Encoding: chunked\r\n",
        ),
        (CHUNKED_RESPONSE_HEADER + b"5\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"3\r\nabc\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"f" * 40 + b"\r\nabc", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_http_payload_handles_third_party_and_malformed_framing(message, payload):
    assert warc_records.http_payload(message) == payload


@pytest.mark.parametrize("min_revisit_bytes", [0, 100])
def test_pages_round_trip_when_segments_span_files(
    scattered, tmp_path, min_revisit_bytes
):
    pages = scattered.createDataFrame(PAGES, "page_id long, url string, html string")
    pages = pages.selectExpr("*", "1 AS payload", "2 AS sha1", "3 AS original")
    archive_dir = tmp_path / "archives"
    write_archives(
        pages,
        str(archive_dir),
        min_revisit_bytes,
        layout=ArchiveLayout(500, 64, records_per_file=50),
    )
    records = resolve_revisits(
        settle(read_archives(scattered, str(archive_dir))), "payload"
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = min(
            (page[0] for page in PAGES if (page[2] or "") == (html or "") and page[0]),
            default=None,
        )
        refers_to = (
            original_id
            if original_id != page_id and len(payload) >= min_revisit_bytes
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            payload,
            digest,
            "revisit" if refers_to else "response",
            refers_to,
            None,
        )

    actual_df = records.select(
        "page_id", "payload", "payload_digest", "record_type", "refers_to", "problem"
    )
    assert to_multiset(actual_df) == to_multiset(
        build_expected_row(page_id, html) for page_id, _, html in PAGES
    )

    remaining = b"".join(
        file.read_bytes() for file in archive_dir.glob("part-*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
        assert (
            decompressor.eof
            and members[-1].startswith(b"WARC/1.1\r\n")
            and members[-1].endswith(b"\r\n\r\n")
        )
    assert sum(b"WARC-Type: continuation" in member for member in members) > 100


def test_corruption_is_reported_per_record(scattered, tmp_path):
    block = bytes(range(256))
    complete, missing_middle, missing_first, missing_last = (
        build_segments(name, block)
        for name in ("whole", "gapped", "headless", "endless")
    )
    wrong_length = [
        part.replace(b"Total-Length: 256", b"Total-Length: 255")
        for part in build_segments("misstated", block)
    ]
    (broken_framing,), (wrong_digest,) = build_segments(
        "unframed", CHUNKED_RESPONSE_HEADER + b"zz", 99
    ), build_segments("altered", b"text")
    records = [
        *complete,
        complete[2],
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_first[1:],
        *missing_last[:-1],
        *wrong_length,
        broken_framing.replace(
            b"WARC-Date",
            b"Content-Type: application/http;\r\n msgtype=response\r\nWARC-Date",
        ),
        wrong_digest.replace(b"WARC-Block-Digest", b"WARC-Payload-Digest").replace(
            b"text", b"test"
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + build_segments("cut", b"0123456789")[0][:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    records_df = read_archives(scattered, str(tmp_path))
    actual_df = records_df.selectExpr(
        "coalesce(headers['warc-segment-origin-id'], record_id)", "problem", "payload"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("altered", "wrong_digest", b"test"),
        ("cut", "unreadable", None),
        ("endless", "missing_segment", None),
        ("gapped", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("misstated", "wrong_length", None),
        ("unframed", "broken_framing", None),
        ("whole", None, block),
    ]


def test_revisit_joins_split_skewed_partitions(spark_without_broadcasts):
    spark = spark_without_broadcasts
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    pages = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS page_id",
        "sha2(string(id), 512) AS url",
        "string(if(id % 3 = 0, 0, id)) AS html",
    )
    records = pages.selectExpr(
        "*",
        "string(page_id) AS record_id",
        "if(html = string(page_id), 'response', 'revisit') AS record_type",
        "html AS refers_to_record",
    )
    for joined_df, original_id_col in [
        (mark_revisits(pages), "revisits"),
        (resolve_revisits(records), "refers_to"),
    ]:
        assert [row[original_id_col] for row in joined_df.collect()].count(0) == 9_999
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
