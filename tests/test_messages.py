"""Tests for topic message parsing and routing. All payloads are synthetic, and many are intentionally malformed."""

import json
import random
import re
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.constraints import EVENT_RULES, check_constraints
from tallyhouse.operators.messages import (
    parse_events,
    compute_partition_health,
    peek_topic,
)
from tallyhouse.schemas import RAW_EVENTS, TOPIC_MESSAGES
from tallyhouse.sources.tables import create_local_df
from tallyhouse.sources.topic import from_kafka_records, kafka_options
from tests.builders import at, message, messages, payload
from tests.comparison import assert_same_rows

BROKER_TIME = at("12:00")
VALID_PAYLOAD = payload("like", "bob", "p1", "2024-03-10T02:30:00Z")
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)


def parse_with_spark(spark, payloads):
    """Return (reason, event_type, user_id, post_id, created_at) for each payload, in input order."""
    parsed_df = parse_events(
        messages(
            spark,
            [
                message(offset, value, BROKER_TIME)
                for offset, value in enumerate(payloads)
            ],
        )
    )
    sorted_rows = sorted(parsed_df.collect(), key=lambda row: row.msg_offset)
    return [
        (row.reason, row.event_type, row.user_id, row.post_id, row.created_at)
        for row in sorted_rows
    ]


def parse_with_python(value):
    """Parse one payload with the standard library, as a reference for the Spark parser."""

    def reject(reason):
        return reason, None, None, None, None

    try:
        document = json.loads(value.decode(), parse_constant=int)
    except ValueError:
        return reject("bad_json")
    if not isinstance(document, dict):
        return reject("bad_json")
    fields = [document.get(name) for name in ("event_type", "user_id", "post_id")]
    if any(type(field) not in (str, int) for field in fields):
        return reject("bad_field")
    fields = [str(field) for field in fields]
    if max(map(len, fields[1:])) > 21:
        return reject("long_id")
    raw_timestamp = document.get("timestamp")
    if raw_timestamp is None or raw_timestamp == "":
        return None, *fields, BROKER_TIME
    if not isinstance(raw_timestamp, str) or not TIMESTAMP_PATTERN.fullmatch(
        raw_timestamp
    ):
        return reject("bad_time")
    try:
        event_time = datetime.fromisoformat(raw_timestamp)
        return (
            None,
            *fields,
            (
                event_time.astimezone(UTC).replace(tzinfo=None)
                if event_time.tzinfo
                else event_time
            ),
        )
    except (ValueError, OverflowError):
        return reject("bad_time")


def assert_parsed_like_python(spark, payloads):
    for value, actual in zip(payloads, parse_with_spark(spark, payloads), strict=True):
        assert actual == parse_with_python(value), value


def test_payload_must_be_single_strict_json_object(spark):
    suffixes = [
        b" x",
        b"]",
        b"}",
        b",",
        b",1",
        b',"last":true',
        b',{"last":true}]}',
        VALID_PAYLOAD,
        b"," + VALID_PAYLOAD,
        b'"',
        b"\x00",
    ]
    malformed = [
        None,
        b"",
        b"null",
        b'"text"',
        b"[" + VALID_PAYLOAD + b"]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.replace(b"bob", b"\xc3"),
        VALID_PAYLOAD.replace(b"bob", b"b\nb"),
        VALID_PAYLOAD.replace(b"bob", b"b\\xb"),
        VALID_PAYLOAD[:-1] + b",}",
        VALID_PAYLOAD[:-1] + b',"n":NaN}',
        VALID_PAYLOAD[:-1] + b',"n":01}',
        b"\xef\xbb\xbf" + VALID_PAYLOAD,
        b'{"timestamp":"x\n,' + VALID_PAYLOAD[1:],
        *[VALID_PAYLOAD + suffix for suffix in suffixes],
    ]
    assert [row[0] for row in parse_with_spark(spark, malformed)] == ["bad_json"] * len(
        malformed
    )
    assert parse_with_spark(spark, [b" \r\n\t" + VALID_PAYLOAD + b"\n "]) == [
        (None, "like", "bob", "p1", at("02:30"))
    ]


def test_parser_handles_large_and_deeply_nested_payloads(spark):
    def build_payload(body):
        return VALID_PAYLOAD[:-1] + b',"body":' + body + b"}"

    valid = [
        build_payload(body)
        for body in (
            b'"' + b'\\\\\\"x' * 500_000 + b'"',
            b"[" * 9999 + b"]" * 9999,
            b"9" * 9999,
        )
    ]
    malformed = [b"[" * 100_000, b'{"a":' * 100_000, b'"' * 100_001, b"\\" * 100_001]
    assert [row[0] for row in parse_with_spark(spark, valid + malformed)] == [
        None
    ] * 3 + ["bad_json"] * 4


def test_extra_keys_of_any_length_are_ignored_but_must_be_well_formed(spark):
    long_key = b"k" * 60_000
    valid_keys = [
        long_key,
        b'\\\\\\"\\n\\u00e9x' * 200_000,
        "\N{CLAPPER BOARD}".encode() * 26_000,
        b"k" * 49_999,
    ]
    malformed_keys = [
        long_key + b"\\x",
        long_key + b"\n",
        long_key + b"\\u12",
        long_key + b'"',
    ]
    payloads = [
        b'{"' + key + b'" :{"' + key + b'":1},' + VALID_PAYLOAD[1:]
        for key in valid_keys + malformed_keys
    ]
    payloads += [
        payload(long_key.decode(), "bob", "p1"),
        VALID_PAYLOAD[:-1] + b"," + b" " * 60_000 + b'":":1}',
    ]
    assert [row[0] for row in parse_with_spark(spark, payloads)] == [None] * 4 + [
        "bad_json"
    ] * 4 + [None] * 2
    assert_parsed_like_python(spark, payloads)


def test_ids_are_strings_or_integers(spark):
    valid_ids = [
        "",
        " padded ",
        "1.5",
        "true",
        '{"id":7}',
        'a"b',
        "a\\",
        '\\"',
        "\N{CLAPPER BOARD}" * 21,
        7,
        -(10**19),
    ]
    actual = parse_with_spark(spark, [payload("like", user, "p") for user in valid_ids])
    assert [row[2] for row in actual] == list(map(str, valid_ids))
    invalid_ids = [None, 1.0, 1e30, True, {"id": 7}, ["bob"]]
    assert {
        row[0]
        for row in parse_with_spark(
            spark, [payload("like", user, "p") for user in invalid_ids]
        )
    } == {"bad_field"}


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    payloads = [
        VALID_PAYLOAD[:-1] + suffix
        for suffix in (b',"user_id":"cy"}', b',"user_id":null}', b',"USER_ID":"cy"}')
    ]
    assert [(row[0], row[2]) for row in parse_with_spark(spark, payloads)] == [
        (None, "cy"),
        ("bad_field", None),
        (None, "bob"),
    ]


def test_first_failed_check_sets_rejection_reason(spark):
    payloads = [
        payload("x", None, "p" * 22, "bad"),
        payload("x", 10**1100, "p", "bad"),
        payload("x", "u", "p", "bad"),
    ]
    assert [row[0] for row in parse_with_spark(spark, payloads)] == [
        "bad_field",
        "long_id",
        "bad_time",
    ]


def test_timestamps_are_parsed_strictly_and_converted_to_utc(spark):
    expected = {
        "2024-03-10": at("00:00"),
        "2024-03-10 02:30": at("02:30"),
        "2024-03-10T02:30:01.1234569Z": at("02:30:01.123456"),
        "2024-03-10T08:00+05:30": at("02:30"),
        "2024-03-10T02:00-00:30": at("02:30"),
        "2024-03-11T02:29+23:59": at("02:30"),
        "": BROKER_TIME,
    }
    actual = parse_with_spark(
        spark, [payload("like", "u", "p", timestamp) for timestamp in expected]
    )
    assert [row[4] for row in actual] == list(expected.values())
    invalid = [
        "2024",
        "2024-3-1",
        "2023-02-29",
        "2024-03-10Z",
        "2024-03-10T24:00",
        "2024-03-10T10:00:60",
        " 2024-03-10",
    ]
    invalid += ["2024-03-10\n", "2024-03-10T10", "2024-03-10T10:00+24:00"]
    invalid += ["0000-01-01", "9999-12-31T23:00-05:00", 0, False]
    assert {
        row[0]
        for row in parse_with_spark(
            spark, [payload("like", "u", "p", timestamp) for timestamp in invalid]
        )
    } == {"bad_time"}


def test_fuzzed_payloads_match_reference_parser(spark):
    rng = random.Random(7)
    seed_payloads = [
        VALID_PAYLOAD,
        b'{"via":{"user_id":"relay","n":[1,2.5e3,null]},"event_type":"repost","user_id":12,"post_id":"a\\"\\\\b"}',
        b'{"user_id":"a","event_type":"new_post","post_id":"","user_id":"z","timestamp":"2024-02-29 10:15-08:00"}',
    ]
    mutated_payloads = []
    for _ in range(20_000):
        value = bytearray(rng.choice(seed_payloads))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(value) + 1)
            noise = rng.choices(b'"\\{}[],: \n019-+.eTZ', k=rng.randint(0, 2))
            value[position : position + rng.randint(0, 1)] = noise
        mutated_payloads.append(bytes(value))
    assert_parsed_like_python(spark, seed_payloads + mutated_payloads)


_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=24)
)
_VALUES = st.recursive(
    _SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=3,
)
_DOCUMENTS = st.fixed_dictionaries(
    {
        name: st.text(max_size=22) | _VALUES
        for name in ("event_type", "user_id", "post_id")
    },
    optional={
        "timestamp": st.datetimes().map(datetime.isoformat) | _VALUES,
        "last": _VALUES,
        "error": _VALUES,
    },
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(documents=st.lists(_DOCUMENTS, min_size=10, max_size=20), escaped=st.booleans())
def test_arbitrary_objects_match_reference_parser(spark, documents, escaped):
    assert_parsed_like_python(
        spark,
        [json.dumps(document, ensure_ascii=escaped).encode() for document in documents],
    )


def test_peek_decodes_without_validating(spark):
    rows = [
        message(9, b"\xff"),
        message(3, b"", partition=1),
        message(5, b"{bad"),
        message(4, None, partition=1),
    ]
    preview_df = peek_topic(messages(spark, rows), 3)
    assert preview_df.collect() == [
        (0, 5, None, "{bad"),
        (0, 9, None, None),
        (1, 3, None, ""),
    ]


@pytest.mark.parametrize("offsets_per_stretch", [1, 3, 1000])
def test_out_of_order_events_are_detected_across_offset_ranges(
    spark, offsets_per_stretch
):
    times_by_offset = {
        0: "10:00",
        1: "10:05",
        4: "bad",
        7: "10:01",
        8: "10:05",
        9: "10:04",
    }
    rows = [
        message(offset, payload("like", "u", "p", f"2024-03-10T{time}"))
        for offset, time in times_by_offset.items()
    ]
    rows.append(message(5, None, partition=1))
    health_df = compute_partition_health(
        parse_events(messages(spark, rows)), offsets_per_stretch
    )
    assert_same_rows(
        health_df, [(0, 6, 0, 9, 4, 1, 2, 240_000_000), (1, 1, 5, 5, 0, 1, 0, 0)]
    )


def test_check_constraints_reports_violations(spark):
    rows = [
        (1, "like", "a", "p", BROKER_TIME),
        (1, "much too long", "b", None, BROKER_TIME),
        (2, "like", "c", "p", None),
    ]
    violations_df = check_constraints(
        create_local_df(spark, RAW_EVENTS, rows), EVENT_RULES, ["user_id"]
    ).drop("table_name")
    expected = [
        ("a", "event_id", "primary_key"),
        ("b", "event_id", "primary_key"),
        ("b", "event_type", "max_length"),
        ("b", "post_id", "not_null"),
        ("c", "created_at", "not_null"),
    ]
    assert_same_rows(violations_df, expected)


def test_kafka_records_are_converted_to_topic_messages(spark):
    records_df = spark.sql(
        "SELECT binary('k') AS key, binary('v') AS value, 'activity' AS topic, 3 AS partition, 5L AS offset, "
        "timestamp'2024-03-10 02:30:00.001Z' AS timestamp"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == TOPIC_MESSAGES.simpleString()
    assert messages_df.collect() == [(5, 3, "activity", b"k", b"v", at("02:30:00.001"))]


def test_kafka_options_parses_servers_and_requires_topic():
    assert kafka_options("kafka://one:9092,two:9092/activity", 100) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "activity",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }
    with pytest.raises(ValueError, match="topic"):
        kafka_options("kafka://one:9092")
