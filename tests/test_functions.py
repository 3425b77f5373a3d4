from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from tallyhouse.functions.formatting import format_metric
from tallyhouse.functions.reactions import engagement_score
from tallyhouse.functions.text import (
    contains_whole_word,
    strip_whitespace,
    tag_words,
    whitespace_tokens,
    word_bigrams,
)
from tallyhouse.functions.times import (
    timestamp_to_epoch,
    epoch_to_timestamp,
    hour_bucket,
    start_of_hour,
    abs_time_diff,
    time_literal,
    within_hours,
)
from tallyhouse.schemas import TIME, columns
from tallyhouse.sources.tables import create_local_df
from tests.builders import at


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).select(*expressions).first())


def test_hour_bucket_handles_dst_gap_and_pre_epoch_timestamps(evaluate):
    before_1970 = datetime(1969, 12, 31, 23, 59)
    buckets = evaluate(
        hour_bucket(time_literal(at("02:59:59.999999"))),
        hour_bucket(time_literal(before_1970)),
    )
    assert buckets == [at("02:00"), datetime(1969, 12, 31, 23)]


def test_timezone_aware_datetime_is_truncated_to_utc_hour():
    assert start_of_hour(
        at("08:10").replace(tzinfo=timezone(timedelta(hours=5, minutes=30)))
    ) == at("02:00")


@pytest.mark.parametrize(
    "chosen", [[], [2], [0, 1, 2, 7, 9, 10], list(range(1, 90, 3))]
)
def test_within_hours_matches_only_selected_hours(spark, chosen):
    boundary_offsets = [timedelta(0), timedelta(hours=1, microseconds=-1)]
    times = {
        at("00:00") + timedelta(hours=hour) + offset: hour
        for hour in range(-2, 95)
        for offset in boundary_offsets
    }
    predicate = within_hours(
        "time", [at("00:20") + timedelta(hours=hour) for hour in chosen]
    )
    actual_df = create_local_df(
        spark, columns(time=TIME), [(time,) for time in times]
    ).select("time", predicate)
    assert dict(actual_df.collect()) == {
        time: hour in chosen for time, hour in times.items()
    }


def test_epoch_conversion_round_trips_and_returns_null_out_of_range(evaluate):
    timestamp = epoch_to_timestamp(lit(1710037800))
    converted = evaluate(
        timestamp, timestamp_to_epoch(timestamp), epoch_to_timestamp(lit(2**62))
    )
    assert converted == [at("02:30"), 1710037800, None]


def test_time_difference_is_absolute(evaluate):
    pairs = [(3, 10), (10, 3), (None, 3), (2**62, -(2**62))]
    assert evaluate(
        *[abs_time_diff(lit(a).cast("long"), lit(b)) for a, b in pairs]
    ) == [7, 7, None, None]


def test_engagement_score_accepts_custom_weights(evaluate):
    assert evaluate(
        engagement_score(lit(2), lit(1)), engagement_score(lit(2), lit(1), (10, 1))
    ) == [77, 21]


def test_format_metric_rounds_half_to_even_without_scientific_notation(evaluate):
    cases = {
        (26243726.5, 0, False): "x:26243726",
        (26243727.5, 0, False): "x:26243728",
        (1e21, 0, False): "x:1000000000000000000000",
        (0.125, 2, True): "x:0.12",
        (3.0, 4, True): "x:3.0000",
        (3.0, 5, False): "x:3.0",
        (3.45670, 5, False): "x:3.4567",
        (0.00004, 5, False): "x:0.00004",
        (-0.00001, 4, False): "x:0.0",
        (None, 4, True): "x:null",
    }
    formatted = [
        format_metric("x", lit(value).cast("double"), digits, padded)
        for value, digits, padded in cases
    ]
    assert evaluate(*formatted) == list(cases.values())


def test_whitespace_tokens_splits_on_only_five_delimiters(evaluate):
    text = " a\tb\fc\rd\ne\vf\N{NO-BREAK SPACE}g "
    assert evaluate(whitespace_tokens(lit(text))) == [
        ["a", "b", "c", "d", "e\vf\N{NO-BREAK SPACE}g"]
    ]


def test_tag_tokenization_and_bigrams(evaluate):
    words = tag_words(lit("Les MISÉRABLES: a 3d_film"))
    assert evaluate(words) == [["les", "misérables", "3d_film"]]
    assert evaluate(word_bigrams(words)) == [["les misérables", "misérables 3d_film"]]
    assert evaluate(
        word_bigrams(tag_words(lit("one"))), word_bigrams(tag_words(lit("")))
    ) == [[], []]


def test_strip_whitespace_handles_unicode(evaluate):
    texts = [
        "\N{NO-BREAK SPACE}\t a \n b\N{EM SPACE}\n",
        "x",
        " \N{IDEOGRAPHIC SPACE}",
        "",
    ]
    assert evaluate(*[strip_whitespace(lit(text)) for text in texts]) == [
        "a \n b",
        "x",
        None,
        None,
    ]


def test_contains_whole_word_matches_literally_at_word_boundaries(evaluate):
    cases = {
        ("sea-port,", "port"): True,
        ("ports/port", "port"): True,
        ("ports", "port"): False,
        ("éport", "port"): False,
        ("port_", "port"): False,
        ("\N{MATHEMATICAL BOLD CAPITAL A}port", "port"): False,
        ("\N{CLAPPER BOARD}port", "port"): True,
        ("(c++)", "c++"): True,
        ("a\\Eb", "a\\Eb"): True,
        ("axb", "a.b"): False,
        ("--", ""): False,
    }
    assert evaluate(
        *[contains_whole_word(lit(text), lit(term)) for text, term in cases]
    ) == list(cases.values())
