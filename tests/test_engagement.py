"""Tests for hourly facts, rankings and trends, using a dataset small enough to verify by hand."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor

from tallyhouse.operators import hourly, leaderboards, trends
from tallyhouse.operators.ranking import weighted_percentiles
from tallyhouse.schemas import LONG, columns
from tallyhouse.sources.tables import create_local_df
from tests.builders import at, events, posts
from tests.comparison import assert_same_rows


@pytest.fixture
def feed(spark):
    reactions = [
        ("like", "bob", "p1", at("10:05")),
        ("like", "bob", "p1", at("10:05")),
        ("repost", "cy", "p1", at("10:59:59.999999")),
        ("like", "ann", "p1", at("11:00")),
        ("repost", "bob", "p9", at("11:10")),
    ]
    return events(spark, reactions), posts(
        spark, [("p1", "ann", at("10:00")), ("p2", "dee", at("13:30"))]
    )


def test_user_stats_include_actors_recipients_and_authors(feed):
    expected = [
        (at("10:00"), "ann", 0, 2, 0, 1, 0),
        (at("10:00"), "bob", 2, 0, 0, 0, 6),
        (at("10:00"), "cy", 0, 0, 1, 0, 37),
        (at("11:00"), "ann", 1, 1, 0, 0, 3),
        (at("11:00"), "bob", 0, 0, 1, 0, 37),
        (at("13:00"), "dee", 0, 0, 0, 0, 0),
    ]
    assert_same_rows(hourly.hourly_user_stats(*feed), expected)
    assert_same_rows(
        hourly.compute_user_stats_for_hours(*feed, [at("11:45"), at("13:00")]),
        expected[3:],
    )


def test_post_stats_include_unknown_posts(feed):
    expected = [
        (at("10:00"), "p1", 2, 1),
        (at("11:00"), "p1", 1, 0),
        (at("11:00"), "p9", 0, 1),
    ]
    assert_same_rows(hourly.hourly_post_stats(feed[0]), expected)


def test_hour_filter_includes_start_and_excludes_end(feed):
    assert_same_rows(
        hourly.events_in_hour(feed[0], at("10:30")).select("event_id"),
        [(1,), (2,), (3,)],
    )


def test_active_hours_are_sorted_and_exclude_idle_hours(feed):
    actual = [
        (row.hour_start.hour, row.is_latest)
        for row in hourly.active_hours(*feed).collect()
    ]
    assert actual == [(10, False), (11, False), (13, True)]


def test_leaderboard_breaks_ties_by_ascending_id(feed):
    stats = hourly.compute_user_stats_for_hour(*feed, at("10:20"))
    assert [row.user_id for row in leaderboards.most_liked_users(stats).collect()] == [
        "ann",
        "bob",
        "cy",
    ]
    assert [
        row.user_id for row in leaderboards.most_engaged_users(stats, k=2).collect()
    ] == ["cy", "bob"]


def test_rolling_24h_window_is_time_based(spark):
    likes = events(
        spark,
        [
            ("like", "bob", "p", at("00:00") + timedelta(hours=hours))
            for hours in (0, 23, 24, 60)
        ],
    )
    rolling_df = trends.rolling_user_engagement(
        hourly.hourly_user_stats(likes, posts(spark, []))
    )
    assert_same_rows(
        rolling_df.select("score_to_date", "score_24h"),
        [(3, 3), (6, 6), (9, 6), (12, 3)],
    )


def test_gap_of_exactly_30_minutes_does_not_end_session(spark):
    likes = events(
        spark,
        [
            ("like", "bob", "p", at(time))
            for time in ("10:10", "10:40", "11:10:00.000001")
        ],
    )
    sessions = trends.merge_sessions(trends.build_session_fragments(likes))
    assert_same_rows(
        sessions.select("first_at", "likes"),
        [(at("10:10"), 2), (at("11:10:00.000001"), 1)],
    )


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_weighted_percentiles_match_sort_based_reference(spark, band_width):
    rng = random.Random(band_width)
    rows = [
        (rng.randrange(6), rng.randrange(-20, 40), rng.choice([1, 1, 2, 50]))
        for _ in range(120)
    ]
    percentiles, expected = [1, 25, 50, 100], []
    for group in range(6):
        values = sorted(
            value
            for row_group, value, weight in rows
            if row_group == group
            for _ in range(weight)
        )
        expected += [
            (group, pct, values[-(-len(values) * pct // 100) - 1])
            for pct in percentiles
        ]
    df = create_local_df(spark, columns(group=LONG, value=LONG, copies=LONG), rows)
    band = floor(col("value") / band_width)
    assert_same_rows(
        weighted_percentiles(df, ["group"], "value", band, col("copies"), percentiles),
        expected,
    )
