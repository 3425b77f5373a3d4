"""Compare sketch estimates with exact counts."""

import pytest

from tallyhouse.operators.sketches import approx_frequent_words, approx_unique_counts
from tallyhouse.plans import ratings, warehouse, words
from tallyhouse.plans.engagement_sql import ENGAGEMENT_ROLLUP
from tallyhouse.plans.words_sql import WORD_COUNT
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["medium_snapshot", "awkward_snapshot", "empty_snapshot"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def close_to(count):
    return pytest.approx(count, rel=0.05)


def assert_frequent_words(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {word for word, count in exact_counts.items() if count >= total / 1000} <= {
        row.word for row in actual
    }
    for word, estimate, total_tokens in actual:
        assert total_tokens == total
        assert exact_counts[word] >= total / 2000
        assert abs(estimate - exact_counts[word]) <= total / 2000


def test_approx_unique_counts_are_within_tolerance(spark, snapshot):
    expected = {}
    for measure, key_columns in {
        "movies": "movie_id",
        "users": "user_id",
        "pairs": "user_id, movie_id",
    }.items():
        non_null_keys = fetch_sql_rows(
            f"FROM (SELECT {key_columns} FROM movie_ratings) WHERE COLUMNS(*) IS NOT NULL",
            snapshot,
        )
        expected[measure] = (len(non_null_keys), close_to(len(set(non_null_keys))))
    actual = ratings.approx_unique_counts(spark, snapshot).collect()
    assert {row.measure: (row.rows_used, row.estimate) for row in actual} == expected


def test_approx_unique_counts_when_cardinality_far_exceeds_sketch_size(spark):
    pairs_df = spark.range(900_000).selectExpr(
        "id % 300000 AS user_id", "id % 3 AS movie_id"
    )
    estimates = {
        row.measure: row.estimate for row in approx_unique_counts(pairs_df).collect()
    }
    assert estimates == {
        "movies": 3,
        "users": close_to(300_000),
        "pairs": close_to(300_000),
    }


def test_approx_active_users_are_within_tolerance(spark, snapshot):
    expected = fetch_sql_rows(
        f"SELECT grain, period_start, likes + reposts, users FROM ({ENGAGEMENT_ROLLUP})",
        snapshot,
    )
    actual = warehouse.approx_active_users(spark, snapshot).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == {
        row[:2]: (row[2], close_to(row[3])) for row in expected
    }


def test_approx_frequent_words_are_within_tolerance(spark, snapshot):
    assert_frequent_words(
        words.approx_frequent_words(spark, snapshot).collect(),
        dict(fetch_sql_rows(WORD_COUNT, snapshot)),
    )


def test_approx_frequent_words_near_threshold_in_high_cardinality_input(spark):
    num_rows = 1_000_000
    word_expr = "CASE WHEN id % 1000 = 0 THEN 'just' WHEN id % 2100 = 1 THEN 'under' ELSE string(id) END AS line_text"
    (actual,) = approx_frequent_words(
        spark.range(num_rows, numPartitions=20).selectExpr(word_expr)
    ).collect()
    assert actual == ("just", pytest.approx(1000, abs=num_rows / 2000), num_rows)
