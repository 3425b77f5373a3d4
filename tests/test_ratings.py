import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.operators.delays import mean_tag_delay, tag_delay_percentiles
from tallyhouse.operators.ratings import limit_tags, mean_of_user_means, rating_counts
from tallyhouse.operators.similarity import count_movie_words, find_similar_movies
from tallyhouse.operators.tag_pairs import count_labelled_tags
from tallyhouse.plans import ratings as queries
from tallyhouse.plans.ratings_sql import JOIN_RATINGS_TAGS, SIMILAR_MOVIES_BY_TAGS
from tests.builders import ratings, stop_words, tags
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.snapshots import write_snapshot

RATING_ROWS = [
    (1, 10, 4.0, 1000),
    (1, 20, 5.0, 2000),
    (1, 30, 3.0, 3000),
    (2, 10, 1.0, 4000),
]
TAG_ROWS = [
    (1, 10, "funny", 1100),
    (1, 10, "dark, slow", 700),
    (2, 10, "Misérables", 4200),
    (3, 10, "unrated", 1),
]


def generate_skewed_rows(seed, value, num_rows):
    """Generate rows skewed towards one (user, movie) key, with duplicate and null timestamps."""
    rng = random.Random(seed)
    timestamps = [None, 500, *[int(rng.lognormvariate(8, 2)) for _ in range(num_rows)]]
    return [
        (rng.choice([1, 1, 1, 1, 2, 3, None]), 10, value, rng.choice(timestamps))
        for _ in range(num_rows)
    ]


def expected_delays(rating_rows, tag_rows):
    pairs = [
        (r[3], t[3])
        for r in rating_rows
        for t in tag_rows
        if r[0] is not None and r[:2] == t[:2]
    ]
    return len(pairs), np.array(
        [
            abs(rating_ts - tag_ts)
            for rating_ts, tag_ts in pairs
            if None not in (rating_ts, tag_ts)
        ]
    )


def assert_exact_percentiles(percentiles, delays):
    sorted_delays = np.sort(delays).tolist()
    expected = [
        (
            pct,
            len(sorted_delays),
            sorted_delays[math.ceil(pct * len(sorted_delays) / 100) - 1],
        )
        for pct in (25, 50, 75, 90, 99)
    ]
    assert sorted(percentiles) == expected


def test_summary_metrics_on_small_dataset(spark):
    ratings_df = ratings(spark, RATING_ROWS)
    tags_df = tags(spark, TAG_ROWS)
    assert rating_counts(ratings_df, tags_df).collect() == [(4, 4, 3, 2, 2)]
    assert mean_tag_delay(ratings_df, tags_df).collect() == [(3, 3, 200.0)]
    assert mean_of_user_means(ratings_df).collect() == [(2, 2.5, 3.25)]


def test_limit_tags_is_independent_of_input_order(spark):
    rows = [*TAG_ROWS, TAG_ROWS[1], (None, 99, None, None)]
    expected = [(1, None, 99, None, None), (2, *TAG_ROWS[1]), (3, *TAG_ROWS[1])]
    assert limit_tags(tags(spark, rows), 3).collect() == expected
    assert limit_tags(tags(spark, rows[::-1]).repartition(5), 3).collect() == expected


@pytest.mark.parametrize("seconds_per_span", [1, 300, 2**40])
def test_mean_delay_matches_brute_force_join(spark, seconds_per_span):
    rating_rows = generate_skewed_rows(1, 3.0, 150)
    tag_rows = generate_skewed_rows(2, "x", 200)
    pair_count, delays = expected_delays(rating_rows, tag_rows)
    result_df = mean_tag_delay(
        ratings(spark, rating_rows), tags(spark, tag_rows), seconds_per_span
    )
    assert_same_rows(result_df, [(pair_count, len(delays), float(delays.mean()))])


def test_aggregates_ten_billion_pairs_without_materializing_them(spark):
    num_rows = 100_000
    ratings_df = spark.range(num_rows).selectExpr(
        "1L AS user_id", "1L AS movie_id", "4D AS rating", "id AS rating_ts"
    )
    tags_df = spark.range(num_rows).selectExpr(
        "1L AS user_id", "1L AS movie_id", "'again' AS tag", "id AS tag_ts"
    )
    assert_same_rows(
        mean_tag_delay(ratings_df, tags_df),
        [(num_rows**2, num_rows**2, (num_rows**2 - 1) / (3 * num_rows))],
    )
    assert count_labelled_tags(ratings_df, tags_df).collect() == [
        (1, 1, 4.0, "again", num_rows**2)
    ]
    for pct, pair_count, delay in tag_delay_percentiles(ratings_df, tags_df).collect():
        assert pair_count == num_rows**2
        assert 100 * (1 - (1 - delay / num_rows) ** 2) == pytest.approx(pct, abs=0.5)


def test_delay_percentiles_on_snapshot(spark, medium_snapshot):
    delays = fetch_sql_rows(
        f"SELECT gap_seconds FROM ({JOIN_RATINGS_TAGS}) WHERE gap_seconds IS NOT NULL",
        medium_snapshot,
    )
    assert_exact_percentiles(
        queries.approx_tag_delay_percentiles(spark, medium_snapshot).collect(),
        np.ravel(delays),
    )


@pytest.mark.parametrize("times_per_cell", [70, 100_000])
def test_delay_percentiles_with_skewed_keys(spark, times_per_cell):
    rating_rows = generate_skewed_rows(3, 3.0, 2200)
    tag_rows = generate_skewed_rows(4, "x", 600)
    result_df = tag_delay_percentiles(
        ratings(spark, rating_rows),
        tags(spark, tag_rows),
        times_per_cell=times_per_cell,
    )
    assert result_df.dtypes == [
        ("pct", "int"),
        ("pairs", "bigint"),
        ("delay_seconds", "bigint"),
    ]
    assert_exact_percentiles(
        result_df.collect(), expected_delays(rating_rows, tag_rows)[1]
    )


def test_delay_percentiles_at_int64_bounds(spark):
    rating_rows = [(1, 1, 1.0, -(2**63)), (1, 1, 1.0, 5)]
    tag_rows = [(1, 1, "x", 2**63 - 1), (1, 1, "x", -(2**63))]
    result_df = tag_delay_percentiles(
        ratings(spark, rating_rows), tags(spark, tag_rows), [25, 50, 99]
    )
    assert [row.delay_seconds for row in result_df.collect()] == [
        0,
        2**63 - 6,
        2**63 - 1,
    ]


def test_delay_percentiles_are_null_without_pairs(spark):
    result_df = tag_delay_percentiles(
        ratings(spark, RATING_ROWS), tags(spark, []), [50, 99]
    )
    assert result_df.collect() == [(50, 0, None), (99, 0, None)]


@pytest.mark.parametrize("postings_per_block", [25, 10_000])
def test_similar_movies_are_independent_of_block_size(
    spark, tmp_path, postings_per_block
):
    rng = random.Random(9)
    vocabulary = (
        ["funny"] * 8 + ["dark"] * 3 + ["the", *[f"word{i}" for i in range(12)]]
    )
    rows = [
        (1, rng.randrange(-5, 70), rng.choice(vocabulary), 0) for _ in range(170)
    ] + [(1, 99, "alone", 0)]
    result_df = find_similar_movies(
        count_movie_words(tags(spark, rows), stop_words(spark, "the")),
        10,
        postings_per_block,
    )
    assert_matches_sql(
        result_df,
        SIMILAR_MOVIES_BY_TAGS,
        write_snapshot(tmp_path, movie_tags=rows, stop_words=[("the",)]),
    )


def test_similarity_avoids_all_pairs_join_when_movies_share_at_most_one_word(spark):
    unique_words_df = spark.range(300_000).selectExpr(
        "id AS movie_id", "string(id) AS word", "1L AS occurrences"
    )
    shared_word_df = unique_words_df.filter("movie_id % 3 = 0").withColumn(
        "word", lit("funny")
    )
    result_df = find_similar_movies(unique_words_df.union(shared_word_df), k=2)
    assert dict(result_df.groupBy("similar_movie_id").count().collect()) == {
        0: 99_999,
        3: 99_999,
        6: 2,
    }
