import random
from itertools import product

import numpy as np
import pytest

from tallyhouse.models import recommender
from tallyhouse.models.biases import user_movie_biases
from tallyhouse.models.recommender import Recommender
from tallyhouse.plans.models import recommend_movies, recommender_holdout_rmse
from tallyhouse.plans.models_sql import USER_MOVIE_BIASES
from tallyhouse.schemas import MOVIES
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import create_local_df
from tests.builders import ratings
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.exact_model import root_mean_square
from tests.shuffles import measure_shuffle_bytes, measure_shuffle_rows

USERS = [2**40 + i for i in range(60)]
LISTED_MOVIE_IDS = range(36)
COMPLETIST, NEWCOMER = 1, 2


def synthetic_rating(user, movie):
    """Return a high rating if the user and movie IDs have the same parity, otherwise a low rating."""
    return 4.5 if user % 2 == movie % 2 else 1.5


@pytest.fixture(scope="module")
def history():
    rng = random.Random(4)
    rows = [
        (user, movie, synthetic_rating(user, movie), 0)
        for user in USERS
        for movie in rng.sample(range(40), 16)
    ]
    rows += [(COMPLETIST, movie, 3.0, 0) for movie in range(2, 40)]
    return [
        *rows,
        rows[0],
        (NEWCOMER, 5, None, 0),
        (None, 5, 3.0, 0),
        (COMPLETIST, None, 3.0, 0),
    ]


@pytest.fixture(scope="module")
def model(spark, history):
    return Recommender.fit(ratings(spark, history))


def test_model_predicts_held_out_synthetic_ratings(spark, history, model):
    rated_pairs = {row[:2] for row in history}
    holdout_rows = [
        (*pair, synthetic_rating(*pair), 0)
        for pair in product(USERS, LISTED_MOVIE_IDS)
        if pair not in rated_pairs
    ]
    predictions = model.predict(ratings(spark, holdout_rows)).collect()
    assert (
        root_mean_square([row.predicted_rating - row.rating for row in predictions])
        < 0.6
    )


def test_model_is_independent_of_parallelism_and_hot_key_salting(
    spark, history, model, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    refit_model = Recommender.fit(
        ratings(session, history[::-1]).repartition(5), rows_per_slice=7
    )
    movie_factors = [
        np.array([row.features for row in fit.movies.orderBy("movie_id").collect()])
        for fit in (model, refit_model)
    ]
    assert movie_factors[0] == pytest.approx(movie_factors[1], abs=1e-5)


def test_model_is_unchanged_with_multiple_movie_blocks(
    spark, history, model, monkeypatch
):
    monkeypatch.setattr(recommender, "MOVIES_PER_BLOCK", 25)
    refit_model = Recommender.fit(ratings(spark, history))
    user_factors = [
        np.array([row.features for row in fit.users.orderBy("user_id").collect()])
        for fit in (model, refit_model)
    ]
    assert user_factors[0] == pytest.approx(user_factors[1], abs=1e-5)


def test_iteration_shuffles_factors_and_sums_but_not_ratings(spark):
    dense_df = ratings(
        spark,
        [
            (*pair, synthetic_rating(*pair), 0)
            for pair in product(USERS, LISTED_MOVIE_IDS)
        ],
    )
    one_iteration_rows = measure_shuffle_rows(
        spark, lambda: Recommender.fit(dense_df, iterations=1)
    )
    two_iteration_rows = measure_shuffle_rows(
        spark, lambda: Recommender.fit(dense_df, iterations=2)
    )
    assert (
        0
        < two_iteration_rows - one_iteration_rows
        <= 2 * (len(USERS) + len(LISTED_MOVIE_IDS))
    )


def test_holdout_rmse_beats_mean_baseline_on_snapshot(spark, medium_snapshot):
    report = recommender_holdout_rmse(spark, medium_snapshot).first()
    ((rating_count, rating_stddev),) = fetch_sql_rows(
        "SELECT count(rating), stddev(rating) FROM movie_ratings", medium_snapshot
    )
    assert report.test_rows == pytest.approx(rating_count / 10, rel=0.1)
    assert report.baseline_rmse == pytest.approx(rating_stddev, rel=0.1)
    assert report.rmse < 0.95 * report.baseline_rmse


@pytest.mark.parametrize(
    "blocks", [{}, {"users_per_block": 25, "movies_per_block": 10}]
)
def test_recommends_top_k_unrated_catalog_movies(spark, history, model, blocks):
    catalog_df = create_local_df(
        spark, MOVIES, [(movie, f"Movie {movie}", None) for movie in LISTED_MOVIE_IDS]
    )
    actual = model.recommend(
        ratings(spark, history), catalog_df, k=5, **blocks
    ).collect()

    rated_pairs = {row[:2] for row in history}
    expected = []
    movies = [
        movie for movie in model.movies.collect() if movie.movie_id in LISTED_MOVIE_IDS
    ]
    for user in model.users.collect():
        scores = {
            movie.movie_id: model.overall
            + user.bias
            + movie.bias
            + float(np.dot(user.features, movie.features))
            for movie in movies
            if (user.user_id, movie.movie_id) not in rated_pairs
        }
        top_movies = sorted(scores, key=lambda movie: (-scores[movie], movie))[:5]
        for rank, movie in enumerate(top_movies, 1):
            expected.append(
                (user.user_id, rank, movie, f"Movie {movie}", scores[movie])
            )
    assert_same_rows([row for row in actual if row.user_id != NEWCOMER], expected)
    assert {row.movie_id for row in actual if row.user_id == COMPLETIST} == {0, 1}
    assert len({row.movie_id for row in actual if row.user_id == NEWCOMER} - {5}) == 5


def test_recommends_ten_unrated_movies_per_user_on_snapshot(spark, small_snapshot):
    actual = recommend_movies(spark, small_snapshot).collect()
    rated_pairs = set(
        fetch_sql_rows(
            "SELECT user_id, movie_id FROM movie_ratings WHERE user_id IS NOT NULL",
            small_snapshot,
        )
    )
    assert_same_rows(
        [row[:2] for row in actual],
        product({user for user, _ in rated_pairs}, range(1, 11)),
    )
    recommended_pairs = {(row.user_id, row.movie_id) for row in actual}
    assert len(recommended_pairs) == len(actual) and not recommended_pairs & rated_pairs


def test_biases_are_unchanged_by_salting_hot_users_and_movies(spark, awkward_snapshot):
    biases_df = user_movie_biases(
        read_table(spark, awkward_snapshot, "movie_ratings"), rows_per_slice=1
    )
    assert_matches_sql(biases_df, USER_MOVIE_BIASES, awkward_snapshot)


def test_holdout_evaluation_does_not_shuffle_ratings_every_iteration(spark):
    rows = [
        (*pair, synthetic_rating(*pair), 0) for pair in product(USERS, LISTED_MOVIE_IDS)
    ]
    assert measure_shuffle_rows(
        spark, lambda: recommender.evaluate_holdout(ratings(spark, rows)).collect()
    ) < 5 * len(rows)


def test_iteration_on_large_catalog_shuffles_each_factor_vector_once_per_block(
    spark, monkeypatch
):
    num_users = 400
    num_movies = 400
    num_blocks = 4
    bytes_per_vector = 60
    monkeypatch.setattr(recommender, "MOVIES_PER_BLOCK", num_movies // num_blocks)
    rng = random.Random(7)
    pairs = [
        (user, movie)
        for user in range(num_users)
        for movie in rng.sample(range(num_movies), 60)
    ]
    sparse_df = ratings(spark, [(*pair, rng.randint(1, 10) / 2, 0) for pair in pairs])
    one_iteration_bytes = measure_shuffle_bytes(
        spark, lambda: Recommender.fit(sparse_df, iterations=1)
    )
    two_iteration_bytes = measure_shuffle_bytes(
        spark, lambda: Recommender.fit(sparse_df, iterations=2)
    )
    assert (
        0
        < two_iteration_bytes - one_iteration_bytes
        <= (num_users + num_movies) * num_blocks * bytes_per_vector
    )
