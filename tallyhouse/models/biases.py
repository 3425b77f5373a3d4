"""Mean ratings adjusted for user and movie biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tallyhouse.operators.joins import ROWS_PER_SLICE, repeated_join
from tallyhouse.session import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def _mean_ratings(pairs: DataFrame, id_col: str) -> DataFrame:
    """Compute the mean rating per ``id_col``, both raw and after subtracting the other side's ``bias``."""
    return pairs.groupBy(id_col).agg(
        expr("sum(ratings) AS ratings"),
        expr("sum(rating_sum) / sum(ratings) AS plain_mean"),
        expr("sum(rating_sum - ratings * bias) / sum(ratings) AS adjusted_mean"),
    )


def user_movie_biases(
    ratings: DataFrame, iterations: int = 10, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the raw and bias-adjusted mean rating of every movie and user.

    Each rating is modelled as the global mean plus a movie bias plus a user bias. Biases start at zero, and each
    iteration solves for the movie biases with the user biases fixed, then vice versa.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    pairs = materialize(
        ratings.dropna(subset=["user_id", "movie_id", "rating"])
        .groupBy("user_id", "movie_id")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("rating_sum"))
    )
    global_mean = pairs.selectExpr("sum(rating_sum) / sum(ratings)").first()[0] or 0.0
    bias = (col("adjusted_mean") - global_mean).alias("bias")

    with (
        repeated_join(pairs, "movie_id", "user_id", rows_per_slice) as join_on_movie,
        repeated_join(pairs, "user_id", "movie_id", rows_per_slice) as join_on_user,
    ):
        movies = _mean_ratings(pairs.withColumn("bias", lit(0.0)), "movie_id")
        for iteration in range(1, iterations):
            users = _mean_ratings(
                join_on_movie(movies.select("movie_id", bias)), "user_id"
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                users = materialize(users)
            movies = _mean_ratings(
                join_on_user(users.select("user_id", bias)), "movie_id"
            )
        movies = materialize(movies)
        users = materialize(
            _mean_ratings(join_on_movie(movies.select("movie_id", bias)), "user_id")
        )

    metric_cols = ("ratings", "plain_mean", "adjusted_mean")
    return movies.selectExpr(
        "'movie' AS kind", "movie_id AS entity_id", *metric_cols
    ).unionByName(
        users.selectExpr("'user' AS kind", "user_id AS entity_id", *metric_cols)
    )
