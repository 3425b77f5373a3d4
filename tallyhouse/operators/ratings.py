"""Movie rating statistics. Inputs are not cleaned: duplicate rows and off-scale ratings are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    when,
    year,
)

from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.functions.text import is_blank
from tallyhouse.functions.times import epoch_to_timestamp
from tallyhouse.operators.ranking import top_k_overall

# Ratings range from 0.5 to 5 stars in steps of 0.5. A rating of 4 or higher is considered good.
RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))
GOOD_RATING_THRESHOLD = 4.0

# Placeholder used in the movies table for a movie without a genre.
NO_GENRE = "(no genres listed)"


def is_good_rating(threshold: float = GOOD_RATING_THRESHOLD) -> Column:
    """Return a predicate that is true when the rating is at least ``threshold``."""
    return col("rating") >= threshold


def good_ratings(
    ratings: DataFrame, threshold: float = GOOD_RATING_THRESHOLD
) -> DataFrame:
    """Filter to ratings of at least ``threshold``."""
    return ratings.filter(is_good_rating(threshold))


def good_rating_count(
    ratings: DataFrame, threshold: float = GOOD_RATING_THRESHOLD
) -> DataFrame:
    """Return one row with the count of ratings of at least ``threshold``."""
    return good_ratings(ratings, threshold).agg(count("*").alias("good_ratings"))


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return the row count of each named table."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _distinct_id_aggregates() -> list[Column]:
    """Build exact distinct count aggregates for movies and users, counting null as one value."""
    return [
        (count_distinct(column) + (count_if(isnull(column)) > 0).cast("long")).alias(
            name
        )
        for column, name in (("movie_id", "unique_movies"), ("user_id", "unique_users"))
    ]


def unique_counts(ratings: DataFrame) -> DataFrame:
    """Return one row with the distinct movie and user counts, counting null as one value."""
    return ratings.agg(*_distinct_id_aggregates())


def rating_counts(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row with counts of rating rows, tag rows, distinct movies, distinct users and good ratings."""
    counts = ratings.agg(
        count("*").alias("rating_rows"),
        *_distinct_id_aggregates(),
        count_if(is_good_rating()).alias("good_ratings"),
    )
    tag_count = tags.agg(count("*")).scalar().alias("tag_rows")
    return counts.select(
        "rating_rows", tag_count, "unique_movies", "unique_users", "good_ratings"
    )


def rating_aggregates() -> list[Column]:
    """Build the ``ratings``, ``good_ratings`` and ``mean_rating`` aggregates, all of which ignore null ratings."""
    return [
        count("rating").alias("ratings"),
        count_if(is_good_rating()).alias("good_ratings"),
        avg("rating").alias("mean_rating"),
    ]


def user_mean_rating(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and mean rating per user. Rows with a null ``user_id`` form one group."""
    return ratings.groupBy("user_id").agg(*rating_aggregates()).drop("good_ratings")


def mean_of_user_means(ratings: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean of user means and the global mean. Both are 0.0 without ratings."""
    return user_mean_rating(ratings).agg(
        count("mean_rating").alias("users"),
        expr("coalesce(avg(mean_rating), 0) AS mean_of_means"),
        expr(
            "coalesce(try_divide(sum(mean_rating * ratings), sum(ratings)), 0) AS global_mean"
        ),
    )


def movie_rating_stats(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame
) -> DataFrame:
    """Aggregate ratings, raters and tags for each rated or tagged movie, adding its title if it is in ``movies``."""
    rating_rows = ratings.select(
        "movie_id", "rating", when(isnotnull("rating"), col("user_id")).alias("rater")
    )
    return (
        union_by_name([rating_rows, tags.select("movie_id", "tag")])
        .filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            *rating_aggregates(),
            count_distinct("rater").alias("raters"),
            count("tag").alias("tags"),
        )
        .join(movies, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "ratings",
            "good_ratings",
            "mean_rating",
            "raters",
            "tags",
        )
    )


def genre_year_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute counts and the mean of user means per genre and UTC rating year, excluding ratings with null fields."""
    genre_array = array_remove(array_distinct(split("genres", r"\|")), "")
    genres = movies.select("movie_id", explode(genre_array).alias("genre"))
    with_year = ratings.dropna().withColumn(
        "rating_year", year(epoch_to_timestamp(col("rating_ts")))
    )

    def join_genres(df: DataFrame) -> DataFrame:
        return df.join(genres, "movie_id", "left").fillna({"genre": NO_GENRE})

    per_movie = join_genres(
        with_year.groupBy("movie_id", "rating_year").agg(*rating_aggregates())
    )
    per_user = (
        join_genres(with_year)
        .groupBy("genre", "rating_year", "user_id")
        .agg(avg("rating").alias("user_mean"))
    )
    return (
        union_by_name([per_movie, per_user])
        .groupBy("genre", "rating_year")
        .agg(
            *sum_columns("ratings"),
            count("movie_id").alias("unique_movies"),
            count("user_id").alias("unique_users"),
            *sum_columns("good_ratings"),
            avg("user_mean").alias("mean_of_user_means"),
        )
    )


def limit_tags(tags: DataFrame, n: int = 5000) -> DataFrame:
    """Return the first ``n`` tags by user, movie, time and text, as a trial sample independent of storage layout."""
    ranked = top_k_overall(tags, ["user_id", "movie_id", "tag_ts", "tag"], n)
    return ranked.select("place", "user_id", "movie_id", "tag", "tag_ts")


def _count_failures(
    table_name: str, counts: DataFrame, movies: DataFrame, table_checks: list[str]
) -> DataFrame:
    """Return failed and total row counts per check, pre-aggregating by movie so each is looked up only once."""
    checks = ["null_field", *table_checks]
    return (
        counts.groupBy("movie_id")
        .agg(*sum_columns("total_rows", *checks))
        .join(movies.selectExpr("movie_id", "true AS listed"), "movie_id", "left")
        .withColumn(
            "unknown_movie",
            expr("if(movie_id IS NOT NULL AND listed IS NULL, total_rows, 0)"),
        )
        .agg(*sum_columns("total_rows", "unknown_movie", *checks))
        .unpivot("total_rows", ["unknown_movie", *checks], "check_name", "bad_rows")
        .select(
            lit(table_name).alias("table_name"), "check_name", "bad_rows", "total_rows"
        )
    )


def has_null(df: DataFrame) -> Column:
    """Return a predicate that is true when any column of the row is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in df.columns))


def check_rating_data(
    ratings: DataFrame, tags: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count the ratings and tags that fail each data quality check. A row can fail multiple checks."""
    row_count = count("*")
    has_ids = isnotnull("user_id") & isnotnull("movie_id")
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        row_count.alias("total_rows"),
        count_if(has_null(ratings)).alias("null_field"),
        count_if(~col("rating").isin(*RATING_SCALE)).alias("off_scale"),
        when(has_ids, row_count - 1).alias("repeated_pair"),
    )
    per_tag = tags.select(
        "movie_id",
        lit(1).alias("total_rows"),
        has_null(tags).cast("int").alias("null_field"),
        is_blank(col("tag")).cast("int").alias("blank_tag"),
    )
    return _count_failures(
        "movie_ratings", per_pair, movies, ["off_scale", "repeated_pair"]
    ).unionByName(_count_failures("movie_tags", per_tag, movies, ["blank_tag"]))


def get_latest_ratings(candidates: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie. Ties prefer ``origin`` 'delivered', then the highest rating."""
    sort_key = struct(
        "rating_ts",
        (col("origin") == "delivered").alias("delivered"),
        "rating",
        "origin",
    )
    return (
        candidates.groupBy("user_id", "movie_id")
        .agg(F.max(sort_key).alias("kept"))
        .select("user_id", "movie_id", "kept.rating", "kept.rating_ts", "kept.origin")
    )
