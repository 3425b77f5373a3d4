"""Joins between tags and ratings on user and movie.

The join is many-to-many, so duplicate rows cause fan-out. Only operators that return individual pairs produce
the full join. The others pre-aggregate duplicates and use ``copies`` as a weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    when,
    xxhash64,
)

from tallyhouse.functions.text import strip_whitespace, tag_words
from tallyhouse.functions.times import epoch_to_timestamp, abs_time_diff
from tallyhouse.operators.ratings import is_good_rating

PAIR_KEY = ["user_id", "movie_id"]


def join_ratings_tags(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return every (rating, tag) pair with both timestamps and their gap in seconds. Null join keys never match."""
    rating_ts = col("rating_ts")
    tag_ts = col("tag_ts")
    return ratings.join(tags, PAIR_KEY).select(
        *PAIR_KEY,
        "rating",
        "tag",
        epoch_to_timestamp(rating_ts).alias("rated_at"),
        epoch_to_timestamp(tag_ts).alias("tagged_at"),
        abs_time_diff(rating_ts, tag_ts).alias("gap_seconds"),
    )


def select_non_null_values(df: DataFrame, column: str) -> DataFrame:
    """Select the join key columns and ``column``, dropping rows where any of them is null."""
    required_cols = [*PAIR_KEY, column]
    return df.select(required_cols).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    )


def prefilter_ratings(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Filter to ratings that may match a tag. Most have no match and need not be grouped or sorted.

    Semi-joining on a hash of the key keeps the key set compact and lets Spark split partitions skewed by duplicate
    ratings. A hash collision only causes a false positive, which the later join with the tags drops.
    """
    key_hash = xxhash64(*PAIR_KEY)
    tag_keys = tags.select(PAIR_KEY).distinct().select(key_hash.alias("tagged_key"))
    return ratings.join(tag_keys, key_hash == col("tagged_key"), "left_semi")


def labelled_tags(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the pairs with a non-null rating and tag. ``stripped_tag`` is null where the tag is blank."""
    pairs = select_non_null_values(ratings, "rating").join(
        select_non_null_values(tags, "tag"), PAIR_KEY
    )
    return pairs.withColumn("stripped_tag", strip_whitespace(col("tag")))


def count_labelled_tags(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``labelled_tags``, with each pair's row count in ``copies``."""
    ratings = prefilter_ratings(ratings, tags)
    rating_counts = (
        select_non_null_values(ratings, "rating")
        .groupBy(*PAIR_KEY, "rating")
        .agg(count("*").alias("ratings"))
    )
    tag_counts = (
        select_non_null_values(tags, "tag")
        .groupBy(*PAIR_KEY, "tag")
        .agg(count("*").alias("tags"))
    )
    return rating_counts.join(tag_counts, PAIR_KEY).selectExpr(
        *PAIR_KEY, "rating", "tag", "ratings * tags AS copies"
    )


def term_rating_stats(pair_counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute usage counts and rating statistics per term from ``count_labelled_tags``, excluding stop words."""
    copies = col("copies")
    return (
        pair_counts.withColumn("term", explode(array_distinct(tag_words(col("tag")))))
        .groupBy("term")
        .agg(
            F.sum(copies).alias("pairs"),
            count_distinct("user_id").alias("users"),
            count_distinct("movie_id").alias("movies"),
            F.sum(when(is_good_rating(), copies).otherwise(0)).alias("good_pairs"),
            (F.sum(col("rating") * copies) / F.sum(copies)).alias("mean_rating"),
        )
        .join(stop_words.selectExpr("word AS term"), "term", "left_anti")
    )
