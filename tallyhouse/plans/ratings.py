"""Queries over movie ratings and tags, and the jobs that ingest their CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import csv_loading, reports, staging
from tallyhouse.models.features import HOLDOUT, IN_SAMPLE, FeaturePreset
from tallyhouse.operators import delays, ratings, similarity, sketches, tag_pairs
from tallyhouse.session import new_temp_path
from tallyhouse.sources.csv_files import RATINGS_CSV, TAGS_CSV, infer_types
from tallyhouse.sources.snapshot import (
    FILES,
    read_for_parsing,
    read_table,
    read_tables,
    restored_files,
)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def _read_ratings_and_tags(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "movie_ratings", "movie_tags")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the ratings and tags tables."""
    ratings_df, tags_df = _read_ratings_and_tags(spark, data_dir)
    return ratings.row_counts(movie_ratings=ratings_df, movie_tags=tags_df)


def unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of movies and users in the ratings table."""
    return ratings.unique_counts(_ratings(spark, data_dir))


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of movies, users and user-movie pairs in a single scan with constant memory."""
    return sketches.approx_unique_counts(_ratings(spark, data_dir))


def good_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings of four stars or more."""
    return ratings.good_ratings(_ratings(spark, data_dir))


def good_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings of four stars or more."""
    return ratings.good_rating_count(_ratings(spark, data_dir))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row with counts of rows, distinct movies and users, and good ratings."""
    return ratings.rating_counts(*_read_ratings_and_tags(spark, data_dir))


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return ratings.user_mean_rating(_ratings(spark, data_dir))


def mean_of_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of per-user mean ratings and the global mean rating."""
    return ratings.mean_of_user_means(_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title, rating statistics, distinct rater count and tag count."""
    return ratings.movie_rating_stats(
        *read_tables(spark, data_dir, "movie_ratings", "movie_tags", "movies")
    )


def genre_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratings report metrics by genre and rating year."""
    return ratings.genre_year_report(
        *read_tables(spark, data_dir, "movie_ratings", "movies")
    )


def check_rating_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and tags that fail each data quality check."""
    return ratings.check_rating_data(
        *read_tables(spark, data_dir, "movie_ratings", "movie_tags", "movies")
    )


def limit_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 5,000 tags for trial runs."""
    return ratings.limit_tags(read_table(spark, data_dir, "movie_tags"))


def join_ratings_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings and tags on user and movie, adding the absolute time difference for each pair."""
    return tag_pairs.join_ratings_tags(*_read_ratings_and_tags(spark, data_dir))


def mean_tag_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute delay in seconds between rating a movie and tagging it."""
    return delays.mean_tag_delay(*_read_ratings_and_tags(spark, data_dir))


def approx_tag_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating-to-tag delay, which are more robust to a long tail than the mean."""
    return delays.tag_delay_percentiles(*_read_ratings_and_tags(spark, data_dir))


def term_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per tag term to show which terms are associated with high or low ratings."""
    labelled_tag_counts = tag_pairs.count_labelled_tags(
        *_read_ratings_and_tags(spark, data_dir)
    )
    return tag_pairs.term_rating_stats(
        labelled_tag_counts, read_table(spark, data_dir, "stop_words")
    )


def similar_movies_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tagged movie, return the top 10 other movies by cosine similarity of their tag TF-IDF vectors."""
    tags, stop_words = read_tables(spark, data_dir, "movie_tags", "stop_words")
    return similarity.find_similar_movies(
        similarity.count_movie_words(tags, stop_words)
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the delivered CSV files, with counts of the values matching each type."""
    rating_column_types = infer_types(
        read_for_parsing(spark, data_dir, "ratings_csv"), RATINGS_CSV
    )
    return rating_column_types.unionByName(
        infer_types(read_for_parsing(spark, data_dir, "tags_csv"), TAGS_CSV)
    )


def stage_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered CSV files and return their typed rows and malformed lines."""
    with restored_files(spark, data_dir, "ratings_csv", "tags_csv") as delivery_dir:
        return staging.stage_dataset(
            spark, delivery_dir, new_temp_path(spark, "staged")
        ).all_records()


def load_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files by header with type inference, and return value counts per column."""
    with restored_files(
        spark, data_dir, "ratings_csv", "tags_csv", in_order=True
    ) as delivery_dir:
        return csv_loading.load_csv_by_header(
            spark, delivery_dir, new_temp_path(spark, "loaded")
        ).value_counts()


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered ratings into the stored ratings and return the latest rating per user and movie."""
    store = staging.RatingStore(spark, new_temp_path(spark, "rating-store"))
    store.merge(_ratings(spark, data_dir), "import", origin="stored")
    with restored_files(spark, data_dir, "ratings_csv") as delivery_dir:
        staging.merge_rating_delivery(
            store, f"{delivery_dir}/{FILES['ratings_csv']}", "delivery"
        )
    return store.read()


def _build_report(
    spark: SparkSession,
    data_dir: str,
    preset: FeaturePreset,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    with restored_files(spark, data_dir, "ratings_csv", "tags_csv") as delivery_dir:
        return reports.ratings_report(
            spark,
            delivery_dir,
            f"{new_temp_path(spark, 'report')}/report.txt",
            preset,
            stop_words,
        )


def ratings_report_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text report for the delivered CSV files, with the in-sample tag model's training error."""
    return _build_report(spark, data_dir, IN_SAMPLE)


def ratings_report_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text report for the delivered CSV files, with padded numbers and the holdout tag model's test error."""
    return _build_report(
        spark, data_dir, HOLDOUT, read_table(spark, data_dir, "stop_words")
    )
