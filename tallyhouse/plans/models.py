"""Queries for rating model feature preparation, training, evaluation and prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tallyhouse.models import biases, evaluation, examples, features, sgd, tag_model
from tallyhouse.models.features import IN_SAMPLE, TfIdf
from tallyhouse.models.recommender import Recommender, evaluate_holdout
from tallyhouse.operators import tag_pairs
from tallyhouse.session import materialize
from tallyhouse.sources.snapshot import read_table, read_tables


def _read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_tags")


def _load_labelled_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_pairs.count_labelled_tags(
        *read_tables(spark, data_dir, "movie_ratings", "movie_tags")
    )


def _fit_holdout_model(spark: SparkSession, data_dir: str) -> evaluation.HoldoutFit:
    return evaluation.fit_holdout(
        _load_labelled_tag_counts(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
    )


def labelled_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating-tag pairs used to train the tag models."""
    return tag_pairs.labelled_tags(
        *read_tables(spark, data_dir, "movie_ratings", "movie_tags")
    )


def training_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether there are enough labelled tags to train the holdout model."""
    return examples.check_training_data(_load_labelled_tag_counts(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/30 train/test split of the labelled tags."""
    return examples.train_test_split(_load_labelled_tag_counts(spark, data_dir))


def tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each distinct tag into unigrams and bigrams for the in-sample model, one row per occurrence."""
    distinct_tags = _read_tags(spark, data_dir).select("tag").distinct()
    return features.tag_terms(distinct_tags, IN_SAMPLE.with_pairs).select(
        "tag", explode("terms").alias("term")
    )


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag model's vocabulary with inverse document frequencies."""
    return evaluation.preset_vocabularies(
        _load_labelled_tag_counts(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF vector of each distinct tag, one row per term."""
    vectorizer = TfIdf.fit(
        materialize(examples.tag_examples(_load_labelled_tag_counts(spark, data_dir))),
        IN_SAMPLE,
    )
    return vectorizer.term_weights(_read_tags(spark, data_dir))


def fit_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all labelled tags and return its weights and training error."""
    return evaluation.fit_in_sample(_load_labelled_tag_counts(spark, data_dir)).report()


def predict_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an unclipped rating for each tag with the in-sample model."""
    return evaluation.fit_in_sample(
        _load_labelled_tag_counts(spark, data_dir)
    ).model.predict(_read_tags(spark, data_dir))


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout model's RMSE on the 30% test split of the labelled tags."""
    return _fit_holdout_model(spark, data_dir).error()


def predict_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each tag with the holdout model, clipped to the rating scale."""
    return tag_model.predict_clipped(
        _fit_holdout_model(spark, data_dir).model, _read_tags(spark, data_dir)
    )


def train_by_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the in-sample model with SGD until the loss plateaus, and return the loss per epoch."""
    train_df = materialize(
        examples.tag_examples(_load_labelled_tag_counts(spark, data_dir))
    )
    _, history = sgd.train_by_epochs(train_df, TfIdf.fit(train_df, IN_SAMPLE))
    return history


def cross_validate_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the in-sample model for three regularization strengths, using three folds grouped by user."""
    return evaluation.cross_validate(_load_labelled_tag_counts(spark, data_dir))


def user_movie_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ratings per movie adjusted for user bias, and per user adjusted for movie bias."""
    return biases.user_movie_biases(read_table(spark, data_dir, "movie_ratings"))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 catalogue movies by predicted rating, excluding those they have already rated."""
    ratings, catalogue = read_tables(spark, data_dir, "movie_ratings", "movies")
    return Recommender.fit(ratings).recommend(ratings, catalogue)


def recommender_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommender's test RMSE using a 90/10 train/test split of the ratings."""
    return evaluate_holdout(read_table(spark, data_dir, "movie_ratings"))
