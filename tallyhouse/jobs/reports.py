"""Jobs that build text reports from input files. Errors fail the job and are never reported as metric values."""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, posexplode

from tallyhouse.functions.formatting import format_metric
from tallyhouse.jobs.staging import stage_dataset
from tallyhouse.models.evaluation import fit_holdout, fit_in_sample
from tallyhouse.models.features import HOLDOUT, IN_SAMPLE, FeaturePreset
from tallyhouse.operators.delays import mean_tag_delay
from tallyhouse.operators.ratings import mean_of_user_means, rating_counts
from tallyhouse.operators.tag_pairs import count_labelled_tags
from tallyhouse.operators.words import word_count, lookup_word
from tallyhouse.schemas import DOUBLE, STOP_WORDS, columns
from tallyhouse.session import run_concurrently, new_temp_path
from tallyhouse.sources.csv_files import RATINGS_CSV, TAGS_CSV
from tallyhouse.sources.tables import create_local_df
from tallyhouse.sources.text_files import (
    read_word_counts,
    read_lines,
    format_word_counts,
    write_report,
    write_word_counts,
)


@dataclass(frozen=True)
class ReportStyle:
    """The number of decimal places for each metric, and whether to zero-pad them."""

    delay_digits: int
    average_digits: int
    rmse_digits: int
    padded: bool


REPORT_STYLES = {
    IN_SAMPLE: ReportStyle(
        delay_digits=0, average_digits=5, rmse_digits=4, padded=False
    ),
    HOLDOUT: ReportStyle(delay_digits=2, average_digits=4, rmse_digits=4, padded=True),
}


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return MLlib's default English stop words."""
    return create_local_df(
        spark,
        STOP_WORDS,
        [(word,) for word in StopWordsRemover.loadDefaultStopWords("english")],
    )


def _model_error(
    ratings: DataFrame,
    tags: DataFrame,
    preset: FeaturePreset,
    stop_words: DataFrame | None,
) -> float | None:
    """Return the RMSE of the preset's tag model, or None if there is not enough training data."""
    labelled = count_labelled_tags(ratings, tags)
    if preset == IN_SAMPLE:
        fit = fit_in_sample(labelled)
    else:
        fit = fit_holdout(
            labelled,
            (
                english_stop_words(ratings.sparkSession)
                if stop_words is None
                else stop_words
            ),
        )
    return fit.error().first().rmse


def ratings_report_lines(
    ratings: DataFrame,
    tags: DataFrame,
    preset: FeaturePreset = IN_SAMPLE,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Return a single row with one column per report line: counts, good ratings, tag delay, average rating and RMSE."""
    spark = ratings.sparkSession
    style = REPORT_STYLES[preset]
    counts = rating_counts(ratings, tags)
    counts_row, delay_row, average_row, rmse = run_concurrently(
        spark,
        counts.first,
        mean_tag_delay(ratings, tags).first,
        mean_of_user_means(ratings).first,
        lambda: _model_error(ratings, tags, preset, stop_words),
    )
    metrics_df = create_local_df(
        spark,
        columns(counts.schema, delay=DOUBLE, average=DOUBLE, rmse=DOUBLE),
        [(*counts_row, delay_row.mean_delay_seconds, average_row.mean_of_means, rmse)],
    )
    # Report lines in output order. Downstream consumers depend on these metric keys.
    lines = {
        "rows_line": [
            format_metric("ratings", col("rating_rows")),
            format_metric("tags", col("tag_rows")),
        ],
        "unique_line": [
            format_metric("filmsUnique", col("unique_movies")),
            format_metric("usersUnique", col("unique_users")),
        ],
        "good_line": [format_metric("goodRating", col("good_ratings"))],
        "delay_line": [
            format_metric(
                "timeDifference", col("delay"), style.delay_digits, style.padded
            )
        ],
        "average_line": [
            format_metric(
                "avgRating", col("average"), style.average_digits, style.padded
            )
        ],
        "rmse_line": [
            format_metric("rmse", col("rmse"), style.rmse_digits, style.padded)
        ],
    }
    return metrics_df.select(
        *[concat_ws(" ", *metrics).alias(name) for name, metrics in lines.items()]
    )


def ratings_report(
    spark: SparkSession,
    data_folder: str,
    report_path: str,
    preset: FeaturePreset = IN_SAMPLE,
    stop_words: DataFrame | None = None,
    staging_folder: str | None = None,
) -> DataFrame:
    """Stage the CSV files in ``data_folder``, overwrite the text report at ``report_path``, and return its lines."""
    staged = stage_dataset(
        spark, data_folder, staging_folder or new_temp_path(spark, "staged")
    )
    report = ratings_report_lines(
        staged.table(RATINGS_CSV), staged.table(TAGS_CSV), preset, stop_words
    )
    write_report(
        report.select(
            posexplode(array(*report.columns)).alias("position", "line_text")
        ),
        report_path,
    )
    return report


def count_words(spark: SparkSession, text_path: str, counts_folder: str) -> DataFrame:
    """Overwrite ``counts_folder`` with the word counts of the text files and return the stored counts."""
    write_word_counts(word_count(read_lines(spark, text_path)), counts_folder)
    return read_word_counts(spark, counts_folder)


def word_report(
    spark: SparkSession, text_path: str, term: str, counts_folder: str, answer_path: str
) -> DataFrame:
    """Store the word counts of the text files, then write the whole-word matches for ``term`` to a single file."""
    matches = lookup_word(count_words(spark, text_path, counts_folder), term)
    write_report(format_word_counts(matches), answer_path)
    return read_word_counts(spark, answer_path)
