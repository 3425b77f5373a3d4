"""Queries over text corpora."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import reports
from tallyhouse.operators import sketches, words
from tallyhouse.session import new_temp_path
from tallyhouse.sources.snapshot import (
    FILES,
    read_for_parsing,
    read_table,
    restored_files,
)
from tallyhouse.sources.text_files import read_word_counts, write_word_counts

# Default term for word lookups.
SEARCH_TERM = "Innsmouth"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, write the counts as sorted tab-separated text, and read them back."""
    output_dir = new_temp_path(spark, "word-counts")
    write_word_counts(words.word_count(_lines(spark, data_dir)), output_dir)
    return read_word_counts(spark, output_dir)


def word_report(
    spark: SparkSession, data_dir: str, term: str = SEARCH_TERM
) -> DataFrame:
    """Run the word count and lookup job on text files and return its saved result."""
    output_dir = new_temp_path(spark, "word-report")
    with restored_files(spark, data_dir, "text_lines") as restored_dir:
        input_path = f"{restored_dir}/{FILES['text_lines']}"
        return reports.word_report(
            spark, input_path, term, f"{output_dir}/counts", f"{output_dir}/answer.txt"
        )


def word_lookup(
    spark: SparkSession, data_dir: str, term: str = SEARCH_TERM
) -> DataFrame:
    """Count each token containing ``term`` as a whole word, prefiltering lines to avoid a full word count."""
    lines = words.prefilter_lines(read_table(spark, data_dir, "text_lines"), term)
    return words.lookup_word(words.word_count(lines), term)


def word_total(
    spark: SparkSession, data_dir: str, term: str = SEARCH_TERM
) -> DataFrame:
    """Count the case-insensitive whole-word matches of ``term`` and their distinct spellings."""
    lines = words.prefilter_lines(
        read_table(spark, data_dir, "text_lines"), term, ignore_case=True
    )
    return words.sum_word_matches(words.word_count(lines), term)


def word_lookup_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-sensitive and case-insensitive whole-word totals for each stop word."""
    terms = read_table(spark, data_dir, "stop_words").toDF("term")
    return words.lookup_words(words.word_count(_lines(spark, data_dir)), terms)


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per language in the documents."""
    return words.top_words_by_language(read_for_parsing(spark, data_dir, "documents"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the text without keeping a count for every word."""
    return sketches.approx_frequent_words(_lines(spark, data_dir))
