"""Word counts and whole-word lookups. Words are whitespace-delimited tokens with case and punctuation preserved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    lower,
    stack,
)

from tallyhouse.functions.text import (
    contains_text,
    contains_whole_word,
    whitespace_tokens,
    word_pieces,
)
from tallyhouse.operators.joins import join_measures
from tallyhouse.operators.ranking import top_per_group


def tokens(
    df: DataFrame, text_col: str = "line_text", *passthrough_cols: str
) -> DataFrame:
    """Explode ``text_col`` into one ``word`` row per token, keeping ``passthrough_cols``."""
    return df.select(
        *passthrough_cols, explode(whitespace_tokens(col(text_col))).alias("word")
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each token in a batch or stream of ``line_text``."""
    return tokens(lines).groupBy("word").agg(count("*").alias("occurrences"))


def prefilter_lines(
    lines: DataFrame, term: str, ignore_case: bool = False
) -> DataFrame:
    """Filter to lines containing ``term``, so a lookup does not have to tokenize or count the rest."""
    return lines.filter(contains_text(col("line_text"), lit(term), ignore_case))


def lookup_word(counts: DataFrame, term: str, ignore_case: bool = False) -> DataFrame:
    """Filter to tokens containing ``term`` as a whole word: 'port' matches 'port,' and 'sea-port' but not 'ports'."""
    return counts.filter(contains_whole_word(col("word"), lit(term), ignore_case))


def sum_word_matches(
    counts: DataFrame, term: str, ignore_case: bool = True
) -> DataFrame:
    """Return one row with the number of tokens matched by ``lookup_word`` and their total occurrences."""
    return lookup_word(counts, term, ignore_case).agg(
        count("*").alias("spellings"),
        coalesce(F.sum("occurrences"), lit(0)).alias("total"),
    )


def lookup_words(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute case-sensitive and case-insensitive whole-word totals for each distinct ``term``.

    A token can contain a term as a whole word only if its ``word_pieces`` include the term's first piece. Using that
    piece as the join key avoids a cross join, so the list of terms may be as large as the vocabulary.
    """

    def stack_case_variants(column: str) -> Column:
        variants = stack(lit(2), lit(True), col(column), lit(False), lower(column))
        return variants.alias("exact", f"{column}_form")

    word = col("word_form")
    term = col("term_form")
    piece = col("piece")
    keyed_terms = terms.select("term", stack_case_variants("term")).withColumn(
        "piece", get(word_pieces(term), 0)
    )
    keyed_tokens = counts.select("occurrences", stack_case_variants("word")).withColumn(
        "piece", explode(array_distinct(word_pieces(word)))
    )
    match_totals = (
        keyed_tokens.join(keyed_terms, ["exact", "piece"])
        .filter((term == piece) | contains_whole_word(word, term))
        .groupBy("term")
        .agg(
            expr("sum(occurrences) FILTER (WHERE exact) AS exact_total"),
            expr("sum(occurrences) FILTER (WHERE NOT exact) AS any_case_total"),
        )
    )
    return join_measures(terms.select("term"), match_totals)


def top_words_by_language(documents: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent tokens per ``lang`` (including null), with their share of its total tokens."""
    counts = (
        tokens(documents, "text", "lang")
        .groupBy("lang", "word")
        .agg(count("*").alias("occurrences"))
    )
    lang_totals = counts.groupBy(col("lang").alias("counted_lang")).agg(
        F.sum("occurrences").alias("tokens")
    )
    return (
        top_per_group(counts, ["lang"], [desc("occurrences"), "word"], k)
        .join(lang_totals, col("lang").eqNullSafe(col("counted_lang")))
        .selectExpr(
            "lang",
            "place",
            "word",
            "occurrences",
            "occurrences / tokens AS token_share",
        )
    )
