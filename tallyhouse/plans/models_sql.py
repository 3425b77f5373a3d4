"""DuckDB SQL equivalents of the queries in ``plans.models`` that do not require an optimizer."""

from tallyhouse.plans.ratings_sql import LABELLED_PAIRS, WHITESPACE_PATTERN, TAG_WORDS

_UNIGRAMS_AND_BIGRAMS = "words || list_transform(range(1, len(words)), lambda n: words[n] || ' ' || words[n + 1])"

LABELLED_TAGS = f"""
SELECT *, nullif(regexp_replace(tag, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), '') AS stripped_tag FROM ({LABELLED_PAIRS})"""

TRAINING_GUARD = f"""
SELECT count(*) FILTER (tag <> '') AS nonempty_rows, count(stripped_tag) AS nonblank_rows,
       CASE WHEN nonempty_rows < 100 THEN 'too_few_rows' WHEN nonblank_rows < 50 THEN 'too_few_tags'
            ELSE 'ok' END AS status
FROM ({LABELLED_TAGS})"""

TAG_TERMS = f"""
SELECT tag, unnest({_UNIGRAMS_AND_BIGRAMS}) AS term FROM (SELECT DISTINCT tag, {TAG_WORDS} AS words FROM movie_tags)"""


def _vocabulary(
    preset: str,
    document_filter: str,
    terms_expr: str,
    term_filter: str,
    vocab_size: int,
) -> str:
    return f"""
    WITH documents AS MATERIALIZED (
        SELECT row_number() OVER () AS document, {TAG_WORDS} AS words FROM ({LABELLED_TAGS}) WHERE {document_filter})
    SELECT '{preset}' AS preset, term, count(*) AS occurrences, count(DISTINCT document) AS documents,
           ln((1 + (SELECT count(*) FROM documents)) / (1 + count(DISTINCT document))) + 1 AS idf
    FROM (SELECT document, unnest({terms_expr}) AS term FROM documents) WHERE {term_filter}
    GROUP BY term ORDER BY occurrences DESC, term LIMIT {vocab_size}"""


_LARGE_VOCABULARY = _vocabulary(
    "in_sample", "true", _UNIGRAMS_AND_BIGRAMS, "true", 5000
)
_SMALL_VOCABULARY = _vocabulary(
    "holdout", "stripped_tag IS NOT NULL", "words", "term NOT IN (FROM stop_words)", 50
)

TAG_VOCABULARY = f"({_LARGE_VOCABULARY}) UNION ALL ({_SMALL_VOCABULARY})"

TFIDF_FEATURES = f"""
SELECT tag, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY tag)) AS weight
FROM (SELECT tag, term, sum(idf) AS raw FROM ({TAG_TERMS}) JOIN ({_LARGE_VOCABULARY}) USING (term) GROUP BY ALL)"""

_BIAS_ITERATION_CTES = ", ".join(
    f"""movies{iteration + 1} AS MATERIALIZED (
        SELECT movie_id, avg(rating - m - bias) AS bias
        FROM usable JOIN users{iteration} USING (user_id) GROUP BY movie_id),
    users{iteration + 1} AS MATERIALIZED (
        SELECT user_id, avg(rating - m - bias) AS bias
        FROM usable JOIN movies{iteration + 1} USING (movie_id) GROUP BY user_id)"""
    for iteration in range(10)
)

USER_MOVIE_BIASES = f"""
WITH usable AS MATERIALIZED (
    SELECT *, avg(rating) OVER () AS m FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL),
users0 AS (SELECT DISTINCT user_id, 0 AS bias FROM usable), {_BIAS_ITERATION_CTES}
SELECT 'movie' AS kind, movie_id AS entity_id, count(*) AS ratings, avg(rating) AS plain_mean,
       any_value(m + bias) AS adjusted_mean
FROM usable JOIN movies10 USING (movie_id) GROUP BY movie_id
UNION ALL SELECT 'user', user_id, count(*), avg(rating), any_value(m + bias)
FROM usable JOIN users10 USING (user_id) GROUP BY user_id"""
