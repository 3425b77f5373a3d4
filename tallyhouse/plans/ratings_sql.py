"""DuckDB SQL equivalents of the queries in ``plans.ratings``."""

# Regex for Unicode whitespace, and a SQL expression that tokenizes a tag.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
TAG_WORDS = r"regexp_extract_all(lower(tag), '[\p{L}\p{N}_]{2,}')"

RATING_TAG_JOIN = "movie_ratings JOIN movie_tags USING (user_id, movie_id)"
LABELLED_PAIRS = f"SELECT user_id, movie_id, rating, tag FROM {RATING_TAG_JOIN} WHERE rating IS NOT NULL AND tag IS NOT NULL"

ROW_COUNTS = """
SELECT 'movie_ratings' AS table_name, count(*) AS row_count FROM movie_ratings
UNION ALL SELECT 'movie_tags', count(*) FROM movie_tags"""

UNIQUE_COUNTS = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM movie_ratings)) AS unique_movies,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM movie_ratings)) AS unique_users"""

GOOD_RATINGS = "SELECT * FROM movie_ratings WHERE rating >= 4"
GOOD_RATING_COUNT = f"SELECT count(*) AS good_ratings FROM ({GOOD_RATINGS})"

RATING_COUNTS = f"""
SELECT (SELECT count(*) FROM movie_ratings) AS rating_rows, (SELECT count(*) FROM movie_tags) AS tag_rows,
       *, ({GOOD_RATING_COUNT}) AS good_ratings
FROM ({UNIQUE_COUNTS})"""

USER_MEAN_RATING = """
SELECT user_id, count(rating) AS ratings, avg(rating) AS mean_rating FROM movie_ratings GROUP BY user_id"""

MEAN_OF_USER_MEANS = f"""
SELECT count(mean_rating) AS users, coalesce(avg(mean_rating), 0) AS mean_of_means,
       (SELECT coalesce(avg(rating), 0) FROM movie_ratings) AS global_mean
FROM ({USER_MEAN_RATING})"""

MOVIE_RATING_STATS = """
WITH rated AS (
    SELECT movie_id, count(*) AS ratings, count(*) FILTER (rating >= 4) AS good_ratings, avg(rating) AS mean_rating,
           count(DISTINCT user_id) AS raters
    FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id),
tagged AS (SELECT movie_id, count(tag) AS tags FROM movie_tags GROUP BY movie_id)
SELECT movie_id, title, coalesce(ratings, 0) AS ratings, coalesce(good_ratings, 0) AS good_ratings, mean_rating,
       coalesce(raters, 0) AS raters, coalesce(tags, 0) AS tags
FROM (SELECT movie_id FROM movie_ratings UNION SELECT movie_id FROM movie_tags)
LEFT JOIN rated USING (movie_id) LEFT JOIN tagged USING (movie_id) LEFT JOIN movies USING (movie_id)
WHERE movie_id IS NOT NULL"""

GENRE_YEAR_REPORT = """
WITH pieces AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies),
rated AS (
    SELECT r.*, coalesce(piece, '(no genres listed)') AS genre,
           year(make_timestamp(rating_ts * 1000000))::INTEGER AS rating_year
    FROM (SELECT * FROM movie_ratings WHERE COLUMNS(*) IS NOT NULL) r
    LEFT JOIN pieces p ON p.movie_id = r.movie_id AND piece <> ''),
means AS (
    SELECT genre, rating_year, avg(mean) AS mean_of_user_means
    FROM (SELECT genre, rating_year, user_id, avg(rating) AS mean FROM rated GROUP BY ALL) GROUP BY ALL)
SELECT genre, rating_year, count(*) AS ratings, count(DISTINCT movie_id) AS unique_movies,
       count(DISTINCT user_id) AS unique_users, count(*) FILTER (rating >= 4) AS good_ratings, mean_of_user_means
FROM rated JOIN means USING (genre, rating_year) GROUP BY ALL"""


def _build_check_sql(table: str, check_name: str, failure_condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) FILTER (fails) AS bad_rows,
           count(*) AS total_rows
    FROM (SELECT {failure_condition} AS fails FROM {table})"""


_UNKNOWN_MOVIE = (
    "movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)"
)
_HAS_NULL_ID = "user_id IS NULL OR movie_id IS NULL"
_IS_DUPLICATE_PAIR = (
    f"NOT ({_HAS_NULL_ID}) AND row_number() OVER (PARTITION BY user_id, movie_id) > 1"
)

CHECK_RATING_DATA = " UNION ALL ".join(
    [
        _build_check_sql(
            "movie_ratings",
            "null_field",
            f"{_HAS_NULL_ID} OR rating IS NULL OR rating_ts IS NULL",
        ),
        _build_check_sql("movie_ratings", "unknown_movie", _UNKNOWN_MOVIE),
        _build_check_sql(
            "movie_ratings",
            "off_scale",
            "rating NOT BETWEEN 0.5 AND 5 OR rating * 2 <> floor(rating * 2)",
        ),
        _build_check_sql("movie_ratings", "repeated_pair", _IS_DUPLICATE_PAIR),
        _build_check_sql(
            "movie_tags",
            "null_field",
            f"{_HAS_NULL_ID} OR tag IS NULL OR tag_ts IS NULL",
        ),
        _build_check_sql("movie_tags", "unknown_movie", _UNKNOWN_MOVIE),
        _build_check_sql(
            "movie_tags",
            "blank_tag",
            f"regexp_full_match(tag, '{WHITESPACE_PATTERN}*')",
        ),
    ]
)

LIMIT_TAGS = """
SELECT row_number() OVER (
           ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, tag_ts NULLS FIRST, tag NULLS FIRST)::INTEGER AS place, *
FROM movie_tags QUALIFY place <= 5000"""

JOIN_RATINGS_TAGS = f"""
SELECT user_id, movie_id, rating, tag, make_timestamp(rating_ts * 1000000) AS rated_at,
       make_timestamp(tag_ts * 1000000) AS tagged_at, abs(tag_ts - rating_ts) AS gap_seconds
FROM {RATING_TAG_JOIN}"""

MEAN_TAG_DELAY = f"""
SELECT count(*) AS pairs, count(tag_ts - rating_ts) AS timed_pairs,
       coalesce(avg(abs(tag_ts - rating_ts)), 0) AS mean_delay_seconds
FROM {RATING_TAG_JOIN}"""

TERM_RATING_STATS = f"""
SELECT term, count(*) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       count(*) FILTER (rating >= 4) AS good_pairs, avg(rating) AS mean_rating
FROM (SELECT *, unnest(list_distinct({TAG_WORDS})) AS term FROM ({LABELLED_PAIRS}))
WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY term"""

SIMILAR_MOVIES_BY_TAGS = f"""
WITH counts AS (
    SELECT movie_id, word, count(*) AS occurrences
    FROM (SELECT movie_id, unnest({TAG_WORDS}) AS word FROM movie_tags WHERE movie_id IS NOT NULL)
    ANTI JOIN stop_words USING (word) GROUP BY ALL),
weighted AS (
    SELECT *, occurrences * (ln((1 + (SELECT count(DISTINCT movie_id) FROM counts))
                                / (1 + count(*) OVER (PARTITION BY word))) + 1) AS raw
    FROM counts),
vectors AS (SELECT movie_id, word, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight FROM weighted),
scored AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.weight * b.weight) AS similarity
    FROM vectors a JOIN vectors b ON a.word = b.word AND a.movie_id <> b.movie_id GROUP BY ALL)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INTEGER AS place,
       similar_movie_id, similarity
FROM scored QUALIFY place <= 10"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD_PATTERN = f"^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$"
_RATINGS_HEADER = "userId,movieId,rating,timestamp"
_TAGS_HEADER = "userId,movieId,tag,timestamp"


def _records(table: str, header: str) -> str:
    """Build a query that parses each CSV data line into ``f``, a list of four unquoted fields (null if malformed)."""
    return f"""
    SELECT line_text, CASE WHEN regexp_matches(line_text, '{_CSV_RECORD_PATTERN}') THEN list_transform(
        [{", ".join(f"regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', {group})" for group in range(1, 5))}],
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) END AS f
    FROM {table} WHERE line_text NOT IN ('', '{header}')"""


def _is_integer(expr: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS BIGINT) IS NOT NULL)"


def _is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?')"


_VALID_INTEGER_FIELDS = " AND ".join(
    [
        "f IS NOT NULL",
        *(f"(f[{idx}] IS NULL OR {_is_integer(f'f[{idx}]')})" for idx in (1, 2, 4)),
    ]
)
_RATING_RECORDS = f"""
SELECT *, {_VALID_INTEGER_FIELDS} AND (f[3] IS NULL OR {_is_number("f[3]")}) AS good
FROM ({_records("ratings_csv", _RATINGS_HEADER)})"""
_TAG_RECORDS = f"SELECT *, {_VALID_INTEGER_FIELDS} AS good FROM ({_records('tags_csv', _TAGS_HEADER)})"
_ID_COLUMNS = (
    "try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id"
)

DELIVERED_RATINGS = f"""
SELECT {_ID_COLUMNS}, try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS rating_ts
FROM ({_RATING_RECORDS}) WHERE good"""

DELIVERED_TAGS = f"SELECT {_ID_COLUMNS}, f[3] AS tag, try_cast(f[4] AS BIGINT) AS tag_ts FROM ({_TAG_RECORDS}) WHERE good"

STAGE_DATASET = f"""
SELECT source, user_id, movie_id, rating, tag, coalesce(rating_ts, tag_ts) AS ts, bad_line FROM (
    SELECT 'ratings' AS source, * FROM ({DELIVERED_RATINGS})
    UNION ALL BY NAME SELECT 'tags' AS source, * FROM ({DELIVERED_TAGS})
    UNION ALL BY NAME SELECT 'ratings' AS source, line_text AS bad_line FROM ({_RATING_RECORDS}) WHERE NOT good
    UNION ALL BY NAME SELECT 'tags' AS source, line_text AS bad_line FROM ({_TAG_RECORDS}) WHERE NOT good)"""

INFER_CSV_TYPES = f"""
WITH headings AS (
    SELECT 'ratings' AS source, unnest(string_split('{_RATINGS_HEADER}', ',')) AS column_name, unnest(range(1, 5)) AS n
    UNION ALL SELECT 'tags', unnest(string_split('{_TAGS_HEADER}', ',')), unnest(range(1, 5))),
records AS (
    SELECT 'ratings' AS source, f FROM ({_records("ratings_csv", _RATINGS_HEADER)})
    UNION ALL SELECT 'tags', f FROM ({_records("tags_csv", _TAGS_HEADER)})),
kinds AS (
    SELECT source, column_name, CASE WHEN f IS NULL THEN NULL WHEN f[n] IS NULL THEN 'empty'
        WHEN {_is_integer("f[n]")} THEN 'integer' WHEN {_is_number("f[n]")} THEN 'decimal' ELSE 'other' END AS kind
    FROM headings LEFT JOIN records USING (source))
SELECT source, column_name, count(*) FILTER (kind = 'empty') AS empty_values,
       count(*) FILTER (kind = 'integer') AS integer_values, count(*) FILTER (kind = 'decimal') AS decimal_values,
       count(*) FILTER (kind = 'other') AS other_values,
       CASE WHEN other_values > 0 OR integer_values + decimal_values = 0 THEN 'string'
            WHEN decimal_values > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM kinds GROUP BY source, column_name"""

LOAD_CSV_BY_HEADER = f"""
WITH split AS (
    SELECT source, line_id, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END AS f
    FROM (SELECT 'ratings' AS source, * FROM ratings_csv UNION ALL SELECT 'tags', * FROM tags_csv)
    WHERE line_text <> ''),
named AS (
    SELECT *, first(f) OVER (PARTITION BY source ORDER BY line_id) AS names,
           list_sort(f) = list_sort(names) AS is_header
    FROM split),
bound AS (
    SELECT *, last(if(is_header, f, NULL) IGNORE NULLS) OVER (PARTITION BY source ORDER BY line_id) AS header
    FROM named WHERE list_unique(names) = len(names)),
cells AS (
    SELECT source, unnest(header) AS column_name, nullif(unnest(f), '') AS v
    FROM bound WHERE NOT is_header AND len(f) = len(names)),
kinds AS (
    SELECT source, column_name, CASE WHEN count(v) = 0 OR NOT bool_and({_is_number("v")}) THEN 'string'
        WHEN bool_and(v IS NULL OR {_is_integer("v")}) THEN 'bigint' ELSE 'double' END AS inferred_type
    FROM cells GROUP BY ALL)
SELECT source, column_name, inferred_type, if(inferred_type = 'bigint', try_cast(v AS BIGINT), NULL) AS bigint_value,
       if(inferred_type = 'double', try_cast(v AS DOUBLE), NULL) AS double_value,
       if(inferred_type = 'string', v, NULL) AS string_value, count(*) AS records
FROM cells JOIN kinds USING (source, column_name) GROUP BY ALL"""

MERGE_RATING_DELIVERY = f"""
SELECT * FROM (
    SELECT *, 'stored' AS origin FROM movie_ratings UNION ALL SELECT *, 'delivered' FROM ({DELIVERED_RATINGS}))
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_ts DESC, origin, rating DESC) = 1"""
