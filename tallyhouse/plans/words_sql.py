"""DuckDB SQL equivalents of ``plans.words``."""


def _tokenize_sql(text: str) -> str:
    return rf"unnest(regexp_extract_all({text}, '[^ \t\n\r\f]+'))"


def _contains_whole_word(word: str, term: str) -> str:
    boundary = r"[^\p{L}\p{N}_]"
    return f"""CASE WHEN {term} <> '' AND contains({word}, {term})
        THEN regexp_matches({word}, '(^|{boundary})' || regexp_escape({term}) || '({boundary}|$)') ELSE false END"""


WORD_COUNT = f"""
SELECT word, count(*) AS occurrences FROM (SELECT {_tokenize_sql("line_text")} AS word FROM text_lines) GROUP BY word"""

WORD_LOOKUP = f"""SELECT * FROM ({WORD_COUNT}) WHERE {_contains_whole_word("word", "'Innsmouth'")}"""
WORD_REPORT = WORD_LOOKUP

WORD_TOTAL = rf"""
SELECT count(*) AS spellings, coalesce(sum(occurrences), 0)::BIGINT AS total
FROM ({WORD_COUNT}) WHERE regexp_matches(word, '(^|[^\pL\pN_])(?i:innsmouth)([^\pL\pN_]|$)')"""


def _total_by_term(case_func: str) -> str:
    """Build SQL that totals each term's whole-word matches by checking the characters around each match in a token."""
    return rf"""
    SELECT term, sum(occurrences)::BIGINT AS total FROM (
        SELECT DISTINCT term, c.word, occurrences
        FROM (SELECT *, ' ' || {case_func}(word) || ' ' AS padded FROM counts) c
        JOIN (SELECT word AS term, {case_func}(word) AS sought FROM stop_words WHERE word <> '')
            ON contains(padded, sought),
        unnest(range(2, length(padded) - length(sought) + 1)) places(n)
        WHERE substring(padded, n, length(sought)) = sought
          AND NOT regexp_matches(padded[n - 1] || padded[n + length(sought)], '[\p{{L}}\p{{N}}_]'))
    GROUP BY term"""


WORD_LOOKUP_MANY = f"""
WITH counts AS MATERIALIZED ({WORD_COUNT})
SELECT word AS term, coalesce(same_case.total, 0) AS exact_total, coalesce(any_case.total, 0) AS any_case_total
FROM stop_words LEFT JOIN ({_total_by_term("")}) same_case ON same_case.term = word
LEFT JOIN ({_total_by_term("lower")}) any_case ON any_case.term = word"""

TOP_WORDS_BY_LANGUAGE = f"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INTEGER AS place, word,
       count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS token_share
FROM (SELECT lang, {_tokenize_sql("text")} AS word FROM documents) GROUP BY lang, word QUALIFY place <= 100"""
