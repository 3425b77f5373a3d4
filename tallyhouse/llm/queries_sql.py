"""DuckDB reference queries used by the tests to validate the corpus queries that can be expressed in SQL."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
), doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)
), hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM doc_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i : i + 4])::INTEGER] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

LANGUAGE_MODEL_SCORES = f"""
WITH docs AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS c, unnest(range(len(words))) AS place FROM docs),
trigrams AS (
    SELECT *, lag(c, 2) OVER in_order AS a, lag(c) OVER in_order AS b
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(*) OVER (PARTITION BY c) - count(*) OVER (PARTITION BY doc_id, c) AS unigram,
        if(place < 1, 0, count(*) OVER (PARTITION BY b, c) - count(*) OVER (PARTITION BY doc_id, b, c)) AS bigram,
        if(place < 2, 0, count(*) OVER (PARTITION BY a, b, c) - count(*) OVER (PARTITION BY doc_id, a, b, c)) AS trigram
    FROM trigrams
), scored AS (
    SELECT doc_id, unigram, CASE
        WHEN trigram > 0 THEN trigram / lag(bigram) OVER in_order
        WHEN bigram > 0 THEN pow(0.4, least(place, 2) - 1) * bigram / lag(unigram) OVER in_order
        ELSE pow(0.4, least(place, 2)) * greatest(unigram, 0.4) / greatest(total, 1)
    END AS score
    FROM elsewhere WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (unigram = 0) AS n_unseen,
    coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
