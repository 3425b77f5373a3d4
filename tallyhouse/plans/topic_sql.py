"""DuckDB SQL equivalents of ``plans.topic``."""

from tallyhouse.plans.engagement_sql import HOUR


def _extract_json_field(name: str) -> str:
    """Build SQL that extracts a top-level field as JSON, taking the last value if the key is duplicated."""
    return f"json_extract(doc, '$.*')[len(json_keys(doc)) + 1 - list_position(list_reverse(json_keys(doc)), '{name}')]"


def _id(name: str) -> str:
    return f"""CASE WHEN regexp_matches({_extract_json_field(name)}, '^("|-?[0-9]+$)') THEN {_extract_json_field(name)} ->> '$' END AS {name}"""


# DuckDB's JSON parser accepts trailing commas and NaN, so check for them explicitly outside string literals.
_DECODED = rf"""
WITH texts AS MATERIALIZED (SELECT *, try(decode(msg_value)) AS text FROM topic_messages),
objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf') THEN text END AS doc
    FROM texts)
SELECT broker_time, msg_partition, msg_offset, msg_value, doc,
       {_id("event_type")}, {_id("user_id")}, {_id("post_id")}, {_extract_json_field("timestamp")} ->> '$' AS stamp
FROM objects"""

_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"

PARSED = rf"""
WITH timed AS (
    SELECT *, regexp_extract(stamp, '[+-]\d\d:\d\d$') AS zone, CASE
        WHEN coalesce(stamp, '') = '' THEN broker_time
        WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}(:[0-5]\d(\.\d+)?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?')
        THEN try_cast(left(regexp_replace(stamp, '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP) - to_minutes(
            coalesce(try_cast(zone[1:3] AS INTEGER) * 60 + try_cast(zone[1] || zone[5:6] AS INTEGER), 0))
        END AS created_at
    FROM ({_DECODED})),
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN event_type IS NULL OR user_id IS NULL OR post_id IS NULL THEN 'bad_field'
        WHEN length(user_id) > 21 OR length(post_id) > 21 THEN 'long_id'
        WHEN created_at IS NULL OR year(created_at) NOT BETWEEN 1 AND 9999 THEN 'bad_time' END AS reason
    FROM timed)
SELECT broker_time, msg_partition, msg_offset, msg_value,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN event_type = 'new_post' THEN 'post'
            WHEN event_type IN ('like', 'repost') THEN 'reaction' ELSE 'ignored' END AS status,
       reason, CASE WHEN reason IS NULL THEN COLUMNS('^(event_type|user_id|post_id|created_at)$') END
FROM checked"""

# CTEs for the rows added by ingesting the topic and the resulting warehouse tables.
INGEST_CTES = f"""
parsed AS MATERIALIZED ({PARSED}),
reactions AS (SELECT * FROM parsed WHERE status = 'reaction'),
claims AS (
    SELECT *, post_id NOT IN (SELECT post_id FROM dm_posts)
              AND row_number() OVER (PARTITION BY post_id ORDER BY broker_time, msg_partition, msg_offset) = 1 AS wins
    FROM parsed WHERE status = 'post'),
added_posts AS (SELECT *, user_id AS author_id FROM claims WHERE wins),
added_hours AS (SELECT {HOUR} AS hour_start FROM reactions UNION SELECT {HOUR} FROM added_posts),
all_events AS (
    SELECT event_type, user_id, post_id, created_at FROM raw_events
    UNION ALL SELECT event_type, user_id, post_id, created_at FROM reactions),
all_posts AS (SELECT * FROM dm_posts UNION ALL SELECT post_id, author_id, created_at FROM added_posts)"""

TOPIC_PEEK = """
SELECT msg_partition, msg_offset, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text
FROM topic_messages ORDER BY msg_partition, msg_offset LIMIT 100"""

PARSE_EVENTS = f"SELECT * EXCLUDE (broker_time, msg_value) FROM ({PARSED})"
ROUTE_REACTIONS = (
    f"WITH {INGEST_CTES} SELECT * EXCLUDE (msg_value, status, reason) FROM reactions"
)

ROUTE_POSTS = f"""
WITH {INGEST_CTES} SELECT broker_time, msg_partition, msg_offset, user_id AS author_id, post_id, created_at FROM claims"""

CHECK_CONSTRAINTS = f"""
WITH candidates AS (
    SELECT *, event_type = 'new_post' AS is_post FROM ({_DECODED}) WHERE event_type IN ('like', 'repost', 'new_post')),
cells AS (
    SELECT *, 'post_id' AS column_name, post_id AS value FROM candidates
    UNION ALL SELECT *, if(is_post, 'author_id', 'user_id'), user_id FROM candidates),
taken AS (
    SELECT post_id FROM dm_posts
    UNION SELECT post_id FROM candidates WHERE is_post GROUP BY post_id HAVING count(*) > 1),
broken AS (
    SELECT *, 'not_null' AS violation FROM cells WHERE value IS NULL
    UNION ALL SELECT *, 'max_length' FROM cells WHERE length(value) > 21
    UNION ALL SELECT *, 'primary_key' FROM cells
    WHERE is_post AND column_name = 'post_id' AND value IN (SELECT post_id FROM taken))
SELECT msg_partition, msg_offset, if(is_post, 'dm_posts', 'raw_events') AS table_name, column_name, violation
FROM broken"""

TOPIC_PARTITION_HEALTH = f"""
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets, count(reason) AS malformed,
       count(*) FILTER (behind > 0) AS out_of_order, coalesce(max(behind), 0) AS max_behind_micros
FROM (SELECT *, max(epoch_us(created_at)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
                - epoch_us(created_at) AS behind
      FROM ({PARSED}))
GROUP BY msg_partition"""

STALE_HOURS = f"""
WITH {INGEST_CTES},
changes AS (
    SELECT {HOUR} AS hour_start, 'reaction' AS kind FROM reactions
    UNION ALL SELECT {HOUR}, 'post' FROM added_posts
    UNION ALL SELECT {HOUR}, 'adopted' FROM raw_events WHERE post_id IN (SELECT post_id FROM added_posts))
SELECT hour_start, count(*) FILTER (kind = 'reaction') AS added_reactions,
       count(*) FILTER (kind = 'post') AS added_posts, count(*) FILTER (kind = 'adopted') AS adopted_events,
       hour_start IN (SELECT {HOUR} FROM raw_events UNION SELECT {HOUR} FROM dm_posts) AS was_built
FROM changes GROUP BY hour_start"""
