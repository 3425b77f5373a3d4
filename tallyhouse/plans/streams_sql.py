"""DuckDB SQL equivalents of ``plans.streams``, computed over all messages in a single batch."""

from tallyhouse.plans.engagement_sql import (
    HOUR,
    LIKES,
    REPOSTS,
    SCORE,
    build_post_stats_sql,
)
from tallyhouse.plans.ratings_sql import DELIVERED_RATINGS
from tallyhouse.plans.topic_sql import INGEST_CTES
from tallyhouse.plans.warehouse_sql import build_facts_sql
from tallyhouse.plans.words_sql import WORD_COUNT

STREAM_INGEST = f"""
WITH {INGEST_CTES}
SELECT msg_partition, msg_offset, 'raw_events' AS target, event_type, user_id, post_id, created_at FROM reactions
UNION ALL SELECT msg_partition, msg_offset, 'dm_posts', event_type, user_id, post_id, created_at FROM added_posts"""

_MESSAGE_OUTCOMES = "parsed LEFT JOIN (SELECT msg_partition, msg_offset, wins FROM claims) USING (msg_partition, msg_offset)"

STREAM_RESUME = f"""
WITH {INGEST_CTES}
SELECT msg_partition, count(*) FILTER (status = 'reaction') AS reactions, count(*) FILTER (wins) AS posts,
       count(*) FILTER (status = 'rejected' OR NOT wins) AS quarantined, max(msg_offset) + 1 AS next_offset
FROM {_MESSAGE_OUTCOMES} GROUP BY msg_partition"""

STREAM_HOURLY_STATS = f"WITH {INGEST_CTES} {build_facts_sql('all_events', 'all_posts')}"

BACKFILL_TOPIC = f"""
WITH {INGEST_CTES},
archived_winners AS (
    SELECT msg_partition, msg_offset, true AS had_won FROM claims ANTI JOIN dm_posts USING (post_id)
    WHERE msg_offset % 2 <> 0
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY broker_time, msg_partition, msg_offset) = 1),
placed AS (
    SELECT *, CASE WHEN status = 'reaction' THEN 'raw_events' WHEN wins THEN 'dm_posts' ELSE 'quarantine' END AS target
    FROM {_MESSAGE_OUTCOMES} LEFT JOIN archived_winners USING (msg_partition, msg_offset) WHERE status <> 'ignored')
SELECT msg_partition, msg_offset, target,
       CASE WHEN target <> 'quarantine' THEN COLUMNS('^(user_id|post_id|created_at)$') END,
       CASE WHEN target = 'quarantine' THEN coalesce(reason, 'repeated_post') END AS reason,
       CASE WHEN msg_offset % 2 = 0 THEN 'filled' WHEN had_won AND NOT wins THEN 'displaced' ELSE 'kept' END AS outcome
FROM placed"""

COMPACT_WAREHOUSE = f"""
WITH {INGEST_CTES}
SELECT 'raw_events' AS table_name, event_type, user_id, post_id, created_at, event_id AS original_id FROM raw_events
UNION ALL SELECT 'raw_events', event_type, user_id, post_id, created_at, NULL FROM reactions
UNION ALL SELECT 'dm_posts', NULL, author_id, post_id, created_at, NULL FROM all_posts"""

REJECTED_EVENTS = f"""
WITH {INGEST_CTES}
SELECT msg_partition, msg_offset, broker_time, coalesce(reason, 'repeated_post') AS reason,
       hex(msg_value) AS payload_hex
FROM {_MESSAGE_OUTCOMES} WHERE status = 'rejected' OR NOT wins"""

INGEST_COUNTS = f"""
WITH {INGEST_CTES}
SELECT {LIKES} AS likes, {REPOSTS} AS reposts, count(*) FILTER (wins) AS posts,
       count(*) FILTER (status = 'reaction' OR wins) AS accepted, count(*) FILTER (NOT wins) AS repeated_posts,
       count(*) FILTER (status = 'ignored') AS ignored, count(reason) AS malformed
FROM {_MESSAGE_OUTCOMES}"""

STREAM_REACTIONS_WITH_AUTHORS = f"""
WITH {INGEST_CTES},
authors AS (
    SELECT post_id, author_id, 'stored' AS author_source FROM dm_posts
    UNION ALL SELECT post_id, author_id, 'topic' FROM added_posts)
SELECT msg_partition, msg_offset, event_type, user_id, post_id, created_at, author_id,
       coalesce(author_source, 'unknown') AS author_source
FROM reactions LEFT JOIN authors USING (post_id)"""

STREAM_POST_WINDOWS = f"WITH {INGEST_CTES} {build_post_stats_sql('reactions')}"

STREAM_CLOSED_HOURS = f"""
WITH {INGEST_CTES}
SELECT hour_start, post_id, count(*) FILTER (on_time AND event_type = 'like') AS likes_count,
       count(*) FILTER (on_time AND event_type = 'repost') AS reposts_count,
       count(*) FILTER (NOT on_time) AS late_reactions
FROM (SELECT *, {HOUR} AS hour_start, broker_time < {HOUR} + INTERVAL 2 HOURS AS on_time FROM reactions)
GROUP BY ALL"""

STREAM_LEADERBOARD = f"""
WITH {INGEST_CTES}
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY engagement_score DESC, user_id)::INTEGER AS place,
       user_id, engagement_score, likes_given, reposts_made
FROM (SELECT {HOUR} AS hour_start, user_id, {SCORE} AS engagement_score, {LIKES} AS likes_given,
             {REPOSTS} AS reposts_made
      FROM reactions GROUP BY ALL)
QUALIFY place <= 10"""

STREAM_TRENDING_POSTS = f"""
WITH {INGEST_CTES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, created_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM reactions)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY {LIKES} DESC, post_id)::INTEGER AS place,
       post_id, {LIKES} AS likes_count, {REPOSTS} AS reposts_count
FROM windowed GROUP BY window_start, post_id QUALIFY place <= 10"""

STREAM_USER_SESSIONS = f"""
WITH {INGEST_CTES},
paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
                           + INTERVAL 30 MINUTES AS resumes
    FROM reactions),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY created_at) AS visit FROM paused)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, {LIKES} AS likes, {REPOSTS} AS reposts,
       {SCORE} AS engagement_score
FROM numbered GROUP BY user_id, visit"""

STREAM_USER_MEAN_RATING = f"""
SELECT user_id, count(rating) AS ratings, count(*) FILTER (rating >= 4) AS good_ratings, avg(rating) AS mean_rating
FROM ({DELIVERED_RATINGS}) GROUP BY user_id"""

STREAM_WORD_COUNT = WORD_COUNT
