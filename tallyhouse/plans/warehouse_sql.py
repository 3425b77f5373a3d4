"""DuckDB SQL equivalents of ``plans.warehouse``."""

from tallyhouse.plans.engagement_sql import (
    HOUR,
    HOURLY_POST_STATS,
    HOURLY_USER_STATS,
    build_post_stats_sql,
    build_user_stats_sql,
)
from tallyhouse.plans.topic_sql import INGEST_CTES


def build_facts_sql(events: str, posts: str) -> str:
    """Build SQL that computes the rows of both fact tables from the given event and post tables."""
    return f"""
    SELECT 'user' AS fact, * RENAME (user_id AS entity_id) FROM ({build_user_stats_sql(events, posts)})
    UNION ALL
    SELECT 'post', hour_start, post_id, NULL, likes_count, NULL, reposts_count, NULL FROM ({build_post_stats_sql(events)})"""


def _build_incremental_update_sql(hour_sql: str) -> str:
    return f"""
    WITH {INGEST_CTES}
    SELECT * FROM ({build_facts_sql("raw_events", "dm_posts")}) WHERE hour_start IS DISTINCT FROM ({hour_sql})
    UNION ALL SELECT * FROM ({build_facts_sql("all_events", "all_posts")}) WHERE hour_start = ({hour_sql})"""


def _build_upsert_sql(stored_sql: str, incoming_sql: str, key_column: str) -> str:
    return f"""
    WITH {INGEST_CTES}, stored_rows AS ({stored_sql}), incoming AS ({incoming_sql})
    SELECT *, 'kept' AS outcome FROM stored_rows ANTI JOIN incoming USING (hour_start, {key_column})
    UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN stored_rows USING (hour_start, {key_column})
    UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN stored_rows USING (hour_start, {key_column})"""


_INCOMING_POST_STATS = f"""
SELECT * FROM ({build_post_stats_sql("all_events")}) SEMI JOIN ({build_post_stats_sql("reactions")}) USING (hour_start, post_id)"""

_INCOMING_USER_STATS = f"""
SELECT * FROM ({build_user_stats_sql("all_events", "all_posts")}) SEMI JOIN added_hours USING (hour_start)"""

REFRESH_AGGREGATES = build_facts_sql("raw_events", "dm_posts")

INCREMENTAL_UPDATE = _build_incremental_update_sql(
    f"SELECT max({HOUR}) FROM (SELECT created_at FROM all_events UNION ALL SELECT created_at FROM all_posts)"
)
INCREMENTAL_UPDATE_GIVEN_HOUR = _build_incremental_update_sql(
    f"SELECT max({HOUR}) FROM raw_events"
)

STORED_HOUR_TOP_USERS = f"""
SELECT hour_start, metric,
       row_number() OVER (
           PARTITION BY metric ORDER BY if(metric = 'likes_received', likes_received, engagement_score) DESC, user_id
       )::INTEGER AS place,
       user_id, likes_received, engagement_score, likes_given, reposts_made
FROM (SELECT *, unnest(['likes_received', 'engagement_score']) AS metric FROM ({HOURLY_USER_STATS}))
WHERE hour_start = (SELECT max({HOUR}) - INTERVAL 24 HOURS FROM raw_events)
QUALIFY place <= 5"""

INSERT_POSTS = f"""
WITH {INGEST_CTES}
SELECT *, post_id NOT IN (SELECT post_id FROM dm_posts) AS is_new,
       (SELECT count(*) FROM claims WHERE claims.post_id = all_posts.post_id AND NOT wins) AS refused_claims
FROM all_posts"""

# The event table after the append, excluding the generated ids, which SQL cannot reproduce.
APPENDED_EVENTS_WITHOUT_IDS = f"""
WITH {INGEST_CTES}
SELECT * RENAME (event_id AS original_id) FROM raw_events
UNION ALL SELECT NULL, event_type, user_id, post_id, created_at FROM reactions"""

UPSERT_POST_STATS = _build_upsert_sql(
    HOURLY_POST_STATS, _INCOMING_POST_STATS, "post_id"
)
UPSERT_USER_STATS = _build_upsert_sql(
    HOURLY_USER_STATS, _INCOMING_USER_STATS, "user_id"
)

INSERT_USER_STATS_STRICT = f"""
WITH {INGEST_CTES}, earlier AS ({HOURLY_USER_STATS}), incoming AS ({_INCOMING_USER_STATS}),
verdicts AS (
    SELECT hour_start, count(*) AS incoming_rows, count(earlier.likes_given) AS clashing_rows
    FROM incoming LEFT JOIN earlier USING (hour_start, user_id) GROUP BY hour_start),
afterwards AS (
    SELECT * FROM earlier
    UNION ALL SELECT * FROM incoming WHERE hour_start IN (SELECT hour_start FROM verdicts WHERE clashing_rows = 0))
SELECT hour_start, incoming_rows, clashing_rows, if(clashing_rows = 0, 'inserted', 'refused') AS outcome,
       count(*) AS stored_rows, sum(engagement_score)::BIGINT AS stored_score
FROM verdicts JOIN afterwards USING (hour_start) GROUP BY ALL"""

DATABASE_ROUND_TRIP = HOURLY_POST_STATS
