"""DuckDB SQL equivalents of the queries in ``plans.engagement``."""

LIKES = "count(*) FILTER (event_type = 'like')"
REPOSTS = "count(*) FILTER (event_type = 'repost')"
SCORE = f"37 * {REPOSTS} + 3 * {LIKES}"
HOUR = "date_trunc('hour', created_at)"

_REACTIONS = "SELECT * FROM raw_events WHERE event_type IN ('like', 'repost')"


def build_post_stats_sql(events_table: str) -> str:
    """Build a query that aggregates an events table into hourly post facts."""
    return f"""
    SELECT {HOUR} AS hour_start, post_id, {LIKES} AS likes_count, {REPOSTS} AS reposts_count
    FROM {events_table} GROUP BY ALL"""


def _build_actions_given_sql(events_table: str) -> str:
    return f"""
    SELECT {HOUR} AS hour_start, user_id, {LIKES} AS likes_given, {REPOSTS} AS reposts_made
    FROM {events_table} GROUP BY ALL"""


def _build_actions_received_sql(events_table: str, posts_table: str) -> str:
    return f"""
    SELECT {HOUR} AS hour_start, author_id AS user_id, {LIKES} AS likes_received, {REPOSTS} AS reposts_received
    FROM {events_table} JOIN (SELECT post_id, author_id FROM {posts_table}) USING (post_id) GROUP BY 1, 2"""


def build_user_stats_sql(events_table: str, posts_table: str) -> str:
    """Build a query that aggregates events and posts tables into hourly user facts."""
    return f"""
    WITH given AS ({_build_actions_given_sql(events_table)}), received AS ({_build_actions_received_sql(events_table, posts_table)}),
    active AS (
        SELECT hour_start, user_id FROM given UNION SELECT hour_start, user_id FROM received
        UNION SELECT {HOUR}, author_id FROM {posts_table})
    SELECT hour_start, user_id,
           coalesce(likes_given, 0) AS likes_given, coalesce(likes_received, 0) AS likes_received,
           coalesce(reposts_made, 0) AS reposts_made, coalesce(reposts_received, 0) AS reposts_received,
           coalesce(37 * reposts_made + 3 * likes_given, 0) AS engagement_score
    FROM active LEFT JOIN given USING (hour_start, user_id) LEFT JOIN received USING (hour_start, user_id)"""


HOURLY_USER_STATS = build_user_stats_sql("raw_events", "dm_posts")
HOURLY_POST_STATS = build_post_stats_sql("raw_events")
HOURLY_ACTIONS_GIVEN = _build_actions_given_sql("raw_events")
HOURLY_ACTIONS_RECEIVED = _build_actions_received_sql("raw_events", "dm_posts")
HOURLY_POSTS_CREATED = f"SELECT {HOUR} AS hour_start, author_id, count(*) AS posts_count FROM dm_posts GROUP BY ALL"

EVENTS_WITH_AUTHORS = """
SELECT e.*, author_id, p.created_at AS post_created_at FROM raw_events e JOIN dm_posts p ON e.post_id = p.post_id"""

ACTIVITY_TIMES = (
    "SELECT created_at FROM raw_events UNION ALL SELECT created_at FROM dm_posts"
)
LATEST_HOUR = f"SELECT max({HOUR}) AS hour_start FROM ({ACTIVITY_TIMES})"
EVENTS_IN_HOUR = f"SELECT * FROM raw_events WHERE {HOUR} = ({LATEST_HOUR})"
ACTIVE_USERS = f"SELECT hour_start, user_id FROM ({HOURLY_USER_STATS})"
ACTIVE_POSTS = f"SELECT DISTINCT {HOUR} AS hour_start, post_id FROM raw_events"

ACTIVE_HOURS = f"""
SELECT hour_start, hour_start + INTERVAL 1 HOUR AS hour_end,
       (SELECT count(*) FROM raw_events WHERE {HOUR} = hour_start) AS event_rows,
       (SELECT count(*) FROM dm_posts WHERE {HOUR} = hour_start) AS post_rows,
       (SELECT count(DISTINCT post_id) FROM raw_events WHERE {HOUR} = hour_start) AS active_posts,
       active_users, hour_start = max(hour_start) OVER () AS is_latest
FROM (SELECT hour_start, count(*) AS active_users FROM ({ACTIVE_USERS}) GROUP BY ALL)"""

HOURLY_LEADERBOARD = f"""
WITH stats AS ({HOURLY_USER_STATS}),
boards AS (
    SELECT hour_start, 'likes_received' AS metric, user_id, likes_received AS metric_value FROM stats
    UNION ALL SELECT hour_start, 'engagement_score', user_id, engagement_score FROM stats)
SELECT hour_start, metric,
       row_number() OVER (PARTITION BY hour_start, metric ORDER BY metric_value DESC, user_id)::INTEGER AS place,
       user_id, metric_value
FROM boards QUALIFY place <= 10"""

MOST_LIKED_USERS = f"""
SELECT hour_start, row_number() OVER (ORDER BY likes_received DESC, user_id)::INTEGER AS place,
       user_id, likes_received
FROM ({HOURLY_USER_STATS}) WHERE hour_start = ({LATEST_HOUR}) QUALIFY place <= 10"""

MOST_ENGAGED_USERS = f"""
SELECT hour_start, row_number() OVER (ORDER BY engagement_score DESC, user_id)::INTEGER AS place,
       user_id, engagement_score, likes_given, reposts_made
FROM ({HOURLY_USER_STATS}) WHERE hour_start = ({LATEST_HOUR}) QUALIFY place <= 10"""

HOURLY_TOP_POSTS = f"""
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY likes_count DESC, post_id)::INTEGER AS place,
       post_id, author_id, likes_count, reposts_count
FROM ({HOURLY_POST_STATS}) LEFT JOIN dm_posts USING (post_id) QUALIFY place <= 10"""

LEADERBOARD_STREAKS = f"""
WITH marked AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY metric, user_id ORDER BY hour_start)
              IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS begins
    FROM ({HOURLY_LEADERBOARD})),
numbered AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY metric, user_id ORDER BY hour_start) AS streak FROM marked)
SELECT metric, user_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS streak_hours, min(place) AS best_place
FROM numbered GROUP BY metric, user_id, streak"""

_FAN_EDGES = f"""
SELECT author_id, user_id, {LIKES} AS likes, {REPOSTS} AS reposts, {SCORE} AS engagement_score
FROM ({_REACTIONS}) JOIN dm_posts USING (post_id) WHERE user_id <> author_id GROUP BY ALL"""

AUTHOR_TOP_FANS = f"""
SELECT author_id, row_number() OVER (PARTITION BY author_id ORDER BY engagement_score DESC, user_id)::INTEGER AS place,
       user_id, likes, reposts, engagement_score
FROM ({_FAN_EDGES}) QUALIFY place <= 10"""

_ROLLUP_AGGREGATES = f"""
{LIKES} AS likes, {REPOSTS} AS reposts, {SCORE} AS engagement_score,
count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts FROM ({_REACTIONS})"""

ENGAGEMENT_ROLLUP = f"""
SELECT 'hour' AS grain, {HOUR} AS period_start, {_ROLLUP_AGGREGATES} GROUP BY 2
UNION ALL SELECT 'day', date_trunc('day', created_at), {_ROLLUP_AGGREGATES} GROUP BY 2
UNION ALL SELECT 'all', NULL, {_ROLLUP_AGGREGATES}"""

ROLLING_USER_ENGAGEMENT = f"""
SELECT hour_start, user_id, engagement_score,
       (sum(engagement_score) OVER recent)::BIGINT AS score_24h,
       (sum(likes_received) OVER recent)::BIGINT AS likes_received_24h,
       (sum(engagement_score) OVER (PARTITION BY user_id ORDER BY hour_start))::BIGINT AS score_to_date
FROM ({HOURLY_USER_STATS})
WINDOW recent AS (PARTITION BY user_id ORDER BY hour_start RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)"""

POST_LIFETIME_STATS = f"""
WITH ranked AS (
    SELECT *, 2 * count(*) OVER (PARTITION BY post_id ORDER BY created_at)
              >= count(*) OVER (PARTITION BY post_id) AS half_reached
    FROM ({_REACTIONS}))
SELECT post_id, author_id, {LIKES} AS likes, {REPOSTS} AS reposts, count(DISTINCT user_id) AS users,
       min(r.created_at) AS first_reaction_at, min(r.created_at) FILTER (half_reached) AS half_reached_at,
       max(r.created_at) AS last_reaction_at
FROM dm_posts LEFT JOIN ranked r USING (post_id) GROUP BY ALL"""

RECONCILE_FACTS = f"""
WITH by_user AS (
    SELECT hour_start, sum(COLUMNS('likes_|reposts_'))::BIGINT FROM ({HOURLY_USER_STATS}) GROUP BY hour_start),
by_event AS (
    SELECT {HOUR} AS hour_start, event_type, post_id, post_id NOT IN (SELECT post_id FROM dm_posts) AS orphan
    FROM ({_REACTIONS}))
SELECT hour_start, {LIKES} AS post_likes, {REPOSTS} AS post_reposts,
       likes_given, reposts_made, likes_received, reposts_received,
       count(*) FILTER (orphan AND event_type = 'like') AS orphan_likes,
       count(*) FILTER (orphan AND event_type = 'repost') AS orphan_reposts,
       count(DISTINCT post_id) FILTER (orphan) AS orphan_posts
FROM by_user LEFT JOIN by_event USING (hour_start) GROUP BY ALL"""

REPEATED_REACTIONS = f"""
SELECT event_type, user_id, post_id, created_at, count(*) AS copies,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id,
       (count(*) - 1) * if(event_type = 'repost', 37, 3) AS surplus_score
FROM ({_REACTIONS}) GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

_PAGERANK_ITERATION_CTES = ", ".join(
    f"""step{iteration + 1} AS MATERIALIZED (
    SELECT u.user_id, u.given,
           0.15 / n + 0.85 * (coalesce(received, 0)
               + (SELECT coalesce(sum(influence), 0) FROM step{iteration} WHERE given IS NULL) / n) AS influence
    FROM users u LEFT JOIN (
        SELECT author_id, sum(influence * engagement_score / given) AS received
        FROM links JOIN step{iteration} USING (user_id) GROUP BY ALL) r ON r.author_id = u.user_id)"""
    for iteration in range(10)
)

USER_INFLUENCE_RANK = f"""
WITH links AS MATERIALIZED ({_FAN_EDGES}),
users AS MATERIALIZED (
    SELECT user_id, count(*) OVER () AS n,
           (SELECT sum(engagement_score) FROM links WHERE links.user_id = ends.user_id) AS given
    FROM (SELECT user_id FROM links UNION SELECT author_id FROM links) ends),
step0 AS (SELECT user_id, given, 1 / n AS influence FROM users), {_PAGERANK_ITERATION_CTES}
SELECT user_id, influence, (SELECT count(*) FROM links WHERE author_id = step10.user_id) AS fans FROM step10"""

MUTUAL_ENGAGEMENT_GROUPS = f"""
WITH RECURSIVE reposted AS (SELECT user_id, author_id FROM ({_FAN_EDGES}) WHERE reposts > 0),
partnered AS (SELECT user_id, author_id AS partner FROM reposted INTERSECT SELECT author_id, user_id FROM reposted),
reach(user_id, other) AS (
    SELECT user_id, user_id FROM partnered
    UNION SELECT partner, other FROM reach JOIN partnered USING (user_id) WHERE other < partner),
members AS (SELECT user_id, min(other) AS group_id FROM reach GROUP BY ALL)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM partnered WHERE partnered.user_id = members.user_id) AS partners
FROM members"""
