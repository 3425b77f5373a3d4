"""Event types, reaction counts and engagement scoring."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

# Known event types. Matching is exact: case-sensitive, with no whitespace trimming.
NEW_POST = "new_post"
LIKE = "like"
REPOST = "repost"

# Engagement points per repost made and per like given.
REPOST_POINTS = 37
LIKE_POINTS = 3


def is_reaction() -> Column:
    """Check whether the row's ``event_type`` is a like or a repost."""
    return col("event_type").isin(LIKE, REPOST)


def event_type_indicator(event_type: str) -> Column:
    """Return 1 for rows of the given event type and 0 for other types."""
    return (col("event_type") == event_type).cast("long")


def count_by_type(event_type: str) -> Column:
    """Return an aggregate that counts rows of the given event type, or 0 if there are none."""
    return count_if(col("event_type") == event_type)


def reaction_counts(
    likes_alias: str = "likes", reposts_alias: str = "reposts"
) -> list[Column]:
    """Return like and repost count aggregates with the given aliases."""
    return [
        count_by_type(LIKE).alias(likes_alias),
        count_by_type(REPOST).alias(reposts_alias),
    ]


def engagement_score(
    reposts: Column,
    likes: Column,
    weights: tuple[int, int] = (REPOST_POINTS, LIKE_POINTS),
) -> Column:
    """Compute the engagement score as a weighted sum of ``reposts`` made and ``likes`` given."""
    repost_weight, like_weight = weights
    return reposts * repost_weight + likes * like_weight
