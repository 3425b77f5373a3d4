"""User engagement graph: PageRank influence and connected components of mutual reposters."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
)

from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.functions.reactions import (
    REPOST,
    engagement_score,
    is_reaction,
    reaction_counts,
)
from tallyhouse.operators.hourly import join_event_authors
from tallyhouse.operators.joins import ROWS_PER_SLICE, repeated_join
from tallyhouse.session import materialize
from tallyhouse.sources.files import IterationCheckpointer


def _get_reactions_to_others(events: DataFrame, posts: DataFrame) -> DataFrame:
    return join_event_authors(events.filter(is_reaction()), posts).filter(
        "user_id != author_id"
    )


def build_fan_edges(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Build one edge per (user, author) with likes, reposts and engagement score, excluding self-reactions."""
    return (
        _get_reactions_to_others(events, posts)
        .groupBy("user_id", "author_id")
        .agg(*reaction_counts())
        .withColumn("engagement_score", engagement_score(col("reposts"), col("likes")))
    )


def compute_user_pagerank(
    edges: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute each user's PageRank and in-degree (``fans``) over ``build_fan_edges``, weighted by engagement score.

    The rank of dangling nodes (users with no outgoing edges) is redistributed uniformly, so ranks always sum to 1.
    """
    edges = materialize(
        edges.selectExpr("user_id", "author_id", "engagement_score AS weight")
    )
    endpoints = [
        edges.selectExpr("user_id", "weight AS given"),
        edges.selectExpr("author_id AS user_id", "1 AS fans"),
    ]
    users = materialize(
        union_by_name(endpoints).groupBy("user_id").agg(*sum_columns("given", "fans"))
    )
    num_users = users.count()
    ranks = users.withColumn("influence", lit(1 / max(num_users, 1)))
    checkpointer = IterationCheckpointer(edges.sparkSession)

    with repeated_join(edges, "user_id", "author_id", rows_per_slice) as join_edges:
        for _ in range(iterations if num_users else 0):
            joined = join_edges(
                ranks.filter("given > 0").selectExpr(
                    "user_id", "influence / given AS per_point"
                )
            )
            contributions = joined.selectExpr(
                "author_id AS user_id", "per_point * weight AS received"
            )
            dangling_mass = (
                ranks.filter("given = 0").agg(*sum_columns("influence")).scalar()
            )
            influence = (1 - damping) / num_users + damping * (
                col("received") + dangling_mass / num_users
            )
            ranks = checkpointer.conclude(
                union_by_name([users, contributions])
                .groupBy("user_id")
                .agg(*sum_columns("given", "fans", "received"))
                .select("user_id", "given", "fans", influence.alias("influence"))
            )
    return ranks.select("user_id", "influence", "fans")


def find_mutual_reposters(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the distinct pairs of users who have reposted each other, as (``high``, ``low``) ids."""
    return (
        _get_reactions_to_others(events.filter(col("event_type") == REPOST), posts)
        .groupBy(
            greatest("user_id", "author_id").alias("high"),
            F.least("user_id", "author_id").alias("low"),
        )
        .agg(
            expr(
                "bool_or(user_id < author_id) AND bool_or(user_id > author_id) AS mutual"
            )
        )
        .filter("mutual")
        .drop("mutual")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a neighbour with a smaller id."""
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_by_low = least.withColumnRenamed("node", "low")
    joined = edges.join(min_by_low, "low", "left")
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        edges.join(least.withColumnRenamed("node", "high"), "high")
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "low != least AS moved",
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component``, given distinct (high, low) edges.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until neither changes an edge and each component is a star centred on its minimum node.
    Neither step adds edges, and a path of n nodes takes about log n iterations of each.
    """
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    checkpointer = IterationCheckpointer(edges.sparkSession)
    while unchanged_steps < 2:
        # Materialize the minimum neighbours so Spark can split the skewed join partitions of high-degree nodes.
        edges = checkpointer.conclude(
            next(steps)(edges, checkpointer.store(_get_min_neighbours(edges)))
        )
        unchanged_steps = unchanged_steps + 1 if edges.filter("moved").isEmpty() else 0
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").unionByName(roots)


def mutual_engagement_groups(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the connected component, component size and degree of each user in the mutual repost graph."""
    pairs = materialize(find_mutual_reposters(events, posts))
    degrees = (
        pairs.select(explode(array("high", "low")).alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    members = connected_components(pairs).toDF("user_id", "group_id")
    group_sizes = materialize(
        members.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    return (
        members.join(group_sizes, "group_id")
        .join(degrees, "user_id")
        .select("user_id", "group_id", "group_size", col("count").alias("partners"))
    )
