import random

import numpy as np
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.operators.joins import repeated_join
from tallyhouse.operators.network import connected_components, compute_user_pagerank
from tallyhouse.schemas import LONG, columns
from tallyhouse.sources.tables import create_local_df
from tests.comparison import assert_same_rows


def test_pagerank_matches_power_iteration_with_salted_hubs(spark):
    rng, num_users = random.Random(3), 12
    weights = np.zeros((num_users, num_users))
    weights[0, 1:] = 3
    for _ in range(15):
        user, author = rng.sample(range(8), 2)
        weights[user, author] += 37
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_users, 1 / num_users)
            for row in weights
        ]
    )
    expected = np.full(num_users, 1 / num_users)
    for _ in range(4):
        expected = 0.15 / num_users + 0.85 * expected @ transition_matrix

    edges = [
        (int(user), int(author), int(weights[user, author]))
        for user, author in np.argwhere(weights)
    ]
    edges_df = create_local_df(
        spark, columns(user_id=LONG, author_id=LONG, engagement_score=LONG), edges
    )
    in_degrees = np.count_nonzero(weights, axis=0).tolist()
    assert_same_rows(
        compute_user_pagerank(edges_df, 4, rows_per_slice=3),
        zip(range(num_users), expected.tolist(), in_degrees, strict=True),
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    cycle = nodes[250:258]
    pair = nodes[258:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
        pair,
    ]
    canonical_edges = [(max(edge), min(edge)) for edge in edges if edge[0] != edge[1]]
    edges_df = create_local_df(spark, columns(high=LONG, low=LONG), canonical_edges)
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, pair)
        for node in component
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_hot_key_is_spread_across_partitions_without_losing_rows(
    spark_without_broadcasts,
):
    pairs_df = spark_without_broadcasts.range(3000).selectExpr(
        "if(id < 2000, 0, id) AS key", "id AS other"
    )
    with repeated_join(pairs_df, "key", "other", rows_per_slice=100) as join:
        joined_df = join(
            pairs_df.select("key").distinct().withColumn("value", col("key") + 1)
        )
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.other for row in rows) == list(range(3000))
    assert all(row.value == row.key + 1 for row in rows)
    assert len({row.task for row in rows if row.key == 0}) > 3
