"""Connected components using distributed union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit

from tallyhouse.llm.steps import Materializer
from tallyhouse.workers import map_partitions

EDGES_PER_FOREST = 1_000_000


def _build_spanning_forest(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Run union-find on the given edges, mapping each non-root node to the smallest node in its component."""
    table = pa.Table.from_batches(edges)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in table.columns]),
        return_inverse=True,
    )
    (left, right), parent = endpoints.reshape(2, -1), np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_child = nodes != nodes[parent]
    return pa.record_batch(
        {"node": nodes[is_child], "component": nodes[parent[is_child]]}
    )


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    children = forest.select("node", lit(1).alias("parents"), lit(0).alias("is_parent"))
    roles = children.union(forest.select("component", lit(0), lit(1)))
    return (
        roles.groupBy("node")
        .agg((F.sum("parents") + F.max("is_parent")).alias("n"))
        .filter("n > 1")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame,
    materialize: Materializer,
    links_per_forest: int = EDGES_PER_FOREST,
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node, given edges as two integer columns.

    Root nodes are omitted from the result. Each iteration partitions edges by their larger endpoint, contracts each
    task's edges into trees of depth one, and then points every node to its grandparent to halve path lengths. A
    high-degree node's edges may be split across tasks, and no task buffers much more than ``links_per_forest`` edges.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_forest:
                yield _build_spanning_forest(buffer)
                buffer = []
        if buffer:
            yield _build_spanning_forest(buffer)

    edges = materialize(
        edges.select(
            greatest(*edges.columns).alias("node"),
            least(*edges.columns).alias("component"),
        )
    )
    num_edges = edges.count()
    while True:
        # Contraction is more effective with more edges per task, so coalesce partitions up to the size limit.
        partitioned = edges.hint("rebalance", "node").coalesce(
            num_edges // links_per_forest + 1
        )
        forest = materialize(
            map_partitions(partitioned, contract_edges, "node long, component long")
        )
        if _is_flat(forest):
            return forest
        parents = materialize(
            forest.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        with_grandparents = forest.join(parents, "component", "left")
        edges = with_grandparents.select(
            "node", coalesce("above", "component").alias("component")
        ).distinct()
        num_edges = forest.count()


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself for roots and isolated nodes."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
