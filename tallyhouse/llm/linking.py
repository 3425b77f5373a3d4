"""Cluster similar items into connected components by shared signature, without enumerating all candidate pairs.

Items that share a signature are grouped under their smallest node id, so the many signatures shared by
near-duplicates produce only a few groups. Tasks search each group locally and emit only the edges needed to connect
similar items. A group too large for one task is split into overlapping tiles, which connects most of it in linear
time. Items outside its largest component are then compared with the whole group, so no required edge is missed.
"""

from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.components import connected_components, with_component
from tallyhouse.llm.steps import Materializer
from tallyhouse.operators.cells import (
    CELL_KEY,
    assign_join_cells,
    required_partition_count,
)
from tallyhouse.workers import map_partitions

ITEMS_PER_TILE = 1_000

# When sizing tiles, this many bytes of content count as one additional item.
_BYTES_PER_ITEM = 2_048

# Takes a tile's contents and returns a search function: (query index, candidate mask) -> indices of matching items.
Searcher = Callable[[list[Any]], Callable[[int, np.ndarray], np.ndarray | list[int]]]


def _spanning_edges(members: list, searcher: Searcher) -> Iterator[tuple[int, int]]:
    """Yield edges between the components of a tile, skipping comparisons of members that are already connected."""
    components = np.array([member.component for member in members])
    pending_targets = np.array([member.is_target for member in members])
    search = searcher([member.content for member in members])
    for index, member in enumerate(members):
        if member.is_query:
            pending_targets[index] = False
            query_component = components[index]
            candidate_mask = pending_targets & (components != query_component)
            if candidate_mask.any():
                for matched_component in set(
                    components[search(index, candidate_mask)].tolist()
                ):
                    components[components == matched_component] = query_component
                    yield query_component, matched_component


def _link_counts(members: list, searcher: Searcher) -> Iterator[tuple[int, int]]:
    """Sum the matching copies per cell member. A pair counts once: from its smaller node, in its first shared group."""
    nodes, copies, is_query = np.array(
        [(member.node, member.copies, member.is_query) for member in members]
    ).T
    search = searcher([member.content for member in members])
    link_counts = np.zeros(len(members), int)
    earlier_group_masks = defaultdict(lambda: np.zeros(len(members), bool))
    for index, member in enumerate(members):
        for group in member.earlier_groups:
            earlier_group_masks[group][index] = True
    for index in np.flatnonzero(is_query):
        candidate_mask = (is_query == 0) & (nodes > nodes[index])
        for group in members[index].earlier_groups:
            candidate_mask &= ~earlier_group_masks[group]
        if candidate_mask.any():
            matches = search(index, candidate_mask)
            link_counts[index] += copies[matches].sum()
            link_counts[matches] += copies[index]
    return zip(nodes[link_counts > 0], link_counts[link_counts > 0], strict=True)


def _search_cells(
    members: DataFrame, search_cell: Callable[[list], Iterator[tuple[int, int]]]
) -> DataFrame:
    """Apply ``search_cell`` to each cell's rows and return the integer pairs. Each task streams through many cells."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member_type = namedtuple("Member", column_names)
        rows = (
            row
            for batch in batches
            for row in map(member_type, *batch.to_pydict().values())
        )
        cells = (list(cell) for _, cell in groupby(rows, attrgetter(*CELL_KEY)))
        for pairs in batched(chain.from_iterable(map(search_cell, cells)), 100_000):
            yield pa.record_batch(list(np.array(pairs).T), ["node", "found"])

    column_names = members.columns
    partitioned = members.repartition(*CELL_KEY).sortWithinPartitions(*CELL_KEY, "node")
    return map_partitions(partitioned, search_partition, "node long, found long")


def _group_members(
    items: DataFrame, signatures: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the ``node`` and ``weight`` of every member of each ``group``."""
    signature_groups = signatures.groupBy("signature").agg(
        F.min("node").alias("group"), F.max("node").alias("last")
    )
    membership = (
        signatures.join(
            materialize(signature_groups.filter("group < last")), "signature"
        )
        .select("group", "node")
        .distinct()
    )
    return materialize(
        membership.join(
            items.select("node", (1 + col("bytes") / _BYTES_PER_ITEM).alias("weight")),
            "node",
        )
    )


def similar_components(
    items: DataFrame,
    signatures: DataFrame,
    searcher: Searcher,
    materialize: Materializer,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Link similar items that share a signature and return their components, in ``connected_components`` format.

    ``items`` has a unique ``node``, the ``content`` that ``searcher`` compares and its size in ``bytes``;
    ``signatures`` has ``signature`` and ``node``.
    """
    members = _group_members(items, signatures, materialize)
    contents = items.select("node", "content")
    find_edges = partial(_spanning_edges, searcher=searcher)
    tile_counts = members.groupBy("group").agg(
        required_partition_count(col("weight"), items_per_tile).alias("tiles")
    )
    large_groups = materialize(tile_counts.filter("tiles > 1"))

    tile_ids = array(
        *[pmod(xxhash64("node", lit(salt)), 2 * col("tiles")) for salt in range(2)]
    )
    tiled = members.join(large_groups, "group", "left").withColumn(
        "target_part", explode(array_distinct(tile_ids))
    )
    search_columns = {
        "query_part": lit(0),
        "component": col("node"),
        "is_query": lit(True),
        "is_target": lit(True),
    }
    tiles = (
        tiled.drop("weight", "tiles").withColumns(search_columns).join(contents, "node")
    )
    components = connected_components(_search_cells(tiles, find_edges), materialize)
    if large_groups.isEmpty():
        return components

    large_group_members = materialize(
        with_component(
            members.join(large_groups, "group", "left_semi"), components
        ).join(contents, "node")
    )
    largest_components = (
        large_group_members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "component")))
    )
    remaining_members = (
        large_group_members.join(
            materialize(largest_components.toDF("group", "bulk")), "group"
        )
        .filter("component != bulk.component")
        .drop("bulk")
    )
    cells = assign_join_cells(
        remaining_members, large_group_members, items_per_tile, materialize
    ).withColumn("is_target", ~col("is_query"))
    return connected_components(
        components.union(_search_cells(cells, find_edges)), materialize
    )


def count_links(
    items: DataFrame,
    signatures: DataFrame,
    searcher: Searcher,
    materialize: Materializer,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """For each ``node`` with at least one match, return the total ``copies`` of its matching items as ``linked``.

    Tasks return only sums but, unlike the component search, must find every similar pair.
    """
    members = _group_members(items, signatures, materialize)
    groups_by_node = members.groupBy("node").agg(collect_list("group").alias("groups"))
    enriched = members.join(groups_by_node, "node").join(
        items.select("node", "copies", "content"), "node"
    )
    earlier_groups = F.filter("groups", lambda group: group < col("group"))
    join_input = materialize(
        enriched.withColumn("earlier_groups", earlier_groups).drop("groups")
    )
    cells = assign_join_cells(join_input, join_input, items_per_tile, materialize)
    counts = _search_cells(cells, partial(_link_counts, searcher=searcher))
    return counts.groupBy("node").agg(F.sum("found").alias("linked"))
