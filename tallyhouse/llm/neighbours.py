"""Approximate nearest neighbours by inner product: cross-polytope tables propose, exact products decide."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    flatten,
    forall,
    hypot,
    least,
    lit,
    posexplode,
    sort_array,
    xxhash64,
)

from tallyhouse.functions.arrays import (
    top_k_per_group,
    parent_indices,
    find_runs,
    to_lists,
)
from tallyhouse.llm.cross_polytope import CrossPolytopeTables
from tallyhouse.llm.steps import Materializer, interim_steps, settle
from tallyhouse.operators.cells import CELL_KEY, assign_join_cells
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.workers import map_batches, map_partitions

COMPONENTS_PER_TASK = 2_000_000
_TABLES_PER_PASS = 2
_VECTORS_PER_BUCKET = 64
_ELEMENTS_PER_BATCH = 500_000

_Pairs = tuple[np.ndarray, np.ndarray]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """One ``vector`` per id, here called ``node``, of those that are finite, complete and not zero."""
    vector = col("vector")
    finite = forall(vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf))
    named = vectors.select(
        col("vec_id").cast("long").alias("node"), col("embedding").alias("vector")
    )
    usable = named.filter(
        col("node").isNotNull() & finite & exists(vector, lambda value: value != 0)
    )
    return usable.groupBy("node").agg(F.min(vector).alias("vector"))


def _to_matrix(rows: pa.RecordBatch | pa.Table, dimensions: int) -> np.ndarray:
    """The rows' vectors in double precision, filled up with zeros."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix


def _rerank(
    queries: pa.Table,
    targets: pa.Table | pa.RecordBatch,
    meetings: Iterable[_Pairs],
    dimensions: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, target row and score of each query's ``k`` best among the targets that it meets, in order.

    Matrix products draw up a shortlist. Their rounding depends on a vector's place in the matrix, so the scores
    are then summed again from left to right, which gives equal vectors equal scores in every task.
    """
    asking = _to_matrix(queries, dimensions)
    offered = _to_matrix(targets, dimensions)
    query_ids = queries["node"].to_numpy()
    target_ids = targets["node"].to_numpy()
    rounding = 1e-9 * np.abs(asking).sum(axis=1) * np.abs(offered).max()
    best, shortlist, listed = (
        np.full((len(asking), k), -np.inf),
        [(np.empty(0, int), np.empty(0, int), [])],
        0,
    )

    def decide() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, target, score = map(np.concatenate, zip(*shortlist, strict=True))
        close = score >= (best[:, 0] - rounding)[query]
        query = query[close]
        target = target[close]
        score = score[close]
        for part in np.array_split(
            np.arange(len(query)), len(query) * dimensions // _ELEMENTS_PER_BATCH + 1
        ):
            score[part] = np.cumsum(
                asking[query[part]] * offered[target[part]], axis=1
            )[:, -1]
        kept = top_k_per_group(query, [-score, target_ids[target]], k)
        return query[kept], target[kept], score[kept]

    for all_rows, columns in meetings:
        for rows in np.array_split(
            all_rows, len(all_rows) * len(columns) // _ELEMENTS_PER_BATCH + 1
        ):
            others = query_ids[rows, None] != target_ids[columns]
            scores = np.where(others, asking[rows] @ offered[columns].T, -np.inf)
            best[rows] = np.partition(np.hstack([best[rows], scores]), -k, axis=1)[
                :, -k:
            ]
            row, column = np.nonzero(
                others & (scores >= (best[rows, 0] - rounding[rows])[:, None])
            )
            shortlist.append((rows[row], columns[column], scores[row, column]))
            listed += len(row)
            if listed > _ELEMENTS_PER_BATCH:
                shortlist, listed = [decide()], 0
    return decide()


def _search_cell(rows: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Each query's best among the vectors of the buckets that it probes in this cell."""
    queries = rows.filter(rows["is_query"])
    targets = rows.filter(pc.invert(rows["is_query"]))
    held = pc.list_flatten(targets["buckets"]).to_numpy()
    probed = pc.list_flatten(queries["buckets"]).to_numpy()
    probing = parent_indices(pc.list_value_length(queries["buckets"]).to_numpy())

    def by_bucket(buckets: np.ndarray) -> dict[int, np.ndarray]:
        order = np.argsort(buckets, kind="stable")
        starts, _ = find_runs(buckets[order])
        return dict(
            zip(
                buckets[order[starts]].tolist(),
                np.split(order, starts[1:]),
                strict=True,
            )
        )

    members = by_bucket(held)
    meetings = (
        (probing[at], members[bucket])
        for bucket, at in by_bucket(probed).items()
        if bucket in members
    )
    query, target, score = _rerank(queries, targets, meetings, dimensions, k)
    starts, lengths = find_runs(query)
    found = pa.StructArray.from_arrays(
        [-score, targets["node"].to_numpy()[target]], ["farness", "vec_id"]
    )
    return pa.table(
        {
            "query_id": queries["node"].take(query[starts]),
            "found": to_lists(found, lengths),
        }
    )


@dataclass(frozen=True)
class VectorIndex:
    """Each ``embedding`` of a table, stored in the shared folder with its bucket in each hash table.

    Vectors that are null or zero, hold a null or non-finite component, or have no ``vec_id`` take no part, neither
    here nor as queries. Of rows that share an id the least vector counts. Short vectors end in zeros, and further
    columns are ignored.
    """

    rows: DataFrame
    size: int
    hashing: CrossPolytopeTables

    @classmethod
    def build(cls, vectors: DataFrame, tables: int = 8, seed: int = 0) -> "VectorIndex":
        """Index every vector. The tables get as many buckets as leave a few dozen vectors in each."""
        with interim_steps(vectors.sparkSession) as store:
            usable = store(_filter_valid_vectors(vectors))
            norm = aggregate(
                "vector", lit(0.0), lambda so_far, value: hypot(so_far, value)
            )
            size, dimensions, max_norm = usable.agg(
                F.count("*"), F.max(F.size("vector")), F.max(norm)
            ).first()
            bits = max((size // _VECTORS_PER_BUCKET).bit_length(), 6)
            hashing = CrossPolytopeTables(
                dimensions or 1, max_norm or 1.0, tables, bits, seed
            )

            def add_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
                buckets = hashing.buckets(_to_matrix(batch, hashing.dimensions))
                return batch.append_column(
                    "buckets", to_lists(buckets.ravel(), np.full(len(buckets), tables))
                )

            hashed = map_batches(
                usable, add_buckets, f"{usable.schema.toDDL()}, buckets array<long>"
            )
            return cls(settle(hashed), size, hashing)

    def probes_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.96, sample: int = 200
    ) -> int:
        """The fewest probes per table that find this share of the true ``k`` nearest of some of the ``queries``.

        At most ``sample`` queries, chosen by a hash of the id, are compared with all vectors to measure that.
        """
        chosen = (
            self._queries(queries)
            .orderBy(xxhash64("node"), "node")
            .limit(sample)
            .toArrow()
        )
        hashing = self.hashing

        def exact_best(batch: pa.RecordBatch) -> pa.RecordBatch:
            everything = [(np.arange(len(chosen)), np.arange(len(batch)))]
            query, target, score = _rerank(
                chosen, batch, everything, hashing.dimensions, k
            )
            found = batch.take(target)
            return pa.record_batch(
                {
                    "query": query,
                    "score": score,
                    "node": found["node"],
                    "buckets": found["buckets"],
                }
            )

        found = map_batches(
            self.rows,
            exact_best,
            "query long, score double, node long, buckets array<long>",
        )
        truth = (
            top_per_group(found, ["query"], [desc("score"), "node"], k)
            .select("query", "buckets")
            .collect()
        )
        if not truth:
            return 1
        asked, buckets = map(np.array, zip(*truth, strict=True))
        vectors = _to_matrix(chosen, hashing.dimensions)
        count = 16
        while True:
            needed = np.full(len(asked), np.inf)
            for table in range(hashing.tables):
                for query, probed in enumerate(hashing.probes(vectors, table, count)):
                    neighbours = np.flatnonzero(asked == query)
                    neighbour, place = np.nonzero(
                        buckets[neighbours, table, None] == probed
                    )
                    np.minimum.at(needed, neighbours[neighbour], place + 1)
            enough = np.sort(needed)[math.ceil(recall * len(needed)) - 1]
            if enough <= count:
                return int(enough)
            count *= 4

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        task_size: int = COMPONENTS_PER_TASK,
    ) -> DataFrame:
        """Per query its ``k`` nearest found, other than itself: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact inner product, and ties go to the lesser id. A query that finds too few probes again
        more widely, so it gets ``k`` rows if there are as many vectors. A task holds about ``task_size`` components
        of either side; crowded buckets are split over several and still searched in full.
        """
        with interim_steps(self.rows.sparkSession) as store:
            asking = self._queries(queries).join(
                self.rows.select("node", lit(1).alias("own")), "node", "left"
            )
            due = least(lit(k), self.size - coalesce("own", lit(0)))
            pending, answers = (
                store(
                    asking.select("node", "vector", due.alias("due")).filter("due > 0")
                ),
                None,
            )
            while True:
                found = self._nearest(pending.drop("due"), k, probes, task_size, store)
                done = store(
                    pending.drop("vector")
                    .join(found, "node")
                    .filter(F.size("found") >= col("due"))
                )
                answers, pending = (
                    done.union(answers) if answers else done
                ), pending.join(done, "node", "left_anti")
                if probes >= 2 ** self.hashing.bits or pending.isEmpty():
                    break
                pending, probes = store(pending), probes * 8
            ranked = answers.select(col("node").alias("query_id"), posexplode("found"))
            return settle(
                ranked.selectExpr(
                    "query_id",
                    "pos + 1 AS rank",
                    "col.vec_id",
                    "0 - col.farness AS score",
                )
            )

    def _queries(self, queries: DataFrame) -> DataFrame:
        """The usable queries, without any components that would meet only zeros in the index."""
        return _filter_valid_vectors(queries).withColumn(
            "vector", F.slice("vector", 1, self.hashing.dimensions)
        )

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        task_size: int,
        store: Materializer,
    ) -> DataFrame:
        """Per query ``node``, the ``k`` best that it ``found`` in any table.

        Every table needs its own shuffled copy of the vectors. They are searched a few at a time and only the best so
        far are kept, so that the copies never lie on disk together and a lost executor costs one pass at most.
        """
        best = None
        for tables in batched(range(self.hashing.tables), _TABLES_PER_PASS):
            found = self._best_per_cell(queries, tables, k, probes, task_size, store)
            # A vector is found at most once in each table, and once among the best so far.
            nearest = F.slice(
                sort_array(flatten(collect_list("found"))), 1, k * (len(tables) + 1)
            )
            merged = F.slice(array_distinct(nearest), 1, k).alias("found")
            best = store(
                (found.union(best) if best else found).groupBy("query_id").agg(merged)
            )
        return best.toDF("node", "found")

    def _best_per_cell(
        self,
        queries: DataFrame,
        tables: tuple[int, ...],
        k: int,
        probes: int,
        task_size: int,
        store: Materializer,
    ) -> DataFrame:
        """What each query ``found`` in each cell. A group is a range of one table's buckets that half fills a task."""
        hashing = self.hashing
        rows_per_task = max(task_size // self.hashing.dimensions, 1)
        span = math.ceil(
            2**hashing.bits / math.ceil(2 * max(self.size, 1) / rows_per_task)
        )

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(
                _ELEMENTS_PER_BATCH
                // (probes * probes.bit_length() + hashing.dimensions),
                1,
            )
            for batch in (
                whole[start : start + step]
                for whole in batches
                for start in range(0, len(whole), step)
            ):
                vectors = _to_matrix(batch, hashing.dimensions)
                for table in tables:
                    buckets = np.sort(hashing.probes(vectors, table, probes), axis=1)
                    query = np.repeat(np.arange(len(batch)), buckets.shape[1])
                    buckets = buckets.ravel()
                    starts, lengths = find_runs(query, buckets // span)
                    visits = batch.take(query[starts]).append_column(
                        "buckets", to_lists(buckets, lengths)
                    )
                    yield visits.append_column(
                        "group",
                        pa.array(buckets[starts] // span * hashing.tables + table),
                    )

        visits = map_partitions(
            queries,
            plan_probes,
            f"{queries.schema.toDDL()}, buckets array<long>, group long",
        )
        placed = self.rows.select("node", "vector", posexplode("buckets")).filter(
            col("pos").isin(*tables)
        )
        entries = placed.selectExpr(
            "node",
            "vector",
            "array(col) AS buckets",
            f"col DIV {span} * {hashing.tables} + pos AS group",
        )
        sides = [side.withColumn("weight", lit(1)) for side in (visits, entries)]
        return (
            assign_join_cells(*sides, rows_per_task, store)
            .groupBy(*CELL_KEY)
            .applyInArrow(
                lambda rows: _search_cell(rows, hashing.dimensions, k),
                "query_id long, found array<struct<farness: double, vec_id: long>>",
            )
        )
