import math
from collections import defaultdict
from functools import reduce
from operator import add

import numpy as np
import pyarrow.parquet as pq

from tallyhouse.llm import queries
from tallyhouse.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from tallyhouse.llm.neighbours import VectorIndex
from tallyhouse.sources.snapshot import table_path

SCHEMA = "vec_id long, embedding array<double>"


def dot_product(left, right):
    return reduce(add, [a * b for a, b in zip(left, right, strict=False)])


def compute_recall(result, vectors, query_ids, k):
    """Return recall@k after asserting that the results are complete, correctly ranked and exactly scored."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in result.orderBy("query_id", "rank").collect():
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row["rank"] == len(neighbours_by_query[row.query_id])
        assert row.score == dot_product(vectors[row.query_id], vectors[row.vec_id])
    assert set(neighbours_by_query) == set(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        exact = sorted(
            (-dot_product(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        assert neighbours == sorted(set(neighbours) & set(exact)) and len(
            neighbours
        ) == len(exact[:k])
        hits += len(set(neighbours) & set(exact[:k]))
    return hits / sum(map(len, neighbours_by_query.values()))


def test_hadamard_transform_matches_matrix_multiplication():
    columns = np.arange(24.0).reshape(8, 3) ** 2
    expected = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 3) @ columns
    hadamard_transform(columns)
    assert (columns == expected).all()


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(20, 7))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tables = CrossPolytopeTables(dimensions=7, max_norm=1.0, tables=1, bits=10, seed=0)
    probes = tables.probes(vectors, 0, 1024)
    assert (probes[:, 0] == tables.buckets(vectors)[:, 0]).all()
    assert (np.sort(probes) == np.arange(1024)).all()
    assert (tables.probes(vectors, 0, 9) == probes[:, :9]).all()


def test_nearest_neighbours_query_meets_recall_target(spark, medium_snapshot):
    table = pq.read_table(table_path(medium_snapshot, "embeddings")).to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"], strict=True))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, medium_snapshot), vectors, query_ids, 20
        )
        >= 0.9
    )


def test_recall_holds_out_of_sample_with_varying_norms_and_bucket_skew(scattered):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 16)) * rng.uniform(0.2, 3, (1500, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = scattered.createDataFrame(list(vectors.items()), SCHEMA)
    index = VectorIndex.build(embeddings)
    query_vectors = embeddings.filter("vec_id % 10 = 0")
    num_probes = index.probes_for_recall(query_vectors, 10, sample=50)
    assert num_probes < 2**index.hashing.bits / 4
    assert (
        compute_recall(
            index.search(query_vectors, 10, num_probes, task_size=16 * 100),
            vectors,
            range(0, 1500, 10),
            10,
        )
        >= 0.9
    )


def test_search_returns_top_k_from_probed_buckets_across_hash_tables(scattered):
    matrix = np.random.default_rng(2).normal(size=(600, 12))
    embeddings = scattered.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    index = VectorIndex.build(embeddings, tables=5)
    expected = []
    buckets = index.hashing.buckets(matrix)
    probes = np.stack(
        [index.hashing.probes(matrix[:30], table_index, 3) for table_index in range(5)],
        axis=1,
    )
    for query_id in range(30):
        candidates = set(
            np.flatnonzero(
                (buckets[:, :, None] == probes[query_id]).any(axis=(1, 2))
            ).tolist()
        ) - {query_id}
        ranked = sorted(
            (-dot_product(matrix[query_id], matrix[vec_id]), vec_id)
            for vec_id in candidates
        )
        expected += [(query_id, vec_id) for _, vec_id in ranked[:5]]
    result = index.search(embeddings.filter("vec_id < 30"), 5, probes=3)
    assert (
        result.orderBy("query_id", "rank").select("query_id", "vec_id").collect()
        == expected
    )


def test_small_index_returns_all_neighbours_and_ignores_invalid_vectors(scattered):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [2.0, 1.0],
        2: [2.0, 1.0],
        3: [-1.0, 0.0],
        4: [0.5],
        5: [0.0, 1.0, 4.0],
    }
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [-math.inf, 1.0]),
    ]
    null_or_duplicate_id_rows = [(None, [1.0, 1.0]), (1, [2.0, 1.0]), (3, [5.0, 5.0])]
    embeddings = scattered.createDataFrame(
        [*valid_vectors.items(), *invalid_rows, *null_or_duplicate_id_rows], SCHEMA
    )
    embeddings = embeddings.selectExpr(
        "*", "'x' AS node", "'x' AS vector", "'x' AS buckets"
    )
    assert (
        compute_recall(
            VectorIndex.build(embeddings).search(embeddings, 20, probes=1),
            valid_vectors,
            valid_vectors,
            20,
        )
        == 1
    )


def test_single_vector_has_no_neighbours(scattered):
    embeddings = scattered.createDataFrame([(0, [1.0])], SCHEMA)
    index = VectorIndex.build(embeddings)
    assert (
        index.search(embeddings, 20, index.probes_for_recall(embeddings, 20)).collect()
        == []
    )
