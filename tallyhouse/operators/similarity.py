"""Exact nearest-neighbour search over movies, based on the words in their tags.

A word such as 'funny' can appear in a third of all movies, so a self-join on shared words would produce nearly
every pair. Instead, movies are hash-partitioned into blocks of bounded size. Each task receives only the postings
for words common to a pair of blocks, searches them as an inverted index, and emits at most k neighbours per movie.

Two pruning steps run first, neither of which changes the result. Words unique to one movie are dropped after
contributing to its norm. Among movies that are equally similar to every other movie, those whose ids are too high
to win a tie-break are excluded as candidates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    rint,
)

from tallyhouse.functions.arrays import (
    top_k_per_group,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tallyhouse.functions.text import tag_words
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.schemas import DOUBLE, LONG, columns
from tallyhouse.session import materialize
from tallyhouse.workers import prepare_workers

POSTINGS_PER_BLOCK = 500_000

# Similarities equal to this many decimal places are tied. Ties are broken by ascending movie id.
_TIE_DECIMALS = 9
_MOVIES_PER_BATCH = 32
_PRODUCTS_PER_BATCH = 100_000

_NEIGHBOURS_SCHEMA = columns(movie_id=LONG, similar_movie_id=LONG, similarity=DOUBLE)


def _search_top_k(
    queries: np.ndarray, index: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the top ``k`` neighbours in ``index`` for each movie in ``queries``, excluding the movie itself.

    Both arrays hold (movie, word, weight) records. Movies are scored in small batches, against only the
    candidates that share a word with a movie in the batch.
    """
    index = index[np.argsort(index["word"])]
    candidates, candidate_indices = np.unique(index["movie"], return_inverse=True)
    weights = np.ascontiguousarray(index["weight"])
    candidate_to_col = np.empty(len(candidates), int)

    queries = queries[np.lexsort((queries["word"], queries["movie"]))]
    queries = queries[np.isin(queries["word"], index["word"])]
    starts = np.searchsorted(index["word"], queries["word"])
    lengths = np.searchsorted(index["word"], queries["word"], side="right") - starts
    offsets, sizes = find_runs(queries["movie"])
    batches = find_runs(
        lengths_to_offsets(lengths)[offsets] // _PRODUCTS_PER_BATCH,
        np.arange(len(offsets)) // _MOVIES_PER_BATCH,
    )

    for first, count in zip(*batches, strict=True):
        movie_ids = queries["movie"][offsets[first : first + count]]
        rows = parent_indices(sizes[first : first + count])
        batch_slice = slice(offsets[first], offsets[first] + len(rows))
        hits = concat_ranges(starts[batch_slice], lengths[batch_slice])
        hit_candidates = candidate_indices[hits]
        positions = np.arange(len(hits))
        # Deduplicate without sorting: only one position per candidate remains after the scatter assignment.
        candidate_to_col[hit_candidates] = positions
        batch_candidates = hit_candidates[candidate_to_col[hit_candidates] == positions]
        candidate_to_col[batch_candidates] = positions[: len(batch_candidates)]

        products = weights[hits] * np.repeat(
            queries["weight"][batch_slice], lengths[batch_slice]
        )
        flat_indices = (
            np.repeat(rows, lengths[batch_slice]) * len(batch_candidates)
            + candidate_to_col[hit_candidates]
        )
        scores = np.bincount(
            flat_indices, products, count * len(batch_candidates)
        ).reshape(count, -1)
        scores[movie_ids[:, None] == candidates[batch_candidates]] = 0
        kth = max(len(batch_candidates) - k, 0)
        thresholds = (
            np.partition(scores, kth, axis=1)[:, [kth]] - 2 * 10.0**-_TIE_DECIMALS
        )
        row_idx, col_idx = np.nonzero(scores > thresholds.clip(0))
        neighbour_ids = candidates[batch_candidates[col_idx]]
        similarity = scores[row_idx, col_idx]
        top_idx = top_k_per_group(
            row_idx, [-similarity.round(_TIE_DECIMALS), neighbour_ids], k
        )
        yield movie_ids[row_idx[top_idx]], neighbour_ids[top_idx], similarity[top_idx]


def _find_block_neighbours(postings: pa.Table, k: int) -> pa.Table:
    """Find each movie's top ``k`` neighbours across a pair of blocks, or within a single block."""
    word_ids = postings["word"].combine_chunks().dictionary_encode().indices
    fields = [postings["movie_id"], word_ids, postings["weight"], postings["eligible"]]
    records = np.asarray(np.rec.fromarrays(fields, names="movie,word,weight,eligible"))
    block_ids = postings["block"].to_numpy()
    left = records[block_ids == block_ids[0]]
    right = records[block_ids != block_ids[0]]
    searches = [(left, right), (right, left)] if len(right) else [(left, left)]
    results = [
        result
        for queries, index in searches
        for result in _search_top_k(queries, index[index["eligible"]], k)
    ]
    empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return pa.table(
        [np.concatenate(column) for column in zip(empty, *results, strict=True)],
        names=_NEIGHBOURS_SCHEMA.names,
    )


def count_movie_words(tags: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count word occurrences in each movie's tags, excluding stop words."""
    return (
        tags.filter("movie_id IS NOT NULL")
        .select("movie_id", explode(tag_words(col("tag"))).alias("word"))
        .groupBy("movie_id", "word")
        .agg(F.count("*").alias("occurrences"))
        .join(stop_words, "word", "left_anti")
    )


def _build_shared_postings(word_counts: DataFrame, k: int) -> DataFrame:
    """Build L2-normalized TF-IDF postings for shared words, flagging candidate neighbours as ``eligible``.

    Movies with the same shared word counts and the same total weight of unique words are equally similar to every
    other movie. Ties go to the smaller id, so only the first ``k`` of them besides a movie itself can be its neighbours.
    """
    num_movies = word_counts.select("movie_id").distinct().count()
    doc_freqs = materialize(
        word_counts.groupBy("word").agg(F.count("*").alias("movies"))
    )
    tfidf = col("occurrences") * (log((1 + num_movies) / (1 + col("movies"))) + 1)
    weighted = word_counts.join(doc_freqs, "word").withColumn("raw", tfidf)
    signature_exprs = [
        f"bit_xor(xxhash64({seed}, word, occurrences)) FILTER (WHERE movies > 1)"
        for seed in range(2)
    ]
    signature_exprs.append("sum(occurrences * occurrences) FILTER (WHERE movies = 1)")
    aggregates = expr("sqrt(sum(raw * raw)) AS norm"), expr(
        f"array({', '.join(signature_exprs)}) AS look"
    )
    norms = materialize(
        weighted.groupBy("movie_id").agg(*aggregates).filter("look[0] IS NOT NULL")
    )
    eligible = top_per_group(norms, ["look"], ["movie_id"], k + 1).select(
        "movie_id", "place"
    )
    return materialize(
        weighted.filter("movies > 1")
        .join(norms.join(eligible, "movie_id", "left"), "movie_id")
        .selectExpr(
            "movie_id", "word", "raw / norm AS weight", "place IS NOT NULL AS eligible"
        )
    )


def _replicate_to_cells(postings: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each posting to every ``cell`` (block pair id) that pairs its block with one containing its word."""
    blocked = postings.withColumn("block", pmod(F.hash("movie_id"), lit(num_blocks)))
    high = greatest("block", "other")
    low = least("block", "other")
    return (
        blocked.join(
            materialize(
                blocked.groupBy("word").agg(collect_set("block").alias("blocks"))
            ),
            "word",
        )
        .withColumn("other", explode("blocks"))
        .select(
            (high * (high + 1) / 2 + low).cast("int").alias("cell"), *blocked.columns
        )
    )


def find_similar_movies(
    word_counts: DataFrame, k: int = 10, postings_per_block: int = POSTINGS_PER_BLOCK
) -> DataFrame:
    """Find each movie's top ``k`` neighbours by TF-IDF cosine similarity, among movies that share a word with it."""
    prepare_workers(word_counts.sparkSession)
    postings = _build_shared_postings(materialize(word_counts), k)
    parallelism = word_counts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(postings.count() / postings_per_block),
        math.isqrt(2 * parallelism) - 1,
        1,
    )

    # The search is CPU-intensive relative to its input size, so give each block pair its own partition.
    neighbours = (
        _replicate_to_cells(postings, num_blocks)
        .repartitionById(num_blocks * (num_blocks + 1) // 2, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell_postings: _find_block_neighbours(cell_postings, k),
            _NEIGHBOURS_SCHEMA,
        )
        .withColumn("level", rint(col("similarity") * 10**_TIE_DECIMALS))
    )
    ranked = top_per_group(
        neighbours, ["movie_id"], [desc("level"), "similar_movie_id"], k
    )
    return ranked.select("movie_id", "place", "similar_movie_id", "similarity")
