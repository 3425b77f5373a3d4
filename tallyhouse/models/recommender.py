"""Movie recommendations from a matrix factorisation of all ratings.

A predicted rating is the global mean, plus the movie and user biases, plus the dot product of their latent factors.
Alternating least squares (ALS) fits the factors to the residuals left after subtracting the biases. The biases are
damped so that a movie with a single high rating does not rank first for every user.

Ratings are partitioned into blocks twice, by user and by movie, and are not shuffled again. Each ALS step sends one
side's factors once to each block that needs them and solves the other side's regressions there. Only hot keys (users
or movies with many ratings) are split across blocks and need their partial sums merged. The model depends only on the
data and the seed.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.arrays import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    batch_slices,
    to_binary,
    to_lists,
)
from tallyhouse.models.examples import SEED
from tallyhouse.models.tag_model import NEUTRAL_RATING
from tallyhouse.operators.joins import ROWS_PER_SLICE
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import cached, materialize, compute_num_partitions
from tallyhouse.sources.files import IterationCheckpointer
from tallyhouse.workers import map_batches, prepare_workers

USERS_PER_BLOCK = 50_000
MOVIES_PER_BLOCK = 100_000
SLICES_PER_BLOCK = 8
_RATINGS_AT_ONCE = 10_000
_SCORES_AT_ONCE = 4_000_000
_RECOMMENDED = pa.schema(
    {"user_id": pa.int64(), "movie_id": pa.int64(), "predicted_rating": pa.float64()}
)

_SIDES = ("user_id", "movie_id")
_PARCELS = "address int, parcel binary"

# Rating record layouts: _RATED is the regression input, and _DEALT adds routing fields for the shuffle.
_RATED = np.dtype([("other", np.int64), ("residual", float)])
_DEALT = np.dtype(
    [("id", np.int64), ("cut", bool), ("other_block", np.int32), *_RATED.descr]
)

_Materializer = Callable[[DataFrame], DataFrame]


def _hash_bucket(column: str, buckets: int) -> Column:
    return pmod(xxhash64(column), lit(buckets)).cast("int")


def _explode_block_ids(blocks: int) -> Column:
    return explode(sequence(lit(0), lit(blocks - 1)))


def _damped_biases(df: DataFrame, id_col: str, damping: float) -> DataFrame:
    bias = F.sum("residual") / (count("*") + damping)
    return materialize(
        df.groupBy(id_col).agg(
            bias.alias("bias"), count("*").alias(f"{id_col}_ratings")
        )
    )


def _subtract_bias(df: DataFrame, biases: DataFrame, id_col: str) -> DataFrame:
    return (
        df.join(biases, id_col)
        .withColumn("residual", col("residual") - col("bias"))
        .drop("bias")
    )


def _init_factors(id_col: str, rank: int, seed: int) -> Column:
    """Initialise factor vectors of roughly unit length from a seeded hash of the id."""
    draws = [
        xxhash64(lit(seed), lit(dim), id_col) / 2.0**63 * math.sqrt(3 / rank)
        for dim in range(rank)
    ]
    return array(*draws).cast("array<float>").alias("features")


def _factor_dtype(rank: int) -> np.dtype:
    return np.dtype([("id", np.int64), ("features", np.float32, (rank,))])


def _pack_records(keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one binary row per partition key, which is far cheaper to shuffle than a row per record."""
    order = np.argsort(keys, kind="stable")
    starts, lengths = find_runs(keys[order])
    return pa.record_batch(
        {
            "address": keys[order[starts]],
            "parcel": to_binary(records.take(order), lengths),
        }
    )


def _pack_ratings(ratings: pa.RecordBatch) -> pa.RecordBatch:
    fields = [ratings[name].to_numpy(zero_copy_only=False) for name in _DEALT.names]
    return _pack_records(
        ratings["slice"].to_numpy(), np.rec.fromarrays(fields, dtype=_DEALT)
    )


def _pack_factors(tastes: pa.RecordBatch, rank: int) -> pa.RecordBatch:
    fields = [
        tastes["id"].to_numpy(),
        tastes["features"].flatten().to_numpy().reshape(-1, rank),
    ]
    replicas = np.rec.fromarrays(fields, dtype=_factor_dtype(rank)).repeat(
        tastes["needed_in"].value_lengths().to_numpy()
    )
    return _pack_records(tastes["needed_in"].flatten().to_numpy(), replicas)


def _build_rating_lists(packed_ratings: pa.Table, blocks: int) -> pa.Table:
    """Group a slice's ratings into a ``rated`` list per id, with the blocks that need its factors in ``needed_in``."""
    records = from_binary(packed_ratings["parcel"], _DEALT)[0]
    records = records.take(np.lexsort([records["other"], records["id"]]))
    starts, lengths = find_runs(records["id"])
    list_indices, dest_blocks = np.divmod(
        np.unique(
            parent_indices(lengths).astype(int) * blocks + records["other_block"]
        ),
        blocks,
    )
    return pa.table(
        {
            "slice": pa.repeat(packed_ratings["address"][0], len(starts)),
            "id": records["id"][starts],
            "cut": records["cut"][starts],
            "needed_in": to_lists(
                dest_blocks.astype(np.int32), find_runs(list_indices)[1]
            ),
            "rated": to_binary(records[list(_RATED.names)].astype(_RATED), lengths),
        }
    )


def _build_rating_blocks(
    residuals: DataFrame, blocks: int, rows_per_slice: int
) -> DataFrame:
    """Build the rating lists for each ``side``, partitioned by ``block``.

    Lists longer than ``rows_per_slice`` are split by salting and flagged as ``cut``.
    """
    num_slices = blocks * SLICES_PER_BLOCK
    id_col_pairs = (_SIDES, _SIDES[::-1])
    num_salts = {
        id_col: ceil(col(f"{id_col}_ratings") / rows_per_slice) for id_col in _SIDES
    }
    slice_ids = {
        id_col: (
            (
                _hash_bucket(id_col, num_slices)
                + pmod(xxhash64(other_col), num_salts[id_col])
            )
            % num_slices
        ).cast("int")
        for id_col, other_col in id_col_pairs
    }
    side_structs = [
        struct(
            (slice_ids[id_col] + side * num_slices).alias("slice"),
            col(id_col).alias("id"),
            (num_salts[id_col] > 1).alias("cut"),
            (slice_ids[other_col] % blocks).alias("other_block"),
            col(other_col).alias("other"),
            "residual",
        )
        for side, (id_col, other_col) in enumerate(id_col_pairs)
    ]
    packed_ratings = map_batches(
        residuals.select(inline(array(*side_structs))), _pack_ratings, _PARCELS
    )
    lists = (
        packed_ratings.repartitionById(2 * blocks, "address")
        .groupBy("address")
        .applyInArrow(
            lambda group: _build_rating_lists(group, blocks),
            "slice int, id long, cut boolean, needed_in array<int>, rated binary",
        )
    )
    with_blocks = lists.withColumns(
        {"side": floor(col("slice") / num_slices), "block": col("slice") % blocks}
    )
    return (
        with_blocks.drop("slice")
        .repartitionById(blocks, "block")
        .sortWithinPartitions("block", "side")
    )


def _compute_gram_sums(
    features: np.ndarray, residuals: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the upper triangle of the Gram matrix of ``[features, residuals, 1]`` for each rating list."""
    cols = [
        *features.T.astype(float, order="C"),
        residuals.copy(),
        np.ones(len(residuals)),
    ]
    starts = lengths_to_offsets(lengths)[:-1]
    pairs = zip(*np.triu_indices(len(cols)), strict=True)
    return np.column_stack(
        [np.add.reduceat(cols[i] * cols[j], starts) for i, j in pairs]
    )


def _solve_ridge(sums: np.ndarray, rank: int, penalty: float) -> np.ndarray:
    """Solve a ridge regression per row of Gram sums and flatten the result. The penalty scales with rating count."""
    gram, (row_idx, col_idx) = np.empty(
        (len(sums), rank + 2, rank + 2)
    ), np.triu_indices(rank + 2)
    gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = sums
    regularised = gram[:, :rank, :rank] + penalty * gram[:, -1:, -1:] * np.eye(rank)
    return (
        np.linalg.solve(regularised, gram[:, :rank, rank, None])
        .astype(np.float32)
        .ravel()
    )


def _solve_block(
    lists: pa.Table, packed_factors: pa.Table, rank: int, penalty: float
) -> pa.Table:
    """Given the other side's factors, compute ``features`` for complete lists and partial ``sums`` for split ones."""
    records = from_binary(packed_factors["parcel"], _factor_dtype(rank))[0]
    id_index = pd.Index(records["id"].copy())
    fixed_factors = records["features"].copy()
    results = []
    for batch_slice in batch_slices(
        pc.binary_length(lists["rated"]).to_numpy(), _RATINGS_AT_ONCE * _RATED.itemsize
    ):
        batch = lists[batch_slice]
        (ratings, lengths), is_split = (
            from_binary(batch["rated"], _RATED),
            batch["cut"].to_numpy(),
        )
        sums = _compute_gram_sums(
            fixed_factors.take(id_index.get_indexer(ratings["other"]), axis=0),
            ratings["residual"],
            lengths,
        )
        results.append(
            batch.select(["id", "cut", "needed_in"])
            .append_column(
                "features",
                to_lists(
                    _solve_ridge(sums[~is_split], rank, penalty), rank * ~is_split
                ),
            )
            .append_column(
                "sums", to_binary(sums[is_split].ravel(), sums.shape[1] * is_split)
            )
        )
    return pa.concat_tables(results)


def _solve_from_partial_sums(
    gathered: pa.RecordBatch, rank: int, penalty: float
) -> pa.RecordBatch:
    """Merge the partial ``sums`` of each hot key and solve for its ``features``."""
    partial_sums, lengths = from_binary(gathered["sums"].flatten(), float)
    sums = np.add.reduceat(
        partial_sums.reshape(len(lengths), -1),
        lengths_to_offsets(gathered["sums"].value_lengths())[:-1],
    )
    features = to_lists(_solve_ridge(sums, rank, penalty), [rank] * len(sums))
    return gathered.select(["id", "needed_in"]).append_column("features", features)


@contextmanager
def _prepare_als(
    lists: DataFrame, blocks: int, rank: int, penalty: float
) -> Iterator[tuple[DataFrame, Callable[[str, DataFrame, _Materializer], DataFrame]]]:
    """Yield each user's destination blocks (``needed_in``) and a function that runs one ALS step.

    The function takes the ``id``, ``needed_in`` and ``features`` of the fixed side. It fits the named side to the
    residuals, checkpoints the per-block results and returns the same columns for that side.
    """
    factor_schema = "id long, needed_in array<int>, features array<float>"
    dest_blocks = array_distinct(flatten(collect_list("needed_in"))).alias("needed_in")
    partial_sums = sort_array(collect_list("sums")).alias("sums")
    with cached(lists) as cached_lists:
        # The planner only knows the partitioning of the cached data once it has been computed.
        (skewed_sides,) = cached_lists.where("cut").agg(collect_set("side")).first()

        def solve_factors(
            id_col: str, fixed_factors: DataFrame, checkpoint: _Materializer
        ) -> DataFrame:
            side = _SIDES.index(id_col)
            packed = map_batches(
                fixed_factors, partial(_pack_factors, rank=rank), _PARCELS
            ).repartitionById(blocks, "address")
            cogrouped = (
                cached_lists.where(col("side") == side)
                .groupBy("block")
                .cogroup(packed.groupBy("address"))
            )
            solved = checkpoint(
                cogrouped.applyInArrow(
                    lambda block_lists, block_factors: _solve_block(
                        block_lists, block_factors, rank, penalty
                    ),
                    "id long, cut boolean, needed_in array<int>, features array<float>, sums binary",
                )
            )
            unsplit = solved.where("NOT cut").drop("cut", "sums")
            if side not in skewed_sides:
                return unsplit
            hot_key_sums = (
                solved.where("cut").groupBy("id").agg(dest_blocks, partial_sums)
            )
            return unsplit.union(
                map_batches(
                    hot_key_sums,
                    partial(_solve_from_partial_sums, rank=rank, penalty=penalty),
                    factor_schema,
                )
            )

        yield cached_lists.where(col("side") == _SIDES.index("user_id")).groupBy(
            "id"
        ).agg(dest_blocks), solve_factors


def _join_biases_and_factors(
    biases: DataFrame, tastes: DataFrame, id_col: str
) -> DataFrame:
    return materialize(
        biases.join(tastes.withColumnRenamed("id", id_col), id_col).select(
            id_col, "bias", "features"
        )
    )


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
        .astype(float)
    )


def _score_top_k_unrated(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Score a user block against a movie block and return each user's top ``k`` movies not in ``rated``."""
    if not len(users) or not len(movies):
        return _RECOMMENDED.empty_table()
    movies = movies.sort_by("movie_id")
    movie_ids = movies["movie_id"].to_numpy()
    movie_biases = movies["bias"].to_numpy()
    movie_factors = _to_feature_matrix(movies)
    limit = min(k, len(movies))
    batch_size = max(_SCORES_AT_ONCE // len(movies), 1)
    results = []
    for offset in range(0, len(users), batch_size):
        batch = users.slice(offset, batch_size)
        scores = (
            _to_feature_matrix(batch) @ movie_factors.T
            + movie_biases
            + batch["bias"].to_numpy()[:, None]
        )
        rated = batch["rated"].combine_chunks()
        user_idx = np.arange(len(batch))
        rated_user_idx = np.repeat(
            user_idx, rated.value_lengths().fill_null(0).to_numpy()
        )
        scores[
            rated_user_idx, np.searchsorted(movie_ids, rated.flatten().to_numpy())
        ] = -np.inf
        for _ in range(limit):
            best_idx = scores.argmax(axis=1)
            candidates = pa.table(
                [batch["user_id"], movie_ids[best_idx], scores[user_idx, best_idx]],
                schema=_RECOMMENDED,
            )
            results.append(candidates.filter(np.isfinite(scores[user_idx, best_idx])))
            scores[user_idx, best_idx] = -np.inf
    return pa.concat_tables(results)


@dataclass(frozen=True)
class Recommender:
    """An ALS model: the ``overall`` mean, plus a ``bias`` and ``rank`` latent ``features`` per user and movie."""

    overall: float
    rank: int
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 10,
        iterations: int = 10,
        penalty: float = 0.12,
        damping: float = 5.0,
        seed: int = SEED,
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> "Recommender":
        """Fit on rows with a non-null user, movie and rating. Multiple ratings of a user-movie pair are averaged."""
        pairs = materialize(
            ratings.dropna(subset=["user_id", "movie_id", "rating"])
            .groupBy("user_id", "movie_id")
            .agg(avg("rating").alias("rating"))
        )
        num_pairs, global_mean = pairs.agg(count("*"), avg("rating")).first()
        if not num_pairs:
            model_cols = ("rating AS bias", "array(float(rating)) AS features")
            empty_users = pairs.selectExpr("user_id", *model_cols)
            empty_movies = pairs.selectExpr("movie_id", *model_cols)
            return cls(NEUTRAL_RATING, rank, empty_users, empty_movies)

        residuals = pairs.withColumn("residual", col("rating") - global_mean)
        movies = _damped_biases(residuals, "movie_id", damping)
        residuals = _subtract_bias(residuals, movies, "movie_id")
        users = _damped_biases(residuals, "user_id", damping)
        residuals = _subtract_bias(residuals, users, "user_id").drop("rating")

        checkpointer = IterationCheckpointer(ratings.sparkSession)
        # Each factor vector is shuffled to every block that needs it, so use as few blocks as cores and memory allow.
        blocks = compute_num_partitions(
            ratings.sparkSession,
            num_pairs,
            SLICES_PER_BLOCK * rows_per_slice,
            worth_a_core=100_000,
        )
        blocks = max(blocks, math.ceil(movies.count() / MOVIES_PER_BLOCK))
        lists = _build_rating_blocks(residuals, blocks, rows_per_slice)
        with _prepare_als(lists, blocks, rank, penalty) as (
            user_routing,
            solve_factors,
        ):
            user_factors = checkpointer.conclude(user_routing).select(
                "*", _init_factors("id", rank, seed)
            )
            for _ in range(iterations):
                movie_factors = solve_factors(
                    "movie_id", user_factors, checkpointer.store
                )
                user_factors = solve_factors(
                    "user_id", movie_factors, checkpointer.conclude
                )
            movie_factors = solve_factors("movie_id", user_factors, checkpointer.store)
        return cls(
            global_mean,
            rank,
            _join_biases_and_factors(users, user_factors, "user_id"),
            _join_biases_and_factors(movies, movie_factors, "movie_id"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to user-movie pairs. Unseen users and movies get zero bias and zero factors."""
        users = self.users.selectExpr(
            "user_id", "bias AS user_bias", "features AS user_tastes"
        )
        movies = self.movies.selectExpr(
            "movie_id", "bias AS movie_bias", "features AS movie_tastes"
        )
        products = zip_with(
            "user_tastes",
            "movie_tastes",
            lambda user, movie: user.cast("double") * movie,
        )
        dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        prediction = (
            zeroifnull("user_bias")
            + zeroifnull("movie_bias")
            + zeroifnull(dot_product)
            + self.overall
        )
        return (
            pairs.join(users, "user_id", "left")
            .join(movies, "movie_id", "left")
            .select(*pairs.columns, prediction.alias("predicted_rating"))
        )

    def recommend(
        self,
        ratings: DataFrame,
        catalogue: DataFrame,
        k: int = 10,
        users_per_block: int = USERS_PER_BLOCK,
        movies_per_block: int = MOVIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the top ``k`` catalogue movies per user in ``ratings``, excluding pairs already in ``ratings``.

        Scores are computed by block matrix multiplication, so task memory is bounded regardless of the number of
        users or movies. Cold-start users and movies get zero bias and zero factors.
        """
        prepare_workers(ratings.sparkSession)
        users = self._with_defaults(
            ratings.select("user_id").dropna().distinct(), self.users, self.overall
        )
        movies = self._with_defaults(catalogue.select("movie_id"), self.movies, 0.0)
        user_blocks = compute_num_partitions(
            ratings.sparkSession,
            users.count(),
            at_most=users_per_block,
            worth_a_core=500,
        )
        movie_blocks = max(math.ceil(movies.count() / movies_per_block), 1)

        movies = movies.withColumn(
            "movie_block", _hash_bucket("movie_id", movie_blocks)
        )
        rated = (
            ratings.select("user_id", "movie_id")
            .distinct()
            .join(movies, "movie_id")
            .groupBy("user_id", "movie_block")
            .agg(collect_list("movie_id").alias("rated"))
        )
        partition_id = col("user_block") * movie_blocks + col("movie_block")
        replicated_users = (
            users.withColumn("user_block", _hash_bucket("user_id", user_blocks))
            .withColumn("movie_block", _explode_block_ids(movie_blocks))
            .join(rated, ["user_id", "movie_block"], "left")
        )
        replicated_movies = movies.withColumn(
            "user_block", _explode_block_ids(user_blocks)
        )
        grouped_users, grouped_movies = (
            df.withColumn("cell", partition_id)
            .repartitionById(user_blocks * movie_blocks, "cell")
            .groupBy("cell")
            for df in (replicated_users, replicated_movies)
        )
        candidates = grouped_users.cogroup(grouped_movies).applyInArrow(
            lambda user_block, movie_block: _score_top_k_unrated(
                user_block, movie_block, k
            ),
            from_arrow_schema(_RECOMMENDED),
        )
        return (
            top_per_group(
                candidates, ["user_id"], [desc("predicted_rating"), "movie_id"], k
            )
            .join(catalogue, "movie_id")
            .select("user_id", "place", "movie_id", "title", "predicted_rating")
        )

    def _with_defaults(
        self, ids: DataFrame, fitted: DataFrame, offset: float
    ) -> DataFrame:
        """Look up each id's bias and factors, defaulting to zero for unseen ids, and add ``offset`` to the bias."""
        zero_factors = array_repeat(lit(0).cast("float"), self.rank)
        filled = {
            "bias": coalesce("bias", lit(0.0)) + offset,
            "features": coalesce("features", zero_factors),
        }
        return materialize(ids.join(fitted, ids.columns, "left").withColumns(filled))


def evaluate_holdout(
    ratings: DataFrame, test_percent: int = 10, seed: int = SEED
) -> DataFrame:
    """Return a single row with the holdout RMSE of the recommender and of a baseline that predicts the mean.

    All ratings of a user-movie pair go to the same split, so duplicates cannot leak between train and test.
    """
    valid_ratings = ratings.dropna(subset=["user_id", "movie_id", "rating"])
    is_test = pmod(xxhash64(lit(seed), "user_id", "movie_id"), lit(100)) < test_percent
    model = Recommender.fit(valid_ratings.where(~is_test))

    def compute_rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("rating")) ** 2))

    return model.predict(valid_ratings.where(is_test)).agg(
        count("*").alias("test_rows"),
        compute_rmse(col("predicted_rating")).alias("rmse"),
        compute_rmse(lit(model.overall)).alias("baseline_rmse"),
    )
