"""Approximate aggregates from fixed-size, mergeable sketches, for when shuffling every distinct value is too costly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import sum_columns
from tallyhouse.functions.reactions import is_reaction
from tallyhouse.operators.hourly import hour_start
from tallyhouse.operators.trends import roll_up_hours
from tallyhouse.operators.words import tokens

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
_REGISTER_BITS = 14

# Per-task word sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_unique_counts(ratings: DataFrame) -> DataFrame:
    """Estimate distinct movies, users and (user, movie) pairs in one scan, with the non-null row count for each."""
    pair_hash = when(
        isnotnull("user_id") & isnotnull("movie_id"), xxhash64("user_id", "movie_id")
    )
    ids = ratings.select("movie_id", "user_id", pair_hash).toDF(
        "movies", "users", "pairs"
    )
    estimates = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("rows_used"),
            hll_sketch_estimate(hll_sketch_agg(measure, _REGISTER_BITS)).alias(
                "estimate"
            ),
        )
        for measure in ids.columns
    ]
    return ids.agg(array(*estimates).alias("estimates")).select(inline("estimates"))


def hourly_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact reaction count and a HyperLogLog sketch of the reacting users for each hour.

    User ids are hashed first because the sketch ignores empty strings.
    """
    return (
        events.filter(is_reaction())
        .select(hour_start(), xxhash64("user_id").alias("user"))
        .groupBy("hour_start")
        .agg(
            count("*").alias("reactions"),
            hll_sketch_agg("user", _REGISTER_BITS).alias("users"),
        )
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Roll up ``hourly_user_sketches`` into reaction counts and estimated active users by hour, day and overall."""
    users_estimate = hll_sketch_estimate(hll_union_agg("users", True)).alias(
        "users_estimate"
    )
    return roll_up_hours(sketches, *sum_columns("reactions"), users_estimate)


def approx_frequent_words(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Estimate counts for all tokens with a relative frequency of at least ``min_support``, and none below half of it.

    A frequent-items sketch with m counters has an error below 3.5 / m of the total token count. It is sized to keep
    this under a quarter of ``min_support``, and the reporting threshold is three quarters of ``min_support``.
    """
    num_counters = math.ceil(12 / min_support)
    max_results = math.ceil(2 / min_support)
    return (
        tokens(lines)
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters}) AS sketch"),
            count("*").alias("total_tokens"),
        )
        # Group by a constant: in a global aggregate, Spark fails when an empty task tries to combine zero sketches.
        .groupBy(lit("all").alias("merge_group"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            *sum_columns("total_tokens"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results})) AS (word, estimate)",
            "total_tokens",
        )
        .filter(col("estimate") >= col("total_tokens") * min_support * 0.75)
    )
