"""Join utilities shared across jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tallyhouse.session import cached, materialize, get_shuffle_partitions

ROWS_PER_SLICE = 1_000_000

# Number of 64-bit words in the Bloom filter, which bounds its broadcast size.
FILTER_WORDS = 2**21


def join_measures(keys: DataFrame, *measures: DataFrame) -> DataFrame:
    """Left-join each measure table to ``keys``, filling missing counts with 0."""
    joined = keys
    for measure in measures:
        joined = joined.join(measure, keys.columns, "left")
    return joined.fillna(
        0, subset=[name for name in joined.columns if name not in keys.columns]
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df``, without shuffling it, to rows whose ``key`` may be in ``keys_df`` ahead of an exact join.

    Uses a single-hash Bloom filter. All matching rows are kept, and the false positive rate is under 1% per
    million keys.
    """
    bit_position = pmod(xxhash64(key), lit(64 * FILTER_WORDS))
    word_idx = shiftright(bit_position, 6)
    bit_idx = (bit_position % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    bloom_filter = keys_df.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    is_set = (word_idx == col("filter_word")) & (getbit("filter_bits", bit_idx) == 1)
    return df.join(broadcast(bloom_filter), is_set, "left_semi")


@contextmanager
def repeated_join(
    pairs: DataFrame, key: str, other: str, rows_per_slice: int = ROWS_PER_SLICE
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a table unique on ``key`` to ``pairs``, which must be unique on (key, other).

    ``pairs`` is partitioned, sorted and cached once, so each join shuffles only the smaller table. Keys with more than
    ``rows_per_slice`` pairs are salted by hashing ``other``, and the smaller table's row is replicated to each slice.
    """
    slice_counts = pairs.groupBy(key).agg(
        ceil(count("*") / rows_per_slice).alias("slices")
    )
    hot_keys = materialize(slice_counts.filter("slices > 1"))
    needs_salting = not hot_keys.isEmpty()
    join_keys = [key, "slice"] if needs_salting else [key]

    def with_slice_counts(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, key, "left").fillna({"slices": 1})

    if needs_salting:
        pairs = (
            with_slice_counts(pairs)
            .withColumn("slice", pmod(xxhash64(other), "slices"))
            .drop("slices")
        )

    with cached(
        pairs.repartition(
            get_shuffle_partitions(pairs.sparkSession), *join_keys
        ).sortWithinPartitions(*join_keys)
    ) as cached_pairs:
        # Populate the cache now, since the planner only sees its partitioning once it is materialised.
        cached_pairs.count()

        def join_to_pairs(lookup_df: DataFrame) -> DataFrame:
            if needs_salting:
                all_slices = explode(sequence(lit(0), col("slices") - 1))
                lookup_df = (
                    with_slice_counts(lookup_df)
                    .withColumn("slice", all_slices)
                    .drop("slices")
                )
            return cached_pairs.join(lookup_df.hint("merge"), join_keys).drop("slice")

        yield join_to_pairs
