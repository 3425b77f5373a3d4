"""Tests for ragged array helpers, worker batching and join cell assignment."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, lit, repeat

from tallyhouse.functions.arrays import (
    top_k_per_group,
    from_binary,
    parent_indices,
    concat_ranges,
    find_runs,
    to_binary,
    to_lists,
)
from tallyhouse.operators.cells import CELL_KEY, assign_join_cells
from tallyhouse.workers import map_batches


@given(st.lists(st.lists(st.integers(-5, 5), max_size=5), min_size=1, max_size=6))
def test_ragged_array_operations_match_nested_lists(sequences):
    flat = np.array(sum(sequences, []), np.int64)
    lengths = np.array(list(map(len, sequences)))
    assert to_lists(flat, lengths).to_pylist() == sequences
    assert (
        to_lists(*from_binary(to_binary(flat, lengths)[1:], np.int64)).to_pylist()
        == sequences[1:]
    )
    assert concat_ranges(0, lengths).tolist() == [
        index for length in lengths for index in range(length)
    ]
    assert find_runs(parent_indices(lengths))[1].tolist() == [
        length for length in lengths if length
    ]
    smallest_values = flat[top_k_per_group(parent_indices(lengths), [flat], 2)]
    assert smallest_values.tolist() == [
        value for sequence in sequences for value in sorted(sequence)[:2]
    ]


def test_map_batches_limits_batch_size(spark):
    df = (
        spark.newSession()
        .range(100, numPartitions=1)
        .select(repeat(lit("x"), 200_000).alias("text"))
    )
    assert map_batches(df, lambda batch: batch[:1], "text string").count() == 5


def test_join_cells_are_bounded_and_cover_each_pair_once(spark):
    df = spark.range(300).selectExpr(
        "if(id < 200, 0, id) AS group", "id AS node", "1 AS weight"
    )
    cells = assign_join_cells(df.filter("node % 2 = 0"), df, capacity=40)
    sizes = (
        cells.groupBy(*CELL_KEY)
        .agg(count_if("is_query"), count_if(~col("is_query")))
        .drop(*CELL_KEY)
        .collect()
    )
    assert (
        sum(query_count * target_count for query_count, target_count in sizes)
        == 100 * 200 + 50
    )
    assert max(map(max, sizes)) < 60
