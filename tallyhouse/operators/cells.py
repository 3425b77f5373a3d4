"""Salted partitioning of queries and targets into join cells of bounded size, regardless of key skew."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.session import materialize

CELL_KEY = ["group", "query_part", "target_part"]


def required_partition_count(weight: Column, capacity: int) -> Column:
    """Return an aggregate for the number of partitions of about ``capacity`` weight each, capped at the row count."""
    return least(ceil(F.sum(weight) / capacity), count(weight))


def assign_join_cells(
    queries: DataFrame,
    targets: DataFrame,
    capacity: int,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Union both sides, flagged by ``is_query``, so each query-target pair in a ``group`` shares one ``CELL_KEY``.

    Rows need a ``node`` column to hash on and a ``weight``. If one side of a group exceeds ``capacity``, it is
    partitioned and the other side is replicated to every partition. Groups missing either side are dropped.
    """
    is_query = col("is_query")
    combined = queries.withColumn("is_query", lit(True)).unionByName(
        targets.withColumn("is_query", lit(False))
    )
    side_filters = {"query_part": is_query, "target_part": ~is_query}
    partition_counts = [
        required_partition_count(when(is_side, col("weight")), capacity).alias(salt_col)
        for salt_col, is_side in side_filters.items()
    ]
    salted = combined.join(
        materialize_fn(
            combined.groupBy("group")
            .agg(*partition_counts)
            .filter("query_part > 0 AND target_part > 0")
        ),
        "group",
    )
    for salt_col, is_side in side_filters.items():
        row_salt = array(pmod(xxhash64("node"), salt_col))
        all_salts = sequence(lit(0).cast("long"), col(salt_col) - 1)
        salted = salted.withColumn(
            salt_col, explode(when(is_side, row_salt).otherwise(all_salts))
        )
    return salted
