"""General-purpose column and DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def with_computed_once(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Predicate pushdown inlines a projected column's expression into every filter pushed past it. The optimizer
    cannot push those filters past a generator, so the columns are produced by a single-row generator.
    """
    values = struct(*[expr.alias(name) for name, expr in expressions.items()])
    return df.select("*", inline(array(values)))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name and defaulting to 0 instead of null."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
