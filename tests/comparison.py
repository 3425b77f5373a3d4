"""Helpers for comparing query results against DuckDB and against each other."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.snapshot import TABLES, table_path

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def create_snapshot_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        non_floats,
        [value for value in row if isinstance(value, float)],
    )


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as sorted tuples, comparing floats last so rounding errors do not affect the order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match the DuckDB query run against the snapshot."""
    with create_snapshot_database(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(result, expected.fetchall())


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the snapshot and return all rows."""
    with create_snapshot_database(data_dir) as connection:
        return connection.sql(sql).fetchall()
