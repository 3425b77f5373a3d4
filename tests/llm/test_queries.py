"""Test the corpus queries against their reference SQL and on empty tables."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries, queries_sql
from tallyhouse.sources.snapshot import table_path
from tests.comparison import assert_same_rows

TABLES = ["documents", "embeddings", "pages", "benchmark", "labels"]
QUERIES_WITH_SQL = [
    "benchmark_overlap",
    "near_duplicate_components",
    "archived_pages",
    "language_model_scores",
]
QUERIES_WITHOUT_SQL = [
    "quality_scores",
    "nearest_neighbours",
    "packed_pieces",
    "stored_tokens",
    "deduplicated_lines",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_snapshot, name):
    result = getattr(queries, name)(spark, medium_snapshot)
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(medium_snapshot, table)}'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(
    spark, small_snapshot, tmp_path: Path, name
):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(table_path(small_snapshot, table)).empty_table(),
            table_path(tmp_path, table),
        )
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
