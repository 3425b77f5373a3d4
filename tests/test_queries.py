"""Compare each catalog query with its reference SQL on realistic, edge-case and empty snapshots."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from operator import itemgetter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.plans.catalog import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}

# Queries without reference SQL have dedicated tests, so only smoke-test them on the edge-case and empty snapshots.
CASES = [
    (snapshot, name)
    for snapshot in ("small_snapshot", "awkward_snapshot", "empty_snapshot")
    for name in QUERIES
    if SQL[name] or snapshot != "small_snapshot"
]


def _assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not any(
        slow_operator in plan
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )


def _check_query(spark: SparkSession, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark.newSession(), data_dir)
    if SQL[name]:
        assert_matches_sql(result_df, SQL[name], data_dir)
    else:
        result_df.collect()
    _assert_scalable(result_df)


@pytest.fixture(scope="module", autouse=True)
def inspected_writes() -> Iterator[None]:
    """Patch Parquet writes to check the plan of every intermediate table for operators that scale poorly."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, path: str) -> None:
        _assert_scalable(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (snapshot, name): pool.submit(
            _check_query, spark, name, request.getfixturevalue(snapshot)
        )
        for snapshot, name in map(itemgetter("snapshot", "name"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("snapshot", "name"), CASES)
def test_query_returns_expected_rows(checks, snapshot, name):
    checks[snapshot, name].result()
