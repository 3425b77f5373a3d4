"""Compaction of the small files produced by streaming ingestion."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, input_file_name

from tallyhouse.schemas import LONG, TEXT, columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import AppendTable, create_local_df
from tallyhouse.sources.warehouse import Warehouse

_REPORT_SCHEMA = columns(
    table_name=TEXT,
    rows_before=LONG,
    files_before=LONG,
    rows_after=LONG,
    files_after=LONG,
)


def _count_rows_and_files(table: AppendTable) -> tuple[int, int]:
    return (
        table.read()
        .select(input_file_name().alias("file"))
        .agg(count("*"), count_distinct("file"))
        .first()
    )


def _compact_table(table: AppendTable) -> tuple:
    counts_before = _count_rows_and_files(table)
    table.compact()
    return table.path.rpartition("/")[2], *counts_before, *_count_rows_and_files(table)


def compact_warehouse(warehouse: Warehouse) -> DataFrame:
    """Compact the ingested tables without changing their data, and return row and file counts before and after.

    Must not run concurrently with a load. It is safe to interrupt at any point and rerun.
    """
    tables = (
        warehouse.raw_events,
        warehouse.dm_posts,
        warehouse.displaced_posts,
        warehouse.quarantine,
    )
    table_stats = run_concurrently(
        warehouse.spark, *[partial(_compact_table, table) for table in tables]
    )
    return create_local_df(warehouse.spark, _REPORT_SCHEMA, table_stats)
