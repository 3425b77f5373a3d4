"""Merge-on-read table for updates spread across all keys, where partitioning would not avoid a full rewrite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from tallyhouse.session import cached
from tallyhouse.sources.tables import AppendTable


class ChangeLog:
    """Tracks the latest row per key by appending only the rows changed in each load.

    Every ``loads_per_copy`` loads, a full snapshot is written instead. Reads start from the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        loads_per_copy: int = 50,
    ):
        self._table = AppendTable(spark, path, schema)
        self._key = key
        self._loads_per_copy = loads_per_copy

    def has_load(self, load: str) -> bool:
        """Return whether a load with this name has been committed."""
        return self._table.has_load(load)

    def upsert(self, updates_df: DataFrame, load: str) -> None:
        """Upsert rows atomically and idempotently. ``updates_df`` must be unique on the key."""
        num_loads = self._table.load_count()
        if num_loads and num_loads % self._loads_per_copy == 0:
            with cached(updates_df):
                self._table.append(self._overlaid(self.read(), updates_df), load)
        else:
            self._table.append(updates_df, load)

    def read(self) -> DataFrame:
        """Return the latest row per key. The snapshot is not shuffled as long as the deltas are small."""
        num_loads = self._table.load_count()
        column_names = self._table.schema.names
        snapshot_number = (
            max(num_loads - 1, 0) // self._loads_per_copy * self._loads_per_copy
        )
        snapshot_df = self._table.read_numbered_loads([snapshot_number]).select(
            column_names
        )
        deltas_df = self._table.read_numbered_loads(
            range(snapshot_number + 1, num_loads)
        )
        values = struct(*[name for name in column_names if name not in self._key])
        latest_df = deltas_df.groupBy(*self._key).agg(
            max_by(values, "load").alias("latest")
        )
        return self._overlaid(snapshot_df, latest_df.select(*self._key, "latest.*"))

    def _overlaid(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_condition = [
            col(f"earlier.{name}").eqNullSafe(col(f"later.{name}"))
            for name in self._key
        ]
        return (
            df.alias("earlier")
            .join(updates_df.alias("later"), join_condition, "left_anti")
            .unionByName(updates_df)
        )
