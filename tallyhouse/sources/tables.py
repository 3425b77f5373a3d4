"""Plain Parquet tables with retry-safe writes. Each table supports a single writer at a time."""

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce
from itertools import accumulate, batched
from operator import and_

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.functions.times import (
    TimestampLike,
    distinct_hours,
    to_distinct_hours,
    within_hours,
)
from tallyhouse.schemas import DATE, TEXT, columns
from tallyhouse.session import (
    build_aggregate_pushdown_session,
    materialize,
    compute_num_partitions,
    run_concurrently,
)
from tallyhouse.sources import files

Day = date | np.datetime64 | str

# Reserved load name. It cannot collide with an appended load, whose name may not contain "~".
_COMPACTED = "~compacted"

_ROWS_PER_FILE = 1_000_000
_ROWS_WORTH_A_FILE = 50_000
_MAX_ROWS_PER_TASK = 16_000_000

# IDs repeat throughout a day, and Parquet falls back to plain encoding once its dictionary (1 MB by default) is full.
_FILE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(2**24)}


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the planner knows its size and no Python worker is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType, partitions: str | None = None
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if nothing has been written yet.

    If a ``partitions`` glob is given, other partitions are pruned before their files are listed.
    """
    read_path = f"{path}/{partitions}" if partitions else path
    if not files.count_matches(spark, read_path):
        return create_local_df(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(read_path)


def overwrite_table(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite an entire partitioned table, regardless of the session's partition overwrite mode."""
    files.check_safe_to_overwrite(rows.sparkSession, path, f"{column}=*")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        column
    ).parquet(path)


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**_FILE_OPTIONS)


def _partition_by_day(
    rows: DataFrame, time_col: str, in_place: bool = False, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``day`` and rebalance by it for writing, splitting large days across tasks and coalescing small ones.

    Set ``in_place`` to skip the shuffle if the rows are already clustered by day. Files are sorted by ``id_cols``, if
    any, and then by time. Keeping each ID's rows adjacent makes compression independent of the day's ID cardinality.
    """
    df = rows.withColumn("day", col(time_col).cast("date"))
    return (df if in_place else df.hint("rebalance", "day")).sortWithinPartitions(
        "day", *id_cols, time_col
    )


def _is_clustered_by_day(rows: DataFrame, time_col: str) -> bool:
    """Return whether writing without a shuffle would avoid both small files and oversized tasks."""
    file_sizes_df = rows.groupBy(
        spark_partition_id().alias("task"), col(time_col).cast("date")
    ).count()
    task_sizes_df = file_sizes_df.groupBy("task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    stats = task_sizes_df.agg(
        *sum_columns("files", "rows"), zeroifnull(F.max("rows")).alias("largest")
    ).first()
    return (
        stats.rows >= stats.files * _ROWS_WORTH_A_FILE
        and stats.largest <= _MAX_ROWS_PER_TASK
    )


def _epoch_day(column: str) -> Column:
    """Convert a date or timestamp column to days since the Unix epoch, with 0 for null."""
    return zeroifnull(unix_date(col(column).cast("date")))


def _count_rows_by_day(df: DataFrame) -> Counter[int]:
    """Count rows by the ``_epoch_day`` of the ``day`` column."""
    row_counts = Counter()
    for day, count in (
        df.groupBy("day").count().select(_epoch_day("day"), "count").collect()
    ):
        row_counts[day] += count
    return row_counts


def _balanced_partition_id(
    row_counts: Counter[int], id_cols: Sequence[str], parts: int
) -> Column:
    """Compute a partition ID that splits the rows, ordered by day, into ``parts`` equally sized ranges.

    A hash of ``id_cols`` gives each row's offset within its day, so large days are split evenly and small days share
    a partition.
    """
    days, counts = zip(*sorted(row_counts.items()), strict=True)

    def lookup_by_day(values: Iterable[int]) -> Column:
        return map_from_arrays(lit(list(days)), lit(list(values)))[_epoch_day("day")]

    offset = lookup_by_day(accumulate(counts[:-1], initial=0)) + pmod(
        xxhash64("day", *id_cols), lookup_by_day(counts)
    )
    return call_function("div", offset * parts, lit(row_counts.total())).cast("int")


def distinct_days(timestamps: Iterable[TimestampLike]) -> list[np.datetime64]:
    """Return the sorted, distinct days of the given timestamps."""
    return list(np.unique(to_distinct_hours(timestamps).astype("datetime64[D]")))


def _list_partition_days(spark: SparkSession, pattern: str) -> list[np.datetime64]:
    return [
        np.datetime64(name.partition("=")[2])
        for name in files.matching_names(spark, pattern)
    ]


def _parse_load_dir_name(dir_name: str) -> tuple[int, str]:
    number, _, name = dir_name.removeprefix("load=").partition("_")
    return int(number), name


def _glob_any_of(values: Iterable) -> str:
    """Build a glob that matches any of the values."""
    return "{" + ",".join(sorted(map(str, values))) + "}"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of named loads, each committed atomically and at most once.

    Each load is a ``load=<number>_<name>`` directory, partitioned by the day of ``time_column`` if set. Loads that are
    appended concurrently may share a number, which only affects reads by number. Compaction writes a load that
    supersedes all earlier ones and moves those to ``_retired``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_column: str | None = None

    def load_count(self) -> int:
        """Return the next load's sequence number, or 0 if the table has never been loaded."""
        latest_dir = files.max_matching_name(self.spark, f"{self.path}/load=*")
        return _parse_load_dir_name(latest_dir)[0] + 1 if latest_dir else 0

    def has_load(self, load: str) -> bool:
        """Return whether a load with this name has been committed. Empty loads are never committed."""
        return (
            files.count_matches(self.spark, f"{self._home_of(load)}/load=*_{load}") > 0
        )

    def days(self, load: str | None = None) -> list[np.datetime64]:
        """List the sorted day partitions of one load, or of all loads by default, without reading any data."""
        load_glob = (
            f"{self._home_of(load)}/load=*_{load}" if load else f"{self.path}/load=*"
        )
        return _list_partition_days(self.spark, f"{load_glob}/day=*")

    def append(self, rows: DataFrame, load: str) -> None:
        """Append ``rows`` as ``load``. This is a no-op if ``rows`` is empty or the load is already committed."""
        if self._is_new(load):
            self._write(rows, load)

    def append_table(self, rows: DataFrame, load: str) -> None:
        """Like ``append``, but skip the shuffle if ``rows`` is clustered by day. It should be cheap to scan twice."""
        if self._is_new(load):
            self._write(
                rows,
                load,
                in_place=bool(self.time_column)
                and _is_clustered_by_day(rows, self.time_column),
            )

    def compact(self) -> None:
        """Compact the table into as few files as its size requires.

        Readers switch to the compacted load as soon as it is committed. Only then are earlier loads retired, and a
        rerun completes that step if it is interrupted. Retired loads are left for their owner to delete.
        """
        if self.load_count() and self._compacted_number() != self.load_count() - 1:
            self._write_compacted()
        compacted_number = self._compacted_number() or 0
        for load_dir in files.matching_names(self.spark, f"{self.path}/load=*"):
            number, name = _parse_load_dir_name(load_dir)
            if number < compacted_number:
                files.publish(
                    self.spark,
                    f"{self.path}/{load_dir}",
                    f"{self.path}/_retired/{name}/{load_dir}",
                )

    def read(
        self, days: Collection[Day] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``days`` or excluding loads ``without`` and ``<without>.<suffix>``."""
        df = self._read(
            self.path, None if days is None else f"load=*/day={_glob_any_of(days)}"
        )
        if compacted_number := self._compacted_number():
            df = df.where(col("load") >= f"{compacted_number:010d}")
        if without:
            df = df.where(~col("load").rlike(rf"_\Q{without}\E(\.[a-z]+)?$"))
        return df.select(*self.schema.names)

    def read_hours(self, hours: Collection[TimestampLike]) -> DataFrame:
        """Read the rows in the given hours, scanning only their day partitions."""
        return self.read(distinct_days(hours)).where(
            within_hours(self.time_column, hours)
        )

    def read_load(self, load: str) -> DataFrame:
        """Read a single load by name."""
        return self._read(self._home_of(load), f"load=*_{load}").select(
            *self.schema.names
        )

    def read_numbered_loads(self, load_numbers: Iterable[int]) -> DataFrame:
        """Read loads by zero-based sequence number, including a ``load`` column that sorts in load order."""
        prefixes = _glob_any_of(f"{number:010d}" for number in load_numbers)
        return self._read(self.path, f"load={prefixes}_*").select(
            *self.schema.names, "load"
        )

    def read_latest_load(self) -> DataFrame:
        """Read the most recently appended load."""
        return self.read_numbered_loads([self.load_count() - 1]).drop("load")

    def highest_in_latest_load(self, column: str) -> int | None:
        """Return the maximum of an integer column in the latest load, using Parquet footer statistics.

        Falls back to scanning the rows only if a row group is all null and therefore has no maximum in the footer.
        """

        def compute_max(spark: SparkSession) -> int | None:
            return (
                replace(self, spark=spark)
                .read_latest_load()
                .agg(F.max(column))
                .first()[0]
            )

        try:
            return compute_max(build_aggregate_pushdown_session(self.spark))
        except Py4JJavaError as error:
            if "No min/max found" not in str(error):
                raise
            return compute_max(self.spark)

    def _is_new(self, load: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9.-]+", load):
            raise ValueError(
                f"A load is named with letters, digits, dots and hyphens, unlike {load!r}."
            )
        return not self.has_load(load)

    def _compacted_number(self) -> int | None:
        load_dir = files.max_matching_name(
            self.spark, f"{self.path}/load=*_{_COMPACTED}"
        )
        return _parse_load_dir_name(load_dir)[0] if load_dir else None

    def _home_of(self, load: str) -> str:
        retired_dir = f"{self.path}/_retired/{load}"
        return (
            retired_dir
            if files.count_matches(self.spark, f"{retired_dir}/load=*")
            else self.path
        )

    def _read(self, folder: str, partitions: str | None) -> DataFrame:
        partition_types = (
            {"load": TEXT, "day": DATE} if self.time_column else {"load": TEXT}
        )
        return read_or_empty(
            self.spark, folder, columns(self.schema, **partition_types), partitions
        )

    @contextmanager
    def _drafting(self, load: str) -> Iterator[str]:
        """Yield a hidden staging path and commit it as ``load`` on exit, if any rows were written to it."""
        load_dir = f"load={self.load_count():010d}_{load}"
        with files.scratch_folder(self.spark, self.path) as staging_dir:
            yield f"{staging_dir}/{load_dir}"
            if files.exists(self.spark, f"{staging_dir}/{load_dir}"):
                files.publish(
                    self.spark, f"{staging_dir}/{load_dir}", f"{self.path}/{load_dir}"
                )

    def _fill(self, staging_dir: str, rows: DataFrame, in_place: bool = False) -> None:
        rows = rows.select(*self.schema.names)
        partition_cols = ["load"]
        if self.time_column:
            rows = _partition_by_day(rows, self.time_column, in_place)
            partition_cols = ["load", "day"]
        parent_dir, _, load_id = staging_dir.rpartition("/load=")
        _writer(rows.withColumn("load", lit(load_id))).mode("append").partitionBy(
            *partition_cols
        ).parquet(parent_dir)

    def _write(self, rows: DataFrame, load: str, in_place: bool = False) -> None:
        with self._drafting(load) as staging_dir:
            self._fill(staging_dir, rows, in_place)

    def _write_compacted(self) -> None:
        """Write the compacted load. Large days are coalesced on read; only small days are shuffled, in one job."""
        if not self.time_column:
            self._write(self.read(), _COMPACTED)
            return
        day_expr = col(self.time_column).cast("date")
        large_days_df = (
            self.read()
            .groupBy(day_expr.alias("day"))
            .count()
            .where(col("count") >= _ROWS_WORTH_A_FILE)
        )
        large_day_counts = dict(
            large_days_df.dropna().selectExpr("string(day)", "count").collect()
        )
        with self._drafting(_COMPACTED) as staging_dir:

            def compact_day(day: str) -> None:
                coalesced_df = self.read([day]).coalesce(
                    math.ceil(large_day_counts[day] / _ROWS_PER_FILE)
                )
                _writer(coalesced_df.sortWithinPartitions(self.time_column)).parquet(
                    f"{staging_dir}/day={day}"
                )

            is_large_day = day_expr.isin(
                [lit(day).cast("date") for day in large_day_counts]
            )
            self._fill(
                staging_dir, self.read().where(day_expr.isNull() | ~is_large_day)
            )
            for days in batched(
                large_day_counts, self.spark.sparkContext.defaultParallelism
            ):
                run_concurrently(
                    self.spark, *[partial(compact_day, day) for day in days]
                )


@dataclass(frozen=True)
class DayTable:
    """A table that is unique on ``key`` and partitioned by the day of the first key column, its time column.

    Updates read and rewrite only the affected partitions. Replacing a partition is not atomic, so new partitions are
    fully staged under ``_pending`` first. If the writer fails after that, readers use the staged partitions and the
    next write completes the swap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def time_column(self) -> str:
        return self.key[0]

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending"

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``days``."""
        df = self._read(self.path, days)
        if pending_days := _list_partition_days(self.spark, f"{self._pending}/*/day=*"):
            unchanged_df = df.where(
                ~col("day").cast("string").isin(list(map(str, pending_days)))
            )
            df = unchanged_df.unionByName(self._read(f"{self._pending}/rows", days))
        return df.drop("day")

    def read_hours(self, hours: Collection[TimestampLike]) -> DataFrame:
        """Read the rows in the given hours, scanning only their day partitions."""
        return self.read(distinct_days(hours)).where(
            within_hours(self.time_column, hours)
        )

    def days_touched_by(self, rows: DataFrame) -> list[np.datetime64]:
        """Return the distinct days present in ``rows``."""
        return distinct_days(distinct_hours(rows, self.time_column))

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Existing data stays readable until the new data is fully computed."""
        self._finish_interrupted_change()
        self._replace(rows, _list_partition_days(self.spark, f"{self.path}/day=*"))

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the day partitions present in ``rows``, which must not be derived from this table."""
        self._finish_interrupted_change()
        self._replace(rows, [])

    def revise_days(
        self, days: Collection[Day], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given days by applying ``transform`` to their rows. The result must stay within those days."""
        self._finish_interrupted_change()
        if days:
            self._replace(transform(self.read(days)), days)

    def revise_hours(
        self,
        hours: Collection[TimestampLike],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given hours by applying ``transform`` to their rows. All other hours are unchanged."""
        in_hours = within_hours(self.time_column, hours)
        self.revise_days(
            distinct_days(hours),
            lambda rows: rows.where(~in_hours).unionByName(
                transform(rows.where(in_hours))
            ),
        )

    def replace_hours(self, rows: DataFrame, hours: Collection[TimestampLike]) -> None:
        """Overwrite the given hours with ``rows``, which must not be derived from this table."""
        self.revise_hours(hours, lambda _: rows.select(*self.schema.names))

    def add(self, delta_df: DataFrame, days: Collection[Day]) -> None:
        """Increment the stored measures by ``delta_df``, which must be unique on the key and fall within ``days``.

        The aggregation and the write share one shuffle. Its partitioning is derived from Parquet footer row counts,
        so existing rows are scanned only once. ``delta_df`` is read twice and should be cached.
        """
        self._finish_interrupted_change()
        if not days:
            return
        day_expr = col(self.time_column).cast("date")
        pushdown_df = replace(
            self, spark=build_aggregate_pushdown_session(self.spark)
        )._read(self.path, days)
        if row_counts := _count_rows_by_day(pushdown_df) + _count_rows_by_day(
            delta_df.withColumn("day", day_expr)
        ):
            num_partitions = compute_num_partitions(
                self.spark, row_counts.total(), _ROWS_PER_FILE, _ROWS_WORTH_A_FILE
            )
            union_df = union_by_name(
                [self.read(days), delta_df.select(*self.schema.names)]
            ).withColumn("day", day_expr)
            balanced_df = union_df.withColumn(
                "part", _balanced_partition_id(row_counts, self.key[1:], num_partitions)
            ).repartitionById(num_partitions, "part")
            measures = sum_columns(
                *[name for name in self.schema.names if name not in self.key]
            )
            self._replace(
                balanced_df.groupBy("part", *self.key).agg(*measures),
                days,
                in_place=True,
            )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique on the key.

        Returns their keys with an ``outcome`` of 'inserted', or 'updated' once per replaced row. Keys containing a null
        never match. A single shuffle of existing and incoming rows produces both the new partitions and the outcomes.
        """
        key_cols = list(self.key)
        incoming_df = materialize(rows.select(*self.schema.names))
        days = self.days_touched_by(incoming_df)
        is_stored = col("is_stored")
        union_df = union_by_name(
            [self.read(days).withColumn("is_stored", lit(True)), incoming_df]
        ).fillna({"is_stored": False})
        is_replaceable = reduce(and_, [isnotnull(name) for name in key_cols], is_stored)
        window = Window.partitionBy(*key_cols)
        flagged_df = union_df.withColumns(
            {
                "replaced": count_if(is_replaceable).over(window),
                "has_incoming": bool_or(~is_stored).over(window),
            }
        )
        merged_df = materialize(
            flagged_df.where(~(is_replaceable & col("has_incoming"))).drop(
                "has_incoming"
            )
        )
        self.revise_days(days, lambda _: merged_df)
        outcomes = expr(
            "if(replaced > 0, array_repeat('updated', int(replaced)), array('inserted'))"
        )
        return merged_df.where(~is_stored).select(
            *key_cols, explode(outcomes).alias("outcome")
        )

    def _read(self, folder: str, days: Collection[Day] | None = None) -> DataFrame:
        partition_glob = None if days is None else f"day={_glob_any_of(days)}"
        return read_or_empty(
            self.spark, folder, columns(self.schema, day=DATE), partition_glob
        )

    def _replace(
        self, rows: DataFrame, days: Collection[Day], in_place: bool = False
    ) -> None:
        """Overwrite the day partitions present in ``rows`` and truncate any others listed in ``days``."""
        is_new = not files.exists(self.spark, self.path)
        with files.scratch_folder(
            self.spark, self.path.rpartition("/")[0] if is_new else self.path
        ) as staging_dir:
            change_dir = f"{staging_dir}/change"
            output_df = _partition_by_day(
                rows.select(*self.schema.names),
                self.time_column,
                in_place,
                self.key[1:],
            )
            _writer(output_df).partitionBy("day").parquet(f"{change_dir}/rows")
            if is_new:
                files.publish(self.spark, f"{change_dir}/rows", self.path)
                return
            existing_dirs = files.matching_names(
                self.spark, f"{self.path}/day={_glob_any_of(days)}"
            )
            for day_dir in set(existing_dirs) - set(
                files.matching_names(self.spark, f"{change_dir}/rows/day=*")
            ):
                files.write_new_file(self.spark, f"{change_dir}/emptied/{day_dir}", b"")
            files.publish(self.spark, change_dir, self._pending)
            self._swap_in_pending_days(afterwards=change_dir)

    def _finish_interrupted_change(self) -> None:
        """Complete an interrupted swap. Another run wrote the pending files, so they are retired, not deleted."""
        if files.exists(self.spark, self._pending):
            self._swap_in_pending_days(
                afterwards=f"{self.path}/_retired/{uuid.uuid4().hex}"
            )

    def _swap_in_pending_days(self, afterwards: str) -> None:
        """Idempotently copy the pending partitions over the table's, and only then move them to ``afterwards``."""
        pending_df = self._read(f"{self._pending}/rows").sortWithinPartitions(
            "day", *self.key[1:], self.time_column
        )
        writer = (
            _writer(pending_df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("day").parquet(self.path)
        for day_dir in files.matching_names(
            self.spark, f"{self._pending}/emptied/day=*"
        ):
            create_local_df(self.spark, self.schema).write.mode("overwrite").parquet(
                f"{self.path}/{day_dir}"
            )
        files.publish(self.spark, self._pending, afterwards)
