"""Stage incoming CSV files as typed tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tallyhouse.functions.columns import union_by_name
from tallyhouse.operators.ratings import has_null, get_latest_ratings
from tallyhouse.operators.tag_pairs import PAIR_KEY
from tallyhouse.schemas import MOVIE_RATINGS, TEXT, columns
from tallyhouse.session import cached, materialize, run_concurrently
from tallyhouse.sources.changelog import ChangeLog
from tallyhouse.sources.csv_files import RATINGS_CSV, TAGS_CSV, CsvLayout, csv_scan
from tallyhouse.sources.tables import AppendTable, overwrite_table


@dataclass(frozen=True)
class StagedDataset:
    """Typed ``ratings`` and ``tags`` tables in one folder, each partitioned into ``status=good`` and ``status=damaged``."""

    spark: SparkSession
    folder: str

    def _records(self, layout: CsvLayout) -> DataFrame:
        schema = columns(layout.schema, bad_line=TEXT, status=TEXT)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{layout.name}")

    def table(self, layout: CsvLayout) -> DataFrame:
        """Return the valid rows of the ratings or tags table."""
        return (
            self._records(layout).filter("status = 'good'").select(*layout.schema.names)
        )

    def all_records(self) -> DataFrame:
        """Return the valid and malformed records of both tables, with a ``source`` column."""
        dfs = [
            self._records(layout).withColumn("source", lit(layout.name))
            for layout in (RATINGS_CSV, TAGS_CSV)
        ]
        timestamp = coalesce("rating_ts", "tag_ts").alias("ts")
        return union_by_name(dfs).select(
            "source", "user_id", "movie_id", "rating", "tag", timestamp, "bad_line"
        )


def stage_dataset(spark: SparkSession, source: str, target: str) -> StagedDataset:
    """Overwrite the tables under ``target`` with the ``ratings*.csv`` and ``tags*.csv`` files under ``source``.

    Each line is parsed once, and the same write puts malformed records in their own partition. If either input is
    missing or a file's columns are out of order, the job fails before overwriting anything.
    """
    layouts = RATINGS_CSV, TAGS_CSV
    scans = run_concurrently(
        spark,
        *[
            partial(csv_scan, spark, f"{source}/{layout.name}*.csv", layout)
            for layout in layouts
        ],
    )
    status = expr("if(bad_line IS NULL, 'good', 'damaged')")
    writes = [
        partial(
            overwrite_table,
            records.withColumn("status", status),
            f"{target}/{layout.name}",
            "status",
        )
        for layout, records in zip(layouts, scans, strict=True)
    ]
    run_concurrently(spark, *writes)
    return StagedDataset(spark, target)


class RatingStore:
    """Stores the latest complete rating for each user and movie, and quarantines incomplete records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._ratings = ChangeLog(
            spark, f"{folder}/ratings", columns(MOVIE_RATINGS, origin=TEXT), PAIR_KEY
        )
        self.set_aside = AppendTable(
            spark, f"{folder}/set_aside", columns(MOVIE_RATINGS, bad_line=TEXT)
        )

    def read(self) -> DataFrame:
        """Return one row per user and movie, with the rating's ``origin``."""
        return self._ratings.read()

    def merge(
        self, records: DataFrame, load_id: str, origin: str = "delivered"
    ) -> None:
        """Idempotently upsert ratings or parsed CSV records, deduplicating with ``get_latest_ratings``.

        Only stored rows matching an incoming key are re-aggregated, and only the latest rating per key is written.
        """
        records = records.to(self.set_aside.schema)
        is_incomplete = has_null(records.drop("bad_line"))
        incoming, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                get_latest_ratings(
                    records.filter(~is_incomplete).withColumn("origin", lit(origin))
                )
            ),
            lambda: self.set_aside.append(records.filter(is_incomplete), load_id),
        )
        existing = self.read().join(incoming, PAIR_KEY, "left_semi")
        self._ratings.upsert(
            get_latest_ratings(existing.unionByName(incoming)), load_id
        )


def merge_rating_delivery(store: RatingStore, path: str, load_id: str) -> None:
    """Merge the ratings CSV file, folder or glob at ``path`` into the store."""
    with cached(csv_scan(store.spark, path, RATINGS_CSV)) as records:
        store.merge(records, load_id)
