"""Load arbitrary CSV files into typed tables using schema inference."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import union_by_name
from tallyhouse.schemas import DOUBLE, LONG, TEXT, columns
from tallyhouse.session import default_settings, materialize, run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.headed_csv import HeadedCsv
from tallyhouse.sources.tables import create_local_df

# Headers may contain column names that differ only in case.
_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}
_VALUE_TYPES = {"bigint_value": LONG, "double_value": DOUBLE, "string_value": TEXT}
_VALUES_SCHEMA = columns(
    source=TEXT, column_name=TEXT, inferred_type=TEXT, **_VALUE_TYPES
)


@dataclass(frozen=True)
class LoadedSources:
    """CSV load output: a ``<target>/<source>/records`` table per source, with rejects in a sibling ``quarantine``."""

    spark: SparkSession
    target: str
    schemas: dict[str, StructType]

    def table(self, source: str) -> DataFrame:
        """Read a source's records with its inferred schema."""
        return self.spark.read.schema(self.schemas[source]).parquet(
            f"{self.target}/{source}/records"
        )

    def quarantine(self, source: str) -> DataFrame:
        """Read a source's quarantined lines: malformed lines and lines from rejected files."""
        return self.spark.read.parquet(f"{self.target}/{source}/quarantine")

    def value_counts(self) -> DataFrame:
        """Count ``records`` per source, column and value. Each value is returned in the column matching its type."""
        with default_settings(self.spark, _CASE_SENSITIVE_CONF):
            unpivoted_dfs = [
                self._values(source)
                for source, schema in self.schemas.items()
                if schema
            ]
            values_df = union_by_name(
                [create_local_df(self.spark, _VALUES_SCHEMA), *unpivoted_dfs]
            )
            return materialize(
                values_df.groupBy(*_VALUES_SCHEMA.names).agg(
                    count("*").alias("records")
                )
            )

    def _values(self, source: str) -> DataFrame:
        schema, structs = self.schemas[source], []
        df = self.table(source).toDF(*map(str, range(len(schema))))
        for index, field in enumerate(schema):
            metadata_cols = map(
                lit, (source, field.name, field.dataType.simpleString())
            )
            value_cols = [
                df[index] if dtype == field.dataType else lit(None)
                for dtype in _VALUE_TYPES.values()
            ]
            structs.append(struct(*metadata_cols, *value_cols).cast(_VALUES_SCHEMA))
        return df.select(inline(array(*structs)))


def _replace(df: DataFrame, folder: str) -> None:
    files.check_safe_to_overwrite(df.sparkSession, folder, "part-*.parquet")
    df.write.mode("overwrite").parquet(folder)


def _load_source(spark: SparkSession, path: str, folder: str) -> StructType:
    parsed_csv = HeadedCsv.read(spark, path)
    # Parquet requires at least one column, so write an empty placeholder table if no header could be parsed.
    _replace(
        parsed_csv.records() if parsed_csv.schema else parsed_csv.set_aside().limit(0),
        f"{folder}/records",
    )
    _replace(parsed_csv.set_aside(), f"{folder}/quarantine")
    return parsed_csv.schema


def load_csv_by_header(spark: SparkSession, folder: str, target: str) -> LoadedSources:
    """Parse the ``*.csv`` files in ``folder`` with ``HeadedCsv`` and overwrite the tables under ``target``.

    Files are grouped into sources by filename prefix, so ``ratings.csv`` and ``ratings-2.csv`` load into one table.
    """
    patterns = defaultdict(list)
    for name in files.matching_names(spark, f"{folder}/[!_.]*.csv"):
        prefix_match = re.match(r"[^\W\d_]+(?:_[^\W\d_]+)*", name)
        patterns[prefix_match[0] if prefix_match else "unnamed"].append(
            re.sub(r"[][*?{},\\]", r"\\\g<0>", name)
        )
    if not patterns:
        raise FileNotFoundError(f"There are no CSV files in {folder}.")
    paths = {
        source: f"{folder}/{{{','.join(names)}}}" for source, names in patterns.items()
    }
    with default_settings(spark, _CASE_SENSITIVE_CONF):
        load_tasks = [
            partial(_load_source, spark, path, f"{target}/{source}")
            for source, path in paths.items()
        ]
        return LoadedSources(
            spark,
            target,
            dict(zip(paths, run_concurrently(spark, *load_tasks), strict=True)),
        )
