"""Readers and writers for UTF-8 text files: lines, reports and word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    monotonically_increasing_id,
    substring_index,
    when,
)

from tallyhouse.session import get_run_dir
from tallyhouse.sources import files

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROW_IDS_PER_PARTITION = 2**33


def _read_text_files(spark: SparkSession, path: str) -> DataFrame:
    if not files.count_matches(spark, path):
        raise FileNotFoundError(f"There is no input at {path}.")
    return spark.read.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as one ``line_text`` row per line. Raise if nothing matches ``path``."""
    return _read_text_files(spark, path).toDF("line_text")


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add each line's ``file``, input ``split`` and sort key within the split (``place``)."""
    return _read_text_files(spark, path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )


def text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new files in ``folder`` as one ``line_text`` row per line."""
    return files.follow_files(spark, files_per_batch).text(folder).toDF("line_text")


def write_lines(
    lines_df: DataFrame, folder: str, mode: str = "append", header: str | None = None
) -> None:
    """Write ``line_text`` without quoting or escaping, one file per partition, each with the optional ``header``.

    Readers strip a leading byte order mark (BOM), so an extra one is prepended if the first line starts with a BOM.
    """
    line = col("line_text")
    is_first_line = monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    extra_bom = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    prefix = when(is_first_line, f"{header}\n") if header else extra_bom
    lines_df.select(concat(prefix.otherwise(""), line)).write.mode(mode).text(folder)


def write_report(lines_df: DataFrame, path: str) -> None:
    """Write a small report's ``line_text`` to a single file at ``path``, ordered by ``position``.

    An existing report is replaced only after the new one has been fully computed.
    """
    spark = lines_df.sparkSession
    with files.scratch_folder(spark, get_run_dir(spark)) as staging_dir:
        write_lines(
            lines_df.repartition(1).sortWithinPartitions("position"), staging_dir
        )
        (part_file,) = files.matching_names(spark, f"{staging_dir}/part-*")
        files.copy_file(spark, f"{staging_dir}/{part_file}", path)


def format_word_counts(df: DataFrame) -> DataFrame:
    """Format each word and its count as tab-separated ``line_text``, with the word as the ``position`` sort key."""
    return df.select(
        col("word").alias("position"),
        concat_ws("\t", "word", "occurrences").alias("line_text"),
    )


def write_word_counts(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with word counts, sorted by code point across the part files in file name order."""
    files.check_safe_to_overwrite(df.sparkSession, folder, "part-*.txt")
    write_lines(format_word_counts(df.orderBy("word")), folder, "overwrite")


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the word counts written to ``folder`` by ``write_word_counts``."""
    return read_lines(spark, folder).select(
        substring_index("line_text", "\t", 1).alias("word"),
        substring_index("line_text", "\t", -1).cast("long").alias("occurrences"),
    )
