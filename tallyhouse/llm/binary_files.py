"""Binary file I/O using Spark's built-in writer and reader, so any Hadoop file system works and retries are safe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, raise_error, substring, when

from tallyhouse.sources.files import matching_names, publish


def write_chunks(
    chunks: DataFrame, path: str, suffix: str, terminator: str, chunks_per_file: int
) -> None:
    """Concatenate each partition's binary ``chunk`` values into files named ``*<suffix>`` in a new folder.

    The text writer passes bytes through unchanged and appends a line separator. Every chunk must end with the ASCII
    string ``terminator``, which is stripped and used as that separator, so the files contain exactly the chunks.
    """
    chunk = col("chunk")
    body_length = length("chunk") - len(terminator)
    has_terminator = substring(chunk, -len(terminator), len(terminator)) == lit(
        terminator.encode("ascii")
    )
    body = when(has_terminator, substring(chunk, lit(1), body_length)).otherwise(
        raise_error("A chunk lacks its ending.")
    )
    chunks.select(body.cast("string")).write.options(
        lineSep=terminator, maxRecordsPerFile=chunks_per_file
    ).text(path)
    for name in matching_names(chunks.sparkSession, f"{path}/part-*.txt"):
        publish(
            chunks.sparkSession,
            f"{path}/{name}",
            f"{path}/{name.removesuffix('.txt')}{suffix}",
        )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``content`` of every non-empty file at ``path``. Each task holds one file in memory at a time."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("content")
    )
