"""Build training examples for the tag models from the output of ``count_labelled_tags``.

A squared-error model needs only three sufficient statistics per distinct tag: the row count, the sum of ratings and
the sum of squared ratings. Everything downstream of ``tag_examples`` uses this much smaller aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, stack, when, xxhash64

from tallyhouse.functions.columns import sum_columns
from tallyhouse.functions.text import is_blank
from tallyhouse.session import get_shuffle_partitions

# Holdout settings: the test fraction, the split seed, and the minimum row counts with non-empty and non-blank tags.
TEST_SHARE = 0.3
SEED = 42
MIN_NONEMPTY_ROWS = 100
MIN_NONBLANK_ROWS = 50

_COPIES_PER_CHUNK = 10_000


def tag_examples(labelled: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``copies``, ``rating_sum`` and ``rating_squares`` by ``group_cols`` and tag."""
    return labelled.groupBy(*group_cols, "tag").agg(
        F.sum("copies").alias("copies"),
        expr("sum(copies * rating) AS rating_sum"),
        expr("sum(copies * rating * rating) AS rating_squares"),
    )


def drop_blank_tags(df: DataFrame) -> DataFrame:
    """Keep only rows whose tag contains a non-whitespace character."""
    return df.filter(~is_blank(col("tag")))


def check_training_data(
    labelled: DataFrame,
    min_rows: int = MIN_NONEMPTY_ROWS,
    min_tags: int = MIN_NONBLANK_ROWS,
) -> DataFrame:
    """Return one row with ``status`` 'ok' if there is enough training data, else 'too_few_rows' or 'too_few_tags'."""
    tag, copies = col("tag"), col("copies")
    status = (
        when(col("nonempty_rows") < min_rows, "too_few_rows")
        .when(col("nonblank_rows") < min_tags, "too_few_tags")
        .otherwise("ok")
    )
    counts = labelled.withColumns(
        {
            "nonempty_rows": when(tag != "", copies),
            "nonblank_rows": when(~is_blank(tag), copies),
        }
    )
    return counts.agg(*sum_columns("nonempty_rows", "nonblank_rows")).withColumn(
        "status", status
    )


def split_copies(
    labelled: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Split each row's ``copies`` between 'train' and 'test', recording the split in ``side``.

    The split is hash-based, so it is independent of row order, partitioning and task retries. A row with one copy
    goes to the test set with probability ``test_fraction``. Duplicates are split in that proportion, so a heavily
    duplicated row cannot skew the split.
    """
    scale = 2**32
    uniform = (
        pmod(xxhash64(lit(seed), "user_id", "movie_id", "rating", "tag"), lit(scale))
        / scale
    )
    test_copies = floor(col("copies") * test_fraction + uniform)
    splits = stack(
        lit(2), lit("test"), test_copies, lit("train"), col("copies") - test_copies
    )
    return labelled.select(
        "user_id", "movie_id", "rating", "tag", splits.alias("side", "copies")
    ).filter("copies > 0")


def train_test_split(
    labelled: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with non-blank tags, exploded to one row per copy, with their split in ``side``.

    Heavily duplicated rows are exploded in chunks to spread the work across tasks.
    """
    chunks = split_copies(drop_blank_tags(labelled), test_fraction, seed).withColumn(
        "done", expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK}))")
    )
    return (
        chunks.repartition(
            get_shuffle_partitions(labelled.sparkSession),
            "user_id",
            "movie_id",
            "tag",
            "done",
        )
        .withColumn(
            "copy",
            expr(f"explode(sequence(1, least(copies - done, {_COPIES_PER_CHUNK})))"),
        )
        .drop("copies", "done", "copy")
    )
