"""Top-k and order statistics that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, row_number, when


def preceding_rows_window(group_cols: Sequence[str], order: str) -> WindowSpec:
    """Return a window over all rows in the group that precede the current row."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    For ``k`` up to 1,000, Spark applies the group limit in each task before the shuffle, so group size does not matter.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_k_overall(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based rank in ``place``. Only each task's top ``k`` rows are merged."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )


def weighted_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bucket: Column,
    weight: Column,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute exact weighted percentiles per group: the smallest value whose cumulative weight reaches ``pct`` percent.

    ``bucket`` must be a coarse, non-decreasing function of ``value_col``. The first pass sums weights per bucket
    to find the one containing the percentile. The second sorts only the distinct values in that bucket.
    """
    weighted = df.select(
        *group_cols, value_col, bucket.alias("band"), weight.alias("weight")
    )
    total_weight = F.sum("weight").alias("weight")
    preceding_window = preceding_rows_window(group_cols, "band")
    frames = {
        "below": preceding_window,
        "through": preceding_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "total": preceding_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    target_buckets = (
        weighted.groupBy(*group_cols, "band")
        .agg(total_weight)
        .withColumns(
            {
                name: coalesce(F.sum("weight").over(frame), lit(0))
                for name, frame in frames.items()
            }
        )
        .drop("weight")
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter("below * 100 < total * pct AND total * pct <= through * 100")
    )
    value_window = Window.partitionBy(*group_cols, "pct").orderBy(value_col)
    reaches_percentile = (
        col("below") + F.sum("weight").over(value_window)
    ) * 100 >= col("total") * col("pct")
    return (
        weighted.join(target_buckets, [*group_cols, "band"])
        .groupBy(*group_cols, "pct", "below", "total", value_col)
        .agg(total_weight)
        .withColumn("reached", reaches_percentile)
        .groupBy(*group_cols, "pct")
        # Floating-point error can leave the second sum just below the threshold; fall back to the bucket's maximum.
        .agg(
            coalesce(
                F.min(when(col("reached"), col(value_col))), F.max(value_col)
            ).alias(value_col)
        )
    )
