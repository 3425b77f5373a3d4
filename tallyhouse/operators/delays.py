"""Compute delay statistics over all rating-tag pairs without enumerating the pairs of skewed join keys."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    batch_slices,
)
from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.operators.cells import CELL_KEY, assign_join_cells
from tallyhouse.operators.ranking import preceding_rows_window
from tallyhouse.operators.tag_pairs import (
    PAIR_KEY,
    select_non_null_values,
    prefilter_ratings,
)
from tallyhouse.schemas import INT, LONG, columns
from tallyhouse.session import materialize
from tallyhouse.sources.tables import create_local_df
from tallyhouse.workers import map_partitions

DELAY_PERCENTS = (25, 50, 75, 90, 99)
TIMES_PER_CELL = 100_000

_MAX_DELAY = 2**63 - 1
_THRESHOLDS_PER_PERCENTILE = 128
_PAIRS_PER_BATCH = 1_000_000


def _merge_spans(spans: DataFrame, group_cols: Sequence[str], order: str) -> DataFrame:
    """Merge consecutive time spans within each group, adding the delays of pairs that cross span boundaries.

    Each span holds its rating and tag counts and their timestamp sums. Its tags follow all ratings in earlier
    spans, so their total delay is a difference of two products. The same applies to its ratings and earlier tags.
    """
    preceding_window = preceding_rows_window(group_cols, order)
    delay = col("delay")
    for later, earlier in (("tag", "rating"), ("rating", "tag")):
        end_time_sum = col(f"{later}_seconds") * F.sum(f"timed_{earlier}s").over(
            preceding_window
        )
        start_time_sum = col(f"timed_{later}s") * F.sum(f"{earlier}_seconds").over(
            preceding_window
        )
        delay += coalesce(end_time_sum - start_time_sum, lit(0.0))
    sum_exprs = sum_columns(
        "ratings",
        "tags",
        "timed_ratings",
        "timed_tags",
        "rating_seconds",
        "tag_seconds",
        "delay",
    )
    return spans.withColumn("delay", delay).groupBy(*group_cols).agg(*sum_exprs)


def mean_tag_delay(
    ratings: DataFrame, tags: DataFrame, seconds_per_span: int = 2**20
) -> DataFrame:
    """Return one row with the pair count, the count with both timestamps, and their mean absolute delay (0.0 if none).

    Delays are summed along each key's timeline in two stages, within time spans and then across them, so the
    work stays linear and distributed even if one user has rated and tagged one movie millions of times.
    """
    events = union_by_name(
        [
            prefilter_ratings(ratings, tags).selectExpr(
                *PAIR_KEY, "rating_ts AS second", "1 AS ratings"
            ),
            tags.selectExpr(*PAIR_KEY, "tag_ts AS second", "1 AS tags"),
        ]
    )
    totals_per_second = (
        events.dropna(subset=PAIR_KEY)
        .groupBy(*PAIR_KEY, "second")
        .agg(*sum_columns("ratings", "tags"))
        .selectExpr(
            "*",
            f"second div {seconds_per_span} AS span",
            "if(second IS NULL, 0, ratings) AS timed_ratings",
            "if(second IS NULL, 0, tags) AS timed_tags",
            "double(second) * ratings AS rating_seconds",
            "double(second) * tags AS tag_seconds",
            "double(0) AS delay",
        )
    )
    totals_per_key = _merge_spans(
        _merge_spans(totals_per_second, [*PAIR_KEY, "span"], "second"), PAIR_KEY, "span"
    )
    return (
        totals_per_key.selectExpr(
            "ratings * tags AS pairs",
            "timed_ratings * timed_tags AS timed_pairs",
            "delay",
        )
        .agg(*sum_columns("pairs", "timed_pairs", "delay"))
        .selectExpr(
            "pairs",
            "timed_pairs",
            "coalesce(try_divide(delay, timed_pairs), 0) AS mean_delay_seconds",
        )
    )


def _build_timelines(
    ratings: DataFrame, tags: DataFrame, times_per_cell: int
) -> DataFrame:
    """Build rows of sorted ``rated`` and ``tagged`` timestamps with their counts. Each pair falls in exactly one row."""

    def count_timestamps(df: DataFrame, ts_col: str) -> DataFrame:
        counts = (
            select_non_null_values(df, ts_col)
            .groupBy(*PAIR_KEY, ts_col)
            .agg(F.count("*").alias("copies"))
        )
        join_key = struct(*PAIR_KEY).alias("group")
        return materialize(
            counts.select(
                join_key, col(ts_col).alias("node"), "copies", lit(1).alias("weight")
            )
        )

    cells = assign_join_cells(
        count_timestamps(tags, "tag_ts"),
        count_timestamps(prefilter_ratings(ratings, tags), "rating_ts"),
        times_per_cell,
    )
    side_filters = {"rated": ~col("is_query"), "tagged": col("is_query")}
    timeline_exprs = [
        sort_array(collect_list(when(condition, struct("node", "copies"))))
        for condition in side_filters.values()
    ]
    return materialize(
        cells.groupBy(*CELL_KEY)
        .agg(*timeline_exprs)
        .drop(*CELL_KEY)
        .toDF(*side_filters)
    )


def _unpack_timelines(timelines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return timestamps, their counts and row offsets. Timestamps are shifted to unsigned so differences cannot overflow."""
    entries = timelines.flatten()
    timestamps = entries.field("node").to_numpy().view(np.uint64) ^ np.uint64(2**63)
    return (
        timestamps,
        entries.field("copies").to_numpy(),
        lengths_to_offsets(timelines.value_lengths().to_numpy()),
    )


def _count_pairs_by_bucket(
    batches: Iterator[pa.RecordBatch], trials: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Build a histogram of pair delays, using the ascending thresholds in ``trials`` as inclusive upper bounds.

    For each tag, binary-search the longer list for the values of the shorter: look up its delays in the thresholds,
    or the thresholds in its ratings' timeline and cumulative counts. The cost per tag is therefore bounded by the
    number of thresholds, regardless of how many ratings it matches.
    """
    pair_counts = np.zeros(len(trials), np.int64)
    for batch in batches:
        (rating_ts, rating_counts, rating_offsets), (
            tag_ts,
            tag_counts,
            tag_offsets,
        ) = _unpack_timelines(batch["rated"]), _unpack_timelines(batch["tagged"])
        tag_rows = parent_indices(np.diff(tag_offsets))
        is_large_row = np.diff(rating_offsets) > len(trials)
        ratings_per_tag = np.where(is_large_row, 0, np.diff(rating_offsets))[tag_rows]
        for tag_slice in batch_slices(ratings_per_tag, _PAIRS_PER_BATCH):
            tag_idx = tag_slice.start + parent_indices(ratings_per_tag[tag_slice])
            rating_idx = concat_ranges(
                rating_offsets[tag_rows[tag_slice]], ratings_per_tag[tag_slice]
            )
            delays = np.maximum(tag_ts[tag_idx], rating_ts[rating_idx]) - np.minimum(
                tag_ts[tag_idx], rating_ts[rating_idx]
            )
            np.add.at(
                pair_counts,
                np.searchsorted(trials[:-1], delays),
                tag_counts[tag_idx] * rating_counts[rating_idx],
            )
        for row_idx in np.flatnonzero(is_large_row):
            row_rating_slice = slice(*rating_offsets[row_idx : row_idx + 2])
            row_tag_slice = slice(*tag_offsets[row_idx : row_idx + 2])
            row_rating_ts = rating_ts[row_rating_slice]
            cumulative_ratings = lengths_to_offsets(rating_counts[row_rating_slice])
            row_tag_ts = tag_ts[row_tag_slice]
            cumulative_pairs = [0]
            for threshold in trials[:-1]:
                start = np.searchsorted(
                    row_rating_ts, row_tag_ts - np.minimum(row_tag_ts, threshold)
                )
                end = np.searchsorted(
                    row_rating_ts,
                    row_tag_ts + np.minimum(~row_tag_ts, threshold),
                    side="right",
                )
                cumulative_pairs.append(
                    (cumulative_ratings[end] - cumulative_ratings[start])
                    @ tag_counts[row_tag_slice]
                )
            pair_counts += np.diff(
                [
                    *cumulative_pairs,
                    cumulative_ratings[-1] * tag_counts[row_tag_slice].sum(),
                ]
            )
    yield pa.record_batch({"trial": trials.astype(np.int64), "pairs": pair_counts})


def _count_cumulative_pairs(timelines: DataFrame, delays: set[int]) -> dict[int, int]:
    """Map each delay threshold to the number of pairs at or below it, and ``_MAX_DELAY`` to the total pair count."""
    thresholds = sorted(delays | {_MAX_DELAY})
    count_pairs = partial(
        _count_pairs_by_bucket, trials=np.array(thresholds, np.uint64)
    )
    histogram = (
        map_partitions(timelines, count_pairs, "trial long, pairs long")
        .groupBy("trial")
        .sum("pairs")
    )
    bucket_counts = Counter(dict(histogram.collect()))
    return dict(
        zip(
            thresholds,
            accumulate(bucket_counts[threshold] for threshold in thresholds),
            strict=True,
        )
    )


def tag_delay_percentiles(
    ratings: DataFrame,
    tags: DataFrame,
    percents: Sequence[int] = DELAY_PERCENTS,
    times_per_cell: int = TIMES_PER_CELL,
) -> DataFrame:
    """Return the pair count and the exact nearest-rank percentile of the rating-tag delay for each ``pct``.

    Each pass counts the pairs at or below a set of thresholds, narrowing each percentile's search range by a factor
    of over 100. Pairs are never materialized or shuffled. Delays that overflow int64 are clamped to its maximum.
    """
    timelines = _build_timelines(ratings, tags, times_per_cell)
    cumulative_pairs = _count_cumulative_pairs(
        timelines, {int(2 ** (step / 8)) - 1 for step in range(8 * 63)}
    )
    total_pairs = cumulative_pairs[_MAX_DELAY]
    while True:
        upper_bounds = [
            min(
                delay
                for delay, count in cumulative_pairs.items()
                if 100 * count >= pct * total_pairs
            )
            for pct in percents
        ]
        thresholds = set()
        for high in upper_bounds:
            low = max((delay for delay in cumulative_pairs if delay < high), default=-1)
            thresholds.update(
                range(low + 1, high, (high - low) // _THRESHOLDS_PER_PERCENTILE + 1)
            )
        if not thresholds:
            break
        cumulative_pairs |= _count_cumulative_pairs(timelines, thresholds)
    rows = [
        (pct, total_pairs, delay_seconds if total_pairs else None)
        for pct, delay_seconds in zip(percents, upper_bounds, strict=True)
    ]
    return create_local_df(
        ratings.sparkSession, columns(pct=INT, pairs=LONG, delay_seconds=LONG), rows
    )
