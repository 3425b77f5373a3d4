"""Streaming jobs that watch a landing directory for text or CSV files.

The source is a ``text_stream`` or, for CSV files, a ``csv_line_stream``, which also validates the headers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.models.tag_model import TagModel
from tallyhouse.operators.ratings import rating_aggregates
from tallyhouse.operators.words import word_count
from tallyhouse.schemas import DOUBLE, LONG, MOVIE_TAGS, TEXT, WORD_COUNTS, columns
from tallyhouse.session import cached
from tallyhouse.sources.changelog import ChangeLog
from tallyhouse.sources.csv_files import (
    RATINGS_CSV,
    TAGS_CSV,
    damaged_lines,
    filter_valid_records,
    parse_csv,
)
from tallyhouse.sources.tables import AppendTable
from tallyhouse.streaming.job import StreamJob

_BAD_LINES_SCHEMA = columns(bad_line=TEXT)
_USER_RATINGS_SCHEMA = columns(
    user_id=LONG, ratings=LONG, good_ratings=LONG, mean_rating=DOUBLE
)


class RunningWordCount(StreamJob):
    """Maintains running word counts. Each file is read once, and only the counts of its words are upserted."""

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.counts = ChangeLog(spark, f"{folder}/counts", WORD_COUNTS, ["word"])

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        return [self._publish_changes("counts", word_count(source_df), self.counts)]

    def result(self) -> DataFrame:
        return self.counts.read()


class RunningUserRatings(StreamJob):
    """Maintains each user's rating count, good rating count and mean rating across all processed ratings files."""

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.users = ChangeLog(
            spark, f"{folder}/users", _USER_RATINGS_SCHEMA, ["user_id"]
        )
        self.damaged = AppendTable(spark, f"{folder}/damaged_lines", _BAD_LINES_SCHEMA)

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        records = parse_csv(source_df, RATINGS_CSV)
        user_stats = (
            filter_valid_records(records).groupBy("user_id").agg(*rating_aggregates())
        )
        return [
            self._publish_changes("users", user_stats, self.users),
            self._for_each_batch(
                "damaged", damaged_lines(records), self.damaged.append
            ),
        ]

    def result(self) -> DataFrame:
        return self.users.read()


class TagScoring(StreamJob):
    """Predicts a rating for each incoming tag, using the model loaded from ``model_path`` at startup."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        *,
        model_path: str,
    ):
        super().__init__(spark, folder, interval)
        self.model_path = model_path
        self.predictions = AppendTable(
            spark, f"{folder}/predictions", columns(MOVIE_TAGS, prediction=DOUBLE)
        )
        self.damaged = AppendTable(spark, f"{folder}/damaged_lines", _BAD_LINES_SCHEMA)

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        scored = TagModel.load(self.spark, self.model_path).predict(
            parse_csv(source_df, TAGS_CSV)
        )
        return [self._for_each_batch("predictions", scored, self._store_batch)]

    def _store_batch(self, scored_df: DataFrame, load_id: str) -> None:
        with cached(scored_df):
            self.predictions.append(filter_valid_records(scored_df), load_id)
            self.damaged.append(damaged_lines(scored_df), load_id)

    def result(self) -> DataFrame:
        return self.predictions.read()
