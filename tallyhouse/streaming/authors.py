"""Enrich reactions with the post's author as soon as the post is available.

A watermarked stream-stream join would miss posts that arrive long before or after their reactions, so
posts and pending reactions are persisted in tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import union_by_name
from tallyhouse.jobs.loading import insert_posts
from tallyhouse.operators.claims import prefilter_posts
from tallyhouse.operators.messages import (
    POSITION_COLUMNS,
    parse_events,
    route_posts,
    route_reactions,
)
from tallyhouse.schemas import LONG, REACTIONS, TEXT, columns
from tallyhouse.session import cached
from tallyhouse.sources.tables import AppendTable, DayTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob

_ATTRIBUTED_SCHEMA = columns(
    REACTIONS, author_id=TEXT, post_partition=LONG, post_offset=LONG
)
_ANNOUNCEMENT_KEY = ["post_id", "post_partition", "post_offset"]


def _select_post_authors(posts_df: DataFrame) -> DataFrame:
    return posts_df.selectExpr(
        "post_id",
        "author_id",
        "msg_partition AS post_partition",
        "msg_offset AS post_offset",
    )


class ReactionsWithAuthors(StreamJob):
    """Appends each reaction to ``attributed`` in the first micro-batch in which its post is available.

    Unmatched reactions are buffered in ``waiting`` until then. Posts that predate the topic must be imported into
    ``warehouse`` beforehand.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.warehouse = Warehouse(spark, folder)
        self.attributed = AppendTable(
            spark, f"{folder}/attributed_reactions", _ATTRIBUTED_SCHEMA
        )
        self.waiting = DayTable(
            spark,
            f"{folder}/waiting_reactions",
            REACTIONS,
            ("created_at", *POSITION_COLUMNS),
        )

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch("authors", parse_events(source_df), self._store_batch)
        ]

    def _store_batch(self, parsed_df: DataFrame, load_id: str) -> None:
        """Insert new posts and attribute reactions, sharing a single scan of the existing posts."""
        with cached(parsed_df), cached(
            prefilter_posts(self.warehouse.posts(without=load_id), parsed_df)
        ) as existing:
            insert_posts(self.warehouse, route_posts(parsed_df), load_id, existing)
            new_posts = _select_post_authors(self.warehouse.dm_posts.read_load(load_id))
            authors = (
                _select_post_authors(existing)
                .join(new_posts, "post_id", "left_anti")
                .unionByName(new_posts)
            )
            newly_matched = self.waiting.read().join(new_posts, "post_id", "left_semi")
            with cached(
                route_reactions(parsed_df).join(authors, "post_id", "left")
            ) as joined:
                resolved = union_by_name(
                    [newly_matched, *self._miscredited(load_id)]
                ).join(new_posts, "post_id")
                self.attributed.append(
                    union_by_name([joined.filter("author_id IS NOT NULL"), resolved]),
                    load_id,
                )
                unmatched = joined.filter("author_id IS NULL").select(*REACTIONS.names)
                self.waiting.revise_days(
                    self.waiting.days_touched_by(newly_matched.unionByName(unmatched)),
                    lambda pending: pending.join(new_posts, "post_id", "left_anti")
                    .unionByName(unmatched)
                    .distinct(),
                )

    def _miscredited(self, load_id: str) -> list[DataFrame]:
        """Return the reactions attributed to posts this load superseded, or an empty list if it superseded none."""
        if not self.warehouse.displaced_posts.has_load(load_id):
            return []
        superseded = _select_post_authors(
            self.warehouse.displaced_posts.read_load(load_id)
        )
        return [
            self.attributed.read(without=load_id)
            .join(superseded, _ANNOUNCEMENT_KEY, "left_semi")
            .select(*REACTIONS.names)
        ]

    def result(self) -> DataFrame:
        """Return all reactions with the author, if known, and ``author_source``: 'stored', 'topic' or 'unknown'."""
        superseded = _select_post_authors(self.warehouse.displaced_posts.read())
        attributed = self.attributed.read().join(
            superseded, _ANNOUNCEMENT_KEY, "left_anti"
        )
        reactions = union_by_name([attributed, self.waiting.read()])
        source = (
            when(isnull("author_id"), "unknown")
            .when(isnull("post_offset"), "stored")
            .otherwise("topic")
        )
        return reactions.select(
            *REACTIONS.names, "author_id", source.alias("author_source")
        )
