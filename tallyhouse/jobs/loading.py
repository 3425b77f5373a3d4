"""Load events and posts into the warehouse.

Loads are idempotent by load id: rerunning a completed or partially failed load writes whatever is missing without
creating duplicates. ``load_messages`` also deduplicates messages across loads by partition and offset.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from tallyhouse.functions.columns import union_by_name
from tallyhouse.functions.reactions import NEW_POST
from tallyhouse.functions.times import distinct_hours
from tallyhouse.operators.claims import (
    resolve_post_claims,
    displaced_posts,
    prefilter_posts,
    refused_claims,
    get_accepted_claims,
)
from tallyhouse.operators.messages import (
    EVENT_COLUMNS,
    POSITION_COLUMNS,
    route_posts,
    route_reactions,
    route_rejected,
)
from tallyhouse.schemas import LONG, columns
from tallyhouse.session import cached, materialize, run_concurrently
from tallyhouse.sources.tables import AppendTable, distinct_days, create_local_df
from tallyhouse.sources.warehouse import Warehouse

IMPORT_LOAD = "import"
REPEATED_POST = "repeated_post"

_MAX_EVENT_ID = 2**63 - 1
_ID_RANGES_SCHEMA = columns(msg_partition=LONG, first_offset=LONG, first_id=LONG)
_OFFSET_RANGES_SCHEMA = columns(msg_partition=LONG, first_offset=LONG, last_offset=LONG)

# Maps each topic partition to its first and last offset.
OffsetRanges = dict[int, tuple[int, int]]


def _import_rows(table: AppendTable, rows: DataFrame) -> None:
    if table.load_count() and not table.has_load(IMPORT_LOAD):
        raise ValueError(
            f"{table.path} already holds rows, whose keys an import could repeat."
        )
    table.append_table(rows.to(table.schema), IMPORT_LOAD)


def import_tables(
    warehouse: Warehouse,
    events: DataFrame | None = None,
    posts: DataFrame | None = None,
) -> None:
    """Bootstrap an empty warehouse from existing event and post tables, preserving their ids."""
    imports = [(warehouse.raw_events, events), (warehouse.dm_posts, posts)]
    run_concurrently(
        warehouse.spark,
        *[
            partial(_import_rows, table, rows)
            for table, rows in imports
            if rows is not None
        ],
    )


def _get_offset_ranges(messages: DataFrame) -> OffsetRanges:
    offset_ranges = (
        messages.groupBy("msg_partition")
        .agg(F.min("msg_offset"), F.max("msg_offset"))
        .collect()
    )
    return {
        partition: (first, last) for partition, first, last in sorted(offset_ranges)
    }


def append_raw_events(
    warehouse: Warehouse,
    reactions: DataFrame,
    load_id: str,
    offset_ranges: OffsetRanges | None = None,
) -> None:
    """Atomically append routed reactions with new event ids. Nothing is written if there are no reactions.

    Each topic partition is allocated an id range above all stored ids, sized to its offset range. Offset ranges are
    computed unless ``offset_ranges`` is provided. Ids are therefore derived from partition and offset, so assigning
    them needs no shuffle and is deterministic across task retries.
    """
    table = warehouse.raw_events
    offset_ranges = offset_ranges or _get_offset_ranges(reactions)
    if not offset_ranges:
        return
    id_ranges = []
    last_id = table.highest_in_latest_load("event_id") or 0
    for partition, (first_offset, last_offset) in offset_ranges.items():
        id_ranges.append((partition, first_offset, last_id + 1))
        last_id += last_offset - first_offset + 1
    if last_id > _MAX_EVENT_ID:
        raise OverflowError("There are no event ids left above the stored ones.")
    with_id_ranges = reactions.join(
        broadcast(create_local_df(warehouse.spark, _ID_RANGES_SCHEMA, id_ranges)),
        "msg_partition",
    )
    table.append(
        with_id_ranges.withColumn(
            "event_id", expr("msg_offset - first_offset + first_id")
        ),
        load_id,
    )


def _mark_repeated_posts(post_messages: DataFrame) -> DataFrame:
    return post_messages.withColumn("reason", lit(REPEATED_POST))


def _quarantine_superseded_posts(
    warehouse: Warehouse, posts: DataFrame, load_id: str
) -> None:
    """Quarantine the source messages of the given stored posts and record the posts as superseded."""
    stored = warehouse.dm_posts.read(distinct_days(distinct_hours(posts, "created_at")))
    quarantined = prefilter_posts(warehouse.quarantine.read(), posts)
    post_messages = stored.join(posts, list(POSITION_COLUMNS), "left_semi").join(
        quarantined, list(POSITION_COLUMNS), "left_anti"
    )
    warehouse.quarantine.append(
        _mark_repeated_posts(post_messages), f"{load_id}.displaced"
    )
    warehouse.displaced_posts.append(posts, load_id)


def insert_posts(
    warehouse: Warehouse,
    claims: DataFrame,
    load_id: str,
    existing_posts: DataFrame | None = None,
) -> None:
    """Resolve post id conflicts for routed claims, storing the accepted claims and quarantining the rejected ones.

    Pass ``existing_posts`` if the posts that had these ids before this load have already been looked up.
    """
    if claims.isEmpty():
        return
    if existing_posts is None:
        existing_posts = prefilter_posts(warehouse.posts(without=load_id), claims)
    with cached(resolve_post_claims(claims, existing_posts)) as resolved:
        rejected = refused_claims(claims, resolved)
        superseded = displaced_posts(resolved)
        if not superseded.isEmpty():
            _quarantine_superseded_posts(warehouse, superseded, load_id)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.dm_posts.append(
                get_accepted_claims(claims, resolved), load_id
            ),
            lambda: warehouse.quarantine.append(
                _mark_repeated_posts(rejected), f"{load_id}.repeated"
            ),
        )


def quarantine_malformed(
    warehouse: Warehouse, messages: DataFrame, load_id: str
) -> None:
    """Quarantine malformed messages with their rejection reason and original bytes."""
    warehouse.quarantine.append(route_rejected(messages), f"{load_id}.malformed")


def _message_tables(warehouse: Warehouse) -> list[AppendTable]:
    return [warehouse.raw_events, warehouse.dm_posts, warehouse.quarantine]


def _get_high_watermarks(warehouse: Warehouse) -> dict[int, int]:
    """Return each partition's highest offset from the latest checkpoint, or from the tables if there is none."""
    if watermarks := warehouse.loaded_offsets.latest():
        return watermarks
    loaded = [
        table.read()
        for table in _message_tables(warehouse)
        if table.load_count() > table.has_load(IMPORT_LOAD)
    ]
    return (
        dict(
            union_by_name(loaded)
            .groupBy("msg_partition")
            .max("msg_offset")
            .dropna()
            .collect()
        )
        if loaded
        else {}
    )


def _filter_new_messages(
    warehouse: Warehouse, messages: DataFrame, overlapping: OffsetRanges, load_id: str
) -> DataFrame:
    """Return the messages not stored by any other load, reading only the overlapping offset ranges from the tables."""
    first = min(first for first, _ in overlapping.values())
    last = max(last for _, last in overlapping.values())
    coarse_filter = col("msg_partition").isin(list(overlapping)) & col(
        "msg_offset"
    ).between(first, last)
    ranges_df = create_local_df(
        warehouse.spark,
        _OFFSET_RANGES_SCHEMA,
        [(partition, *bounds) for partition, bounds in overlapping.items()],
    )
    stored = union_by_name(
        table.read(without=load_id).select(*POSITION_COLUMNS)
        for table in _message_tables(warehouse)
    ).filter(coarse_filter)
    already_loaded = stored.join(broadcast(ranges_df), "msg_partition").filter(
        "msg_offset BETWEEN first_offset AND last_offset"
    )
    return materialize(
        messages.join(already_loaded, list(POSITION_COLUMNS), "left_anti")
    )


@dataclass(frozen=True)
class LoadResult:
    """The messages a load ``added``, and whether all its offsets were ``beyond`` the previous high watermarks."""

    added: DataFrame
    beyond: bool


def load_messages(
    warehouse: Warehouse, messages: DataFrame, load_id: str
) -> LoadResult:
    """Route parsed messages to the event, post and quarantine tables. Cache ``messages``, as it is read several times.

    High watermarks are checkpointed before any data is written. A load entirely above the previous watermarks, such
    as the next micro-batch of a stream, is known to be new. Any other load is deduplicated against the tables by
    partition and offset.
    """
    offset_ranges = _get_offset_ranges(messages)
    watermarks = _get_high_watermarks(warehouse)
    overlapping = {
        part: bounds
        for part, bounds in offset_ranges.items()
        if part in watermarks and bounds[0] <= watermarks[part]
    }
    new_watermarks = {
        part: max(last, watermarks.get(part, last))
        for part, (_, last) in offset_ranges.items()
    }
    if watermarks | new_watermarks != watermarks:
        warehouse.loaded_offsets.note(watermarks | new_watermarks)
    new_messages = (
        _filter_new_messages(warehouse, messages, overlapping, load_id)
        if overlapping
        else messages
    )
    run_concurrently(
        warehouse.spark,
        lambda: append_raw_events(
            warehouse, route_reactions(new_messages), load_id, offset_ranges
        ),
        lambda: insert_posts(warehouse, route_posts(new_messages), load_id),
        lambda: quarantine_malformed(warehouse, new_messages, load_id),
    )
    return LoadResult(new_messages, beyond=not overlapping)


def stored_messages(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored message with its partition, offset, ``target`` table, and event or ``reason``."""
    posts = warehouse.posts().withColumns(
        {"event_type": lit(NEW_POST), "user_id": col("author_id")}
    )
    quarantined = warehouse.quarantine.read().drop("post_id")
    tables = {
        "raw_events": warehouse.raw_events.read(),
        "dm_posts": posts,
        "quarantine": quarantined,
    }
    rows = union_by_name(
        df.withColumn("target", lit(name)) for name, df in tables.items()
    )
    return rows.filter("msg_offset IS NOT NULL").select(
        *POSITION_COLUMNS, "target", *EVENT_COLUMNS, "reason"
    )
