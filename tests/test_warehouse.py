import pytest

from tallyhouse.jobs import facts, loading
from tallyhouse.jobs.compaction import compact_warehouse
from tallyhouse.operators import joins
from tallyhouse.operators.hourly import (
    union_facts,
    hourly_post_stats,
    hourly_user_stats,
)
from tallyhouse.operators.leaderboards import hourly_leaderboard
from tallyhouse.operators.messages import parse_events, route_reactions
from tallyhouse.plans import warehouse as queries
from tallyhouse.plans.warehouse_sql import APPENDED_EVENTS_WITHOUT_IDS
from tallyhouse.schemas import RAW_EVENTS
from tallyhouse.sources.tables import create_local_df
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import at, events, message, messages, payload, posts
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.shuffles import measure_input_rows

EVENTS = [
    ("like", "bob", "p1", at("10:05")),
    ("repost", "cy", "p2", at("11:05")),
    ("like", "cy", "p1", at("09:00", 9)),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    loading.import_tables(
        seeded_warehouse,
        events(spark, EVENTS),
        posts(spark, [("p1", "ann", at("08:00"))]),
    )
    return seeded_warehouse


def load(warehouse, load_name, *rows):
    return loading.load_messages(
        warehouse, parse_events(messages(warehouse.spark, rows)), load_name
    )


def recompute_facts(warehouse):
    events_df = warehouse.raw_events.read()
    return union_facts(
        hourly_post_stats(events_df), hourly_user_stats(events_df, warehouse.posts())
    )


@pytest.mark.parametrize("snapshot", ["small_snapshot", "awkward_snapshot"])
def test_appended_events_get_unique_ids(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    events_df = queries.append_raw_events(spark, data_dir)
    assert_matches_sql(
        events_df.drop("event_id"), APPENDED_EVENTS_WITHOUT_IDS, data_dir
    )
    rows = events_df.collect()
    assert len({row.event_id for row in rows} - {None}) == len(rows)
    assert all(row.original_id in (None, row.event_id) for row in rows)


def create_warehouse_with_event_ids(spark, folder, event_ids):
    """Create a warehouse with the given event IDs, cycling event times through two dates and null."""
    seeded_warehouse = Warehouse(spark, str(folder))
    event_times = [at("10:00", 9), at("10:00"), None]
    rows = [
        (event_id, "like", "bob", "p1", event_times[i % 3])
        for i, event_id in enumerate(event_ids)
    ]
    loading.import_tables(seeded_warehouse, create_local_df(spark, RAW_EVENTS, rows))
    return seeded_warehouse


def test_event_ids_are_assigned_without_scanning_existing_events(spark, tmp_path):
    seeded_warehouse = create_warehouse_with_event_ids(
        spark, tmp_path, range(1000, 0, -1)
    )
    assert (
        measure_input_rows(
            spark,
            lambda: load(
                seeded_warehouse, "next", message(1, payload("like", "cy", "p1"))
            ),
        )
        < 10
    )
    assert seeded_warehouse.raw_events.read_load("next").first().event_id == 1001


@pytest.mark.parametrize(
    ("ids", "next_id"),
    [
        ([], 1),
        ([None], 1),
        ([7, None], 8),
        ([None, 2, 3, 9], 10),
        ([5, 5, 5], 6),
        ([-9, -7], -6),
        ([1, 2, 8], 9),
    ],
)
def test_next_event_id_handles_null_duplicate_and_negative_ids(
    spark, tmp_path, ids, next_id
):
    seeded_warehouse = create_warehouse_with_event_ids(spark, tmp_path, ids)
    load(seeded_warehouse, "next", message(1, payload("like", "cy", "p1")))
    assert seeded_warehouse.raw_events.read_load("next").first().event_id == next_id


def test_messages_are_deduplicated_across_loads(warehouse):
    like = payload("like", "bob", "p1")
    rows = [
        message(2**40, like),
        message(2**40 + 5, like),
        message(2**40, like, partition=1),
    ]
    rows += map(
        message,
        range(3),
        [b"{", payload("new_post", "cy", "p1"), payload("new_post", "cy", "p2")],
    )
    for load_name in ("first", "second", "second"):
        load(warehouse, load_name, *rows)
    report = {row.table_name: row for row in compact_warehouse(warehouse).collect()}
    assert report["raw_events"][1:] == (len(EVENTS) + 3, 3, len(EVENTS) + 3, 2)
    load(warehouse, "gap", *rows, message(2**40 + 2, like))
    event_ids = [row.event_id for row in warehouse.raw_events.read().collect()]
    assert len(event_ids) == len(set(event_ids)) == len(EVENTS) + 4
    assert warehouse.quarantine.read().count() == warehouse.posts().count() == 2


def test_directly_appended_reactions_are_not_reloaded(spark, warehouse):
    like = message(1, payload("like", "bob", "p1"))
    loading.append_raw_events(
        warehouse, route_reactions(parse_events(messages(spark, [like]))), "direct"
    )
    assert load(warehouse, "again", like).added.isEmpty()


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_late_arriving_earlier_post_event_supersedes_loaded_post(
    warehouse, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    later = payload("new_post", "second", "p2")
    earlier = payload("new_post", "first", "p2")
    load(warehouse, "a", message(1, later, at("12:00")))
    for load_name in ("b", "b", "same-message-again"):
        load(warehouse, load_name, message(7, earlier, at("11:00"), partition=1))
    load(warehouse, "c", message(0, payload("new_post", "thief", "p1"), at("01:00")))

    assert_same_rows(
        warehouse.posts().select("post_id", "author_id"),
        [("p1", "ann"), ("p2", "first")],
    )
    quarantined_df = warehouse.quarantine.read().select(
        "msg_offset", "reason", "msg_value"
    )
    assert_same_rows(
        quarantined_df,
        [
            (1, "repeated_post", later),
            (0, "repeated_post", payload("new_post", "thief", "p1")),
        ],
    )


def test_import_is_rejected_after_a_load(spark, tmp_path):
    new_warehouse = Warehouse(spark, str(tmp_path))
    load(new_warehouse, "a", message(1, payload("like", "bob", "p1")))
    with pytest.raises(ValueError, match="already holds rows"):
        loading.import_tables(new_warehouse, events(spark, EVENTS))


def test_refresh_discards_stale_facts_and_publishes_leaderboards(spark, warehouse):
    stale_events_df = events(spark, [("like", "gone", "gone", at("10:00", 1))])
    warehouse.post_stats.replace_all(hourly_post_stats(stale_events_df))
    facts.refresh_aggregates(warehouse)
    assert_same_rows(facts.read_facts(warehouse), recompute_facts(warehouse))
    assert_same_rows(
        warehouse.leaderboards.read(), hourly_leaderboard(warehouse.user_stats.read())
    )


def test_incremental_update_is_idempotent_and_matches_full_rebuild(warehouse):
    facts.refresh_aggregates(warehouse)
    load(warehouse, "late", message(1, payload("like", "dee", "p1", at("11:30"))))
    assert facts.incremental_update(warehouse) == at("11:00")
    assert facts.incremental_update(warehouse, at("11:59")) == at("11:00")
    assert_same_rows(facts.read_facts(warehouse), recompute_facts(warehouse))
    assert_same_rows(
        warehouse.leaderboards.read(), hourly_leaderboard(warehouse.user_stats.read())
    )


def test_late_post_affects_hours_of_its_existing_reactions(warehouse):
    facts.refresh_aggregates(warehouse)
    late_load = load(
        warehouse, "late", message(1, payload("new_post", "eve", "p2", at("14:00")))
    )
    assert facts.find_affected_hours(warehouse, late_load.added) == [
        at("11:00"),
        at("14:00"),
    ]


def test_load_increment_does_not_read_earlier_events_or_unaffected_partitions(
    warehouse, tmp_path
):
    facts.refresh_aggregates(warehouse)
    payloads = [
        payload("new_post", "eve", "p2"),
        payload("like", "cy", "p1", at("10:10")),
        payload("like", "cy", "p3"),
    ]
    load(warehouse, "late", *map(message, range(3), payloads))
    unaffected_files = [
        *tmp_path.glob("raw_events/load=*_import/*/*.parquet"),
        *tmp_path.glob("f_*/day=2024-03-09/*.parquet"),
    ]
    original_contents = {path: path.read_bytes() for path in unaffected_files}
    for path in unaffected_files:
        path.write_text("unreadable for the length of the test")
    facts.apply_load_increment(warehouse, "late")
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_same_rows(facts.read_facts(warehouse), recompute_facts(warehouse))
    assert warehouse.unclaimed_stats.read().collect() == [(at("12:00"), "p3", 1, 0)]


def test_incremental_update_is_noop_on_empty_warehouse(spark, tmp_path):
    assert facts.incremental_update(Warehouse(spark, str(tmp_path))) is None
    assert not list(tmp_path.iterdir())
