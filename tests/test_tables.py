from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tallyhouse.jobs.facts import insert_non_conflicting_hours
from tallyhouse.schemas import HOURLY_POST_STATS, WORD_COUNTS
from tallyhouse.sources import files, tables
from tallyhouse.sources.changelog import ChangeLog
from tallyhouse.sources.tables import AppendTable, DayTable, create_local_df
from tests.builders import at
from tests.comparison import assert_same_rows
from tests.shuffles import measure_input_rows, measure_shuffle_rows

EXISTING_ROWS = [
    (at("10:00"), "p1", 1, 0),
    (at("10:00"), "p2", 2, 0),
    (at("11:00"), "p1", 3, 0),
    (at("10:00", day=11), "p1", 4, 0),
]


def list_files(folder):
    return sorted(path for path in folder.rglob("*") if path.is_file())


@pytest.fixture
def facts(spark):
    return lambda *rows: create_local_df(spark, HOURLY_POST_STATS, rows)


@pytest.fixture
def loaded(spark, tmp_path, facts):
    table = AppendTable(spark, str(tmp_path), HOURLY_POST_STATS, "hour_start")
    table.append(facts(*EXISTING_ROWS[:3]), "z")
    table.append(facts(EXISTING_ROWS[3]), "1")
    return table


@pytest.fixture
def keyed(spark, tmp_path, facts):
    table = DayTable(spark, str(tmp_path), HOURLY_POST_STATS, ("hour_start", "post_id"))
    table.replace_all(facts(*EXISTING_ROWS))
    return table


def test_loads_can_be_read_together_or_individually(loaded):
    assert loaded.load_count() == 2
    assert loaded.days("1") == [date(2024, 3, 11)]
    assert_same_rows(loaded.read(), EXISTING_ROWS)
    assert_same_rows(loaded.read(without="1"), EXISTING_ROWS[:3])
    assert_same_rows(loaded.read_latest_load(), EXISTING_ROWS[3:])
    assert_same_rows(loaded.read_load("z"), EXISTING_ROWS[:3])
    assert loaded.read(days=[]).isEmpty()
    assert_same_rows(loaded.read_hours([at("11:30")]), EXISTING_ROWS[2:3])


def test_duplicate_or_empty_load_writes_nothing(loaded, facts, tmp_path):
    files_before = list_files(tmp_path)
    loaded.append(facts(*EXISTING_ROWS), "z")
    loaded.append(facts(), "empty")
    assert list_files(tmp_path) == files_before


def test_failed_load_leaves_no_files_and_can_be_retried(loaded, facts, tmp_path):
    files_before = list_files(tmp_path)
    failing_df = (
        facts(*EXISTING_ROWS)
        .repartition(4)
        .withColumn("likes_count", expr("8 div (likes_count - 4)"))
    )
    with pytest.raises(PySparkException):
        loaded.append(failing_df, "next")
    assert list_files(tmp_path) == files_before
    loaded.append(facts(*EXISTING_ROWS), "next")
    assert_same_rows(loaded.read(), EXISTING_ROWS * 2)


def test_load_name_cannot_be_a_path(loaded, facts):
    with pytest.raises(ValueError, match="named"):
        loaded.append(facts(), "../elsewhere")


def test_upsert_replaces_matching_keys_and_rewrites_only_affected_partitions(
    keyed, facts, tmp_path
):
    unaffected_files = list_files(tmp_path / "day=2024-03-11")
    incoming = [(at("10:00"), "p1", 9, 9), (at("12:00"), "p3", 1, 1)]
    outcomes_df = keyed.upsert(facts(*incoming))
    assert_same_rows(
        outcomes_df, [(at("10:00"), "p1", "updated"), (at("12:00"), "p3", "inserted")]
    )
    keyed.upsert(facts(*incoming))
    assert_same_rows(keyed.read(), EXISTING_ROWS[1:] + incoming)
    assert list_files(tmp_path / "day=2024-03-11") == unaffected_files


def test_upsert_compares_existing_and_incoming_rows_once(spark, keyed, facts):
    rows = [(at("10:00"), f"p{i}", 1, 1) for i in range(1000)]
    keyed.replace_all(facts(*rows))
    # Allow five scans: incoming rows to find their partitions, both sides of the comparison, merged rows, staged rows.
    assert measure_input_rows(spark, lambda: keyed.upsert(facts(*rows))) <= 5 * len(
        rows
    )


def test_upsert_never_matches_null_keys_and_replaces_all_matching_duplicates(
    keyed, facts
):
    hour = at("10:00")
    unmatched = [(hour, None, 1, 1), (hour, "p3", 3, 3), (hour, "p3", 3, 3)]
    keyed.replace_all(
        facts(*unmatched, (hour, "p1", 1, 1), (hour, "p1", 2, 2), (hour, "p2", 1, 1))
    )
    incoming = [
        (hour, None, 5, 5),
        (None, "p1", 6, 6),
        (hour, "p1", None, 7),
        (hour, "p2", 8, 8),
        (hour, "p2", 9, 9),
    ]
    inserted = [(hour, None, "inserted"), (None, "p1", "inserted")]
    assert_same_rows(
        keyed.upsert(facts(*incoming)),
        inserted + [(hour, "p1", "updated"), (hour, "p2", "updated")] * 2,
    )
    assert keyed.upsert(facts()).isEmpty()
    assert_same_rows(keyed.read(), unmatched + incoming)


def test_replace_hours_drops_stale_keys_and_can_empty_a_partition(keyed, facts):
    keyed.replace_hours(
        facts((at("10:00"), "p1", 7, 7)), [at("10:00"), at("10:00", 11)]
    )
    assert_same_rows(keyed.read(), [(at("10:00"), "p1", 7, 7), EXISTING_ROWS[2]])
    keyed.replace_hours(facts(), [at("10:00"), at("11:00")])
    assert keyed.read().isEmpty()


def test_failed_overwrite_preserves_existing_rows(keyed, facts):
    failing_df = (
        facts(*EXISTING_ROWS)
        .repartition(4)
        .withColumn("likes_count", expr("8 div (likes_count - 4)"))
    )
    with pytest.raises(PySparkException):
        keyed.replace_all(failing_df)
    assert_same_rows(keyed.read(), EXISTING_ROWS)
    keyed.replace_all(facts(EXISTING_ROWS[0]))
    assert_same_rows(keyed.read(), EXISTING_ROWS[:1])


@pytest.mark.parametrize(
    "stop",
    ["before the change is complete", "before the swap", "midway", "after the swap"],
)
def test_replace_hours_failure_at_any_step_preserves_other_hours(
    keyed, facts, tmp_path, monkeypatch, stop
):
    updated = (at("10:00"), "p1", 9, 9)
    original_publish = files.publish

    def failing_publish(spark, staging_path, target_path):
        if stop == "before the change is complete" or staging_path.endswith("_pending"):
            raise OSError("made-up outage")
        original_publish(spark, staging_path, target_path)
        if stop == "midway":
            # Spark clears a partition before moving the new files into it.
            facts().write.mode("overwrite").parquet(str(tmp_path / "day=2024-03-10"))
        if stop != "after the swap":
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(files, "publish", failing_publish)
        keyed.replace_hours(facts(updated), [at("10:00"), at("10:00", 11)])
    assert_same_rows(
        keyed.read(),
        (
            EXISTING_ROWS
            if stop == "before the change is complete"
            else [updated, EXISTING_ROWS[2]]
        ),
    )
    keyed.upsert(facts(updated))
    keyed.replace_hours(facts(updated), [at("10:00"), at("10:00", 11)])
    assert_same_rows(keyed.read(), [updated, EXISTING_ROWS[2]])
    assert not (tmp_path / "_pending").exists()


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    loaded, facts, tmp_path, monkeypatch, renames
):
    original_publish = files.publish
    allowed_renames = iter(range(renames))

    def failing_publish(*args):
        if next(allowed_renames, None) is None:
            raise OSError("made-up outage")
        original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(files, "publish", failing_publish)
        loaded.compact()
    assert_same_rows(loaded.read(), EXISTING_ROWS)
    for _ in range(2):
        loaded.compact()
        loaded.append(facts(*EXISTING_ROWS[:3]), "z")
    assert len(list(tmp_path.glob("load=*"))) == 1
    assert_same_rows(loaded.read_load("z"), EXISTING_ROWS[:3])
    loaded.append(facts(EXISTING_ROWS[0]), "next")
    assert_same_rows(loaded.read(), [*EXISTING_ROWS, EXISTING_ROWS[0]])


def test_replace_hours_avoids_per_partition_file_listing(keyed, facts, monkeypatch):
    hours = [at("10:00") + timedelta(days=n) for n in range(60)]
    globs = []
    matching_names = files.matching_names
    monkeypatch.setattr(
        files,
        "matching_names",
        lambda spark, glob: globs.append(glob) or matching_names(spark, glob),
    )
    keyed.replace_hours(facts(*[(hour, "p1", 1, 1) for hour in hours]), hours)
    assert len(globs) < 10 and keyed.read().count() == 61


def test_insert_rejects_entire_hour_on_key_conflict(keyed, facts):
    non_conflicting = (at("12:00"), "p1", 5, 5)
    outcomes_df = insert_non_conflicting_hours(
        keyed, facts(EXISTING_ROWS[0], (at("10:00"), "new", 1, 1), non_conflicting)
    )
    assert_same_rows(
        outcomes_df, [(at("10:00"), 2, 1, "refused"), (at("12:00"), 1, 0, "inserted")]
    )
    assert_same_rows(keyed.read(), [*EXISTING_ROWS, non_conflicting])


def test_changelog_is_read_from_latest_full_snapshot(spark, tmp_path):
    changelog = ChangeLog(spark, str(tmp_path), WORD_COUNTS, ["word"], loads_per_copy=3)
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, None: 1}, {"a": 2}, {}, {"b": 1}, {"b": 5}, {"c": 1, "a": 3}]
    ):
        expected |= updates
        for _ in range(2):
            changelog.upsert(
                create_local_df(spark, WORD_COUNTS, updates.items()), str(batch_id)
            )
        assert dict(changelog.read().collect()) == expected
    assert not any("_0/" in path for path in changelog.read().inputFiles())


@pytest.mark.parametrize("scattered", [False, True])
def test_append_table_shuffles_only_if_input_is_not_clustered_by_day(
    spark, tmp_path, monkeypatch, scattered
):
    monkeypatch.setattr(tables, "_ROWS_WORTH_A_FILE", 100)
    day_expr = "id % 4" if scattered else "id div 250"
    df = (
        spark.range(0, 1000, 1, 4)
        .selectExpr(
            f"make_timestamp_ntz(2024, 3, int(10 + {day_expr}), 0, 0, 0)",
            "string(id)",
            "id",
            "id",
        )
        .toDF(*HOURLY_POST_STATS.names)
    )
    table = AppendTable(spark, str(tmp_path), HOURLY_POST_STATS, "hour_start")
    assert (
        measure_shuffle_rows(spark, lambda: table.append_table(df, "import")) >= 1000
    ) == scattered
    assert len(list(tmp_path.glob("load=*/day=*/part-*"))) == 4
    assert_same_rows(table.read(), df)


def test_add_shuffles_affected_partitions_once(spark, keyed, facts):
    increments = [(at("10:00"), f"p{i}", 1, 1) for i in range(2, 1000)]
    assert measure_shuffle_rows(
        spark, lambda: keyed.add(facts(*increments), [date(2024, 3, 10)])
    ) < 1.1 * len(increments)
    assert_same_rows(
        keyed.read(),
        [
            EXISTING_ROWS[0],
            (at("10:00"), "p2", 3, 1),
            *EXISTING_ROWS[2:],
            *increments[1:],
        ],
    )


def test_add_scans_affected_partitions_and_staged_output_once_each(
    spark, keyed, facts, monkeypatch
):
    monkeypatch.setattr(tables, "_ROWS_WORTH_A_FILE", 100)
    existing = [(at("10:00"), f"p{i}", 1, 1) for i in range(1000)]
    keyed.replace_all(facts(*existing))
    assert measure_input_rows(
        spark, lambda: keyed.add(facts(existing[0]), [date(2024, 3, 10)])
    ) < 2.1 * len(existing)
    assert_same_rows(keyed.read(), [(at("10:00"), "p0", 2, 2), *existing[1:]])
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


@pytest.mark.parametrize("busy_day_is_stored", [False, True])
def test_add_splits_skewed_partition_evenly_in_one_shuffle(
    spark, keyed, facts, monkeypatch, busy_day_is_stored
):
    monkeypatch.setattr(tables, "_ROWS_PER_FILE", 520)
    skewed_rows = [(at("10:00"), f"p{i}", 1, 1) for i in range(2000)]
    sparse_rows = [
        (at("10:00", day), f"p{i}", 1, 1) for day in range(11, 21) for i in range(3)
    ]
    existing, increments = (
        (skewed_rows, sparse_rows) if busy_day_is_stored else (sparse_rows, skewed_rows)
    )
    keyed.replace_all(facts(*existing))
    days = [date(2024, 3, day) for day in range(10, 21)]
    file_row_counts = []
    original_publish = files.publish

    def measure_and_publish(session, staging_path, target_path):
        if target_path.endswith("_pending"):
            file_row_counts.extend(
                pq.read_metadata(path).num_rows
                for path in Path(staging_path).rglob("*.parquet")
            )
        original_publish(session, staging_path, target_path)

    monkeypatch.setattr(files, "publish", measure_and_publish)
    assert measure_shuffle_rows(
        spark, lambda: keyed.add(facts(*increments), days)
    ) < 1.1 * len(skewed_rows + sparse_rows)
    assert len(file_row_counts) == 4 + 10 and max(file_row_counts) < 600
    assert_same_rows(keyed.read(), skewed_rows + sparse_rows)


def test_add_aggregates_null_and_duplicate_keys_and_handles_empty_input(keyed, facts):
    keyed.replace_hours(facts(), [at("10:00", 11)])
    keyed.add(facts(), [date(2024, 3, 11), date(2024, 3, 12)])
    edge_cases = [
        (at("10:00"), None, 1, None),
        (None, "p1", 1, 1),
        (at("10:00"), "p1", 1, 1),
    ]
    keyed.add(facts(*edge_cases, *edge_cases), [date(2024, 3, 10), date(2024, 3, 11)])
    expected_totals = [
        (at("10:00"), None, 2, 0),
        (None, "p1", 2, 2),
        (at("10:00"), "p1", 3, 2),
    ]
    assert_same_rows(keyed.read(), expected_totals + EXISTING_ROWS[1:3])


def test_compaction_merges_large_partitions_without_shuffling_them(
    spark, loaded, tmp_path
):
    large_day_df = spark.range(30_000).selectExpr(
        "timestamp_ntz'2024-03-10 12:00:00'", "string(id)", "id", "id"
    )
    for load_name in ("a", "b"):
        loaded.append(large_day_df.toDF(*HOURLY_POST_STATS.names), load_name)
    rows_before = loaded.read().collect()
    assert measure_shuffle_rows(spark, loaded.compact) < 100
    assert len(list(tmp_path.glob("load=*/day=*/part-*"))) == 2
    assert_same_rows(loaded.read(), rows_before)
