"""Tests for loading CSV files into typed tables and counting words in text files. Malformed lines are synthetic."""

import csv
import io
import random
from collections import Counter

import pytest

from tallyhouse.jobs.reports import count_words, word_report
from tallyhouse.jobs.staging import RatingStore, merge_rating_delivery, stage_dataset
from tallyhouse.operators.words import word_count, lookup_word, sum_word_matches
from tallyhouse.sources.csv_files import (
    RATINGS_CSV,
    TAGS_CSV,
    filter_valid_records,
    parse_csv,
)
from tests.builders import lines, ratings
from tests.comparison import assert_same_rows


def test_parse_csv_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    csv_lines = []
    expected = []
    for user_id in range(500):
        tag = "".join(
            rng.choices(
                'ab ,"\\\t#é\0\N{LINE SEPARATOR}', k=rng.choice([0, 1, 2, 5, 9000])
            )
        )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow([user_id, -1, tag, ""])
        csv_lines.append(buffer.getvalue().removesuffix("\r\n"))
        expected.append((user_id, -1, tag or None, None))
    assert_same_rows(
        filter_valid_records(parse_csv(lines(spark, csv_lines), TAGS_CSV)), expected
    )


def test_staging_reads_files_and_overwrites_previous_output(spark, tmp_path):
    source = tmp_path / "delivery"
    target = str(tmp_path / "staged")
    source.mkdir()
    (source / "tags.csv").write_bytes(
        b"userId,movieId,tag,timestamp\n1,2,fine,3\n1,2,\xff,3\n"
    )
    (source / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n9,9,1.0,9\nbroken\n"
    )
    stage_dataset(spark, str(source), target)

    (source / "ratings.csv").write_bytes(
        b"\xef\xbb\xbfuserId,movieId,rating,timestamp\r\n1,2,4.5,3\r\n"
    )
    (source / "ratings-more.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,4.5,3"
    )
    staged = stage_dataset(spark, str(source), target)
    assert staged.table(RATINGS_CSV).collect() == [(1, 2, 4.5, 3)] * 2
    assert staged.table(TAGS_CSV).collect() == [(1, 2, "fine", 3)]
    assert staged.all_records().filter("bad_line IS NOT NULL").select(
        "source"
    ).collect() == [("tags",)]

    with pytest.raises(FileNotFoundError):
        stage_dataset(spark, str(tmp_path / "missing"), target)
    assert staged.table(RATINGS_CSV).count() == 2


def test_staging_rejects_file_with_reordered_columns(spark, tmp_path):
    (tmp_path / "tags.csv").write_text("1,2,fine,3\n")
    (tmp_path / "ratings.csv").write_text(
        '\n"movieId",userId,rating,timestamp\n2,1,4.5,3\n'
    )
    with pytest.raises(
        ValueError, match="ratings.csv does not have its columns in the order"
    ):
        stage_dataset(spark, str(tmp_path), str(tmp_path / "staged"))
    assert not (tmp_path / "staged").exists()


def test_merge_rating_delivery_is_idempotent(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path / "store"))
    existing_df = ratings(
        spark, [(1, 1, 5.0, 10), (1, 2, 5.0, 10), (2, 1, 2.0, 10), (2, 1, 3.0, 10)]
    )
    store.merge(existing_df, "import", "stored")
    (tmp_path / "new.csv").write_text(
        "1,1,1.0,10\n1,2,1.0,9\n3,1,4.0,1\n3,2,,1\nbroken\n"
    )
    for _ in range(2):
        merge_rating_delivery(store, str(tmp_path / "new.csv"), "march")
    unchanged_rows = [(1, 2, 5.0, 10, "stored"), (2, 1, 3.0, 10, "stored")]
    assert_same_rows(
        store.read(),
        [*unchanged_rows, (1, 1, 1.0, 10, "delivered"), (3, 1, 4.0, 1, "delivered")],
    )
    assert_same_rows(
        store.set_aside.read(),
        [(3, 2, None, 1, None), (None, None, None, None, "broken")],
    )
    merged_rows = store.read().collect()
    merge_rating_delivery(store, str(tmp_path / "new.csv"), "march-under-another-name")
    assert_same_rows(store.read(), merged_rows)


def test_lookups_match_whole_words(spark):
    counts = word_count(lines(spark, ["Harbor Harbor, harbor Harbor's Harbors Harbor"]))
    assert dict(lookup_word(counts, "Harbor").collect()) == {
        "Harbor": 2,
        "Harbor,": 1,
        "Harbor's": 1,
    }
    assert sum_word_matches(counts, "HARBOR").collect() == [(4, 5)]
    assert sum_word_matches(counts, "absent").collect() == [(0, 0)]


def test_unicode_lowercase_expansion_does_not_create_word_boundary(spark):
    counts = word_count(lines(spark, ["İHarbor Harborİ İ-HARBOR ÉTÉ"]))
    assert lookup_word(counts, "harbor", ignore_case=True).collect() == [
        ("İ-HARBOR", 1)
    ]
    assert sum_word_matches(counts, "été").collect() == [(1, 1)]


def test_stored_counts_are_sorted_by_code_point_across_files(spark, tmp_path):
    words = [f"w{index * 7919 % 1000}" for index in range(3000)]
    words += ["\N{FULLWIDTH TILDE}", "\N{CLAPPER BOARD}", '"q"', "Z"]
    (tmp_path / "text.txt").write_text(" ".join(words), encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    count_words(session, str(tmp_path / "text.txt"), str(tmp_path / "counts"))
    parts = sorted((tmp_path / "counts").glob("part-*"))
    assert len(parts) > 1
    expected = "".join(
        f"{word}\t{count}\n" for word, count in sorted(Counter(words).items())
    )
    assert "".join(part.read_text(encoding="utf-8") for part in parts) == expected


def test_count_words_does_not_overwrite_unrelated_files(spark, tmp_path):
    input_path = tmp_path / "text.txt"
    input_path.write_text("mine")
    for invalid_output_path in (tmp_path, input_path):
        with pytest.raises(FileExistsError):
            count_words(spark, str(input_path), str(invalid_output_path))
    assert input_path.read_text() == "mine"


def test_stored_counts_preserve_leading_byte_order_mark(spark, tmp_path):
    (tmp_path / "text.txt").write_text(" \N{BYTE ORDER MARK}word", encoding="utf-8")
    counts = count_words(spark, str(tmp_path / "text.txt"), str(tmp_path / "counts"))
    assert counts.collect() == [("\N{BYTE ORDER MARK}word", 1)]


def test_word_report_requires_input_and_overwrites_outputs(spark, tmp_path):
    input_path = tmp_path / "text.txt"
    report_path = tmp_path / "answer.txt"

    def run_report():
        return word_report(
            spark, str(input_path), "port", str(tmp_path / "counts"), str(report_path)
        )

    with pytest.raises(FileNotFoundError):
        run_report()
    input_path.write_text("sea-port port\nports port")
    run_report()
    assert report_path.read_text() == "port\t2\nsea-port\t1\n"
    input_path.write_text("inland")
    assert run_report().isEmpty()
    assert report_path.read_text() == ""
    assert [part.read_text() for part in (tmp_path / "counts").glob("part-*")] == [
        "inland\t1\n"
    ]
