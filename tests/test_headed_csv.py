"""Tests for loading CSV files without a declared schema. Malformed lines are synthetic."""

import pytest

from tallyhouse.cli import run_command
from tallyhouse.jobs.csv_loading import load_csv_by_header
from tallyhouse.plans import ratings, ratings_sql
from tallyhouse.sources.csv_files import csv_scan
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.snapshots import write_snapshot

FILES = {
    "stock-1.csv": 'id,price,"na,me",note\n1,2,"a ""b""",\n\n2,3\n',
    "stock-2.csv": '\nnote,"na,me",price,id\n, 7,2.5,-3\n,"open,1,1\n',
    "stock-3.csv": "id,price,other,note\n4,4,x,y\n",
    "stock-4.csv": 'id,id,"na,me",note\n',
    "shop_list[1].csv": "town\nDunwich\n",
}


def test_each_file_is_parsed_by_its_header_or_quarantined(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    run_command(spark, ["load-csv", str(tmp_path), str(tmp_path / "loaded")])
    loaded = load_csv_by_header(spark, str(tmp_path), str(tmp_path / "loaded"))
    stock_df = loaded.table("stock")
    assert stock_df.dtypes == [
        ("id", "bigint"),
        ("price", "double"),
        ("na,me", "string"),
        ("note", "string"),
    ]
    assert_same_rows(stock_df, [(1, 2.0, 'a "b"', None), (-3, 2.5, " 7", None)])
    rejected_rows = [
        ("refused_file", line)
        for name in ("stock-3.csv", "stock-4.csv")
        for line in FILES[name].split()
    ]
    malformed_rows = [("damaged_line", "2,3"), ("damaged_line", ',"open,1,1')]
    assert_same_rows(
        loaded.quarantine("stock").drop("file"), rejected_rows + malformed_rows
    )
    assert loaded.table("shop_list").collect() == [("Dunwich",)]


def test_header_applies_across_input_splits(spark, tmp_path):
    first = [f"{n},x{n}" for n in range(300)]
    second = [f"x{n},{n}" for n in range(300, 600)]
    (tmp_path / "pairs.csv").write_text(
        "\n".join(["number,name", *first, "name,number", *second])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert_same_rows(
        csv_scan(session, str(tmp_path / "pairs.csv")),
        [(n, f"x{n}", None) for n in range(600)],
    )


@pytest.mark.parametrize(
    ("of_ratings", "of_tags"),
    [
        (
            ["", "a,A,", "1,1.5,", ",A,a", "x,2,+07", f"x,{10**30},7", "1"],
            ["a,a", "1,2"],
        ),
        (['"a,b', "a,b", "1,2"], ["only.one`"]),
    ],
)
def test_header_edge_cases_match_reference_sql(spark, tmp_path, of_ratings, of_tags):
    snapshot = write_snapshot(
        tmp_path,
        ratings_csv=list(enumerate(of_ratings)),
        tags_csv=list(enumerate(of_tags)),
    )
    assert_matches_sql(
        ratings.load_csv_by_header(spark, snapshot),
        ratings_sql.LOAD_CSV_BY_HEADER,
        snapshot,
    )
