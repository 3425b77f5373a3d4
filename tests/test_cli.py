import pytest

from tallyhouse.cli import run_command
from tests.builders import at, message, messages, payload, posts


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a path under ``tmp_path`` and returns captured stdout."""

    def run_cli(command):
        run_command(
            spark, [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        )
        return capsys.readouterr().out

    return run_cli


def test_topic_to_leaderboard_end_to_end(spark, tmp_path, run):
    messages(
        spark, [message(0, payload("repost", "bob", "p1", at("10:05")))]
    ).write.parquet(str(tmp_path / "topic"))
    posts(spark, [("p1", "ann", at("09:00"))]).write.parquet(str(tmp_path / "posts"))
    assert '"repost"' in run("peek @topic")
    run("import @warehouse --posts @posts")
    run("ingest @topic @warehouse --batch-size 10")
    assert "2024-03-10 10:00" in run("update @warehouse")
    assert "|engagement_score|1|bob|37|" in run(
        "leaderboard @warehouse --hour 2024-03-10T10:30"
    ).replace(" ", "")
    run("compact @warehouse")
    run(
        "ingest @topic @warehouse --group audit --setting latestFirst=true --with-facts"
    )
    output = run("top-users @warehouse -k 1").replace(" ", "")
    assert "|engagement_score|1|bob|0|37|0|1|" in output and "|2|" not in output


def test_csv_to_scored_tags_end_to_end(spark, tmp_path, run):
    (tmp_path / "ratings.csv").write_text("1,1,5.0,0\n2,1,1.0,0\n")
    (tmp_path / "tags.csv").write_text("1,1,great,0\n2,1,awful,0\n")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "new.csv").write_text("3,1,Great!,0\n")
    run("stage @ @staged")
    run("fit-tag-model @staged @model")
    for _ in range(2):
        run("score-tags @model @inbox @scoring")
    (scored_row,) = spark.read.parquet(
        str(tmp_path / "scoring" / "predictions")
    ).collect()
    assert scored_row.prediction == pytest.approx(5.0, abs=0.01)


def test_backlog_is_validated_loaded_and_streamed(spark, tmp_path, run):
    values = [
        payload("like", "bob", "p1", at("10:05")),
        payload("like", "x" * 22, "p1"),
    ]
    messages(
        spark, [message(offset, value) for offset, value in enumerate(values)]
    ).write.parquet(f"{tmp_path}/topic")
    assert "max_length" in run("check @topic @warehouse")
    run("load @topic @warehouse backlog")
    assert spark.read.parquet(f"{tmp_path}/warehouse/raw_events").count() == 1
    assert "bob" in run("follow-topic leaderboard @topic @live")


def test_file_ingestion_and_report_commands(spark, tmp_path, run):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "ratings.csv").write_text("1,1,5.0,0\n")
    assert "5.0" in run("follow-files user-ratings @inbox @running")
    run("merge-ratings @inbox/ratings.csv @store first")
    assert spark.read.parquet(f"{tmp_path}/store/ratings").count() == 1

    (tmp_path / "inbox" / "tags.csv").write_text("1,1,great,60\n")
    (tmp_path / "words.txt").write_text("the\n")
    assert "timeDifference:60.00" in run(
        "ratings-report @inbox @report --preset holdout --stop-words @words.txt"
    )
    run("word-report @words.txt the @counts @answer")
    assert (tmp_path / "answer").read_text() == "the\t1\n"


def test_query_command_runs_query_by_name(spark, tmp_path, awkward_snapshot, run):
    run(f"query good_rating_count {awkward_snapshot} --output @answer")
    assert spark.read.parquet(str(tmp_path / "answer")).collect() == [(4,)]
    with pytest.raises(SystemExit):
        run(f"query no_such_query {awkward_snapshot}")
