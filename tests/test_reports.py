from decimal import Decimal

import pytest

from tallyhouse.jobs import reports
from tallyhouse.models.features import HOLDOUT, IN_SAMPLE
from tallyhouse.plans import ratings, ratings_sql
from tallyhouse.sources.csv_files import RATINGS_CSV, TAGS_CSV
from tests.comparison import fetch_sql_rows
from tests.exact_model import ExactModel


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "ratings.csv").write_text(
        f"{RATINGS_CSV.header}\n1,10,4.0,1000\n1,20,4.0,2000\n2,10,1.0,4000\n"
    )
    (tmp_path / "tags.csv").write_text(
        f'{TAGS_CSV.header}\n1,10,"?, !",1100\n2,10,!,3899\n3,10,unrated,1\n'
    )
    return tmp_path


def run_sql_on_delivery(sql, snapshot):
    """Run SQL against the delivered ratings and tags CSVs in place of the stored tables."""
    ctes = f"movie_ratings AS ({ratings_sql.DELIVERED_RATINGS}), movie_tags AS ({ratings_sql.DELIVERED_TAGS})"
    return fetch_sql_rows(f"WITH {ctes} FROM ({sql})", snapshot)


def test_each_preset_overwrites_report_with_its_own_output(spark, delivery):
    report_path = delivery / "report.txt"
    count_lines = "ratings:3 tags:3\nfilmsUnique:2 usersUnique:2\ngoodRating:2\n"
    reports.ratings_report(spark, str(delivery), str(report_path), IN_SAMPLE)
    assert (
        report_path.read_text()
        == count_lines + "timeDifference:100\navgRating:2.5\nrmse:1.5\n"
    )
    reports.ratings_report(spark, str(delivery), str(report_path), HOLDOUT)
    assert (
        report_path.read_text()
        == count_lines + "timeDifference:100.50\navgRating:2.5000\nrmse:null\n"
    )


def test_failure_preserves_existing_report(spark, delivery, monkeypatch):
    def fail(labelled_df):
        raise RuntimeError("made-up failure")

    report_path = delivery / "report.txt"
    report_path.write_text("earlier")
    monkeypatch.setattr(reports, "fit_in_sample", fail)
    with pytest.raises(RuntimeError, match="made-up failure"):
        reports.ratings_report(spark, str(delivery), str(report_path))
    assert report_path.read_text() == "earlier"


def test_reports_match_reference_metrics_on_snapshot(spark, medium_snapshot):
    ((num_ratings, num_tags, num_movies, num_users, num_good_ratings),) = (
        run_sql_on_delivery(ratings_sql.RATING_COUNTS, medium_snapshot)
    )
    ((_, _, mean_delay),) = run_sql_on_delivery(
        ratings_sql.MEAN_TAG_DELAY, medium_snapshot
    )
    ((_, mean_rating, _),) = run_sql_on_delivery(
        ratings_sql.MEAN_OF_USER_MEANS, medium_snapshot
    )
    rows = [
        (tag, rating)
        for _, _, rating, tag in run_sql_on_delivery(
            ratings_sql.LABELLED_PAIRS, medium_snapshot
        )
    ]
    count_lines = [
        f"ratings:{num_ratings} tags:{num_tags}",
        f"filmsUnique:{num_movies} usersUnique:{num_users}",
        f"goodRating:{num_good_ratings}",
    ]

    *metric_lines, rmse_line = ratings.ratings_report_in_sample(
        spark, medium_snapshot
    ).first()
    assert metric_lines == [
        *count_lines,
        f"timeDifference:{mean_delay:.0f}",
        f"avgRating:{Decimal(f'{mean_rating:.5f}').normalize()}",
    ]
    assert float(rmse_line.removeprefix("rmse:")) == pytest.approx(
        ExactModel(rows).error(rows), abs=0.001
    )

    *metric_lines, rmse_line = ratings.ratings_report_holdout(
        spark, medium_snapshot
    ).first()
    assert metric_lines == [
        *count_lines,
        f"timeDifference:{mean_delay:.2f}",
        f"avgRating:{mean_rating:.4f}",
    ]
    reference_model = ExactModel(
        rows,
        50,
        False,
        {word for (word,) in fetch_sql_rows("FROM stop_words", medium_snapshot)},
    )
    assert float(rmse_line.removeprefix("rmse:")) == pytest.approx(
        reference_model.error(rows), rel=0.15
    )
