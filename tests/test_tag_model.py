"""Test the distributed tag models against an exact reference solution."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.models.evaluation import cross_validate, fit_holdout, fit_in_sample
from tallyhouse.models.examples import (
    split_copies,
    tag_examples,
    train_test_split,
    check_training_data,
)
from tallyhouse.models.features import IN_SAMPLE, TfIdf, learn_vocabulary
from tallyhouse.models.sgd import train_by_epochs
from tallyhouse.models.tag_model import TagModel, predict_clipped
from tallyhouse.operators.tag_pairs import count_labelled_tags
from tallyhouse.plans import models, streams
from tallyhouse.plans.ratings_sql import DELIVERED_TAGS, LABELLED_PAIRS
from tests.builders import ratings, stop_words, tags
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.exact_model import ExactModel, root_mean_square

SYNTHETIC_TAG_RATINGS = [
    ("great", 5.0),
    ("Fine, really", 3.0),
    ("the awful", 1.0),
] * 100


def create_labelled_tags(spark, rows):
    """Create labelled tags from (tag, rating) pairs, assigning each pair a distinct user."""
    return count_labelled_tags(
        ratings(
            spark, [(user_id, 1, rating, 0) for user_id, (_, rating) in enumerate(rows)]
        ),
        tags(spark, [(user_id, 1, tag, 0) for user_id, (tag, _) in enumerate(rows)]),
    )


def texts(spark, *values):
    return tags(spark, [(0, 0, value, 0) for value in values])


def labelled_rows(snapshot, condition="true"):
    return fetch_sql_rows(
        f"SELECT tag, rating FROM ({LABELLED_PAIRS}) WHERE {condition}", snapshot
    )


def rmse_against_exact(reference, scored_rows):
    assert all((row.tag is None) == (row.prediction is None) for row in scored_rows)
    tagged_rows = [row for row in scored_rows if row.tag is not None]
    return root_mean_square(
        reference.predict([row.tag for row in tagged_rows])
        - [row.prediction for row in tagged_rows]
    )


@pytest.fixture(scope="module")
def exact(medium_snapshot):
    return ExactModel(labelled_rows(medium_snapshot))


@pytest.mark.parametrize(
    "snapshot", ["small_snapshot", "medium_snapshot", "awkward_snapshot"]
)
def test_fitted_weights_minimise_objective(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    reference = ExactModel(labelled_rows(data_dir))
    report = models.fit_rating_model(spark, data_dir).collect()
    weights_by_term = {row.term: row.weight for row in report}
    intercept = weights_by_term.pop("(intercept)")
    assert sorted(weights_by_term) == reference.terms
    weights = np.array([weights_by_term[term] for term in reference.terms])
    assert reference.objective(weights, intercept) <= reference.minimum() * 1.001
    ((row_count, rmse),) = {(row.training_rows, row.rmse) for row in report}
    assert (row_count, rmse) == (
        len(reference.tags),
        pytest.approx(reference.training_error(weights, intercept)),
    )


def test_every_stored_tag_is_scored(spark, medium_snapshot, exact):
    scored_rows = models.predict_raw(spark, medium_snapshot).collect()
    assert_same_rows(
        [row[:4] for row in scored_rows],
        fetch_sql_rows("FROM movie_tags", medium_snapshot),
    )
    assert rmse_against_exact(exact, scored_rows) < 0.01


def test_every_streamed_tag_is_scored_by_saved_model(spark, medium_snapshot, exact):
    scored_rows = streams.stream_tag_scoring(spark, medium_snapshot).collect()
    assert_same_rows(
        [row[:4] for row in scored_rows],
        fetch_sql_rows(DELIVERED_TAGS, medium_snapshot),
    )
    assert rmse_against_exact(exact, scored_rows) < 0.01


def test_predicts_intercept_for_out_of_vocabulary_tags(spark, tmp_path):
    fitted_model = fit_in_sample(
        create_labelled_tags(spark, SYNTHETIC_TAG_RATINGS)
    ).model
    fitted_model.save(spark, str(tmp_path))
    model = TagModel.load(spark, str(tmp_path))
    assert model == fitted_model
    predictions = [
        row.prediction
        for row in model.predict(
            texts(spark, None, " ", "unseen", " GREAT! ")
        ).collect()
    ]
    assert predictions == [
        None,
        model.intercept,
        model.intercept,
        pytest.approx(5.0, abs=0.01),
    ]


@pytest.mark.parametrize(
    "rows", [[("same", 4.0), ("rating", 4.0)], [("?", 3.0), ("", 5.0)], [("only", 4.0)]]
)
def test_predicts_mean_when_training_data_has_no_signal(spark, rows):
    model = fit_in_sample(create_labelled_tags(spark, rows)).model
    assert model.predict(texts(spark, "same only")).first().prediction == 4.0


def test_very_long_tag_is_not_truncated(spark):
    tag = " ".join(f"w{i}" for i in range(100_000)) + " end end"
    top_term = learn_vocabulary(
        tag_examples(create_labelled_tags(spark, [(tag, 3.0)])), IN_SAMPLE
    ).first()
    assert top_term == ("end", 2, 1, 1.0)


def test_clipped_predictions_stay_within_rating_range(spark):
    model = TagModel(
        TfIdf(["bad", "good"], [1.0, 1.0], [1, 1], False), [-9.0, 9.0], 3.25
    )
    tags_df = texts(spark, "good", "bad", "other", None, "", "\N{NO-BREAK SPACE}\t")
    assert [row.prediction for row in predict_clipped(model, tags_df).collect()] == [
        5.0,
        0.5,
        3.25,
        2.5,
        2.5,
        2.5,
    ]
    assert {row.prediction for row in predict_clipped(None, tags_df).collect()} == {2.5}


@pytest.mark.parametrize(
    ("words", "blanks", "status"),
    [(99, 0, "too_few_rows"), (49, 51, "too_few_tags"), (50, 50, "ok")],
)
def test_training_data_check_requires_minimum_rows_and_tags(
    spark, words, blanks, status
):
    labelled_df = create_labelled_tags(
        spark, [("fine", 3.0)] * words + [("\t", 3.0)] * blanks + [("", 3.0)] * 9
    )
    assert check_training_data(labelled_df).collect() == [
        (words + blanks, words, status)
    ]
    report = fit_holdout(labelled_df, stop_words(spark)).error().first()
    assert (report.status, report.labelled_rows, report.rmse is None) == (
        status,
        words,
        status != "ok",
    )


def test_train_test_split_is_complete_proportional_and_deterministic(
    spark, medium_snapshot
):
    split = models.train_test_split(spark, medium_snapshot).collect()
    assert_same_rows(
        [row[:4] for row in split],
        [
            row
            for row in fetch_sql_rows(LABELLED_PAIRS, medium_snapshot)
            if row[3].strip()
        ],
    )
    assert np.mean([row.side == "test" for row in split]) == pytest.approx(
        0.3, abs=2 / math.sqrt(len(split))
    )
    labelled_df = create_labelled_tags(spark, SYNTHETIC_TAG_RATINGS)
    assert_same_rows(
        split_copies(labelled_df),
        split_copies(labelled_df.repartition(5).sortWithinPartitions("tag")),
    )
    assert set(split_copies(labelled_df).collect()) != set(
        split_copies(labelled_df, seed=1).collect()
    )


def test_heavily_duplicated_row_is_split_proportionally(spark):
    labelled_df = count_labelled_tags(
        ratings(spark, [(1, 1, 4.0, 0)] * 100), tags(spark, [(1, 1, "again", 0)] * 250)
    )
    assert Counter(row.side for row in train_test_split(labelled_df).collect()) == {
        "train": 17_500,
        "test": 7_500,
    }


def test_holdout_model_is_fitted_on_training_set_only(spark, medium_snapshot):
    split = models.train_test_split(spark, medium_snapshot).collect()
    train, test = (
        [(row.tag, row.rating) for row in split if row.side == subset]
        for subset in ("train", "test")
    )
    reference = ExactModel(
        train,
        50,
        False,
        {word for (word,) in fetch_sql_rows("FROM stop_words", medium_snapshot)},
    )
    baseline_rmse = root_mean_square(
        reference.ratings.mean() - np.array([rating for _, rating in test])
    )
    expected = (
        "ok",
        len(split),
        len(test),
        pytest.approx(reference.error(test), rel=1e-3),
        pytest.approx(baseline_rmse),
    )
    assert models.holdout_rmse(spark, medium_snapshot).collect() == [expected]

    scored_rows = [
        row
        for row in models.predict_clipped(spark, medium_snapshot).collect()
        if (row.tag or "").strip()
    ]
    expected_predictions = reference.predict([row.tag for row in scored_rows]).clip(
        0.5, 5.0
    )
    assert (
        root_mean_square(expected_predictions - [row.prediction for row in scored_rows])
        < 0.01
    )


def test_holdout_model_beats_baseline_on_synthetic_signal(spark):
    report = (
        fit_holdout(
            create_labelled_tags(spark, SYNTHETIC_TAG_RATINGS), stop_words(spark, "the")
        )
        .error()
        .first()
    )
    assert report.rmse < 0.1 and report.baseline_rmse > 1.5


def test_cross_validation_matches_exact_fits(spark, small_snapshot):
    report = models.cross_validate_rating_model(spark, small_snapshot).collect()
    assert [row[:2] for row in report] == [
        (exponent, fold) for exponent in (-4, -3, -2) for fold in range(3)
    ]
    for exponent, fold, *metrics in report:
        train, test = (
            labelled_rows(small_snapshot, f"user_id % 3 {operator} {fold}")
            for operator in ("<>", "=")
        )
        expected_rmse = ExactModel(train, penalty=10.0**exponent).error(test)
        assert metrics == [
            len(train),
            len(test),
            pytest.approx(expected_rmse, rel=0.005),
        ]


def test_fold_with_empty_train_or_test_set_has_null_rmse(spark):
    single_user_df = count_labelled_tags(
        ratings(spark, [(-1, 1, 4.0, 0)]), tags(spark, [(-1, 1, "fine", 0)])
    )
    assert cross_validate(single_user_df, [-4]).collect() == [
        (-4, 0, 1, 0, None),
        (-4, 1, 1, 0, None),
        (-4, 2, 0, 1, None),
    ]


def test_sgd_converges_and_stops_early(spark, medium_snapshot, exact):
    history = models.train_by_epochs(spark, medium_snapshot).collect()
    losses = [row.loss for row in history]
    assert [row.epoch for row in history] == list(range(1, len(history) + 1))
    assert exact.minimum() <= min(losses) <= exact.minimum() * 1.05
    assert all(
        losses[i] > min(losses[:i]) - 0.001 for i in range(len(losses) - 5, len(losses))
    )
    assert losses[-6] <= min(losses[:-6]) - 0.001


def test_sgd_does_not_depend_on_parallelism(spark, monkeypatch):
    examples = tag_examples(
        create_labelled_tags(
            spark, [(f"w{n % 90} x{n // 90}", 1.0 + n % 90 % 4) for n in range(6000)]
        )
    )
    features = TfIdf.fit(examples, IN_SAMPLE)
    losses = []
    for parallelism in (1, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        losses.append(
            [
                row.loss
                for row in train_by_epochs(examples, features, max_epochs=2)[
                    1
                ].collect()
            ]
        )
    assert losses[0] == pytest.approx(losses[1], rel=1e-12)


def test_sharded_sgd_handles_skewed_tag_distribution(spark):
    rows = [
        (f"w{i % 40} good" if i % 3 else f"w{i % 40}", 2.0 + i % 3) for i in range(400)
    ]
    rows += [("good again", 5.0)] * 800
    examples = tag_examples(create_labelled_tags(spark, rows))
    reference = ExactModel(rows)
    model, history = train_by_epochs(
        examples, TfIdf.fit(examples, IN_SAMPLE), max_epochs=8, examples_per_shard=30
    )
    model_loss = reference.objective(np.array(model.weights), model.intercept)
    assert history.count() <= 8
    assert min(row.loss for row in history.collect()) == pytest.approx(model_loss)
    assert model_loss - reference.minimum() < 0.05 * reference.ratings.var()
