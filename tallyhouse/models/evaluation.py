"""Train and evaluate the tag model in-sample, on a holdout set, or with cross-validation grouped by user.

Each method takes the output of ``count_labelled_tags``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallyhouse.models.examples import (
    split_copies,
    tag_examples,
    check_training_data,
    drop_blank_tags,
)
from tallyhouse.models.features import HOLDOUT, IN_SAMPLE, TfIdf, learn_vocabulary
from tallyhouse.models.tag_model import TagModel, rmse
from tallyhouse.schemas import DOUBLE, INT, LONG, TEXT, columns
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.tables import create_local_df

_HOLDOUT_REPORT_SCHEMA = columns(
    status=TEXT, labelled_rows=LONG, test_rows=LONG, rmse=DOUBLE, baseline_rmse=DOUBLE
)
_FOLD_REPORT_SCHEMA = columns(
    penalty_exponent=INT, fold=INT, training_rows=LONG, test_rows=LONG, rmse=DOUBLE
)


def preset_vocabularies(labelled: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the vocabulary of each preset, learned without a train/test split."""
    examples = materialize(tag_examples(labelled))
    in_sample_vocab = learn_vocabulary(examples, IN_SAMPLE).select(
        lit(IN_SAMPLE.name).alias("preset"), "*"
    )
    holdout_vocab = learn_vocabulary(drop_blank_tags(examples), HOLDOUT, stop_words)
    return in_sample_vocab.unionByName(
        holdout_vocab.withColumn("preset", lit(HOLDOUT.name))
    )


@dataclass(frozen=True)
class InSampleFit:
    """The large-vocabulary model fitted on all labelled rows, including those with blank tags."""

    model: TagModel
    examples: DataFrame

    def error(self) -> DataFrame:
        """Return a single row with the training row count and training RMSE."""
        return rmse(self.model.predict(self.examples)).toDF("training_rows", "rmse")

    def report(self) -> DataFrame:
        """Return the model coefficients, with the training row count and RMSE on every row."""
        train_count, train_rmse = self.error().first()
        return self.model.coefficients(self.examples.sparkSession).withColumns(
            {
                "training_rows": lit(train_count).cast("long"),
                "rmse": lit(train_rmse).cast("double"),
            }
        )


def fit_in_sample(labelled: DataFrame) -> InSampleFit:
    """Fit the vocabulary and weights on all labelled rows."""
    examples = materialize(tag_examples(labelled))
    return InSampleFit(TagModel.fit(examples, TfIdf.fit(examples, IN_SAMPLE)), examples)


@dataclass(frozen=True)
class HoldoutFit:
    """The small-vocabulary model fitted on the training set. ``model`` is None unless ``status`` is 'ok'."""

    status: str
    labelled_rows: int
    model: TagModel | None
    train: DataFrame
    test: DataFrame

    def error(self) -> DataFrame:
        """Return a single row with the test RMSE of the model and of a baseline that predicts the training mean."""
        spark = self.test.sparkSession
        metrics = (None, None, None)
        if self.model:
            mean = self.train.selectExpr("sum(rating_sum) / sum(copies)").scalar()
            model_preds = self.model.predict(self.test)
            baseline_preds = self.test.withColumn("prediction", mean)
            model_error, baseline_error = run_concurrently(
                spark, rmse(model_preds).first, rmse(baseline_preds).first
            )
            metrics = (model_error.rows, model_error.rmse, baseline_error.rmse)
        return create_local_df(
            spark, _HOLDOUT_REPORT_SCHEMA, [(self.status, self.labelled_rows, *metrics)]
        )


def fit_holdout(labelled: DataFrame, stop_words: DataFrame) -> HoldoutFit:
    """Split the rows with non-blank tags and, if there is enough data, fit on the training set only."""
    examples = materialize(tag_examples(split_copies(labelled), "side"))
    data_check = check_training_data(examples).first()
    nonblank = drop_blank_tags(examples)
    train = nonblank.filter("side = 'train'")
    test = nonblank.filter("side = 'test'")
    model = (
        TagModel.fit(train, TfIdf.fit(train, HOLDOUT, stop_words))
        if data_check.status == "ok"
        else None
    )
    return HoldoutFit(data_check.status, data_check.nonblank_rows, model, train, test)


def cross_validate(
    labelled: DataFrame, penalty_exponents: Sequence[int] = (-4, -3, -2), folds: int = 3
) -> DataFrame:
    """Return the large-vocabulary model's RMSE for each fold and each penalty ``10 ** exponent``.

    Folds are grouped by user, and the vocabulary and weights are fitted on the training folds only. The RMSE is null
    if the training or test set is empty.
    """
    spark = labelled.sparkSession
    examples = materialize(
        tag_examples(labelled.withColumn("fold", pmod("user_id", lit(folds))), "fold")
    )
    n_total = examples.agg(F.sum("copies")).first()[0] or 0

    def evaluate_fold(fold: int) -> list[tuple]:
        train = examples.filter(col("fold") != fold)
        test = examples.filter(col("fold") == fold)
        tfidf = TfIdf.fit(train, IN_SAMPLE)

        def evaluate_penalty(exponent: int) -> tuple:
            n_test, test_rmse = rmse(
                TagModel.fit(train, tfidf, 10.0**exponent).predict(test)
            ).first()
            return (
                exponent,
                fold,
                n_total - n_test,
                n_test,
                test_rmse if n_test < n_total else None,
            )

        return run_concurrently(
            spark,
            *[partial(evaluate_penalty, exponent) for exponent in penalty_exponents]
        )

    results = run_concurrently(
        spark, *[partial(evaluate_fold, fold) for fold in range(folds)]
    )
    return create_local_df(
        spark,
        _FOLD_REPORT_SCHEMA,
        sorted(row for fold_rows in results for row in fold_rows),
    )
