"""Linear regression model that predicts a rating from tag text."""

from dataclasses import astuple, dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    unwrap_udt,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType

from tallyhouse.functions.text import is_blank
from tallyhouse.models.features import TfIdf, scale_features
from tallyhouse.operators.ratings import RATING_SCALE
from tallyhouse.schemas import DOUBLE, LONG, TEXT, columns
from tallyhouse.session import cached
from tallyhouse.sources.files import check_safe_to_overwrite
from tallyhouse.sources.tables import create_local_df

# L2 regularisation strength, and the fallback rating used when no prediction can be made from a tag.
PENALTY = 1e-4
NEUTRAL_RATING = 2.5

INTERCEPT_TERM = "(intercept)"

_SAVED_MODEL_SCHEMA = columns(
    terms=ArrayType(TEXT),
    idf=ArrayType(DOUBLE),
    documents=ArrayType(LONG),
    with_pairs=BooleanType(),
    weights=ArrayType(DOUBLE),
    intercept=DOUBLE,
)


def _build_penalty_rows(
    spark: SparkSession, features: TfIdf, strength: float, mean_label: float
) -> DataFrame:
    """Build one synthetic training row per term that adds ``strength`` times its squared weight to the loss.

    MLlib standardises features, which makes its built-in penalty so steep for rare terms that the solver needs
    hundreds of iterations. These rows contribute to the feature variance, so it converges in a few dozen. They
    have a large magnitude and a tiny sample weight to avoid biasing the intercept.
    """
    magnitude = 1e6
    vectors = scale_features(
        features.term_vectors(spark), [magnitude] * len(features.terms)
    )
    return vectors.withColumns(
        {"weight": lit(strength / magnitude**2), "label": lit(mean_label)}
    )


@dataclass(frozen=True)
class TagModel:
    """Linear model with one weight per term. With no training data, it has no intercept and predicts neutrally."""

    features: TfIdf
    weights: list[float]
    intercept: float | None

    @classmethod
    def fit(
        cls, examples: DataFrame, features: TfIdf, penalty: float = PENALTY
    ) -> "TagModel":
        """Fit a ridge regression, minimising the MSE over labelled rows plus ``penalty`` times the squared weights.

        Fitting each tag's mean rating, weighted by its row count, is equivalent to fitting the individual rows.
        """
        labelled = examples.selectExpr(
            "tag", "double(copies) AS weight", "rating_sum / copies AS label"
        )
        row_count, mean_label, has_label_variance = labelled.selectExpr(
            "sum(weight)",
            "sum(weight * label) / sum(weight)",
            "min(label) < max(label)",
        ).first()
        if not has_label_variance or not features.terms:
            return cls(features, [0.0] * len(features.terms), mean_label)

        penalty_rows = _build_penalty_rows(
            examples.sparkSession, features, row_count * penalty, mean_label
        )
        with cached(
            features.transform(labelled).drop("tag").unionByName(penalty_rows)
        ) as training_df:
            model = LinearRegression(
                weightCol="weight", solver="l-bfgs", maxIter=1000, tol=1e-4
            ).fit(training_df)
        return cls(features, model.coefficients.toArray().tolist(), model.intercept)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column to a batch or streaming DataFrame, null where ``tag`` is null."""
        contributions = unwrap_udt("features")["values"]
        intercept = NEUTRAL_RATING if self.intercept is None else self.intercept
        prediction = aggregate(contributions, lit(intercept), lambda acc, x: acc + x)
        scored = scale_features(self.features.transform(df), self.weights)
        return scored.select(
            *df.columns, when(isnotnull("tag"), prediction).alias("prediction")
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the ``weight`` of the intercept and of each term, or no rows if there was no training data."""
        rows = [
            (INTERCEPT_TERM, self.intercept),
            *zip(self.features.terms, self.weights, strict=True),
        ]
        return create_local_df(
            spark,
            columns(term=TEXT, weight=DOUBLE),
            [] if self.intercept is None else rows,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the directory ``path`` as a single Parquet row, overwriting any existing model."""
        check_safe_to_overwrite(spark, path, "part-*.parquet")
        row = (*astuple(self.features), self.weights, self.intercept)
        create_local_df(spark, _SAVED_MODEL_SCHEMA, [row]).write.mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TagModel":
        """Load a model written by ``save``."""
        *tfidf_fields, weights, intercept = (
            spark.read.schema(_SAVED_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(TfIdf(*tfidf_fields), weights, intercept)


def predict_clipped(model: TagModel | None, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` clipped to the rating scale, using the neutral rating for null or blank tags or no model."""
    if model is None:
        return df.withColumn("prediction", lit(NEUTRAL_RATING).cast("float"))
    clipped = greatest(
        lit(min(RATING_SCALE)), least(lit(max(RATING_SCALE)), "prediction")
    )
    prediction = when(~is_blank(col("tag")), clipped).otherwise(NEUTRAL_RATING)
    return model.predict(df).withColumn("prediction", prediction.cast("float"))


def rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled row count and ``rmse`` of scored ``tag_examples`` (null RMSE if empty)."""
    squared_error = "rating_squares - 2 * prediction * rating_sum + copies * prediction * prediction"
    return predictions.selectExpr(
        "coalesce(sum(copies), 0) AS rows",
        f"sqrt(abs(sum({squared_error})) / sum(copies)) AS rmse",
    )
