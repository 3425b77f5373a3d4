"""TF-IDF features for tag text."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    inline,
    lit,
    log,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.columns import with_computed_once
from tallyhouse.functions.text import tag_words, word_bigrams
from tallyhouse.schemas import INT, TEXT, columns
from tallyhouse.sources.tables import create_local_df


@dataclass(frozen=True)
class FeaturePreset:
    """Vocabulary settings: the maximum number of terms and whether to include bigrams."""

    name: str
    max_terms: int
    with_pairs: bool


# The large-vocabulary model is evaluated in-sample, and the small-vocabulary model on a holdout set.
IN_SAMPLE = FeaturePreset("in_sample", max_terms=5000, with_pairs=True)
HOLDOUT = FeaturePreset("holdout", max_terms=50, with_pairs=False)


def tag_terms(df: DataFrame, with_bigrams: bool) -> DataFrame:
    """Tokenise ``tag`` into a ``terms`` column of words and, optionally, bigrams. A null tag yields no terms."""
    tokenised = with_computed_once(df, terms=tag_words(coalesce("tag", lit(""))))
    words = col("terms")
    return (
        tokenised.withColumn("terms", concat(words, word_bigrams(words)))
        if with_bigrams
        else tokenised
    )


def learn_vocabulary(
    examples: DataFrame, preset: FeaturePreset, stop_words: DataFrame | None = None
) -> DataFrame:
    """Return the preset's most frequent terms with ``occurrences``, ``documents`` and smoothed ``idf``.

    Ties are broken by term. Every copy of an example counts as a document, even if it has no terms.
    """
    counts = (
        with_computed_once(
            tag_terms(examples, preset.with_pairs), once_each=array_distinct("terms")
        )
        .selectExpr(
            "copies",
            "size(once_each) AS kinds",
            "posexplode(concat(once_each, terms)) AS (index, term)",
        )
        .groupBy("term")
        .agg(
            expr("sum(if(index >= kinds, copies, 0)) AS occurrences"),
            expr("sum(if(index < kinds, copies, 0)) AS documents"),
        )
    )
    if stop_words is not None:
        counts = counts.join(stop_words.selectExpr("word AS term"), "term", "left_anti")
    total_documents = examples.agg(F.sum("copies")).scalar()
    return (
        counts.orderBy(desc("occurrences"), "term")
        .limit(preset.max_terms)
        .withColumn("idf", log((1 + total_documents) / (1 + col("documents"))) + 1)
    )


def scale_features(df: DataFrame, factors: Sequence[float]) -> DataFrame:
    """Multiply the ``features`` vector element-wise by ``factors``."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(factors or [0.0]),
        inputCol="features",
        outputCol="scaled",
    )
    return scaler.transform(df).drop("features").withColumnRenamed("scaled", "features")


@dataclass(frozen=True)
class TfIdf:
    """A fitted TF-IDF vocabulary. The preset caps its size, so it is small enough to serialise with every task."""

    terms: list[str]
    idf: list[float]
    documents: list[int]
    with_pairs: bool

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        preset: FeaturePreset,
        stop_words: DataFrame | None = None,
    ) -> "TfIdf":
        """Fit the vocabulary on the output of ``tag_examples``."""
        vocab = (
            learn_vocabulary(examples, preset, stop_words)
            .toArrow()
            .sort_by("term")
            .to_pydict()
        )
        return cls(vocab["term"], vocab["idf"], vocab["documents"], preset.with_pairs)

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # MLlib rejects an empty vocabulary, so fall back to an empty-string placeholder that never matches.
        return CountVectorizerModel.from_vocabulary(
            self.terms or [""], inputCol="terms", outputCol="features"
        )

    def _count_terms(self, df: DataFrame) -> DataFrame:
        # Clear the metadata for thousands of features, which would otherwise be copied with every plan and task.
        return self._counter.transform(df).withMetadata("features", {})

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the sparse L2-normalised TF-IDF vector of ``tag``. Out-of-vocabulary terms are ignored."""
        weighted = scale_features(
            self._count_terms(tag_terms(df, self.with_pairs)), self.idf
        )
        normalised = Normalizer(p=2.0, inputCol="features", outputCol="unit").transform(
            weighted
        )
        return normalised.select(*df.columns, col("unit").alias("features"))

    def term_vectors(self, spark: SparkSession) -> DataFrame:
        """Return a one-hot ``features`` vector for each vocabulary term."""
        terms_df = create_local_df(
            spark, columns(terms=ArrayType(TEXT)), [([term],) for term in self.terms]
        )
        return self._count_terms(terms_df.coalesce(1)).select("features")

    def term_weights(self, tags: DataFrame) -> DataFrame:
        """Return the TF-IDF weights of each distinct tag in long format, one row per tag and term it contains."""
        term_lookup = create_local_df(
            tags.sparkSession, columns(index=INT, term=TEXT), enumerate(self.terms)
        )
        return (
            self.transform(tags.select("tag").dropna().distinct())
            .select("tag", unwrap_udt("features").alias("vector"))
            .select(
                "tag",
                inline(arrays_zip("vector.indices", "vector.values")).alias(
                    "index", "weight"
                ),
            )
            .join(broadcast(term_lookup), "index")
            .select("tag", "term", "weight")
        )
