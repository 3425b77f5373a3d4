"""Document quality classifier using gradient-boosted trees, with text statistics as the only features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tallyhouse.functions.arrays import to_lists
from tallyhouse.llm.boosting import BoostingParams, Forest
from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.steps import settle
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.workers import map_batches, prepare_workers

MAX_EXAMPLES = 50_000


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _compute_statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    features = _statistics_matrix(batch["text"])
    feature_vectors = to_lists(
        features.ravel(), np.full(len(features), features.shape[1])
    )
    return batch.drop_columns("text").append_column("statistics", feature_vectors)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality from 0 to 1. The model is a few kilobytes regardless of the training data."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        params: BoostingParams = BoostingParams(),
    ) -> "QualityClassifier":
        """Train on the documents whose ``doc_id`` has a ``label_col`` value of 0 or 1 in ``labels``.

        At most ``max_examples`` are sampled by id hash, featurized on the executors and collected to the driver.
        Other labels and null ids are ignored, and conflicting labels for an id resolve to 0. Every row of ``docs``
        with a labelled id counts as an example. If there are no examples, every text scores 0.5.
        """
        valid = (
            labels.filter(col(label_col).isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min(label_col).cast("int").alias("label"))
        )
        matched = settle(
            valid.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        # Prefilter by id hash so the final sort-and-limit task only sees a small multiple of max_examples rows.
        fraction = (2 * max_examples + 100) / max(matched.count(), 1)
        hash_order = [xxhash64("doc_id"), "doc_id"]
        prefiltered = matched.filter(xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
        sampled = broadcast(prefiltered.orderBy(*hash_order).limit(max_examples))
        texts = docs.select(col("doc_id").cast("long"), text_or_empty()).join(
            sampled, "doc_id"
        )
        featurized = map_batches(
            texts,
            _compute_statistics,
            "doc_id long, label int, statistics array<double>",
        )
        examples = (
            featurized.orderBy(*hash_order, "statistics").limit(max_examples).toArrow()
        )
        features = (
            examples["statistics"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(examples) or 1, -1)
        )
        return cls(Forest.fit(features, examples["label"].to_numpy(), params))

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the predicted probability that ``text`` has label 1.

        Null text is scored as an empty string. Only ``text`` is used, and no shuffle is needed.
        """
        return docs.withColumn(output_col, self._probability(docs))

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(self.forest.probabilities(_statistics_matrix(texts)))

        prepare_workers(docs.sparkSession)
        return predict_proba(text_or_empty())
