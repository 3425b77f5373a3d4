import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, when

from tallyhouse.llm import queries
from tallyhouse.llm.boosting import BoostingParams, Forest
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.llm.text_statistics import text_statistics
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, to_multiset


def test_forest_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (np.hypot(points[:, 0], points[:, 1]) < 1.1).astype(int)
    forest = Forest.fit(points[:3000], labels[:3000])
    assert ((forest.probabilities(points[3000:]) >= 0.5) == labels[3000:]).mean() > 0.96


def test_vectorized_prediction_matches_per_tree_traversal():
    points = np.random.default_rng(1).integers(0, 4, (300, 3)).astype(float)
    forest = Forest.fit(
        points,
        (points.sum(axis=1) % 3 == 0).astype(int),
        BoostingParams(trees=5, depth=3),
    )

    def predict_by_traversal(point):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + math.exp(-margin))

    assert forest.probabilities(points) == pytest.approx(
        list(map(predict_by_traversal, points))
    )


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS] + ["a a a b\nline.\nline."]
    batch_stats = text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        single_stats = text_statistics(pa.array([text]))
        assert {
            name: values[i] for name, values in batch_stats.items()
        } == pytest.approx({name: values[0] for name, values in single_stats.items()})
    assert [
        batch_stats[name][-1] for name in ("words", "doubled_words", "repeated_lines")
    ] == [6, 3 / 6, 1 / 3]


def test_classifier_meets_recall_targets_on_held_out_documents(spark, medium_snapshot):
    scores = queries.quality_scores(spark, medium_snapshot)
    labelled_scores = scores.filter("held_out").join(
        queries.read_corpus_table(spark, medium_snapshot, "labels"), "doc_id"
    )
    recall = dict(
        labelled_scores.groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert recall[1] > 0.97 and recall[0] > 0.7


def test_held_out_labels_do_not_leak_into_training(spark, small_snapshot, tmp_path):
    flipped_quality = when(queries.held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = queries.read_corpus_table(spark, small_snapshot, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_corpus_table(spark, small_snapshot, "documents")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        queries.quality_scores(spark, small_snapshot)
    )


def test_scores_and_filters_edge_case_rows(scattered):
    # The spam examples are synthetic.
    examples = [
        (100 + n, generate_text(n, 50) if n % 2 else "BUY!! $$$ " * (n + 1))
        for n in range(60)
    ]
    labels = [(100 + n, n % 2) for n in range(60)] + [
        (100, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    docs = documents(scattered, examples + EDGE_CASE_DOCUMENTS)
    model = QualityClassifier.fit(
        docs,
        scattered.createDataFrame(labels, "doc_id long, quality int"),
        max_examples=40,
    )
    scored_rows = model.score(docs).select("doc_id", "score").collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[1] == scores[2]
    assert [scores[100 + n] >= 0.5 for n in range(60)] == [
        n % 2 == 1 for n in range(60)
    ]
    assert model.keep(docs).columns == docs.columns
    assert model.keep(docs).count() == sum(score >= 0.5 for _, score in scored_rows)


def test_keeps_all_documents_when_labels_are_empty(scattered):
    docs = documents(scattered, EDGE_CASE_DOCUMENTS)
    model = QualityClassifier.fit(
        docs, scattered.createDataFrame([], "doc_id long, quality int")
    )
    assert to_multiset(model.keep(docs)) == to_multiset(docs)
