"""Train the tag model with stochastic gradient descent (SGD) and record the loss per epoch.

The examples are partitioned into shards. In each epoch, every shard reshuffles its examples and runs mini-batch SGD
from the shared weights, and Spark averages the shards' weight trajectories. This is iterative parameter mixing; see
McDonald et al., "Distributed Training Strategies for the Structured Perceptron" (2010).
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt, xxhash64

from tallyhouse.functions.columns import sum_columns
from tallyhouse.models.examples import SEED
from tallyhouse.models.features import TfIdf
from tallyhouse.models.tag_model import PENALTY, TagModel
from tallyhouse.schemas import DOUBLE, INT, columns
from tallyhouse.session import cached
from tallyhouse.sources.tables import create_local_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop after MAX_EPOCHS, or early once PATIENCE consecutive epochs fail to improve the best loss by TOLERANCE.
MAX_EPOCHS = 1000
PATIENCE = 5
TOLERANCE = 1e-3

# Sharding affects the result, so the shard count depends only on the number of examples, never on the cluster.
EXAMPLES_PER_SHARD = 500_000
_MIN_EXAMPLES_PER_SHARD = 2_000
_SMALL_INPUT_SHARDS = 8

_MIN_STEPS_PER_PASS = 64
_MAX_BATCH_SIZE = 512
_HISTORY_SCHEMA = columns(epoch=INT, step_size=DOUBLE, loss=DOUBLE, rmse=DOUBLE)
_UPDATE_SCHEMA = "index long, pull double, exposure double, squared_error double"


@dataclass(frozen=True)
class _ShardEpoch:
    """One SGD epoch over a single shard. The last weight is the intercept, whose feature is 1 in every example."""

    start: np.ndarray
    decay: np.ndarray
    step_size: float
    batch_size: int
    seed: tuple[int, int]

    def __call__(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the squared error at ``start`` and the accumulated update for each weight.

        ``pull`` sums the curvature-weighted deltas from ``start`` over all steps, and ``exposure`` sums the curvature.
        """
        weights = self.start.copy()
        rng = np.random.default_rng(self.seed)
        weighted_delta, curvature_sum, squared_error = np.zeros((3, len(weights)))
        for chunk in chunks:
            chunk = chunk.take(rng.permutation(len(chunk)))
            squared_error[-1] += self._squared_error(chunk)
            for offset in range(0, len(chunk), self.batch_size):
                curvature = self._descend(weights, chunk.slice(offset, self.batch_size))
                weighted_delta += curvature * (weights - self.start)
                curvature_sum += curvature
        active_idx = np.flatnonzero(curvature_sum)
        updates = [
            active_idx,
            weighted_delta[active_idx],
            curvature_sum[active_idx],
            squared_error[active_idx],
        ]
        yield pa.record_batch(
            updates, names=["index", "pull", "exposure", "squared_error"]
        )

    @staticmethod
    def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch's sparse vectors in COO format: row indices, feature indices and values."""
        indices = batch["indices"]
        rows = np.repeat(np.arange(len(batch)), indices.value_lengths().to_numpy())
        return rows, indices.flatten().to_numpy(), batch["values"].flatten().to_numpy()

    def _squared_error(self, batch: pa.RecordBatch) -> float:
        rows, indices, values = self._entries(batch)
        predicted = np.bincount(rows, self.start[indices] * values)
        copies, sums, squares = (
            batch[name].to_numpy()
            for name in ("copies", "rating_sum", "rating_squares")
        )
        return float(np.sum(squares - 2 * predicted * sums + copies * predicted**2))

    def _descend(self, weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Apply one gradient step to ``weights`` in place and return the batch's per-weight curvature.

        The step is damped by a bound on that curvature, so a tag with millions of copies cannot cause an overshoot.
        """
        rows, indices, values = self._entries(batch)
        copies = batch["copies"].to_numpy()
        residuals = batch["rating_sum"].to_numpy() - copies * np.bincount(
            rows, weights[indices] * values
        )
        weight_decay = copies[rows] * self.decay[indices]
        neg_gradient = np.bincount(
            indices,
            residuals[rows] * values - weight_decay * weights[indices],
            len(weights),
        )
        curvature = np.bincount(
            indices,
            (copies * np.bincount(rows, values))[rows] * values + weight_decay,
            len(weights),
        )
        weights += self.step_size * neg_gradient / (1 + self.step_size * curvature)
        return curvature


def _has_stalled(losses: list[float], tolerance: float, patience: int) -> bool:
    recent = range(max(len(losses) - patience, 1), len(losses))
    return len(recent) == patience and all(
        losses[i] > min(losses[:i]) - tolerance for i in recent
    )


def train_by_epochs(
    examples: DataFrame,
    tfidf: TfIdf,
    penalty: float = PENALTY,
    max_epochs: int = MAX_EPOCHS,
    tolerance: float = TOLERANCE,
    patience: int = PATIENCE,
    initial_step_size: float = 4.0,
    examples_per_shard: int = EXAMPLES_PER_SHARD,
    seed: int = SEED,
) -> tuple[TagModel, DataFrame]:
    """Train on ``tag_examples`` and return the best model and each epoch's step size, ``loss`` and ``rmse``.

    The loss is the objective of ``TagModel.fit``. A single Spark job runs an epoch and evaluates the previous one.
    The step size decays with the rows processed per shard, following Bottou, "Stochastic Gradient Descent Tricks".
    """
    spark = examples.sparkSession
    vocab_size = len(tfidf.terms)
    num_examples, num_rows, mean = examples.selectExpr(
        "count(*)", "sum(copies)", "sum(rating_sum) / sum(copies)"
    ).first()
    if not num_examples:
        return TagModel(tfidf, [0.0] * vocab_size, None), create_local_df(
            spark, _HISTORY_SCHEMA
        )

    num_shards = max(
        math.ceil(num_examples / examples_per_shard),
        min(num_examples // _MIN_EXAMPLES_PER_SHARD, _SMALL_INPUT_SHARDS),
    )
    batch_size = min(
        math.ceil(num_examples / num_shards / _MIN_STEPS_PER_PASS), _MAX_BATCH_SIZE
    )
    vectors = (
        tfidf.transform(
            examples.repartition(num_shards, "tag").sortWithinPartitions(
                xxhash64("tag")
            )
        )
        .withColumn("vector", unwrap_udt("features"))
        .selectExpr(
            f"array_append(vector.indices, {vocab_size}) AS indices",
            "array_append(vector.values, 1D) AS values",
            "copies",
            "rating_sum",
            "rating_squares",
        )
    )
    # Spread each term's penalty over the rows that contain it, so a step only updates the terms in its batch.
    decay = np.append(num_rows * penalty / np.array(tfidf.documents, dtype=float), 0.0)
    weights = best_weights = np.append(np.zeros(vocab_size), mean)
    history, losses, step_size = [], [], None
    with cached(vectors):
        for epoch in range(max_epochs + 1):
            next_step_size = initial_step_size / (
                1 + initial_step_size * penalty * (epoch + 1) * num_rows / num_shards
            )
            updates = vectors.mapInArrow(
                _ShardEpoch(weights, decay, next_step_size, batch_size, (seed, epoch)),
                _UPDATE_SCHEMA,
            )
            totals = (
                updates.groupBy("index")
                .agg(*sum_columns("pull", "exposure", "squared_error"))
                .toArrow()
            )
            index, weighted_delta, curvature_sum, squared_error = (
                column.to_numpy() for column in totals.columns
            )
            if epoch:
                mse = max(float(squared_error.sum()), 0.0) / num_rows
                losses.append(mse + penalty * float(weights[:-1] @ weights[:-1]))
                history.append((epoch, step_size, losses[-1], math.sqrt(mse)))
                best_weights = weights if losses[-1] == min(losses) else best_weights
                if _has_stalled(losses, tolerance, patience):
                    break
            weights, step_size = (
                weights
                + np.bincount(index, weighted_delta / curvature_sum, vocab_size + 1),
                next_step_size,
            )
    return TagModel(
        tfidf, best_weights[:-1].tolist(), float(best_weights[-1])
    ), create_local_df(spark, _HISTORY_SCHEMA, history)
