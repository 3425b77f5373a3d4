"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.functions.arrays import parent_indices, concat_ranges


def hadamard_transform(columns: np.ndarray) -> None:
    """Apply the unnormalized fast Walsh-Hadamard transform to each column in place. Height must be a power of two."""
    stride = columns.shape[1]
    while stride < columns.size:
        upper, lower = columns.reshape(-1, 2, stride).swapaxes(0, 1)
        upper += lower
        lower *= -2
        lower += upper
        stride *= 2


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables with ``2 ** bits`` buckets each, for maximum inner product search.

    Indexed vectors are divided by ``max_norm`` and augmented with an extra coordinate to give them unit norm. That
    coordinate is 0 for queries, so the largest inner product corresponds to the smallest angle. Each hash applies a
    random rotation and returns the nearest signed axis. A bucket id concatenates enough hashes to fill ``bits``,
    with the last hash using fewer axes.
    """

    dimensions: int
    max_norm: float
    tables: int
    bits: int
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        scaled = vectors / self.max_norm
        augmented = np.column_stack(
            [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))]
        )
        buckets = np.zeros((self.tables, len(vectors)), np.int64)
        for table, bucket in enumerate(buckets):
            for projections in self._closeness_to_axes(augmented, table):
                bucket[:] = bucket * projections.shape[1] + projections.argmax(axis=1)
        return buckets.T

    def probes(self, queries: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets of a table most likely to contain each query's neighbours, best first."""
        buckets = np.zeros((len(queries), 1), np.int64)
        scores = np.zeros((len(queries), 1))
        scale = np.abs(queries).max(axis=1, keepdims=True)
        for projections in self._closeness_to_axes(
            queries / np.where(scale, scale, 1), table
        ):
            num_axes = projections.shape[1]
            top_axes = _top_k_indices(projections, num_probes)
            # Weight by axis count: the nearest axis is more informative when there are more to choose from.
            gains = np.take_along_axis(projections, top_axes, axis=1) * np.sqrt(
                np.log(num_axes)
            )
            # Prune pairs: the i-th best bucket prefix with the j-th best axis is dominated by i * j - 1 other pairs.
            axes_per_prefix = np.minimum(
                num_probes // np.arange(1, buckets.shape[1] + 1), top_axes.shape[1]
            )
            prefix_idx = parent_indices(axes_per_prefix)
            axis_idx = concat_ranges(0, axes_per_prefix)
            scores = scores[:, prefix_idx] + gains[:, axis_idx]
            buckets = buckets[:, prefix_idx] * num_axes + top_axes[:, axis_idx]
            best = _top_k_indices(scores, num_probes)
            scores = np.take_along_axis(scores, best, axis=1)
            buckets = np.take_along_axis(buckets, best, axis=1)
        return buckets

    def _closeness_to_axes(
        self, vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield the projections of the rotated vectors onto every signed axis, for each hash in the table."""
        padded_dim = 2 ** self.dimensions.bit_length()
        rng = np.random.default_rng([self.seed, table])
        for bits_left in range(self.bits, 0, -padded_dim.bit_length()):
            columns = np.zeros((padded_dim, len(vectors)), np.float32)
            columns[: vectors.shape[1]] = vectors.T
            for signs in rng.choice(
                np.float32([-1, 1]) * padded_dim**-0.5, (3, padded_dim, 1)
            ):
                columns *= signs
                hadamard_transform(columns)
            projections = columns[: 2 ** (bits_left - 1)].T
            yield np.hstack([projections, -projections])
