"""Shared utilities for this package's lightweight classifiers: sampling, sparse features, training and calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.llm.hashing import concat_ranges, sum_by_group


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by taking the smallest values of the 64-bit hash column ``lot``.

    Rows are prefiltered within each partition. A plain limit would send ``max_rows`` rows from every partition to a
    single task.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    prefiltered = (
        df.filter(F.col("lot") < int((2 * fraction - 1) * 2**63))
        if fraction < 1
        else df
    )
    return prefiltered.distinct().orderBy("lot").limit(max_rows).drop("lot")


@dataclass(frozen=True)
class SparseRows:
    """A sparse feature matrix with ``count`` rows, in coordinate (COO) format.

    Entry ``i`` has row index ``owners[i]`` and feature index ``features[i]``. ``owners`` must be sorted ascending.
    """

    owners: np.ndarray
    features: np.ndarray
    count: int

    def sizes(self) -> np.ndarray:
        """Return the number of entries in each row."""
        return np.diff(np.searchsorted(self.owners, np.arange(self.count + 1)))

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``, reindexed from zero."""
        starts = np.searchsorted(self.owners, indices)
        sizes = np.searchsorted(self.owners, indices + 1) - starts
        return SparseRows(
            np.repeat(np.arange(len(indices)), sizes),
            self.features[concat_ranges(starts, sizes)],
            len(indices),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the ``weights`` of each row's features."""
        return sum_by_group(
            weights.take(self.features, axis=0), self.owners, self.count
        )

    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and a dense matrix of their counts per row. Use only on small batches."""
        active_features, columns = np.unique(self.features, return_inverse=True)
        counts = np.bincount(
            self.owners * len(active_features) + columns,
            minlength=self.count * len(active_features),
        )
        return active_features, counts.reshape(self.count, len(active_features)).astype(
            np.float32
        )


class Adagrad:
    """Optimizer that updates ``parameters`` in place, decaying each learning rate as squared gradients accumulate."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._squares = np.full_like(parameters, 1.0)

    def step(
        self,
        indices: np.ndarray | slice,
        gradient: np.ndarray,
        l1: np.ndarray | float = 0.0,
    ) -> None:
        """Apply a gradient descent step to the rows at ``indices``, then soft-threshold them with penalty ``l1``."""
        self._squares[indices] += gradient**2
        rates = self._rate / np.sqrt(self._squares[indices])
        updated = self._parameters[indices] - rates * gradient
        self._parameters[indices] = np.sign(updated) * np.maximum(
            np.abs(updated) - rates * l1, 0
        )


def minibatches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of row indices, reshuffling every epoch. Yield nothing if there are no rows."""
    while num_rows and steps > 0:
        batches = np.array_split(rng.permutation(num_rows), -(-num_rows // batch_size))
        yield from batches[:steps]
        steps -= len(batches)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(np.float64))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy on held-out ``logits`` and ``labels`` (Guo et al., 2017).

    As in Platt scaling, labels are smoothed by spreading one pseudo-error over all rows, so that a perfectly classified
    sample does not cause overconfidence. Returns 1.0 (no scaling) for empty input.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    candidates = np.geomspace(1 / 16, 16, 81)
    losses = [
        -(targets * np.log(softmax(logits / candidate) + 1e-300)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])
