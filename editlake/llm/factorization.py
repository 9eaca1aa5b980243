"""A second-order factorization machine (Rendle, 2010) for binary classification over sets of terms."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from editlake.llm.learning import Adagrad, SparseRows, minibatches, sigmoid

_BATCH_ROWS, _EPOCHS, _MIN_STEPS = 32, 5, 600
_WEIGHT_RATE, _FACTOR_RATE = 1.0, 0.3
_WEIGHT_L1, _FACTOR_L2 = 0.1, 0.002


@dataclass(frozen=True)
class FactorizationMachine:
    """Models the log odds of ``n`` terms as ``bias + sum(weights) + sum(dot(factors[i], factors[j]) for i < j) / n``.

    Pairwise interactions are divided by ``n`` because long texts have many more pairs, each of them less informative.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return each row's positive-class probability. Interactions take time linear in the number of terms."""
        sums = rows.sums(self._summands)
        interactions = ((sums[:, 2:] ** 2).sum(axis=1) - sums[:, 1]) / 2
        return sigmoid(
            self.bias + sums[:, 0] + interactions / np.maximum(rows.sizes(), 1)
        )

    @cached_property
    def _summands(self) -> np.ndarray:
        return np.column_stack(
            [self.weights, (self.factors**2).sum(axis=1), self.factors]
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        relevance: np.ndarray,
        rank: int,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimise the logistic loss by stochastic gradient descent. A ``rank`` of 0 gives a linear model.

        ``relevance`` holds a score from 0 to 1 for each term. A higher score weakens the regularization of that term's
        linear weight, so a few hundred rows are enough to identify the informative terms among thousands.
        """
        rng = np.random.default_rng(seed)
        bias = np.log([(labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)]).astype(
            np.float32
        )
        scaled_weights = np.zeros(len(relevance), np.float32)
        factors = rng.normal(0, 0.1, (len(relevance), rank)).astype(np.float32)
        bias_optimizer = Adagrad(bias, _WEIGHT_RATE)
        weight_optimizer = Adagrad(scaled_weights, _WEIGHT_RATE)
        factor_optimizer = Adagrad(factors, _FACTOR_RATE)
        doc_freq = np.bincount(rows.features, minlength=len(relevance))

        for batch in minibatches(
            rows.count,
            _BATCH_ROWS,
            max(_MIN_STEPS, _EPOCHS * rows.count // _BATCH_ROWS),
            rng,
        ):
            term_ids, features = rows.take(batch.astype(rows.owners.dtype)).dense()
            batch_factors = factors[term_ids]
            n_terms = np.maximum(features.sum(axis=1), 1)
            factor_sums = features @ batch_factors
            interactions = (
                (factor_sums**2).sum(axis=1) - features @ (batch_factors**2).sum(axis=1)
            ) / 2
            logits = (
                bias
                + features @ (scaled_weights[term_ids] * relevance[term_ids])
                + interactions / n_terms
            )
            errors = (sigmoid(logits) - labels[batch]).astype(np.float32)

            batch_doc_freq = features.sum(axis=0)
            scaled_errors = errors / n_terms
            factor_gradients = (
                features.T @ (scaled_errors[:, None] * factor_sums)
                - (scaled_errors @ features)[:, None] * batch_factors
            )
            bias_optimizer.step(slice(None), errors.sum())
            weight_optimizer.step(
                term_ids,
                (errors @ features) * relevance[term_ids],
                _WEIGHT_L1 * batch_doc_freq / doc_freq[term_ids],
            )
            factor_optimizer.step(
                term_ids,
                factor_gradients + _FACTOR_L2 * batch_doc_freq[:, None] * batch_factors,
            )
        return cls(bias, scaled_weights * relevance, factors)
