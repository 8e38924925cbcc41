"""Sparse logistic regression on a bounded training sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 60
# The fit has converged once an iteration changes the loss by no more than this per example.
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_STEP_SIZE = 2.0


@dataclass(frozen=True)
class Features:
    """Dense features (``measures``, one row per document) and sparse term features as (``rows``, ``terms``) index pairs."""

    measures: np.ndarray
    rows: np.ndarray
    terms: np.ndarray

    def with_measure(self, values: np.ndarray) -> Features:
        return Features(np.column_stack([self.measures, values]), self.rows, self.terms)


@dataclass(frozen=True)
class LinearModel:
    bias: float
    measure_weights: np.ndarray
    term_weights: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        term_logits = np.bincount(
            features.rows, self.term_weights[features.terms], len(features.measures)
        )
        return _sigmoid(
            self.bias + features.measures @ self.measure_weights + term_logits
        )


def fit_logistic(
    features: Features, labels: np.ndarray, n_terms: int, l1: float, l2: float
) -> LinearModel:
    """Minimise the summed log loss with an elastic-net penalty, using coordinate descent (Friedman et al., 2010).

    With an empty training set, the model predicts 0.5 for every document.
    """
    means = features.measures.sum(axis=0) / max(1, len(labels))
    dense_columns = np.vstack([np.ones(len(labels)), (features.measures - means).T])
    rows_by_term = features.rows[np.argsort(features.terms, kind="stable")]
    postings = np.split(
        rows_by_term, np.cumsum(np.bincount(features.terms, minlength=n_terms))
    )[:-1]
    columns = [
        *((slice(None), values) for values in dense_columns),
        *((rows, 1.0) for rows in postings),
    ]

    weights = np.zeros(len(columns))
    logits = np.zeros(len(labels))
    loss, converged = np.inf, False
    for iteration in range(_MAX_ITERATIONS):
        # Most weights stay zero, so update only the active set between periodic full passes.
        is_full_pass = converged or iteration % 10 == 0
        for index in range(len(columns)) if is_full_pass else np.flatnonzero(weights):
            rows, values = columns[index]
            predicted = _sigmoid(logits[rows])
            gradient = ((predicted - labels[rows]) * values).sum() + l2 * weights[index]
            hessian = (predicted * (1 - predicted) * values * values).sum() + l2
            newton_weight = weights[index] - gradient / hessian
            soft_thresholded = np.copysign(
                max(0.0, abs(newton_weight) - (l1 if index else 0.0) / hessian),
                newton_weight,
            )
            step = min(
                _MAX_STEP_SIZE, max(-_MAX_STEP_SIZE, soft_thresholded - weights[index])
            )
            weights[index] += step
            logits[rows] += step * values
        penalty = l1 * np.abs(weights[1:]).sum() + l2 / 2 * (weights**2).sum()
        prev_loss = loss
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + penalty
        converged = abs(prev_loss - loss) <= _CONVERGENCE_TOLERANCE * len(labels)
        if converged and is_full_pass:
            break
    measure_weights = weights[1 : len(dense_columns)]
    return LinearModel(
        weights[0] - means @ measure_weights,
        measure_weights,
        weights[len(dense_columns) :],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
