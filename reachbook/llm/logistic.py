"""Logistic regression on aggregated data that is small enough for a single process."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The row indices where a feature occurs, and the corresponding values.
SparseColumn = tuple[np.ndarray, np.ndarray]

_MAX_STEP = 1.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_sparse_logistic(
    columns: Sequence[SparseColumn],
    targets: np.ndarray,
    l1_penalty: float,
    n_iter: int = 40,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit an L1-regularized logistic regression with non-negative weights by coordinate descent.

    Returns the bias, weights and fitted probabilities. Targets may be probabilities. Each iteration
    takes one damped Newton step per weight. Most weights stay at zero, so zero weights are only
    revisited every fifth iteration.
    """

    def newton_step(
        logits: np.ndarray, labels: np.ndarray, values: np.ndarray, penalty: float
    ) -> float:
        probs = sigmoid(logits)
        hessian = values**2 @ (probs * (1 - probs)) + 1e-3
        neg_gradient = values @ (labels - probs) - penalty
        return float(np.clip(neg_gradient / hessian, -_MAX_STEP, _MAX_STEP))

    bias, weights = 0.0, np.zeros(len(columns))
    logits, ones = np.zeros(len(targets)), np.ones(len(targets))
    for iteration in range(n_iter):
        delta = newton_step(logits, targets, ones, 0)
        bias += delta
        logits += delta
        for i in np.flatnonzero(weights) if iteration % 5 else range(len(columns)):
            rows, values = columns[i]
            delta = max(
                newton_step(logits[rows], targets[rows], values, l1_penalty),
                -weights[i],
            )
            weights[i] += delta
            logits[rows] += delta * values
    return bias, weights, sigmoid(logits)


def fit_platt_scaling(
    scores: np.ndarray, is_positive: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds, with ``counts`` as sample weights.

    Platt scaling's smoothed targets keep the slope finite when the classes are separable.
    """
    n_positive = counts[is_positive].sum()
    n_negative = counts[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design, coefs = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(100):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (counts * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (targets - probs)))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0]), float(coefs[1])
