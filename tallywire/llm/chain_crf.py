"""A binary linear-chain conditional random field (CRF), vectorised across sequences.

Sequences are concatenated in one feature matrix, and ``is_start`` marks the first row of each. A
row's unary score for label 1 is linear in its own features and those of the previous and next
rows. ``cohesion`` is the pairwise weight added when adjacent rows have the same label.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF. ``weights`` has one column each for the current, previous and next row."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each row's marginal probability of label 1, using forward-backward."""
        unary = self.evidence(features, is_start)
        forward, backward = _forward_backward(unary, is_start, self.cohesion)
        return _sigmoid(forward + backward - unary)

    def evidence(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each row's unary score for label 1."""
        return _unary_scores(
            (features - self.centre) / self.scale, is_start, self.weights, self.bias
        )


def fit_chain_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of 0/1 ``labels``.

    With no training rows, the model predicts a probability of 0.5 for every row.
    """
    n_features = features.shape[1]
    if not len(features):
        return ChainCrf(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 3)),
            0.0,
            0.0,
        )
    centre = features.mean(0, np.float64)
    scale = features.std(0, np.float64) + 1e-3
    scaled = (features - centre) / scale

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(params, scaled, is_start, labels)
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    best_params = _minimise_lbfgs(objective, np.zeros(3 * n_features + 2))
    return ChainCrf(
        centre,
        scale,
        best_params[:-2].reshape(n_features, 3),
        best_params[-2],
        best_params[-1],
    )


def negative_log_likelihood(
    params: np.ndarray, features: np.ndarray, is_start: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient. ``params`` holds the flattened weights, bias and cohesion."""
    cohesion = params[-1]
    unary = _unary_scores(features, is_start, params[:-2].reshape(-1, 3), params[-2])
    forward, backward = _forward_backward(unary, is_start, cohesion)
    is_end = np.roll(is_start, -1)
    left = forward[~is_end]
    right = backward[~is_start]
    n_agreements = np.count_nonzero(labels[~is_end] == labels[~is_start])

    log_partition = (
        np.logaddexp(left, cohesion).sum() + np.logaddexp(forward[is_end], 0).sum()
    )
    loss = log_partition - unary @ labels - cohesion * n_agreements

    residuals = _sigmoid(forward + backward - unary) - labels
    stacked_residuals = np.stack(
        [
            residuals,
            np.roll(residuals, -1) * ~is_end,
            np.roll(residuals, 1) * ~is_start,
        ],
        axis=1,
    )
    agreement_probs = _sigmoid(
        cohesion + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    return loss, np.append(
        features.T @ stacked_residuals,
        [residuals.sum(), agreement_probs.sum() - n_agreements],
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _unary_scores(
    features: np.ndarray, is_start: np.ndarray, weights: np.ndarray, bias: float
):
    as_current, as_previous, as_next = (features @ weights).T
    return (
        bias
        + as_current
        + np.roll(as_previous, 1) * ~is_start
        + np.roll(as_next * ~is_start, -1)
    )


def _forward_backward(unary: np.ndarray, is_start: np.ndarray, cohesion: float):
    """Return each row's forward and backward log odds of label 1. Both include its unary score."""
    is_end = np.roll(is_start, -1)
    backward = _forward(unary[::-1], is_end[::-1], cohesion)[::-1]
    return _forward(unary, is_start, cohesion), backward


def _forward(unary: np.ndarray, is_start: np.ndarray, cohesion: float) -> np.ndarray:
    """Run the forward pass on all sequences at once, one position per iteration."""
    log_odds = unary.copy()
    has_next = ~np.roll(is_start, -1)
    rows = np.flatnonzero(is_start)
    while len(rows := rows[has_next[rows]] + 1):
        previous = log_odds[rows - 1]
        log_odds[rows] += np.logaddexp(previous + cohesion, 0) - np.logaddexp(
            previous, cohesion
        )
    return log_odds


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=30)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step

        if -gradient @ direction < 1e-5 * (1 + loss):
            break
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
