"""Linear classifiers and probability calibration, fitted on size-bounded samples."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Maps signed margins to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_NEWTON_STEPS = 50
_STEP_SIZES = 0.5 ** np.arange(12)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


@dataclass(frozen=True)
class LinearModel:
    """A binary linear classifier. A positive margin predicts label 1."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the margin of each row."""
        return features @ self.weights + self.bias


def fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    loss: Loss,
    penalty: float,
) -> LinearModel:
    """Minimise the sample-weighted loss plus the L2 term ``penalty / 2 * ||weights||^2`` using Newton's method."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features[labels == 0] *= -1
    ridge = np.append(np.full(features.shape[1], penalty), 1e-8)
    weights = np.zeros(len(ridge))
    for _ in range(_MAX_NEWTON_STEPS):
        margins = signed_features @ weights
        _, loss_grad, loss_hess = loss(margins)
        gradient = signed_features.T @ (sample_weights * loss_grad) + ridge * weights
        is_active = loss_hess > 1e-6
        scaled_features = (
            signed_features[is_active]
            * np.sqrt(sample_weights * loss_hess)[is_active, None]
        )
        step = np.linalg.solve(
            scaled_features.T @ scaled_features + np.diag(ridge), -gradient
        )
        if -gradient @ step < 1e-4:
            break
        margin_step = signed_features @ step
        objectives = [
            sample_weights @ loss(margins + t * margin_step)[0]
            + ridge @ (weights + t * step) ** 2 / 2
            for t in _STEP_SIZES
        ]
        weights += _STEP_SIZES[np.argmin(objectives)] * step
    return LinearModel(weights[:-1], float(weights[-1]))


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) and return the slope and intercept that map held-out margins to log odds.

    Labels get add-one smoothing, which keeps the slope finite when every row is classified correctly.
    """
    num_positive = np.sum(labels == 1)
    num_negative = np.sum(labels == 0)
    smoothed_labels = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    stacked_weights = np.concatenate(
        [sample_weights * smoothed_labels, sample_weights * (1 - smoothed_labels)]
    )
    model = fit_linear(
        np.tile(margins, 2)[:, None],
        np.repeat([1, 0], len(labels)),
        stacked_weights,
        logistic,
        1e-3,
    )
    return float(model.weights[0]), model.bias
