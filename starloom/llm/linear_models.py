"""Small linear classifiers trained from fixed-size sufficient statistics."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NEWTON_STEPS = 100
_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Append an intercept column of ones to the features."""
    return np.column_stack([features, np.ones(len(features))])


def compute_moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute ridge sufficient statistics from byte-valued features; they sum across batches."""
    augmented = np.column_stack([with_intercept(features / 255), 2.0 * labels - 1])
    return augmented.T @ augmented


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights and intercept, with L2 regularization towards ``prior``."""
    design = with_intercept(features)
    weights = np.zeros(len(prior))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) + _PENALTY * (weights - prior)
        hessian = (design.T * probs * (1 - probs)) @ design + _PENALTY * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class ViewModel:
    """A ridge classifier for one feature view, calibrated to log-odds by Platt scaling."""

    weights: np.ndarray

    @classmethod
    def fit(cls, moments: np.ndarray, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit from aggregated ``moments``, then calibrate on held-out rows with true ``labels``."""
        gram = moments[:-1, :-1]
        targets = moments[:-1, -1]
        weights = np.linalg.solve(gram + _PENALTY * np.eye(len(gram)), targets)
        margins = cls(weights).log_odds(features)
        scale, shift = fit_logistic(
            margins[:, None], labels, prior=np.array([2.0, 0.0])
        )
        return cls(np.append(scale * weights[:-1], scale * weights[-1] + shift))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of byte-valued features."""
        return features @ (self.weights[:-1] / 255) + self.weights[-1]
