"""Probability calibration for raw classifier scores."""

from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class PlattScaling(NamedTuple):
    """Logistic calibration of raw scores (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "PlattScaling":
        """Fit on held-out scores using the damped Newton method.

        Label smoothing keeps the slope finite even if the classes are perfectly separable.
        """
        n_positive = np.count_nonzero(labels)
        n_negative = np.count_nonzero(~labels)
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design, weights = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

        def loss(params: np.ndarray) -> float:
            return float(
                np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))
            )

        while True:
            probs = sigmoid(design @ weights)
            hessian = design.T @ (design * (probs * (1 - probs))[:, None])
            step = np.linalg.lstsq(hessian, design.T @ (targets - probs))[0]
            best_weights = min((weights + step / 2**n for n in range(8)), key=loss)
            if not loss(weights) - loss(best_weights) > 1e-9:
                return cls(*weights.tolist())
            weights = best_weights

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
