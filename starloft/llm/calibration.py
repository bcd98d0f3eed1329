"""Probability calibration for a small set of raw classifier scores."""

import numpy as np

_NEWTON_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    prior_weight: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression coefficients, L2-regularized towards `prior`. Return `prior` if there are no examples."""

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + prior_weight / 2 * np.square(candidate - prior).sum()

    coefficients = prior
    for _ in range(_NEWTON_ITERATIONS):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + prior_weight * (
            coefficients - prior
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + prior_weight * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
    return coefficients
