"""A second-order factorization machine over binary features (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from closebell.llm.arrays import sigmoid

_BATCH_SIZE = 256
_LEARNING_RATE, _FACTOR_RATE = 0.2, 0.25
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.999


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with a bias, per-feature linear weights, and latent factors whose dot products give pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, row_indices: np.ndarray, feature_indices: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for each row from distinct (row, feature) pairs, in linear time."""
        linear_terms = self.weights - np.square(self.factors).sum(axis=1) / 2
        logits = self.bias + np.bincount(
            row_indices, linear_terms[feature_indices], row_count
        )
        for factor in self.factors.T:
            logits += (
                np.square(np.bincount(row_indices, factor[feature_indices], row_count))
                / 2
            )
        return sigmoid(logits)


def fit_factorization_machine(
    packed_features: np.ndarray,
    labels: np.ndarray,
    weight_penalties: np.ndarray,
    factor_penalties: np.ndarray,
    rank: int,
    steps: int = 1000,
) -> FactorizationMachine:
    """Minimise log loss with Adam, using per-feature L1 regularisation on weights and L2 regularisation on factors.

    ``packed_features`` has one bit-packed row per label. Penalties are in units of a single row's loss.
    Training is deterministic given the same rows in the same order.
    """
    rng = np.random.default_rng(0)
    num_features = len(weight_penalties)
    # One row per feature plus a final bias row. Column 0 holds the weights and the rest hold the factors.
    parameters = np.zeros((num_features + 1, rank + 1), np.float32)
    weights = parameters[:-1, 0]
    factors = parameters[:-1, 1:]
    parameters[-1, 0] = np.log(
        (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    )
    if num_features and 0 < labels.sum() < len(labels):
        factors[:] = rng.normal(0, 0.01, factors.shape)
        gradient, first_moment, second_moment = (
            np.zeros_like(parameters) for _ in range(3)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            inputs = np.unpackbits(
                packed_features[batch_indices], axis=1, count=num_features
            ).astype(np.float32)
            sums = inputs @ np.column_stack(
                [weights - np.square(factors).sum(axis=1) / 2, factors]
            )
            logits = (
                parameters[-1, 0] + sums[:, 0] + np.square(sums[:, 1:]).sum(axis=1) / 2
            )
            residuals = (
                (sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            ).astype(np.float32)
            sums[:, 0] = 1
            gradient[:-1], gradient[-1, 0] = (
                inputs.T @ (sums * residuals[:, None]),
                residuals.sum(),
            )
            gradient[:-1, 1:] -= gradient[:-1, :1] * factors

            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (np.square(gradient) - second_moment)
            step_sizes = (
                _LEARNING_RATE
                * (1 - step / steps)
                / (np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-6)
            )
            step_sizes[:, 1:] *= _FACTOR_RATE
            parameters -= step_sizes * first_moment
            decay = step_sizes[:-1] / len(labels)
            weights[:] = np.sign(weights) * np.maximum(
                np.abs(weights) - decay[:, 0] * weight_penalties, 0
            )
            factors /= 1 + decay[:, 1:] * factor_penalties[:, None]
            # Flush tiny values to zero, since subnormal floats are very slow to multiply.
            (
                factors[np.abs(factors) < 1e-8],
                first_moment[np.abs(first_moment) < 1e-15],
            ) = (0, 0)
    return FactorizationMachine(
        float(parameters[-1, 0]), weights.astype(np.float64), factors.astype(np.float64)
    )
