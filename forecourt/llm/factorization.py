"""A second-order factorization machine for binary classification (Rendle, 2010)."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

BATCH_ROWS = 128


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    # Make NumPy defer ``array @ rows`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __pow__(self, power: int) -> "SparseRows":
        return replace(self, values=self.values**power)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((len(self), *dense.shape[1:]), dense.dtype)
        nonempty = np.flatnonzero(np.diff(self.offsets))
        for sums, vector in zip(*np.atleast_2d(product.T, dense.T), strict=True):
            sums[nonempty] = np.add.reduceat(
                vector[self.columns] * self.values, self.offsets[nonempty]
            )
        return product

    def __rmatmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((*dense.shape[:-1], self.width), self.values.dtype)
        row_nnz = np.diff(self.offsets)
        for sums, vector in zip(*np.atleast_2d(product, dense), strict=True):
            sums[:] = np.bincount(
                self.columns, vector.repeat(row_nnz) * self.values, self.width
            )
        return product


Rows = np.ndarray | SparseRows


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Small datasets run extra epochs to reach about ``min_steps``."""

    rank: int = 8
    epochs: int = 4
    min_steps: int = 400
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.1
    weight_penalty: float = 0.01
    factor_penalty: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as ``bias + sum(w[i] x[i]) + sum(dot(v[i], v[j]) x[i] x[j] for i < j)``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, features: Rows) -> np.ndarray:
        """Return the probability of class 1 per row, in time linear in the number of features."""
        interactions = np.square(features @ self.factors).sum(axis=1)
        interactions -= features**2 @ np.square(self.factors).sum(axis=1)
        log_odds = (self.bias + features @ self.weights + interactions / 2).astype(
            np.float64
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def gradients(self, features: Rows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        errors = (self.probability(features) - labels) / len(features)
        factor_gradients = ((errors * (features @ self.factors).T) @ features).T
        factor_gradients -= (errors @ features**2)[:, None] * self.factors
        return [errors.sum(keepdims=True), errors @ features, factor_gradients]


def fit_factorization_machine(
    get_features: Callable[[np.ndarray], Rows],
    labels: np.ndarray,
    num_features: int,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimise L2-regularised log loss with AdaGrad. ``get_features`` returns rows by index."""
    rng = np.random.default_rng(config.seed)
    positives = labels.sum()
    # The prior favours class 0, so a model with no training examples predicts that class.
    bias = np.log([(positives + 0.5) / (len(labels) - positives + 1)]).astype(
        np.float32
    )
    factors = rng.normal(0, 0.01, (num_features, config.rank)).astype(
        np.float32, order="F"
    )
    model = FactorizationMachine(bias, np.zeros(num_features, np.float32), factors)
    if not len(labels):
        return replace(model, factors=np.zeros_like(factors))

    parameters = [model.bias, model.weights, model.factors]
    learning_rates = [
        config.learning_rate,
        config.learning_rate,
        config.factor_learning_rate,
    ]
    penalties = [0, config.weight_penalty, config.factor_penalty]
    accumulators = [np.full_like(parameter, 1e-6) for parameter in parameters]
    num_batches = -(-len(labels) // BATCH_ROWS)
    for _ in range(max(config.epochs, config.min_steps // num_batches)):
        for batch_indices in np.array_split(rng.permutation(len(labels)), num_batches):
            gradients = model.gradients(
                get_features(batch_indices), labels[batch_indices]
            )
            for parameter, gradient, accumulator, learning_rate, penalty in zip(
                parameters,
                gradients,
                accumulators,
                learning_rates,
                penalties,
                strict=True,
            ):
                gradient += penalty / len(labels) * parameter
                accumulator += np.square(gradient)
                parameter -= learning_rate * gradient / np.sqrt(accumulator)
    return model
