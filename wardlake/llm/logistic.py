"""Logistic regression with an L2 penalty and feature dropout, for sparse in-memory samples."""

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 0.1
_DROPOUT_COPIES = 3
_MAX_STEPS, _TOLERANCE = 1000, 1e-3


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format. All stored values are positive."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "SparseMatrix":
        """Return only the entries selected by `mask`."""
        return SparseMatrix(*(array[mask] for array in self))

    def with_column(self, column: int, values: np.ndarray) -> "SparseMatrix":
        """Return the matrix with a dense column added."""
        new_entries = np.arange(len(values)), np.full(len(values), column), values
        return SparseMatrix(*map(np.concatenate, zip(self, new_entries)))

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)

    def transposed(self) -> "SparseMatrix":
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, num_features: int, num_nonnegative: int
) -> np.ndarray:
    """Fit the weights by accelerated projected gradient descent (Beck and Teboulle 2009).

    The first `num_nonnegative` features are constrained to non-negative weights. Each row is
    augmented with copies that apply 50% dropout to those features, to prevent co-adaptation (Wager
    et al. 2013). Empty rows are ignored. Each weight has its own step size from a diagonal bound on
    the Hessian, so rare features converge as fast as common ones.
    """
    features = _augment_with_dropout(features, len(labels), num_nonnegative)
    labels = np.tile(labels, _DROPOUT_COPIES + 1)
    features_t = features.transposed()
    curvature = (
        features_t.times(
            features.times(np.ones(num_features), len(labels)), num_features
        )
        / 4
        + _L2_PENALTY
    )
    weights = lookahead = np.zeros(num_features)
    for step in range(_MAX_STEPS):
        residuals = sigmoid(features.times(lookahead, len(labels))) - labels
        new_weights = (
            lookahead
            - (features_t.times(residuals, num_features) + _L2_PENALTY * lookahead)
            / curvature
        )
        new_weights[:num_nonnegative] = new_weights[:num_nonnegative].clip(min=0)
        delta = new_weights - weights
        weights = new_weights
        if np.abs(delta).max() < _TOLERANCE:
            break
        lookahead = weights + step / (step + 3) * delta
    return weights


def _augment_with_dropout(
    features: SparseMatrix, num_rows: int, num_dropout_features: int
) -> SparseMatrix:
    rng, copies = np.random.RandomState(0), [features]
    for copy_index in range(1, _DROPOUT_COPIES + 1):
        masked = features.where(
            (features.columns >= num_dropout_features)
            | (rng.rand(len(features.rows)) < 0.5)
        )
        copies.append(masked._replace(rows=masked.rows + copy_index * num_rows))
    return SparseMatrix(*map(np.concatenate, zip(*copies)))
