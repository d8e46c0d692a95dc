"""Logistic regression on a bounded sample, fitted in memory with numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35.0, 35.0)))


class SparseRows:
    """A matrix given by the columns in which each row is not 0, and one value for
    each column. Takes part in ``@`` with vectors on either side."""

    __array_ufunc__ = None  # numpy leaves products to this class
    dtype = np.dtype(float)

    def __init__(self, columns: list[np.ndarray], values: np.ndarray):
        flat = np.concatenate(columns).astype(np.int32) if columns else np.zeros(0, np.int32)
        lengths = np.array([len(c) for c in columns], np.int64)
        rows = np.repeat(np.arange(len(columns), dtype=np.int32), lengths)
        self.by_row = flat, lengths
        self.by_column = rows[np.argsort(flat, kind="stable")], np.bincount(flat, minlength=len(values))
        self.values = values
        self.shape = (len(columns), len(values))

    @staticmethod
    def _sums(vector: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sums of ``vector`` at consecutive groups of ``places``."""
        sums = np.zeros(len(lengths))
        filled = lengths > 0
        if filled.any():
            sums[filled] = np.add.reduceat(vector[places], (np.cumsum(lengths) - lengths)[filled])
        return sums

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return self._sums(vector * self.values, *self.by_row)

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return self._sums(vector, *self.by_column) * self.values


def fit_logistic(
    features: np.ndarray | SparseRows, labels: np.ndarray, penalty: float = 1.0, steps: int = 400, rate: float = 0.05
) -> tuple[np.ndarray, float]:
    """Weights and intercept by full-batch Adam on the logistic loss with an L2
    ``penalty`` for the data set; the same input gives the same model."""
    n = max(1, len(labels))
    share = min(max(float(np.mean(labels)) if len(labels) else 0.5, 1.0 / (n + 2)), 1 - 1.0 / (n + 2))
    theta = np.zeros(features.shape[1] + 1)
    theta[-1] = np.log(share / (1 - share))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        error = sigmoid(features @ theta[:-1].astype(features.dtype) + theta[-1]) - labels
        slope = np.append(error.astype(features.dtype) @ features + penalty * theta[:-1], error.sum()) / n
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return theta[:-1], float(theta[-1])
