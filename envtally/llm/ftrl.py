"""Sparse logistic regression trained with follow-the-regularised-leader updates (FTRL-Proximal).

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from dataclasses import dataclass

import numpy as np

from envtally.llm.sparse import sigmoid

# Unique feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with L1/L2 penalties and per-feature learning rates ``alpha / (beta + sqrt(n))``.

    As in the paper, ``n`` is the sum of squared gradients and ``z`` is the linear accumulator.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.01
    epochs: int = 5

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the accumulators. A weight is exactly 0 if ``|z| <= l1``."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, rows: list[SparseRow], labels: np.ndarray, n_features: int, seed: int
    ) -> np.ndarray:
        """Update once per row and epoch; return ``n_features`` weights, then the intercept."""
        z = np.zeros(n_features + 1)
        n = np.zeros(n_features + 1)
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for row_index in rng.permutation(len(labels)):
                indices, values = rows[row_index]
                indices = np.append(indices, n_features)
                values = np.append(values, 1.0)
                n_old = n[indices]
                weights = self.weights(z[indices], n_old)
                gradient = (
                    sigmoid((weights * values).sum()) - labels[row_index]
                ) * values
                n[indices] = n_new = n_old + gradient**2
                sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha
                z[indices] += gradient - sigma * weights
        return self.weights(z, n)
