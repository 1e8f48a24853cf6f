"""Approximate Hessian of the logistic loss, in bounded memory for any number of features.

All cross terms are kept for the most frequent features, the *core*. The others rarely co-occur, so
only their diagonal entries are stored. Solvers use the Hessian to guide updates, never to define
the solution, so the size of the core affects the number of passes but not the fitted model.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from tillwise.models.scaling import ScalerParams
from tillwise.models.training import TrainingSet


@dataclass(frozen=True)
class Curvature:
    """A symmetric Hessian for standardised features: a dense ``block`` and a ``diagonal``."""

    core: np.ndarray
    block: np.ndarray
    diagonal: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = self.diagonal * vector
        product[self.core] = self.block @ vector[self.core]
        return product

    def solve(self, vector: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        """Solve ``(H + diag(penalty)) @ x = vector`` for ``x``, where ``H`` is this matrix."""
        solution = vector / np.where(self.core, 1, self.diagonal + penalty)
        penalised = self.block + np.diag(penalty[self.core])
        solution[self.core] = np.linalg.solve(penalised, vector[self.core])
        return solution


def select_core_features(training: TrainingSet, max_entries: int) -> np.ndarray:
    """Return a mask of the intercept and the most frequent features that fit in ``max_entries``."""
    core = np.zeros(len(training.features) + 1, bool)
    core[[-1, *training.commonest_first][: max(math.isqrt(max_entries), 1)]] = True
    return core


def sum_size(core: np.ndarray) -> int:
    """Return the length of the array produced by :func:`compute_partial_sums`."""
    return int(core.sum()) ** 2 + 2 * int((~core).sum())


def compute_partial_sums(
    core: np.ndarray, columns: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute a task's Hessian sums over ``columns`` from raw ``rows`` scaled by sqrt(weight)."""
    is_core = core[columns]
    dense = rows if is_core.all() else rows[:, is_core]
    sparse = rows[:, ~is_core]
    core_idx = np.cumsum(core)[columns[is_core]] - 1
    block = np.zeros((core.sum(), core.sum()))
    moments = np.zeros((2, len(core)))
    block[np.ix_(core_idx, core_idx)] = dense.T @ dense
    moments[:, columns[~is_core]] = rows[:, -1] @ sparse, (sparse * sparse).sum(axis=0)
    return np.append(block, moments[:, ~core])


def from_sums(core: np.ndarray, sums: np.ndarray, scaler: ScalerParams) -> Curvature:
    """Build the standardised Hessian from the summed output of :func:`compute_partial_sums`."""
    size, mean = core.sum(), scaler.mean[~core]
    block, (first_moment, second_moment) = sums[: size**2].reshape(
        size, size
    ), np.split(sums[size**2 :], 2)
    diagonal = np.zeros(len(core))
    diagonal[~core] = second_moment - 2 * mean * first_moment + mean**2 * block[-1, -1]
    core_scaler = replace(
        scaler, mean=scaler.mean[core], deviation=scaler.deviation[core]
    )
    return Curvature(
        core, core_scaler.scaled_products(block), diagonal * scaler.factor**2
    )
