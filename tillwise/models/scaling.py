"""Standardisation for the logistic models, applied to weights and sums instead of to rows.

Rows can then stay raw, sparse and shared between candidates. Vectors here have one entry per
feature of the training set, followed by the intercept.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np

from tillwise.models.blocks import Block
from tillwise.models.training import Sums, TrainingSet
from tillwise.operators.features import INTERCEPT


@dataclass(frozen=True)
class ScalerParams:
    """One model's feature means, population standard deviations and mask of observed features."""

    features: list[str]
    is_seen: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    @cached_property
    def factor(self) -> np.ndarray:
        """The inverse scales. A constant feature gets 0, which keeps its weight at 0."""
        return np.append(
            1 / np.where(self.deviation > 0, self.deviation, np.inf)[:-1], 1
        )

    def raw_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert standardised ``weights`` to the raw feature scale, preserving the log-odds."""
        raw = weights * self.factor
        raw[..., -1] -= raw @ self.mean
        return raw

    def scaled_sums(self, sums: np.ndarray) -> np.ndarray:
        """Convert weighted sums of raw rows to the equivalent sums of standardised rows."""
        return (sums - sums[..., -1:] * self.mean) * self.factor

    def scaled_products(self, products: np.ndarray) -> np.ndarray:
        """Standardise weighted sums of each raw row's outer product with itself."""
        return self.scaled_sums(self.scaled_sums(products).swapaxes(-1, -2))

    def model_rows(
        self, name: str, weights: np.ndarray | None, train_rate: float
    ) -> Iterator[tuple]:
        """Yield the rows of the model table; ``weights`` is None if there was nothing to fit."""
        values = (
            [0.0] * len(self.features) + [None] if weights is None else weights.tolist()
        )
        for i in np.flatnonzero(self.is_seen):
            yield name, self.features[i], self.mean[i], self.deviation[
                i
            ] or 1.0, values[i], train_rate
        yield name, INTERCEPT, None, None, values[-1], train_rate


def fit_scaler_params(
    training: TrainingSet, model_of: Mapping[str, str]
) -> dict[str, ScalerParams]:
    """Fit each model's scaler on the datasets that ``model_of`` assigns to it.

    The second pass centres on the first pass's means, rounded to cents. This keeps variances
    numerically stable and makes the variance of a constant feature exactly 0.
    """
    width = len(training.features) + 1
    means = dict.fromkeys(model_of.values(), np.zeros(width))
    scalers = {}
    for _ in range(2):
        centres = {name: mean.round(2) for name, mean in means.items()}
        sums = training.total(
            partial(_compute_moments, model_of, centres), size=32 * width * len(means)
        )
        for name, (n_rows, n_nonzero, offset_sums, square_sums) in sums.items():
            means[name] = centres[name] + offset_sums / n_rows
            std = np.sqrt(
                np.maximum(square_sums / n_rows - (offset_sums / n_rows) ** 2, 0)
            )
            scalers[name] = ScalerParams(
                training.features, n_nonzero > 0, means[name], std
            )
    return scalers


def _compute_moments(
    model_of: Mapping[str, str], centres: dict[str, np.ndarray], block: Block
) -> Sums:
    for dataset, mask in block.datasets(model_of):
        centre, sample_weights = centres[model_of[dataset]], block.copies * mask
        bin_counts = np.add.reduceat(sample_weights[block.rows], block.starts[:-1])
        offset = block.bin_value - centre[block.bin_feature]
        n_nonzero, offset_sums, square_sums = (
            np.bincount(block.bin_feature, bin_counts * offset**power, len(centre))
            for power in range(3)
        )
        n_zero = sample_weights.sum() - n_nonzero
        sums = (
            n_nonzero + n_zero,
            n_nonzero,
            offset_sums - n_zero * centre,
            square_sums + n_zero * centre**2,
        )
        yield model_of[dataset], np.stack(sums)
