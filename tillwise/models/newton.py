"""L2-penalised logistic regression, run to convergence for all candidates at once.

Each model minimises its summed log loss plus ``l2`` times half the sum of its squared weights;
the intercept is not penalised. Basket totals are nearly collinear with the item counts, which
slows first-order methods but not Newton's method. Each step takes one pass over the data to find
a direction and a cheaper one for the line search. The direction comes from conjugate gradients,
preconditioned with the :mod:`~tillwise.models.curvature` of that first pass.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillwise.models.blocks import Block
from tillwise.models.curvature import (
    select_core_features,
    from_sums,
    compute_partial_sums,
    sum_size,
)
from tillwise.models.logistic import MODEL_SCHEMA
from tillwise.models.scaling import ScalerParams, fit_scaler_params
from tillwise.models.training import Examples, Sums, TrainingSet, training_set
from tillwise.operators.features import BASKET_FEATURES
from tillwise.sizing import create_small_dataframe

L2 = 1.0
MAX_STEPS = 200

# A model has converged once every weight update is below this, both standardised and raw.
STEP_TOLERANCE = 1e-5

# Line search grid, in multiples of the Newton step. Nearly separable classes need long steps.
STEP_LENGTHS = np.array([0, 0.01, 0.1, 0.3, 0.6, 1, 1.4, 2, 3, 5])
MAX_REFINEMENTS = 20

# Relative loss changes below this are indistinguishable from rounding error.
LOSS_NOISE = 1e-13

# Memory budget for all models' Hessian cross terms, and the conjugate gradient iteration limit.
CURVATURE_BYTES = 32 << 20
MAX_TURNS = 100


@dataclass
class _OptimiserState:
    """One model's objective, and the best weights found for it so far."""

    scaling: ScalerParams
    penalty: np.ndarray
    weights: np.ndarray

    def line(self, direction: np.ndarray) -> np.ndarray:
        """Stack the current weights and a search direction, both on the raw feature scale."""
        return self.scaling.raw_weights(np.stack([self.weights, direction]))

    def penalties(self, step: np.ndarray, step_lengths: np.ndarray) -> np.ndarray:
        """Compute the L2 penalty at each step length along ``step``."""
        return (self.weights + step_lengths[:, None] * step) ** 2 @ self.penalty / 2


def fit(
    examples: Examples,
    l2: float | Mapping[str, float] = L2,
    basket_features: Sequence[str] = BASKET_FEATURES,
) -> DataFrame:
    """Fit a scaler and a model per candidate. The ``l2`` strength is global or per candidate."""
    with training_set(examples, basket_features) as training:
        scalers = fit_scaler_params(
            training, {name: name for name in training.class_counts}
        )
        zeros = np.zeros(len(training.features))
        searches = {
            candidate: _OptimiserState(
                scalers[candidate],
                penalty=np.append(
                    zeros + (l2[candidate] if isinstance(l2, Mapping) else l2), 0
                ),
                weights=np.append(zeros, np.log(positives / negatives)),
            )
            for candidate, (negatives, positives) in training.class_counts.items()
            if negatives and positives
        }
        fitted = _minimise(training, searches)
    rows = (
        row
        for name, counts in training.class_counts.items()
        for row in scalers[name].model_rows(
            name, fitted.get(name), counts[1] / counts.sum()
        )
    )
    return create_small_dataframe(training.spark, rows, MODEL_SCHEMA)


def _minimise(
    training: TrainingSet, searches: dict[str, _OptimiserState]
) -> dict[str, np.ndarray]:
    fitted, active = {}, dict(searches)
    for _ in range(MAX_STEPS):
        steps = {}
        for name, step, has_converged in (
            _newton_steps(training, active) if active else ()
        ):
            if has_converged:
                fitted[name] = searches[name].weights + step
            else:
                steps[name] = step
        if not steps:
            return fitted
        active = {name: searches[name] for name in steps}
        for name, step_length in _line_search(training, active, steps).items():
            active[name].weights += step_length * steps[name]
    raise ArithmeticError(f"no convergence in {MAX_STEPS} steps for {sorted(active)}")


def _newton_steps(
    training: TrainingSet, searches: dict[str, _OptimiserState]
) -> Iterator[tuple[str, np.ndarray, bool]]:
    """Yield each model's name, its Newton step and whether it has converged."""
    core = select_core_features(training, CURVATURE_BYTES // (8 * len(searches)))
    points = {
        name: state.scaling.raw_weights(state.weights)
        for name, state in searches.items()
    }
    result_bytes = 8 * len(searches) * (len(core) + sum_size(core))
    sums = training.total(partial(_derivative_sums, points, core), size=result_bytes)

    gradients, preconditioners = {}, {}
    for name, state in searches.items():
        scaler, penalty = state.scaling, state.penalty
        gradients[name] = (
            scaler.scaled_sums(sums[name, "gradient"]) + penalty * state.weights
        )
        curvature = from_sums(core, sums[name, "curvature"], scaler)
        preconditioners[name] = partial(curvature.solve, penalty=penalty)
    # The preconditioner omits a row and column per non-core feature, costing two more iterations.
    max_iterations = min(3 * int((~core).sum()), MAX_TURNS)
    steps = _conjugate_gradients(
        training, searches, gradients, preconditioners, max_iterations
    )
    for name, step in steps.items():
        is_noise = -gradients[name] @ step < sums[name, "loss"] * LOSS_NOISE
        max_update = np.abs(step * np.maximum(searches[name].scaling.factor, 1)).max()
        yield name, step, is_noise or max_update < STEP_TOLERANCE


def _line_search(
    training: TrainingSet,
    searches: dict[str, _OptimiserState],
    steps: dict[str, np.ndarray],
) -> dict[str, float]:
    """Find the step length with the lowest loss for each model.

    A short best step indicates an outlier basket whose curvature is only significant locally.
    The grid is then refined around that point, so that the next step accounts for the outlier.
    """
    grids = dict.fromkeys(steps, STEP_LENGTHS)
    best = {}
    for _ in range(MAX_REFINEMENTS):
        lines = {name: searches[name].line(steps[name]) for name in grids}
        for name, losses in training.total(
            partial(_line_search_losses, lines, grids)
        ).items():
            grid = grids.pop(name)
            losses = losses + searches[name].penalties(steps[name], grid)
            min_idx = int(losses.argmin())
            best[name], bracket = grid[min_idx], [
                max(min_idx - 1, 0),
                min(min_idx + 1, len(grid) - 1),
            ]
            if best[name] == 0 or (
                best[name] < 0.6 and losses[bracket].max() > losses[min_idx] + 1
            ):
                grids[name] = np.linspace(*grid[bracket], len(grid))
        if not grids:
            break
    return best


def _conjugate_gradients(
    training: TrainingSet,
    searches: dict[str, _OptimiserState],
    gradients: dict[str, np.ndarray],
    preconditioners: dict[str, Callable[[np.ndarray], np.ndarray]],
    max_iterations: int,
) -> dict[str, np.ndarray]:
    """Refine the preconditioned steps in at most ``max_iterations`` passes over the data.

    Every result is a descent direction.
    """
    residuals = {name: -gradient for name, gradient in gradients.items()}
    initial_steps = {
        name: preconditioners[name](residual) for name, residual in residuals.items()
    }
    rho = {name: residuals[name] @ initial_steps[name] for name in initial_steps}
    directions = {name: step for name, step in initial_steps.items() if step.any()}
    refined = {}
    for _ in range(max_iterations):
        if not directions:
            break
        lines = {
            name: searches[name].line(direction)
            for name, direction in directions.items()
        }
        result_bytes = sum(direction.nbytes for direction in directions.values())
        for name, raw_product in training.total(
            partial(_hessian_products, lines), size=result_bytes
        ).items():
            state, direction, prev_rho = searches[name], directions.pop(name), rho[name]
            product = state.scaling.scaled_sums(raw_product) + state.penalty * direction
            step_length = prev_rho / (direction @ product)
            refined[name] = refined.get(name, 0) + step_length * direction
            residuals[name] = residual = residuals[name] - step_length * product
            if residual @ residual > 1e-6 * (gradients[name] @ gradients[name]):
                preconditioned = preconditioners[name](residual)
                rho[name] = residual @ preconditioned
                directions[name] = preconditioned + rho[name] / prev_rho * direction
    return initial_steps | refined


def _derivative_sums(
    points: dict[str, np.ndarray], core: np.ndarray, block: Block
) -> Sums:
    columns, matrix = block.design()
    sign = 1 - 2.0 * block.label
    for name, mask in block.datasets(points):
        n_weights = len(points[name])
        sample_weights = block.copies * mask
        neg_margins = sign * (matrix @ points[name][columns])
        losses = _log_loss(neg_margins)
        p_incorrect = np.exp(neg_margins - losses)
        p_correct = np.exp(-losses)
        yield (name, "loss"), sample_weights @ losses
        gradient = np.zeros(n_weights)
        gradient[columns] = (sample_weights * sign * p_incorrect) @ matrix
        yield (name, "gradient"), gradient
        weighted = matrix[mask]
        weighted *= np.sqrt(sample_weights * p_incorrect * p_correct)[mask, None]
        yield (name, "curvature"), compute_partial_sums(core, columns, weighted)


def _line_search_losses(
    lines: dict[str, np.ndarray], grids: dict[str, np.ndarray], block: Block
) -> Sums:
    for name, mask in block.datasets(lines):
        neg_margins, slopes = (
            (block.times(vector) * (1 - 2 * block.label))[mask]
            for vector in lines[name]
        )
        sample_weights = block.copies[mask]
        yield name, np.array(
            [sample_weights @ _log_loss(neg_margins + t * slopes) for t in grids[name]]
        )


def _hessian_products(lines: dict[str, np.ndarray], block: Block) -> Sums:
    columns, matrix = block.design()
    for name, mask in block.datasets(lines):
        logits, slopes = lines[name][:, columns] @ matrix.T
        decay = np.exp(-np.abs(logits))
        product = np.zeros(lines[name].shape[1])
        product[columns] = (
            block.copies * mask * slopes * decay / (1 + decay) ** 2
        ) @ matrix
        yield name, product


def _log_loss(neg_margins: np.ndarray) -> np.ndarray:
    """Compute each row's log loss from its negative margin, the log-odds of the wrong label."""
    return np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
