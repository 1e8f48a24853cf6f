"""Logistic regression by full-batch or mini-batch gradient descent, for a fixed number of steps.

One Spark job per step would scan the data a thousand times. Instead, each pass covers all steps:

1. Estimate the weights before every step. The initial estimate is all zeros.
2. In one pass, aggregate the exact gradient at every estimate, and the Hessian at a few of them.
3. Replay the steps, using the Hessian to correct each gradient for the difference between the
   estimated and replayed weights. The replayed weights become the next estimate.

Where the replay matches the estimate, the gradients needed no correction, so the result equals
sequential gradient descent. At least one more step converges per pass, and all steps usually
converge within a dozen passes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import PROBABILITY_EPSILON
from tillwise.models.blocks import Block
from tillwise.models.curvature import (
    Curvature,
    select_core_features,
    from_sums,
    compute_partial_sums,
    sum_size,
)
from tillwise.models.logistic import MODEL_SCHEMA
from tillwise.models.scaling import ScalerParams, fit_scaler_params
from tillwise.models.training import Examples, Sums, TrainingSet, training_set
from tillwise.sizing import create_small_dataframe

LOSS_SCHEMA = "iteration int, loss double"
EPOCHS, LEARNING_RATE, L2 = 1000, 0.1, 0.1

# A step has converged once its replayed weights are within this tolerance of the estimate.
TOLERANCE = 1e-11

# The Hessian correction is unreliable this far from the estimate, so the replay stops there.
MAX_DRIFT = 10.0

# Each pass computes the Hessian at 3 to 12 estimates (anchors), as many as fit in the target size.
# The larger limits cap the cross terms of the first three anchors and the estimates of one pass.
MIN_ANCHORS, MAX_ANCHORS = 3, 12
TARGET_CURVATURE_BYTES = 3 << 20
CURVATURE_BYTES = 64 << 20
GUESS_BYTES = 64 << 20

# A smooth trajectory converges in the first passes. One repeatedly perturbed by an outlier basket
# does not, so later passes limit the lookahead to a multiple of the average progress per pass.
MAX_LOOKAHEAD = 1000
HOPEFUL_PASSES = 12
LOOKAHEAD_FACTOR = 10

# Rows are processed in chunks whose log-odds for all estimates fit in the CPU cache.
RUN_CELLS = 1 << 17


@dataclass(frozen=True)
class DescentResult:
    """A fitted ``model`` and, if requested, the penalised mean loss after each step."""

    model: DataFrame
    losses: DataFrame


def assign_mini_batches(examples: DataFrame, count: int) -> DataFrame:
    """Assign mini-batches by ``basket_id`` modulo ``count``, with names that sort in order."""
    batch = F.expr(f"array(format_string('%010d', pmod(basket_id, {count})))")
    return examples.withColumn("candidates", batch)


def fit(
    examples: Examples,
    name: str,
    epochs: int = EPOCHS,
    learning_rate: float = LEARNING_RATE,
    l2: float = L2,
    with_losses: bool = False,
) -> DescentResult:
    """Fit the model ``name`` to one candidate's examples.

    The examples form a single batch unless split with :func:`assign_mini_batches`. Weights start
    at 0, and an epoch takes one step per batch. Each step uses the batch's mean gradient plus
    ``l2 * w / m``, where ``m`` is the total row count; the intercept is not penalised. There is no
    early stopping.
    """
    model, losses = [], []
    with training_set(examples) as training:
        if batches := list(training.class_counts):
            scaler = fit_scaler_params(training, dict.fromkeys(batches, name))[name]
            negatives, positives = sum(training.class_counts.values())
            num_rows = negatives + positives
            penalty = np.append(np.full(len(training.features), l2 / num_rows), 0)

            trajectory = _compute_weight_trajectory(
                training, scaler, np.tile(batches, epochs), learning_rate, penalty
            )
            model = scaler.model_rows(name, trajectory[-1], positives / num_rows)
            if with_losses:
                loss_sums = training.total(
                    partial(_loss_sums, scaler.raw_weights(trajectory[1:]))
                )["loss"]
                losses = enumerate(
                    (loss_sums / num_rows + trajectory[1:] ** 2 @ penalty / 2).tolist(),
                    1,
                )
    spark = training.spark
    return DescentResult(
        create_small_dataframe(spark, model, MODEL_SCHEMA),
        create_small_dataframe(spark, losses, LOSS_SCHEMA),
    )


def _compute_weight_trajectory(
    training: TrainingSet,
    scaler: ScalerParams,
    schedule: np.ndarray,
    learning_rate: float,
    penalty: np.ndarray,
) -> np.ndarray:
    """Return the initial weights and those after each step. ``schedule`` has each step's batch."""
    batch_sizes = {
        batch: counts.sum() for batch, counts in training.class_counts.items()
    }
    core = select_core_features(
        training, CURVATURE_BYTES // (4 * len(batch_sizes) * MIN_ANCHORS)
    )
    anchor_bytes = 4 * len(batch_sizes) * sum_size(core)
    anchor_count = min(
        max(TARGET_CURVATURE_BYTES // anchor_bytes, MIN_ANCHORS), MAX_ANCHORS
    )
    lookahead = min(GUESS_BYTES // penalty.nbytes + 1, MAX_LOOKAHEAD)

    trajectory = np.zeros((len(schedule) + 1, len(penalty)))
    num_converged = passes = 0
    while num_converged < len(schedule):
        adaptive_lookahead = (
            LOOKAHEAD_FACTOR * num_converged // passes
            if passes >= HOPEFUL_PASSES
            else lookahead
        )
        batches = schedule[
            num_converged : num_converged + min(adaptive_lookahead, lookahead)
        ]
        estimates = trajectory[num_converged : num_converged + len(batches)].copy()
        anchors = _select_curvature_steps(len(batches), anchor_count)
        compute_sums = partial(
            _gradient_sums, scaler.raw_weights(estimates), batches, anchors, core
        )
        sums = training.total(
            compute_sums, size=estimates.nbytes + len(anchors) * anchor_bytes
        )

        gradients, hessians = np.zeros_like(estimates), {}
        for batch in set(batches):
            num_rows = batch_sizes[batch]
            gradients[batches == batch] = (
                scaler.scaled_sums(sums[batch, "gradients"]) / num_rows
            )
            means = sums[batch, "curvatures"] / num_rows
            hessians[batch] = [from_sums(core, mean, scaler) for mean in means]
        nearest_anchors = np.searchsorted(
            (anchors[:-1] + anchors[1:]) / 2, np.arange(1, len(batches))
        )
        step_hessians = [
            hessians[batch][anchor]
            for batch, anchor in zip(batches[1:], nearest_anchors)
        ]
        replayed = _replay_steps(
            estimates, gradients, step_hessians, learning_rate, penalty
        )

        trajectory[num_converged : num_converged + len(replayed)] = replayed
        is_unconverged = np.abs(replayed[:-1] - estimates).max(axis=1) > TOLERANCE
        num_converged += (
            int(is_unconverged.argmax()) if is_unconverged.any() else len(batches)
        )
        passes += 1
    return trajectory


def _select_curvature_steps(num_steps: int, count: int) -> np.ndarray:
    """Select log-spaced steps for Hessian evaluation, skipping the first as it is already exact."""
    if num_steps == 1:
        return np.empty(0, int)
    return np.unique(np.geomspace(1, num_steps - 1, count).round().astype(int))


def _replay_steps(
    estimates: np.ndarray,
    gradients: np.ndarray,
    hessians: list[Curvature],
    learning_rate: float,
    penalty: np.ndarray,
) -> np.ndarray:
    """Replay the steps from the first estimate, correcting later gradients with ``hessians``."""
    decay = 1 - learning_rate * penalty
    replayed = np.empty((len(estimates) + 1, len(penalty)))
    replayed[:2] = estimates[0], decay * estimates[0] - learning_rate * gradients[0]
    for step, hessian in enumerate(hessians, 1):
        drift = replayed[step] - estimates[step]
        if drift @ drift > MAX_DRIFT**2:
            replayed[step + 1 :] = replayed[step]
            break
        replayed[step + 1] = decay * replayed[step] - learning_rate * (
            gradients[step] + hessian.times(drift)
        )
    return replayed


def _gradient_sums(
    points: np.ndarray,
    batches: np.ndarray,
    anchors: np.ndarray,
    core: np.ndarray,
    block: Block,
) -> Sums:
    """Yield each batch's gradient and Hessian sums at the weight vectors in ``points``.

    Raw rows are weighted by ``p - label`` and by ``p * (1 - p)``, using ``2p - 1 = tanh(z / 2)``.
    """
    columns, matrix = block.design()
    num_weights = points.shape[1]
    for batch, mask in block.datasets(set(batches)):
        rows = matrix[mask]
        frequencies = block.copies[mask]
        half_weights = points[batches == batch][:, columns] / 2
        weighted_rows = rows * frequencies[:, None] / 2
        total = (1 - 2 * block.label[mask]) @ weighted_rows
        for chunk in _runs(len(rows), len(half_weights)):
            half_logits = half_weights @ rows[chunk].T
            total = total + np.tanh(half_logits, out=half_logits) @ weighted_rows[chunk]
        gradients = np.zeros((len(half_weights), num_weights))
        gradients[:, columns] = total
        yield (batch, "gradients"), gradients

        hessian_sums = np.zeros((len(anchors), sum_size(core)), np.float32)
        for sums, weights in zip(hessian_sums, points[anchors][:, columns]):
            row_scale = (
                np.sqrt(frequencies * (1 - np.tanh(rows @ weights / 2) ** 2)) / 2
            )
            np.multiply(rows, row_scale[:, None], out=weighted_rows)
            sums[:] = compute_partial_sums(core, columns, weighted_rows)
        yield (batch, "curvatures"), hessian_sums


def _loss_sums(points: np.ndarray, block: Block) -> Sums:
    columns, matrix = block.design()
    signed_rows = matrix * (1 - 2 * block.label[:, None])
    points = points[:, columns]
    max_logit = np.log((1 - PROBABILITY_EPSILON) / PROBABILITY_EPSILON)
    for chunk in _runs(len(signed_rows), len(points)):
        logits = np.clip(points @ signed_rows[chunk].T, -max_logit, max_logit)
        yield "loss", np.log1p(np.exp(logits)) @ block.copies[chunk]


def _runs(rows: int, points: int) -> list[slice]:
    chunk_size = max(RUN_CELLS // max(points, 1), 128)
    return [slice(start, start + chunk_size) for start in range(0, rows, chunk_size)]
