"""Discrete AdaBoost over shallow Gini trees (Freund and Schapire 1997; Zhu et al. 2009).

All candidates are boosted together, so a boosting round costs one pass per tree level regardless
of the number of candidates. The error is computed from the leaf weights, without an extra pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.models.blocks import Block, score_blocks
from tillwise.models.growth import (
    ColumnReader,
    TreeBuilder,
    Splits,
    Tree,
    route_to_leaves,
)
from tillwise.models.histograms import TreeParams, gini
from tillwise.models.training import Examples, TrainingSet, training_set
from tillwise.models.trees import MAX_NODES, collect_trees
from tillwise.sizing import collect_bounded, create_small_dataframe

MODEL_SCHEMA = (
    "candidate string, round_no int, error double, alpha double, "
    "node int, feature string, threshold double, vote int"
)
TREES, DEPTH, LEARNING_RATE = 50, 3, 1.0

# Weight fractions are rounded to this many decimal places before being compared with 0.5.
DECIMALS = 12

# Tasks apply the latest trees' sample weight updates on the fly. After this many trees, the
# weights are materialised in the cached blocks.
TREES_PER_REWRITE = 8

Reweightings = dict[str, list[tuple[Splits, np.ndarray]]]


def fit(
    examples: Examples,
    trees: int = TREES,
    depth: int = DEPTH,
    learning_rate: float = LEARNING_RATE,
) -> DataFrame:
    """Fit up to ``trees`` trees per candidate, and return one row per node of each accepted tree.

    A node's ``vote`` is +1 for a purchase and -1 otherwise. Every candidate also has a fallback row
    with ``round_no`` 0, used when no tree is accepted. Its vote is the only class seen in training,
    or 0 if both classes were present.
    """
    with training_set(examples, by_value=True) as training:
        rows = [
            (name, 0, None, None, 1, None, None, bool(positives) - bool(negatives))
            for name, (negatives, positives) in training.class_counts.items()
        ]
        rows += _boost(training, trees, TreeParams(gini, depth), learning_rate)
    return create_small_dataframe(training.spark, rows, MODEL_SCHEMA)


def truncate_ensemble(model: DataFrame, trees: int) -> DataFrame:
    """Return the model limited to its first ``trees`` boosting rounds."""
    return model.filter(F.col("round_no") <= trees)


def tree_errors(model: DataFrame) -> DataFrame:
    """Return the weighted ``error`` and the vote weight ``alpha`` of each accepted tree."""
    roots_df = model.filter("round_no > 0 AND node = 1")
    return roots_df.select("candidate", "round_no", "error", "alpha")


def score(
    model: DataFrame, examples: DataFrame, keys: Sequence[str] = ("basket_id",)
) -> DataFrame:
    """Predict ``p`` as sigmoid(2 * weighted mean vote), or as the class if only one was seen."""
    fallback_df = model.filter("round_no = 0").select(
        "candidate", (F.col("vote") + 1) / 2
    )
    fallback_probs = dict(collect_bounded(fallback_df, MAX_NODES, "candidates"))
    weighted_df = model.filter("round_no > 0").withColumn(
        "say", F.col("alpha") * F.col("vote")
    )
    features, trees = collect_trees(weighted_df, "say", ["candidate", "round_no"])
    ensembles = defaultdict(list)
    for (candidate, _), tree in trees.items():
        ensembles[candidate].append(tree)

    def predict(block: Block, candidate: str) -> dict[str, np.ndarray]:
        num_rows = len(block.label)
        column = cache(block.column)
        ensemble = ensembles[candidate]
        if not ensemble:
            return {"p": np.full(num_rows, fallback_probs.get(candidate, 0.0))}
        margin = sum(
            votes[route_to_leaves(splits, column, num_rows)]
            for splits, votes in ensemble
        )
        return {
            "p": 1
            / (1 + np.exp(-2 * margin / sum(abs(votes[1]) for _, votes in ensemble)))
        }

    return score_blocks(examples, keys, features, predict, "p double")


def _boost(
    training: TrainingSet, trees: int, params: TreeParams, learning_rate: float
) -> Iterator[tuple]:
    builder = TreeBuilder(training, params)
    # Active candidates, each with the weight updates not yet written to the cached blocks.
    pending = {
        name: [] for name, counts in training.class_counts.items() if counts.all()
    }
    for round_no in range(1, trees + 1):
        if any(len(updates) >= TREES_PER_REWRITE for updates in pending.values()):
            training.rewrite(partial(_with_weights, pending))
            pending = {name: [] for name in pending}
        for name, tree in builder.grow(
            list(pending), partial(_compute_sample_weights, pending)
        ).items():
            votes, error = _compute_votes_and_error(tree)
            prior_updates = pending.pop(name)
            if round(error, DECIMALS) >= 0.5:
                continue
            alpha = learning_rate * math.log((1 - error) / error) if error else 1.0
            for node, *split in tree.rows(training.features):
                yield name, round_no, error, alpha, node, *split, votes[node]
            if error:
                pending[name] = [
                    *prior_updates,
                    (tree.splits, _reweighting_factors(tree, votes, error, alpha)),
                ]


def _compute_votes_and_error(tree: Tree) -> tuple[dict[int, int], float]:
    """Return each node's vote and the tree's weighted misclassification rate."""
    weights = {node: totals[2:].tolist() for node, totals in tree.totals.items()}
    positive_rates = {
        node: pos / (neg + pos or 1) for node, (neg, pos) in weights.items()
    }
    votes = {
        node: 1 if round(rate, DECIMALS) > 0.5 else -1
        for node, rate in positive_rates.items()
    }
    misclassified_weight = sum(weights[leaf][votes[leaf] < 0] for leaf in tree.leaves())
    return votes, misclassified_weight / sum(weights[1])


def _reweighting_factors(
    tree: Tree, votes: dict[int, int], error: float, alpha: float
) -> np.ndarray:
    """Return sample weight multipliers, indexed by ``2 * leaf + label``. New weights sum to 1."""
    factors = np.ones(2 * max(votes) + 2)
    for leaf in tree.leaves():
        factors[2 * leaf + (votes[leaf] < 0)] = math.exp(alpha)
    return factors / (tree.totals[1][2:].sum() * (1 - error + error * math.exp(alpha)))


def _compute_sample_weights(
    recent: Reweightings, block: Block, column: ColumnReader, candidate: str
) -> np.ndarray:
    weights = block.weights.get(candidate, block.copies)
    for splits, factors in recent[candidate]:
        weights = (
            weights
            * factors[2 * route_to_leaves(splits, column, len(weights)) + block.label]
        )
    return weights


def _with_weights(recent: Reweightings, block: Block) -> Block:
    column = cache(block.column)
    weights = {
        name: _compute_sample_weights(recent, block, column, name)
        for name, _ in block.datasets(recent)
    }
    return block._replace(weights=weights)
