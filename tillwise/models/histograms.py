"""Label histograms and best-split search for decision tree nodes.

A histogram is a sorted array with the columns below and one row (cell) per feature and value range
(band). ``slot`` is ``node * num_features + feature``. ``low`` and ``high`` are the node's minimum
and maximum values in the band. Absent items have no cell.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

COLUMNS = ("slot", "band", "low", "high", "rows0", "rows1", "weight0", "weight1")

# Gains within this tolerance of the best are ties, broken by first feature, then lowest threshold.
GAIN_TOLERANCE = 1e-12

# Sentinel band for a merged run of pruned cells, none of which can give the best split.
RULED_OUT = -1


def entropy(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Return the entropy in bits, multiplied by the total weight."""

    def xlog2x(weight: np.ndarray) -> np.ndarray:
        return weight * np.log2(np.where(weight > 0, weight, 1))

    return xlog2x(negative + positive) - xlog2x(negative) - xlog2x(positive)


def gini(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Return the Gini impurity, multiplied by the total weight."""
    total = negative + positive
    return 2 * negative * positive / np.where(total > 0, total, 1)


@dataclass(frozen=True)
class TreeParams:
    """The impurity measure and stopping criteria for a decision tree."""

    impurity: Callable[[np.ndarray, np.ndarray], np.ndarray]
    max_depth: int
    min_split: int = 2
    min_leaf: int = 1


class Split(NamedTuple):
    """A split, with the row counts and weights per label for its left and right children."""

    feature: int
    threshold: float
    left: np.ndarray
    right: np.ndarray


class SplitResult(NamedTuple):
    """A node's totals and its best valid ``split`` at a cell boundary, if any.

    The split is optimal if ``doubts`` is empty. Otherwise, ``doubts`` holds the indices of the
    unresolved cells that could contain a better split, sorted by impurity lower bound.
    """

    totals: np.ndarray
    split: Split | None
    doubts: np.ndarray


def merge(histograms: list[np.ndarray]) -> np.ndarray:
    """Merge histograms by aggregating cells with the same slot and band."""
    cells = np.concatenate(histograms)
    # Complex numbers act as a composite sort key, and a stable sort just merges the sorted runs.
    return merge_adjacent_cells(
        cells.take(np.argsort(cells[:, 0] + 1j * cells[:, 1], kind="stable"), axis=0)
    )


def merge_adjacent_cells(cells: np.ndarray) -> np.ndarray:
    """Merge adjacent cells with the same slot and band."""
    is_new_group = (cells[1:, 0] != cells[:-1, 0]) | (cells[1:, 1] != cells[:-1, 1])
    if is_new_group.all():
        return cells
    group_ids = np.append(0, np.cumsum(is_new_group))
    merged = cells.take(np.append(0, np.flatnonzero(is_new_group) + 1), axis=0)
    np.minimum.at(merged[:, 2], group_ids, cells[:, 2])
    np.maximum.at(merged[:, 3], group_ids, cells[:, 3])
    for column in range(4, len(COLUMNS)):
        merged[:, column] = np.bincount(group_ids, cells[:, column])
    return merged


def subdivide(
    histogram: np.ndarray, indices: np.ndarray, refined_cells: np.ndarray
) -> np.ndarray:
    """Return the histogram with the cells at ``indices`` replaced by their ``refined_cells``."""
    combined = np.concatenate([np.delete(histogram, indices, axis=0), refined_cells])
    return combined[np.lexsort((combined[:, 2], combined[:, 0]))]


def _evaluate_splits(
    histogram: np.ndarray, num_features: int, params: TreeParams
) -> tuple[np.ndarray, ...]:
    """Return the node totals, and the child sums and impurity of a split just below each cell."""
    feature = histogram[:, 0] % num_features
    sums = histogram.T[4:]
    # Extended precision keeps the child sums accurate enough to detect tied gains.
    prefix_sums = np.zeros((4, len(histogram) + 1), np.longdouble)
    np.cumsum(sums, axis=1, dtype=np.longdouble, out=prefix_sums[:, 1:])
    feature_ends = np.searchsorted(feature, feature, side="right")
    # The first feature is a basket column, which covers every row of the node.
    totals = prefix_sums[:, feature_ends[0]]
    right = prefix_sums.take(feature_ends, axis=1) - prefix_sums[:, :-1]
    left, right, totals = (
        side.astype(float) for side in (totals[:, None] - right, right, totals)
    )
    left[2:] = np.where(left[:2] > 0, np.maximum(left[2:], 0), 0)

    impurity = params.impurity(*left[2:]) + params.impurity(*right[2:])
    impurity[np.minimum(left[0] + left[1], right[0] + right[1]) < params.min_leaf] = (
        np.inf
    )
    impurity[histogram[:, 1] == RULED_OUT] = np.inf
    return totals, left, right, impurity


def shortlist_cells(
    histogram: np.ndarray, num_features: int, params: TreeParams
) -> np.ndarray:
    """Prune the histogram to the cells that :func:`find_best_split` needs to find the same split.

    Cells are kept unchanged if the best split could lie just below or within them. Each run of
    other cells is merged into one, at its maximum value. Features with no viable split are dropped,
    except the first.
    """
    totals, left, right, impurity = _evaluate_splits(histogram, num_features, params)
    (slot, _, low, high), sums = histogram.T[:4], histogram.T[4:]
    tolerance = GAIN_TOLERANCE * totals[2:].sum()
    multi_valued = np.flatnonzero(high > low)
    lower_bounds = impurity.copy()
    interior_bounds = _impurity_lower_bound(
        left[:, multi_valued], sums[:, multi_valued], right[:, multi_valued], params
    )
    lower_bounds[multi_valued] = np.minimum(lower_bounds[multi_valued], interior_bounds)
    # Ties go to the first split, so a viable cell must be able to improve on every earlier split.
    prefix_min = np.minimum.accumulate(np.append(np.inf, impurity[:-1]))
    is_viable = (lower_bounds <= impurity.min() + 2 * tolerance) & (
        lower_bounds < prefix_min
    )
    # If the first viable split is guaranteed to tie with the best, prune all later ones.
    first_viable = is_viable.argmax()
    if impurity[first_viable] <= lower_bounds.min() + tolerance / 2:
        is_viable[first_viable + 1 :] = False

    starts = np.flatnonzero(
        np.append(True, is_viable[1:] | is_viable[:-1] | (np.diff(slot) != 0))
    )
    cells = histogram[starts]
    cells[~is_viable[starts], 1] = RULED_OUT
    cells[:, 3] = np.maximum.reduceat(high, starts)
    cells[:, 2] = np.where(is_viable[starts], cells[:, 2], cells[:, 3])
    cells[:, 4:] = np.add.reduceat(sums, starts, axis=1, dtype=np.longdouble).T
    return cells[np.isin(cells[:, 0], np.append(slot[is_viable], slot[0]))]


def find_best_split(
    histogram: np.ndarray, num_features: int, params: TreeParams
) -> SplitResult:
    """Find a node's best split just below a cell. Absent items count as zero and always go left."""
    feature, (low, high), sums = (
        histogram[:, 0] % num_features,
        histogram.T[2:4],
        histogram.T[4:],
    )
    totals, left, right, impurity = _evaluate_splits(histogram, num_features, params)
    tolerance = GAIN_TOLERANCE * totals[2:].sum()
    tie_cutoff = impurity.min() + tolerance
    best = np.argmax(impurity <= tie_cutoff)

    # A cell is unresolved if a split within it could beat the best, or precede it and tie with it.
    multi_valued = np.flatnonzero(high > low)
    bounds = _impurity_lower_bound(
        left[:, multi_valued], sums[:, multi_valued], right[:, multi_valued], params
    )
    is_unresolved = (bounds + tolerance < impurity[best]) | (multi_valued < best) & (
        bounds <= tie_cutoff
    )
    unresolved = multi_valued[is_unresolved][np.argsort(bounds[is_unresolved])]
    if impurity[best] == np.inf:
        return SplitResult(totals, None, unresolved)

    left_max = high[best - 1] if feature[best - 1] == feature[best] else 0.0
    # Values have at most two decimals, so rounding gives the midpoint of the exact decimals.
    threshold = round(100 * (left_max + low[best])) / 200
    split = Split(
        int(feature[best]), threshold, left[:, best].copy(), right[:, best].copy()
    )
    return SplitResult(totals, split, unresolved)


def _impurity_lower_bound(
    left: np.ndarray, cell_sums: np.ndarray, right: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Return a lower bound on the impurity of any split within each cell.

    ``left`` and ``right`` are the child sums of the split just below the cell. Impurity is concave
    in the weight moved left, so the minimum occurs where all or none of each label's weight moves.
    """
    if not cell_sums.size:
        return np.zeros(0)
    weight_shifts = (
        cell_sums[2:] * [[move_neg], [move_pos]]
        for move_neg in (0, 1)
        for move_pos in (0, 1)
    )
    corner_impurities = [
        params.impurity(*(left[2:] + shift))
        + params.impurity(*np.maximum(right[2:] - shift, 0))
        for shift in weight_shifts
    ]
    leaf_size_bound = (
        np.minimum((left + cell_sums)[:2].sum(axis=0), right[:2].sum(axis=0)) - 1
    )
    return np.where(
        leaf_size_bound < params.min_leaf, np.inf, np.min(corner_impurities, axis=0)
    )
