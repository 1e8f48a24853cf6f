"""Spatial partitioning of the feature space, so that a neighbour search can prune distant regions.

Vectors are integer-valued: the basket columns, with the value in cents, then any item counts.
Squared distances are in squared cents, so they are integers too and compare exactly.
"""

from collections.abc import Iterator

import numpy as np

from tillwise.operators.features import BASKET_FEATURES

VALUE_AXIS = BASKET_FEATURES.index("total_value")
CENTS = 100
MAX_DEPTH = 64

# Below this squared norm, dot products of integer vectors are exact in single precision.
EXACT_LENGTHS = 1 << 21


class KDTree:
    """A k-d tree split on the highest-variance axis until leaves hold at most ``size`` vectors.

    Nodes are numbered from 0, the root. An internal node has the children ``lower``, for values
    up to the split threshold, and ``lower + 1``; leaves have ``lower`` 0.
    """

    def __init__(self, vectors: np.ndarray, size: float):
        self._units = np.where(np.arange(vectors.shape[1]) == VALUE_AXIS, 1.0, CENTS)
        nodes = [(0, 0, 0)]
        stack = [(0, np.arange(len(vectors)), 0)]
        while stack:
            node, rows, depth = stack.pop()
            if len(rows) <= size or depth == MAX_DEPTH:
                continue
            axis = np.argmax(
                vectors[rows[:: 1 + len(rows) // 256]].std(axis=0) * self._units
            )
            values = vectors[rows, axis]
            threshold = min(np.sort(values)[len(values) // 2], values.max() - 1)
            if threshold >= values.min():
                nodes[node] = axis, threshold, len(nodes)
                for child_rows in (rows[values <= threshold], rows[values > threshold]):
                    stack.append((len(nodes), child_rows, depth + 1))
                    nodes.append((0, 0, 0))
        self._axis, self._cut, self._lower = np.array(nodes).T

    def containing(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each vector."""
        node = np.zeros(len(vectors), np.int64)
        rows = np.arange(len(vectors))
        while (lower := self._lower[node]).any():
            is_above = vectors[rows, self._axis[node]] > self._cut[node]
            node = np.where(lower > 0, lower + is_above, node)
        return node

    def within(
        self, vectors: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the vectors within their ``squared_radii`` of it.

        The caller may reduce ``squared_radii`` in place while iterating to prune more leaves.
        """
        stack = [(0, np.arange(len(vectors)), {})]
        while stack:
            node, rows, gaps = stack.pop()
            in_range = sum(gaps.values()) <= squared_radii[rows]
            rows, gaps = rows[in_range], {
                axis: gap[in_range] for axis, gap in gaps.items()
            }
            axis, lower = self._axis[node], self._lower[node]
            if len(rows) and not lower:
                yield node, rows
            elif len(rows):
                offset = vectors[rows, axis] - self._cut[node]
                for child, signed_distance in (
                    (lower, offset),
                    (lower + 1, 1 - offset),
                ):
                    gap = (np.maximum(signed_distance, 0) * self._units[axis]) ** 2
                    stack.append(
                        (
                            child,
                            rows,
                            {**gaps, axis: np.maximum(gap, gaps.get(axis, 0))},
                        )
                    )


class CountDistances:
    """Pairwise squared distances over every axis except the value, in squared count units.

    Both sets are preprocessed once, so any subset of rows needs a single float32 matrix product.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._left, self._right = (self._with_lengths(side) for side in (left, right))
        self._is_short = [
            side[:, -1] < EXACT_LENGTHS for side in (self._left, self._right)
        ]
        # Align each squared norm with a 1 on the other side, giving |a|^2 - 2 a.b + |b|^2.
        self._right[:, :-1] *= -2
        self._right[:, VALUE_AXIS] = self._right[:, -1]
        self._left[:, VALUE_AXIS] = self._right[:, -1] = 1

    def are_exact(self, left_idx: np.ndarray, right_idx: np.ndarray) -> bool:
        return self._is_short[0][left_idx].all() and self._is_short[1][right_idx].all()

    def between(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        return self._left.take(left_idx, axis=0) @ self._right.take(right_idx, axis=0).T

    @staticmethod
    def _with_lengths(vectors: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(vectors), vectors.shape[1] + 1), np.float32)
        counts[:, :-1] = vectors
        counts[:, VALUE_AXIS] = 0
        counts[:, -1] = np.vecdot(counts, counts)
        return counts


def squared_distances_to_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the squared distance from each ``left`` vector to the bounding box of ``right``."""
    gaps = left - np.clip(left, right.min(axis=0), right.max(axis=0)).astype(float)
    return gaps**2 @ np.where(np.arange(left.shape[1]) == VALUE_AXIS, 1.0, CENTS**2)


def squared_distances(
    left: np.ndarray, right: np.ndarray, dtype: type = float
) -> np.ndarray:
    """Compute pairwise squared distances between two small sets of vectors, using ``dtype``.

    Counts use a matrix product. Values are subtracted first, as their squares are large.
    """
    left = left.astype(dtype)
    right = right.astype(dtype)
    squared = left[:, VALUE_AXIS, None] - right[:, VALUE_AXIS].copy()
    squared *= squared
    left[:, VALUE_AXIS] = right[:, VALUE_AXIS] = 0
    squared += left @ (right.T * (-2 * CENTS**2))
    squared += np.vecdot(left, left)[:, None] * CENTS**2
    squared += np.vecdot(right, right) * CENTS**2
    return squared
