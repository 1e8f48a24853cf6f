"""Grow exact decision trees level by level, for all candidates in the same pass.

Each level is one aggregation: row counts and weights per label, grouped by splittable node, feature
and value range (band). The number of bands is fixed, so a large node's values are never all held in
memory. Bands that could contain a better split than those at their boundaries are subdivided and
aggregated again until none remain, so the thresholds match an exhaustive search. Full histograms
stay on the executors; only the cells that could give the best split are collected to the driver.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
from pandas.util import hash_array

from tillwise.models.blocks import Block
from tillwise.models.histograms import (
    COLUMNS,
    TreeParams,
    merge_adjacent_cells,
    find_best_split,
    merge,
    shortlist_cells,
    subdivide,
)
from tillwise.models.training import Sums, TrainingSet

# Limits on the total bands across all features, and on the histogram cells aggregated per pass.
BANDS = 32_768
CELLS_PER_PASS = 1 << 20

# The minimum number of bands per node that a refinement pass allows, and the sub-bands per band.
DOUBTS_PER_PASS, PARTS_PER_BAND = 32, 255

Node = tuple[str, int]
Splits = dict[int, tuple[int, float]]
Frontier = dict[str, tuple[Splits, list[int]]]
UnresolvedCells = dict[Node, tuple[np.ndarray, np.ndarray]]
ColumnReader = Callable[[int], np.ndarray]
WeightFunction = Callable[[Block, ColumnReader, str], np.ndarray]


@dataclass
class Tree:
    """A binary tree rooted at node 1. Node ``i`` routes values at or below its threshold to ``2i``.

    ``totals`` holds each node's row counts for labels 0 and 1, followed by its weight per label.
    """

    totals: dict[int, np.ndarray]
    splits: Splits = field(default_factory=dict)

    def leaves(self) -> list[int]:
        return [node for node in self.totals if node not in self.splits]

    def open_nodes(self, depth: int, min_split: int) -> list[int]:
        """Return the nodes at ``depth`` that have both labels and enough rows to be split."""
        counts = {
            node: totals[:2]
            for node, totals in self.totals.items()
            if node >> depth == 1
        }
        return sorted(
            node
            for node in counts
            if counts[node].all() and counts[node].sum() >= min_split
        )

    def rows(
        self, features: list[str]
    ) -> Iterator[tuple[int, str | None, float | None]]:
        """Yield each node with its feature name and threshold, both ``None`` for leaves."""
        for node in sorted(self.totals):
            feature, threshold = self.splits.get(node, (None, None))
            yield node, None if feature is None else features[feature], threshold


def route_to_leaves(splits: Splits, read_column: ColumnReader, size: int) -> np.ndarray:
    """Return the leaf id for each example in a block."""
    nodes = np.ones(size, np.min_scalar_type(2 * max(splits, default=0) + 1))
    stack = [1] if splits else []
    while stack:
        node = stack.pop()
        in_node, (feature, threshold) = nodes == node, splits[node]
        if np.count_nonzero(in_node):
            nodes += in_node.view(np.uint8) * (
                nodes + (read_column(feature) > threshold).view(np.uint8)
            )
            stack += [child for child in (2 * node, 2 * node + 1) if child in splits]
    return nodes.astype(np.intp)


class TreeBuilder:
    """Builds decision trees on one training set with shared hyperparameters."""

    def __init__(self, training: TrainingSet, rules: TreeParams):
        self._training, self._rules = training, rules
        self._width = len(training.features)
        self._edges = _sample_band_edges(training)

    def grow(
        self, candidates: list[str], weigh: WeightFunction | None = None
    ) -> dict[str, Tree]:
        """Grow one tree per candidate. ``weigh`` returns the sample weights, which default to 1."""
        counts = self._training.class_counts
        trees = {name: Tree({1: np.tile(counts[name], 2)}) for name in candidates}
        # No node's histogram has more cells than its parent's, which bounds each pass's size.
        cell_counts = {(name, 0): len(self._edges) + self._width for name in candidates}
        for depth in range(self._rules.max_depth):
            max_cells = {
                (name, node): cell_counts[name, node // 2]
                for name, tree in trees.items()
                for node in tree.open_nodes(depth, self._rules.min_split)
            }
            for results in self._measure(trees, weigh, max_cells, {}):
                cell_counts |= {
                    node: num_cells for node, (num_cells, _) in results.items()
                }
                self._split(
                    trees,
                    weigh,
                    {node: shortlist for node, (_, shortlist) in results.items()},
                )
        return trees

    def _split(
        self,
        trees: dict[str, Tree],
        weigh: WeightFunction | None,
        histograms: dict[Node, np.ndarray],
    ) -> None:
        """Split the given nodes, refining their histograms until the best splits are exact.

        Each refinement separates a band's minimum and maximum values, so the loop terminates.
        """
        while histograms:
            unresolved: UnresolvedCells = {}
            for (name, node), histogram in histograms.items():
                tree = trees[name]
                split_result = find_best_split(histogram, self._width, self._rules)
                tree.totals[node] = split_result.totals
                if len(split_result.doubts):
                    unresolved[name, node] = histogram, _next_unresolved_batch(
                        histogram, split_result.doubts
                    )
                elif split := split_result.split:
                    tree.splits[node] = split.feature, split.threshold
                    tree.totals[2 * node], tree.totals[2 * node + 1] = (
                        split.left,
                        split.right,
                    )
            max_cells = {
                node: _max_part_counts(shortlist[indices]).sum()
                for node, (shortlist, indices) in unresolved.items()
            }
            histograms = {
                node: shortlist
                for results in self._measure(trees, weigh, max_cells, unresolved)
                for node, (_, shortlist) in results.items()
            }

    def _measure(
        self,
        trees: dict[str, Tree],
        weigh: WeightFunction | None,
        max_cells: dict[Node, int],
        doubts: UnresolvedCells,
    ) -> Iterator[dict[Node, tuple[int, np.ndarray]]]:
        """Yield each node's cell count and shortlisted cells, one aggregation pass at a time.

        ``doubts`` holds the nodes' previous shortlists, if any, each with the indices of the cells
        to subdivide. In that case, only those cells are aggregated again.
        """
        for nodes in _plan_passes(max_cells):
            frontier: Frontier = {}
            for name, node in sorted(nodes):
                frontier.setdefault(name, (trees[name].splits, []))[1].append(node)
            build_cells = partial(
                _build_value_cells, frontier, self._width, self._edges, weigh
            )
            unresolved = {node: doubts[node] for node in nodes if doubts}
            if unresolved:
                windows = {
                    node: shortlist[indices]
                    for node, (shortlist, indices) in unresolved.items()
                }
                build_cells = partial(_refine_within_windows, windows, build_cells)
            size_bytes = 8 * len(COLUMNS) * sum(max_cells[node] for node in nodes)
            finalise = partial(
                _shortlist_by_node, frontier, self._width, self._rules, unresolved
            )
            totals = self._training.total(
                partial(_aggregate_by_band, build_cells), merge, size_bytes, finalise
            )
            yield {
                node: result
                for by_node in totals.values()
                for node, result in by_node.items()
            }


def _shortlist_by_node(
    frontier: Frontier,
    width: int,
    rules: TreeParams,
    doubts: UnresolvedCells,
    name: str,
    cells: np.ndarray,
) -> dict[Node, tuple[int, np.ndarray]]:
    """Shortlist one candidate's cells by node, after replacing any unresolved cells with them."""
    nodes = frontier[name][1]
    starts = np.searchsorted(cells[:, 0], np.array(nodes) * width)
    shortlists = {}
    for node, node_cells in zip(nodes, np.split(cells, starts[1:])):
        histogram = subdivide(*doubts[name, node], node_cells) if doubts else node_cells
        shortlists[name, node] = len(histogram), shortlist_cells(
            histogram, width, rules
        )
    return shortlists


def _sample_band_edges(training: TrainingSet) -> np.ndarray:
    """Sample the bands' lower edges from the distinct values, encoded as feature + 1j * value."""

    def sample_by_hash(parts: list[np.ndarray]) -> np.ndarray:
        bins = np.unique(np.concatenate(parts))
        return np.sort(bins[np.argsort(hash_array(bins))[:BANDS]])

    def sample_block(block: Block) -> Sums:
        yield "edges", sample_by_hash([block.bin_feature + 1j * block.bin_value])

    return training.total(sample_block, sample_by_hash, size=16 * BANDS).get(
        "edges", np.zeros(0, complex)
    )


def _plan_passes(max_cells: dict[Node, int]) -> Collection[list[Node]]:
    """Group nodes into aggregation passes based on each node's maximum cell count."""
    passes, total = {}, 0
    for node, num_cells in max_cells.items():
        passes.setdefault(total // CELLS_PER_PASS, []).append(node)
        total += num_cells
    return passes.values()


def _next_unresolved_batch(histogram: np.ndarray, doubts: np.ndarray) -> np.ndarray:
    """Select as many unresolved cells as fit in a pass, since deferred ones are collected again."""
    capacity = np.count_nonzero(
        _max_part_counts(histogram[doubts]).cumsum() <= CELLS_PER_PASS
    )
    return np.sort(doubts[: max(capacity, DOUBTS_PER_PASS)])


def _max_part_counts(windows: np.ndarray) -> np.ndarray:
    return np.minimum(windows[:, 4] + windows[:, 5], PARTS_PER_BAND + 1).astype(int)


def _aggregate_by_band(measure: Callable[[Block], Sums], block: Block) -> Sums:
    return (
        (candidate, merge_adjacent_cells(cells)) for candidate, cells in measure(block)
    )


def _refine_within_windows(
    windows: dict[Node, np.ndarray], measure: Callable[[Block], Sums], block: Block
) -> Sums:
    """Filter to the values inside ``windows``, and set each one's band to its sub-band index."""
    for candidate, cells in measure(block):
        ranges = np.concatenate(
            [windows[node] for node in sorted(windows) if node[0] == candidate]
        )
        slot, value = cells[:, 0], cells[:, 2]
        window_idx = (
            np.searchsorted(
                ranges[:, 0] + 1j * ranges[:, 2], slot + 1j * value, "right"
            )
            - 1
        )
        window_slot, _, low, high = ranges[window_idx, :4].T
        sub_band = np.floor((value - low) / (high - low) * PARTS_PER_BAND)
        cells[:, 1] = window_idx * (PARTS_PER_BAND + 1) + sub_band
        yield candidate, cells[(slot == window_slot) & (low <= value) & (value <= high)]


def _build_value_cells(
    frontier: Frontier,
    width: int,
    edges: np.ndarray,
    weigh: WeightFunction | None,
    block: Block,
) -> Sums:
    """Build one histogram cell per frontier node and distinct feature value in this block."""
    bands = np.searchsorted(edges, block.bin_feature + 1j * block.bin_value, "right")
    read_column = cache(block.column)
    bin_count = len(block.bin_value)
    rows = block.rows.astype(np.intp)
    bin_and_label = (
        2 * np.arange(bin_count).repeat(np.diff(block.starts)) + block.label[rows]
    )
    frequencies = block.copies[rows]
    for candidate, mask in block.datasets(frontier):
        splits, nodes = frontier[candidate]
        # Index frontier nodes from 1. All other rows map to index 0, which is dropped.
        frontier_idx = np.zeros(2 * max(splits, default=0) + 2, np.intp)
        frontier_idx[nodes] = np.arange(1, len(nodes) + 1)
        keys = (
            2
            * bin_count
            * frontier_idx[route_to_leaves(splits, read_column, len(mask))]
            * mask
        )[rows]
        keys += bin_and_label
        num_keys = 2 * bin_count * (len(nodes) + 1)

        counts = weights = np.bincount(keys, frequencies, num_keys).reshape(-1, 2)[
            bin_count:
        ]
        if weigh is not None:
            weights = np.bincount(
                keys, weigh(block, read_column, candidate)[rows], num_keys
            )
            weights = weights.reshape(-1, 2)[bin_count:]
        nonempty_idx = np.flatnonzero(counts[:, 0] + counts[:, 1] > 0)
        node_idx, bins = np.divmod(nonempty_idx, bin_count)
        slot = np.array(nodes)[node_idx] * width + block.bin_feature[bins]
        value = block.bin_value[bins]
        sums = counts.take(nonempty_idx, 0), weights.take(nonempty_idx, 0)
        yield candidate, np.column_stack([slot, bands[bins], value, value, *sums])
