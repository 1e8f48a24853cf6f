"""Per-task search for the k-NN join: match a query partition (lane) to a point partition (tile)."""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.models.blocks import parent_row_indices
from tillwise.models.matches import Matches, merge_top_k, to_list_array
from tillwise.models.regions import (
    CENTS,
    VALUE_AXIS,
    KDTree,
    CountDistances,
    squared_distances,
    squared_distances_to_bounds,
)
from tillwise.operators.features import BASKET_FEATURES

BOX_ROWS = 256
COMPARISONS_AT_ONCE = 1 << 20

# Doubles are exact up to these squared distances and counts; larger values use Python integers.
EXACT_SQUARES = 2.0**49
EXACT_COUNTS = 1 << 17

# Widen distance bounds slightly so that rounding errors never exclude a neighbour.
MARGIN = 1 + 1e-9


class SearchConfig(NamedTuple):
    """Settings shared by all tasks of a join. Cells split on basket columns and ``cut_items``."""

    vocabulary: list[str]
    cut_items: list[str]
    cells: KDTree
    k: int
    slack: float


class _JoinSide(NamedTuple):
    """One side of the join: dense feature vectors and a row-by-candidate membership mask."""

    vectors: np.ndarray
    serves: np.ndarray


def search_cell(
    config: SearchConfig, query_table: pa.Table, point_table: pa.Table
) -> pa.Table:
    """Add the nearest neighbours, updated distance bound and cells to visit to each query row."""
    queries, points = _build_join_sides(
        (query_table, point_table), candidate_membership(query_table)[0], config
    )
    bound = query_table["bound"].to_numpy()
    is_home = query_table["is_home"].to_numpy()
    ids_and_labels = point_table["basket_id"].to_numpy(), point_table[
        "label"
    ].to_numpy().astype(np.int8)
    matches = _find_nearest_exact(config, queries, points, ids_and_labels, bound)

    bound = np.minimum(bound, matches.bounds(queries.serves, config.k))
    radius_sq = np.where(is_home, bound * MARGIN / config.slack**2, -1)
    visits = _cells_to_visit(
        config.cells, queries.vectors, radius_sq, query_table["cell"].to_numpy()
    )
    columns = {
        name: query_table[name]
        for name in query_table.column_names
        if name not in ("tile", "lane")
    }
    result = pa.table(
        columns | {"bound": bound, "visits": visits} | matches.to_lists(queries.serves)
    )
    # Keep unmatched rows in their home cell so that no example is dropped from the output.
    return result.filter(
        is_home | (np.bincount(matches.row, minlength=len(query_table)) > 0)
    )


def candidate_membership(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct candidates in ``rows`` and a row-by-candidate membership mask."""
    candidates = pc.list_flatten(rows["candidates"]).unique().sort()
    return candidates, _scatter(rows["candidates"], candidates, True)


def _find_nearest_exact(
    config: SearchConfig,
    queries: _JoinSide,
    points: _JoinSide,
    ids_and_labels: tuple,
    bound: np.ndarray,
) -> Matches:
    """Search with doubles, then retry with Python integers for outliers that may lose precision."""
    matches = _find_nearest(config, queries, points, ids_and_labels, bound, float)
    is_outlier = (
        np.delete(queries.vectors, VALUE_AXIS, axis=1).max(axis=1) >= EXACT_COUNTS
    )
    is_outlier[matches.row[matches.squared >= EXACT_SQUARES]] = True
    if not is_outlier.any():
        return matches
    outliers = _JoinSide(queries.vectors[is_outlier], queries.serves[is_outlier])
    exact = _find_nearest(
        config, outliers, points, ids_and_labels, bound[is_outlier], object
    )
    inlier_matches = matches.take(np.flatnonzero(~is_outlier[matches.row]))
    return merge_top_k(
        [inlier_matches, exact._replace(row=np.flatnonzero(is_outlier)[exact.row])],
        config.k,
    )


def _find_nearest(
    config: SearchConfig,
    queries: _JoinSide,
    points: _JoinSide,
    ids_and_labels: tuple,
    bound: np.ndarray,
    dtype: type,
) -> Matches:
    """Return the k nearest points for each query and candidate, with their ids and labels.

    Each distance is computed once for all candidates, and only the few points within a query's
    distance limit are ranked.
    """
    matches = [Matches.none(queries.serves.shape[1])]
    if not len(points.vectors):
        return matches[0]
    limit = bound * MARGIN
    radius_sq = limit / config.slack**2
    count_distances = CountDistances(queries.vectors, points.vectors)
    query_coords, point_coords = (
        side.vectors[:, : len(BASKET_FEATURES)].copy() for side in (queries, points)
    )

    def tighten_bounds(rows: np.ndarray | slice, bounds: np.ndarray) -> None:
        limit[rows] = np.minimum(limit[rows], bounds * MARGIN)
        radius_sq[rows] = limit[rows] / config.slack**2

    def find_pairs_pruned(
        rows: np.ndarray, point_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs within the limit, pruning most by their count distance alone."""
        count_sq = count_distances.between(rows, point_rows)
        in_range = np.flatnonzero(
            count_sq <= (limit[rows, None] / CENTS**2).astype(np.float32)
        )
        query_idx, point_idx = np.divmod(in_range, len(point_rows))
        query_idx = rows[query_idx]
        point_idx = point_rows[point_idx]
        value_diffs = (
            query_coords[:, VALUE_AXIS][query_idx].astype(float)
            - point_coords[:, VALUE_AXIS][point_idx]
        )
        squared = count_sq.take(in_range).astype(float) * CENTS**2 + value_diffs**2
        in_range = np.flatnonzero(squared <= limit[query_idx])
        return (
            query_idx[in_range],
            point_idx[in_range],
            squared[in_range],
            np.zeros(len(in_range)),
        )

    def find_pairs_brute_force(
        rows: np.ndarray, point_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute all distances, initialise unset limits and return the pairs within the limit."""
        exact = squared_distances(
            queries.vectors[rows], points.vectors[point_rows], dtype
        )
        distances = exact.astype(float, copy=False)
        point_mask = points.serves[point_rows]
        if (is_unbounded := limit[rows] == np.inf).any():
            query_mask = queries.serves[rows[is_unbounded]]
            tighten_bounds(
                rows[is_unbounded],
                _initial_distance_bounds(
                    distances[is_unbounded], query_mask, point_mask, config.k
                ),
            )
        in_range = np.flatnonzero(distances <= limit[rows, None])
        query_idx, point_idx = np.divmod(in_range, len(point_rows))
        squared = distances.take(in_range)
        residual = np.zeros(len(in_range))
        if dtype is object:
            residual[:] = [value - int(float(value)) for value in exact.take(in_range)]
        return rows[query_idx], point_rows[point_idx], squared, residual

    def match_batch(rows: np.ndarray, point_rows: np.ndarray) -> Matches:
        can_prune = dtype is float and count_distances.are_exact(rows, point_rows)
        find_pairs = (
            find_pairs_pruned
            if can_prune and limit[rows].max() < np.inf
            else find_pairs_brute_force
        )
        query_idx, point_idx, squared, residual = find_pairs(rows, point_rows)
        shared_mask = queries.serves.take(query_idx, axis=0) & points.serves.take(
            point_idx, axis=0
        )
        return Matches(
            query_idx,
            squared,
            residual,
            *(column[point_idx] for column in ids_and_labels),
            shared_mask,
        )

    # As with cells, search each query's home box first to bound the search of the other boxes.
    kd_tree = KDTree(points.vectors, max(BOX_ROWS, BOX_ROWS * config.k // 8))
    points_by_box = _group_by_box(kd_tree.containing(points.vectors))
    home_boxes = kd_tree.containing(queries.vectors)
    other_boxes = (
        (box, rows[home_boxes[rows] != box])
        for box, rows in kd_tree.within(queries.vectors, radius_sq)
    )
    buffered_size = 0
    for box, rows in chain(_group_by_box(home_boxes).items(), other_boxes):
        if dtype is float:
            rows = rows[
                squared_distances_to_bounds(
                    query_coords[rows], point_coords[points_by_box[box]]
                )
                <= radius_sq[rows]
            ]
        batch_size = max(
            COMPARISONS_AT_ONCE // points.serves[points_by_box[box]].size, 1
        )
        for start in range(0, len(rows), batch_size):
            matches.append(
                match_batch(rows[start : start + batch_size], points_by_box[box])
            )
            buffered_size += matches[-1].serves.size
            if buffered_size > COMPARISONS_AT_ONCE + 4 * config.k * queries.serves.size:
                matches = [merge_top_k(matches, config.k)]
                buffered_size = 0
                tighten_bounds(slice(None), matches[0].bounds(queries.serves, config.k))
    return merge_top_k(matches, config.k)


def _initial_distance_bounds(
    distances: np.ndarray, query_mask: np.ndarray, serves: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's k-th smallest distance in one box, maximised over its candidates."""
    kth_distances = np.full(query_mask.shape, np.inf)
    for candidate in np.flatnonzero(query_mask.any(axis=0) & (serves.sum(axis=0) >= k)):
        candidate_distances = distances.compress(serves[:, candidate], axis=1)
        kth_distances[:, candidate] = np.partition(candidate_distances, k - 1, axis=1)[
            :, k - 1
        ]
    return np.where(query_mask, kth_distances, 0).max(axis=1)


def _group_by_box(box_ids: np.ndarray) -> dict[int, np.ndarray]:
    """Group row indices by box id."""
    order = np.argsort(box_ids, kind="stable")
    distinct_ids, starts = np.unique(box_ids[order], return_index=True)
    return dict(zip(distinct_ids, np.split(order, starts[1:])))


def _cells_to_visit(
    cells: KDTree, queries: np.ndarray, radius_sq: np.ndarray, current_cells: np.ndarray
) -> pa.Array:
    nearby = [
        (cell, rows[current_cells[rows] != cell])
        for cell, rows in cells.within(queries, radius_sq)
    ]
    query_idx = np.concatenate([np.empty(0, np.intp), *(rows for _, rows in nearby)])
    cell_ids = np.array([cell for cell, _ in nearby], np.int32).repeat(
        [len(rows) for _, rows in nearby]
    )
    return to_list_array(
        np.bincount(query_idx, minlength=len(queries)), cell_ids[np.argsort(query_idx)]
    )


def _scatter(
    list_column: pa.ChunkedArray, names: pa.Array, values: np.ndarray | bool
) -> np.ndarray:
    """Build a matrix with one column per name, set to ``values`` where a row lists that name."""
    list_column = list_column.combine_chunks()
    column_idx = (
        pc.index_in(list_column.flatten(), names).fill_null(len(names)).to_numpy()
    )
    matrix = np.zeros((len(list_column), len(names) + 1), np.result_type(values))
    matrix[parent_row_indices(list_column), column_idx] = values
    return matrix[:, :-1]


def dense_vectors(rows: pa.Table, items: list[str]) -> np.ndarray:
    """Build dense vectors from the basket columns of ``rows``, then their counts of ``items``."""
    counts = pc.list_flatten(rows["item_counts"]).to_numpy()
    names = pa.array(items, pa.utf8())
    columns = (rows[name].to_numpy() for name in BASKET_FEATURES)
    return np.column_stack([*columns, _scatter(rows["item_names"], names, counts)])


def _build_join_sides(
    tables: tuple[pa.Table, ...], candidates: pa.Array, config: SearchConfig
) -> Iterator[_JoinSide]:
    """Vectorise the tables over shared columns: cell columns, then other training items present."""
    items_by_table = (
        pc.list_flatten(table["item_names"]).unique().to_pylist() for table in tables
    )
    other_items = (
        set()
        .union(*items_by_table)
        .intersection(config.vocabulary)
        .difference(config.cut_items)
    )
    for table in tables:
        vectors = dense_vectors(table, [*config.cut_items, *sorted(other_items)])
        yield _JoinSide(vectors, _scatter(table["candidates"], candidates, True))
