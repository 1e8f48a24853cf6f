"""Nearest-neighbour matches, stored once per example and shared across its candidates."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.models.blocks import parent_row_indices

# An example's matches as parallel arrays. ``serves`` has one flag per match and candidate of the
# example, with the candidates sorted by name.
MATCH_COLUMN_TYPES = {
    "squared": "array<double>",
    "excess": "array<double>",
    "neighbour_id": "array<bigint>",
    "neighbour_label": "array<tinyint>",
    "serves": "array<boolean>",
}


class Matches(NamedTuple):
    """Pairs of an example ``row`` and a training basket, with a candidate mask in ``serves``.

    ``squared + excess`` is the exact squared distance; ``excess`` is the float64 rounding residual.
    """

    row: np.ndarray
    squared: np.ndarray
    excess: np.ndarray
    neighbour_id: np.ndarray
    neighbour_label: np.ndarray
    serves: np.ndarray

    @classmethod
    def none(cls, n_candidates: int) -> "Matches":
        columns = (
            np.empty(0, dtype) for dtype in (np.intp, float, float, np.int64, np.int8)
        )
        return cls(*columns, np.empty((0, n_candidates), bool))

    @classmethod
    def from_lists(
        cls, table: pa.Table, example_idx: np.ndarray, membership: np.ndarray
    ) -> "Matches":
        """Deserialise :meth:`to_lists` output. ``example_idx`` maps lists to ``membership`` rows."""
        row = example_idx[parent_row_indices(table["squared"].combine_chunks())]
        *columns, flags = (
            pc.list_flatten(table[name]).to_numpy() for name in MATCH_COLUMN_TYPES
        )
        serves = np.zeros((len(row), membership.shape[1]), bool)
        serves[membership[row]] = flags
        return cls(row, *columns, serves)

    def to_lists(self, membership: np.ndarray) -> dict[str, pa.ListArray]:
        """Serialise to the ``MATCH_COLUMN_TYPES`` columns, given the example-by-candidate mask."""
        sizes = np.bincount(self.row, minlength=len(membership))
        flags = to_list_array(
            sizes * membership.sum(axis=1), self.serves[membership[self.row]]
        )
        return dict(
            zip(
                MATCH_COLUMN_TYPES,
                [*(to_list_array(sizes, column) for column in self[1:-1]), flags],
            )
        )

    def take(self, indices: np.ndarray) -> "Matches":
        return Matches(*(column.take(indices, axis=0) for column in self))

    def ranks(self) -> np.ndarray:
        """Rank each match for its flagged candidates. Assumes :func:`merge_top_k` sort order."""
        cumulative = self.serves.cumsum(axis=0, dtype=np.int32)
        sizes = np.bincount(self.row)
        group_starts = (sizes.cumsum() - sizes)[self.row]
        return cumulative - (cumulative - self.serves).take(group_starts, axis=0)

    def bounds(self, membership: np.ndarray, k: int) -> np.ndarray:
        """Return each example's largest squared k-th neighbour distance across its candidates."""
        match_idx, candidate_idx = np.nonzero(self.serves & (self.ranks() == k))
        kth_squared = np.where(membership, np.inf, 0)
        kth_squared[self.row[match_idx], candidate_idx] = self.squared[match_idx]
        return kth_squared.max(axis=1)


def merge_top_k(parts: Sequence[Matches], k: int) -> Matches:
    """Keep the top k matches per example and candidate, ordered by distance and then by id."""
    merged = Matches(*map(np.concatenate, zip(*parts)))
    merged = merged.take(
        np.lexsort((merged.neighbour_id, merged.excess, merged.squared, merged.row))
    )
    in_top_k = merged.serves & (merged.ranks() <= k)
    return merged._replace(serves=in_top_k).take(np.flatnonzero(in_top_k.any(axis=1)))


def to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), pa.array(values)
    )
