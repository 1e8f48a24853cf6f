"""Convert batches of examples to NumPy arrays for models that run in Python workers."""

from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.operators.features import BASKET_FEATURES, ITEM_PREFIX

EXAMPLE_COLUMNS = ("candidates", "label", "item_names", "item_counts")

# Blocks are sized so that their dense matrix has roughly 2**22 cells.
BLOCK_CELLS = 1 << 22
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 512, 16_384


class Block(NamedTuple):
    """A sparse batch of a few thousand examples, indexed by feature value.

    ``member`` holds one row mask per entry in ``candidates``, and ``copies`` is the number of
    identical examples each row represents. A *bin* is a (feature, value) pair; bins are sorted by
    feature, then value. The examples in bin ``b`` are ``rows[starts[b]:starts[b + 1]]``, and
    absent items have no bin. ``weights`` stores each candidate's row weights for boosting.
    """

    candidates: list[str]
    member: np.ndarray
    label: np.ndarray
    copies: np.ndarray
    bin_feature: np.ndarray
    bin_value: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: dict[str, np.ndarray]

    def datasets(self, selected: Container[str]) -> Iterator[tuple[str, np.ndarray]]:
        """Yield (candidate, row mask) for each ``selected`` candidate present in this block."""
        return (
            pair for pair in zip(self.candidates, self.member) if pair[0] in selected
        )

    def column(self, feature_idx: int) -> np.ndarray:
        """Return one feature as a dense array with a value for every example."""
        start_bin, end_bin = np.searchsorted(
            self.bin_feature, [feature_idx, feature_idx + 1]
        )
        starts = self.starts[start_bin : end_bin + 1]
        values = np.zeros(len(self.label))
        row_idx = self.rows[starts[0] : starts[-1]]
        values[row_idx] = self.bin_value[start_bin:end_bin].repeat(np.diff(starts))
        return values

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's weighted sum of features. The last weight is the intercept."""
        terms = (weights[self.bin_feature] * self.bin_value).repeat(
            np.diff(self.starts)
        )
        return np.bincount(self.rows, terms, len(self.label)) + weights[-1]

    def design(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices present in this block and their dense design matrix.

        The last column, with feature index -1, is the intercept and is always 1.
        """
        present_features, column_idx = np.unique(self.bin_feature, return_inverse=True)
        bin_sizes = np.diff(self.starts)
        matrix = np.zeros((len(self.label), len(present_features) + 1))
        matrix[self.rows, column_idx.repeat(bin_sizes)] = self.bin_value.repeat(
            bin_sizes
        )
        matrix[:, -1] = 1
        return np.append(present_features, -1), matrix


def read_blocks(
    batches: Iterable[pa.RecordBatch], features: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Split a partition's examples into blocks, indexing features by position in ``features``."""
    rows_per_block = min(
        max(BLOCK_CELLS // max(len(features), 1), MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            chunk = batch.slice(start, rows_per_block)
            yield chunk, _to_block(chunk, features)


def block_columns(basket_features: Sequence[str], copies_expr: str) -> list[str]:
    """Return SQL expressions that select the example columns required by :func:`read_blocks`."""
    feature_exprs = [f"double({name}) AS {name}" for name in basket_features]
    return [*EXAMPLE_COLUMNS, *feature_exprs, f"double({copies_expr}) AS copies"]


def map_blocks(
    examples: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    block_fn: Callable[[Block], Iterable[tuple[np.ndarray, dict]]],
    output_schema: str,
) -> DataFrame:
    """Apply a model to examples without a shuffle; return ``keys`` and ``output_schema`` columns.

    ``block_fn`` yields row indices within the block, paired with the output columns for those rows.
    """

    def map_partition(batches):
        for batch, block in read_blocks(batches, features):
            for row_idx, columns in block_fn(block):
                yield pa.record_batch(
                    {key: batch[key].take(row_idx) for key in keys} | columns
                )

    inputs = examples.selectExpr(*keys, *block_columns(BASKET_FEATURES, "1"))
    return inputs.mapInArrow(
        map_partition, f"{inputs.select(*keys).schema.toDDL()}, {output_schema}"
    )


def score_blocks(
    examples: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    predict: Callable[[Block, str], dict[str, np.ndarray]],
    output_schema: str,
) -> DataFrame:
    """Return one row per example and candidate. ``predict`` scores a block for one candidate."""

    def score_block(block: Block):
        for candidate, mask in zip(block.candidates, block.member):
            row_idx = np.flatnonzero(mask)
            scores = {
                "label": block.label.astype(np.int32),
                **predict(block, candidate),
            }
            candidate_scores = {
                name: values[row_idx] for name, values in scores.items()
            }
            yield row_idx, {
                "candidate": pa.repeat(candidate, len(row_idx)),
                **candidate_scores,
            }

    return map_blocks(
        examples,
        keys,
        features,
        score_block,
        f"candidate string, label int, {output_schema}",
    )


def parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.arange(len(lists)).repeat(lists.value_lengths().to_numpy())


def _to_block(batch: pa.RecordBatch, features: Sequence[str]) -> Block:
    num_rows = len(batch)
    item_features = pc.binary_join_element_wise(
        ITEM_PREFIX, batch["item_names"].flatten().cast("utf8"), ""
    )
    dense_features = [name for name in BASKET_FEATURES if name in features]
    row_idx = np.concatenate(
        [
            parent_row_indices(batch["item_names"]),
            np.tile(np.arange(num_rows), len(dense_features)),
        ]
    )
    values = np.concatenate(
        [batch["item_counts"].flatten(), *(batch[name] for name in dense_features)]
    )
    feature_idx = np.concatenate(
        [
            pc.index_in(item_features, pa.array(features, pa.utf8())).fill_null(-1),
            np.array(
                [features.index(name) for name in dense_features], np.int32
            ).repeat(num_rows),
        ]
    )
    # Items missing from the feature list have index -1, so they sort first and are dropped.
    order = np.lexsort((values, feature_idx))[np.count_nonzero(feature_idx < 0) :]
    row_idx = row_idx[order]
    feature_idx = feature_idx[order]
    values = values[order].astype(float)
    starts = np.flatnonzero(
        (np.diff(feature_idx, prepend=-1) != 0) | (np.diff(values, prepend=0) != 0)
    )

    encoded_candidates = batch["candidates"].flatten().dictionary_encode()
    candidate_masks = np.zeros((len(encoded_candidates.dictionary), num_rows), bool)
    candidate_masks[
        encoded_candidates.indices.to_numpy(), parent_row_indices(batch["candidates"])
    ] = True
    return Block(
        candidates=encoded_candidates.dictionary.to_pylist(),
        member=candidate_masks,
        label=batch["label"].to_numpy().astype(np.int8),
        copies=batch["copies"].to_numpy(),
        bin_feature=feature_idx[starts],
        bin_value=values[starts],
        starts=np.append(starts, len(row_idx)),
        rows=row_idx.astype(np.uint16),
        weights={},
    )
