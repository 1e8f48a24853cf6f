"""Iterative training as a series of Spark aggregations over one cached table.

In each pass, every task reduces its blocks of examples to model-sized partial aggregates, Spark
merges them, and only the result is collected. The examples themselves never leave the executors.
"""

import copy
import gc
import pickle
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.items import string_array_literal
from tillwise.models.blocks import EXAMPLE_COLUMNS, Block, block_columns, read_blocks
from tillwise.operators.features import BASKET_FEATURES, ITEM_PREFIX, item_frequencies
from tillwise.workspace import materialize

# Task size bounds, in item entries. Below the minimum, task overhead outweighs the parallelism.
MIN_TASK_ENTRIES = 12_000
MAX_TASK_ENTRIES = 8_000_000

# Examples are sorted by their rarest item; only this many top items get a distinct sort rank.
COMMON_ITEMS = 64

# Partial sums are merged on executors unless their total size across tasks fits in this many bytes.
MAX_COLLECTED_BYTES = 2 << 20

# Each rewrite of the blocks extends their lineage; checkpoint after this many to truncate it.
REWRITES_PER_CHECKPOINT = 8

Sums = Iterable[tuple[Hashable, np.ndarray]]
Combiner = Callable[[list[np.ndarray]], np.ndarray]


class TrainingSet:
    """Deduplicated examples with counts, packed into blocks and cached; see :func:`training_set`.

    The deduplicated examples are checkpointed, so losing an executor only requires repacking its
    blocks. ``features`` is sorted by name, and ``commonest_first`` holds the feature indices by
    descending frequency. ``class_counts`` holds each candidate's negative and positive counts.

    ``by_value`` co-locates examples with the same ``total_value``. This benefits tree training,
    because the histograms of different blocks and tasks then have few bins in common.
    """

    def __init__(
        self,
        examples: DataFrame,
        basket_features: Sequence[str],
        by_value: bool = False,
    ):
        rows = materialize(examples.groupBy(*EXAMPLE_COLUMNS, *basket_features).count())
        self.spark = rows.sparkSession
        frequencies = item_frequencies(rows)
        ranked_features = [
            *basket_features,
            *(ITEM_PREFIX + item for item, _ in frequencies.most_common()),
        ]
        self.features = sorted(ranked_features)
        self.commonest_first = [
            bisect_left(self.features, name) for name in ranked_features
        ]
        rows, self._tasks = _repartition_for_training(
            rows, frequencies.total(), by_value
        )

        # Cluster similar examples so that each block has few masked rows and few distinct items.
        common_items = string_array_literal(
            [item for item, _ in frequencies.most_common(COMMON_ITEMS)][::-1]
        )
        rarest_item_rank = F.array_min(
            F.transform("item_names", lambda x: F.array_position(common_items, x))
        )
        dataset_key = F.expr(
            "bigint(hash(label, if(size(candidates) = 1, candidates[0], NULL)))"
        )
        cluster_key = (
            F.hash("total_value") if by_value else F.zeroifnull(rarest_item_rank)
        )
        sort_key = F.shiftleft(dataset_key, 32) + F.pmod(cluster_key, F.lit(1 << 32))
        sorted_df = rows.withColumn("place", sort_key).sortWithinPartitions("place")
        numeric_df = sorted_df.selectExpr(*block_columns(basket_features, "count"))
        self._packed = self._blocks = _pack_blocks(numeric_df, self.features).persist()
        self._rewrites = 0
        self.class_counts = dict(sorted(self.total(_count_classes).items()))

    def total(
        self,
        map_fn: Callable[[Block], Sums],
        combine_fn: Combiner = sum,
        size: int = 0,
        finalize_fn: Callable[
            [Hashable, np.ndarray], object
        ] = lambda key, total: total,
    ) -> dict:
        """Apply ``map_fn`` to each block and reduce by key with ``combine_fn``, in one pass.

        ``size`` is an upper bound, in bytes, on one task's partial aggregates. Large aggregates are
        shuffled by key, and only the result of ``finalize_fn`` for each key is collected.
        """

        def aggregate_partition(batches):
            pairs = (pair for block in _blocks(batches) for pair in map_fn(block))
            for key, partial in _combine_by_key(pairs, combine_fn).items():
                partition_key = pa.array([zlib.crc32(repr(key).encode())], pa.int64())
                yield _encode((key, partial)).append_column("owner", partition_key)

        def merge_partials(batches) -> dict:
            totals = _combine_by_key(_decode(batches), combine_fn)
            return {key: finalize_fn(key, total) for key, total in totals.items()}

        def merge_partition(batches):
            return map(_encode, merge_partials(batches).items())

        partials_df = self._blocks.mapInArrow(
            aggregate_partition, "content binary, owner bigint"
        )
        if self._tasks == 1 or self._tasks * size <= MAX_COLLECTED_BYTES:
            return merge_partials(partials_df.toArrow().to_batches())
        parallelism = self.spark.sparkContext.defaultParallelism
        shuffled_df = partials_df.repartition(min(self._tasks, parallelism), "owner")
        return dict(
            _decode(
                shuffled_df.mapInArrow(merge_partition, "content binary")
                .toArrow()
                .to_batches()
            )
        )

    def rewrite(self, transform_fn: Callable[[Block], Block]) -> None:
        """Apply ``transform_fn`` to every block and cache the result, for this instance only."""

        def transform_partition(batches):
            return (_encode(tuple(transform_fn(block))) for block in _blocks(batches))

        transformed_df = self._blocks.mapInArrow(
            transform_partition, self._packed.schema
        )
        self._rewrites += 1
        if self._rewrites % REWRITES_PER_CHECKPOINT == 0:
            transformed_df = materialize(transformed_df)
        transformed_df.persist().count()
        self._undo_rewrites()
        self._blocks = transformed_df

    def _undo_rewrites(self) -> None:
        if self._blocks is not self._packed:
            self._blocks.unpersist()
        self._blocks = self._packed


Examples = DataFrame | TrainingSet


@contextmanager
def training_set(
    examples: Examples,
    basket_features: Sequence[str] = BASKET_FEATURES,
    by_value: bool = False,
) -> Iterator[TrainingSet]:
    """Keep ``examples`` packed and cached for the duration of a ``with`` block.

    A training set is accepted wherever examples are, so several models can share one.
    """
    is_shared = isinstance(examples, TrainingSet)
    layout_args = basket_features, by_value
    training = copy.copy(examples) if is_shared else TrainingSet(examples, *layout_args)
    try:
        yield training
    finally:
        training._undo_rewrites()
        if not is_shared:
            training._packed.unpersist()


def _repartition_for_training(
    rows: DataFrame, num_entries: int, by_value: bool
) -> tuple[DataFrame, int]:
    """Partition ``rows`` for many short passes and return them with the partition count."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(
        min(parallelism, num_entries // MIN_TASK_ENTRIES),
        num_entries // MAX_TASK_ENTRIES,
        1,
    )
    if by_value and target_partitions > 1:
        # The second hash acts as a salt, spreading a skewed value over as many tasks as needed.
        return (
            rows.repartitionByRange(
                target_partitions, F.hash("total_value"), F.hash(*rows.columns)
            ),
            target_partitions,
        )
    current_partitions = rows.rdd.getNumPartitions()
    if current_partitions < target_partitions:
        return rows.repartition(target_partitions), target_partitions
    if current_partitions > 2 * target_partitions:
        return rows.coalesce(target_partitions), target_partitions
    return rows, current_partitions


def _pack_blocks(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    def pack_partition(batches):
        return (_encode(tuple(block)) for _, block in read_blocks(batches, features))

    return rows.mapInArrow(pack_partition, "content binary")


def _count_classes(block: Block) -> Sums:
    for candidate, mask in zip(block.candidates, block.member):
        yield candidate, np.bincount(block.label, block.copies * mask, minlength=2)


def _combine_by_key(pairs: Sums, combine_fn: Combiner) -> dict:
    buffers = defaultdict(list)
    for key, partial in pairs:
        buffers[key].append(partial)
        if len(buffers[key]) > 8:
            buffers[key] = [combine_fn(buffers[key])]
    return {
        key: combine_fn(partials) if partials[1:] else partials[0]
        for key, partials in buffers.items()
    }


def _encode(content: object) -> pa.RecordBatch:
    return pa.record_batch({"content": [pickle.dumps(content, protocol=5)]})


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["content"]
    )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    # Workers run garbage collection after every task. Without freezing, scanning the loaded modules
    # would take a fifth of a short pass.
    if not gc.get_freeze_count():
        gc.freeze()
    return (Block(*fields) for fields in _decode(batches))
