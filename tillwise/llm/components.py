"""Connected components by iterative graph contraction."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import OutputSchema
from tillwise.llm.hashing import mix64
from tillwise.llm.scratch import Scratch

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges_df`` (a, b) with a ``root`` that identifies its component.

    Each iteration runs union-find within each partition, assigns every node its lowest-ranked
    local root, and repeats on the remaining edges between roots. Ranks are randomized on every
    iteration, so chains shrink by a constant factor. The edges of a high-degree node are spread
    across as many tasks as needed.
    """
    labels_df = None
    for iteration in itertools.count():
        edges_df = scratch.table(edges_df.filter("a != b").distinct())
        num_partitions = max(math.ceil(edges_df.count() / edges_per_task), 1)
        local_roots_df = _find_local_roots(
            edges_df.repartition(num_partitions), iteration
        )
        roots_df = scratch.table(
            local_roots_df.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        labels_df = (
            roots_df
            if labels_df is None
            else scratch.table(relabel(labels_df, "root", roots_df))
        )
        if num_partitions == 1:
            return labels_df
        edges_df = relabel(relabel(edges_df, "a", roots_df), "b", roots_df)


def relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged.

    The join key is salted to handle skew, because a single node can appear in most rows.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(*df.columns), num_salts))
    mapping_df = roots_df.select(
        F.col("node").alias(column), F.col("root").alias("new")
    )
    salted_mapping_df = (
        salted_df.select(column, "salt").distinct().join(mapping_df, column)
    )
    joined_df = salted_df.join(salted_mapping_df, [column, "salt"], "left")
    return joined_df.withColumn(column, F.coalesce("new", column)).select(df.columns)


def _find_local_roots(edges_df: DataFrame, iteration: int) -> DataFrame:
    schema = OutputSchema("node bigint, root bigint, rank bigint")

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack((batch["a"], batch["b"])) for batch in batches]
        endpoints = np.concatenate([np.zeros((0, 2), np.int64), *edge_arrays]).ravel()
        hashes = mix64(mix64(endpoints.view(np.uint64)) + iteration).view(np.int64)
        ranks, first_idx, node_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        parents = np.arange(len(ranks))
        while ((a := parents[node_idx[0::2]]) != (b := parents[node_idx[1::2]])).any():
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while (parents[parents] != parents).any():
                parents = parents[parents]
        yield schema.batch(
            endpoints[first_idx], endpoints[first_idx][parents], ranks[parents]
        )

    return edges_df.mapInArrow(union_find, schema.struct)
