"""Verify candidate pairs by exact weighted Jaccard similarity, in tiles of bounded size."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import OutputSchema, from_lists
from tillwise.llm.hot_keys import salted_join
from tillwise.llm.scratch import Scratch

# Floating-point tolerance, so that a similarity exactly at the threshold counts as a match.
SIMILARITY_TOLERANCE = 1e-9

MIN_TILE_WIDTH = 1 / 32


def find_verified_edges(
    candidates: DataFrame,
    vectors: DataFrame,
    threshold: float,
    tile_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Return label edges (a, b) with the same connectivity as each group's similar pairs.

    ``candidates`` has columns ``group``, ``node``, ``label``, ``size`` and ``probe``. Within each
    group, probe rows are compared with non-probe (target) rows. Both sides are split into chunks
    of up to about ``tile_shingles`` shingles, and each task processes one chunk from each side. A
    task only emits edges between labels not yet connected, so its edges never outnumber its rows.
    """
    candidates = scratch.table(candidates)
    is_probe = F.col("probe")

    def count_shingles(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("size")))

    def count_chunks(condition: Column, chunk_size: Column | int) -> Column:
        return F.least(
            F.ceil(count_shingles(condition) / chunk_size), F.count_if(condition)
        )

    # A small probe side is cheap to replicate, so split its targets across more, narrower tiles.
    tile_width = F.least(
        count_shingles(is_probe) + tile_shingles * MIN_TILE_WIDTH, F.lit(tile_shingles)
    )
    grids = candidates.groupBy("group").agg(
        count_chunks(is_probe, tile_shingles).alias("rows"),
        count_chunks(~is_probe, tile_width).alias("columns"),
        F.count("*").alias("members"),
    )
    grids = scratch.table(grids.filter("rows > 0 AND columns > 0"))
    with_grid_df = salted_join(
        candidates, grids, "group", grids.select("group", "members")
    )
    chunk_id = F.pmod(
        F.xxhash64("node"), F.when(is_probe, F.col("rows")).otherwise(F.col("columns"))
    )
    num_replicas = F.when(is_probe, F.col("columns")).otherwise(F.col("rows"))
    tile_assignments = (
        with_grid_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        .withColumn(
            "tile",
            F.when(is_probe, F.array(chunk_id, "other")).otherwise(
                F.array("other", chunk_id)
            ),
        )
        .select("group", "tile", "node", "label", "probe")
    )
    # The centre node of a large group is replicated to all of its tiles, which skews the join.
    tile_counts = (
        with_grid_df.filter(is_probe)
        .groupBy("node")
        .agg(F.sum("columns").alias("tiles"))
    )
    weights_df = vectors.select(
        "node", "shingles", "weights", "shared_weight", "own_weight"
    )
    tiled_df = salted_join(
        tile_assignments,
        weights_df,
        "node",
        tile_counts,
        spread=F.xxhash64("group", "tile"),
    )
    schema = OutputSchema("a bigint, b bigint")
    find_edges = partial(_find_spanning_edges, threshold - SIMILARITY_TOLERANCE)
    return tiled_df.groupBy("group", "tile").applyInArrow(
        lambda tile: schema.table_of_rows(find_edges(tile)), schema.struct
    )


def _find_spanning_edges(threshold: float, tile: pa.Table) -> list[tuple[int, int]]:
    tile = tile.sort_by("probe")
    targets = slice(0, len(tile) - int(tile["probe"].to_numpy().sum()))
    labels = tile["label"].to_numpy().copy()
    shared_weights = tile["shared_weight"].to_numpy()
    total_weights = shared_weights + tile["own_weight"].to_numpy()
    weights, offsets = from_lists(tile["weights"])
    vocabulary, term_ids = np.unique(
        from_lists(tile["shingles"])[0], return_inverse=True
    )
    target_entries = slice(0, offsets[targets.stop])
    edges = []

    for probe in range(targets.stop, len(tile)):
        min_overlap = (
            (total_weights[targets] + total_weights[probe])
            * threshold
            / (1 + threshold)
        )
        is_disconnected = labels[targets] != labels[probe]
        if not (
            is_disconnected
            & (
                np.minimum(shared_weights[targets], shared_weights[probe])
                >= min_overlap
            )
        ).any():
            continue
        probe_entries = slice(offsets[probe], offsets[probe + 1])
        probe_vector = np.zeros(len(vocabulary))
        probe_vector[term_ids[probe_entries]] = weights[probe_entries]
        overlap_weights = np.minimum(
            probe_vector[term_ids[target_entries]], weights[target_entries]
        )
        is_similar = np.add.reduceat(overlap_weights, offsets[targets]) >= min_overlap
        matched_labels = np.unique(labels[targets][is_disconnected & is_similar])
        edges.extend((int(labels[probe]), label) for label in matched_labels.tolist())
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return edges
