"""Exact top-k maximum inner product search over integer vectors.

Candidates are scanned in descending norm order, since no score can exceed |query| * |candidate|.
Vectors are rotated onto the dataset's right singular vectors, which concentrates most of an inner
product in the leading coordinates. That partial sum plus the product of the two residual norms is
an upper bound (Cauchy-Schwarz), and exact scores are computed only for pairs whose bound reaches
the query's current k-th best score (Li et al., 2017).

The block with the largest norms is searched first, and its scores determine which other blocks
each query is routed to. A task processes one candidate block and one hash bucket (``lane``) of
queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    OutputSchema,
    with_computed_columns,
    from_lists,
    offsets,
    concat_ranges,
    to_lists,
)
from tillwise.llm.scratch import Scratch
from tillwise.sizing import collect_bounded
from tillwise.workspace import materialize

BLOCK_VALUES = 1 << 20
MAX_BLOCKS = 2_000_000
PAIRS_PER_PANEL = 1 << 17
PAIRS_PER_PRODUCT = 1 << 12

# Fraction of the dataset's total squared norm covered by the coordinates in the partial sum.
LEADING_ENERGY = 0.8

# Relative tolerance added to bounds; much larger than any floating-point rounding error.
SLACK = 1e-9
NO_SCORE = -(1 << 63)


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Map each component to floor(scale * x). Return null if any is null or non-finite."""
    values = embedding.cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def search(
    vectors: DataFrame, is_query: Column, k: int = 5, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the top ``k`` other rows per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; rows with a null in either are
    dropped. Ties are broken by ascending ``vec_id``, and shorter arrays are zero-padded. Duplicate
    rows are separate queries and can match each other. Raises ``ValueError`` if the norms are
    large enough for a score to overflow 64 bits.
    """
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast("array<bigint>"),
        is_query.eqNullSafe(True).alias("is_query"),
        F.sqrt(squared_norm).alias("norm"),
    ).dropna()
    with Scratch(vectors.sparkSession) as scratch:
        sorted_by_norm = valid_rows.orderBy(F.desc("norm"), "vec_id")
        indexed = scratch.table(
            sorted_by_norm.withColumn("row", F.monotonically_increasing_id())
        )
        stats = indexed.agg(
            F.max(F.size("vector")), F.max("norm"), F.count_if("is_query")
        ).first()
        dim, max_norm, query_count = (value or 1 for value in stats)
        if max_norm**2 * (1 + SLACK) >= 1 << 63:
            raise ValueError("inner products of these vectors could exceed 64 bits")

        rows_per_block = max(block_values // dim, 1)
        candidates = indexed.withColumn("block", F.expr(f"row div {rows_per_block}"))
        block_norms = candidates.groupBy("block").agg(F.max("norm"))
        blocks = sorted(
            collect_bounded(block_norms, MAX_BLOCKS, "blocks of vectors")
        ) or [(0, 0.0)]
        bucket = F.pmod(F.xxhash64("row"), math.ceil(query_count / rows_per_block))
        queries = indexed.filter("is_query").withColumn("lane", bucket)
        scanner = BlockScanner(*_compute_svd_basis(indexed, dim), k)

        initial_columns = {
            "block": F.lit(blocks[0][0]).cast("bigint"),
            "floor": F.lit(NO_SCORE),
        }
        initial_top_k = scratch.table(
            _select_top_k(
                _scan(queries.withColumns(initial_columns), candidates, scanner), k
            )
        )
        thresholds = initial_top_k.filter(F.col("rank") == k).select(
            "row", F.col("score").alias("floor")
        )
        routed_queries = _route_queries(
            queries.join(thresholds, "row", "left").fillna({"floor": NO_SCORE}),
            blocks[1:],
        )
        matches = initial_top_k.drop("rank").unionByName(
            _scan(routed_queries, candidates, scanner)
        )
        return materialize(
            _select_top_k(matches, k).select("query_id", "rank", "vec_id", "score")
        )


@dataclass(frozen=True)
class BlockScanner:
    """Searches one block, pruning with the first ``leading`` columns of an orthogonal ``basis``."""

    basis: np.ndarray
    leading: int
    k: int

    def scan(self, queries: pa.Table, block: pa.Table) -> tuple[np.ndarray, ...]:
        """Find each query's top k candidates that score at least its ``floor`` threshold.

        Returns arrays of query row, query id, candidate id and score.
        """
        block = block.sort_by("row")
        query_matrix, candidate_matrix = (
            _to_matrix(table["vector"], len(self.basis)) for table in (queries, block)
        )
        reduced_queries = self._heads(query_matrix)
        reduced_candidates = self._heads(candidate_matrix)
        query_rows = queries["row"].to_numpy()
        query_norms = queries["norm"].to_numpy()
        rows, ids, norms = (
            block[name].to_numpy() for name in ("row", "vec_id", "norm")
        )
        thresholds = queries["floor"].to_numpy().copy()
        top_k = np.zeros((3, 0), np.int64)

        step = max(PAIRS_PER_PANEL // max(len(query_matrix), 512), 64)
        for start in range(0, len(candidate_matrix), step):
            norm_bounds = query_norms * norms[start]
            cutoffs = thresholds - SLACK * norm_bounds
            active = np.flatnonzero(norm_bounds >= cutoffs)
            if not len(active):
                break
            upper_bounds = (
                reduced_queries[active] @ reduced_candidates[start : start + step].T
            )
            query_idx, candidate_idx = np.nonzero(upper_bounds >= cutoffs[active, None])
            query_idx = active[query_idx]
            candidate_idx = candidate_idx + start
            scores = _products(query_matrix, query_idx, candidate_matrix, candidate_idx)
            is_match = (scores >= thresholds[query_idx]) & (
                rows[candidate_idx] != query_rows[query_idx]
            )

            top_k = np.hstack(
                (top_k, np.stack((query_idx, ids[candidate_idx], scores))[:, is_match])
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(
                top_k[0], top_k[0]
            )
            thresholds[top_k[0, ranks == self.k]] = top_k[2, ranks == self.k]
            top_k = top_k[:, ranks <= self.k]
        return (
            query_rows[top_k[0]],
            queries["vec_id"].to_numpy()[top_k[0]],
            top_k[1],
            top_k[2],
        )

    def _heads(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading rotated coordinates followed by the residual norm."""
        rotated = vectors @ self.basis
        residual_norms = np.linalg.norm(rotated[:, self.leading :], axis=1)
        return np.column_stack((rotated[:, : self.leading], residual_norms))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    values, bounds = from_lists(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(bounds)[:, None]] = values
    return matrix


def _products(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(i), np.int64)
    for start in range(0, len(i), PAIRS_PER_PRODUCT):
        chunk = slice(start, start + PAIRS_PER_PRODUCT)
        scores[chunk] = np.einsum("ij,ij->i", left[i[chunk]], right[j[chunk]])
    return scores


def _compute_svd_basis(vectors: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors (via the Gram matrix) and the leading component count."""
    schema = OutputSchema("cell int, value double")

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim).astype(np.float64)
            gram += matrix.T @ matrix
        yield schema.batch(np.arange(gram.size), gram.ravel())

    partial_grams = vectors.select("vector").mapInArrow(
        compute_partial_gram, schema.struct
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.bincount(cells["cell"].to_numpy(), cells["value"].to_numpy(), dim * dim)
    basis, energies, _ = np.linalg.svd(gram.reshape(dim, dim))
    return (
        basis,
        int(np.searchsorted(np.cumsum(energies), LEADING_ENERGY * energies.sum())) + 1,
    )


def _route_queries(queries: DataFrame, blocks: list[tuple[int, float]]) -> DataFrame:
    """Return one row per query and block whose norm bound reaches the query's score threshold."""
    block_ids = np.array([block_id for block_id, _ in blocks], np.int64)
    negated_norms = -np.array([norm for _, norm in blocks], np.float64) * (1 + SLACK)

    def find_eligible_blocks(min_norms: pa.Array) -> list[pa.Array]:
        counts = np.searchsorted(negated_norms, -from_lists(min_norms)[0], "right")
        return [
            to_lists(
                block_ids[concat_ranges(np.zeros_like(counts), counts)], offsets(counts)
            )
        ]

    min_norm = F.array(F.coalesce(F.try_divide("floor", "norm"), F.lit(0.0)))
    batch_size = max(BLOCK_VALUES // (len(blocks) + 1), 1)
    routed = with_computed_columns(
        queries, min_norm, find_eligible_blocks, "block array<bigint>", batch_size
    )
    return routed.withColumn("block", F.explode("block"))


def _scan(
    queries: DataFrame, candidates: DataFrame, scanner: BlockScanner
) -> DataFrame:
    schema = OutputSchema("row bigint, query_id bigint, vec_id bigint, score bigint")
    group_keys = materialize(queries.select("block", "lane").distinct())
    candidate_groups = candidates.join(group_keys, "block")
    # Re-alias the columns to avoid self-join ambiguity: both sides derive from the same table.
    candidate_groups = candidate_groups.toDF(*candidate_groups.columns).groupBy(
        "block", "lane"
    )
    return (
        queries.groupBy("block", "lane")
        .cogroup(candidate_groups)
        .applyInArrow(
            lambda query_group, block: schema.table(*scanner.scan(query_group, block)),
            schema.struct,
        )
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
