"""Test exact top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import write_tables
from tillwise.llm import queries, top_k
from tillwise.sizing import create_small_dataframe


def brute_force_top_k(rows, query_modulus, k=5):
    neighbors = []
    for query_index, (query_id, query) in enumerate(rows):
        candidates = (
            row
            for i, row in enumerate(rows)
            if i != query_index and query_id % query_modulus == 0
        )
        scored = sorted(
            (-sum(map(math.prod, zip(query, v))), vec_id) for vec_id, v in candidates
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def test_multi_block_search_handles_ties_and_unequal_vector_lengths(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (400, 6)) * rng.choice([1, 1, 2, 9], (400, 1))
    vectors[::3] = vectors[0]
    vectors[[4, 7]] = 0
    rows = [
        *enumerate(vectors.tolist()),
        (8, [10**9, -(10**9), 1]),
        (12, [10**9, -(10**9)]),
    ]
    df = create_small_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    df = df.withColumns(dict.fromkeys(["norm", "row", "score"], F.lit("clash")))
    result_df = top_k.search(df, F.col("vec_id") % 4 == 0, block_values=6 * 40)
    assert sorted(result_df.collect()) == brute_force_top_k(rows, 4)


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [(0, [0.5, -0.001]), (0, [0.5, -0.001]), (-50, [-1.0, 0.3]), (7, [])]
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (1, [math.nan, 1.0]),
        (2, [-math.inf, 1.0]),
    ]
    rows = [(*row, None) for row in [*valid_rows, *invalid_rows, (None, [9.0, 9.0])]]
    result_df = queries.nearest_vectors(
        spark, write_tables(spark, tmp_path, embeddings=rows)
    )
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert sorted(result_df.collect()) == brute_force_top_k(quantized, 50)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_raises_when_scores_could_overflow(spark):
    df = create_small_dataframe(
        spark, [(0, [1 << 32])], "vec_id bigint, vector array<bigint>"
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_k.search(df, F.lit(True))


def test_score_bounds_prune_most_dot_products(monkeypatch):
    rng = np.random.default_rng(2)
    pair_counts = []
    original_products = top_k._products
    vectors = (rng.normal(0, 100, (20_000, 16)) * 0.8 ** np.arange(16)).astype(np.int64)
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    indices = np.arange(len(vectors))
    norms = np.linalg.norm(vectors, axis=1)
    block = pa.table(
        {"row": indices, "vec_id": indices, "norm": norms, "vector": list(vectors)}
    )
    query_table = block.take(indices[::400]).append_column(
        "floor", pa.repeat(top_k.NO_SCORE, 50)
    )

    def products_spy(left, i, right, j):
        pair_counts.append(len(i))
        return original_products(left, i, right, j)

    monkeypatch.setattr(top_k, "_products", products_spy)
    *_, scores = top_k.BlockScanner(np.eye(16), 4, 5).scan(query_table, block)
    exact_scores = vectors[::400] @ vectors.T
    exact_scores[np.arange(50), indices[::400]] = exact_scores.min()
    assert (scores.reshape(50, 5) == -np.sort(-exact_scores)[:, :5]).all()
    assert sum(pair_counts) < 0.1 * exact_scores.size
