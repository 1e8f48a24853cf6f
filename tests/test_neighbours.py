"""Tests for the nearest-neighbour join, checked against brute-force pairwise comparison."""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows
from tillwise.models import cell_search, neighbours, regions
from tillwise.models.cell_search import search_cell


@pytest.fixture(params=["one cell", "many cells", "crowded cells"])
def layout(request, monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    if request.param != "one cell":
        monkeypatch.setattr(neighbours, "TILE_CELLS", 0)
        monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 20)
        monkeypatch.setattr(cell_search, "BOX_ROWS", 8)
    if request.param == "crowded cells":
        monkeypatch.setattr(neighbours, "MAX_CELLS", 2)


def test_distances_beyond_double_precision_compare_exactly(spark):
    schema = "total_value decimal(28,2), hour int, label int"
    train = made_up.examples(
        spark, [(Decimal(5), hour, 0) for hour in (9, 7, 3, 1, 2, 8)], schema
    )
    outlier = made_up.examples(spark, [(Decimal(10**14), 0, 0)], schema)
    actual = neighbours.nearest(train, outlier).select("rank", "neighbour_id")
    assert_same_rows(actual, [(1, 3), (2, 4), (3, 2)])


def test_duplicate_baskets_count_separately_and_ties_break_by_lowest_id(spark):
    schema = "hour int, label int"
    train = made_up.examples(
        spark, [(6, 1), (4, 0), (4, 1)] + [(4, 0), (6, 0)] * 500, schema
    )
    scored = neighbours.score(train, made_up.examples(spark, [(5, 0)], schema))
    assert_same_rows(scored.select("p", "last_distance"), [(2 / 3, 1.0)])


def test_search_prunes_pairs_when_baskets_differ_only_in_items(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_CELLS", 0)
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 40)
    pair_count = spark.sparkContext.accumulator(0)

    def search_cell_spy(search, left_rows, right_rows):
        pair_count.add(len(left_rows) * len(right_rows))
        return search_cell(search, left_rows, right_rows)

    monkeypatch.setattr(neighbours, "search_cell", search_cell_spy)
    counts = np.random.default_rng(1).integers(1, 30, (3000, 3))
    rows = [(0, ["Bun", "Pie", "Tea"], item_counts) for item_counts in counts.tolist()]
    schema = "label int, item_names array<string>, item_counts array<bigint>"
    train = made_up.examples(spark, rows, schema)
    scored = neighbours.score(train, train.filter("basket_id < 200"))

    kth_distances = np.sort(np.linalg.norm(counts[:200, None] - counts, axis=2))[:, 2]
    assert_same_rows(
        scored.select("basket_id", "last_distance"), enumerate(kth_distances.tolist())
    )
    assert 0 < pair_count.value < 0.1 * 200 * 3000


def test_neighbours_are_not_duplicated_per_candidate(spark):
    examples = made_up.examples(
        spark, [(hour, 0) for hour in range(20)], "hour int, label int"
    )
    train = examples.withColumn("candidates", F.lit(list("abcdef")))
    matches = neighbours._find_matches(train, train, ["basket_id"], 5, 1.0)
    assert [len(row.neighbour_id) for row in matches.collect()] == [5] * 20


def test_rebatching_keeps_each_example_in_one_batch():
    ids_per_batch = [[1, 1], [1], [], [1, 2, 3], [3, 4], [5]]
    batches = [
        pa.record_batch({"example_no": pa.array(ids, pa.int64())})
        for ids in ids_per_batch
    ]
    actual = [
        batch["example_no"].to_pylist()
        for batch in neighbours._rebatch_by_example(batches)
    ]
    assert actual == [[1, 1, 1, 1, 2], [3, 3], [4, 5]]


def test_single_precision_is_used_only_when_exact():
    vectors = np.random.default_rng(2).integers(0, 400, (50, 12))
    vectors[:, regions.VALUE_AXIS], vectors[-1, 0] = 10**9, 5000
    distances = regions.CountDistances(vectors, vectors)
    inliers = np.arange(49)
    assert distances.are_exact(inliers, inliers) and not distances.are_exact(
        inliers, np.arange(50)
    )
    expected = ((vectors[inliers, None] - vectors[inliers]) ** 2).sum(axis=2)
    assert distances.between(inliers, inliers).tolist() == expected.tolist()


def test_few_or_no_training_rows(spark):
    train = made_up.examples(spark, [(1, 1), (5, 0)], "hour int, label int")
    query_df = train.filter("label = 1").withColumn(
        "candidates", F.lit(["c", "unknown"])
    )
    scored = neighbours.score(train, query_df).select("candidate", "p", "last_distance")
    assert_same_rows(scored, [("c", 0.5, 4.0), ("unknown", 0.0, None)])
    scored = neighbours.score(train.limit(0), query_df).select(
        "candidate", "p", "last_distance"
    )
    assert_same_rows(scored, [("c", 0.0, None), ("unknown", 0.0, None)])
