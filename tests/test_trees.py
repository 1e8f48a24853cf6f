"""Test decision trees and boosting against brute-force single-machine implementations."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.comparing import assert_same_rows
from tillwise.models import boosting, growth, training, trees
from tillwise.queries.datasets import read_holdout
from tillwise.sources.stored import Table


def expected_nodes(data_dir: str) -> list[tuple]:
    rows = []
    for candidate, train, _ in brute_force.candidate_datasets(data_dir):
        for node, (column, threshold, indices) in brute_force.grow_tree(train).items():
            split = (
                (None, None)
                if column is None
                else (train.names[column], float(threshold) / 100)
            )
            stats = len(indices), int(train.y[indices].sum()), train.y[indices].mean()
            rows.append((candidate, node, node.bit_length() - 1, *split, *stats))
    return rows


@pytest.mark.parametrize(("bands", "parts"), [(0, 255), (25, 3)])
def test_coarse_bins_and_multiple_passes_match_reference_trees(
    spark, odd_dir, monkeypatch, bands, parts
):
    monkeypatch.setattr(growth, "BANDS", bands)
    monkeypatch.setattr(growth, "PARTS_PER_BAND", parts)
    monkeypatch.setattr(growth, "DOUBTS_PER_PASS", 8)
    monkeypatch.setattr(growth, "CELLS_PER_PASS", 500)
    monkeypatch.setattr(training, "MIN_TASK_ENTRIES", 400)
    expected_errors = [
        (candidate, round_no, *tree[:2])
        for candidate, train, _ in brute_force.candidate_datasets(odd_dir)
        for round_no, tree in enumerate(brute_force.fit_adaboost(train, 4), 1)
    ]
    with training.training_set(read_holdout(spark, odd_dir).train) as dataset:
        assert_same_rows(trees.fit(dataset), expected_nodes(odd_dir), 0, 0)
        assert_same_rows(
            boosting.tree_errors(boosting.fit(dataset, trees=4)), expected_errors
        )


def test_routing_skips_empty_branches():
    splits = {1: (0, 5.0), 2: (1, 0.5), 3: (2, 0.5)}
    columns = {0: np.ones(2), 1: np.arange(2)}
    assert growth.route_to_leaves(splits, columns.__getitem__, 2).tolist() == [4, 5]


def test_partitioning_by_value_limits_overlap_and_splits_skewed_values(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "MAX_TASK_ENTRIES", 500)
    rows = [(n % 100 if n < 1000 else -1, n, n % 2, ["Tea"], [1]) for n in range(3000)]
    item_schema = "item_names array<string>, item_counts array<bigint>"
    schema = f"total_value int, hour int, label int, {item_schema}"

    def get_block_sizes(block):
        yield "sizes", np.array(
            [[len(block.label), (block.bin_feature == feature_index).sum()]]
        )

    with training.training_set(
        made_up.examples(spark, rows, schema), by_value=True
    ) as dataset:
        feature_index = dataset.features.index("total_value")
        row_counts, bin_counts = dataset.total(get_block_sizes, np.concatenate)[
            "sizes"
        ].T
    assert row_counts.sum() == 3000 and row_counts.max() < 1000
    assert bin_counts.sum() < 101 + len(bin_counts)


def test_leaves_with_same_majority_class_keep_separate_probabilities(spark):
    rows = [(0, int(i < 2)) for i in range(100)] + [
        (1, int(i < 40)) for i in range(100)
    ]
    train_df = made_up.examples(spark, rows, "hour int, label int")
    model = trees.fit(train_df)
    assert model.filter("node = 1").select("feature", "threshold").first() == (
        "hour",
        0.5,
    )
    scored_df = trees.score(
        model, train_df.withColumn("candidates", F.lit(["c", "unknown"]))
    )
    expected = [("c", 2, 0.02), ("c", 3, 0.4), ("unknown", None, 0.0)]
    assert_same_rows(scored_df.select("candidate", "node", "p").distinct(), expected)


def test_value_equal_to_threshold_routes_to_left_child(spark):
    # In binary floating point, (0.1 + 0.7) / 2 is below 0.4.
    schema = "total_value decimal(28,2), label int"
    train_df = made_up.examples(
        spark, [(Decimal("0.1"), 0), (Decimal("0.7"), 1)] * 10, schema
    )
    test_df = made_up.examples(
        spark, [(Decimal("0.40"), 0), (Decimal("0.41"), 0)], schema
    )
    scored_df = trees.score(trees.fit(train_df), test_df)
    assert_same_rows(scored_df.select("basket_id", "node"), [(0, 2), (1, 3)])


def test_boosting_is_unaffected_by_cache_eviction(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_REWRITE", 1)
    train_df = read_holdout(spark, odd_dir).train
    original_rewrite = training.TrainingSet.rewrite
    expected = boosting.fit(train_df, trees=3)

    def rewrite_and_clear_cache(self, transform):
        original_rewrite(self, transform)
        spark.catalog.clearCache()

    monkeypatch.setattr(training.TrainingSet, "rewrite", rewrite_and_clear_cache)
    assert_same_rows(boosting.fit(train_df, trees=3), expected)


def test_boosting_matches_worked_example(spark):
    rows = list(enumerate([1, 1, 0, 0, 0, 1], 1))
    train_df = made_up.examples(spark, rows, "hour int, label int")
    model = boosting.fit(train_df, trees=2, depth=1)
    roots_df = model.filter("feature IS NOT NULL").select(
        "round_no", "threshold", "error", "alpha"
    )
    assert_same_rows(roots_df, [(1, 2.5, 1 / 6, np.log(5)), (2, 5.5, 0.2, np.log(4))])
    expected = enumerate([0.537175] * 2 + [0.119203] * 3 + [0.462825])
    scored_df = boosting.score(model, train_df)
    assert_same_rows(scored_df.select("basket_id", "p"), expected, margin=1e-6)


@pytest.mark.parametrize(
    ("rows", "kept", "p"),
    [
        ([(1, 0), (2, 1)], [("c", 1, 0.0, 1.0)], [0.119203, 0.880797]),
        ([(1, 0), (1, 1)], [], [0.5, 0.5]),
        ([(1, 1), (2, 1)], [], [1.0, 1.0]),
        ([(1, 0), (1, 0), (1, 1)], [("c", 1, 1 / 3, np.log(2))], [0.119203] * 3),
    ],
    ids=["perfect tree", "no better than chance", "one class", "nothing to split"],
)
def test_boosting_stops_early(spark, rows, kept, p):
    train_df = made_up.examples(spark, rows, "hour int, label int")
    model = boosting.fit(train_df)
    assert_same_rows(boosting.tree_errors(model), kept)
    scored_df = boosting.score(model, train_df)
    assert_same_rows(scored_df.select("basket_id", "p"), enumerate(p), margin=1e-6)
