"""Tests that data collected to the driver in training does not grow with input size or task count."""

from decimal import Decimal

import numpy as np
import pytest

from tests import made_up
from tests.comparing import assert_same_rows
from tillwise.models import boosting, descent, growth, training, trees
from tillwise.models.histograms import (
    TreeParams,
    gini,
    find_best_split,
    shortlist_cells,
)


@pytest.fixture
def examples(spark):
    """Return examples whose label depends on a high-cardinality `total_value` column."""
    rng = np.random.default_rng(1)
    cents = rng.permutation(8000)
    labels = (rng.random(8000) < cents / 8000).astype(int).tolist()
    rows = [
        (Decimal(n) / 100, label, ["Tea"], [1])
        for n, label in zip(cents.tolist(), labels)
    ]
    item_schema = "item_names array<string>, item_counts array<bigint>"
    return made_up.examples(
        spark, rows, f"total_value decimal(28,2), label int, {item_schema}"
    )


@pytest.fixture
def in_many_tasks(spark, monkeypatch):
    """Run a fit across eight tasks and return its result and the bytes collected per pass."""
    dataframe_cls = type(spark.range(0))
    collected_bytes = []
    to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(self):
        table = to_arrow(self)
        collected_bytes.append(table.nbytes)
        return table

    def run(fit):
        monkeypatch.setattr(training, "MAX_TASK_ENTRIES", 1000)
        monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
        return fit(), list(collected_bytes)

    return run


def test_full_histograms_are_not_collected_to_driver(examples, in_many_tasks):
    expected = trees.fit(examples, TreeParams(gini, 2))
    model, collected_bytes = in_many_tasks(
        lambda: trees.fit(examples, TreeParams(gini, 2))
    )
    assert_same_rows(model, expected, 0, 0)
    assert sum(collected_bytes) < 200_000


@pytest.mark.parametrize("band_width", [0, 1])
def test_shortlist_gives_same_split_as_full_histogram(band_width):
    rng = np.random.default_rng(2)
    lower = 2.0 * np.arange(3000)
    params = TreeParams(gini, 1)
    counts = rng.integers(1, 9, (3000, 2)) + np.outer(lower > 2000, [0, 3])
    histogram = np.column_stack(
        [np.ones(3000), lower, lower, lower + band_width, counts, counts / 7]
    )
    shortlist = shortlist_cells(histogram, 1, params)
    expected = find_best_split(histogram, 1, params)
    actual = find_best_split(shortlist, 1, params)
    assert len(shortlist) < 200 and actual.split[:2] == expected.split[:2]
    assert actual.split.left == pytest.approx(expected.split.left, rel=1e-14)
    assert (
        shortlist[np.sort(actual.doubts)].tolist()
        == histogram[np.sort(expected.doubts)].tolist()
    )


def test_boosting_bounds_collected_bytes_and_preserves_tree_errors(
    examples, in_many_tasks
):
    expected = boosting.fit(examples, trees=2, depth=2)
    model, collected_bytes = in_many_tasks(
        lambda: boosting.fit(examples, trees=2, depth=2)
    )
    assert_same_rows(boosting.tree_errors(model), boosting.tree_errors(expected))
    assert sum(collected_bytes) < 200_000


def test_boosting_scores_are_unchanged_when_shortlists_are_subdivided(
    examples, in_many_tasks, monkeypatch
):
    expected = boosting.fit(examples, trees=2, depth=1)
    monkeypatch.setattr(growth, "BANDS", 1000)
    monkeypatch.setattr(training, "MAX_COLLECTED_BYTES", 0)
    model, collected_bytes = in_many_tasks(
        lambda: boosting.fit(examples, trees=2, depth=1)
    )
    assert_same_rows(
        boosting.score(model, examples), boosting.score(expected, examples)
    )
    assert max(collected_bytes) < 50_000


def test_subdivided_bins_are_not_collected_to_driver(
    examples, in_many_tasks, monkeypatch
):
    expected = trees.fit(examples, TreeParams(gini, 2))
    monkeypatch.setattr(growth, "BANDS", 40)
    monkeypatch.setattr(training, "MAX_COLLECTED_BYTES", 0)
    model, collected_bytes = in_many_tasks(
        lambda: trees.fit(examples, TreeParams(gini, 2))
    )
    assert_same_rows(model, expected, 0, 0)
    assert sum(collected_bytes) < 50_000


def test_boosting_bounds_collected_bytes_when_all_splits_tie(examples, in_many_tasks):
    zero_gain_df = examples.selectExpr(
        "* EXCEPT (label)", "explode(array(0, 0, 1)) AS label"
    )
    model, collected_bytes = in_many_tasks(
        lambda: boosting.fit(zero_gain_df, trees=1, depth=2)
    )
    splits = model.filter("feature IS NOT NULL").select("node", "feature", "threshold")
    assert_same_rows(
        splits, [(1, "total_value", 0.005), (3, "total_value", 0.015)], 0, 0
    )
    assert_same_rows(boosting.tree_errors(model), [("c", 1, 1 / 3, np.log(2))])
    assert sum(collected_bytes) < 200_000


def test_boosting_bounds_collected_bytes_when_bins_are_subdivided(
    examples, in_many_tasks, monkeypatch
):
    expected = boosting.fit(examples, trees=3, depth=1)
    monkeypatch.setattr(growth, "BANDS", 40)
    monkeypatch.setattr(training, "MAX_COLLECTED_BYTES", 0)
    model, collected_bytes = in_many_tasks(
        lambda: boosting.fit(examples, trees=3, depth=1)
    )
    assert_same_rows(
        boosting.score(model, examples), boosting.score(expected, examples)
    )
    assert sum(collected_bytes) < 100_000


@pytest.mark.parametrize(
    ("room", "passes", "size"), [(1 << 20, 4, 100_000), (9000, 6, 200_000)]
)
def test_unresolved_bins_are_not_collected_repeatedly(
    examples, in_many_tasks, monkeypatch, room, passes, size
):
    zero_gain_df = examples.selectExpr(
        "* EXCEPT (label)", "explode(array(0, 0, 1)) AS label"
    )
    expected = boosting.fit(zero_gain_df, trees=1, depth=1)
    # Every split has zero gain, so no bin can be ruled out as containing a better split.
    monkeypatch.setattr(growth, "BANDS", 1000)
    monkeypatch.setattr(growth, "CELLS_PER_PASS", room)
    monkeypatch.setattr(training, "MAX_COLLECTED_BYTES", 0)
    model, collected_bytes = in_many_tasks(
        lambda: boosting.fit(zero_gain_df, trees=1, depth=1)
    )
    assert_same_rows(model, expected)
    assert_same_rows(
        boosting.score(model, examples), boosting.score(expected, examples)
    )
    assert sum(collected_bytes) < size and len(collected_bytes) <= passes


def test_shortlist_prunes_tied_splits_while_a_bin_is_unresolved():
    lower = 2.0 * np.arange(3000)
    counts = np.tile([4, 2], (3000, 1))
    params = TreeParams(gini, 1)
    histogram = np.column_stack(
        [np.ones(3000), lower, lower, lower + (lower == 4000), counts, counts / 7]
    )
    shortlist = shortlist_cells(histogram, 1, params)
    expected = find_best_split(histogram, 1, params)
    actual = find_best_split(shortlist, 1, params)
    assert len(shortlist) < 20 and actual.split[:2] == expected.split[:2]
    assert (
        shortlist[actual.doubts].tolist()
        == histogram[expected.doubts].tolist()
        == [histogram[2000].tolist()]
    )


def test_mini_batch_gradients_are_collected_once_not_per_task(examples, in_many_tasks):
    many_items_df = examples.selectExpr(
        "* EXCEPT (item_names)", "array(string(basket_id % 41)) item_names"
    )
    batches = descent.assign_mini_batches(many_items_df, 10)
    expected = descent.fit(batches, "c", epochs=2).model
    model, collected_bytes = in_many_tasks(
        lambda: descent.fit(batches, "c", epochs=2).model
    )
    assert_same_rows(
        model.select("feature", "weight"), expected.select("feature", "weight")
    )
    assert max(collected_bytes) < 1_500_000
