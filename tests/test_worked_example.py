"""Tests on 13 baskets with hand-checkable results, and on synthetic data with a known signal."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows
from tillwise.models import naive_bayes, neighbours, newton
from tillwise.operators import metrics
from tillwise.operators.features import build_count_matrix
from tillwise.operators.hits import compute_hit_rates
from tillwise.operators.ranking import score_by_expected_value, score_by_probability
from tillwise.plans.attach import AttachStudy
from tillwise.plans.holdout import Holdout

PRICES = {
    "burger": 20,
    "wrap": 15,
    "fries": 8,
    "cola": 6,
    "chili": 5,
    "aioli": 3,
    "bbq": 2,
}
ADDON_ITEMS = ["aioli", "bbq", "chili"]
BASKETS = {
    1: ("09-08 12:10", "burger fries aioli"),
    2: ("09-09 13:00", "burger aioli aioli"),
    3: ("09-13 19:30", "wrap cola bbq"),
    4: ("09-14 20:00", "burger fries aioli bbq"),
    5: ("09-10 00:15", "wrap"),
    6: ("09-11 18:00", "bbq"),
    7: ("09-12 21:45", "wrap fries chili chili"),
    8: ("09-13 14:00", "burger cola"),
    9: ("09-15 12:30", "burger fries aioli"),
    10: ("09-21 19:00", "wrap cola bbq chili"),
    11: ("09-16 13:15", "aioli"),
    12: ("09-17 18:20", "burger cola"),
    13: ("09-20 20:10", "wrap fries bbq"),
}


@pytest.fixture(scope="module")
def holdout(spark) -> Holdout:
    """Split the data into training baskets (1 to 8) and test baskets (the rest)."""
    baskets = {
        basket_id: (datetime.fromisoformat(f"2025-{timestamp}"), items.split())
        for basket_id, (timestamp, items) in BASKETS.items()
    }
    df = made_up.create_df(
        spark, "receipt_lines", made_up.build_receipt_lines(baskets, PRICES)
    )
    return Holdout.of(df, ADDON_ITEMS, held_out=F.col("basket_id") > 8)


def unpivot_scores(scores: dict[int, tuple]) -> list[tuple]:
    cells = (
        (basket, item, p)
        for basket, row in scores.items()
        for item, p in zip(ADDON_ITEMS, row)
    )
    return [(basket, item, float(p)) for basket, item, p in cells if p is not None]


def test_count_matrix_for_selected_items(holdout):
    matrix_df = build_count_matrix(
        holdout.train_baskets.filter("basket_id < 4"), ["cola", "aioli"]
    )
    assert_same_rows(matrix_df, [(1, 0, 1), (2, 0, 2), (3, 1, 0)])


def test_naive_bayes(holdout):
    model = naive_bayes.fit(holdout.train)
    class_counts_df = model.select("candidate", "n0", "n1").distinct()
    assert_same_rows(class_counts_df, [("aioli", 5, 3), ("bbq", 5, 2), ("chili", 7, 1)])
    expected = {
        9: (0.896256, 0.059140, 0.028457),
        10: (0.007060, 0.495497, 0.043763),
        11: (None, 0.059140, 0.017977),
        12: (0.434363, 0.081215, 0.011580),
        13: (0.113464, 0.385966, 0.154737),
    }
    scored_df = naive_bayes.score(model, holdout.test, ADDON_ITEMS)
    assert_same_rows(scored_df.drop("label"), unpivot_scores(expected), margin=1e-6)

    rates_df = compute_hit_rates(
        holdout.trial_ranks(score_by_probability(scored_df)), [0, 1, 3]
    )
    expected = [(0, 4, 0, 0.0, 0.0), (1, 4, 4, 1.0, 1.0), (3, 4, 4, 1.0, 1 / 3)]
    assert_same_rows(rates_df.drop("mean_rank"), expected)


def test_knn_scores_and_effect_of_prices_on_ties(holdout):
    votes = {
        9: (2, 0, 0),
        10: (1, 2, 1),
        11: (None, 1, 0),
        12: (1, 1, 0),
        13: (1, 2, 1),
    }
    scored_df = neighbours.score(holdout.train, holdout.test)
    assert_same_rows(
        scored_df.selectExpr("basket_id", "candidate", "3 * p"), unpivot_scores(votes)
    )

    def get_misses(df):
        misses_df = holdout.trial_ranks(df).filter("rank > 1")
        return misses_df.select("basket_id", "candidate", "rank")

    assert_same_rows(get_misses(score_by_probability(scored_df)), [(10, "chili", 2)])
    assert_same_rows(
        get_misses(score_by_expected_value(scored_df, holdout.prices)), [(13, "bbq", 2)]
    )


def test_baselines_include_single_item_baskets(holdout):
    hits = {"popularity": (2, 4, 5), "revenue": (2, 3, 5)}
    expected = [
        (name, k, 5, n, n / 5)
        for name, row in hits.items()
        for k, n in enumerate(row, 1)
    ]
    assert_same_rows(holdout.baselines([1, 2, 3]), expected)


def create_random_lines_df(spark, sample_items):
    rng = random.Random(3)
    baskets = {
        basket_id: (datetime(2025, 9, 8), sample_items(rng))
        for basket_id in range(1500)
    }
    return made_up.create_df(
        spark, "receipt_lines", made_up.build_receipt_lines(baskets, PRICES)
    )


@pytest.mark.parametrize(("leak_free", "area"), [(False, 1.0), (True, 0.5)])
def test_random_target_is_predictable_only_with_target_leakage(spark, leak_free, area):
    def sample_items(rng):
        return [
            "burger",
            *(item for item in ("fries", "cola", "aioli") if rng.random() < 0.5),
        ]

    study = AttachStudy(
        create_random_lines_df(spark, sample_items), "burger", "aioli", leak_free
    )
    result = metrics.roc_auc(
        study.predictions(converged=newton.fit(study.train))
    ).first()
    assert result.roc_auc == pytest.approx(area, abs=0.08)
