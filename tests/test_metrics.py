"""Tests for classification metrics and the approximate aggregations used on very large tables."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, to_tuples, run_sql
from tillwise.operators import metrics
from tillwise.queries import outside, receipts
from tillwise.queries.outside_sql import LABELLED_SCORES
from tillwise.queries.receipts_sql import BASKET_TABLE
from tillwise.sizing import create_small_dataframe

TIED_SCORES = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.8),
    (1, 0.5),
    (0, 0.5),
    (0, 0.3),
    (1, 0.2),
    (0, 0.1),
]


def test_tied_scores(spark):
    scored = metrics.with_prediction(
        create_small_dataframe(spark, TIED_SCORES, "label int, p double")
    )
    assert_same_rows(
        metrics.confusion_counts(scored), [(0, 0, 2), (0, 1, 2), (1, 0, 1), (1, 1, 3)]
    )
    assert_same_rows(
        metrics.classification_metrics(scored), [(8, 0.625, 0.6, 0.75, 2 / 3)]
    )
    assert_same_rows(metrics.roc_auc(scored), [(4, 4, 0.6875)])
    vertices = [
        (None, 0, 0),
        (0.9, 0, 1),
        (0.5, 2, 3),
        (0.3, 3, 3),
        (0.2, 3, 4),
        (0.1, 4, 4),
    ]
    expected = [
        (point_no, p, fp, tp, fp / 4, tp / 4)
        for point_no, (p, fp, tp) in enumerate(vertices)
    ]
    assert_same_rows(metrics.roc_points(scored), expected)


@pytest.mark.parametrize(
    "shape", ["u", "0.5 + u * 1e-9", "if(id % 3 = 0, 0.5, u)", "round(u)"]
)
def test_approx_auc_is_accurate_for_skewed_scores(spark, shape):
    random_df = spark.range(60_000).selectExpr("id", "rand(1) AS u", "rand(99) AS v")
    scored = random_df.selectExpr(
        f"double({shape}) AS p", "int(v < u * u / 10) AS label"
    )
    exact = metrics.roc_auc(scored).first()
    estimate = metrics.estimate_roc_auc(scored).first()
    assert estimate[:2] == exact[:2]
    assert estimate.approx_auc == pytest.approx(exact.roc_auc, abs=0.0022)


def test_approx_auc_of_external_models_matches_reference(spark, data_dir):
    by_scorer = (
        run_sql(f"WITH {LABELLED_SCORES} FROM judged", data_dir)
        .to_pandas()
        .groupby("scorer")
    )
    expected = [
        (
            name,
            sum(y),
            len(y) - sum(y),
            brute_force.pairwise_auc(np.array(y), rows.prob.to_numpy()),
        )
        for name, rows in by_scorer
        if (y := rows.label.tolist())
    ]
    assert_same_rows(
        outside.outside_roc_auc_approx(spark, data_dir), expected, margin=0.0022
    )


def test_approx_daily_profile_is_within_tolerance(spark, data_dir):
    sql = """
    SELECT period, count(*), count(DISTINCT basket_id), count(DISTINCT item)
    FROM (SELECT *, unnest([coalesce(ts::DATE::TEXT, 'undated'), 'all']) period FROM receipt_lines)
    GROUP BY period"""
    exact = {period: counts for period, *counts in to_tuples(run_sql(sql, data_dir))}
    profile = receipts.daily_profile_approx(spark, data_dir)
    actual = {period: counts for period, *counts in to_tuples(profile)}
    assert actual.keys() == exact.keys()
    for period, (n_lines, *estimates) in actual.items():
        assert n_lines == exact[period][0]
        assert estimates == pytest.approx(exact[period][1:], rel=0.03)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    baskets = run_sql(BASKET_TABLE, data_dir)
    actual = sorted(receipts.basket_value_quantiles(spark, data_dir).collect())
    n = len(baskets)
    for measure in ("cart_size", "distinct_products", "total_value"):
        values = sorted(baskets[measure].to_pylist())
        rows = [row for row in actual if row.measure == measure]
        assert [(row.pct, row.n_baskets) for row in rows] == [
            (pct, n) for pct in range(1, 100)
        ]
        assert [row.cut for row in rows] == sorted(row.cut for row in rows)
        for row in rows:
            lower_rank = bisect_left(values, row.cut)
            upper_rank = bisect_right(values, row.cut)
            assert lower_rank < upper_rank
            assert (
                lower_rank - 1 - n / 5000
                <= n * row.pct / 100
                <= upper_rank + 1 + n / 5000
            )
