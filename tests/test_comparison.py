"""Tests for the leaderboard that compares model families."""

import numpy as np
from tests.comparing import assert_same_rows
from tillwise.operators.hits import build_leaderboard
from tillwise.sizing import create_small_dataframe
from tillwise.sources.stored import Table

K_VALUES = (1, 3, 5)


def test_leaderboard_breaks_ties_by_input_order(spark):
    rates_df = create_small_dataframe(
        spark, [(0.1, 0.3, 0.0), (0.2, 0.0, 0.2)], "a double, b double, c double"
    )
    ranked_df = build_leaderboard(rates_df, ["c", "b", "a"]).select(
        "algorithm", "rank", "is_winner"
    )
    assert_same_rows(ranked_df, [("b", 1, True), ("a", 2, False), ("c", 3, False)])
