"""Tests for query plans and for code paths that normally run only on very large inputs."""

import re

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tillwise import sizing
from tillwise.models import linear, whole_menu
from tillwise.operators import cooccurrence, ordering
from tillwise.operators.baskets import assemble_baskets, extend_baskets
from tillwise.operators.splits import with_stratified_cutoffs, with_stratified_split
from tillwise.queries import (
    changes,
    changes_sql,
    receipts,
    receipts_sql,
    upsell,
    upsell_sql,
)
from tillwise.queries.datasets import read_holdout
from tillwise.sources.tables import read_lines


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    plan = get_query_plan(upsell.popularity_ranking(spark, odd_dir), capsys)
    assert "In(item, [" in plan
    assert "ReadSchema: struct<basket_id:bigint,item:string>" in plan
    id_filter = sizing.IdFilter(spark.range(5, 10).toDF("line_no"))
    plan = get_query_plan(id_filter.apply(read_lines(spark, odd_dir)), capsys)
    assert "GreaterThanOrEqual(line_no,5), LessThanOrEqual(line_no,9)" in plan


def test_trial_rank_window_partitions_by_basket_first(spark, odd_dir, capsys):
    schema = "algorithm string, basket_id bigint, held_out string, candidate string, score double"
    scored = sizing.create_small_dataframe(
        spark, [("knn", 1, "Tea", "Tea", 0.5)] * 2, schema
    )
    ranks = read_holdout(spark, odd_dir, leak_free=True).trial_ranks(
        scored, ["algorithm"]
    )
    assert "windowspecdefinition(basket_id" in get_query_plan(ranks, capsys)


def test_large_input_code_paths_match_reference_sql(
    spark, odd_dir, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(whole_menu, "PANEL_WEIGHTS", 200)
    monkeypatch.setattr(linear, "PANEL_SIZE", 3)
    monkeypatch.setattr(cooccurrence, "MAX_MATRIX_WIDTH", 4)
    assert_matches_sql(
        upsell.upsell_top3(spark, odd_dir), upsell_sql.UPSELL_TOP3, odd_dir
    )
    menu = upsell.whole_menu_upsell(spark, odd_dir)
    assert_matches_sql(menu, upsell_sql.WHOLE_MENU_UPSELL, odd_dir)
    pairs = receipts.attach_rates_all_pairs(spark, odd_dir)
    assert_matches_sql(pairs, receipts_sql.ATTACH_RATES_ALL_PAIRS, odd_dir)
    assert_matches_sql(
        receipts.anchor_cohort(spark, odd_dir), receipts_sql.ANCHOR_COHORT, odd_dir
    )
    refreshed = changes.basket_table_refresh(spark, odd_dir)
    assert_matches_sql(refreshed, changes_sql.BASKET_TABLE_REFRESH, odd_dir)


def test_lookup_is_computed_once_and_broadcast_based_on_byte_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1000)
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        return batches

    for length, is_broadcast in ((10, True), (1000, False)):
        df = spark.range(0, 1, 1, 1).selectExpr(f"sequence(1, {length}) AS entries")
        lookup = sizing.broadcast_if_small(df.mapInArrow(count_calls, df.schema))
        assert (
            "broadcast" in lookup._jdf.queryExecution().analyzed().toString()
        ) == is_broadcast
        assert lookup.count() == 1
    assert call_count.value == 2


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        sizing.collect_bounded(spark.range(4), 3, "things")


def test_skewed_scores_are_balanced_across_buckets(spark):
    scores = spark.range(30_000).selectExpr(
        "if(id < 10000, 0.5 + id * 1e-12, id / 30000) AS p"
    )
    bucket_sizes = (
        ordering.with_descending_buckets(scores, "p")
        .groupBy(ordering.BUCKET_COLUMN)
        .count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[
        0
    ] <= 3 * 30_000 / ordering.get_bucket_count(scores)


LINES = st.lists(
    st.tuples(
        st.none() | st.integers(0, 3),
        st.none() | st.datetimes(),
        st.none() | st.sampled_from(made_up.EDGE_CASE_NAMES),
        st.none() | st.decimals(-(10**15), 10**15, places=2),
    ),
    max_size=25,
)


@search_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(LINES, LINES)
def test_incremental_basket_update_matches_full_rebuild(
    spark, initial_lines, new_lines
):
    initial_df = made_up.create_df(
        spark, "receipt_lines", [(2 * n + 1, *x) for n, x in enumerate(initial_lines)]
    )
    new_df = made_up.create_df(
        spark, "receipt_lines", [(2 * n, *x) for n, x in enumerate(new_lines)]
    )
    extended = extend_baskets(assemble_baskets(initial_df), new_df)
    assert_same_rows(
        extended, assemble_baskets(initial_df.union(new_df).repartition(3))
    )


@search_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 1), min_size=1, max_size=60),
    st.integers(0, 100),
    st.integers(0, 9),
)
def test_stratified_split_has_exact_size_and_preserves_label_ratio(
    spark, labels, percent, seed
):
    labelled = sizing.create_small_dataframe(
        spark, enumerate(labels), "basket_id long, label int"
    )
    rows = with_stratified_split(labelled, test_percent=percent, seed=seed).collect()
    test_labels = [row.label for row in rows if row.split == "test"]
    assert sorted(row.basket_id for row in rows) == list(range(len(labels)))
    assert len(test_labels) == -(-len(labels) * percent // 100)
    assert abs(sum(test_labels) - len(test_labels) * sum(labels) / len(labels)) <= 0.5


def test_stratified_cutoffs_match_split_without_window_sort(spark, capsys):
    rows = [(n, int(n % 7 == 0), size) for size in (1, 2, 9, 200) for n in range(size)]
    labelled = sizing.create_small_dataframe(
        spark, rows, "basket_id long, label int, pair int"
    )
    split = with_stratified_cutoffs(labelled, ["pair"])
    assert "Window" not in get_query_plan(split, capsys)
    assert_same_rows(split, with_stratified_split(labelled, ["pair"]))
