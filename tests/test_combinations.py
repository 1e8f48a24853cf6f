"""Test frequent itemset mining against brute-force intersection of each item's baskets."""

from collections import defaultdict

from tests import brute_force
from tests.comparing import assert_same_rows
from tillwise.operators import combinations
from tillwise.queries import addons


def test_finds_all_frequent_itemsets_with_support_counts(spark, data_dir):
    baskets = [basket for basket in brute_force.read_baskets(data_dir) if basket.items]
    basket_ids_by_item = defaultdict(set)
    for basket in baskets:
        for item in basket.items:
            basket_ids_by_item[item].add(basket.id)
    min_support, frequent_itemsets = max(10, len(baskets) / 1000), {
        (): {basket.id for basket in baskets}
    }
    for item in sorted(basket_ids_by_item):
        extended = {
            (*items, item): ids & basket_ids_by_item[item]
            for items, ids in frequent_itemsets.items()
        }
        frequent_itemsets |= {
            items: ids for items, ids in extended.items() if len(ids) >= min_support
        }

    expected = []
    for candidate in brute_force.read_candidates(data_dir):
        for items, ids in frequent_itemsets.items():
            support = len(ids & basket_ids_by_item[candidate])
            if items and candidate not in items and support >= min_support:
                lift = (
                    support
                    / len(ids)
                    / (len(basket_ids_by_item[candidate]) / len(baskets))
                )
                expected.append(
                    (
                        candidate,
                        list(items),
                        len(ids),
                        support,
                        support / len(ids),
                        lift,
                    )
                )
    assert expected
    assert_same_rows(addons.addon_combinations(spark, data_dir), expected)


def test_returns_no_itemsets_for_too_few_baskets(spark, untrained_dir):
    assert addons.addon_combinations(spark, untrained_dir).isEmpty()


def test_identical_baskets_are_aggregated_before_mining(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = combinations.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(combinations, "materialize", materialize_spy)
    item_expr = "explode(array('Bun', 'Dip', 'Tea')) item"
    lines_df = spark.range(500).selectExpr(
        "id basket_id", "id line_no", "timestamp(NULL) ts", item_expr
    )
    antecedents = (["Bun"], ["Tea"], ["Bun", "Tea"])
    expected = [("Dip", items, 500, 500, 1.0, 1.0) for items in antecedents]
    assert_same_rows(combinations.mine_addon_rules(lines_df, ["Dip"]), expected)
    assert max(df.count() for df in materialized_dfs) == 3
