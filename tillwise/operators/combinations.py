"""Model-free upsell rules: association rules between frequent itemsets and add-ons."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.items import candidates_in_basket
from tillwise.operators.baskets import build_item_sets, filter_nonempty_baskets
from tillwise.sizing import broadcast_if_small
from tillwise.workspace import materialize


def mine_addon_rules(
    lines: DataFrame,
    candidates: Sequence[str],
    min_baskets: int = 10,
    support_denominator: int = 1000,
) -> DataFrame:
    """Mine association rules from frequent itemsets, with each candidate as the consequent.

    A rule must occur in at least ``min_baskets`` baskets and ``1 / support_denominator`` of all
    non-empty baskets. ``n_set`` baskets contain ``item_names``, and ``n_both`` of those also contain
    the candidate. ``confidence`` is ``n_both / n_set``, and ``lift`` is the confidence divided by
    the candidate's share of all baskets.
    """
    grouped_baskets = filter_nonempty_baskets(build_item_sets(lines)).groupBy(
        F.sort_array("item_names").alias("rest")
    )
    baskets = materialize(grouped_baskets.agg(F.count("*").alias("copies")))
    num_baskets = baskets.agg(F.sum("copies")).first()[0] or 0
    itemsets_df = _mine_frequent_itemsets(
        baskets, max(min_baskets, -(-num_baskets // support_denominator))
    )

    rules_df = itemsets_df.withColumn(
        "candidate", F.explode(candidates_in_basket(candidates))
    ).select(
        "candidate",
        F.array_remove("item_names", F.col("candidate")).alias("item_names"),
        "freq",
    )
    candidate_counts_df = rules_df.filter("size(item_names) = 0").selectExpr(
        "candidate", "freq AS n_candidate"
    )
    confidence = F.col("n_both") / F.col("n_set")
    return (
        rules_df.withColumnRenamed("freq", "n_both")
        .join(itemsets_df.withColumnRenamed("freq", "n_set"), "item_names")
        .join(F.broadcast(candidate_counts_df), "candidate")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * num_baskets / F.col("n_candidate"),
            }
        )
        .select("candidate", "item_names", "n_set", "n_both", "confidence", "lift")
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return each sorted itemset found in at least ``min_count`` baskets, with its count ``freq``.

    Itemsets grow by one item per iteration. Each projected row holds a frequent prefix and the
    basket suffix after it (``rest``), weighted by ``copies`` baskets. Rows are shuffled on both
    prefix and suffix and counted map-side, so a popular item does not cause partition skew.
    """
    projected_df = baskets.withColumn("item_names", F.array().cast("array<string>"))
    extended_itemset = F.array_append("item_names", F.col("item")).alias("item_names")
    itemset_dfs = []
    while True:
        exploded_df = projected_df.select(
            "item_names", F.explode("rest").alias("item"), "copies"
        )
        counts_df = exploded_df.groupBy("item_names", "item").agg(
            F.sum("copies").alias("freq")
        )
        frequent_df = materialize(counts_df.filter(F.col("freq") >= min_count))
        itemset_dfs.append(frequent_df.select(extended_itemset, "freq"))
        if frequent_df.isEmpty():
            return reduce(DataFrame.union, itemset_dfs)

        # Apriori pruning: an item that is infrequent with a prefix is infrequent with its supersets.
        extensions_df = frequent_df.groupBy("item_names").agg(
            F.collect_list("item").alias("followers")
        )
        extended_df = (
            projected_df.join(
                broadcast_if_small(extensions_df.filter("size(followers) > 1")),
                "item_names",
            )
            .withColumn(
                "rest", F.expr("filter(rest, item -> array_contains(followers, item))")
            )
            .select("*", F.posexplode("rest").alias("place", "item"))
            .filter("place < size(rest) - 1")
            .select(
                extended_itemset,
                F.expr("slice(rest, place + 2, size(rest)) AS rest"),
                "copies",
            )
        )
        merged_df = extended_df.groupBy("item_names", "rest").agg(
            F.sum("copies").alias("copies")
        )
        projected_df = materialize(merged_df)
