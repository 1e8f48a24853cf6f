"""Entropy-based decision trees that preserve every leaf's purchase rate.

Ranking requires these rates. MLlib's classifier merges sibling leaves that predict the same class,
which for a rarely bought add-on is nearly all of them.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwise.functions.numeric import double_array_literal
from tillwise.models.blocks import Block, score_blocks
from tillwise.models.growth import TreeBuilder, Splits, route_to_leaves
from tillwise.models.histograms import TreeParams, entropy
from tillwise.models.training import Examples, training_set
from tillwise.sizing import collect_bounded, create_small_dataframe
from tillwise.workspace import materialize

MODEL_SCHEMA = (
    "candidate string, node int, depth int, feature string, threshold double, "
    "n_rows bigint, n_positive bigint, p double"
)
RULES = TreeParams(entropy, max_depth=10, min_split=20, min_leaf=10)
MAX_NODES = 2_000_000


def fit(examples: Examples, params: TreeParams = RULES) -> DataFrame:
    """Fit one tree per candidate, using exact midpoints as thresholds; return one row per node."""
    with training_set(examples, by_value=True) as training:
        trees = TreeBuilder(training, params).grow(list(training.class_counts))
    rows = []
    for candidate, tree in trees.items():
        for node, *split in tree.rows(training.features):
            num_rows = int(tree.totals[node][:2].sum())
            num_positive = int(tree.totals[node][1])
            depth = node.bit_length() - 1
            rows.append(
                (
                    candidate,
                    node,
                    depth,
                    *split,
                    num_rows,
                    num_positive,
                    num_positive / num_rows,
                )
            )
    return create_small_dataframe(training.spark, rows, MODEL_SCHEMA)


def fit_binned(
    examples: DataFrame, num_bins: int, params: TreeParams = RULES
) -> DataFrame:
    """Fit trees that split ``total_value`` only at the edges of ``num_bins`` quantile bins.

    This bounds the work per level regardless of the column's cardinality. Thresholds are mapped
    back to monetary amounts, so scoring requires no binning.
    """
    examples = materialize(examples)
    quantiles = examples.approxQuantile(
        "total_value", [i / num_bins for i in range(1, num_bins)], 0.1 / num_bins
    )
    # Place edges half a cent above the quantiles so that no total falls exactly on an edge.
    edges = sorted({(round(200 * quantile) + 1) / 200 for quantile in quantiles or [0]})
    bucketizer = Bucketizer(
        splits=[-np.inf, *edges, np.inf], inputCol="raw", outputCol="total_value"
    )
    model = fit(
        bucketizer.transform(examples.withColumnRenamed("total_value", "raw")), params
    )
    edge = F.get(double_array_literal(edges), F.col("threshold").cast("int"))
    threshold = F.when(F.col("feature") == "total_value", edge).otherwise(
        F.col("threshold")
    )
    return model.withColumn("threshold", threshold)


def truncate_trees(model: DataFrame, max_depth: int) -> DataFrame:
    """Truncate trees to ``max_depth``, equivalent to training with that depth limit."""
    is_split = F.col("depth") < max_depth
    split_cols = {
        name: F.when(is_split, F.col(name)) for name in ("feature", "threshold")
    }
    return model.filter(F.col("depth") <= max_depth).withColumns(split_cols)


def extract_leaf_rules(model: DataFrame) -> DataFrame:
    """Return each leaf with its decision ``rule``: the tightest bounds per feature on its path."""
    parent_node = F.shiftright(F.col("step"), 1).alias("above")
    leaves_df = model.filter("feature IS NULL").select(
        "candidate", "node", "depth", "n_rows", "p"
    )
    path_node = F.expr(
        "explode(transform(sequence(0, depth), up -> shiftright(node, up))) AS step"
    )
    splits_df = model.selectExpr("candidate", "node AS above", "feature", "threshold")
    paths_df = leaves_df.select("*", path_node).select(
        "*", parent_node, F.expr("step % 2 = 0 AS is_upper")
    )

    leaf_cols = ["candidate", "node", "n_rows", "p"]
    bound_template = "if(is_upper, min({0}), max({0}))"
    grouped_bounds = paths_df.join(splits_df, ["candidate", "above"], "left").groupBy(
        *leaf_cols, "feature", "is_upper"
    )
    bound_sql = bound_template.format("CAST(threshold AS decimal(38,3))")
    conditions_df = grouped_bounds.agg(
        F.expr(f"feature || if(is_upper, ' <= ', ' > ') || {bound_sql} AS text")
    )
    sorted_conditions = F.sort_array(
        F.collect_list(F.struct("feature", "is_upper", "text"))
    )["text"]
    rule = F.coalesce(
        F.nullif(F.array_join(sorted_conditions, " AND "), F.lit("")), F.lit("TRUE")
    )
    rules_df = conditions_df.groupBy(leaf_cols).agg(rule.alias("rule"))
    return rules_df.select("candidate", "node", "rule", "n_rows", "p")


def score(
    model: DataFrame, examples: DataFrame, key_cols: Sequence[str] = ("basket_id",)
) -> DataFrame:
    """Return each example's leaf ``node`` and rate ``p``, or null and 0 if there is no tree."""
    features, trees = collect_trees(model, "p", ["candidate"])

    def predict(block: Block, candidate: str) -> dict[str, np.ndarray]:
        num_rows = len(block.label)
        if (candidate,) not in trees:
            return {"node": np.zeros(num_rows, np.int32), "p": np.zeros(num_rows)}
        splits, rates = trees[candidate,]
        leaves = route_to_leaves(splits, cache(block.column), num_rows)
        return {"node": leaves.astype(np.int32), "p": rates[leaves]}

    scored_df = score_blocks(
        examples, key_cols, features, predict, "node int, p double"
    )
    return scored_df.withColumn("node", F.nullifzero("node"))


def collect_trees(
    model: DataFrame, value_col: str, key_cols: Sequence[str]
) -> tuple[list[str], dict[tuple, tuple[Splits, np.ndarray]]]:
    """Collect the features the model uses, plus each tree's splits and per-node ``value_col``."""
    nodes_by_tree: dict[tuple, list[Row]] = defaultdict(list)
    for row in collect_bounded(model, MAX_NODES, "tree nodes"):
        nodes_by_tree[tuple(row[name] for name in key_cols)].append(row)
    features = sorted(
        {row.feature for rows in nodes_by_tree.values() for row in rows} - {None}
    )
    feature_index = {feature: index for index, feature in enumerate(features)}

    trees = {}
    for tree_key, rows in sorted(nodes_by_tree.items()):
        values = np.zeros(max(row.node for row in rows) + 1)
        values[[row.node for row in rows]] = [row[value_col] for row in rows]
        splits = {
            row.node: (feature_index[row.feature], row.threshold)
            for row in rows
            if row.feature
        }
        trees[tree_key] = splits, values
    return features, trees
