"""Labelled model datasets built from assembled baskets.

Models consume **examples**: basket rows with a ``label`` and the list of ``candidates`` whose
datasets they belong to. A basket has the same features for every candidate it does not contain,
so it needs one example for all of those, plus one per candidate it does contain. This is far less
data to shuffle and cache than one copy per candidate.

The target item is always removed from the item counts. By default it still contributes to
``cart_size``, ``distinct_products`` and ``total_value``, which leaks the label; ``leak_free``
removes it from those columns too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.items import (
    candidates_not_in_basket,
    get_item_amount,
    candidates_in_basket,
    string_array_literal,
)
from tillwise.operators.baskets import MONEY_TYPE, filter_nonempty_baskets
from tillwise.sizing import create_small_dataframe

TOTAL_COLUMNS = ("cart_size", "distinct_products", "total_value")


def label_and_mask_item(
    baskets: DataFrame, item_col: str, leak_free: bool
) -> DataFrame:
    """Label each basket by whether it contains the item in ``item_col``, then remove that item.

    A null item masks nothing. Null calendar values become 0, and columns no model uses are dropped.
    """
    position_sql = f"int(array_position(item_names, {item_col}))"
    updated_cols = {
        "label": F.expr(f"if({position_sql} > 0, 1, 0)"),
        **{name: F.expr(f"coalesce({name}, 0)") for name in ("day_of_week", "hour")},
        **{
            name: _remove_array_element(name, position_sql)
            for name in ("item_names", "item_counts")
        },
        **(totals_excluding_item(item_col) if leak_free else {}),
    }
    return baskets.withColumns(updated_cols).drop("item_values", "ts", "ts_line_no")


def totals_excluding_item(item_col: str) -> dict[str, Column]:
    """Return the three basket totals, excluding the lines of the item in ``item_col``."""
    units = get_item_amount(item_col, "item_counts")
    return {
        "cart_size": F.col("cart_size") - units,
        "distinct_products": F.col("distinct_products") - (units > 0).cast("int"),
        "total_value": (
            F.col("total_value") - get_item_amount(item_col, "item_values")
        ).cast(MONEY_TYPE),
    }


def build_attach_examples(
    baskets: DataFrame, anchor: str, target: str, leak_free: bool = False
) -> DataFrame:
    """Build examples for predicting ``target`` from the baskets that contain ``anchor``."""
    cohort_df = baskets.filter(F.array_contains("item_names", anchor))
    examples = label_and_mask_item(
        cohort_df.withColumn("_hidden", F.lit(target)), "_hidden", leak_free
    )
    return examples.withColumn("candidates", F.array("_hidden")).drop("_hidden")


def build_pair_cohorts(
    baskets: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per basket and (anchor, target) pair whose anchor is in the basket.

    Adds ``pair`` (the index in ``pairs``), ``anchor_item``, ``target_item`` and ``label``.
    """
    anchors, targets = (
        string_array_literal([pair[side] for pair in pairs]) for side in (0, 1)
    )
    return (
        baskets.select("*", F.posexplode(anchors).alias("pair", "anchor_item"))
        .filter("array_contains(item_names, anchor_item)")
        .withColumn("target_item", F.get(targets, "pair"))
        .withColumn("label", F.expr("int(array_contains(item_names, target_item))"))
    )


def build_candidate_examples(
    baskets: DataFrame, candidates: Sequence[str], leak_free: bool = False
) -> DataFrame:
    """Build examples for each candidate from the baskets that contain at least one other item."""
    example_candidates = F.coalesce(
        F.expr("if(_hidden IS NULL, NULL, array(_hidden))"),
        candidates_not_in_basket(candidates),
    )
    exploded_df = (
        baskets.withColumn(
            "_hidden", F.explode(F.array_append(candidates_in_basket(candidates), None))
        )
        .filter("distinct_products > int(_hidden IS NOT NULL)")
        .withColumn("candidates", example_candidates)
    )
    return label_and_mask_item(exploded_df, "_hidden", leak_free).drop("_hidden")


def build_inference_examples(
    baskets: DataFrame, candidates: Sequence[str]
) -> DataFrame:
    """Build one example per non-empty basket, for the candidates not already in it."""
    examples = filter_nonempty_baskets(baskets).withColumns(
        {"candidates": candidates_not_in_basket(candidates), "label": F.lit(0)}
    )
    return examples.fillna(0, ["day_of_week", "hour"])


def explode_candidates(examples: DataFrame) -> DataFrame:
    """Explode examples into one row per ``candidate``."""
    return examples.withColumn("candidate", F.explode("candidates")).drop("candidates")


def build_holdout_baskets(baskets: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return one leave-one-out trial per multi-product basket and candidate in it (``held_out``)."""
    multi_product_df = baskets.filter("distinct_products > 1")
    return multi_product_df.withColumn(
        "held_out", F.explode(candidates_in_basket(candidates))
    )


def describe_trials(baskets: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return each trial's counts of removed lines, remaining lines and eligible candidates."""
    removed_lines = get_item_amount("held_out", "item_counts")
    return build_holdout_baskets(baskets, candidates).select(
        "basket_id",
        "held_out",
        removed_lines.alias("removed_lines"),
        (F.col("cart_size") - removed_lines).alias("remaining_lines"),
        (F.size(candidates_not_in_basket(candidates)) + 1)
        .cast("bigint")
        .alias("n_eligible"),
    )


def build_trial_examples(baskets: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Build one example per trial, representing the basket before ``held_out`` is added."""
    masked_df = label_and_mask_item(
        build_holdout_baskets(baskets, candidates), "held_out", leak_free=True
    )
    return build_inference_examples(masked_df, candidates)


def compute_leakage_correlations(
    baskets: DataFrame, candidates: Sequence[str]
) -> DataFrame:
    """Correlate each basket total with each candidate's label, with and without label leakage.

    ``remainder`` is the part of ``cart_size`` that the item counts do not explain.
    """
    units = get_item_amount("candidate", "item_counts")
    variants = {
        "corr_standard": {
            **{name: F.col(name) for name in TOTAL_COLUMNS},
            "remainder": units,
        },
        "corr_leak_free": {**totals_excluding_item("candidate"), "remainder": F.lit(0)},
    }
    labelled_df = (
        baskets.withColumn("candidate", F.explode(string_array_literal(candidates)))
        .withColumn("label", (units > 0).cast("int"))
        .filter("distinct_products > label")
        .select(
            "candidate",
            "label",
            *(
                value.cast("double").alias(f"{variant}_{measure}")
                for variant, measures in variants.items()
                for measure, value in measures.items()
            ),
        )
    )
    correlations_df = labelled_df.groupBy("candidate").agg(
        F.count("*").alias("n_rows"),
        *(
            _safe_correlation(name, "label").alias(name)
            for name in labelled_df.columns[2:]
        ),
    )
    measures = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.zeroifnull("n_rows").alias("n_rows"),
            *(F.col(f"{variant}_{measure}").alias(variant) for variant in variants),
        )
        for measure in (*TOTAL_COLUMNS, "remainder")
    )
    candidates_df = create_small_dataframe(
        baskets.sparkSession, zip(candidates), "candidate string"
    )
    return candidates_df.join(correlations_df, "candidate", "left").select(
        "candidate", F.inline(F.array(*measures))
    )


def _remove_array_element(array_col: str, position_sql: str) -> Column:
    remaining_sql = f"slice({array_col}, 1, {position_sql} - 1) || slice({array_col}, {position_sql} + 1, size({array_col}))"
    return F.expr(f"if({position_sql} > 0, {remaining_sql}, {array_col})")


def _safe_correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either side is constant (``corr`` would fail)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
