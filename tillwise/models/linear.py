"""Scoring for models whose log-odds are a weighted sum of features.

*Weights* are ``(candidate, feature, weight)`` rows on the raw feature scale, with one feature
``intercept`` per candidate. An infinite intercept indicates a model trained on a single class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.items import candidate_position, string_array_literal
from tillwise.operators.datasets import explode_candidates
from tillwise.operators.features import (
    BASKET_FEATURES,
    INTERCEPT,
    explode_feature_values,
)
from tillwise.sizing import broadcast_if_small

# Maximum number of candidates per panel, a group whose weights are packed into one joined row.
PANEL_SIZE = 16


def log_odds(
    weights: DataFrame,
    examples: DataFrame,
    candidates: Sequence[str],
    keys: Sequence[str],
    on_off: bool = False,
) -> DataFrame:
    """Return ``keys``, ``candidate``, ``label`` and ``log_odds`` (-inf if there is no model).

    Only the features present in a basket are joined to their weights. With ``on_off``, features
    are binarised: 1 if positive, otherwise 0. Any ``keys`` also present in ``weights``, such as a
    week, are added to the join keys to select among several sets of models.
    """
    panel_size = max(min(len(candidates), PANEL_SIZE), 1)
    candidate_index = (candidate_position(candidates) - 1).cast("int")
    join_keys = [*(key for key in keys if key in weights.columns), "feature"]
    group_keys = [*keys, "candidates", "label"]
    rows = examples.repartition("basket_id").withColumn(INTERCEPT, F.lit(1))
    if len(candidates) > panel_size:
        rows = _explode_panels(rows, candidates, panel_size)
        weights = weights.withColumn("panel", F.floor(candidate_index / panel_size))
        join_keys = [*join_keys, "panel"]
        group_keys = [*group_keys, "panel"]

    lookup = (
        weights.withColumn("seat", candidate_index % panel_size)
        .groupBy(*join_keys)
        .agg(
            _aggregate_per_slot("max(if(seat = {}, weight, NULL))", panel_size).alias(
                "weights"
            )
        )
    )
    terms = explode_feature_values(rows, group_keys, [INTERCEPT, *BASKET_FEATURES])
    if on_off:
        terms = terms.withColumn("value", F.expr("double(value > 0)"))
    sums = (
        terms.join(broadcast_if_small(lookup), join_keys, "left")
        .groupBy(*group_keys)
        .agg(_aggregate_per_slot("sum(value * weights[{}])", panel_size).alias("sums"))
    )
    logit = F.coalesce(
        F.get("sums", candidate_index % panel_size), F.lit(float("-inf"))
    )
    return explode_candidates(sums).select(
        *keys, "candidate", "label", logit.alias("log_odds")
    )


def _explode_panels(
    examples: DataFrame, candidates: Sequence[str], size: int
) -> DataFrame:
    """Return one row per example and ``panel``, with the example's candidates in that panel."""
    panel_candidates = F.slice(
        string_array_literal(candidates), F.col("panel") * size + 1, size
    )
    return (
        examples.withColumn(
            "panel", F.expr(f"explode(sequence(0, {len(candidates) // size}))")
        )
        .withColumn("candidates", F.array_intersect("candidates", panel_candidates))
        .filter("size(candidates) > 0")
    )


def _aggregate_per_slot(agg_template: str, size: int) -> Column:
    """Build an array with one aggregate expression per slot of a panel."""
    return F.expr(
        f"array({', '.join(agg_template.format(slot) for slot in range(size))})"
    )
