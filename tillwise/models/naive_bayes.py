"""Bernoulli naive Bayes, with add-one smoothed feature rates and unsmoothed priors.

The model is a table of counts. Counts can be added and subtracted, so the same code handles full
training, incremental corrections, streaming updates and week-by-week historical replay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import sigmoid
from tillwise.models.linear import log_odds
from tillwise.operators.datasets import explode_candidates
from tillwise.operators.features import (
    FEATURES_WITHOUT_HOUR,
    INTERCEPT,
    ITEM_PREFIX,
    explode_feature_values,
)

# Every example contains an item, so this feature is always on and its counts are the class sizes.
ALWAYS_ON_FEATURE = "cart_size"


def fit(
    examples: DataFrame, basket_features: Sequence[str] = FEATURES_WITHOUT_HOUR
) -> DataFrame:
    """Compute class sizes, counts, the prior and feature rates for each candidate and feature."""
    return from_counts(count_features(examples, basket_features))


def update(
    model: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    basket_features: Sequence[str] = FEATURES_WITHOUT_HOUR,
) -> DataFrame:
    """Incrementally update the model to exclude ``removed`` and include ``added`` examples."""
    signed = removed.withColumn("sign", F.lit(-1)).unionByName(
        added.withColumn("sign", F.lit(1))
    )
    deltas = count_features(signed, basket_features, copies=F.col("sign"))
    return from_counts(sum_counts(model.select(deltas.columns).unionByName(deltas)))


def count_features(
    examples: DataFrame,
    basket_features: Sequence[str] = FEATURES_WITHOUT_HOUR,
    by: Sequence[str] = (),
    copies: Column | int = 1,
) -> DataFrame:
    """Count the examples with each feature on, per candidate and label (``on0`` and ``on1``)."""
    weighted = examples.withColumn("copies", F.lit(copies))
    values = explode_feature_values(
        weighted, [*by, "candidates", "label", "copies"], basket_features
    )
    partial_counts = values.groupBy(*by, "candidates", "feature").agg(
        F.expr("sum(if(value > 0, copies * (1 - label), 0))").alias("on0"),
        F.expr("sum(if(value > 0, copies * label, 0))").alias("on1"),
    )
    return sum_counts(explode_candidates(partial_counts), by)


def from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a model from counts, dropping the items and candidates that have no examples."""
    window = Window.partitionBy(*by, "candidate")
    totals = counts.withColumns(
        {"n0": F.max("on0").over(window), "n1": F.max("on1").over(window)}
    )
    observed = totals.filter(
        f"if(startswith(feature, '{ITEM_PREFIX}'), on0 + on1, n0 + n1) > 0"
    )
    return observed.selectExpr(
        *by,
        "candidate",
        "feature",
        "n0",
        "n1",
        "on0",
        "on1",
        "n1 / (n0 + n1) AS prior",
        "(on0 + 1) / (n0 + 2) AS theta0",
        "(on1 + 1) / (n1 + 2) AS theta1",
    )


def weights(model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert the model to linear weights; the intercept is the log-odds with all features off."""
    log_ratios = model.selectExpr(
        "*",
        "ln(theta1 / theta0) AS if_on",
        "ln((n1 - on1 + 1) / (n1 + 2)) - ln((n0 - on0 + 1) / (n0 + 2)) AS if_off",
        "CASE 0 WHEN n1 THEN double('-inf') WHEN n0 THEN double('inf') ELSE ln(n1 / n0) END"
        " AS prior_odds",
    )
    all_off = F.sum("if_off").over(Window.partitionBy(*by, "candidate"))
    intercept = f"if(feature = '{ALWAYS_ON_FEATURE}', '{INTERCEPT}', NULL), prior_odds + all_off"
    terms = f"stack(2, feature, if_on - if_off, {intercept}) AS (feature, weight)"
    return (
        log_ratios.withColumn("all_off", all_off)
        .selectExpr(*by, "candidate", terms)
        .dropna()
    )


def score(
    model: DataFrame,
    examples: DataFrame,
    candidates: Sequence[str],
    keys: Sequence[str] = ("basket_id",),
) -> DataFrame:
    """Compute the posterior ``p``, working in log space to avoid underflow."""
    model_keys = [key for key in keys if key in model.columns]
    scored = log_odds(
        weights(model, model_keys), examples, candidates, keys, on_off=True
    )
    return scored.withColumn("p", sigmoid(F.col("log_odds"))).drop("log_odds")


def sum_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts, which may be negative."""
    return counts.groupBy(*by, "candidate", "feature").agg(
        F.sum("on0").alias("on0"), F.sum("on1").alias("on1")
    )
