"""Logistic regression on standardised features: the model table, scoring and explanations.

A model has one row per candidate and feature with ``mean``, ``scale`` and ``weight``, plus an
``intercept`` row. ``train_rate`` is the positive rate of the training data; if it is 0 or 1, the
intercept is null and the rate itself is the probability. :mod:`tillwise.models.newton` and
:mod:`tillwise.models.descent` fit these models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import quantize_score, sigmoid
from tillwise.models.linear import log_odds
from tillwise.operators.features import INTERCEPT

MODEL_SCHEMA = "candidate string, feature string, mean double, scale double, weight double, train_rate double"
MAX_LOG_ODDS = 500.0


def score(
    model: DataFrame,
    examples: DataFrame,
    candidates: Sequence[str],
    keys: Sequence[str] = ("basket_id",),
) -> DataFrame:
    """Predict the probability ``p`` per example and candidate; 0 if the candidate has no model."""
    slope = F.col("weight") / F.col("scale")
    mean_offset = F.sum(slope * F.col("mean")).over(Window.partitionBy("candidate"))
    single_class_intercept = (F.col("train_rate") - 0.5) * float("inf")
    intercept = F.coalesce(F.col("weight") - mean_offset, single_class_intercept)
    raw_weight = F.when(F.col("feature") == INTERCEPT, intercept).otherwise(slope)
    weights = model.select("candidate", "feature", raw_weight.alias("weight"))
    scored = log_odds(weights, examples, candidates, keys)

    logit = F.col("log_odds")
    needs_clipping = (F.abs(logit) > MAX_LOG_ODDS) & (F.abs(logit) < float("inf"))
    clipped = F.when(needs_clipping, F.signum(logit) * MAX_LOG_ODDS).otherwise(logit)
    return scored.withColumn("p", sigmoid(clipped)).drop("log_odds")


def largest_weights(
    model: DataFrame, n: int = 15, decimals: int | None = None
) -> DataFrame:
    """Return each fitted candidate's top ``n`` weights by magnitude, with their ``direction``.

    Magnitudes that are equal to ``decimals`` places are ordered by feature name.
    """
    magnitude = (
        F.abs("weight")
        if decimals is None
        else quantize_score(F.abs("weight"), decimals)
    )
    direction = F.when(F.col("weight") > 0, "raises").otherwise("lowers")
    ranked = _ranked_features(model, magnitude).filter(F.col("rank") <= n)
    return ranked.select(
        "candidate", "rank", "feature", "weight", direction.alias("direction")
    )


def explain(model: DataFrame, n_top_bottom: int = 10, n_largest: int = 15) -> DataFrame:
    """Report model weights in the sections ``top``, ``bottom``, ``largest`` and ``intercept``.

    ``top`` and ``bottom`` are the first and last weights in descending order, regardless of sign,
    so they overlap in a small model.
    """
    decimals = 9
    ranked = _ranked_features(model, quantize_score(F.col("weight"), decimals))
    bottom_rank = F.col("rank") - F.greatest(
        F.col("n_features") - n_top_bottom, F.lit(0)
    )
    sections = {
        "top": ranked.filter(F.col("rank") <= n_top_bottom),
        "bottom": ranked.withColumn("rank", bottom_rank.cast("int")).filter("rank > 0"),
        "largest": largest_weights(model, n_largest, decimals),
    }
    report = model.filter(F.col("feature") == INTERCEPT).select(
        "candidate",
        F.lit(INTERCEPT).alias("section"),
        F.lit(1).alias("rank"),
        "feature",
        "weight",
    )
    for name, df in sections.items():
        report = report.unionByName(
            df.withColumn("section", F.lit(name)).select(report.columns)
        )
    return report


def _ranked_features(model: DataFrame, sort_key: Column) -> DataFrame:
    """Rank each fitted candidate's features by ``sort_key`` descending, then by name."""
    window = Window.partitionBy("candidate")
    is_fitted = F.every(F.col("weight").isNotNull()).over(window)
    features = model.withColumn("is_fitted", is_fitted).filter(
        F.col("is_fitted") & (F.col("feature") != INTERCEPT)
    )
    rank = F.row_number().over(window.orderBy(sort_key.desc(), "feature"))
    return features.withColumns({"rank": rank, "n_features": F.count("*").over(window)})
