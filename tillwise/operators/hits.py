"""Ranking metrics: how often a purchased add-on appears in the top k recommendations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.items import string_array_literal
from tillwise.functions.numeric import quantize_score, safe_divide
from tillwise.operators.ranking import SCORE_DECIMALS
from tillwise.sizing import create_small_dataframe

DEFAULT_K_VALUES = (1, 3, 5)


def compute_hit_rates(
    trials: DataFrame,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
    groups: DataFrame | None = None,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute ``trials``, ``hits``, ``hit_rate``, ``precision_at_k`` and ``mean_rank`` per k.

    ``trials`` contains the ``rank`` of each held-out candidate, or null if it was not ranked. Each
    row counts as ``weight`` trials. ``groups`` lists the groups to report on, so groups with no
    trials still appear in the output. Each trial has only one relevant candidate, so precision
    is the hit rate divided by k.
    """
    weight, rank = F.lit(weight), F.col("rank")
    group_cols = (
        []
        if groups is None
        else [name for name in groups.columns if name in trials.columns]
    )
    totals = trials.groupBy(*group_cols).agg(
        F.sum(weight).alias("trials"),
        F.array(*(F.sum(F.when(rank <= k, weight)) for k in k_values)).alias("hits"),
        F.try_divide(F.sum(rank * weight), F.sum(F.when(rank > 0, weight))).alias(
            "mean_rank"
        ),
    )
    if groups is not None:
        totals = groups.join(totals, group_cols, "left")
    exploded_k = F.posexplode(F.lit(list(k_values)).cast("array<int>")).alias(
        "index", "k"
    )
    trial_count = F.zeroifnull("trials")
    hit_count = F.zeroifnull(F.get("hits", "index"))
    return totals.select("*", exploded_k).select(
        *([] if groups is None else groups.columns),
        "k",
        trial_count.alias("trials"),
        hit_count.alias("hits"),
        safe_divide(hit_count, trial_count).alias("hit_rate"),
        safe_divide(hit_count, trial_count * F.col("k")).alias("precision_at_k"),
        "mean_rank",
    )


def compute_baseline_hit_rates(
    ranking: DataFrame, purchases: DataFrame, k_values: Sequence[int] = DEFAULT_K_VALUES
) -> DataFrame:
    """Compute hit rates for the ``popularity`` and ``revenue`` rankings of :func:`rank_by_sales`.

    Each of a candidate's ``purchases`` counts as a trial, even in a single-item basket, so these
    rates are based on more trials than a model's.
    """
    methods = ("popularity", "revenue")
    rank_cols = [F.col(f"{method}_rank").alias(method) for method in methods]
    trials = ranking.join(purchases, "candidate").unpivot(
        "purchases", rank_cols, "method", "rank"
    )
    methods_df = create_small_dataframe(
        ranking.sparkSession, zip(methods), "method string"
    )
    hit_rates = compute_hit_rates(trials, k_values, methods_df, F.col("purchases"))
    return hit_rates.select("method", "k", "trials", "hits", "hit_rate")


def build_leaderboard(comparison: DataFrame, algorithms: Sequence[str]) -> DataFrame:
    """Rank the algorithm columns of a comparison by mean hit rate; ties keep the given order."""
    mean_hit_rates = comparison.agg(*(F.avg(name).alias(name) for name in algorithms))
    rank_window = Window.orderBy(
        quantize_score(F.col("mean_hit_rate"), SCORE_DECIMALS).desc(),
        F.array_position(string_array_literal(algorithms), F.col("algorithm")),
    )
    return (
        mean_hit_rates.unpivot([], list(algorithms), "algorithm", "mean_hit_rate")
        .withColumn("rank", F.row_number().over(rank_window))
        .withColumn("is_winner", F.col("rank") == 1)
    )
