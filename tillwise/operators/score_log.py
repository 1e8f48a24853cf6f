"""Clean the probabilities logged by external models and evaluate them against actual purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.items import candidates_in_basket
from tillwise.operators.baskets import build_item_sets, filter_nonempty_baskets
from tillwise.operators.hits import DEFAULT_K_VALUES, compute_hit_rates
from tillwise.operators.lines import filter_lines_by_baskets
from tillwise.operators.ranking import (
    DEFAULT_TOP_K,
    ranking_order,
    score_by_expected_value,
    score_by_probability,
    candidate_prices,
    held_out_ranks,
    top_k,
)
from tillwise.workspace import materialize

SCORE_KEY = ("basket_id", "scorer", "candidate")


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid probability ``p`` per basket, scorer and candidate.

    Failed calls are dropped before deduplication, so they never replace an older valid score.
    """
    return (
        score_log.filter(F.col("prob").between(0, 1))
        .groupBy(*SCORE_KEY)
        .agg(
            F.max("score_no").alias("score_no"), F.max_by("prob", "score_no").alias("p")
        )
    )


def join_basket_labels(scores: DataFrame, baskets: DataFrame) -> DataFrame:
    """Inner join scores to baskets and add a ``label`` that is 1 for purchased candidates."""
    label = F.expr("int(array_contains(item_names, candidate))")
    return scores.join(baskets, "basket_id").withColumn("label", label)


def build_labelled_scores(score_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert the score log to scored rows for the ranking and metric operators."""
    return join_basket_labels(
        get_latest_scores(score_log),
        build_item_sets(filter_lines_by_baskets(lines, score_log)),
    )


def logged_suggestions(
    score_log: DataFrame,
    lines: DataFrame,
    candidates: Sequence[str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each scorer's top ``k`` per basket, ``ranked_by`` probability and by expected value."""
    scored = filter_nonempty_baskets(
        build_labelled_scores(_filter_candidates(score_log, candidates), lines)
    )
    expected_values = score_by_expected_value(
        scored, candidate_prices(lines, candidates)
    )
    score_cols = [
        F.col("p").alias("probability"),
        F.col("score").alias("expected_value"),
    ]
    unpivoted = expected_values.unpivot(
        [*SCORE_KEY, "label"], score_cols, "ranked_by", "score"
    )
    partition_cols = ["scorer", "ranked_by", "basket_id"]
    return top_k(unpivoted, ranking_order(candidates), k, partition_cols).select(
        *partition_cols, "rank", "candidate", "score"
    )


def logged_hit_rates(
    score_log: DataFrame,
    lines: DataFrame,
    candidates: Sequence[str],
    k_values: Sequence[int] = DEFAULT_K_VALUES,
) -> DataFrame:
    """Compute leave-one-out hit rates per scorer. An unscored purchase counts as a miss."""
    scored = materialize(
        build_labelled_scores(_filter_candidates(score_log, candidates), lines)
        .filter(F.size("item_names") > 1)
        .select(
            *SCORE_KEY,
            "p",
            "label",
            candidates_in_basket(candidates).alias("purchases")
        )
        .filter(F.size("purchases") > 0)
    )
    partition_cols = ["basket_id", "scorer"]
    ranks = held_out_ranks(
        score_by_probability(scored),
        ranking_order(candidates, decimals=None),
        partition_cols,
    )
    trials = scored.select(
        *partition_cols, F.explode("purchases").alias("candidate")
    ).distinct()
    scorers = score_log.select("scorer").distinct()
    return compute_hit_rates(
        trials.join(ranks, list(SCORE_KEY), "left"), k_values, scorers
    )


def _filter_candidates(score_log: DataFrame, candidates: Sequence[str]) -> DataFrame:
    return score_log.filter(F.col("candidate").isin(list(candidates)))
