"""Add-on recommendation: one logistic model per candidate, ranked by purchase probability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.models import logistic, newton
from tillwise.operators.datasets import build_inference_examples
from tillwise.operators.features import FEATURES_WITHOUT_HOUR
from tillwise.operators.hits import DEFAULT_K_VALUES, compute_hit_rates
from tillwise.operators.ranking import (
    DEFAULT_TOP_K,
    ranking_order,
    score_by_probability,
    top_k,
)
from tillwise.plans.holdout import Holdout, with_basket_items
from tillwise.plans.settings import Settings
from tillwise.session import run_concurrently
from tillwise.sources.stored import store_all


def train(holdout: Holdout, l2: float = newton.L2) -> DataFrame:
    """Fit a scaler and a converged logistic model per candidate, excluding the hour feature."""
    return newton.fit(holdout.train, l2, FEATURES_WITHOUT_HOUR)


def recommend(
    model: DataFrame,
    baskets: DataFrame,
    candidates: Sequence[str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` add-ons not already in each basket, ranked by purchase probability."""
    scored = score_by_probability(
        logistic.score(model, build_inference_examples(baskets, candidates), candidates)
    )
    return top_k(scored, ranking_order(candidates), k).select(
        "basket_id", "rank", "candidate", "p"
    )


def evaluate(
    model: DataFrame, holdout: Holdout, k_values: Sequence[int] = DEFAULT_K_VALUES
) -> DataFrame:
    """Compute the models' hit rate and precision at each k, alongside the popularity baseline."""
    scored = logistic.score(
        model, holdout.trials, holdout.candidates, holdout.trial_keys
    )
    hit_rates = compute_hit_rates(
        holdout.trial_ranks(score_by_probability(scored)), k_values
    )
    popularity_baseline = (
        holdout.baselines(k_values)
        .filter("method = 'popularity'")
        .select(
            "k",
            *(
                F.col(name).alias(f"popularity_{name}")
                for name in ("trials", "hits", "hit_rate")
            ),
        )
    )
    return hit_rates.select("k", "trials", "hit_rate", "precision_at_k").join(
        popularity_baseline, "k"
    )


def run(
    lines: DataFrame,
    candidates: Sequence[str],
    output_dir: str,
    k_values: Sequence[int] = DEFAULT_K_VALUES,
    leak_free: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train the models, save them with their largest weights and an example, and return the ``report``."""
    split = Holdout.of(lines, candidates, leak_free, settings.held_out)
    model, holdout = run_concurrently(
        lambda: train(split, settings.l2), split.prepare_tests
    )
    example_basket = holdout.first_plain_basket
    results = {
        "report": evaluate(model, holdout, k_values),
        "models": model,
        "largest_weights": logistic.largest_weights(model),
        "example": with_basket_items(
            recommend(model, example_basket, candidates), example_basket
        ),
    }
    return store_all(results, output_dir)["report"]
