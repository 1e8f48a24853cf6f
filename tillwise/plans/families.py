"""A common training and scoring interface for the four upsell model families.

Every model is a DataFrame, so it can be persisted and reused by another run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.models import boosting, naive_bayes, neighbours, trees
from tillwise.models.training import Examples
from tillwise.operators.features import BASKET_FEATURES
from tillwise.plans.settings import Settings

ALGORITHMS = ("naive_bayes", "knn", "decision_tree", "adaboost")


def fit(
    algorithm: str,
    train: DataFrame,
    settings: Settings,
    packed_train: Examples | None = None,
) -> DataFrame:
    """Fit the models for ``algorithm``. Trees and boosting can share the ``packed_train`` set."""
    packed_train = train if packed_train is None else packed_train
    match algorithm:
        case "naive_bayes":
            return naive_bayes.fit(train, BASKET_FEATURES)
        case "knn":
            points = train.select("basket_id", "label", *neighbours.VECTOR_COLUMNS)
            return points.withColumn("neighbours", F.lit(settings.neighbours))
        case "decision_tree":
            return trees.fit(packed_train, settings.tree_rules)
        case "adaboost":
            hyperparams = (
                settings.boosted_trees,
                settings.boosted_depth,
                settings.boosting_rate,
            )
            return boosting.fit(packed_train, *hyperparams)
    raise ValueError(f"{algorithm} is none of {ALGORITHMS}")


def score(
    algorithm: str,
    model: DataFrame,
    examples: DataFrame,
    candidates: Sequence[str],
    keys: Sequence[str] = ("basket_id",),
) -> DataFrame:
    """Score the examples, returning ``keys``, ``candidate``, ``label`` and probability ``p``."""
    match algorithm:
        case "naive_bayes":
            scored = naive_bayes.score(model, examples, candidates, keys)
        case "knn":
            (k,) = model.select("neighbours").first() or (neighbours.NEIGHBOURS,)
            scored = neighbours.score(model, examples, keys, k)
        case "decision_tree":
            scored = trees.score(model, examples, keys)
        case "adaboost":
            scored = boosting.score(model, examples, keys)
        case _:
            raise ValueError(f"{algorithm} is none of {ALGORITHMS}")
    return scored.select(*keys, "candidate", "label", "p")
