"""Add-on recommendation queries using one logistic model per candidate."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import logistic
from tillwise.operators.combinations import mine_addon_rules
from tillwise.plans import addon
from tillwise.plans.holdout import with_basket_items
from tillwise.queries.datasets import read_holdout
from tillwise.sources.stored import store
from tillwise.sources.tables import read_candidates, read_lines
from tillwise.workspace import materialize, resolve_output_dir


def addon_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the add-on job and report hit rate and precision at k against the popularity baseline."""
    lines = read_lines(spark, data_dir)
    candidates = read_candidates(spark, data_dir)
    return addon.run(lines, candidates, resolve_output_dir(spark, output_dir))


def addon_report_leak_free(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the add-on job with the held-out add-on excluded from features, as at serving time."""
    lines = read_lines(spark, data_dir)
    candidates = read_candidates(spark, data_dir)
    return addon.run(
        lines, candidates, resolve_output_dir(spark, output_dir), leak_free=True
    )


def addon_logistic_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and store a scaler and a converged logistic model for every add-on."""
    models = addon.train(read_holdout(spark, data_dir))
    return store(models, f"{resolve_output_dir(spark, output_dir)}/models").drop(
        "train_rate"
    )


def addon_top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most influential features of each add-on's model, with their direction."""
    return logistic.largest_weights(addon.train(read_holdout(spark, data_dir)))


def addon_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three add-ons by predicted probability for each test basket."""
    holdout = read_holdout(spark, data_dir)
    return addon.recommend(
        addon.train(holdout), holdout.test_baskets, holdout.candidates
    )


def addon_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three recommendations for one test basket with no add-ons, as a spot check."""
    holdout = read_holdout(spark, data_dir)
    basket = materialize(holdout.first_plain_basket)
    recommendations = addon.recommend(addon.train(holdout), basket, holdout.candidates)
    return with_basket_items(recommendations, basket)


def addon_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from frequent itemsets to add-ons, with confidence and lift."""
    return mine_addon_rules(
        read_lines(spark, data_dir), read_candidates(spark, data_dir)
    )
