"""Queries for naive Bayes upsell ranking and its baselines."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import naive_bayes
from tillwise.operators.hits import compute_hit_rates
from tillwise.operators.metrics import calibration_bins
from tillwise.operators.ranking import slot_exposure
from tillwise.plans import backtest, upsell
from tillwise.plans.holdout import with_basket_items
from tillwise.plans.upsell import Upseller
from tillwise.queries.datasets import read_holdout
from tillwise.sizing import create_small_dataframe
from tillwise.sources.stored import store
from tillwise.sources.tables import read_candidates, read_lines, read_table
from tillwise.workspace import materialize, resolve_output_dir


def upsell_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the upsell job and compare its hit rates with the popularity and revenue baselines."""
    lines = read_lines(spark, data_dir)
    candidates = read_candidates(spark, data_dir)
    return upsell.run(lines, candidates, resolve_output_dir(spark, output_dir))


def bayes_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a Bernoulli naive Bayes model for every add-on."""
    model = naive_bayes.fit(read_holdout(spark, data_dir).train)
    return store(model, f"{resolve_output_dir(spark, output_dir)}/model")


def bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability for every test basket and add-on."""
    holdout = read_holdout(spark, data_dir)
    scored = naive_bayes.score(
        naive_bayes.fit(holdout.train), holdout.test, holdout.candidates
    )
    return scored.select("candidate", "basket_id", "label", "p")


def bayes_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed purchase rates.

    Calibration matters because the probabilities are multiplied by prices to get expected revenue.
    """
    return calibration_bins(bayes_scores(spark, data_dir), ["candidate"])


def upsell_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three add-ons by expected revenue for each test basket."""
    holdout = read_holdout(spark, data_dir)
    return Upseller.train(holdout).suggest(holdout.test_baskets)


def example_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and suggestions for one test basket with no add-on, as a spot check."""
    holdout = read_holdout(spark, data_dir)
    basket = materialize(holdout.first_plain_basket)
    return with_basket_items(Upseller.train(holdout).suggest(basket), basket)


def upsell_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of suggestion slots and expected revenue across add-ons."""
    holdout = read_holdout(spark, data_dir)
    return slot_exposure(
        Upseller.train(holdout).suggest(holdout.test_baskets), holdout.candidates
    )


def cart_upsell(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the model and prices, then use them to write the top three suggestions per open cart."""
    output_path = resolve_output_dir(spark, output_dir)
    upseller = Upseller.train(read_holdout(spark, data_dir)).save(output_path)
    carts = read_table(spark, data_dir, "open_carts")
    return store(upseller.suggest_for_carts(carts), f"{output_path}/suggestions")


def whole_menu_upsell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three suggestions per test basket, with every product as a candidate."""
    return upsell.suggest_from_whole_menu(read_lines(spark, data_dir))


def upsell_hits_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates per held-out add-on, to identify which ones the ranking misses."""
    holdout = read_holdout(spark, data_dir)
    candidates_df = create_small_dataframe(
        spark, zip(holdout.candidates), "candidate string"
    )
    ranks = Upseller.train(holdout).trial_ranks(holdout)
    return compute_hit_rates(ranks, groups=candidates_df).drop("precision_at_k")


def upsell_hits_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates with the held-out add-on removed from all features before scoring."""
    holdout = read_holdout(spark, data_dir, leak_free=True)
    ranks = Upseller.train(holdout).trial_ranks(holdout)
    return compute_hit_rates(ranks).select("k", "trials", "hits", "hit_rate")


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's hit rates for a model trained on all earlier weeks."""
    return backtest.run(read_lines(spark, data_dir), read_candidates(spark, data_dir))


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the add-ons by units sold in training baskets."""
    ranking = read_holdout(spark, data_dir).sales_ranking
    return ranking.selectExpr("candidate", "n_lines", "popularity_rank AS rank")


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the add-ons by revenue in training baskets, excluding those with no sales."""
    ranking = read_holdout(spark, data_dir).sales_ranking.filter("n_lines > 0")
    return ranking.selectExpr("candidate", "revenue", "revenue_rank AS rank")


def baseline_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set hit rates for the popularity and revenue baselines at every k."""
    holdout = read_holdout(spark, data_dir)
    return holdout.baselines(range(1, len(holdout.candidates) + 1))
