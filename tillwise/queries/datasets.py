"""Queries that build train/test splits, labelled datasets and features from baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.items import candidates_not_in_basket
from tillwise.operators import datasets, features, splits
from tillwise.operators.baskets import (
    assemble_baskets,
    filter_basket_lines,
    build_item_sets,
    filter_nonempty_baskets,
)
from tillwise.plans.holdout import Holdout
from tillwise.sizing import broadcast_if_small
from tillwise.sources.tables import read_candidates, read_lines, read_table


def read_holdout(
    spark: SparkSession, data_dir: str, leak_free: bool = False
) -> Holdout:
    """Build a train/test holdout from the receipts and add-on candidates in ``data_dir``."""
    return Holdout.of(
        read_lines(spark, data_dir), read_candidates(spark, data_dir), leak_free
    )


def basket_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split baskets 80/20 into train and test, with assignments stable as data is added."""
    line_counts = (
        filter_basket_lines(read_lines(spark, data_dir)).groupBy("basket_id").count()
    )
    return splits.with_split(line_counts).select(
        "basket_id", "split", F.col("count").alias("n_lines")
    )


def basket_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split baskets so that the test set contains exactly 20% of them, rounded up."""
    basket_ids = (
        filter_basket_lines(read_lines(spark, data_dir)).select("basket_id").distinct()
    )
    return splits.with_exact_split(basket_ids)


def candidate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled dataset per add-on, excluding that add-on from the item counts."""
    return _build_candidate_datasets(spark, data_dir, leak_free=False)


def candidate_datasets_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each add-on's dataset, also excluding it from basket totals to avoid label leakage."""
    return _build_candidate_datasets(spark, data_dir, leak_free=True)


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage as the correlation between basket totals and each add-on's label."""
    baskets = assemble_baskets(read_lines(spark, data_dir))
    return datasets.compute_leakage_correlations(
        baskets, read_candidates(spark, data_dir)
    )


def eligible_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add-ons that each non-empty basket does not already contain."""
    baskets = filter_nonempty_baskets(build_item_sets(read_lines(spark, data_dir)))
    candidate_col = F.explode(
        candidates_not_in_basket(read_candidates(spark, data_dir))
    ).alias("candidate")
    candidate_positions = broadcast_if_small(
        read_table(spark, data_dir, "addon_candidates")
    )
    eligible = baskets.select("basket_id", candidate_col).join(
        candidate_positions, "candidate"
    )
    return eligible.select("basket_id", "candidate", "list_pos")


def holdout_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out trials used to evaluate rankings."""
    holdout = read_holdout(spark, data_dir)
    return datasets.describe_trials(holdout.test_baskets, holdout.candidates)


def binary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's active binary features, as used by the Bernoulli model."""
    baskets = filter_nonempty_baskets(assemble_baskets(read_lines(spark, data_dir)))
    return features.explode_active_features(baskets, ["basket_id"])


def candidate_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit standardisation parameters per add-on and feature, using training rows only."""
    train = read_holdout(spark, data_dir).train
    return features.fit_scalers(train, features.FEATURES_WITHOUT_HOUR)


def aligned_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the test baskets' item counts with each add-on's training vocabulary."""
    holdout = read_holdout(spark, data_dir)
    aligned = features.align_counts(holdout.train, holdout.test)
    return aligned.select("candidate", "basket_id", "label", "counts", "dropped_lines")


def _build_candidate_datasets(
    spark: SparkSession, data_dir: str, leak_free: bool
) -> DataFrame:
    baskets = splits.with_split(assemble_baskets(read_lines(spark, data_dir)))
    examples = datasets.build_candidate_examples(
        baskets, read_candidates(spark, data_dir), leak_free
    )
    base_columns = ["candidate", "basket_id", "split", "label"]
    candidate_rows = datasets.explode_candidates(examples)
    return candidate_rows.select(
        *base_columns, "item_names", "item_counts", *features.BASKET_FEATURES
    )
