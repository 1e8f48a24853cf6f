"""Queries that rank and evaluate the probabilities logged by external models."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import metrics, score_log
from tillwise.sources.tables import read_candidates, read_lines, read_table

CANDIDATE_GROUP_KEYS = ("scorer", "candidate")


def outside_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top three add-ons per basket, by probability and by expected revenue."""
    return score_log.logged_suggestions(
        *_read_inputs(spark, data_dir), read_candidates(spark, data_dir)
    )


def outside_hit_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's leave-one-out hit rate and precision at each k."""
    hit_rates = score_log.logged_hit_rates(
        *_read_inputs(spark, data_dir), read_candidates(spark, data_dir)
    )
    return hit_rates.drop("mean_rank")


def outside_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and add-on, using actual purchases as labels."""
    return metrics.confusion_counts(
        _read_labelled_predictions(spark, data_dir), CANDIDATE_GROUP_KEYS
    )


def outside_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per model and add-on."""
    return metrics.classification_metrics(
        _read_labelled_predictions(spark, data_dir), CANDIDATE_GROUP_KEYS
    )


def outside_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve over all its scores."""
    return metrics.roc_points(_read_labelled_predictions(spark, data_dir), ["scorer"])


def outside_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and add-on."""
    return metrics.roc_auc(
        _read_labelled_predictions(spark, data_dir), CANDIDATE_GROUP_KEYS
    )


def outside_roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's overall ROC AUC without sorting its scores."""
    return metrics.estimate_roc_auc(
        _read_labelled_predictions(spark, data_dir), ["scorer"]
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "outside_scores"), read_lines(spark, data_dir)


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_prediction(
        score_log.build_labelled_scores(*_read_inputs(spark, data_dir))
    )
