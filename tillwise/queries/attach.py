"""Attach prediction queries: whether a basket with the anchor dish also contains the target dip."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import descent, logistic, majority, newton
from tillwise.operators import metrics, splits
from tillwise.operators.features import BASKET_FEATURES
from tillwise.plans import attach
from tillwise.queries import ANCHOR, TARGET
from tillwise.sources.tables import read_attach_pairs, read_lines
from tillwise.workspace import materialize, resolve_output_dir


def attach_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the attach job, comparing two logistic models with the majority-class baseline."""
    return attach.run(
        read_lines(spark, data_dir),
        ANCHOR,
        TARGET,
        resolve_output_dir(spark, output_dir),
    )


def attach_report_leak_free(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the attach job with the target excluded from basket totals to prevent label leakage."""
    folder = resolve_output_dir(spark, output_dir)
    return attach.run(
        read_lines(spark, data_dir), ANCHOR, TARGET, folder, leak_free=True
    )


def attach_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled baskets containing the anchor, with the target's item count excluded."""
    examples = _build_study(spark, data_dir).examples
    return examples.select(
        "basket_id", "label", "item_names", "item_counts", *BASKET_FEATURES
    )


def attach_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified 80/20 train/test split of the baskets containing the anchor."""
    return attach.split_cohort(read_lines(spark, data_dir), ANCHOR, TARGET)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket counts per label and the attach rate, overall and per split."""
    return splits.label_balance(attach_split(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training set's majority class for every test basket."""
    cohort = materialize(attach_split(spark, data_dir))
    scored = majority.score(splits.filter_train(cohort), splits.filter_test(cohort))
    return metrics.with_prediction(scored).withColumnRenamed("p", "train_rate")


def attach_scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the test features using the stored training means and scales."""
    scaled = _build_study(spark, data_dir).standardize_test(
        resolve_output_dir(spark, output_dir)
    )
    return scaled.drop("candidate")


def attach_gd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after 1,000 steps of full-batch gradient descent."""
    return descent.fit(_build_study(spark, data_dir).train, TARGET).model.select(
        "feature", "weight"
    )


def attach_gd_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss after each step of full-batch gradient descent."""
    return descent.fit(
        _build_study(spark, data_dir).train, TARGET, with_losses=True
    ).losses


def attach_gd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gradient-descent model's probability and predicted class for each test basket."""
    study = _build_study(spark, data_dir)
    return study.predictions(stepped=descent.fit(study.train, TARGET).model).drop(
        "model"
    )


def attach_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gradient-descent model's confusion matrix on the test baskets."""
    return metrics.confusion_counts(attach_gd_scores(spark, data_dir))


def attach_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that most increase and decrease the target's predicted probability."""
    model = descent.fit(_build_study(spark, data_dir).train, TARGET).model
    return logistic.explain(model).drop("candidate")


def attach_minibatch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after 100 epochs over ten mini-batches."""
    batches = descent.assign_mini_batches(_build_study(spark, data_dir).train, 10)
    return descent.fit(batches, TARGET, epochs=100).model.select("feature", "weight")


def attach_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of the L2-regularized model at convergence."""
    return newton.fit(_build_study(spark, data_dir).train).select("feature", "weight")


def attach_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC points of the gradient-descent and converged models on the test baskets."""
    study = _build_study(spark, data_dir)
    gd_result, converged_model = study.fit_both()
    predictions = study.predictions(
        gradient_descent=gd_result.model, converged=converged_model
    )
    return metrics.roc_points(predictions, ["model"])


def attach_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss and AUC for a range of L2 penalties, using features without label leakage."""
    return attach.sweep_l2_penalty(read_lines(spark, data_dir), ANCHOR, TARGET)


def attach_pair_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a model for each listed anchor/target pair, using features without label leakage."""
    return attach.evaluate_pairs(
        read_lines(spark, data_dir), read_attach_pairs(spark, data_dir)
    )


def _build_study(spark: SparkSession, data_dir: str) -> attach.AttachStudy:
    return attach.AttachStudy(read_lines(spark, data_dir), ANCHOR, TARGET)
