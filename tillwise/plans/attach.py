"""Attach prediction: whether a basket containing the anchor item also contains the target item."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.items import string_array_literal
from tillwise.functions.numeric import log_loss
from tillwise.models import descent, logistic, majority, newton
from tillwise.models.training import training_set
from tillwise.operators import metrics
from tillwise.operators.baskets import assemble_baskets, filter_basket_lines
from tillwise.operators.datasets import (
    build_attach_examples,
    label_and_mask_item,
    build_pair_cohorts,
)
from tillwise.operators.features import fit_scalers, standardize
from tillwise.operators.lines import filter_cohort_lines, keep_items
from tillwise.operators.splits import (
    filter_test,
    label_balance,
    filter_train,
    with_stratified_cutoffs,
    with_stratified_split,
)
from tillwise.plans.settings import Settings
from tillwise.session import run_concurrently
from tillwise.sizing import create_small_dataframe
from tillwise.sources.stored import store, store_all
from tillwise.workspace import materialize

PENALTIES = (1, 10, 100, 1000, 10_000)


def split_cohort(
    lines: DataFrame, anchor: str, target: str, settings: Settings = Settings()
) -> DataFrame:
    """Assign ``label`` and ``split`` to the anchor's baskets, using only anchor and target lines."""
    item = F.col("item")
    baskets = (
        filter_basket_lines(keep_items(lines, [anchor, target]))
        .groupBy("basket_id")
        .agg(
            F.bool_or(item == anchor).alias("held"),
            F.bool_or(item == target).cast("int").alias("label"),
        )
    )
    cohort = baskets.filter("held").drop("held")
    return with_stratified_split(
        cohort, test_percent=settings.test_percent, seed=settings.seed
    )


@dataclass(frozen=True)
class AttachStudy:
    """Examples, stratified split and model fitting for one anchor/target pair."""

    lines: DataFrame
    anchor: str
    target: str
    leak_free: bool = False
    settings: Settings = Settings()

    @property
    def examples(self) -> DataFrame:
        baskets = assemble_baskets(filter_cohort_lines(self.lines, self.anchor))
        return build_attach_examples(baskets, self.anchor, self.target, self.leak_free)

    @cached_property
    def split(self) -> DataFrame:
        """The examples with their train/test assignment, materialized once."""
        assignments = split_cohort(
            self.lines, self.anchor, self.target, self.settings
        ).drop("label")
        return materialize(self.examples.join(assignments.hint("merge"), "basket_id"))

    @property
    def train(self) -> DataFrame:
        return filter_train(self.split)

    @property
    def test(self) -> DataFrame:
        return filter_test(self.split)

    def standardize_test(self, output_dir: str) -> DataFrame:
        """Save ``scalers`` and ``scaled_train``, then standardize the test set with those scalers."""
        scalers = store(fit_scalers(self.train), f"{output_dir}/scalers")
        store(standardize(self.train, scalers), f"{output_dir}/scaled_train")
        return standardize(self.test, scalers)

    def fit_both(
        self, with_losses: bool = False
    ) -> tuple[descent.DescentResult, DataFrame]:
        """Fit by gradient descent and Newton's method concurrently, on one cached training set."""
        descent_params = (
            self.settings.steps,
            self.settings.learning_rate,
            self.settings.descent_l2,
        )
        with training_set(self.train) as training_data:
            descent_result, converged_model = run_concurrently(
                lambda: descent.fit(
                    training_data, self.target, *descent_params, with_losses
                ),
                lambda: newton.fit(training_data, self.settings.l2),
            )
        return descent_result, converged_model

    def predictions(self, **models: DataFrame) -> DataFrame:
        """Compute ``p`` and ``prediction`` for every test basket and named ``model`` in one pass.

        Returns no rows if the training set is empty.
        """
        named_models = (
            model.withColumn("candidate", F.lit(name)) for name, model in models.items()
        )
        test_df = self.test.limit(0) if self.train.isEmpty() else self.test
        examples = test_df.withColumn("candidates", string_array_literal(models))
        scored = logistic.score(
            reduce(DataFrame.unionByName, named_models), examples, list(models)
        )
        return metrics.with_prediction(scored.withColumnRenamed("candidate", "model"))


def run(
    lines: DataFrame,
    anchor: str,
    target: str,
    output_dir: str,
    leak_free: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit both logistic models, save them with their diagnostics, and return the ``report``.

    The report compares them with the majority-class baseline on the test set.
    """
    study = AttachStudy(lines, anchor, target, leak_free, settings)
    descent_result, converged_model = study.fit_both(with_losses=True)
    predictions = materialize(
        study.predictions(
            gradient_descent=descent_result.model, converged=converged_model
        )
    )
    results = {
        "report": _compare_models(study, predictions),
        "class_balance": label_balance(study.split),
        "gradient_descent_model": descent_result.model,
        "converged_model": converged_model,
        "loss_curve": descent_result.losses,
        "roc_points": metrics.roc_points(predictions, ["model"]),
        "confusion": metrics.confusion_counts(predictions, ["model"]),
        "influential_weights": logistic.explain(descent_result.model),
    }
    return store_all(results, output_dir)["report"]


def sweep_l2_penalty(
    lines: DataFrame, anchor: str, target: str, penalties: Sequence[int] = PENALTIES
) -> DataFrame:
    """Compute train loss, test loss and test AUC per L2 penalty, using leak-free features.

    Models for all penalties are fitted in the same passes over a single copy of the data.
    """
    penalties_by_name = {str(penalty): penalty for penalty in penalties}
    study = AttachStudy(lines, anchor, target, leak_free=True)
    examples = study.split.withColumn(
        "candidates", string_array_literal(penalties_by_name)
    )
    model = newton.fit(filter_train(examples), penalties_by_name)
    scored = materialize(
        logistic.score(model, examples, list(penalties_by_name), ["basket_id", "split"])
    )

    loss = log_loss(F.col("label"), F.col("p"))
    losses = scored.groupBy("candidate").agg(
        F.avg(F.when(F.col("split") == "train", loss)).alias("train_loss"),
        F.avg(F.when(F.col("split") == "test", loss)).alias("test_loss"),
    )
    test_auc = metrics.roc_auc(filter_test(scored), ["candidate"])
    return (
        losses.dropna(subset="train_loss")
        .join(test_auc, "candidate", "left")
        .select(
            F.col("candidate").cast("int").alias("l2"),
            "train_loss",
            "test_loss",
            "roc_auc",
        )
    )


def evaluate_pairs(lines: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute split sizes and test AUC per (anchor, target) pair, with and without label leakage.

    Baskets are assembled once, and the models for all pairs are fitted in the same passes.
    """
    pairs = [(anchor, target) for anchor, target in pairs if anchor != target]
    baskets = assemble_baskets(
        filter_cohort_lines(lines, *(anchor for anchor, _ in pairs))
    )
    cohorts = build_pair_cohorts(materialize(baskets.drop("ts", "ts_line_no")), pairs)
    split = with_stratified_cutoffs(cohorts, ["pair"])
    variants = {
        f"{pair_index} {leak_free}": (pair_index, *pair, leak_free)
        for pair_index, pair in enumerate(pairs)
        for leak_free in (False, True)
    }

    def build_examples(leak_free: bool) -> DataFrame:
        variant_name = F.concat_ws(" ", "pair", F.lit(str(leak_free)))
        return label_and_mask_item(split, "target_item", leak_free).withColumn(
            "candidates", F.array(variant_name)
        )

    examples = build_examples(False).unionByName(build_examples(True))
    models = newton.fit(filter_train(examples))
    scored = logistic.score(models, filter_test(examples), list(variants))
    split_sizes = split.groupBy("pair").agg(
        F.expr("count_if(split = 'train') AS n_train"),
        F.expr("count_if(split = 'test') AS n_test"),
        F.expr("count_if(split = 'test' AND label = 1) AS n_test_positive"),
    )
    variants_df = create_small_dataframe(
        lines.sparkSession,
        ((name, *variant) for name, variant in variants.items()),
        "candidate string, pair int, anchor_item string, target_item string, leak_free boolean",
    )
    return (
        variants_df.join(split_sizes, "pair", "left")
        .fillna(0)
        .join(metrics.roc_auc(scored, ["candidate"]), "candidate", "left")
        .select(
            "anchor_item",
            "target_item",
            "leak_free",
            *split_sizes.columns[1:],
            "roc_auc",
        )
    )


def _compare_models(study: AttachStudy, predictions: DataFrame) -> DataFrame:
    baseline = metrics.with_prediction(majority.score(study.train, study.test))
    all_predictions = predictions.unionByName(
        baseline.withColumn("model", F.lit("majority"))
    )
    return (
        metrics.classification_metrics(all_predictions, ["model"])
        .join(metrics.roc_auc(predictions, ["model"]), "model", "left")
        .select(
            "model",
            F.lit(study.train.count()).cast("bigint").alias("n_train"),
            F.col("n").alias("n_test"),
            "accuracy",
            "precision",
            "recall",
            "f1",
            F.when(F.col("model") == "majority", 0.5)
            .otherwise(F.col("roc_auc"))
            .alias("roc_auc"),
        )
    )
