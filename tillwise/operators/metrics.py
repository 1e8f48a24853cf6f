"""Classification metrics. Inputs have a ``label``, a probability ``p`` and any ``group_cols``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numeric import quantize_score, double_array_literal, safe_divide
from tillwise.operators.ordering import (
    with_running_totals,
    with_descending_buckets,
    with_lead,
)
from tillwise.workspace import materialize

# Each class is summarized by 500 quantiles with a relative rank error of at most 1/10,000, which
# bounds the error of the estimated AUC at 0.0022.
AUC_QUANTILES = 500
AUC_ACCURACY = 10_000

# The cells of a confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def with_prediction(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a binary ``prediction`` that is 1 where ``p`` is at or above the threshold."""
    return scored.withColumn("prediction", (F.col("p") >= threshold).cast("int"))


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return four ``(label, prediction, n)`` rows per group, including zero counts."""
    cells = (
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(name).alias("n"),
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    return _count_confusion_cells(predictions, group_cols).select(
        *group_cols, F.inline(F.array(*cells))
    )


def classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, accuracy, precision, recall and F1; a zero denominator yields 0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    n = tn + fp + fn + tp
    return _count_confusion_cells(predictions, group_cols).select(
        *group_cols,
        n.alias("n"),
        safe_divide(tp + tn, n).alias("accuracy"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, tp + fn).alias("recall"),
        safe_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def roc_points(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve, from the origin (``point_no`` 0) through every distinct score.

    Points with equal incoming and outgoing steps are collinear with their neighbors and are dropped.
    """
    score_desc = F.desc("p")
    step = F.struct("negatives", "positives")
    points = with_lead(
        _cumulative_counts(scored, group_cols),
        group_cols,
        -F.col("p"),
        step,
        "next_step",
    )
    is_first = F.expr("fp + tp = negatives + positives")
    vertices = materialize(
        points.filter(is_first | ~step.eqNullSafe(F.col("next_step")))
    )
    numbered = with_running_totals(
        vertices, group_cols, [score_desc], {"point_no": F.lit(1)}
    )

    point = F.struct("point_no", F.col("p").alias("threshold"), "fp", "tp")
    origin = F.expr(
        "struct(0L AS point_no, double(NULL) AS threshold, 0L AS fp, 0L AS tp)"
    )
    curve = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return numbered.select(*group_cols, "fp_total", "tp_total", F.inline(curve)).select(
        *group_cols,
        "point_no",
        "threshold",
        "fp",
        "tp",
        F.try_divide("fp", "fp_total").alias("fpr"),
        F.try_divide("tp", "tp_total").alias("tpr"),
    )


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC, counting tied positive-negative pairs as half.

    Returns ``n_positive``, ``n_negative`` and ``roc_auc``, which is null if a class is missing.
    """
    return (
        _cumulative_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(F.sum("positives")).alias("n_positive"),
            F.zeroifnull(F.sum("negatives")).alias("n_negative"),
            _auc_expr().alias("roc_auc"),
        )
    )


def estimate_roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``approx_auc`` from per-class quantile sketches to avoid shuffling or sorting scores."""
    quantile_levels = double_array_literal(
        (i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)
    )
    sketches = scored.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n"),
        F.percentile_approx("p", quantile_levels, AUC_ACCURACY).alias("quantiles"),
    )
    quantiles = sketches.select(
        *group_cols, "label", "n", F.explode("quantiles").alias("p")
    )
    score_counts = quantiles.groupBy(*group_cols, "p").agg(
        *_class_counts(),
        F.expr("max(n * label)").alias("n_positive"),
        F.expr("max(n * (1 - label))").alias("n_negative"),
    )
    tp = F.sum("positives").over(Window.partitionBy(*group_cols).orderBy(F.desc("p")))
    return (
        score_counts.withColumn("tp", tp)
        .groupBy(*group_cols)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            _auc_expr().alias("approx_auc"),
        )
    )


def calibration_bins(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the mean probability and observed purchase rate in ten equal-width probability bins."""
    bin_index = F.least(F.floor(quantize_score(F.col("p"), 12) / 1e11), F.lit(9)).cast(
        "int"
    )
    return scored.groupBy(*group_cols, bin_index.alias("band")).agg(
        F.count("*").alias("n"),
        F.sum("label").alias("n_positive"),
        F.avg("p").alias("mean_p"),
        F.avg("label").alias("observed_rate"),
    )


def _count_confusion_cells(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    counts = (
        F.expr(f"count_if(label = {label} AND prediction = {prediction})").alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    return predictions.groupBy(*group_cols).agg(*counts)


def _class_counts() -> tuple[Column, Column]:
    return F.sum(1 - F.col("label")).alias("negatives"), F.sum("label").alias(
        "positives"
    )


def _cumulative_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the negatives and positives at or above each distinct score."""
    score_counts = materialize(scored.groupBy(*group_cols, "p").agg(*_class_counts()))
    measures = {"fp": F.col("negatives"), "tp": F.col("positives")}
    return with_running_totals(
        with_descending_buckets(score_counts, "p"), group_cols, [F.desc("p")], measures
    )


def _auc_expr() -> Column:
    u_statistic = F.expr("sum(negatives * (tp - positives / 2))")
    return F.try_divide(u_statistic, F.expr("double(sum(positives)) * sum(negatives)"))
