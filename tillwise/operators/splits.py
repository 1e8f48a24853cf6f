"""Deterministic train/test splits that are independent of row order and partitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.draws import (
    SEED,
    TEST_PERCENT,
    draw,
    sampling_hash,
    is_test,
    split_label,
)
from tillwise.operators.ordering import (
    BUCKET_COLUMN,
    get_bucket_count,
    with_running_totals,
)
from tillwise.sizing import broadcast_if_small
from tillwise.workspace import materialize


def with_split(
    df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``split`` from a per-basket hash, so assignments stay stable as the data grows."""
    return df.withColumn("split", split_label(is_test(test_percent, seed)))


def with_exact_split(
    baskets: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``draw_no`` and a ``split`` with exactly ``test_percent`` of rows in test, rounded up."""
    numbered = _running_counts_in_random_order(baskets, [], {"draw_no": F.lit(1)}, seed)
    n_test = _test_size(F.col("draw_no_total"), test_percent)
    split = split_label(F.col("draw_no") <= n_test).alias("split")
    return numbered.select(*baskets.columns, "draw_no", split)


def with_stratified_split(
    labelled: DataFrame,
    group_cols: Sequence[str] = (),
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add an exact-size ``split``, stratified by ``label`` within each group."""
    label = F.col("label")
    numbered = _running_counts_in_random_order(
        labelled, group_cols, {"ones": label, "zeros": 1 - label}, seed
    )
    n_rows = F.col("ones_total") + F.col("zeros_total")
    n_test = _test_size(n_rows, test_percent)
    # Number of positives in the test set, rounded half up. The product can overflow a bigint.
    n_test_positive = _floor_div(
        n_test.cast("decimal(38,0)") * F.col("ones_total") * 2 + n_rows, n_rows * 2
    )
    in_test_set = F.when(label == 1, F.col("ones") <= n_test_positive).otherwise(
        F.col("zeros") <= n_test - n_test_positive
    )
    return numbered.select(*labelled.columns, split_label(in_test_set).alias("split"))


def with_stratified_cutoffs(
    labelled: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Apply the default :func:`with_stratified_split`, optimized for wide rows in few groups.

    Only the ids are sorted. Each row is then compared with the highest test sort key in its
    stratum, which avoids shuffling the wide rows. The input is read twice, and a basket may occur
    at most once per group.
    """
    strata = [*group_cols, "label"]
    sort_key = F.struct(draw().alias("draw"), "basket_id")
    test_ids = filter_test(
        with_stratified_split(labelled.select(*strata, "basket_id"), group_cols)
    )
    cutoffs = broadcast_if_small(
        test_ids.groupBy(strata).agg(F.max(sort_key).alias("_cutoff"))
    )
    split = split_label(sort_key <= F.col("_cutoff")).alias("split")
    return labelled.join(cutoffs, strata, "left").select(*labelled.columns, split)


def filter_train(df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return df.filter(F.col("split") == "train")


def filter_test(df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return df.filter(F.col("split") == "test")


def label_balance(labelled: DataFrame) -> DataFrame:
    """Compute class counts and the positive rate for the scopes ``all``, ``train`` and ``test``."""

    def count_labels(scope: str, in_scope: Column) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"),
            F.count_if(in_scope).alias("n_rows"),
            F.count_if(in_scope & (F.col("label") == 1)).alias("n_positive"),
            F.count_if(in_scope & (F.col("label") == 0)).alias("n_negative"),
        )

    split_counts = (
        count_labels(name, F.col("split") == name) for name in ("train", "test")
    )
    scope_counts = labelled.agg(
        F.array(count_labels("all", F.lit(True)), *split_counts).alias("scopes")
    )
    return scope_counts.select(F.inline("scopes")).withColumn(
        "positive_rate", F.try_divide("n_positive", "n_rows")
    )


def _running_counts_in_random_order(
    baskets: DataFrame,
    group_cols: Sequence[str],
    counters: Mapping[str, Column],
    seed: int,
) -> DataFrame:
    # The hash is uniform, so equal-width ranges give balanced buckets without sampling.
    bucket = F.shiftright(sampling_hash(seed) * get_bucket_count(baskets), 32)
    bucketed = materialize(baskets.withColumn(BUCKET_COLUMN, bucket))
    return with_running_totals(
        bucketed, group_cols, [draw(seed), "basket_id"], counters
    )


def _test_size(n_rows: Column, test_percent: int) -> Column:
    return _floor_div(n_rows * test_percent + 99, F.lit(100))


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
