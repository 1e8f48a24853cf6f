"""Item co-occurrence counts across baskets.

Pairs are never enumerated per basket. Each task multiplies its baskets' indicator matrix by its
transpose, and only the resulting counts are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.baskets import build_item_sets, filter_nonempty_baskets

# Batches with more distinct names than this are split in half to keep their matrices small.
MAX_MATRIX_WIDTH = 512


def pair_counts(rows: DataFrame, names: Column) -> DataFrame:
    """Return ``(first, second, n)``, where ``n`` counts the rows whose ``names`` contain both.

    Pairs appear in both orders. Null is treated as a member of every set, so ``(name, null)``
    counts the rows with that name and ``(null, null)`` counts all rows.
    """
    itemsets_df = rows.select(F.array_append(names, None).alias("names"))
    partials_df = itemsets_df.mapInArrow(
        _count_pairs, "first string, second string, n bigint"
    )
    return partials_df.groupBy("first", "second").agg(F.sum("n").alias("n"))


def attach_rates(lines: DataFrame) -> DataFrame:
    """Compute the attach rate and lift for every ordered pair of co-occurring items."""
    pairs_df = pair_counts(
        filter_nonempty_baskets(build_item_sets(lines)), F.col("item_names")
    )

    def marginal_count(value_col: str, partition_col: str, null_col: str) -> Column:
        return F.max(F.when(F.col(null_col).isNull(), F.col(value_col))).over(
            Window.partitionBy(partition_col)
        )

    counts_df = pairs_df.withColumn(
        "n_anchor", marginal_count("n", "first", "second")
    ).withColumns(
        {
            "n_target": marginal_count("n", "second", "first"),
            "n_all": marginal_count("n_anchor", "second", "first"),
        }
    )
    return counts_df.filter("first != second").selectExpr(
        "first AS anchor_item",
        "second AS target_item",
        "n_anchor",
        "n_target",
        "n AS n_both",
        "n / n_anchor AS attach_rate",
        "double(n) * n_all / (double(n_anchor) * n_target) AS lift",
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _products(batch["names"])


def _products(itemsets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    encoded = pc.dictionary_encode(itemsets.flatten(), null_encoding="encode")
    names = encoded.dictionary
    if len(names) > MAX_MATRIX_WIDTH and len(itemsets) > 1:
        yield from _products(itemsets[: len(itemsets) // 2])
        yield from _products(itemsets[len(itemsets) // 2 :])
        return
    indicators = np.zeros((len(itemsets), len(names)))
    row_indices = np.repeat(
        np.arange(len(itemsets)), itemsets.value_lengths().to_numpy()
    )
    indicators[row_indices, encoded.indices.to_numpy()] = 1
    counts = (indicators.T @ indicators).astype(np.int64)
    first, second = np.nonzero(counts)
    yield pa.record_batch(
        {
            "first": names.take(first),
            "second": names.take(second),
            "n": counts[first, second],
        }
    )
