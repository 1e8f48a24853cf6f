"""Naive Bayes with every product as a candidate.

The model is the same as :mod:`tillwise.models.naive_bayes`, but one row per basket and product
would multiply the data by the menu size. Training therefore uses feature co-occurrence counts,
and scoring keeps only each basket's top-k suggestions.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.items import string_array_literal
from tillwise.models import naive_bayes
from tillwise.models.blocks import Block, map_blocks
from tillwise.operators.baskets import filter_nonempty_baskets
from tillwise.operators.cooccurrence import pair_counts
from tillwise.operators.datasets import build_inference_examples
from tillwise.operators.features import (
    FEATURES_WITHOUT_HOUR,
    INTERCEPT,
    ITEM_PREFIX,
    explode_active_features,
)
from tillwise.operators.ranking import SCORE_DECIMALS, ranking_order, top_k
from tillwise.sizing import create_small_dataframe
from tillwise.workspace import materialize

# The menu is scored in chunks of products; this caps the weights serialised with each task.
PANEL_WEIGHTS = 1 << 20


def fit(baskets: DataFrame, menu: Sequence[str]) -> DataFrame:
    """Fit a model for every product in ``menu``, which must list all items in ``baskets``."""
    baskets = filter_nonempty_baskets(baskets)
    active_features = (F.when(F.col(name) > 0, name) for name in FEATURES_WITHOUT_HOUR)
    item_features = F.transform(
        "item_names", lambda item: F.concat(F.lit(ITEM_PREFIX), item)
    )
    pairs_df = pair_counts(
        baskets, F.concat(F.array_compact(F.array(*active_features)), item_features)
    )
    zero_count_rows = [(None, name, 0) for name in FEATURES_WITHOUT_HOUR]
    pairs_df = pairs_df.union(
        create_small_dataframe(
            baskets.sparkSession, zero_count_rows, pairs_df.schema.toDDL()
        )
    )

    # Count each basket as a negative for all products, then as a positive instead for its own.
    is_total = F.col("first").isNull()
    product = F.substr("first", F.lit(len(ITEM_PREFIX) + 1))
    counts_df = pairs_df.filter(
        is_total | F.col("first").startswith(ITEM_PREFIX)
    ).select(
        F.explode(
            F.when(is_total, string_array_literal(menu)).otherwise(F.array(product))
        ).alias("candidate"),
        F.col("second").alias("feature"),
        F.when(is_total, F.col("n")).otherwise(-F.col("n")).alias("on0"),
        F.when(is_total, 0).otherwise(F.col("n")).alias("on1"),
    )
    # A single-product basket is not a valid example for that product, so subtract its counts.
    single_product_df = baskets.filter("distinct_products = 1").withColumn(
        "candidate", F.get("item_names", 0)
    )
    corrections_df = explode_active_features(
        single_product_df, ["candidate"], FEATURES_WITHOUT_HOUR
    ).withColumns({"on0": F.lit(0), "on1": F.lit(-1)})
    adjusted_df = counts_df.unionByName(corrections_df).filter(
        f"feature != '{ITEM_PREFIX}' || candidate"
    )
    return naive_bayes.from_counts(naive_bayes.sum_counts(adjusted_df))


def suggest(
    model: DataFrame, baskets: DataFrame, prices: DataFrame, menu: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` products by expected value that are not already in each basket.

    Ties are broken by menu order. Each chunk of the menu takes one pass over the baskets, and its
    top ``k`` are merged into the running top ``k``.
    """
    examples = materialize(build_inference_examples(baskets, []))
    top_df = None
    chunk_size = max(PANEL_WEIGHTS // (len(menu) + len(FEATURES_WITHOUT_HOUR)), 1)
    for start in range(0, max(len(menu), 1), chunk_size):
        # Put the chunk first so that a product's feature index equals its index in the chunk.
        chunk, items = menu[start : start + chunk_size], [*menu[start:], *menu[:start]]
        features = [*(ITEM_PREFIX + item for item in items), *FEATURES_WITHOUT_HOUR]
        in_chunk = partial(F.array_contains, string_array_literal(chunk))
        price_by_item = dict(prices.filter(in_chunk(F.col("item"))).dropna().collect())
        price = np.array([price_by_item.get(item, 1.0) for item in chunk])
        weights = _build_weight_matrix(
            model.filter(in_chunk(F.col("candidate"))), features, chunk
        )

        rank_fn = partial(_select_top_products, weights, price, chunk, k)
        output_schema = "rank int, candidate string, p double, score double"
        chunk_top_df = map_blocks(
            examples, ["basket_id"], features, rank_fn, output_schema
        )
        chunk_top_df = chunk_top_df.withColumn("label", F.lit(0))
        top_df = (
            chunk_top_df
            if top_df is None
            else materialize(top_k(top_df.union(chunk_top_df), ranking_order(menu), k))
        )
    return top_df.drop("label")


def _build_weight_matrix(
    model: DataFrame, features: Sequence[str], menu: Sequence[str]
) -> np.ndarray:
    """Build a weight matrix with a row per feature, an intercept row and a column per product."""
    weights = naive_bayes.weights(model).toArrow()
    row_indices = pc.index_in(weights["feature"], pa.array([*features, INTERCEPT]))
    col_indices = pc.index_in(weights["candidate"], pa.array(menu, pa.utf8()))
    matrix = np.zeros((len(features) + 1, len(menu)))
    matrix[-1] = -np.inf
    matrix[row_indices.to_numpy(), col_indices.to_numpy()] = weights["weight"]
    return matrix


def _select_top_products(
    weights: np.ndarray, price: np.ndarray, menu: Sequence[str], k: int, block: Block
) -> Iterator[tuple[np.ndarray, dict]]:
    feature_indices, matrix = block.design()
    feature_indices = feature_indices[:-1]
    is_active = matrix[:, :-1] > 0
    with np.errstate(over="ignore"):
        p = 1 / (1 + np.exp(-(is_active @ weights[feature_indices] + weights[-1])))
    scores = np.rint(p * price * 10.0**SCORE_DECIMALS)
    in_basket_rows, in_basket_cols = np.nonzero(
        is_active & (feature_indices < len(menu))
    )
    scores[in_basket_rows, feature_indices[in_basket_cols]] = -np.inf
    for rank in range(1, min(k, len(menu)) + 1):
        rows = np.flatnonzero(scores.max(axis=1) > -np.inf)
        top_indices = scores.argmax(axis=1)[rows]
        scores[rows, top_indices] = -np.inf
        yield rows, {
            "rank": np.full(len(rows), rank, np.int32),
            "candidate": pa.array(menu).take(top_indices),
            "p": p[rows, top_indices],
            "score": p[rows, top_indices] * price[top_indices],
        }
