"""Model feature naming, layout and standardisation.

A basket's features are its basket columns, under their own names, and one line count per item,
named ``item:<name>`` so that an item called ``hour`` cannot collide with the calendar hour.
Counts are stored sparsely; absent items are treated as implicit zeros.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.items import string_array_literal
from tillwise.operators.datasets import explode_candidates
from tillwise.sizing import broadcast_if_small, collect_bounded, repartition_for_fanout

BASKET_FEATURES = (
    "cart_size",
    "distinct_products",
    "total_value",
    "day_of_week",
    "hour",
    "is_weekend",
)
FEATURES_WITHOUT_HOUR = tuple(name for name in BASKET_FEATURES if name != "hour")
ITEM_PREFIX = "item:"
INTERCEPT = "intercept"

# Layouts with one position per item keep the vocabulary in memory, so its size is capped.
MAX_VOCABULARY = 1_000_000

# Each item's units and its 1-based position in the ``vocabulary`` column; 0 if out of vocabulary.
_INDEXED_ITEMS = """zip_with(item_names, item_counts,
    (item, units) -> struct(int(array_position(vocabulary, item)) AS place, units AS units))"""


def explode_feature_values(
    df: DataFrame,
    keep_cols: Sequence[str],
    basket_features: Sequence[str] = BASKET_FEATURES,
) -> DataFrame:
    """Unpivot basket columns and item counts to ``(feature, value)`` rows, with ``keep_cols``."""
    # Items use their index in the item arrays; basket columns use negative indices.
    indexed_features = list(enumerate(basket_features, -len(basket_features)))
    name_cases = " ".join(
        f"WHEN {index} THEN '{name}'" for index, name in indexed_features
    )
    value_cases = " ".join(
        f"WHEN {index} THEN double({name})" for index, name in indexed_features
    )
    index_sql = (
        f"explode(sequence({-len(indexed_features)}, size(item_names) - 1)) AS _place"
    )
    return df.selectExpr("*", index_sql).selectExpr(
        *keep_cols,
        f"CASE _place {name_cases} ELSE '{ITEM_PREFIX}' || item_names[_place] END AS feature",
        f"CASE _place {value_cases} ELSE double(item_counts[_place]) END AS value",
    )


def explode_active_features(
    df: DataFrame,
    keep_cols: Sequence[str],
    basket_features: Sequence[str] = BASKET_FEATURES,
) -> DataFrame:
    """Return one ``feature`` row for each feature with a value greater than zero."""
    return (
        explode_feature_values(df, keep_cols, basket_features)
        .filter("value > 0")
        .drop("value")
    )


def item_frequencies(df: DataFrame) -> Counter[str]:
    """Count the rows that contain each distinct name in ``item_names``."""
    counts_df = df.selectExpr("explode(item_names) AS item").groupBy("item").count()
    return Counter(
        dict(sorted(collect_bounded(counts_df, MAX_VOCABULARY, "distinct items")))
    )


def item_vocabulary(df: DataFrame) -> list[str]:
    """Return the distinct names in ``item_names``, sorted by code point."""
    return sorted(item_frequencies(df))


def build_count_matrix(baskets: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Build the dense count matrix, in which column ``item_<i>`` counts ``vocabulary[i]``.

    Columns are numbered because item names may differ only in case, or be empty.
    Out-of-vocabulary items are dropped.
    """
    counts_sql = f"map_from_entries(filter({_INDEXED_ITEMS}, entry -> entry.place > 0)) AS counts"
    sparse_df = baskets.withColumn(
        "vocabulary", string_array_literal(vocabulary)
    ).selectExpr("basket_id", counts_sql)
    item_cols = (
        f"coalesce(counts[{i + 1}], 0) AS item_{i}" for i in range(len(vocabulary))
    )
    return sparse_df.selectExpr("basket_id", *item_cols)


def align_counts(train_df: DataFrame, examples: DataFrame) -> DataFrame:
    """Align the item counts of ``examples`` to each candidate's training vocabulary.

    Adds ``counts``, with zeros for missing items, and ``dropped_lines``, the number of lines whose
    items are not in the candidate's training data.
    """
    train_items_df = train_df.select(
        "candidates", F.explode("item_names").alias("item")
    ).distinct()
    vocabularies_df = (
        explode_candidates(train_items_df)
        .groupBy("candidate")
        .agg(F.sort_array(F.collect_set("item")).alias("vocabulary"))
    )
    # Items and vocabulary share a sort order, so densify by zero-filling the gaps between entries.
    counts_sql = """aggregate(filter(entries, entry -> entry.place > 0), array_repeat(0L, 0),
        (done, entry) ->
            done || array_repeat(0L, entry.place - size(done) - 1) || array(entry.units),
        done -> done || array_repeat(0L, size(vocabulary) - size(done)))"""
    dropped_lines_sql = (
        "aggregate(entries, 0L, (n, entry) -> n + if(entry.place = 0, entry.units, 0))"
    )
    return (
        explode_candidates(repartition_for_fanout(examples))
        .join(broadcast_if_small(vocabularies_df), "candidate", "left")
        .withColumn("vocabulary", F.coalesce("vocabulary", string_array_literal([])))
        .withColumn("entries", F.expr(_INDEXED_ITEMS))
        .withColumns(
            {"counts": F.expr(counts_sql), "dropped_lines": F.expr(dropped_lines_sql)}
        )
        .drop("vocabulary", "entries")
    )


def fit_scalers(
    train_df: DataFrame, basket_features: Sequence[str] = BASKET_FEATURES
) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and ``scale`` for each candidate and feature.

    ``scale`` is the population standard deviation, zeros included, or 1 for a constant feature.
    Examples with the same candidates are aggregated once, and the group statistics are then pooled.
    """
    values_df = explode_feature_values(train_df, ["candidates"], basket_features)
    group_stats_df = values_df.groupBy("candidates", "feature").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("centre"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window_sql = "OVER (PARTITION BY candidate, feature)"
    pooled_df = (
        explode_candidates(group_stats_df)
        .selectExpr(
            "*",
            f"sum(n) {window_sql} AS holders",
            f"sum(n * centre) {window_sql} AS total",
        )
        .groupBy("candidate", "feature", "holders", "total")
        .agg(
            F.expr("sum(n * (variance + pow(centre - total / holders, 2))) AS squares"),
            F.expr("min(low) = max(high) AS is_uniform"),
        )
    )
    # Basket columns have a value in every row, so the largest count is the number of rows.
    stats_df = pooled_df.withColumn(
        "n_rows", F.max("holders").over(Window.partitionBy("candidate"))
    )
    sum_squares_sql = "squares + total / holders * total / n_rows * (n_rows - holders)"
    return stats_df.selectExpr(
        "candidate",
        "feature",
        "n_rows",
        "total / n_rows AS mean",
        f"if(is_uniform AND holders = n_rows, 1, sqrt(({sum_squares_sql}) / n_rows)) AS scale",
    )


def standardize(examples: DataFrame, scalers: DataFrame) -> DataFrame:
    """Return ``raw`` and ``scaled`` values, one row per example, candidate and scaler feature."""
    item_features = F.transform(
        "item_names", lambda item: F.concat(F.lit(ITEM_PREFIX), item)
    )
    feature_map = F.map_from_arrays(
        F.concat(string_array_literal(BASKET_FEATURES), item_features),
        F.concat(F.array(*BASKET_FEATURES).cast("array<double>"), "item_counts"),
    )
    exploded_df = explode_candidates(
        repartition_for_fanout(examples).select(
            "basket_id", "candidates", feature_map.alias("values")
        )
    )
    raw_value = F.coalesce(F.try_element_at("values", "feature"), F.lit(0.0))
    return exploded_df.join(broadcast_if_small(scalers), "candidate").select(
        "candidate",
        "basket_id",
        "feature",
        raw_value.alias("raw"),
        ((raw_value - F.col("mean")) / F.col("scale")).alias("scaled"),
    )
