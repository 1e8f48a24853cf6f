"""Build intermediate tables from receipt lines: baskets, features and the count matrix."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.baskets import (
    SUMMARY_COLUMNS,
    assemble_baskets,
    filter_basket_lines,
    summarize_baskets,
    filter_nonempty_baskets,
)
from tillwise.operators.features import (
    BASKET_FEATURES,
    build_count_matrix,
    item_vocabulary,
)
from tillwise.operators.splits import with_split
from tillwise.plans.settings import Settings
from tillwise.sizing import create_small_dataframe
from tillwise.sources.exports import read_csv_lines
from tillwise.sources.stored import store, store_all

log = logging.getLogger(__name__)


def store_baskets(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``baskets`` table with size, value, time and calendar columns per basket."""
    return store(summarize_baskets(lines), f"{folder}/baskets")


def store_features(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``features`` table with sparse item counts and basket summary columns."""
    baskets = filter_nonempty_baskets(assemble_baskets(lines))
    columns = ["basket_id", "item_names", "item_counts", *SUMMARY_COLUMNS]
    features = store(baskets.select(columns), f"{folder}/features")

    exploded_items = features.selectExpr("posexplode(item_names) AS (place, item)")
    n_baskets, n_items = exploded_items.selectExpr(
        "count_if(place = 0)", "count(DISTINCT item)"
    ).first()
    log.info(
        "stored %d baskets with %d features", n_baskets, n_items + len(BASKET_FEATURES)
    )
    return features


def store_foreign_features(
    spark: SparkSession, source: str, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Overwrite ``features`` from an external point-of-sale export, adding each basket's ``split``.

    The CSV files have a ``line_no`` column in addition to the standard ones. Receipt ids can be any
    string, and quoted names may contain line breaks. A malformed timestamp or price fails the job.
    """
    lines = read_csv_lines(
        spark, source, {"line_no": "line_no"}, text_ids=True, line_breaks=True
    )
    baskets = with_split(
        filter_nonempty_baskets(assemble_baskets(lines)),
        settings.test_percent,
        settings.seed,
    )
    columns = ["basket_id", "split", "item_names", "item_counts", *SUMMARY_COLUMNS]
    return store(baskets.select(columns), f"{folder}/features")


def store_count_matrix(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the dense ``matrix`` table and its column-to-item mapping, ``matrix_columns``."""
    item_lines = filter_basket_lines(lines).dropna(subset="item")
    vocabulary = item_vocabulary(item_lines.select(F.array("item").alias("item_names")))
    matrix = build_count_matrix(assemble_baskets(item_lines), vocabulary)
    column_mapping = create_small_dataframe(
        lines.sparkSession,
        zip(matrix.columns[1:], vocabulary),
        "column_name string, item string",
    )
    return store_all({"matrix": matrix, "matrix_columns": column_mapping}, folder)[
        "matrix"
    ]
