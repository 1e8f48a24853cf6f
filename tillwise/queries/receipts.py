"""Queries that profile and filter the receipt lines and their baskets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets, cooccurrence, lines, profiles
from tillwise.plans import prepare
from tillwise.queries import ANCHOR, TARGET
from tillwise.sources.tables import read_candidates, read_lines
from tillwise.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def receipt_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines in load order, with the table's row count."""
    receipt_lines = read_lines(spark, data_dir)
    log.info("receipt lines have the columns %s", ", ".join(receipt_lines.columns))
    return profiles.preview(receipt_lines, "line_no")


def receipt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact line, basket and item counts, and the timestamp range."""
    return profiles.profile_lines(read_lines(spark, data_dir))


def daily_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and cheaply estimate distinct baskets and items, per day and overall."""
    return profiles.sketch_daily_profile(read_lines(spark, data_dir))


def basket_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, negative prices and inconsistent timestamps."""
    return profiles.count_quality_issues(read_lines(spark, data_dir))


def item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, revenue and mean selling price per item."""
    return lines.aggregate_item_sales(read_lines(spark, data_dir))


def item_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each week's product mix drift from all earlier weeks, as a retraining signal."""
    return profiles.weekly_mix_drift(read_lines(spark, data_dir))


def lines_without_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt lines whose item is not an add-on candidate."""
    return lines.drop_items(
        read_lines(spark, data_dir), read_candidates(spark, data_dir)
    )


def candidate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt lines whose item is an add-on candidate."""
    return lines.keep_items(
        read_lines(spark, data_dir), read_candidates(spark, data_dir)
    )


def anchor_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines from baskets that contain the anchor item."""
    return lines.filter_cohort_lines(read_lines(spark, data_dir), ANCHOR)


def basket_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the basket table with size, value and calendar columns."""
    return prepare.store_baskets(
        read_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table with each basket's item counts and basket-level features."""
    return prepare.store_features(
        read_lines(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def item_count_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dense basket-by-item matrix, and return its rows as arrays."""
    output_path = resolve_output_dir(spark, output_dir)
    matrix = prepare.store_count_matrix(read_lines(spark, data_dir), output_path)
    counts = F.expr(f"array({', '.join(matrix.columns[1:])})").cast("array<bigint>")
    return matrix.select("basket_id", counts.alias("counts"))


def basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of basket size and value, for binning and outlier detection."""
    return profiles.basket_percentiles(
        baskets.summarize_baskets(read_lines(spark, data_dir))
    )


def presence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each basket by whether it contains the target item."""
    return baskets.label_presence(read_lines(spark, data_dir), TARGET)


def baskets_without_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baskets with no add-on, which are the audience for upselling."""
    return baskets.filter_baskets_without_items(
        read_lines(spark, data_dir), read_candidates(spark, data_dir)
    )


def attach_rates_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attach rate and lift for every product pair, to help choose which to model."""
    return cooccurrence.attach_rates(read_lines(spark, data_dir))
