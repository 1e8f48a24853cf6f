"""Queries that run a streaming job over all available input and return its output table.

When rerun with the same ``output_dir``, they process only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.baskets import SUMMARY_COLUMNS
from tillwise.plans.ingest import get_valid_records, report_ignored_files
from tillwise.plans.refresh import LineStore
from tillwise.plans.upsell import Upseller
from tillwise.queries.datasets import read_holdout
from tillwise.sources.exports import stream_exports
from tillwise.sources.stored import Table
from tillwise.sources.tables import (
    read_attach_pairs,
    read_candidates,
    read_lines,
    stream_table,
)
from tillwise.streaming import baskets, lines, monitor, offers
from tillwise.workspace import resolve_output_dir


def stream_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exports as they arrive, keeping valid records and quarantining malformed ones."""
    output_path = resolve_output_dir(spark, output_dir)
    export_stream = stream_exports(spark, data_dir)
    for query in lines.load_exports(export_stream, output_path):
        query.awaitTermination()
    report_ignored_files(spark, data_dir, output_path)
    return spark.read.schema(get_valid_records(export_stream).schema).parquet(
        f"{output_path}/lines"
    )


def stream_line_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply change feed upserts and deletes to stored lines, and return each line's outcome."""
    output_path = resolve_output_dir(spark, output_dir)
    line_store = LineStore.starting_from(
        read_lines(spark, data_dir), f"{output_path}/lines"
    )
    lines.apply_change_feed(
        stream_table(spark, data_dir, "line_feed"), line_store, output_path
    ).awaitTermination()
    return line_store.outcomes()


def stream_basket_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streaming lines into baskets, updating them with any late-arriving lines."""
    output_path = resolve_output_dir(spark, output_dir)
    _track_baskets(spark, data_dir, output_path)
    return (
        Table(spark, f"{output_path}/baskets")
        .read()
        .select("basket_id", *SUMMARY_COLUMNS)
    )


def stream_hourly_attach_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the hourly attach rate for each anchor and target pair."""
    output_path = resolve_output_dir(spark, output_dir)
    attach_rate_callback = baskets.start_hourly_attach_rates(
        read_attach_pairs(spark, data_dir), f"{output_path}/hours"
    )
    _track_baskets(spark, data_dir, output_path, attach_rate_callback)
    return Table(spark, f"{output_path}/hours").read()


def stream_bayes_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the naive Bayes model incrementally as lines arrive."""
    output_path = resolve_output_dir(spark, output_dir)
    training_callback = baskets.start_bayes_training(
        read_candidates(spark, data_dir), f"{output_path}/model"
    )
    _track_baskets(spark, data_dir, output_path, training_callback)
    return Table(spark, f"{output_path}/model").read()


def stream_candidate_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each add-on's popularity rank, revenue rank and mean price as lines arrive."""
    output_path = resolve_output_dir(spark, output_dir)
    line_stream = stream_table(spark, data_dir, "receipt_lines")
    offers.rank_candidates(
        line_stream, read_candidates(spark, data_dir), output_path
    ).awaitTermination()
    return Table(spark, f"{output_path}/rankings").read()


def stream_cart_upsell(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest add-ons from the saved model and prices, once per incoming cart despite retries."""
    output_path = resolve_output_dir(spark, output_dir)
    cart_stream = stream_table(spark, data_dir, "open_carts")
    if not Upseller.is_saved(spark, output_path):
        Upseller.train(read_holdout(spark, data_dir)).save(output_path)
    offers.start_cart_suggestions(
        cart_stream, Upseller.load(spark, output_path), output_path
    ).awaitTermination()
    return Table(spark, f"{output_path}/suggestions").read()


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate deployed models' streaming probabilities against the receipts, per day."""
    output_path = resolve_output_dir(spark, output_dir)
    score_stream = stream_table(spark, data_dir, "outside_scores")
    monitor.monitor_scores(
        score_stream, read_lines(spark, data_dir), output_path
    ).awaitTermination()
    return Table(spark, f"{output_path}/days").read().drop("total_prob")


def _track_baskets(
    spark: SparkSession, data_dir: str, folder: str, *followers: baskets.BatchCallback
) -> None:
    line_stream = stream_table(spark, data_dir, "receipt_lines")
    baskets.track_baskets(line_stream, folder, followers=followers).awaitTermination()
