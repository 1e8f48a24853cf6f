"""Queries that apply the change feed to stored lines, baskets and models."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import refresh
from tillwise.plans.refresh import LineStore
from tillwise.sources.tables import read_candidates, read_lines, read_table
from tillwise.workspace import resolve_output_dir


def line_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving, corrected and voided lines into a stored copy of the line table."""
    store = _init_line_store(spark, data_dir, resolve_output_dir(spark, output_dir))
    store.merge(read_table(spark, data_dir, "line_feed"))
    return store.lines()


def basket_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh a stored basket table and return each basket with its change type."""
    folder = resolve_output_dir(spark, output_dir)
    store = _init_line_store(spark, data_dir, folder)
    baskets = refresh.build_baskets(store, f"{folder}/baskets")
    store.merge(read_table(spark, data_dir, "line_feed"))
    refresh.refresh_baskets(store, baskets)
    return refresh.with_change_type(store, baskets)


def bayes_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a stored naive Bayes model from the baskets affected by the feed."""
    folder = resolve_output_dir(spark, output_dir)
    candidates = read_candidates(spark, data_dir)
    store = _init_line_store(spark, data_dir, folder)
    model = refresh.build_bayes_model(store, candidates, f"{folder}/model")
    store.merge(read_table(spark, data_dir, "line_feed"))
    return refresh.refresh_bayes_model(store, candidates, model)


def _init_line_store(spark: SparkSession, data_dir: str, folder: str) -> LineStore:
    return LineStore.starting_from(read_lines(spark, data_dir), f"{folder}/lines")
