"""Filters and per-item aggregations for receipt lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import filter_basket_lines, money_sum
from tillwise.sizing import IdFilter

# Salt by load order: each range of 2**14 lines shares a salt, cycling through 1,024 salt values.
SALT_RANGE_BITS = 14
NUM_SALTS = 1024


def keep_items(lines: DataFrame, items: Sequence[str]) -> DataFrame:
    """Return the lines whose item exactly matches one of ``items``."""
    return lines.filter(F.col("item").isin(list(items)))


def drop_items(lines: DataFrame, items: Sequence[str]) -> DataFrame:
    """Return the lines whose item is null or not in ``items``."""
    return lines.filter(F.col("item").isNull() | ~F.col("item").isin(list(items)))


def filter_cohort_lines(lines: DataFrame, *anchors: str) -> DataFrame:
    """Return all lines of the baskets that contain any of ``anchors``."""
    return filter_lines_by_baskets(lines, keep_items(lines, anchors))


def filter_lines_by_baskets(lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return the lines whose ``basket_id`` occurs in ``baskets``.

    If there are too many ids to broadcast, the join is salted by load order to handle skew. A
    typical basket has one salt, so its key is not replicated, while a very large basket is spread
    across many tasks.
    """
    basket_filter = IdFilter(baskets.select("basket_id"))
    if basket_filter.is_small:
        return basket_filter.apply(lines)
    salt = F.pmod(F.shiftright("line_no", SALT_RANGE_BITS), F.lit(NUM_SALTS))
    salted_lines = filter_basket_lines(lines).withColumn("salt", salt)
    salted_keys = (
        salted_lines.groupBy("basket_id")
        .agg(F.collect_set("salt").alias("salts"))
        .join(basket_filter.ids, "basket_id")
        .select("basket_id", F.explode("salts").alias("salt"))
    )
    return salted_lines.join(salted_keys, salted_keys.columns, "left_semi").select(
        lines.columns
    )


def aggregate_item_sales(
    lines: DataFrame, group_cols: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate units, revenue, mean price and ``extra_aggs`` per item. Supports streaming input."""
    sales = (
        lines.filter("item IS NOT NULL")
        .groupBy(*group_cols, "item")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("price").alias("n_priced"),
            money_sum("price").alias("revenue"),
            *extra_aggs,
        )
    )
    return with_mean_price(sales)


def aggregate_sales_by_split(lines: DataFrame, is_test: Column) -> DataFrame:
    """Aggregate item sales by ``is_test``; ``purchases`` counts test baskets containing the item."""
    purchases = F.expr("count(DISTINCT if(is_test, basket_id, NULL)) AS purchases")
    return aggregate_item_sales(
        lines.withColumn("is_test", is_test), ["is_test"], [purchases]
    )


def with_mean_price(sales: DataFrame) -> DataFrame:
    """Add ``mean_price``, which is null for items with no priced lines."""
    return sales.withColumn(
        "mean_price", F.try_divide(F.col("revenue").cast("double"), "n_priced")
    )
