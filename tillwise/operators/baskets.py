"""Aggregate receipt lines into baskets.

There is no quantity column: identical lines are separate units, so lines are never deduplicated.
Lines are pre-aggregated before the shuffle, and a basket stores one entry per distinct item, so
its row stays small regardless of its line count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import calendar
from tillwise.operators.ordering import get_latest_records

MONEY_TYPE = "decimal(28,2)"

SUMMARY_COLUMNS = (
    "cart_size",
    "distinct_products",
    "total_value",
    "ts",
    "day_of_week",
    "hour",
    "is_weekend",
)

_TIMED_LINE_NO = "if(ts IS NULL, NULL, line_no)"


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``basket_id``."""
    return lines.filter("basket_id IS NOT NULL")


def money_sum(amount_col: str) -> Column:
    """Return the exact decimal sum of the non-null amounts, or 0 if there are none."""
    return F.expr(f"CAST(coalesce(sum({amount_col}), 0) AS {MONEY_TYPE})")


def basket_timestamp() -> Column:
    """Return a basket's first non-null timestamp in line order, which may not be the earliest."""
    return F.expr(f"min_by(ts, {_TIMED_LINE_NO})")


def with_calendar(baskets: DataFrame) -> DataFrame:
    """Add ``day_of_week``, ``hour`` and ``is_weekend`` from ``ts``."""
    return baskets.withColumns(
        {
            "day_of_week": calendar.day_of_week("ts"),
            "hour": F.hour("ts"),
            "is_weekend": calendar.is_weekend("ts"),
        }
    )


def summarize_baskets(lines: DataFrame) -> DataFrame:
    """Compute each basket's size, value, timestamp and calendar columns in a single shuffle."""
    summary_df = (
        filter_basket_lines(lines)
        .groupBy("basket_id")
        .agg(
            F.count("item").alias("cart_size"),
            F.size(F.collect_set("item")).cast("bigint").alias("distinct_products"),
            money_sum("price").alias("total_value"),
            basket_timestamp().alias("ts"),
        )
    )
    return with_calendar(summary_df)


def build_item_sets(lines: DataFrame) -> DataFrame:
    """Return each basket's ``ts`` and distinct, unsorted ``item_names``, without item counts."""
    return (
        filter_basket_lines(lines)
        .groupBy("basket_id")
        .agg(F.collect_set("item").alias("item_names"), basket_timestamp().alias("ts"))
    )


def assemble_baskets(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one row per basket, with item arrays and summary columns.

    ``item_names`` is sorted by code point; ``item_counts`` and ``item_values`` give each item's
    units and revenue in the same order. ``ts_line_no`` is the line that supplied ``ts``.
    """
    return _merge_partials(_lines_to_partials(lines))


def extend_baskets(baskets: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge new ``lines`` into assembled ``baskets``, giving the same result as a full rebuild."""
    items_df = baskets.selectExpr(
        "basket_id",
        "inline(arrays_zip(item_names, item_counts, item_values)) AS (item, units, value)",
    )
    null_item_value_sql = (
        f"aggregate(item_values, total_value, (a, b) -> CAST(a - b AS {MONEY_TYPE}))"
    )
    residual_df = baskets.selectExpr(
        "basket_id", "ts", "ts_line_no", f"{null_item_value_sql} AS value"
    )
    partials_df = items_df.unionByName(residual_df, allowMissingColumns=True)
    return _merge_partials(partials_df.unionByName(_lines_to_partials(lines)))


def filter_nonempty_baskets(baskets: DataFrame) -> DataFrame:
    """Return baskets with at least one item; empty baskets provide no model input."""
    return baskets.filter("size(item_names) > 0")


def carts_to_baskets(carts: DataFrame) -> DataFrame:
    """Assemble a basket from each unpaid cart's latest record, using its id as ``basket_id``."""
    lines = get_latest_records(carts, ["cart_id"], "ts").select(
        F.col("cart_id").alias("basket_id"),
        F.lit(0).alias("line_no"),
        "ts",
        F.inline("cart_lines"),
    )
    return filter_nonempty_baskets(assemble_baskets(lines))


def label_presence(lines: DataFrame, target: str) -> DataFrame:
    """Count the ``target`` lines in each basket and set ``label`` to 1 if there are any."""
    counts_df = (
        filter_basket_lines(lines)
        .groupBy("basket_id")
        .agg(F.count_if(F.col("item") == target).alias("target_lines"))
    )
    return counts_df.withColumn("label", (F.col("target_lines") > 0).cast("int"))


def filter_baskets_without_items(lines: DataFrame, items: Sequence[str]) -> DataFrame:
    """Return the baskets that contain none of ``items``, with their size."""
    counts_df = (
        filter_basket_lines(lines)
        .groupBy("basket_id")
        .agg(
            F.count("item").alias("cart_size"),
            F.count_if(F.col("item").isin(list(items))).alias("listed_lines"),
        )
    )
    return counts_df.filter("listed_lines = 0").drop("listed_lines")


def _lines_to_partials(lines: DataFrame) -> DataFrame:
    return filter_basket_lines(lines).selectExpr(
        "basket_id",
        "ts",
        f"{_TIMED_LINE_NO} AS ts_line_no",
        "item",
        "1 AS units",
        "price AS value",
    )


def _merge_partials(partials_df: DataFrame) -> DataFrame:
    timestamp_aggs = F.expr("min_by(ts, ts_line_no) AS ts"), F.expr(
        "min(ts_line_no) AS ts_line_no"
    )
    per_item_df = partials_df.groupBy("basket_id", "item").agg(
        F.expr("sum(units) AS units"),
        money_sum("value").alias("value"),
        *timestamp_aggs,
    )
    # Each basket now has one row per item, spread across tasks, so map-side aggregation would
    # have nothing to combine before this shuffle.
    per_basket_df = (
        per_item_df.repartition("basket_id")
        .groupBy("basket_id")
        .agg(
            F.expr(
                "collect_list(if(item IS NULL, NULL, struct(item, units, value))) AS entries"
            ),
            F.expr("sum(if(item IS NULL, 0, units)) AS cart_size"),
            F.expr("count(item) AS distinct_products"),
            money_sum("value").alias("total_value"),
            *timestamp_aggs,
        )
    )
    baskets = per_basket_df.withColumn("entries", F.sort_array("entries")).selectExpr(
        "* EXCEPT (entries)",
        "entries.item AS item_names",
        "entries.units AS item_counts",
        "entries.value AS item_values",
    )
    return with_calendar(baskets)
