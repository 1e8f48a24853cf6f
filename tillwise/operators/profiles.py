"""Data profiling for receipt lines: volume, data quality and drift over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import week_start
from tillwise.functions.numeric import double_array_literal
from tillwise.operators.baskets import MONEY_TYPE, basket_timestamp

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, with the full row count as ``total_rows``."""
    total_rows = F.lit(df.count()).cast("bigint")
    return df.orderBy(order_by).limit(n).withColumn("total_rows", total_rows)


def profile_lines(lines: DataFrame) -> DataFrame:
    """Return one row with exact line, basket and item counts and the timestamp range."""
    return lines.agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("basket_id").alias("n_baskets"),
        F.count_distinct("item").alias("n_items"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def sketch_daily_profile(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct baskets and items per day, plus ``undated`` and ``all``.

    Only sketches are shuffled, and the overall row is the union of the daily sketches.
    """
    period = F.coalesce(F.to_date("ts").cast("string"), F.lit("undated")).alias(
        "period"
    )
    # Hash item names because HLL sketches ignore the empty string, which is a valid name.
    item_hash = F.when(F.col("item").isNotNull(), F.xxhash64("item"))
    daily = lines.groupBy(period).agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg("basket_id", SKETCH_BITS).alias("baskets"),
        F.hll_sketch_agg(item_hash, SKETCH_BITS).alias("items"),
    )
    overall = daily.agg(
        F.lit("all").alias("period"),
        F.zeroifnull(F.sum("n_lines")).alias("n_lines"),
        F.hll_union_agg("baskets").alias("baskets"),
        F.hll_union_agg("items").alias("items"),
    )
    return daily.unionByName(overall).select(
        "period",
        "n_lines",
        F.hll_sketch_estimate("baskets").alias("approx_baskets"),
        F.hll_sketch_estimate("items").alias("approx_items"),
    )


def count_quality_issues(lines: DataFrame) -> DataFrame:
    """Count the data quality issues that basket jobs ignore, as one ``(finding, n)`` row per check."""
    # Lines with a null basket_id form their own group, which only counts toward line-level checks.
    basket_stats = lines.groupBy("basket_id").agg(
        F.count("*").alias("n_lines"),
        F.count("ts").alias("n_timed"),
        F.count("item").alias("n_named"),
        F.count("price").alias("n_priced"),
        F.count_if(F.col("price") < 0).alias("n_negative"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
        basket_timestamp().alias("ts"),
    )
    line_counts = {
        "line_without_basket": "if(basket_id IS NULL, n_lines, 0)",
        "line_without_ts": "n_lines - n_timed",
        "line_without_item": "n_lines - n_named",
        "line_without_price": "n_lines - n_priced",
        "line_negative_price": "n_negative",
    }
    basket_checks = {
        "basket_without_ts": "n_timed = 0",
        "basket_without_item": "n_named = 0",
        "basket_without_price": "n_priced = 0",
        "basket_mixed_ts": "earliest < latest",
        "basket_first_not_earliest": "earliest < ts",
    }
    issue_counts = basket_stats.selectExpr(
        *(
            f"coalesce(sum({count_expr}), 0) AS {name}"
            for name, count_expr in line_counts.items()
        ),
        *(
            f"count(if({condition}, basket_id, NULL)) AS {name}"
            for name, condition in basket_checks.items()
        ),
    )
    return issue_counts.unpivot([], issue_counts.columns, "finding", "n")


def basket_percentiles(baskets: DataFrame) -> DataFrame:
    """Compute approximate percentiles 1 to 99 of basket size and value, without interpolation."""
    measures = ["cart_size", "distinct_products", "total_value"]
    quantile_levels = double_array_literal(pct / 100 for pct in range(1, 100))
    sketches = baskets.agg(
        F.count("*").alias("n_baskets"),
        *(
            F.percentile_approx(name, quantile_levels, QUANTILE_ACCURACY)
            .cast(f"array<{MONEY_TYPE}>")
            .alias(name)
            for name in measures
        ),
    )
    percentiles = sketches.unpivot("n_baskets", measures, "measure", "cuts").select(
        "measure", "n_baskets", F.posexplode("cuts").alias("index", "cut")
    )
    return percentiles.select(
        "measure", (F.col("index") + 1).alias("pct"), "n_baskets", "cut"
    )


def weekly_mix_drift(lines: DataFrame) -> DataFrame:
    """Compute the total variation distance between each week's item mix and that of all prior weeks.

    Both distributions sum to 1, so the distance equals the sum of the positive changes in item
    share, and items that were not sold in the week need no rows.
    """
    weekly_units = (
        lines.dropna(subset=["ts", "item"])
        .groupBy(week_start("ts").alias("week_start"), "item")
        .agg(F.count("*").alias("units"))
    )

    def sum_prior_weeks(column: str, *group_cols: str):
        window = Window.partitionBy(*group_cols).orderBy("week_start")
        return F.zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    weekly_totals = (
        weekly_units.groupBy("week_start")
        .agg(F.sum("units").alias("n_lines"))
        .withColumn("earlier_lines", sum_prior_weeks("n_lines"))
        .filter("earlier_lines > 0")
    )
    share_delta = F.expr("units / n_lines - earlier_units / earlier_lines")
    return (
        weekly_units.withColumn("earlier_units", sum_prior_weeks("units", "item"))
        .join(weekly_totals, "week_start")
        .groupBy("week_start", "n_lines")
        .agg(
            F.count_if(F.col("earlier_units") == 0).alias("n_new_items"),
            F.least(F.sum(F.greatest(share_delta, F.lit(0.0))), F.lit(1.0)).alias(
                "drift"
            ),
        )
    )
