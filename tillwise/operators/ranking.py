"""Recommendation ranking from predicted probabilities, plus sales-based baseline rankings.

*Scored rows* have a ``candidate``, its probability ``p`` and a ``label`` that is 1 if the basket
already contains it. They can come from any model, including external ones. Each window partition
covers the candidates of one basket, so its size is bounded by the candidate list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.items import candidate_position
from tillwise.functions.numeric import quantize_score
from tillwise.operators.baskets import MONEY_TYPE
from tillwise.operators.lines import aggregate_item_sales, keep_items
from tillwise.sizing import create_small_dataframe

DEFAULT_TOP_K = 3
SCORE_DECIMALS = 12


def candidate_prices(lines: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return an ``(item, mean_price)`` lookup, broadcast since it has at most one row per candidate."""
    return F.broadcast(
        aggregate_item_sales(keep_items(lines, candidates)).select("item", "mean_price")
    )


def score_by_probability(scored: DataFrame) -> DataFrame:
    """Add ``score`` as the purchase probability."""
    return scored.withColumn("score", F.col("p"))


def score_by_expected_value(
    scored: DataFrame, prices: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``score`` as probability times mean price; a missing price defaults to 1."""
    price_lookup = prices.select(
        *group_cols, F.col("item").alias("candidate"), "mean_price"
    )
    score = F.col("p") * F.coalesce("mean_price", F.lit(1.0))
    return scored.join(price_lookup, [*group_cols, "candidate"], "left").select(
        *scored.columns, score.alias("score")
    )


def ranking_order(
    candidates: Sequence[str], decimals: int | None = SCORE_DECIMALS
) -> list[Column]:
    """Return the ranking sort keys: descending score, then position in ``candidates``, then name.

    Scores that are equal to ``decimals`` places are tied; ``None`` compares them exactly.
    """
    score = (
        F.col("score") if decimals is None else quantize_score(F.col("score"), decimals)
    )
    return [score.desc(), candidate_position(candidates), F.col("candidate")]


def top_k(
    scored: DataFrame,
    order_by: Sequence[Column],
    k: int = DEFAULT_TOP_K,
    partition_cols: Sequence[str] = ("basket_id",),
) -> DataFrame:
    """Return the top ``k`` candidates not already in each basket, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
    return (
        scored.filter("label = 0").withColumn("rank", rank).filter(F.col("rank") <= k)
    )


def held_out_ranks(
    scored: DataFrame,
    order_by: Sequence[Column],
    partition_cols: Sequence[str] = ("basket_id",),
) -> DataFrame:
    """Compute the leave-one-out ``rank`` of each purchased candidate.

    Each purchase is ranked only against candidates that are not in the basket, so one sort per
    basket covers all of its trials and every value of k.
    """
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = 1 + F.sum(1 - F.col("label")).over(running_window)
    return scored.withColumn("rank", rank).filter("label = 1")


def rank_by_sales(sales: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return one row per candidate with its sales, ``popularity_rank`` and ``revenue_rank``.

    Popularity ranks all candidates by units sold, breaking ties by list order. Revenue ranks only
    candidates with sales, breaking ties by name.
    """
    candidates_df = create_small_dataframe(
        sales.sparkSession, zip(candidates), "candidate string"
    )
    candidate_sales = candidates_df.join(
        sales.withColumnRenamed("item", "candidate"), "candidate", "left"
    ).select(
        "candidate",
        F.zeroifnull("n_lines").alias("n_lines"),
        F.zeroifnull("revenue").cast(MONEY_TYPE).alias("revenue"),
        "mean_price",
    )
    has_sales = F.col("n_lines") > 0
    popularity_window = Window.orderBy(
        F.desc("n_lines"), candidate_position(candidates)
    )
    revenue_window = Window.partitionBy(has_sales).orderBy(
        F.desc("revenue"), "candidate"
    )
    return candidate_sales.withColumns(
        {
            "popularity_rank": F.row_number().over(popularity_window),
            "revenue_rank": F.when(has_sales, F.row_number().over(revenue_window)),
        }
    )


def slot_exposure(recommendations: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Compute each candidate's impressions, share of recommendation slots and expected revenue."""
    exposure = recommendations.groupBy("candidate").agg(
        F.count("*").alias("times_shown"),
        F.count_if(F.col("rank") == 1).alias("times_first"),
        F.sum("score").alias("expected_revenue"),
    )
    slot_share = F.col("times_shown") / F.sum("times_shown").over(Window.partitionBy())
    candidates_df = create_small_dataframe(
        recommendations.sparkSession, zip(candidates), "candidate string"
    )
    return (
        candidates_df.join(
            exposure.withColumn("slot_share", slot_share), "candidate", "left"
        )
        .select(
            "candidate", "times_shown", "times_first", "slot_share", "expected_revenue"
        )
        .fillna(0)
    )
