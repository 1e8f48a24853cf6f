"""Backtest weekly retraining of the upsell ranking, for all weeks in one pass over the baskets.

Counts and sales are aggregated per week and then accumulated, which avoids rescanning the baskets
for each weekly model.
"""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import week_start
from tillwise.functions.items import candidates_in_basket
from tillwise.models import naive_bayes
from tillwise.operators.baskets import assemble_baskets, filter_basket_lines
from tillwise.operators.datasets import build_candidate_examples
from tillwise.operators.hits import DEFAULT_K_VALUES, compute_hit_rates
from tillwise.operators.lines import aggregate_item_sales, keep_items, with_mean_price
from tillwise.operators.ranking import (
    ranking_order,
    score_by_expected_value,
    held_out_ranks,
)
from tillwise.sizing import broadcast_if_small, collect_bounded, create_small_dataframe
from tillwise.workspace import materialize

WEEK_COLUMN = "week_start"
MAX_WEEKS = 50_000


def run(
    lines: DataFrame,
    candidates: Sequence[str],
    k_values: Sequence[int] = DEFAULT_K_VALUES,
) -> DataFrame:
    """Return the hit rate per week and k, using a model and prices from prior weeks only."""
    dated_baskets = (
        assemble_baskets(lines)
        .dropna(subset="ts")
        .withColumn(WEEK_COLUMN, week_start("ts"))
    )
    baskets = materialize(dated_baskets)
    basket_counts = sorted(
        collect_bounded(baskets.groupBy(WEEK_COLUMN).count(), MAX_WEEKS, "weeks")
    )
    weeks = [week for week, _ in basket_counts[1:]]

    feature_counts = naive_bayes.count_features(
        build_candidate_examples(baskets, candidates), by=[WEEK_COLUMN]
    )
    historical_counts = _sum_prior_weeks(
        feature_counts, weeks, ["candidate", "feature"], ["on0", "on1"]
    )
    models = naive_bayes.from_counts(historical_counts, [WEEK_COLUMN])

    trial_examples = build_candidate_examples(
        baskets.filter(F.size(candidates_in_basket(candidates)) > 0), candidates
    )
    scored = naive_bayes.score(
        models, trial_examples, candidates, ["basket_id", WEEK_COLUMN]
    )
    expected_values = score_by_expected_value(
        scored,
        _compute_historical_prices(lines, baskets, candidates, weeks),
        [WEEK_COLUMN],
    )
    train_sizes = create_small_dataframe(
        lines.sparkSession,
        zip(weeks, accumulate(count for _, count in basket_counts)),
        f"{WEEK_COLUMN} date, n_train bigint",
    )
    hit_rates = compute_hit_rates(
        held_out_ranks(expected_values, ranking_order(candidates)),
        k_values,
        train_sizes,
    )
    return hit_rates.select(WEEK_COLUMN, "k", "n_train", "trials", "hits", "hit_rate")


def _compute_historical_prices(
    lines: DataFrame,
    baskets: DataFrame,
    candidates: Sequence[str],
    weeks: Sequence[date],
) -> DataFrame:
    """For each week, compute each candidate's mean price over the baskets of all prior weeks."""
    sum_columns = ["revenue", "n_priced"]
    weekly_sales = (
        aggregate_item_sales(
            filter_basket_lines(keep_items(lines, candidates)), ["basket_id"]
        )
        .join(baskets.select("basket_id", WEEK_COLUMN).hint("merge"), "basket_id")
        .groupBy(WEEK_COLUMN, "item")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    return broadcast_if_small(
        with_mean_price(_sum_prior_weeks(weekly_sales, weeks, ["item"], sum_columns))
    )


def _sum_prior_weeks(
    weekly_totals: DataFrame,
    weeks: Sequence[date],
    key_columns: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """For each of ``weeks``, sum ``sum_columns`` per key over all prior weeks."""
    window = Window.partitionBy(*key_columns).orderBy(WEEK_COLUMN)
    running_totals = weekly_totals.withColumns(
        {name: F.sum(name).over(window) for name in sum_columns}
    )
    running_totals = running_totals.withColumn(
        "until", F.lead(WEEK_COLUMN).over(window)
    )
    # A running total is valid from the following week through the week of the key's next sale.
    valid_weeks = F.filter(
        F.lit(list(weeks)).cast("array<date>"),
        lambda week: (week > F.col(WEEK_COLUMN)) & (week <= F.coalesce("until", week)),
    )
    return running_totals.select(
        F.explode(valid_weeks).alias(WEEK_COLUMN), *key_columns, *sum_columns
    )
