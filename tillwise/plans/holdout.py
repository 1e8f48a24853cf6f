"""Shared inputs for ranking jobs: the train/test basket split and the add-on candidates."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.draws import is_test
from tillwise.functions.items import candidates_in_basket
from tillwise.operators.baskets import assemble_baskets, filter_nonempty_baskets
from tillwise.operators.datasets import (
    build_candidate_examples,
    build_inference_examples,
    build_trial_examples,
)
from tillwise.operators.hits import compute_baseline_hit_rates
from tillwise.operators.lines import (
    keep_items,
    aggregate_sales_by_split,
    with_mean_price,
)
from tillwise.operators.ranking import ranking_order, held_out_ranks, rank_by_sales
from tillwise.workspace import materialize_all


@dataclass(frozen=True)
class Holdout:
    """A train/test basket split and the derived datasets that models and baselines need.

    ``sales`` holds candidate sales for each split and for lines that belong to no basket.

    With ``leak_free``, training totals exclude the target candidate, and the held-out item is
    removed from each trial's basket. Otherwise the item stays in the basket and is only made
    eligible for ranking again.
    """

    candidates: Sequence[str]
    leak_free: bool
    sales: DataFrame
    train_baskets: DataFrame
    test_baskets: DataFrame

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        candidates: Sequence[str],
        leak_free: bool = False,
        held_out: Column | None = None,
    ) -> "Holdout":
        """Split the lines before assembling baskets, so each line is shuffled for one split only.

        ``held_out`` is a predicate that selects test baskets by id. It defaults to a 20% sample.
        """
        held_out = is_test() if held_out is None else held_out
        sales = aggregate_sales_by_split(keep_items(lines, candidates), held_out)
        train, test = (
            assemble_baskets(lines.filter(predicate))
            for predicate in (~held_out, held_out)
        )
        return cls(candidates, leak_free, sales, train, test)

    def prepare_tests(self) -> "Holdout":
        """Return a copy with sales and test baskets materialized, for jobs that reuse them."""
        sales, test_baskets = materialize_all(self.sales, self.test_baskets)
        return replace(self, sales=sales, test_baskets=test_baskets)

    @property
    def prices(self) -> DataFrame:
        """``mean_price`` over all lines, broadcast because it has at most one row per candidate."""
        totals = self.sales.groupBy("item").agg(
            F.sum("revenue").alias("revenue"), F.sum("n_priced").alias("n_priced")
        )
        return F.broadcast(with_mean_price(totals).select("item", "mean_price"))

    @property
    def train(self) -> DataFrame:
        """The training examples."""
        return build_candidate_examples(
            self.train_baskets, self.candidates, self.leak_free
        )

    @property
    def test(self) -> DataFrame:
        """Test examples for every candidate, whether or not the basket contains it."""
        return build_candidate_examples(
            self.test_baskets, self.candidates, self.leak_free
        )

    @property
    def offers(self) -> DataFrame:
        """Inference examples for the candidates not already in each test basket."""
        return build_inference_examples(self.test_baskets, self.candidates)

    @property
    def trial_keys(self) -> list[str]:
        """The key columns that identify each ranking in :attr:`trials`."""
        return ["basket_id", "held_out"] if self.leak_free else ["basket_id"]

    @property
    def trials(self) -> DataFrame:
        """The examples to score for leave-one-out evaluation."""
        if self.leak_free:
            return build_trial_examples(self.test_baskets, self.candidates)
        baskets_with_candidates = self.test_baskets.filter(
            F.size(candidates_in_basket(self.candidates)) > 0
        )
        return build_candidate_examples(baskets_with_candidates, self.candidates)

    @property
    def first_plain_basket(self) -> DataFrame:
        """The lowest-id test basket that has items but no candidate, for spot checks."""
        baskets_without_candidates = filter_nonempty_baskets(self.test_baskets).filter(
            F.size(candidates_in_basket(self.candidates)) == 0
        )
        return baskets_without_candidates.orderBy("basket_id").limit(1)

    @property
    def sales_ranking(self) -> DataFrame:
        """The candidates ranked by units sold and by revenue in the training baskets."""
        return rank_by_sales(self.sales.filter("NOT is_test"), self.candidates)

    def baselines(self, k_values: Sequence[int]) -> DataFrame:
        """Compute hit rates for the popularity and revenue baselines."""
        purchases = self.sales.filter("is_test").selectExpr(
            "item AS candidate", "purchases"
        )
        return compute_baseline_hit_rates(self.sales_ranking, purchases, k_values)

    def trial_ranks(self, scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        """Return each held-out candidate's ``rank``, given :attr:`trials` with a ``score``."""
        if self.leak_free:
            scored = scored.withColumn("label", F.expr("int(candidate = held_out)"))
        # Spark sorts fastest when the leading sort key has high cardinality.
        return held_out_ranks(
            scored, ranking_order(self.candidates), [*self.trial_keys, *group_by]
        )


def with_basket_items(recommendations: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``basket_items``, the basket's concatenated item names, to each recommendation."""
    basket_items = baskets.select(
        "basket_id", F.array_join("item_names", " | ").alias("basket_items")
    )
    return basket_items.join(recommendations, "basket_id")
