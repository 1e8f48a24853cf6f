"""Configuration for the end-to-end jobs."""

from dataclasses import dataclass, field

from pyspark.sql import Column

from tillwise.functions.draws import SEED, TEST_PERCENT, is_test
from tillwise.models import boosting, descent, neighbours, newton, trees
from tillwise.models.histograms import TreeParams


def _setting_field(default: int | float, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Settings:
    """Train/test split settings and hyperparameters. A job uses those for the models it trains."""

    seed: int = _setting_field(SEED, "seed of the split into training and test baskets")
    test_percent: int = _setting_field(
        TEST_PERCENT, "percentage of the baskets held out for testing"
    )
    steps: int = _setting_field(descent.EPOCHS, "steps of gradient descent")
    learning_rate: float = _setting_field(
        descent.LEARNING_RATE, "step size of gradient descent"
    )
    descent_l2: float = _setting_field(descent.L2, "L2 penalty in gradient descent")
    l2: float = _setting_field(newton.L2, "L2 penalty of the converged logistic models")
    neighbours: int = _setting_field(neighbours.NEIGHBOURS, "nearest baskets that vote")
    tree_depth: int = _setting_field(
        trees.RULES.max_depth, "greatest depth of a decision tree"
    )
    min_split: int = _setting_field(
        trees.RULES.min_split, "fewest baskets in a tree node that is split"
    )
    min_leaf: int = _setting_field(
        trees.RULES.min_leaf, "fewest baskets in a leaf of a decision tree"
    )
    boosted_trees: int = _setting_field(boosting.TREES, "most trees that boosting adds")
    boosted_depth: int = _setting_field(
        boosting.DEPTH, "greatest depth of a boosted tree"
    )
    boosting_rate: float = _setting_field(
        boosting.LEARNING_RATE, "factor on each boosted tree's vote"
    )

    @property
    def held_out(self) -> Column:
        """Whether the row's basket is in the test set."""
        return is_test(self.test_percent, self.seed)

    @property
    def tree_rules(self) -> TreeParams:
        return TreeParams(
            trees.RULES.impurity, self.tree_depth, self.min_split, self.min_leaf
        )
