"""Brute-force, in-memory reference implementations of the models, used to verify the Spark jobs."""

import hashlib
import math
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq

BASKET_COLUMNS = (
    "cart_size distinct_products total_value day_of_week hour is_weekend".split()
)


@dataclass(frozen=True)
class Basket:
    """A basket with its ``(item, price)`` lines and timestamp."""

    id: int
    lines: list[tuple]
    ts: object

    @property
    def items(self) -> Counter:
        return Counter(item for item, _ in self.lines if item is not None)

    @property
    def draw(self) -> str:
        return hashlib.md5(f"42:{self.id}".encode()).hexdigest()

    @property
    def is_test(self) -> bool:
        return int(self.draw[:8], 16) % 100 < 20

    def without(self, item: str) -> "Basket":
        return replace(self, lines=[line for line in self.lines if line[0] != item])

    def cents(self, excluded_item: str | None) -> dict[str, int]:
        """Return the features scaled by 100 so that every value is an integer."""
        day, hour = (self.ts.isoweekday(), self.ts.hour) if self.ts else (0, 0)
        total = sum(price or 0 for _, price in self.lines)
        values = [self.items.total(), len(self.items), total, day, hour, day >= 6]
        counts = {
            f"item:{item}": n for item, n in self.items.items() if item != excluded_item
        }
        features = dict(zip(BASKET_COLUMNS, values)) | counts
        return {name: int(100 * value) for name, value in features.items()}


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_baskets(data_dir: str) -> list[Basket]:
    lines_by_basket = defaultdict(list)
    for line in sorted(
        read_rows(data_dir, "receipt_lines"), key=lambda line: line["line_no"]
    ):
        lines_by_basket[line["basket_id"]].append(line)
    lines_by_basket.pop(None, None)
    return [
        Basket(
            basket_id,
            [(line["item"], line["price"]) for line in lines],
            next((line["ts"] for line in lines if line["ts"]), None),
        )
        for basket_id, lines in sorted(lines_by_basket.items())
    ]


def read_candidates(data_dir: str) -> list[str]:
    rows = sorted(
        read_rows(data_dir, "addon_candidates"), key=lambda row: row["list_pos"]
    )
    return [row["candidate"] for row in rows]


def mean_price(data_dir: str, item: str) -> float:
    lines = read_rows(data_dir, "receipt_lines")
    prices = [
        line["price"]
        for line in lines
        if line["item"] == item and line["price"] is not None
    ]
    return float(sum(prices)) / len(prices) if prices else 1.0


def split(baskets: list[Basket]) -> tuple[list[Basket], list[Basket]]:
    return [b for b in baskets if not b.is_test], [b for b in baskets if b.is_test]


def stratified_train_test_split(
    baskets: list[Basket], anchor: str, target: str
) -> tuple[list, list]:
    cohort = sorted(
        (b for b in baskets if anchor in b.items), key=lambda basket: basket.draw
    )
    positives, negatives = (
        [b for b in cohort if (target in b.items) == label] for label in (True, False)
    )
    n_test = math.ceil(Fraction(len(cohort), 5))
    n_test_pos = math.floor(
        Fraction(n_test * len(positives), len(cohort) or 1) + Fraction(1, 2)
    )
    return (
        positives[n_test_pos:] + negatives[n_test - n_test_pos :],
        positives[:n_test_pos] + negatives[: n_test - n_test_pos],
    )


class Dataset:
    """Dense data for one candidate: features ``x`` (scaled by 100 in ``cents``) and labels ``y``."""

    def __init__(
        self, baskets, candidate, feature_names=None, leak_free=False, with_hour=True
    ):
        self.baskets = [basket for basket in baskets if set(basket.items) - {candidate}]
        rows = [
            (b.without(candidate) if leak_free else b).cents(candidate)
            for b in self.baskets
        ]
        observed_features = {
            name for row in rows for name in row if with_hour or name != "hour"
        }
        self.names = (
            sorted(observed_features) if feature_names is None else feature_names
        )
        matrix = [[row.get(name, 0) for name in self.names] for row in rows]
        self.cents = np.array(matrix, np.int64).reshape(len(rows), len(self.names))
        self.x = self.cents / 100
        self.y = np.array([candidate in basket.items for basket in self.baskets], int)
        self.ids = np.array([basket.id for basket in self.baskets])

    def standardized(self, train: "Dataset") -> np.ndarray:
        """Standardize the features using training statistics and append an intercept column."""
        is_constant = train.cents.min(axis=0) == train.cents.max(axis=0)
        scale = np.where(is_constant, 100, train.cents.std(axis=0))
        scaled = (self.cents - train.cents.mean(axis=0)) / scale
        return np.column_stack([scaled, np.ones(len(scaled))])


def candidate_datasets(data_dir: str) -> list[tuple[str, Dataset, Dataset]]:
    """Return ``(candidate, training set, test set)`` for each candidate."""
    train, test = split(read_baskets(data_dir))
    train_sets = {
        candidate: Dataset(train, candidate) for candidate in read_candidates(data_dir)
    }
    return [
        (name, train_set, Dataset(test, name, train_set.names))
        for name, train_set in train_sets.items()
    ]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def mean_log_loss(y: np.ndarray, p: np.ndarray) -> float:
    p = np.clip(p, 1e-10, 1 - 1e-10)
    return float(-np.log(np.where(y == 1, p, 1 - p)).mean())


def pairwise_auc(y: np.ndarray, p: np.ndarray) -> float | None:
    score_diffs = p[y == 1, None] - p[y == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def fit_gradient_descent(
    train: Dataset, epochs: int, batches: int = 1
) -> tuple[np.ndarray, list[float]]:
    """Fit logistic regression by sequential gradient descent (learning rate 0.1, L2 strength 0.1)."""
    x, y = train.standardized(train), train.y
    penalty = np.append(np.full(x.shape[1] - 1, 0.1 / len(y)), 0)
    weights, losses = np.zeros(x.shape[1]), []
    for batch in sorted(set(train.ids % batches)) * epochs:
        batch_mask = train.ids % batches == batch
        errors = sigmoid(x[batch_mask] @ weights) - y[batch_mask]
        weights = weights - 0.1 * (
            errors @ x[batch_mask] / batch_mask.sum() + penalty * weights
        )
        losses.append(
            mean_log_loss(y, sigmoid(x @ weights)) + float(penalty @ weights**2) / 2
        )
    return weights, losses


def fit_newton(train: Dataset, l2: float = 1.0) -> np.ndarray:
    """Fit logistic regression with damped Newton steps until the gradient is near zero."""
    x = train.standardized(train)
    penalty = np.append(np.full(x.shape[1] - 1, float(l2)), 0)
    weights = np.zeros(x.shape[1])
    for _ in range(1000):
        p = sigmoid(x @ weights)
        gradient = (p - train.y) @ x + penalty * weights
        if np.abs(gradient).max() < 1e-9:
            return weights
        step = np.linalg.solve((x.T * p * (1 - p)) @ x + np.diag(penalty), gradient)
        weights -= step / max(1, np.abs(step).max())
    raise AssertionError("the brute-force fit did not converge")


def logistic_scores(train: Dataset, test: Dataset, l2: float = 1.0) -> np.ndarray:
    if len(set(train.y)) < 2:
        return np.full(len(test.y), float(train.y.any()))
    return sigmoid((test.standardized(train) * fit_newton(train, l2)).sum(axis=1))


def bayes_scores(train: Dataset, test: Dataset) -> np.ndarray:
    likelihoods = []
    for label in (0, 1):
        rows = train.x[train.y == label] > 0
        theta = ((rows.sum(axis=0) + 1) / (len(rows) + 2)).astype(np.longdouble)
        likelihoods.append(
            len(rows) * np.where(test.x > 0, theta, 1 - theta).prod(axis=1)
        )
    return (likelihoods[1] / sum(likelihoods)).astype(float)


def neighbours(
    train: Dataset, test: Dataset, k: int = 3
) -> list[list[tuple[int, int, int]]]:
    """Return each test row's k nearest neighbours as ``(squared distance in cents, id, label)``."""
    may_overflow = (
        max(np.abs(dataset.cents).max(initial=0) for dataset in (train, test)) > 1e8
    )
    points = train.cents.astype(object if may_overflow else np.int64)
    results = []
    for row in test.cents.astype(points.dtype):
        sq_distances = ((points - row) ** 2).sum(axis=1)
        nearest = np.argsort(sq_distances, kind="stable")[:k]
        results.append(
            [
                (int(sq_distances[i]), int(train.ids[i]), int(train.y[i]))
                for i in nearest
            ]
        )
    return results


def neighbour_scores(train: Dataset, test: Dataset, k: int = 3) -> np.ndarray:
    return np.array(
        [np.mean([y for *_, y in row] or 0) for row in neighbours(train, test, k)]
    )


def entropy(share: np.ndarray) -> np.ndarray:
    return -sum(p * np.log2(np.where(p > 0, p, 1)) for p in (share, 1 - share))


def gini(share: np.ndarray) -> np.ndarray:
    return 1 - share**2 - (1 - share) ** 2


def grow_tree(
    train, weights=None, impurity=entropy, depth=10, min_split=20, min_leaf=10
) -> dict:
    """Fit a decision tree, returned as ``{node ID: (column, threshold in cents, row indices)}``.

    The column and threshold are None for leaf nodes.
    """
    weights = np.ones(len(train.y)) if weights is None else weights
    nodes = {}
    stack = [(1, np.arange(len(train.y)))] if len(train.y) else []
    while stack:
        node, rows = stack.pop()
        y, w, splits = train.y[rows], weights[rows] / weights[rows].sum(), []
        if node < 2 ** depth and len(rows) >= min_split and len(set(y)) == 2:
            for column, x in enumerate(train.cents[rows].T):
                values = np.unique(x)
                thresholds = (values[1:] + values[:-1]) / 2
                left = x <= thresholds[:, None]
                is_valid = np.minimum(left.sum(axis=1), (~left).sum(axis=1)) >= min_leaf
                child_masks = left[is_valid], ~left[is_valid]
                child_impurity = sum(
                    (mask @ w) * impurity(mask @ (w * y) / (mask @ w))
                    for mask in child_masks
                )
                splits += zip(
                    impurity(w @ y) - child_impurity,
                    [column] * len(thresholds),
                    thresholds[is_valid],
                )
        best_gain = max((gain for gain, *_ in splits), default=0)
        best_splits = (
            (column, threshold)
            for gain, column, threshold in splits
            if gain >= best_gain - 1e-12
        )
        column, threshold = min(best_splits, default=(None, None))
        nodes[node] = column, threshold, rows
        if column is not None:
            left = train.cents[rows, column] <= threshold
            stack += [(2 * node, rows[left]), (2 * node + 1, rows[~left])]
    return nodes


def leaves(tree: dict, dataset: Dataset) -> list[int]:
    leaf_ids = []
    for row in dataset.cents:
        node = 1
        while tree[node][0] is not None:
            node = 2 * node + int(row[tree[node][0]] > tree[node][1])
        leaf_ids.append(node)
    return leaf_ids


def tree_scores(train: Dataset, test: Dataset, depth: int = 10) -> np.ndarray:
    tree = grow_tree(train, depth=depth)
    return np.array([train.y[tree[leaf][2]].mean() for leaf in leaves(tree, test)])


def fit_adaboost(train: Dataset, max_trees: int = 50) -> list[tuple]:
    """Fit AdaBoost and return ``(error, alpha, tree, votes by node)`` for each retained tree."""
    weights, estimators = np.full(len(train.y), 1 / len(train.y)), []
    while len(estimators) < max_trees and len(set(train.y)) == 2:
        tree = grow_tree(train, weights, gini, depth=3, min_split=2, min_leaf=1)
        votes = {
            node: int(round(np.average(train.y[rows], weights=weights[rows]), 12) > 0.5)
            for node, (*_, rows) in tree.items()
        }
        misclassified = train.y != [votes[leaf] for leaf in leaves(tree, train)]
        error = float(weights[misclassified].sum())
        if round(error, 12) >= 0.5:
            break
        estimators.append(
            (error, math.log((1 - error) / error) if error else 1.0, tree, votes)
        )
        if not error:
            break
        weights[misclassified] *= (1 - error) / error
        weights /= weights.sum()
    return estimators


def boosted_scores(
    train: Dataset, test: Dataset, kept: list[tuple] | None = None
) -> np.ndarray:
    kept = fit_adaboost(train) if kept is None else kept
    if not kept:
        return np.full(len(test.y), np.mean(np.unique(train.y)))
    signs = [
        [2 * votes[leaf] - 1 for leaf in leaves(tree, test)] for *_, tree, votes in kept
    ]
    return sigmoid(
        2 * np.average(signs, axis=0, weights=[alpha for _, alpha, *_ in kept])
    )


SCORERS_BY_MODEL = {
    "naive_bayes": bayes_scores,
    "knn": neighbour_scores,
    "decision_tree": tree_scores,
    "adaboost": boosted_scores,
}


def trial_ranks(
    data_dir: str, scorer, priced=True, leak_free=False, with_hour=True, split_fn=split
) -> list[int]:
    """Return the rank of the held-out candidate in each trial, ranking trials independently."""
    (train, test), candidates = split_fn(read_baskets(data_dir)), read_candidates(
        data_dir
    )
    trials = [
        (b, c) for b in test for c in candidates if c in b.items and len(b.items) > 1
    ]
    offers = defaultdict(list)
    for position, candidate in enumerate(candidates):
        train_set = Dataset(train, candidate, leak_free=leak_free, with_hour=with_hour)
        eligible_trials = [
            (b, c) for b, c in trials if c == candidate or candidate not in b.items
        ]
        test_baskets = [b.without(c) if leak_free else b for b, c in eligible_trials]
        price = mean_price(data_dir, candidate) if priced else 1.0
        for (b, c), p in zip(
            eligible_trials,
            scorer(train_set, Dataset(test_baskets, candidate, train_set.names)),
        ):
            offers[b.id, c].append((-round(float(p) * price, 12), position, candidate))
    return [
        [name for *_, name in sorted(offers[b.id, c])].index(c) + 1 for b, c in trials
    ]
