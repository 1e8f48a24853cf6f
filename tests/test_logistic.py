"""Tests for gradient descent, Newton's method, and the attach and add-on jobs built on them."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.brute_force import Dataset
from tests.comparing import assert_same_rows, to_tuples
from tillwise.models import descent, logistic, newton, training
from tillwise.plans.attach import AttachStudy
from tillwise.queries import ANCHOR, TARGET, addons, attach
from tillwise.queries.datasets import read_holdout
from tillwise.sources.stored import Table
from tillwise.sources.tables import read_lines

SAMPLE_ROWS = [(0, 1, 0), (1, 0, 0), (2, 1, 1), (3, 0, 0), (4, 1, 1), (5, 1, 1)]
SAMPLE_SCHEMA = "cart_size int, hour int, label int"


def load_cohort(
    data_dir, anchor=ANCHOR, target=TARGET, leak_free=False
) -> tuple[Dataset, Dataset]:
    train, test = brute_force.stratified_train_test_split(
        brute_force.read_baskets(data_dir), anchor, target
    )
    train_dataset = Dataset(train, target, leak_free=leak_free)
    return train_dataset, Dataset(test, target, train_dataset.names, leak_free)


def named_weights(train: Dataset, weights: np.ndarray) -> list[tuple]:
    return list(zip([*train.names, "intercept"], weights.tolist()))


def fit_reference_models(train: Dataset) -> dict[str, np.ndarray]:
    gd_weights, _ = brute_force.fit_gradient_descent(train, 1000)
    return {"gradient_descent": gd_weights, "converged": brute_force.fit_newton(train)}


def expected_report_row(
    name: str, train: Dataset, test: Dataset, p: np.ndarray
) -> tuple:
    y, y_pred = test.y, p >= 0.5
    true_positives = int((y_pred & (y == 1)).sum())
    rates = (
        (y == y_pred).mean(),
        true_positives / max(y_pred.sum(), 1),
        true_positives / y.sum(),
    )
    f1 = 2 * true_positives / (y_pred.sum() + y.sum())
    return name, len(train.y), len(y), *rates, f1, brute_force.pairwise_auc(y, p)


@pytest.mark.parametrize(
    ("epochs", "expected", "loss"),
    [
        (1, [0.034157, 0.035355, 0.0], 0.669365),
        (3, [0.099227, 0.102746, 0.0], 0.626171),
        (1000, [2.141918, 2.158236, 0.156668], 0.185654),
    ],
)
def test_gradient_descent_matches_worked_example(spark, epochs, expected, loss):
    examples = made_up.examples(spark, SAMPLE_ROWS, SAMPLE_SCHEMA)
    fitted = descent.fit(examples, "c", epochs, with_losses=True)
    weights = dict(fitted.model.select("feature", "weight").collect())
    actual = [weights.pop(name) for name in ("cart_size", "hour", "intercept")]
    assert actual == pytest.approx(expected, abs=1e-6)
    assert set(weights.values()) == {0.0}
    assert dict(fitted.losses.collect())[epochs] == pytest.approx(loss, abs=1e-6)


def test_newton_matches_worked_example(spark):
    model = newton.fit(made_up.examples(spark, SAMPLE_ROWS, SAMPLE_SCHEMA))
    weights = dict(model.select("feature", "weight").collect())
    actual = [weights[name] for name in ("cart_size", "hour", "intercept")]
    assert actual == pytest.approx([0.821343, 0.854975, 0.003854], abs=1e-6)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_is_predicted_with_certainty(spark, label):
    examples = made_up.examples(
        spark, [(1, label), (2, label)], "cart_size int, label int"
    )
    model = newton.fit(examples)
    assert {row.weight for row in model.collect()} == {0.0, None}
    assert logistic.largest_weights(model).isEmpty()
    test_df = examples.withColumn("candidates", F.lit(["c", "unknown"]))
    scored = (
        logistic.score(model, test_df, ["c", "unknown"])
        .select("candidate", "p")
        .distinct()
    )
    assert_same_rows(scored, [("c", float(label)), ("unknown", 0.0)], margin=0)


@pytest.mark.parametrize("leak_free", [False, True])
def test_attach_report_matches_reference(spark, data_dir, tmp_path, leak_free):
    train, test = load_cohort(data_dir, leak_free=leak_free)
    gd_weights, losses = brute_force.fit_gradient_descent(train, 1000)
    scores = {
        "gradient_descent": brute_force.sigmoid(
            (test.standardized(train) * gd_weights).sum(axis=1)
        ),
        "converged": brute_force.logistic_scores(train, test),
        "majority": np.full(len(test.y), train.y.mean()),
    }
    query = attach.attach_report_leak_free if leak_free else attach.attach_report
    report = query(spark, data_dir, str(tmp_path))
    assert_same_rows(
        report,
        [expected_report_row(name, train, test, p) for name, p in scores.items()],
    )

    def read_output(name):
        return Table(spark, f"{tmp_path}/{name}").read()

    for name, weights in fit_reference_models(train).items():
        actual = read_output(f"{name}_model").select("feature", "weight")
        assert_same_rows(actual, named_weights(train, weights), margin=1e-8)
    assert_same_rows(read_output("loss_curve"), enumerate(losses, 1))
    assert read_output("class_balance").count() == 3
    assert read_output("confusion").agg(F.sum("n")).first()[0] == 2 * len(test.y)
    assert read_output("roc_points").where("fpr = 1 AND tpr = 1").count() == 2
    assert read_output("influential_weights").count() == 36


def test_gradient_descent_queries(spark, odd_dir):
    train, test = load_cohort(odd_dir)
    weights, losses = brute_force.fit_gradient_descent(train, 1000)
    assert_same_rows(
        attach.attach_gd_weights(spark, odd_dir),
        named_weights(train, weights),
        margin=1e-10,
    )
    assert_same_rows(attach.attach_gd_loss_curve(spark, odd_dir), enumerate(losses, 1))

    p = brute_force.sigmoid(test.standardized(train) @ weights)
    predictions = (p >= 0.5).astype(int).tolist()
    expected = zip(test.ids.tolist(), test.y.tolist(), p.tolist(), predictions)
    assert_same_rows(attach.attach_gd_scores(spark, odd_dir), expected)
    outcomes = list(zip(test.y, predictions))
    expected = [
        (y, y_pred, outcomes.count((y, y_pred))) for y in (0, 1) for y_pred in (0, 1)
    ]
    assert_same_rows(attach.attach_confusion(spark, odd_dir), expected)

    *features, intercept = named_weights(train, weights)
    by_weight = sorted(features, key=lambda pair: (-round(pair[1], 9), pair[0]))
    by_magnitude = sorted(features, key=lambda pair: (-round(abs(pair[1]), 9), pair[0]))
    sections = {
        "top": by_weight[:10],
        "bottom": by_weight[-10:],
        "largest": by_magnitude[:15],
    }
    expected = [
        (section, rank, *pair)
        for section, pairs in {**sections, "intercept": [intercept]}.items()
        for rank, pair in enumerate(pairs, 1)
    ]
    assert_same_rows(attach.attach_drivers(spark, odd_dir), expected, margin=1e-10)


def test_mini_batch_training_matches_reference(spark, data_dir):
    train, _ = load_cohort(data_dir)
    expected = named_weights(
        train, brute_force.fit_gradient_descent(train, epochs=100, batches=10)[0]
    )
    assert_same_rows(
        attach.attach_minibatch_model(spark, data_dir), expected, margin=1e-9
    )


def test_thousand_gradient_steps_need_few_data_passes(spark, sample_dir):
    original = training.TrainingSet.total
    with patch.object(
        training.TrainingSet, "total", autospec=True, side_effect=original
    ) as total_spy:
        attach.attach_gd_weights(spark, sample_dir)
    assert 0 < total_spy.call_count < 25


def test_outlier_basket_does_not_stall_convergence(spark):
    # Use a weak L2 penalty to simulate a much larger dataset.
    rng, l2 = np.random.default_rng(0), 1e-12
    x = rng.integers(0, 6, (300, 3))
    y = (rng.random(300) < brute_force.sigmoid(x @ [-1.0, 0.5, -0.2] + 1)).astype(int)
    x = np.vstack([x, [10**6, 10**5, 10**5]])
    y = np.append(y, 1)
    schema = "cart_size long, distinct_products long, total_value long, label int"
    examples = made_up.examples(spark, np.column_stack([x, y]).tolist(), schema)
    with patch.object(
        newton, "_newton_steps", side_effect=newton._newton_steps
    ) as steps_spy:
        model = newton.fit(examples, l2)
    assert steps_spy.call_count < 20
    p = np.array(
        [row.p for row in sorted(logistic.score(model, examples, ["c"]).collect())]
    )
    assert np.abs((p - y) @ x).max() < 1e-3


@pytest.mark.parametrize("space", [0, 2000], ids=["no cross terms", "some cross terms"])
def test_weights_match_reference_with_wide_models_and_many_tasks(
    spark, odd_dir, monkeypatch, space
):
    monkeypatch.setattr(newton, "CURVATURE_BYTES", space)
    monkeypatch.setattr(descent, "CURVATURE_BYTES", space)
    monkeypatch.setattr(descent, "GUESS_BYTES", space)
    study, (train, _) = AttachStudy(
        read_lines(spark, odd_dir), ANCHOR, TARGET
    ), load_cohort(odd_dir)
    newton_weights = newton.fit(study.train).select("feature", "weight")
    assert_same_rows(
        newton_weights, named_weights(train, brute_force.fit_newton(train)), margin=1e-6
    )

    monkeypatch.setattr(training, "MIN_TASK_ENTRIES", 1)
    monkeypatch.setattr(training, "MAX_COLLECTED_BYTES", 0)
    batches = descent.assign_mini_batches(study.train, 3)
    gd_weights = descent.fit(batches, TARGET, epochs=2).model.select(
        "feature", "weight"
    )
    assert_same_rows(
        gd_weights,
        named_weights(
            train, brute_force.fit_gradient_descent(train, epochs=2, batches=3)[0]
        ),
    )


def test_area_under_roc_curves_matches_reference_auc(spark, odd_dir):
    train, test = load_cohort(odd_dir)
    curves = attach.attach_roc_curves(spark, odd_dir).toPandas().sort_values("point_no")
    for name, weights in fit_reference_models(train).items():
        curve = curves[curves.model == name]
        auc = brute_force.pairwise_auc(
            test.y, (test.standardized(train) * weights).sum(axis=1)
        )
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(auc)


def test_penalty_sweep(spark, data_dir):
    train, test = load_cohort(data_dir, leak_free=True)
    expected = []
    for l2 in (1, 10, 100, 1000, 10_000):
        p_train, p_test = (
            brute_force.logistic_scores(train, dataset, l2) for dataset in (train, test)
        )
        losses = brute_force.mean_log_loss(train.y, p_train), brute_force.mean_log_loss(
            test.y, p_test
        )
        expected.append((l2, *losses, brute_force.pairwise_auc(test.y, p_test)))
    assert_same_rows(
        attach.attach_penalty_sweep(spark, data_dir), expected, tolerance=1e-6
    )


def test_attach_pair_models_match_reference(spark, data_dir):
    expected = []
    for anchor, target in (
        row.values() for row in brute_force.read_rows(data_dir, "attach_pairs")
    ):
        for leak_free in (False, True) if anchor != target else ():
            train, test = load_cohort(data_dir, anchor, target, leak_free)
            auc = brute_force.pairwise_auc(
                test.y, brute_force.logistic_scores(train, test)
            )
            counts = len(train.y), len(test.y), int(test.y.sum())
            expected.append((anchor, target, leak_free, *counts, auc))
    assert_same_rows(attach.attach_pair_models(spark, data_dir), expected)


def test_addon_models_match_reference_and_score_after_reload(spark, data_dir, tmp_path):
    train_baskets, test_baskets = brute_force.split(brute_force.read_baskets(data_dir))
    model_rows, scores = [], []
    for candidate in brute_force.read_candidates(data_dir):
        train = Dataset(train_baskets, candidate, with_hour=False)
        test = Dataset(test_baskets, candidate, train.names)
        default_weights = [0.0] * len(train.names) + [None]
        weights = (
            brute_force.fit_newton(train).tolist() if train.y.any() else default_weights
        )
        scaler_stats = [*train.x.mean(axis=0).tolist(), None], [
            *train.x.std(axis=0).tolist(),
            None,
        ]
        model_rows += [
            (candidate, *row)
            for row in zip([*train.names, "intercept"], *scaler_stats, weights)
        ]
        p = brute_force.logistic_scores(train, test).tolist()
        scores += zip(test.ids.tolist(), [candidate] * len(p), test.y.tolist(), p)

    fitted = addons.addon_logistic_models(spark, data_dir, str(tmp_path))
    assert_same_rows(fitted, model_rows, margin=1e-7)
    stored_models = Table(spark, f"{tmp_path}/models").read()
    holdout = read_holdout(spark, data_dir)
    assert_same_rows(
        logistic.score(stored_models, holdout.test, holdout.candidates), scores, 1e-5
    )

    top_coefficients = addons.addon_top_coefficients(spark, data_dir).collect()
    for candidate in {row[0] for row in model_rows if row[4]}:
        weights = {row[1]: row[4] for row in model_rows if row[0] == candidate}
        del weights["intercept"]
        actual = sorted(row for row in top_coefficients if row.candidate == candidate)
        magnitudes = sorted(map(abs, weights.values()), reverse=True)[:15]
        assert [abs(weights[row.feature]) for row in actual] == pytest.approx(
            magnitudes
        )
        assert all(
            (row.direction == "raises") == (weights[row.feature] > 0) for row in actual
        )

    offers = sorted(
        (basket_id, -p, name) for basket_id, name, label, p in scores if not label
    )
    expected = [
        (basket_id, rank, name, -p)
        for basket_id in {offer[0] for offer in offers}
        for rank, (_, p, name) in enumerate(
            [o for o in offers if o[0] == basket_id][:3], 1
        )
    ]
    assert_same_rows(addons.addon_top3(spark, data_dir), expected, 1e-5)

    example_basket = next(
        b for b in test_baskets if b.items and not b.items.keys() & holdout.candidates
    )
    items = " | ".join(sorted(example_basket.items))
    expected = [
        (basket_id, items, *rest)
        for basket_id, *rest in expected
        if basket_id == example_basket.id
    ]
    assert_same_rows(addons.addon_example(spark, data_dir), expected, 1e-5)


@pytest.mark.parametrize("leak_free", [False, True])
def test_addon_report(spark, data_dir, tmp_path, leak_free):
    query = addons.addon_report_leak_free if leak_free else addons.addon_report
    ranks = brute_force.trial_ranks(
        data_dir,
        brute_force.logistic_scores,
        priced=False,
        leak_free=leak_free,
        with_hour=False,
    )
    hit_rates = {k: sum(rank <= k for rank in ranks) / len(ranks) for k in (1, 3, 5)}
    popularity = (
        read_holdout(spark, data_dir)
        .baselines(list(hit_rates))
        .where("method = 'popularity'")
    )
    baseline = {k: values for _, k, *values in to_tuples(popularity)}
    expected = [
        (k, len(ranks), rate, rate / k, *baseline[k]) for k, rate in hit_rates.items()
    ]
    assert_same_rows(query(spark, data_dir, str(tmp_path)), expected)
    for name in ("models", "largest_weights", "example"):
        assert not Table(spark, f"{tmp_path}/{name}").read().isEmpty()
