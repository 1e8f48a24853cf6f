"""Tests for the quality classifier. Low-quality texts are synthetic and deliberately corrupted."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    prose,
    create_documents_df,
    words,
    write_tables,
)
from tillwise.llm import quality, queries
from tillwise.sizing import create_small_dataframe


def stutter(rng: random.Random, count: int, letters: str = "abcdefghij") -> str:
    return " ".join(
        word for word in words(rng, count // 10, letters) for _ in range(10)
    )


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


def test_predicts_held_out_labels_accurately(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels")
    scored_df = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id")
    rows = scored_df.filter("held_out").collect()
    assert len(rows) > 10
    assert np.mean([row.quality == row.predicted for row in rows]) >= 0.9


def test_rejects_low_quality_text_with_unseen_words_and_scores_edge_cases(spark):
    rng = random.Random(1)
    docs_df = create_documents_df(
        spark, [(prose if n % 2 else stutter)(rng, 80) for n in range(60)] + [None]
    )
    labels = [(n, n % 2) for n in range(61)] * 2 + [
        (None, 1),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    model = quality.fit(docs_df, create_labels_df(spark, labels), max_examples=50)

    texts = [
        prose(rng, 100_000, "uvwxyz"),
        stutter(rng, 100_000, "uvwxyz"),
        *EDGE_CASE_TEXTS,
    ]
    result_df = quality.score(
        create_documents_df(spark, texts).withColumn("predicted", F.lit("old")), model
    )
    scores = collect_ordered_by_id(result_df, "score")
    assert collect_ordered_by_id(result_df, "predicted") == [
        int(score >= 0.3) for score in scores
    ]
    assert scores[0] > 0.7 and scores[1] < 0.3
    assert scores[2] == scores[3] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("label, predicted", [(0, 0), (1, 1)])
def test_single_class_model_always_predicts_that_class(spark, label, predicted):
    docs_df = create_documents_df(spark, ["some words", "other words", None])
    model = quality.fit(docs_df, create_labels_df(spark, [(0, label)]))
    assert (
        collect_ordered_by_id(quality.score(docs_df, model), "predicted")
        == [predicted] * 3
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_id = spark.range(50).filter("crc32(string(id)) % 5 = 0").first().id
    tables = {
        "documents": [(held_out_id, "junk", None, None, None)],
        "labels": [(held_out_id, 0, 0)],
    }
    result_df = queries.quality_scores(spark, write_tables(spark, tmp_path, **tables))
    assert result_df.collect() == [(held_out_id, True, 0.5, 1)]


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["go go", "go on", "", "on | On!", "!"]
    features, offsets = quality.extract_ngram_features(pa.array(texts))
    expected = [
        quality.extract_ngram_features(pa.array([text]))[0].tolist() for text in texts
    ]
    assert [
        doc_features.tolist() for doc_features in np.split(features, offsets[1:-1])
    ] == expected


def test_coordinate_descent_minimizes_the_hinge_objective(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-9)
    monkeypatch.setattr(quality, "MAX_EPOCHS", 3000)
    rng = np.random.default_rng(2)
    signs = rng.choice([-1, 1], 60)
    feature_mask = rng.random((60, 8)) < 0.5 + 0.2 * np.outer(
        signs, np.linspace(-1, 1, 8)
    )
    rows = [np.flatnonzero(row) for row in feature_mask]

    ratios = quality.log_count_ratios(rows, signs.tolist())[:8]
    p, q = (1 + feature_mask[signs == sign].sum(axis=0) for sign in (1, -1))
    assert ratios == pytest.approx(np.log(p / p.sum() / (q / q.sum())), abs=1e-6)

    scaled = feature_mask * ratios
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-30)
    design = np.column_stack((scaled, np.ones(60))) * signs[:, None]
    fitted_weights = np.append(
        *quality.dual_coordinate_descent(rows, signs.tolist(), ratios, 1.0)
    )
    points = fitted_weights + np.vstack((np.zeros(9), rng.normal(0, 0.01, (2000, 9))))
    objective = (points**2).sum(axis=1) / 2 + np.maximum(
        1 - points @ design.T, 0
    ).sum(axis=1)
    assert objective.argmin() == 0
