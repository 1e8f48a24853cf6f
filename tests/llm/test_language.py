"""Test language identification on synthetic languages and held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_ordered_by_id,
    prose,
    create_documents_df,
    write_tables,
)
from tillwise.llm import language, queries
from tillwise.sizing import create_small_dataframe

# Languages with disjoint alphabets, more than fit in one byte of the bitmask.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüß"[3 * n : 3 * n + 3] for n in range(10)
}


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(1)
    rows = [(lang, prose(rng, 300, letters)) for lang, letters in ALPHABETS.items()] * 2
    rows += [(None, "abc abc"), ("l0", None), ("l0", "")]
    return language.fit(create_small_dataframe(spark, rows, "lang string, text string"))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labelled_df = queries.read(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .join(labelled_df, "doc_id")
        .filter("held_out")
    )
    rows = held_out_df.collect()
    assert len(rows) > 30
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.97
    assert all(0.5 < row.score <= 1 for row in rows)


def test_distinguishes_many_languages(spark, filters):
    rng = random.Random(2)
    docs_df = create_documents_df(
        spark, [prose(rng, 5, letters).title() for letters in ALPHABETS.values()]
    )
    assert collect_ordered_by_id(
        language.identify(docs_df, filters), "lang_pred"
    ) == list(ALPHABETS)


def test_handles_edge_case_texts_and_column_name_collisions(spark, filters):
    rng = random.Random(3)
    mostly_l1_text = f"{prose(rng, 60_000, 'abc')} {prose(rng, 90_000, 'def')}"
    texts = [None, "", "12 !? ́", "漢字", "a", mostly_l1_text]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"score": F.lit("old"), "count": F.lit(7)}
    )
    result_df = language.identify(docs_df, filters)
    assert collect_ordered_by_id(result_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "l0",
        "l0",
        "l1",
    ]
    assert collect_ordered_by_id(result_df, "score")[:4] == [0, 0, 0, 0]
    assert sorted(result_df.columns) == [
        "count",
        "doc_id",
        "lang_pred",
        "score",
        "text",
    ]


def test_scores_correct_for_bloom_filter_false_positives():
    rng = np.random.default_rng(4)
    slots = (rng.random((1, 1 << language.SLOT_BITS)) < 0.8).astype(np.uint8)
    noise_filters = language.LanguageFilters(
        ["noise"], slots, np.array([0.8**language.PROBES])
    )
    code_points = rng.integers(97, 123, 50_000).astype(np.uint64)
    assert (
        noise_filters.masks(rng.integers(0, 1 << 63, 9999).astype(np.uint64)).mean()
        > 0.45
    )
    assert (
        noise_filters.shares(code_points, np.array([0, len(code_points)]))[0, 0] < 0.03
    )


def test_training_excludes_held_out_and_null_id_documents(spark, tmp_path):
    # Document 5 is held out because the checksum of "5" leaves remainder 2.
    rows = [(5, "abc abc", "xx", None, None), (None, "def def", "yy", None, None)]
    result_df = queries.document_languages(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert set(result_df.collect()) == {(5, True, "und", 0), (None, False, "und", 0)}


def test_filter_at_capacity_keeps_most_frequent_ngrams(spark, monkeypatch):
    monkeypatch.setattr(language, "GRAMS_PER_LANGUAGE", 200)
    rows = [("xx", "often " * 500 + prose(random.Random(5), 500, "abcdghijk"))]
    filters = language.fit(
        create_small_dataframe(spark, rows, "lang string, text string")
    )
    assert 150 < filters.slots.sum() / language.PROBES <= 200
    assert collect_ordered_by_id(
        language.identify(create_documents_df(spark, ["Often!"]), filters), "score"
    ) == [1]


@pytest.mark.parametrize("quota", [100, 30], ids=["all texts", "a sample"])
def test_duplicate_texts_do_not_shrink_training_sample(spark, quota):
    rng = random.Random(6)
    rows = [("xx", prose(rng, 20)) for _ in range(100)]
    baseline, with_duplicates = (
        language.fit(
            create_small_dataframe(spark, examples, "lang string, text string"), quota
        )
        for examples in (rows, rows + rows[:1] * 10_000)
    )
    assert baseline.slots.any() and np.array_equal(
        baseline.slots, with_duplicates.slots
    )
