"""Test streaming Viterbi against exhaustive search, and its token IDs against SentencePiece."""

import random
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    prose,
    create_documents_df,
)
from tillwise.llm import pieces, queries
from tillwise.llm.files import tokenizer_file
from tillwise.llm.viterbi import Segmenter
from tillwise.sizing import create_small_dataframe


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_file(queries.PIECE_MODEL)


def best_score(text: str, scores: dict[str, float]) -> float:
    prefixes = (piece for piece in scores if text.startswith(piece))
    return max(
        (scores[p] + best_score(text[len(p) :], scores) for p in prefixes), default=0
    )


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", max_size=12),
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.floats(-9, -1), max_size=12
    ),
)
def test_streaming_viterbi_finds_optimal_segmentation(text, extra_scores):
    scores = {"a": -5.0, "b": -6.0, **extra_scores}
    segmentation = list(Segmenter(scores, by_merges=False).pieces(text))
    assert "".join(segmentation) == text
    assert sum(scores[piece] for piece in segmentation) == pytest.approx(
        best_score(text, scores)
    )


def test_segmenter_yields_pieces_from_unbounded_stream():
    segmenter = Segmenter(
        {"a": -3, "b": -3, "ab": -1, "bc": -2, "ca": -9}, by_merges=False
    )
    assert list(islice(segmenter.pieces(cycle("abc?")), 6)) == ["a", "bc", "?"] * 2


def test_token_ids_match_sentencepiece_on_edge_case_strings(model_file):
    rng = random.Random(1)
    fragments = [*"    ==--..aetnh1\né▁漢🙂", "the", "ing", " " * 9]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    token_ids = pieces.PieceCodec(Path(model_file).read_bytes()).encode(pa.array(texts))
    assert token_ids.to_pylist() == SentencePieceProcessor(
        model_file=model_file
    ).encode(texts)


def test_documents_and_edge_case_texts_round_trip(spark, sample_dir, model_file):
    texts = collect_ordered_by_id(queries.read(spark, sample_dir, "documents"), "text")
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(random.Random(2), 300_000, "abc"),
    ]
    encoded_df = pieces.encode(
        create_documents_df(spark, texts).withColumn("ids", F.lit("old")), model_file
    )
    rows = sorted(encoded_df.collect())
    expected_texts = [text or "" for text in texts]
    assert [row.ids for row in rows] == SentencePieceProcessor(
        model_file=model_file
    ).encode(expected_texts)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert (
        collect_ordered_by_id(
            pieces.decode(encoded_df.drop("text"), model_file), "text"
        )
        == expected_texts
    )


def test_flags_lossy_encoding_and_decodes_edge_case_ids(spark, model_file):
    assert collect_ordered_by_id(
        pieces.encode(create_documents_df(spark, ["a▁b"]), model_file), "round_trip"
    ) == [False]
    edge_case_ids = [None, [], [1, None, 2], [258]]
    ids_df = create_small_dataframe(
        spark, enumerate(edge_case_ids), "doc_id int, ids array<int>"
    )
    assert collect_ordered_by_id(pieces.decode(ids_df, model_file), "text") == [
        "",
        "",
        "",
        "�",
    ]
