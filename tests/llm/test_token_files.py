"""Test Huffman-coded token files against the tokenizer library and a brute-force optimal code."""

import random
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, create_documents_df
from tillwise.llm import token_files
from tillwise.llm.byte_bpe import TextEncoder
from tillwise.llm.files import tokenizer_file
from tillwise.llm.huffman import BLOCK_TOKENS, CanonicalCode, code_lengths
from tillwise.llm.queries import BYTE_VOCABULARY
from tillwise.sizing import create_small_dataframe


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert lengths[1:] @ np.array(counts) == min_cost


def test_canonical_codes_are_ordered_by_length_and_id():
    stream, _ = CanonicalCode(np.array([2, 1, 3, 3], np.uint8)).encode(np.arange(4))
    assert stream == bytes([0b10_0_110_11, 0b1_0000000])


@pytest.mark.parametrize("symbols", [1, 2, 40])
def test_blocks_decode_independently(symbols):
    ids = np.random.default_rng(1).integers(0, symbols, 5 * BLOCK_TOKENS + 7)
    code = CanonicalCode(code_lengths(2 ** np.arange(symbols), 24))
    stream, checkpoints = code.encode(ids)
    assert (code.decode(stream, checkpoints, len(ids)) == ids).all()
    byte_offset, bit_offset = divmod(checkpoints[3], 8)
    block = code.decode(stream[byte_offset:], np.array([bit_offset]), BLOCK_TOKENS)
    assert (block == ids[3 * BLOCK_TOKENS : 4 * BLOCK_TOKENS]).all()


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(2)
    parts = [*"  \n\t  aZé1.'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    ids, offsets = TextEncoder(Path(tokenizer_file(name)).read_bytes()).encode(
        pa.array(texts), 0
    )
    expected = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        [*e.ids, 0] for e in expected
    ]


def test_edge_case_documents_round_trip_in_order(spark, tmp_path):
    rng = random.Random(3)
    tokenizer_path = tokenizer_file(BYTE_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 250_000),
        *(prose(rng, 30) for _ in range(40)),
    ]
    rows = [(3 * i - 9, text) for i, text in enumerate(texts)]
    rows += [rows[-1], (1 << 62, "far"), (None, "without an id")]
    docs_df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "doc_id bigint, text string"
    )
    path = str(tmp_path / "with space")
    token_files.write(docs_df.withColumn("start", F.lit("clash")), path, tokenizer_path)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        start += len(ids)
    assert (
        sorted(token_files.read(spark, path).collect(), key=lambda row: row.start)
        == expected
    )
    shards = list(Path(path).glob("*.huf"))
    assert (
        len(shards) > 1 and sum(shard.stat().st_size for shard in shards) < 1.3 * start
    )


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    docs_df = create_documents_df(spark, ["some text"])
    tokenizer_path = tokenizer_file(BYTE_VOCABULARY)
    token_files.write(docs_df, str(tmp_path), tokenizer_path)
    with pytest.raises(FileExistsError):
        token_files.write(docs_df, str(tmp_path), tokenizer_path)
    (shard,) = tmp_path.glob("*.huf")
    content = shard.read_bytes()
    shard.write_bytes(content[:-1] + bytes([content[-1] ^ 0x80]))
    with pytest.raises(PythonException, match="damaged"):
        token_files.read(spark, str(tmp_path)).collect()
