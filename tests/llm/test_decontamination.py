"""Test benchmark overlap detection against brute-force greedy string tiling."""

import random
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    prose,
    create_documents_df,
    words,
)
from tillwise.llm.decontamination import drop_contaminated, with_overlaps
from tillwise.llm.tiling import greedy_tiles
from tillwise.sizing import create_small_dataframe


def brute_force_tiles(pattern, text, min_match):
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for i, j in product(range(len(pattern)), range(len(text))):
            length = 0
            while (
                pattern[i + length] is not None
                and pattern[i + length] == text[j + length]
            ):
                length += 1
            longest_match = (
                (i, j, length) if length > longest_match[2] else longest_match
            )
        i, j, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        pattern[i : i + length] = text[j : j + length] = [None] * length


def create_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


TOKENS = st.lists(st.integers(0, 2), max_size=25)


@settings(max_examples=300, deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_finds_all_overlaps_when_benchmark_is_chunked(spark):
    rng = random.Random(1)
    texts, items = (
        [
            " ".join(rng.choices("abc", k=rng.randint(0, max_words)))
            for _ in range(count)
        ]
        for max_words, count in ((50, 40), (16, 15))
    )
    expected = []
    for text in texts:
        tilings = enumerate(
            brute_force_tiles(item.split(), text.split(), 4) for item in items
        )
        overlaps = [
            (
                sum(tile[2] for tile in tiles) / len(items[item_id].split()),
                item_id,
                tiles,
            )
            for item_id, tiles in tilings
            if tiles
        ]
        expected.append(
            sorted((overlap for overlap in overlaps if overlap[0] >= 0.5), reverse=True)
        )
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    result_df = with_overlaps(
        create_documents_df(spark, texts), benchmark_df, part_bytes=150
    )
    assert collect_ordered_by_id(result_df, "overlaps") == expected
    assert sum(map(len, expected)) > 40


def test_drops_reordered_items_and_keeps_clean_and_edge_case_rows(spark):
    rng = random.Random(2)
    sentences = [prose(rng, 6) + "." for _ in range(5)]
    item = " ".join(sentences)
    filler = prose(rng, 100_000)
    contaminated = [
        f"{filler} {item}",
        f" {prose(rng, 30)} ".join(reversed(sentences)),
        re.sub(r"\W+", " ,\n", item.upper()),
    ]
    clean = [
        filler,
        sentences[0],
        " ".join([sentences[1]] * 9),
        " ".join(sorted(item.split())),
    ]
    docs_df = create_documents_df(
        spark, contaminated + clean + EDGE_CASE_TEXTS
    ).withColumn("overlaps", F.lit("own"))
    rows = [
        (1, item),
        (1, item),
        (None, " ".join(words(rng, 9))),
        (2, None),
        (3, ""),
        (4, "a"),
    ]
    result_df = drop_contaminated(
        docs_df.union(docs_df), create_benchmark_df(spark, rows)
    )
    assert result_df.columns == docs_df.columns
    assert collect_ordered_by_id(result_df, "text") == [
        text for text in clean + EDGE_CASE_TEXTS for _ in range(2)
    ]


def test_empty_or_null_text_benchmark_has_no_overlaps(spark):
    for rows in ([], [(1, None)]):
        result_df = with_overlaps(
            create_documents_df(spark, ["a b c d", None]),
            create_benchmark_df(spark, rows),
        )
        assert collect_ordered_by_id(result_df, "overlaps") == [[], []]
