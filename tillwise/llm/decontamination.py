"""Benchmark decontamination: detect documents containing a benchmark item, even if reordered.

Documents are joined to items on seeds: shared n-grams of ``min_match`` words. A pair's shared
seeds give an upper bound on item coverage, and pairs that could reach the threshold are verified
with greedy string tiling. Word matching ignores case and punctuation.

The benchmark is the small side of the join and is shipped in the task closure, so documents are
never shuffled. Its size is measured first; a large benchmark is split into parts, with one pass
over the corpus per part.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    with_computed_columns,
    concat_ranges,
    run_bounds,
    chunk_by_size,
    temp_column_name,
    sanitize_text,
)
from tillwise.llm.hashing import ngram_hashes, segment_ids, word_hashes
from tillwise.llm.tiling import greedy_tiles
from tillwise.workspace import materialize

# Shorter tiles occur by chance in long texts, and longer ones would miss short sentences.
MIN_MATCH = 4
MIN_COVERAGE = 0.5

PART_BYTES = 4 << 20
PREFILTER_BITS = 22
SEED_PAIR_BATCH_SIZE = 1 << 20

OVERLAPS_SCHEMA = (
    "array<struct<coverage: double, item_id: bigint, "
    "tiles: array<struct<item_start: int, doc_start: int, length: int>>>>"
)


def with_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    output_col: str = "overlaps",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add a column of the ``benchmark`` items (item_id, text) found in each document's ``text``.

    An item matches if tiles of at least ``min_match`` words cover at least ``min_coverage`` of its
    words. Each entry contains the coverage, the item id and the tiles as word offsets. Entries are
    sorted by coverage, then item id, both descending. Null or empty texts and items shorter than
    ``min_match`` words never match. Benchmark items are deduplicated.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_parts = math.ceil(total_bytes / part_bytes)
    matches_col = temp_column_name()

    docs = docs.withColumn(output_col, F.array().cast(OVERLAPS_SCHEMA))
    for part in range(num_parts):
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_parts) == part
        )
        index = SeedIndex(part_items.toArrow(), min_match)
        search = partial(_find_overlaps, index, min_coverage)
        docs = with_computed_columns(
            docs, sanitize_text("text"), search, f"{matches_col} {OVERLAPS_SCHEMA}"
        )
        docs = docs.withColumn(
            output_col, F.sort_array(F.concat(output_col, matches_col), False)
        ).drop(matches_col)
        if part < num_parts - 1:
            docs = materialize(docs)
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving the schema."""
    overlaps_col = temp_column_name()
    annotated = with_overlaps(docs, benchmark, min_match, min_coverage, overlaps_col)
    return annotated.filter(F.size(overlaps_col) == 0).drop(overlaps_col)


class SeedIndex:
    """Inverted index from seed hashes to their word offsets in a set of benchmark items."""

    def __init__(self, items: pa.Table, width: int):
        self.width = width
        self.item_ids = items["item_id"].to_pylist()
        self.words, self.bounds = word_hashes(items["text"])
        self.lengths = np.diff(self.bounds)
        seeds, seed_bounds = ngram_hashes(self.words, self.bounds, width)
        positions = concat_ranges(self.bounds[:-1], np.diff(seed_bounds))
        full_width_indices = np.flatnonzero(
            self.lengths[segment_ids(seed_bounds)] >= width
        )
        order = full_width_indices[np.argsort(seeds[full_width_indices])]
        self._places = positions[order]
        self._runs = run_bounds(seeds[order])
        self._seeds = seeds[order][self._runs[:-1]]
        self._screen = np.zeros(1 << PREFILTER_BITS, bool)
        self._screen[self._seeds >> (64 - PREFILTER_BITS)] = True

    def find(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``seeds`` and return each match's input position and its id in the index."""
        candidates = np.flatnonzero(
            self._screen[(seeds >> (64 - PREFILTER_BITS)).view(np.int64)]
        )
        seed_ids = np.searchsorted(self._seeds, seeds[candidates]).clip(
            max=len(self._seeds) - 1
        )
        is_match = self._seeds[seed_ids] == seeds[candidates]
        return candidates[is_match], seed_ids[is_match]

    def candidates(
        self, texts: np.ndarray, seed_ids: np.ndarray, min_coverage: float
    ) -> Iterator[tuple[int, int]]:
        """Yield (text, item) index pairs whose shared seeds cover ``min_coverage`` of the item."""
        texts, seed_ids = np.divmod(np.unique(texts << 32 | seed_ids), 1 << 32)
        seed_counts = np.diff(self._runs)[seed_ids]
        text_bounds = run_bounds(texts)
        for chunk in chunk_by_size(
            np.add.reduceat(seed_counts, text_bounds[:-1]), SEED_PAIR_BATCH_SIZE
        ):
            hits = slice(text_bounds[chunk.start], text_bounds[chunk.stop])
            positions = self._places[
                concat_ranges(self._runs[seed_ids[hits]], seed_counts[hits])
            ]
            keys = np.sort(np.repeat(texts[hits], seed_counts[hits]) << 32 | positions)
            covered_words = np.diff(keys, append=keys[-1] + self.width).clip(
                max=self.width
            )
            text_idx, position = np.divmod(keys, 1 << 32)
            item_idx = np.searchsorted(self.bounds, position, "right") - 1
            pair_starts = run_bounds(text_idx << 32 | item_idx)[:-1]
            max_coverage = (
                np.add.reduceat(covered_words, pair_starts)
                / self.lengths[item_idx[pair_starts]]
            )
            selected = pair_starts[max_coverage >= min_coverage]
            yield from zip(text_idx[selected].tolist(), item_idx[selected].tolist())

    def tile(
        self, item_idx: int, words: np.ndarray, seeds: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Tile an item against a text. Only words covered by shared seeds need to be compared."""
        pattern = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
        item_seeds, _ = ngram_hashes(pattern, np.array([0, len(pattern)]), self.width)
        starts = np.flatnonzero(np.isin(seeds, item_seeds))
        positions = np.unique(starts[:, None] + np.arange(self.width))
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        text = np.insert(words[positions].astype(object), gaps, None)
        positions = np.insert(positions, gaps, -1).tolist()
        tiles = greedy_tiles(pattern.tolist(), text.tolist(), self.width)
        return [
            (item_start, positions[text_start], length)
            for item_start, text_start, length in tiles
        ]


def _find_overlaps(
    index: SeedIndex, min_coverage: float, texts: pa.Array
) -> list[list]:
    words, bounds = word_hashes(texts)
    seeds, seed_bounds = ngram_hashes(words, bounds, index.width)
    positions, seed_ids = index.find(seeds)
    text_indices = np.searchsorted(seed_bounds, positions, "right") - 1
    overlaps = [[] for _ in range(len(texts))]
    for text_idx, item_idx in index.candidates(text_indices, seed_ids, min_coverage):
        text_seeds = seeds[seed_bounds[text_idx] : seed_bounds[text_idx + 1]]
        tiles = index.tile(
            item_idx, words[bounds[text_idx] : bounds[text_idx + 1]], text_seeds
        )
        coverage = sum(length for _, _, length in tiles) / int(index.lengths[item_idx])
        if coverage >= min_coverage:
            overlaps[text_idx].append((coverage, index.item_ids[item_idx], tiles))
    return [overlaps]
