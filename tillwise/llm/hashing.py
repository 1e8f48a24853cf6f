"""Vectorized hashing of characters, words and word n-grams over batches of texts."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillwise.llm.batches import offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent Karp-Rabin hash of each span of ``values``."""
    count = len(values)
    powers = np.cumprod(np.full(count + 1, GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    aligned = (prefix_sums[ends] - prefix_sums[starts]) * powers[count - starts]
    return mix64(aligned * np.uint64(pow(GOLDEN_GAMMA, -count, 1 << 64)))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return all code points and per-text offsets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return codes.astype(np.intp), offsets([len(text) for text in padded])


def translate(
    codes: np.ndarray, map_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling ``map_char`` once per distinct character."""
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    table = np.zeros(len(counts), dtype)
    table[distinct_codes] = [map_char(chr(code)) for code in distinct_codes.tolist()]
    return table[codes]


def word_code(character: str) -> int:
    """Return the lowercase code point of a letter, mark or digit, or 0 for a word separator."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in ``texts`` and per-text offsets into the hashes.

    A word is a run of letters, marks and digits. Hashes are case-insensitive.
    """
    codes, bounds = code_points(texts)
    values = translate(codes, word_code, np.uint64)
    word_boundaries = np.flatnonzero(np.diff(values != 0)) + 1
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    return span_hashes(values, starts, ends), np.searchsorted(starts, bounds)


def ngram_hashes(
    tokens: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's n-grams of ``width`` tokens, and per-text offsets.

    A text shorter than ``width`` produces one hash of all its tokens, or none if it has no tokens.
    """
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, width), counts)
    return span_hashes(tokens, starts, ends), offsets(counts)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets in ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
