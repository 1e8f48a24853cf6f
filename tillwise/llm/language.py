"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions
and are packed with one bit per language in each slot, so the AND of an n-gram's slots is a bitmask
of all languages that contain it. A text is assigned the language with the most hits, after
correcting for each filter's false-positive rate.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    OutputSchema,
    with_computed_columns,
    slice_column,
    sanitize_text,
)
from tillwise.llm.hashing import GOLDEN_GAMMA, code_points, mix64, translate
from tillwise.sizing import collect_bounded, get_partition_count, create_small_dataframe
from tillwise.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_GRAM = 5
SPACE = ord(" ")

# At capacity, a filter has a false-positive rate of about 1 in 400.
SLOT_BITS = 20
PROBES = 3
GRAMS_PER_LANGUAGE = 50_000
LEVELS_PER_OCTAVE = 32

# Quotations and boilerplate put nearly every n-gram into every language. Keep an n-gram for a
# language only if its frequency there is at least this fraction of its highest in any language.
MIN_RELATIVE_RATE = 0.2


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``slots[i // 8]`` belongs to ``languages[i]``."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of the languages containing each n-gram, laid out like ``slots``."""
        return np.bitwise_and.reduce(
            [
                self.slots.take(positions, axis=1)
                for positions in _bloom_positions(ngrams)
            ]
        )

    def shares(self, letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Estimate each text's n-gram hit rate per language, corrected for false positives."""
        hits = np.zeros((len(self.languages), len(bounds) - 1))
        totals = np.zeros(len(bounds) - 1)
        for ngrams, is_valid in _hash_ngrams(letters, bounds):
            masks = self.masks(ngrams) * is_valid
            totals += np.add.reduceat(is_valid, bounds[:-1], dtype=np.int32)
            for lang_id, counts in enumerate(hits):
                bits = (masks[lang_id // 8] >> lang_id % 8) & 1
                counts += np.add.reduceat(bits, bounds[:-1], dtype=np.int32)
        fp_rates = self.false_positive_rates[:, None]
        return np.clip((hits / np.maximum(totals, 1) - fp_rates) / (1 - fp_rates), 0, 1)


def fit(examples: DataFrame, texts_per_language: int = 10_000) -> LanguageFilters:
    """Fit language filters on the ``text`` and non-null ``lang`` of ``examples``.

    Each language is trained on a deduplicated, hash-based sample of about ``texts_per_language``
    full texts. The driver collects at most ``GRAMS_PER_LANGUAGE`` hashes per language, for at most
    ``MAX_LANGUAGES`` languages.
    """
    labelled = examples.select("lang", sanitize_text("text").alias("text")).dropna()
    lang_counts = labelled.groupBy("lang").agg(
        F.count("*").alias("count"), F.count_distinct(F.xxhash64("text")).alias("texts")
    )
    lang_stats = collect_bounded(lang_counts, MAX_LANGUAGES, "languages")
    lang_stats.sort(key=lambda row: (-row["count"], row["lang"]))
    sample_fractions = create_small_dataframe(
        examples.sparkSession,
        [
            (row.lang, lang_id, texts_per_language / row.texts)
            for lang_id, row in enumerate(lang_stats)
        ],
        "lang string, language int, fraction double",
    )
    sample = (
        labelled.join(F.broadcast(sample_fractions), "lang")
        .filter(
            F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("fraction") * (1 << 40)
        )
        .select("language", "text")
        .distinct()
    )
    typical_ngrams = _select_typical_ngrams(
        sample.repartition(get_partition_count(sample))
    ).toArrow()

    lang_ids = typical_ngrams["language"].to_numpy()
    ngrams = typical_ngrams["gram"].to_numpy().view(np.uint64)
    slots = np.zeros((-(-len(lang_stats) // 8), 1 << SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(lang_stats))
    for lang_id in range(len(lang_stats)):
        positions = np.unique(
            np.concatenate(_bloom_positions(ngrams[lang_ids == lang_id]))
        )
        slots[lang_id // 8, positions] |= 1 << lang_id % 8
        fill_ratios[lang_id] = len(positions) / slots.shape[1]
    return LanguageFilters([row.lang for row in lang_stats], slots, fill_ratios**PROBES)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams in that language.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if ``filters``
    has no languages. Ties are broken by most training examples, then by language name.
    """
    labels = np.array([*filters.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = np.vstack(
            [filters.shares(*_normalize_letters(texts)), np.zeros(len(texts))]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best = np.where(has_letter, scores.argmax(axis=0), -1)
        return labels[best], scores[best, np.arange(len(texts))]

    return with_computed_columns(
        docs, sanitize_text("text"), predict, "lang_pred string, score double"
    )


def _select_typical_ngrams(sample: DataFrame) -> DataFrame:
    """Select each language's most frequent n-grams among those meeting ``MIN_RELATIVE_RATE``."""
    schema = OutputSchema("language int, gram bigint, uses bigint")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_id in pc.unique(batch["language"]):
                texts = batch["text"].filter(pc.equal(batch["language"], lang_id))
                for chunk in slice_column(texts, 1 << 19):
                    valid_ngrams = [
                        ngrams[is_valid]
                        for ngrams, is_valid in _hash_ngrams(
                            *_normalize_letters(texts[chunk])
                        )
                    ]
                    ngrams, frequencies = np.unique(
                        np.concatenate(valid_ngrams), return_counts=True
                    )
                    yield schema.batch(
                        pa.repeat(lang_id, len(frequencies)),
                        ngrams.view(np.int64),
                        frequencies,
                    )

    partial_counts = sample.mapInArrow(count_ngrams, schema.struct)
    counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rate = F.col("uses") / F.col("total")
    # Bucket frequencies on a log scale, using the low bits of the hash to break ties.
    level = F.floor(LEVELS_PER_OCTAVE * F.log2(F.col("uses") + F.pmod("gram", 64) / 64))
    typical_ngrams = materialize(
        counts.join(F.broadcast(totals), "language")
        .withColumn("relative", rate / F.max(rate).over(Window.partitionBy("gram")))
        .filter(F.col("relative") >= MIN_RELATIVE_RATE)
        .select("language", "gram", level.alias("level"))
    )
    cutoffs = create_small_dataframe(
        sample.sparkSession,
        _compute_cutoffs(typical_ngrams),
        "language int, cut_off bigint",
    )
    top_ngrams = typical_ngrams.join(F.broadcast(cutoffs), "language").filter(
        "level >= cut_off"
    )
    return top_ngrams.select("language", "gram")


def _compute_cutoffs(typical_ngrams: DataFrame) -> list[tuple[int, int]]:
    """Use a histogram to find the lowest frequency level that fits in each language's filter."""
    histogram = typical_ngrams.groupBy("level", "language").count()
    levels = collect_bounded(
        histogram, 64 * LEVELS_PER_OCTAVE * MAX_LANGUAGES, "levels"
    )
    cumulative_counts, cutoffs = Counter(), {}
    for level, lang_id, num_ngrams in sorted(levels, reverse=True):
        cumulative_counts[lang_id] += num_ngrams
        if cumulative_counts[lang_id] <= GRAMS_PER_LANGUAGE:
            cutoffs[lang_id] = level
    return list(cutoffs.items())


def _letter_code(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter codes with one space around each word, and per-text offsets."""
    codes, bounds = code_points(texts)
    letters = translate(codes, _letter_code, np.uint64)
    is_repeated_space = np.zeros(len(letters), bool)
    is_repeated_space[1:] = (letters[1:] == SPACE) & (letters[:-1] == SPACE)
    is_repeated_space[bounds[:-1]] = False
    keep_indices = np.flatnonzero(~is_repeated_space)
    return letters[keep_indices], np.searchsorted(keep_indices, bounds)


def _hash_ngrams(
    letters: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-position n-gram hashes and a validity mask for each n from 2 to ``LONGEST_GRAM``.

    An n-gram is valid if it does not extend past the end of its text.
    """
    rolling_hashes = letters.copy()
    is_valid = np.ones(len(letters), bool)
    for offset in range(1, LONGEST_GRAM):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[:-offset] += letters[offset:]
        is_valid[np.maximum(bounds[1:] - offset, bounds[:-1])] = False
        yield mix64(rolling_hashes), is_valid.copy()


def _bloom_positions(ngrams: np.ndarray) -> list[np.ndarray]:
    """Derive each n-gram's Bloom filter slots from disjoint bit fields of its hash."""
    signed = ngrams.view(np.int64)
    return [
        (signed >> probe * SLOT_BITS) & ((1 << SLOT_BITS) - 1)
        for probe in range(PROBES)
    ]
