"""Text quality classifier using a support vector machine with naive Bayes features (NBSVM).

Each text is represented by binary token n-gram features. These are scaled by the log-count ratio of
the two classes (Wang and Manning, 2012), then L2-normalized so that scores are comparable across
text lengths. A linear model is trained with hinge loss using dual coordinate descent (Hsieh et
al., 2008).

Features also include n-grams of token shapes: capitalization, digits, symbols and repetition.
These generalize to low-quality text made of out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    OutputSchema,
    with_computed_columns,
    from_lists,
    run_bounds,
    sanitize_text,
    to_lists,
)
from tillwise.llm.hashing import (
    code_points,
    ngram_hashes,
    segment_ids,
    span_hashes,
    translate,
    word_code,
)

FEATURE_BITS = 20
TOKEN_GRAMS = (1, 2)
SHAPE_GRAMS = (1, 2, 4)

# Rarer n-grams would let the model overfit by memorizing individual examples.
MIN_EXAMPLES_PER_FEATURE = 3

MAX_EPOCHS = 100
TOLERANCE = 0.01

# Maps margins of -1 and +1 to scores of 0.05 and 0.95.
MARGIN_SLOPE = 3.0

_BLANK, _LINE_END, _SYMBOL, _LOWER, _UPPER, _DIGIT = range(6)


@dataclass(frozen=True)
class QualityModel:
    """Fitted model parameters: a log-count ratio and weight per hashed n-gram, and an intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_ids = segment_ids(offsets)
        values = self.ratios[features]
        dot_products = np.bincount(
            text_ids, values * self.weights[features], len(offsets) - 1
        )
        norms = np.sqrt(np.bincount(text_ids, values * values, len(offsets) - 1))
        return dot_products / np.where(norms > 0, norms, 1) + self.intercept


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_total_ngrams: int = 12_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the full texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    Documents are sampled in id hash order until the sample reaches ``max_examples`` documents or
    ``max_total_ngrams`` n-grams. Null ids and invalid labels are ignored, and duplicate ids keep
    the first text in sort order. With only one class, the model predicts that class for every
    text; with no examples, every text scores 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", "label")
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .distinct()
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "label")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_df.groupBy(sampled_labels.columns).agg(
        F.min("text").alias("text")
    )
    features_df = with_computed_columns(
        examples,
        sanitize_text("text"),
        lambda texts: [to_lists(*extract_ngram_features(texts))],
        "grams array<int>",
    )
    schema = OutputSchema(
        "features array<int>, ratios array<float>, weights array<float>, bias double"
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, targets, total_ngrams = [], [], 0
        for batch in batches:
            features, offsets = from_lists(batch["grams"])
            for row, label in zip(
                np.split(features, offsets[1:-1]), batch["label"].to_pylist()
            ):
                if total_ngrams < max_total_ngrams:
                    rows.append(row)
                    targets.append(2 * label - 1)
                    total_ngrams += len(row)
        ratios = log_count_ratios(rows, targets)
        weights, intercept = dual_coordinate_descent(rows, targets, ratios, cost)
        indices = np.flatnonzero(ratios).astype(np.int32)
        yield schema.batch(
            [indices],
            [ratios[indices]],
            [weights[indices].astype(np.float32)],
            [intercept],
        )

    training_df = features_df.select("draw", "label", "grams").repartition(1)
    sorted_df = training_df.sortWithinPartitions("draw", "label")
    params = sorted_df.mapInArrow(train_partition, schema.struct).toArrow()
    ratios, weights = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    indices, _ = from_lists(params["features"])
    ratios[indices], weights[indices] = (
        from_lists(params["ratios"])[0],
        from_lists(params["weights"])[0],
    )
    return QualityModel(ratios, weights, float(params["bias"].to_numpy().sum()))


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (a sigmoid of the full text's margin) and ``predicted`` columns.

    ``predicted`` is 1 if ``score >= threshold``. Null and empty texts use only the intercept.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            0.5
            + 0.5
            * np.tanh(MARGIN_SLOPE / 2 * model.margins(*extract_ngram_features(texts)))
        ]

    scored_df = with_computed_columns(
        docs, sanitize_text("text"), score_batch, "score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array with per-text offsets."""
    tokens, shapes, offsets = _tokenize(texts)
    key_arrays = []
    for sequence, ngram_sizes in ((tokens, TOKEN_GRAMS), (shapes, SHAPE_GRAMS)):
        for ngram_size in ngram_sizes:
            ngrams, ngram_offsets = ngram_hashes(sequence, offsets, ngram_size)
            features = (ngrams >> (64 - FEATURE_BITS)).view(np.int64)
            key_arrays.append(segment_ids(ngram_offsets) << FEATURE_BITS | features)
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[run_bounds(keys)[:-1]]
    feature_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), feature_offsets


def log_count_ratios(rows: list[np.ndarray], targets: list[int]) -> np.ndarray:
    """Return each feature's Laplace-smoothed log-count ratio ln(p / q), or 0 for rare features."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for row, target in zip(rows, targets):
        counts[int(target > 0), row] += 1
    is_frequent = counts.sum(axis=0) >= MIN_EXAMPLES_PER_FEATURE
    smoothed = counts[:, is_frequent] + 1.0
    negative, positive = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(set(targets)) == 2:
        ratios[is_frequent] = np.log(positive / negative)
    return ratios


def dual_coordinate_descent(
    rows: list[np.ndarray], targets: list[int], ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Minimize (|w|^2 + b^2) / 2 + cost * sum(hinge loss), updating one dual variable at a time.

    Stops when all projected gradients are below ``TOLERANCE``, or after ``MAX_EPOCHS`` epochs.
    """
    vectors = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in rows]
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    weights = np.zeros(len(ratios))
    intercept = 0.0
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = (
                targets[i] * (float(weights[rows[i]] @ vectors[i]) + intercept) - 1
            )
            step = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost) - alphas[i]
            if step:
                alphas[i] += step
                weights[rows[i]] += step * targets[i] * vectors[i]
                intercept += step * targets[i]
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < TOLERANCE:
            break
    return weights, intercept


def _char_class(character: str) -> int:
    if word_code(character):
        return (
            _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER
        )
    return (
        _LINE_END if character == "\n" else _BLANK if character.isspace() else _SYMBOL
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split into words, symbol runs and newlines; return hashes, shapes and per-text offsets."""
    codes, offsets = code_points(texts)
    char_classes = translate(codes, _char_class, np.uint8)
    run_offsets = run_bounds(np.minimum(char_classes, _LOWER))
    is_token = char_classes[run_offsets[:-1]] != _BLANK
    starts = run_offsets[:-1][is_token]
    ends = run_offsets[1:][is_token]
    lowercased = translate(
        codes, lambda character: ord(character.lower()[0]), np.uint64
    )
    tokens = span_hashes(lowercased, starts, ends)
    offsets = np.searchsorted(starts, offsets)

    is_repeat = np.zeros(len(tokens) + 1, np.uint64)
    is_repeat[1:-1] = tokens[1:] == tokens[:-1]
    is_repeat[offsets] = 0
    word_shapes = (
        is_repeat[:-1] << 6 | char_classes[starts] << 3 | char_classes[ends - 1]
    )
    return (
        tokens,
        np.where(char_classes[starts] >= _LOWER, word_shapes, ~tokens),
        offsets,
    )
