"""Test near-duplicate detection against exact pairwise weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import words
from tillwise.llm import queries
from tillwise.llm.components import connected_components
from tillwise.llm.scratch import Scratch
from tillwise.llm.weighted_minhash import Sampler
from tillwise.sizing import create_small_dataframe
from tillwise.sources.files import Location


def brute_force_clusters(texts):
    texts, shingle_counts = [text or "" for text in texts], {}
    for text in texts:
        tokens = re.findall(r"[^\W_]+", text.lower())
        shingle_counts[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        s: 1 + math.log((1 + len(shingle_counts)) / (1 + n))
        for s, n in doc_freq.items()
    }
    tf = {
        text: {s: 1 + math.log(n) for s, n in counts.items()}
        for text, counts in shingle_counts.items()
    }
    tf_idf = {
        text: {s: w * idf[s] for s, w in vector.items()} for text, vector in tf.items()
    }
    labels = {text: texts.index(text) for text in shingle_counts}
    for weights in (tf_idf, tf):
        totals = {text: sum(vector.values()) for text, vector in weights.items()}
        for a, b in combinations(shingle_counts, 2):
            intersection = sum(
                min(weights[a][s], weights[b][s])
                for s in shingle_counts[a].keys() & shingle_counts[b].keys()
            )
            if (
                intersection
                and intersection / (totals[a] + totals[b] - intersection) >= 0.8
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    text: low if label == high else label
                    for text, label in labels.items()
                }
    return [labels[text] for text in texts]


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for position, word in zip(
        rng.sample(range(len(edited)), n_edits), words(rng, n_edits)
    ):
        edited[position] = word
    return edited


@pytest.mark.parametrize("size, shared", [(3, 2), (300, 260), (30_000, 26_000)])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, shared):
    rng = np.random.default_rng(1)
    compute_signature = Sampler(5000, b"seed").samples
    elements = rng.integers(0, 1 << 63, size)
    a = rng.uniform(1, 20, size)
    b = np.where(np.arange(size) < shared, a * rng.uniform(0.5, 1.5, size), 0)
    collision_rate = (
        compute_signature(elements, a)
        == compute_signature(elements[:shared], b[:shared])
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02
    )


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(500, n) for n in range(400, 500)]
        + [(900, 900)]
    )
    with Scratch(spark) as scratch:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint"), scratch, 60
        )
        roots, (file, *_) = dict(components_df.collect()), components_df.inputFiles()
    assert [
        len({roots[n] for n in nodes}) for nodes in (range(151), range(400, 501))
    ] == [1, 1]
    assert roots[0] != roots[500] and len(roots) == 252
    assert not Location(spark, file).exists()
