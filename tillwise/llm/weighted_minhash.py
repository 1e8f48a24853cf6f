"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity. The algorithm needs three random values per element and sample. These are precomputed
in three pools, and separate bit fields of an element's hash give its offset into each pool.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.hashing import GOLDEN_GAMMA, mix64

POOL_BITS = 20
ELEMENT_BATCH_SIZE = 256


class Sampler:
    """Computes weighted MinHash signatures of ``count`` samples. Deterministic for a given seed."""

    def __init__(self, count: int, seed: bytes):
        rng = np.random.default_rng(list(seed))
        pool_size = (1 << POOL_BITS) + count - 1

        def to_windows(pool: np.ndarray) -> np.ndarray:
            return sliding_window_view(pool.astype(np.float32), count)

        self.count = count
        self._r = to_windows(rng.gamma(2, size=pool_size))
        self._log_c = to_windows(np.log(rng.gamma(2, size=pool_size)))
        self._beta = to_windows(rng.random(pool_size))

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a non-empty set's signature: each sample hashes an element and its weight level."""
        elements = elements.view(np.uint64)
        sample_idx = np.arange(self.count)
        shifts = POOL_BITS * np.arange(3)[:, None]
        pool_offsets = (mix64(elements).view(np.int64) >> shifts) & (
            (1 << POOL_BITS) - 1
        )
        log_weights = np.log(weights).astype(np.float32)[:, None]
        min_log_a = np.full(self.count, np.inf, np.float32)
        signature = np.zeros(self.count, np.uint64)
        for start in range(0, len(elements), ELEMENT_BATCH_SIZE):
            chunk = slice(start, start + ELEMENT_BATCH_SIZE)
            r = self._r[pool_offsets[0, chunk]]
            beta = self._beta[pool_offsets[1, chunk]]
            levels = np.floor(log_weights[chunk] / r + beta)
            log_a = self._log_c[pool_offsets[2, chunk]] - r * (levels - beta + 1)

            best_idx = log_a.argmin(axis=0)
            chunk_min = log_a[best_idx, sample_idx]
            best_levels = levels[best_idx, sample_idx].astype(np.int64)
            hashes = (
                elements[chunk][best_idx] + best_levels.view(np.uint64) * GOLDEN_GAMMA
            )
            signature = np.where(chunk_min < min_log_a, hashes, signature)
            min_log_a = np.minimum(min_log_a, chunk_min)
        return signature

    def band_keys(
        self, elements: np.ndarray, weights: np.ndarray, num_bands: int
    ) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        hashes = mix64(
            mix64(self.samples(elements, weights))
            + np.arange(self.count, dtype=np.uint64)
        )
        return hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
