"""Canonical, length-limited Huffman codes for token ids."""

import numpy as np

from tillwise.llm.batches import offsets, run_bounds

# A decoder reads 32 bits from a byte boundary, of which 25 are always usable.
MAX_CODE_BITS = 24
BLOCK_TOKENS = 256


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most ``max_bits``, with 0 for ids that never occur.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids):,} ids in at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate((leaves, packages))
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code built from code lengths. Codes are assigned by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        widths = 1 << (self._bits - lengths[used_ids].astype(np.int64))
        # Codes are left-aligned in 64-bit words. Decode tables are indexed by the lookahead bits.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[used_ids] = offsets(widths)[:-1].astype(np.uint64) << (
            64 - self._bits
        )
        self._next_id = np.repeat(used_ids, widths).astype(np.int32)
        self._next_length = np.repeat(lengths[used_ids], widths)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` and return the MSB-first bit stream and each block's starting bit offset."""
        bounds = offsets(self._lengths[ids])
        starts = bounds[:-1]
        shifted_codes = self._codes[ids] >> (starts & 31).view(np.uint64)
        # Codes are shorter than 32 bits, so one starts in every word and may extend into the next.
        windows = np.bitwise_or.reduceat(shifted_codes, run_bounds(starts >> 5)[:-1])
        words = np.zeros(len(windows) + 1, np.uint32)
        words[:-1] = windows >> 32
        words[1:] |= windows.astype(np.uint32)
        return (
            words.astype(">u4").tobytes()[: (bounds[-1] + 7) // 8],
            starts[::BLOCK_TOKENS],
        )

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode the blocks at the given bit offsets in lockstep; return the first ``count`` ids."""
        padded = stream + bytes(4 * BLOCK_TOKENS)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        ids = np.empty((BLOCK_TOKENS, len(positions)), np.int32)
        for row in ids:
            lookahead = windows[positions >> 3] >> (32 - self._bits - (positions & 7))
            lookahead &= (1 << self._bits) - 1
            self._next_id.take(lookahead, out=row, mode="clip")
            positions += self._next_length.take(lookahead, mode="clip")
        return ids.T.ravel()[:count]
