"""Cache token ids per pre-tokenized unit so that frequent words are encoded only once."""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.batches import offsets, concat_ranges, to_lists
from tillwise.llm.hashing import mix64

# Use larger slices than the default, because each distinct unit in a slice costs one lookup.
SLICE_BYTES = 1 << 20

# A full cache uses about 80 MB. A key is a unit's bytes plus its length; units that do not fit in
# a key are not cached.
SLOT_BITS = 21
KEY_BYTES = 24
MAX_IDS = 6 << 20


def to_utf8_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    encoded = [text.encode() for text in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), offsets(list(map(len, encoded)))


class UnitCache:
    """Direct-mapped cache of token ids per unit, a text span whose boundaries no token crosses.

    Each unit hashes to one slot and evicts any existing entry. Keys are compared in full, so hash
    collisions never cause false hits. ``encode_fn`` returns the token ids of each uncached unit.
    """

    def __init__(self, encode_fn: Callable[[list[str]], list[list[int]]]):
        self._encode = encode_fn
        self._keys = np.zeros((1 << SLOT_BITS, KEY_BYTES // 8), np.uint64)
        self._starts = np.zeros(1 << SLOT_BITS, np.uint32)
        self._sizes = np.zeros(1 << SLOT_BITS, np.uint8)
        self._ids = np.zeros(MAX_IDS, np.int32)
        self._used = 0

    def encode(
        self, data: np.ndarray, is_unit_start: np.ndarray, bounds: np.ndarray
    ) -> pa.ListArray:
        """Encode the texts delimited by ``bounds``, split into units at ``is_unit_start`` bytes."""
        is_boundary = np.append(is_unit_start, True)
        is_boundary[bounds] = True
        unit_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(unit_offsets), pa.py_buffer(data)]
        units = pa.Array.from_buffers(
            pa.large_string(), len(unit_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(units.dictionary).take(units.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(unit_offsets, bounds)), ids.values
        )

    def _look_up(self, units: pa.LargeStringArray) -> pa.ListArray:
        keys, is_cacheable = _keys(units)
        slots = mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2]) >> (
            64 - SLOT_BITS
        )
        slots = slots.view(np.int64)
        is_hit = is_cacheable & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        encoded = self._encode(units.take(misses).to_numpy(False).tolist())

        sizes = self._sizes[slots].astype(np.int64)
        sizes[misses] = np.fromiter(map(len, encoded), np.int64)
        ids = np.empty(sizes.sum(), np.int32)
        from_cache = np.repeat(is_hit, sizes)
        ids[from_cache] = self._ids[
            concat_ranges(self._starts[slots[hits]], sizes[hits])
        ]
        ids[~from_cache] = np.fromiter(chain.from_iterable(encoded), np.int32)

        bounds = offsets(sizes)
        cacheable_misses = misses[is_cacheable[misses]]
        target_slots, first_indices = np.unique(
            slots[cacheable_misses], return_index=True
        )
        to_insert = cacheable_misses[first_indices]
        self._remember(
            target_slots,
            keys[to_insert],
            ids[concat_ranges(bounds[to_insert], sizes[to_insert])],
            sizes[to_insert],
        )
        return to_lists(ids, bounds)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        if self._used + len(ids) > MAX_IDS:
            self._keys[:], self._used = 0, 0
            return
        self._keys[slots], self._sizes[slots] = keys, sizes
        self._starts[slots] = self._used + offsets(sizes)[:-1]
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)


def _keys(units: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's cache key (zero-padded bytes, then length) and whether the unit fits."""
    _, offsets_buffer, data_buffer = units.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(units) + 1)
    padded = np.frombuffer(data_buffer.to_pybytes() + bytes(KEY_BYTES), np.uint8)
    lengths = np.minimum(np.diff(bounds), KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(padded, KEY_BYTES)[bounds[:-1]]
    keys *= np.arange(KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < KEY_BYTES
