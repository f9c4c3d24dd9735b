"""Memoization cache for expensive per-word functions, compact enough to hold millions of words."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorelake.llm.strings import as_bytes, flatten_binary

_SLOT_BITS = 22
_MULTIPLIERS = np.random.default_rng(0).integers(1 << 32, size=64, dtype=np.uint32) | 1


def _hash_to_slots(keys: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary(keys)
    byte_positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.cumulative_sum(
        data * _MULTIPLIERS[byte_positions & 63], dtype=np.uint32, include_initial=True
    )
    return np.diff(prefix_sums[offsets]) >> 32 - _SLOT_BITS


class MemoCache:
    """Applies ``compute`` to arrays of byte strings, computing results only for cache misses.

    Keys and results are interleaved in a single buffer, which is cleared when full. Each hash slot points to the most
    recent entry with that hash, and the stored key is compared on lookup to guard against collisions.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], list[bytes]], size_bytes: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._data = np.empty(size_bytes, np.uint8)
        # Entry 0 is the sentinel for an empty slot.
        self._offsets = np.zeros(size_bytes // 8 + 2, np.int32)
        self._count = 1

    def _entries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers)

    def _remember(self, slots: np.ndarray, pairs: pa.Array) -> None:
        data, offsets = flatten_binary(pairs)
        first_entry = self._count
        used_bytes = int(self._offsets[self._count])
        if used_bytes + len(data) > len(self._data) or first_entry + len(offsets) > len(
            self._offsets
        ):
            self._slots[:], self._count = 0, 1
            return
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[first_entry : first_entry + len(offsets)] = used_bytes + offsets
        self._count += len(pairs)
        self._slots[slots] = np.arange(first_entry, self._count, 2)

    def distinct(self, keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct keys, and each input key's index into those results."""
        encoded = keys.dictionary_encode()
        entries = self._entries()
        slots = _hash_to_slots(encoded.dictionary)
        entry_ids = self._slots[slots]
        is_hit = pc.equal(entries.take(entry_ids), encoded.dictionary).to_numpy(
            zero_copy_only=False
        ) & (entry_ids > 0)
        misses = as_bytes(encoded.dictionary.filter(~is_hit))
        pairs = pa.array(
            list(chain.from_iterable(zip(misses, self._compute(misses), strict=True))),
            pa.binary(),
        )
        results = pa.concat_arrays(
            [
                entries.take(entry_ids[is_hit] + 1),
                pairs.take(np.arange(1, len(pairs), 2)),
            ]
        )
        result_indices = (
            np.where(
                is_hit, np.cumsum(is_hit), np.count_nonzero(is_hit) + np.cumsum(~is_hit)
            )
            - 1
        )
        self._remember(slots[~is_hit], pairs)
        return results, result_indices[encoded.indices.to_numpy()]

    def __call__(self, keys: pa.Array) -> pa.Array:
        results, result_indices = self.distinct(keys)
        return results.take(result_indices)
