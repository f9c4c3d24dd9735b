"""Content-based fingerprints for the fixed-length windows of a text (winnowing).

A window's *anchor* is the minimum hash of its shorter substrings (Schleimer, Wilkerson and Aiken, 2003). Equal windows
have equal anchors, and adjacent windows usually share one, so a whole text run-length encodes to a few rows.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorelake.llm.strings import Words, flatten_binary, split_at_white_space

_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_HASHES = np.random.default_rng(0).integers(1 << 64, size=256, dtype=np.uint64)
# Hash the bytes in chunks small enough to fit in the CPU cache.
_STEP_BYTES = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, each with its text index and window range (end exclusive).

    ``recurs`` is true if the anchor occurs at several positions in the run, which may then contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _substring_hashes(data: np.ndarray, length: int, max_units: int) -> np.ndarray:
    weighted = (_BYTE_HASHES.take(data) if data.itemsize == 1 else data) * _powers(
        _HASH_BASE, max_units
    )[: len(data)]
    sums = np.cumulative_sum(weighted, include_initial=True)
    return (sums[length:] - sums[:-length]) * _powers(
        pow(_HASH_BASE, -1, 1 << 64), max_units
    )[: len(sums) - length]


def _word_hashes(words: Words) -> np.ndarray:
    sums = np.cumprod(np.full(len(words.data) + 1, _HASH_BASE, np.uint64))
    # Scale each word's sum by its distance to the end of the data to make the hash independent of position.
    scales = sums[::-1][words.starts] * np.uint64(
        pow(_HASH_BASE, -len(words.data), 1 << 64)
    )
    sums[1:] *= _BYTE_HASHES.take(words.data)
    np.cumsum(sums, out=sums)
    hashes = (sums[words.ends] - sums[words.starts]) * scales
    return hashes ^ hashes >> np.uint64(32)


def _sliding_argmin(
    hashes: np.ndarray, window_size: int, index_bits: int
) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing high bits only. Ties go to the leftmost."""
    index_mask = np.uint64((1 << index_bits) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def find_anchor_runs(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> AnchorRuns:
    """Group each text's byte windows into anchor runs. If both sizes are equal, a window's anchor is its own hash."""
    return _find_unit_runs(*flatten_binary(texts), window_bytes, anchor_bytes)


def find_word_anchor_runs(
    texts: pa.Array, window_words: int, anchor_words: int
) -> AnchorRuns:
    """Group each text's word windows into anchor runs. Windows are indexed by their first word."""
    words = split_at_white_space(texts)
    return _find_unit_runs(
        _word_hashes(words), words.by_text, window_words, anchor_words
    )


def _find_unit_runs(
    data: np.ndarray, offsets: np.ndarray, window_units: int, anchor_units: int
) -> AnchorRuns:
    """Find the anchor runs in ``data``, whose units are either bytes or word hashes."""
    max_units = _STEP_BYTES + window_units - 1
    # For each change of anchor position, record the window index, the new position and its hash.
    changes = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - window_units + 1, _STEP_BYTES):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + max_units], anchor_units, max_units
        )
        argmins = _sliding_argmin(
            hashes, window_units - anchor_units + 1, max_units.bit_length()
        )
        is_change = np.append(True, argmins[1:] != argmins[:-1])
        is_change[
            offsets[
                slice(
                    *np.searchsorted(offsets, [chunk_start, chunk_start + len(argmins)])
                )
            ]
            - chunk_start
        ] = True
        indices = np.flatnonzero(is_change)
        changes.append(
            np.stack(
                [
                    chunk_start + indices,
                    chunk_start + argmins[indices],
                    hashes[argmins[indices]].view(np.int64),
                ]
            )
        )

    all_changes = np.hstack(changes)
    text_idx = np.searchsorted(offsets, all_changes[0], side="right") - 1
    in_bounds = all_changes[0] + window_units <= offsets[text_idx + 1]
    (start, position, anchor), text_idx = all_changes[:, in_bounds], text_idx[in_bounds]
    is_run_start = np.ones(len(start), bool)
    is_run_start[1:] = (anchor[1:] != anchor[:-1]) | (text_idx[1:] != text_idx[:-1])
    recurs = position[is_run_start] != position[np.roll(is_run_start, -1)]
    start, anchor, text_idx = (
        start[is_run_start],
        anchor[is_run_start],
        text_idx[is_run_start],
    )
    end = np.minimum(
        np.append(start, len(data))[1:], offsets[text_idx + 1] - window_units + 1
    )
    start, end = (
        (bound - offsets[text_idx]).astype(np.int32) for bound in (start, end)
    )
    return AnchorRuns(text_idx, start, end, anchor, recurs)
