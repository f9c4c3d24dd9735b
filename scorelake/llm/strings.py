"""Vectorized operations on Arrow binary arrays, using flat NumPy buffers and offsets to avoid Python loops."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorelake.llm.columns import WHITE_SPACE

GROUP_BYTES = 1 << 20

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def flatten_binary(
    strings: pa.Array, dtype: object = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's values as a flat ``dtype`` buffer, along with the n + 1 offsets that delimit them."""
    _, offset_buffer, data = strings.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(strings.type) else np.int32
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, strings.offset + len(strings) + 1
    )[strings.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unflatten_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a flat buffer and offsets. The inverse of ``flatten_binary``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def concat_groups(strings: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate consecutive values into n groups, delimited by the n + 1 ``group_offsets``."""
    data, offsets = flatten_binary(strings)
    return unflatten_binary(data, offsets[group_offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def copy_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy each ``values[start:end]`` slice into a binary array. Slices may overlap."""
    offsets = lengths_to_offsets(ends - starts)
    return unflatten_binary(
        values[
            np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
        ],
        offsets,
    )


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def group_bounds(offsets: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
    """Return the index ranges of consecutive values that start in the same block of ``block_size`` items."""
    return pairwise(
        [
            *np.flatnonzero(np.diff(offsets[:-1] // block_size, prepend=-1)).tolist(),
            len(offsets) - 1,
        ]
    )


def iter_groups(strings: pa.Array, block_size: int = GROUP_BYTES) -> Iterator[pa.Array]:
    return (
        strings[start:end]
        for start, end in group_bounds(flatten_binary(strings)[1], block_size)
    )


@cache
def code_points_in(character_class: str) -> np.ndarray:
    r"""Return a boolean lookup table, indexed by code point, for a regex character class such as ``[\pL\pN]``."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_code_points[0xD800:0xE000] = 0
    data = np.frombuffer(
        all_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = unflatten_binary(data, character_starts(data)).cast(pa.string())
    return pc.match_substring_regex(characters, character_class).to_numpy(
        zero_copy_only=False
    )


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's byte range in ``data``, and the n + 1 offsets that group the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    by_text: np.ndarray

    def values(self) -> pa.Array:
        with_separators = unflatten_binary(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return with_separators.take(np.arange(0, len(with_separators), 2))

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.by_text) - 1), np.diff(self.by_text))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def split_at_white_space(texts: pa.Array) -> Words:
    data, offsets = flatten_binary(texts)
    starts, ends = find_true_runs(_IS_WORD_BYTE.take(data), offsets)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def split_by_character_class(texts: pa.Array, character_class: str) -> Words:
    """Tokenize texts into maximal runs of characters in ``character_class``. The texts must be valid UTF-8."""
    data, offsets = flatten_binary(texts)
    char_offsets = character_starts(data)
    starts, ends = find_true_runs(
        code_points_in(character_class).take(code_points(data)),
        np.searchsorted(char_offsets, offsets),
    )
    return Words(
        data,
        char_offsets[starts],
        char_offsets[ends],
        np.searchsorted(char_offsets[starts], offsets),
    )
