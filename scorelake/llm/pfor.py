"""Patched frame-of-reference (PFOR) compression of 32-bit ids (Zukowski et al., ICDE 2006).

Each block stores 128 ids as deltas from their minimum::

    base      4 bytes   the minimum, little-endian
    width     1 byte    bits stored per delta, enough for the chosen percentile
    patches   1 byte    number of deltas that exceed the bit width
    extra     1 byte    overflow bytes needed by the largest patch
    planes    16 bytes per bit plane, least significant first
    positions 1 byte per patch: its index in the block
    overflow  for each overflow byte, least significant first, that byte of every patch

Encoding and decoding are vectorized: each block is a row of a matrix with every section padded to its maximum size,
and a mask marks the bytes that are actually stored.
"""

from __future__ import annotations

import math

import numpy as np

from scorelake.llm.tokens import TOKEN_ID_DTYPE

BLOCK_IDS = 128
PERCENTILE = 90.0

_HEADER_BYTES = 7
_PLANE_BYTES = BLOCK_IDS // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint8)


def _section_masks(
    width: np.ndarray, n_patches: np.ndarray, extra_bytes: np.ndarray
) -> list[np.ndarray]:
    """Return byte masks for the header, bit planes, patch positions and each overflow byte."""
    is_patch = np.arange(n_patches.max()) < n_patches[:, None]
    return [
        np.ones((len(width), _HEADER_BYTES), bool),
        (np.arange(width.max()) < width[:, None]).repeat(_PLANE_BYTES, axis=1),
        is_patch,
        *[
            is_patch & (byte < extra_bytes[:, None])
            for byte in range(extra_bytes.max())
        ],
    ]


def encode_blocks(
    ids: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty ``ids``, padding with the last id. Return the concatenated blocks and their sizes in bytes."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"the percentile must be above 0 and at most 100, not {percentile}"
        )
    blocks = np.pad(ids, (0, -len(ids) % BLOCK_IDS), mode="edge").reshape(-1, BLOCK_IDS)
    base = blocks.min(axis=1, keepdims=True)
    deltas = blocks - base
    width = _bit_lengths(
        np.sort(deltas, axis=1)[:, math.ceil(BLOCK_IDS * percentile / 100) - 1]
    )
    overflow = deltas >> width[:, None]
    block, positions = np.nonzero(overflow)
    n_patches = np.bincount(block, minlength=len(blocks)).astype(np.uint8)
    extra_bytes = (_bit_lengths(overflow.max(axis=1)) + 7) // 8

    masks = _section_masks(width, n_patches, extra_bytes)
    columns = [
        base.astype(TOKEN_ID_DTYPE).view(np.uint8),
        np.column_stack([width, n_patches, extra_bytes]),
    ]
    columns += [
        np.packbits(deltas & (1 << bit) != 0, axis=1) for bit in range(width.max())
    ]
    for values in [
        positions,
        *[overflow[block, positions] >> 8 * byte for byte in range(extra_bytes.max())],
    ]:
        columns.append(np.zeros(masks[2].shape, np.uint8))
        columns[-1][masks[2]] = values.astype(np.uint8)
    byte_mask = np.hstack(masks)
    return np.hstack(columns)[byte_mask], np.count_nonzero(byte_mask, axis=1)


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode all ids, including padding. ``data`` must be exactly the one or more blocks at offsets ``starts``."""
    width, n_patches, extra_bytes = (
        data[starts + field] for field in range(TOKEN_ID_DTYPE.itemsize, _HEADER_BYTES)
    )
    masks = _section_masks(width, n_patches, extra_bytes)
    byte_mask = np.hstack(masks)
    matrix = np.zeros(byte_mask.shape, np.uint8)
    matrix[byte_mask] = data
    header, planes, positions, *overflow = np.hsplit(
        matrix, np.cumsum([mask.shape[1] for mask in masks[:-1]])
    )

    deltas = np.zeros((len(starts), BLOCK_IDS), TOKEN_ID_DTYPE)
    for bit in reversed(range(width.max())):
        deltas <<= 1
        deltas |= np.unpackbits(
            planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES], axis=1
        )
    block, patch = np.nonzero(masks[2])
    for byte, values in enumerate(overflow):
        deltas[block, positions[block, patch]] |= values[block, patch].astype(
            TOKEN_ID_DTYPE
        ) << (width[block] + 8 * byte)
    return (
        deltas + header[:, : TOKEN_ID_DTYPE.itemsize].copy().view(TOKEN_ID_DTYPE)
    ).ravel()
