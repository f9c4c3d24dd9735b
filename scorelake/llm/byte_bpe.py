"""Byte-level BPE encoding and decoding using a file of merge ranks."""

from __future__ import annotations

import base64
import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from scorelake.llm.columns import with_struct_fields
from scorelake.llm.memo import MemoCache
from scorelake.llm.pretokens import code_point_classes, split_pieces
from scorelake.llm.strings import (
    flatten_binary,
    concat_groups,
    lengths_to_offsets,
    unflatten_binary,
)
from scorelake.llm.tokens import TOKEN_ID_DTYPE, packed
from scorelake.llm.workers import apply_in_workers, to_valid_utf8


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece by merging the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    Parts are kept in a linked list and merge candidates in a heap, so even a multi-megabyte piece takes O(n log n).
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # Indexed by a part's start offset: its end (-1 once merged into another part) and the start of the previous part.
    part_ends = [*range(1, size + 1), -1]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if part_ends[start] != middle or part_ends[middle] != end:
            continue
        part_ends[start], part_ends[middle], prev_starts[end] = end, -1, start
        if start and (rank := ranks.get(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if (
            end < size
            and (rank := ranks.get(piece[start : part_ends[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, end, part_ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(part_ends) if end > 0]


class ByteBpe:
    """A BPE vocabulary in which a token's id is its merge rank and every single byte is a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._classes = code_point_classes()

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _merged(self) -> MemoCache:
        return MemoCache(self._merge_each)

    def _merge_each(self, pieces: list[bytes]) -> list[bytes]:
        return [packed(merge_pairs(piece, self._ranks)) for piece in pieces]

    def encode(self, texts: pa.Array) -> pa.StructArray:
        pieces, text_offsets = split_pieces(texts, self._classes)
        encoded = concat_groups(self._merged(pieces), text_offsets)
        ids, bounds = flatten_binary(encoded, TOKEN_ID_DTYPE)
        starts = lengths_to_offsets(pc.binary_length(self._tokens).take(ids).to_numpy())
        offsets = starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))
        return pa.StructArray.from_arrays(
            [encoded, unflatten_binary(offsets.astype(TOKEN_ID_DTYPE), bounds)],
            ["ids", "offsets"],
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids, bounds = flatten_binary(encoded, TOKEN_ID_DTYPE)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        return concat_groups(tokens, bounds)


def encode_texts(documents: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add token ``ids`` and ``offsets`` (each token's starting byte in the text), both in the same packed format.

    The offsets let any range of ids be decoded or mapped back to its position in the text. There are no special tokens;
    a null or empty text has no ids. Each row is encoded independently within its partition, without a shuffle.
    """
    encoded = apply_in_workers(
        documents.sparkSession,
        vocabulary.encode,
        to_valid_utf8(),
        "ids binary, offsets binary",
    )
    return with_struct_fields(documents, encoded)


def decode_ids(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids decode to empty bytes; an unknown id is an error."""
    ids = coalesce("ids", lit(b""))
    return encoded.withColumn(
        "decoded",
        apply_in_workers(encoded.sparkSession, vocabulary.decode, ids, "binary"),
    )
