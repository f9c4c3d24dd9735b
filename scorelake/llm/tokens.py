"""Encode documents as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import string
import struct
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from scorelake.llm.memo import MemoCache
from scorelake.llm.strings import (
    Words,
    as_bytes,
    flatten_binary,
    concat_groups,
    lengths_to_offsets,
    unflatten_binary,
    split_at_white_space,
)
from scorelake.llm.workers import apply_in_workers, to_valid_utf8

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_IS_CAPITAL = np.isin(np.arange(256), list(string.ascii_uppercase.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# Lowest UTF-8 lead byte of any combining mark.
_MIN_COMBINING_MARK_BYTE = 0xCC


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _normalize_words(words: Words) -> Words:
    """Lowercase each word's leading ASCII capital and split off a final punctuation mark after an ASCII letter."""
    data = np.append(words.data, np.uint8(0))
    starts = words.starts
    ends = words.ends
    # Skip capitals that may precede a combining mark, which could compose with the lowercase letter only.
    data[
        starts[
            _IS_CAPITAL[data[starts]] & (data[starts + 1] < _MIN_COMBINING_MARK_BYTE)
        ]
    ] += ord("a") - ord("A")
    split_indices = np.flatnonzero(
        _IS_PUNCTUATION[data[ends - 1]]
        & _IS_LETTER[data[ends - 2]]
        & (ends - starts > 1)
    )
    punct_offsets = ends[split_indices] - 1
    text_offsets = words.by_text + np.searchsorted(split_indices, words.by_text)
    return Words(
        data,
        np.insert(starts, split_indices + 1, punct_offsets),
        np.insert(ends, split_indices, punct_offsets),
        text_offsets,
    )


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes whole texts without adding special tokens, and appends ``end_id`` to each.

    Set ``word_by_word`` only if the tokenizer drops whitespace and no token spans it. Each distinct word is then
    encoded once per worker, which gives the same ids many times faster. ``uncased`` also requires that the tokenizer
    lowercases and splits letters from punctuation, so that ``Word``, ``word`` and ``word.`` share one cache entry.
    """

    definition: str
    end_id: int
    word_by_word: bool = False
    uncased: bool = False

    @classmethod
    def from_file(
        cls,
        path: str | Path,
        end_id: int,
        word_by_word: bool = False,
        uncased: bool = False,
    ) -> DocumentEncoder:
        return cls(
            Path(path).read_text(encoding="utf-8"), end_id, word_by_word, uncased
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encode_words(self) -> MemoCache:
        return MemoCache(self._encode_together)

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids, encoding each batch as one text and mapping tokens to words by start offset."""
        encoded_words = []
        for batch in batched(map(bytes.decode, words), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = lengths_to_offsets([len(word) + 1 for word in batch])
            byte_offsets = (
                np.searchsorted([start for start, _ in encoding.offsets], word_starts)
                * TOKEN_ID_DTYPE.itemsize
            )
            packed_ids = packed(encoding.ids)
            encoded_words += [
                packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())
            ]
        return encoded_words

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        # Encode one text at a time, because the batch API starts a thread per CPU core.
        return [
            packed(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids)
            for text in texts
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.word_by_word:
            words = split_at_white_space(texts)
            words = _normalize_words(words) if self.uncased else words
            encoded = concat_groups(self._encode_words(words.values()), words.by_text)
        else:
            encoded = pa.array(self._encode_each(as_bytes(texts)), pa.binary())
        token_ids, offsets = flatten_binary(encoded, TOKEN_ID_DTYPE)
        return unflatten_binary(
            np.insert(token_ids, offsets[1:], self.end_id),
            offsets + np.arange(len(offsets)),
        )


def with_token_ids(documents: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Add an ``ids`` column of packed token ids. Null or empty text encodes to just the end id."""
    return documents.withColumn(
        "ids",
        apply_in_workers(documents.sparkSession, encoder, to_valid_utf8(), "binary"),
    )
