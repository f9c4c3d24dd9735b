"""Tests for token encoding and the memoization cache that avoids most tokenizer work."""

from __future__ import annotations

import random
import sys
import unicodedata
from itertools import product

import pyarrow as pa

from scorelake.llm.memo import MemoCache
from scorelake.llm.queries import END_ID, load_word_encoder
from scorelake.llm.tokens import DocumentEncoder, packed, with_token_ids
from tests.llm.corpus import (
    make_edge_case_rows,
    reference_token_ids,
    get_vocabulary_path,
)


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    fragments = [
        *" \t\n\v\f\r\u00a0\u0301\u0085'.1Σİ",
        "e",
        "s",
        "'re",
        "the",
        "<|endoftext|>",
        "<|",
        "ᄀ",
        "ᅡ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [text or "" for _, text in make_edge_case_rows()]
    assert load_word_encoder()(pa.array(texts, pa.binary())).to_pylist() == list(
        map(packed, reference_token_ids(texts))
    )


def test_tokens_stay_aligned_when_normalization_changes_word_length():
    rng = random.Random(3)
    characters = list(map(chr, range(sys.maxunicode + 1)))
    fragments = [
        char
        for char in characters
        if unicodedata.decomposition(char) or unicodedata.combining(char)
    ]
    fragments += [unicodedata.normalize("NFD", char) for char in fragments] + list(
        filter(str.isspace, characters)
    ) * 50
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(60_000)
    ]
    assert load_word_encoder()(pa.array(texts, pa.binary())).to_pylist() == list(
        map(packed, reference_token_ids(texts))
    )


def test_case_and_punctuation_preprocessing_preserves_token_ids():
    fragments = [*"JISé1.,' \u030c\u0307", "", "<|endoftext|>", "<|Endoftext|>"]
    for texts in (
        ["".join(combination) for combination in product(fragments, repeat=4)],
        [""],
        ["."],
        ["A"],
    ):
        assert load_word_encoder()(pa.array(texts, pa.binary())).to_pylist() == list(
            map(packed, reference_token_ids(texts))
        )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    texts = ["two  words\n", ""]
    vocabulary_name = "byte_bpe_50k.json"
    encoded = DocumentEncoder.from_file(get_vocabulary_path(vocabulary_name), END_ID)(
        pa.array(texts, pa.binary())
    )
    assert encoded.to_pylist() == list(
        map(packed, reference_token_ids(texts, vocabulary_name))
    )


def test_malformed_utf8_is_encoded_as_the_replacement_character(spark):
    # The invalid byte is synthetic test data.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert with_token_ids(malformed_df, load_word_encoder()).select(
        "ids"
    ).first().ids == packed(*reference_token_ids(["a�b"]))


def test_cache_computes_each_key_once_and_stays_correct_on_overflow():
    computed_keys = []

    def reverse_keys(keys):
        computed_keys.extend(keys)
        return [key[::-1] + b"!" for key in keys]

    cache = MemoCache(reverse_keys, size_bytes=400)
    rng = random.Random(2)
    for _ in range(2):
        assert cache(pa.array([b"ab", b"", b"ab"])).to_pylist() == [
            b"ba!",
            b"!",
            b"ba!",
        ]
    assert computed_keys == [b"ab", b""]
    for _ in range(60):
        keys = [
            bytes(rng.choices(b"\0ab", k=rng.choice([0, 1, 3, 70])))
            for _ in range(rng.randrange(9))
        ]
        assert cache(pa.array(keys, pa.binary())).to_pylist() == [
            key[::-1] + b"!" for key in keys
        ]
