"""Test the scan-based pre-tokenizer against its reference regex, and the full encoder against tiktoken."""

from __future__ import annotations

import base64
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from scorelake.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from scorelake.llm.pretokens import code_point_classes, split_pieces
from scorelake.llm.queries import BYTE_VOCABULARY
from scorelake.llm.tokens import TOKEN_ID_DTYPE, packed
from tests.llm.corpus import documents, make_edge_case_rows, get_vocabulary_path

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(get_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, get_vocabulary_path(BYTE_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("'slreé1. \n", repeat=length)
    ]
    pieces, text_offsets = split_pieces(
        pa.array(texts, pa.binary()), code_point_classes()
    )
    actual = pa.ListArray.from_arrays(
        text_offsets, pieces.cast(pa.string())
    ).to_pylist()
    assert actual == list(map(regex.compile(PRETOKENIZE_PATTERN).findall, texts))


def test_token_ids_match_tiktoken_on_random_unicode(vocabulary, library):
    rng = random.Random(4)
    fragments = [
        *"  \n\r\t\x1c\u00a0\u2028'''stdm.,1½",
        "'ll",
        "'ve",
        "the",
        "ing",
        "aaaa",
        "Ᲊ",
        "\U000323b0",
    ]
    texts = [
        "".join(
            rng.choice(fragments) if rng.random() < 0.7 else chr(code_point)
            for code_point in code_points
        )
        for code_points in (
            rng.choices(range(*rng.choice([(0xD800,), (0xE000, 0x32000)])), k=20)
            for _ in range(4000)
        )
    ]
    encoded = vocabulary.encode(pa.array(texts, pa.binary()))
    assert encoded.field("ids").to_pylist() == [
        packed(library.encode_ordinary(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + [(9, "ab" * 50_000)], [(1, None), (2, "")]],
    ids=["odd", "blank"],
)
def test_texts_round_trip_through_token_ids_and_offsets(
    spark, vocabulary, library, rows
):
    actual = decode_ids(
        encode_texts(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        ids, text = library.encode_ordinary(row.text or ""), (row.text or "").encode()
        assert (row.ids, row.decoded, row.result) == (packed(ids), text, "result")
        bounds = itertools.pairwise(
            [*np.frombuffer(row.offsets, TOKEN_ID_DTYPE), len(text)]
        )
        assert [
            text[start:end] for start, end in bounds
        ] == library.decode_tokens_bytes(ids)


def test_rejects_unknown_ids_and_incomplete_vocabularies(vocabulary):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(pa.array([packed([1, 10**6])]))
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
