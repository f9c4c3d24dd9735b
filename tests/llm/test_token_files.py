"""Tests for patched frame-of-reference (PFOR) block encoding and the token files that use it."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pytest

from scorelake.llm.pfor import decode_blocks, encode_blocks
from scorelake.llm.queries import load_word_encoder
from scorelake.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from scorelake.llm.tokens import TOKEN_ID_DTYPE, packed
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)


def test_block_matches_documented_byte_layout():
    ids = np.array([1000, 1001] * 64, TOKEN_ID_DTYPE)
    ids[2] = 1000 + (0x1234 << 1)
    data, sizes = encode_blocks(ids)
    assert data.tobytes() == struct.pack("<IBBB", 1000, 1, 1, 2) + b"\x55" * 16 + bytes(
        [2, 0x34, 0x12]
    )
    assert sizes.tolist() == [26]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_round_trip_arbitrary_ids(percentile):
    rng = np.random.default_rng(3)
    mixed_width_ids = rng.integers(1 << 32, size=5000) >> rng.integers(33, size=5000)
    per_block_width_ids = rng.integers(1 << 32, size=33 * 128) >> np.arange(33).repeat(
        128
    )
    for ids in (
        [5],
        [0] * 128,
        [2**32 - 1] * 129,
        [0, 2**32 - 1] * 70,
        mixed_width_ids,
        per_block_width_ids,
    ):
        data, sizes = encode_blocks(np.array(ids, TOKEN_ID_DTYPE), percentile)
        assert decode_blocks(data, np.cumsum(sizes) - sizes)[
            : len(ids)
        ].tolist() == list(ids)


def test_sparse_outliers_do_not_increase_block_bit_width():
    ids = (np.arange(12_800) % 16).astype(TOKEN_ID_DTYPE)
    ids[::50] = 1 << 30
    assert (
        len(encode_blocks(ids)[0])
        < len(ids) * 0.7
        < len(encode_blocks(ids, percentile=100)[0]) / 5
    )


def test_token_files_round_trip_edge_cases_in_doc_id_order(
    spark, tmp_path, at_any_size
):
    rows = make_edge_case_rows() + [(200 - i, generate_text(i, 40)) for i in range(30)]
    path = tmp_path / "to [kens] é"
    write_token_files(
        documents(spark, rows), load_word_encoder(), str(path), file_tokens=500
    )
    # Simulate a partial file left by a failed task attempt, using synthetic content.
    (path / "data" / "000000-0000-lost.pfor").write_bytes(b"half written")

    actual = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(packed, reference_token_ids(text for _, text in rows)),
    )
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [len(row.ids) // 4 for row in actual[:-1]]
    ).tolist()

    corpus_ids = np.frombuffer(b"".join(row.ids for row in actual), TOKEN_ID_DTYPE)
    manifest = read_manifest(spark, str(path)).collect()
    assert len(manifest) > 4
    for entry in manifest:
        token_file = TokenFile(pa.OSFile(str(path / "data" / entry.file)))
        ids = corpus_ids[entry.start :][: entry.n_tokens]
        for start, end in [
            (0, 1),
            (len(ids) // 3, len(ids) // 2 + 1),
            (len(ids) - 1, len(ids)),
        ]:
            assert token_file.read(start, end).tolist() == ids[start:end].tolist()
        with pytest.raises(IndexError):
            token_file.read(0, len(ids) + 1)


def test_rejects_invalid_file_and_existing_output_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(pa.BufferReader(bytes(100)))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), load_word_encoder(), str(tmp_path))
