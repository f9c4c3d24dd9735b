"""Test sequence packing against a reference best-fit decreasing implementation that places one piece at a time."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorelake.llm.packing import (
    assemble_sequences,
    cut_pieces,
    place_pieces,
    plan_slots,
)
from scorelake.llm.queries import load_word_encoder
from scorelake.llm.tokens import packed, with_token_ids
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)


def _best_fit_decreasing(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def _check_contiguous_fills(placements):
    """Assert that the (sequence ID, offset, length) placements are contiguous and return sorted sequence lengths."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    plan = plan_slots(Counter(lengths), 20)
    placements = [
        (
            slots.first_sequence + i // slots.per_sequence,
            slots.first_offset + i % slots.per_sequence * size,
            size,
        )
        for slots in plan
        for size in [slots.length]
        for i in range(slots.end_rank - slots.first_rank)
    ]
    assert _check_contiguous_fills(placements) == _best_fit_decreasing(lengths, 20)
    ranks = sorted(
        (slots.length, rank)
        for slots in plan
        for rank in range(slots.first_rank, slots.end_rank)
    )
    assert ranks == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )


def test_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(
            plan_slots(
                {length: 10**12 // length + length for length in range(1, 4097)}, 4096
            )
        )
        < 50_000
    )


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, at_any_size):
    rows = make_edge_case_rows(longest=500) + [
        (100 + i, generate_text(i, i % 4 * 9)) for i in range(20)
    ]
    pieces_df = cut_pieces(
        with_token_ids(documents(spark, rows), load_word_encoder()), 256
    )
    placed_df = place_pieces(
        pieces_df.selectExpr("*", "'own' AS offset", "'own' AS rank", "'own' AS row"),
        256,
    )
    actual = placed_df.collect()

    expected = [
        (
            doc_id,
            start // 256,
            start,
            len(ids[start : start + 256]),
            packed(ids[start : start + 256]),
        )
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
        for start in range(0, len(ids), 256)
    ]
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    fills = _check_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == _best_fit_decreasing([row.length for row in actual], 256)
    assert {(row.rank, row.row) for row in actual} == {("own", "own")}
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(placed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == fills


def test_splits_only_documents_longer_than_sequence_length(spark):
    rows = [(size, packed([7] * size)) for size in (0, 4, 5, 8)] + [(9, None)]
    pieces_df = cut_pieces(spark.createDataFrame(rows, ["doc_id", "ids"]), 4)
    assert sort_rows(pieces_df.select("doc_id", "length").collect()) == [
        (4, 4),
        (5, 1),
        (5, 4),
        (8, 4),
        (8, 4),
    ]


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        place_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 5 AS length"), 4)
