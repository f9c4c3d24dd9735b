"""Test exact deduplication against a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, xxhash64

from scorelake.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
)

ROWS = [
    *make_edge_case_rows(),
    *[
        (20, "a b"),
        (21, "a\tb"),
        (22, "ab\r\n"),
        (23, " ab "),
        (None, "\v\fab"),
        (24, "a\u00a0b"),
        (25, "AB"),
    ],
    *[(30, "😀 é"), (31, "😀é  "), (32, "ba")],
    *[(1000 - i, "a hot text") for i in range(300)],
]


def _reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(sort_key)
    return [
        (
            member[-1],
            min(members)[-1],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


@pytest.mark.parametrize(
    "digest",
    [xxhash64, lambda content: length(content) % 2],
    ids=["sound", "colliding"],
)
def test_groups_by_content_regardless_of_hash_collisions(spark, at_any_size, digest):
    marked_df = mark_exact_copies(
        documents(spark, ROWS), ["doc_id"], salts=2, digest=digest
    )
    assert sort_rows(marked_df.collect()) == sort_rows(_reference_dedup(ROWS))


def test_keeps_one_row_per_group_with_all_columns(spark):
    deduplicated = drop_exact_duplicates(documents(spark, ROWS)).collect()
    assert sort_rows(row[:1] for row in deduplicated) == sort_rows(
        row[:1] for row in _reference_dedup(ROWS) if row[3]
    )
    assert all(
        row[:2] in ROWS and row[2:] == CONFLICTING_COLUMN_NAMES for row in deduplicated
    )


def test_output_column_overwrites_input_column_with_same_name(spark):
    (row,) = mark_exact_copies(documents(spark, [(1, "a")])).collect()
    assert (row.kept, row.content, row["a.b"]) == (True, "content", "a.b")
