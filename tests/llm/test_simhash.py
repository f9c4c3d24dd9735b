"""Tests for SimHash fingerprints, vantage-point search and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from scorelake.llm.simhash import drop_near_duplicates, group_near_copies
from scorelake.llm.vantage import find_close_pairs, forest_masks, search
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.graphs import reference_connected_components


def _reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _generate_fingerprints(size):
    """Generate random fingerprints, neighbours just inside and outside the Hamming radius, and one dense cluster."""
    rng = random.Random(size)

    def flip_random_bits(fingerprint, n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    random_points = [rng.getrandbits(64) for _ in range(size // 3)]
    cluster = [flip_random_bits(2**64 - 1, rng.randrange(5)) for _ in random_points]
    return np.unique(
        np.array(
            [
                *random_points,
                *cluster,
                *[
                    flip_random_bits(point, rng.randint(3, 5))
                    for point in random_points
                ],
            ],
            "u8",
        )
    )


def _reference_close_pairs(points):
    return list(
        zip(*np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points) <= 4, 1)))
    )


def test_search_finds_each_close_pair_with_an_indexed_point_once():
    points = _generate_fingerprints(3000)
    is_indexed = np.arange(len(points)) % 3 > 0
    actual = np.hstack(
        list(search(points, np.flatnonzero(is_indexed), np.flatnonzero(~is_indexed), 4))
    )
    expected = [
        (i, j)
        for i, j in _reference_close_pairs(points)
        if is_indexed[i] or is_indexed[j]
    ]
    assert sorted(zip(actual.min(axis=0), actual.max(axis=0))) == expected


@pytest.mark.parametrize("size", [0, 10, 10**5, 10**8, 10**10, 10**12])
def test_close_fingerprints_share_a_tree_of_bounded_size_at_any_scale(size):
    masks = [mask % 2**64 for mask in forest_masks(size, 4, 1 << 15)]
    rng = random.Random(1)
    assert len(masks) <= 35 and all(
        size >> mask.bit_count() <= 1 << 15 for mask in masks
    )
    for _ in range(2000):
        flipped_bits = sum(
            1 << bit for bit in rng.sample(range(max(max(masks).bit_length(), 4)), 4)
        )
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize(
    ("shard_rows", "tree_rows"),
    [(70, 10_000), (200, 200)],
    ids=["one_deep_tree", "forest"],
)
def test_close_pairs_from_overlapping_shards_match_reference(
    spark, shard_rows, tree_rows
):
    points = _generate_fingerprints(1000)
    fingerprints = points.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": [*fingerprints, *fingerprints[:9], None]})
    )
    expected = sorted(
        tuple(sorted((fingerprints[i], fingerprints[j])))
        for i, j in _reference_close_pairs(points)
    )
    assert (
        sorted(
            find_close_pairs(fingerprints_df, 4, False, shard_rows, tree_rows).collect()
        )
        == expected
    )


def test_spanning_mode_preserves_dense_components_with_fewer_edges(spark):
    points = _generate_fingerprints(1000)
    fingerprints = points.view(np.int64).tolist()
    edges = find_close_pairs(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 4, spanning=True
    ).collect()
    reference_edges = [
        (fingerprints[i], fingerprints[j]) for i, j in _reference_close_pairs(points)
    ]
    assert len(edges) < len(fingerprints) < len(reference_edges)
    assert sorted(map(sorted, reference_connected_components(edges))) == sorted(
        map(sorted, reference_connected_components(reference_edges))
    )


def test_component_exceeding_tree_size_retains_nodes_connected_by_one_edge(
    spark, at_any_size
):
    rng = random.Random(5)

    def random_bitmask(bit_positions, n_bits):
        return sum(1 << bit for bit in rng.sample(bit_positions, n_bits))

    core_points = [pattern << 20 for pattern in range(1024)]
    border_points = [
        point ^ random_bitmask(range(30, 47), 4)
        for point in rng.sample(core_points, 80)
    ]
    outer_points = [
        point ^ random_bitmask(range(47, 64), 4 + i % 2)
        for i, point in enumerate(border_points)
    ]
    points = np.unique(
        np.array(
            [
                *core_points,
                *border_points,
                *outer_points,
                *_generate_fingerprints(150).tolist(),
            ],
            "u8",
        )
    )
    fingerprints = points.view(np.int64).tolist()

    edges = find_close_pairs(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        4,
        True,
        170,
        170,
    ).collect()
    reference_edges = [
        (fingerprints[i], fingerprints[j]) for i, j in _reference_close_pairs(points)
    ]
    assert sorted(map(sorted, reference_connected_components(edges))) == sorted(
        map(sorted, reference_connected_components(reference_edges))
    )


@pytest.fixture(scope="module")
def drifting():
    """Return edge-case rows plus a chain of near-duplicates, their expected groups, and each group's minimum doc_id."""
    words = generate_text(20, 600).split()
    rows = [
        *make_edge_case_rows(longest=3000),
        (30, "ONE"),
        (31, "É a b"),
        (32, "é A\tb"),
    ]
    for step in range(40):
        words[step * 15] = "changed"
        rows.append((200 - step, " ".join(words)))
    fingerprints = [_reference_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = reference_connected_components(edges + [(i, i) for i in range(len(rows))])
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 4
        for group in groups
        for a in group
        for b in group
    )
    min_doc_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    members = [
        (rows[i][0], fingerprints[i], component_id, len(group))
        for group, component_id in zip(groups, min_doc_ids)
        for i in group
    ]
    return rows, members, min_doc_ids


def test_near_duplicate_groups_match_connected_components(spark, at_any_size, drifting):
    rows, expected, min_doc_ids = drifting
    actual = group_near_copies(documents(spark, rows)).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.group_size)
        for row in actual
    ) == sort_rows(expected)
    assert sort_rows([row.doc_id] for row in actual if row.kept) == sort_rows(
        [doc_id] for doc_id in min_doc_ids
    )


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark, drifting):
    rows, _, min_doc_ids = drifting
    deduplicated_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert sort_rows(row[:1] for row in deduplicated_rows) == sort_rows(
        [doc_id] for doc_id in min_doc_ids
    )
    assert all(
        row[:2] in rows and row[2:] == CONFLICTING_COLUMN_NAMES
        for row in deduplicated_rows
    )
