"""Test the generic operators against brute-force results on skewed and edge-case inputs."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from scorelake.operators import neighbours
from scorelake.operators.components import connected_components
from scorelake.operators.joins import skew_safe_join
from scorelake.operators.neighbours import nearest_neighbours
from scorelake.operators.ordered import BLOCK_ROWS_SETTING, build_ordered_groups
from scorelake.operators.parallel import run_concurrently
from scorelake.sources.scratch import save
from tests.support.graphs import reference_connected_components
from tests.support.rows import values
from tests.support.settings import LARGE_SCALE_CONF


@pytest.mark.parametrize("block_rows", [2, 9, 1000])
def test_ordered_group_results_are_independent_of_block_size(
    spark, configure, block_rows
):
    configure(BLOCK_ROWS_SETTING, block_rows)
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), i, rng.choice([None, 1, 5, -2]))
        for i in range(70)
    ]
    ordered = (
        build_ordered_groups(
            spark.createDataFrame(
                rng.sample(rows, 70), "key string, at int, amount int"
            ),
            ["key"],
            ["at"],
        )
        .with_position("place")
        .with_running_sums(so_far="coalesce(amount, 0)")
        .with_previous(before="amount")
        .with_previous(5, long_before="so_far")
    )

    expected = []
    for key in ("hot", "a", "b", None):
        indices, amounts = zip(
            *[(i, amount) for row_key, i, amount in rows if row_key == key]
        )
        running_sums = list(itertools.accumulate(amount or 0 for amount in amounts))
        expected += zip(
            indices,
            itertools.count(1),
            running_sums,
            [None, *amounts],
            [None] * 5 + running_sums,
        )
    assert ordered.is_cut == (block_rows < 1000)
    assert values(
        ordered.rows, "at", "place", "so_far", "before", "long_before"
    ) == sorted(expected)


def test_skewed_group_is_split_into_bounded_blocks(spark, configure):
    configure(BLOCK_ROWS_SETTING, 1000)
    ordered = build_ordered_groups(
        spark.range(20_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id"),
        ["key"],
        ["id"],
    )
    assert max(values(ordered.blocked.groupBy("_block").count(), "count")) < 2500


def test_keys_follow_code_point_order_regardless_of_partitioning(spark, at_any_size):
    names = ["b", "B", "a ", "a", "é", "é", "😀", "Ａ", "", "10", "9"]
    members_df = spark.createDataFrame([(name,) for name in names], "name string")
    for num_partitions in (1, 5):
        keyed_df = (
            build_ordered_groups(members_df.repartition(num_partitions), [], ["name"])
            .with_position("key", after=40)
            .rows
        )
        assert values(keyed_df, "key", "name") == list(
            enumerate(sorted(names), start=41)
        )


def test_connected_components_on_chain_star_and_random_edges(spark, at_any_size):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, 1000 + leaf) for leaf in range(1, 100)
    ]
    edges += [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)
    ] + [(1, 0), (9000, 9000)]
    actual = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        actual.setdefault(component, []).append(node)
    expected = [
        sorted(nodes)
        for nodes in reference_connected_components(edges)
        if len(nodes) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(expected)
    assert all(component in nodes for component, nodes in actual.items())


def _make_skewed_points():
    """Return a dense cluster, many duplicate points, corner points and a sparse uniform sample."""
    rng = random.Random(8)
    positions = [[0.3 + rng.random() / 1e4 for _ in range(4)] for _ in range(80)]
    positions += [[0.5] * 4] * 40 + [[0.0] * 4, [1.0] * 4] * 2
    positions += [[rng.random() for _ in range(4)] for _ in range(80)]
    return positions


@pytest.mark.parametrize(
    "positions",
    [_make_skewed_points(), [[0.1] * 4, [0.9] * 4, [0.1] * 4], [[0.2] * 4]],
    ids=len,
)
def test_nearest_neighbours_match_brute_force(spark, configure, positions):
    configure(BLOCK_ROWS_SETTING, 50)
    points_df = spark.createDataFrame(
        [(i, *position) for i, position in enumerate(positions)], ["name", *"wxyz"]
    )
    actual = values(nearest_neighbours(points_df, "name", list("wxyz"), k=5))
    for i, position in enumerate(positions):
        expected = sorted(
            math.dist(position, other) for j, other in enumerate(positions) if j != i
        )[:5]
        point_rows = [row for row in actual if row[0] == i]
        assert [rank for _, rank, _, _ in point_rows] == list(
            range(1, len(expected) + 1)
        )
        assert (
            len({i, *[neighbour for _, _, neighbour, _ in point_rows]})
            == len(expected) + 1
        )
        assert [distance for *_, distance in point_rows] == pytest.approx(expected)
        assert [
            math.dist(position, positions[neighbour])
            for _, _, neighbour, _ in point_rows
        ] == pytest.approx(expected)


def test_outliers_do_not_skew_neighbour_join_keys(spark, monkeypatch):
    positions = np.vstack(
        [np.eye(4), np.random.default_rng(9).normal(0.3, 0.01, (100_000, 4))]
    )
    points_df = spark.createDataFrame(
        pa.table([np.arange(len(positions)), *positions.T], ["name", *"wxyz"])
    )
    captured, original_fn = [], neighbours._meetings
    monkeypatch.setattr(
        neighbours,
        "_meetings",
        lambda *args: captured.extend(original_fn(*args)) or captured,
    )

    actual = values(
        nearest_neighbours(points_df, "name", list("wxy"), k=2).filter("name < 20"),
        "name",
        "rank",
        "distance",
    )

    _, indexed_sites, join_keys = captured
    assert (
        indexed_sites.groupBy(*join_keys).count().agg({"count": "max"}).first()[0]
        < 2 * neighbours.CELL_SITES
    )
    expected = [
        np.sort(np.linalg.norm(positions[:, :3] - point[:3], axis=1))[1:3]
        for point in positions[:20]
    ]
    assert [distance for *_, distance in actual] == pytest.approx(
        np.concatenate(expected)
    )


def test_hot_key_is_salted_across_tasks_without_aqe(spark, configure):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 16,
    }
    for key, value in (LARGE_SCALE_CONF | no_aqe_conf).items():
        configure(key, value)
    skewed_df = spark.range(0, 900, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup = save(spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value"))
    actual = values(
        skew_safe_join(skewed_df, lookup, ["key"], "left").selectExpr(
            "id", "value", "spark_partition_id()"
        )
    )
    assert [row[:2] for row in actual] == [
        (i, 0 if i % 3 == 0 else None if i % 2 else -i) for i in range(900)
    ]
    assert len({partition_id for _, value, partition_id in actual if value == 0}) > 5


def test_failing_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
