"""Find all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees (Yianilos, 1993).

A node splits its fingerprints at their median distance from a vantage point. By the triangle inequality, a query only
has to search a branch if its own distance is within the radius of that branch's distance range.

The upper levels of a tree are built by Spark jobs, down to shards that fit in one task. A fingerprint is *owned* by one
shard per tree (``resides`` is true) and *replicated* as a query to the other shards that its search radius overlaps.
The lower levels are built inside the task.

Distances between 64-bit values concentrate around 32, so pruning gets less effective as a tree grows. Large inputs are
therefore partitioned into a forest of bounded-size trees, such that every close pair shares at least one tree.

Pruning fails inside a large group of near-duplicates: each member would be replicated to nearly all of the group's
shards. When only connected components are needed, a first pass without replication merges most members into a
*cluster*. A cluster that holds the majority of a node's owned rows is then not replicated across that node's split
(based on Sutton, Ben-Nun and Barak, 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx

from scorelake.operators.components import connected_components
from scorelake.operators.joins import skew_safe_join
from scorelake.operators.stacking import union_by_name
from scorelake.sources.executors import ship_package
from scorelake.sources.scratch import MaterializedFrame, save

SHARD_ROWS = 1 << 14
TREE_ROWS = 1 << 15

_BITS = 64
_LEAF_ROWS = 128
_QUERY_ROWS = 1024
# Trees larger than this multiple of the target size get a clustering pass first.
_OVERSIZE_FACTOR = 4

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def forest_masks(n_fingerprints: int, radius: int, tree_rows: int) -> list[int]:
    """Return bit masks for bucketing fingerprints, such that every close pair matches under at least one mask.

    Each bucket gets about ``tree_rows`` random fingerprints. Out of ``radius + k`` bit blocks, any close pair matches
    on at least ``k``. The smallest ``k`` with enough bits is used; for small inputs that is 0, giving a single tree.
    """
    required_bits = min(
        math.ceil(math.log2(max(n_fingerprints / tree_rows, 1))), _BITS - radius
    )
    if required_bits <= 0:
        return [0]
    n_matching = next(
        k for k in count(1) if math.ceil(required_bits / k) * (radius + k) <= _BITS
    )
    block_width = math.ceil(required_bits / n_matching)
    block_masks = [
        (1 << block_width) - 1 << block * block_width
        for block in range(radius + n_matching)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, n_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_forest(
    fingerprints: MaterializedFrame, radius: int, tree_rows: int
) -> DataFrame:
    """Assign each fingerprint to the root ``shard`` of every tree it belongs to."""
    masks_sql = ", ".join(
        f"bigint('{mask}')"
        for mask in forest_masks(fingerprints.count, radius, tree_rows)
    )
    roots_sql = f"explode(transform(array({masks_sql}), mask -> xxhash64(mask, fingerprint & mask))) AS shard"
    return fingerprints.rows.selectExpr(roots_sql, "fingerprint")


def _compute_node_stats(assignments: DataFrame, shard_rows: int) -> MaterializedFrame:
    """Compute each shard's row counts, ``vantage`` point and majority cluster among owned rows (``main``), if any."""
    cluster_stats = assignments.groupBy("shard", "cluster").agg(
        expr("count_if(resides) AS residents"),
        expr("count_if(NOT resides) AS visitors"),
        expr("min(xxhash64(shard, fingerprint)) FILTER (WHERE resides) AS lot"),
        expr(
            "min_by(fingerprint, xxhash64(shard, fingerprint)) FILTER (WHERE resides) AS drawn"
        ),
    )
    node_stats = cluster_stats.groupBy("shard").agg(
        expr("sum(residents + visitors) AS count"),
        expr(f"sum(residents) > {shard_rows} AS is_crowded"),
        expr(f"sum(visitors) DIV {2 * shard_rows} + 1 AS shifts"),
        expr("min_by(drawn, lot) AS vantage"),
        expr(
            "IF(2 * max(residents) > sum(residents), max_by(cluster, residents), NULL) AS main"
        ),
    )
    return save(node_stats, crowded="count_if(is_crowded)")


def _split_oversized_shards(
    oversized: DataFrame, shard_sizes: DataFrame, radius: int
) -> DataFrame:
    """Split each oversized shard at its median distance. Hash-based jitter breaks ties to keep the split balanced."""
    distances = oversized.selectExpr(
        *("shard", "fingerprint", "resides", "cluster", "main"),
        "bit_count(fingerprint ^ vantage) AS distance",
        "bit_count(fingerprint ^ vantage) + pmod(xxhash64(fingerprint, shard), 1000000007) / 1000000007 AS place",
    )
    medians = save(
        distances.filter("resides")
        .groupBy("shard")
        .agg(percentile_approx("place", 0.5).alias("border"))
    )
    overlaps_inner = f"distance - {radius} <= floor(border)"
    overlaps_outer = f"distance + {radius} >= floor(border)"
    # A pair of owned rows across the split is found once, by replicating the inner row to the outer shard. Members of
    # a majority cluster are not replicated, so when there is one, the other rows must be replicated in both directions.
    can_replicate = "(cluster = main) IS NOT TRUE"
    branches_sql = f"""stack(2,
        0, resides AND place <= border, {can_replicate} AND {overlaps_inner} AND (NOT resides OR main IS NOT NULL),
        1, resides AND place > border, {can_replicate} AND {overlaps_outer}) AS (side, stays, visits)"""
    return (
        skew_safe_join(distances, medians, ["shard"], sizes=shard_sizes)
        .selectExpr("shard", "fingerprint", "cluster", branches_sql)
        .filter("stays OR visits")
        .selectExpr(
            "xxhash64(shard, side) AS shard",
            "fingerprint",
            "IF(stays, cluster, NULL) AS cluster",
            "stays AS resides",
        )
    )


def _assign_shards(forest: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    """Assign fingerprints a ``shard`` and a salt (``shift``). Replicas hash to one salt; owned rows go to every salt.

    Every close pair in a tree shares at least one shard and salt, unless both have the same ``cluster``.
    """
    assignments = forest.withColumn("resides", lit(True))
    leaf_shards = []
    while True:
        node_stats = _compute_node_stats(assignments, shard_rows)
        with_stats = skew_safe_join(
            assignments, node_stats, ["shard"], sizes=node_stats.rows
        )
        salt_sql = "explode(IF(resides, sequence(0L, shifts - 1), array(pmod(xxhash64(fingerprint), shifts)))) AS shift"
        leaf_shards.append(
            with_stats.filter("NOT is_crowded").selectExpr(
                "shard", salt_sql, "fingerprint", "resides"
            )
        )
        if not node_stats.measures["crowded"]:
            return union_by_name(leaf_shards)
        assignments = save(
            _split_oversized_shards(
                with_stats.filter("is_crowded"), node_stats.rows, radius
            ),
            as_table=True,
        ).rows


def search(
    points: np.ndarray, owned: np.ndarray, queries: np.ndarray, radius: int
) -> Pairs:
    """Yield close pairs of an owned point and a query or another owned point. All are indices into ``points``."""
    if len(owned) <= _LEAF_ROWS:
        queries = np.concatenate([owned, queries])
        for start in range(0, len(queries), _QUERY_ROWS):
            batch = queries[start : start + _QUERY_ROWS]
            matches = np.flatnonzero(
                np.bitwise_count(points[owned, None] ^ points[batch]) <= radius
            )
            owned_idx, query_idx = np.divmod(matches, len(batch))
            is_new = start + query_idx > owned_idx
            if is_new.any():
                yield owned[owned_idx[is_new]], batch[query_idx[is_new]]
        return
    vantage = points[owned[len(owned) // 2]]
    owned = owned[np.argsort(np.bitwise_count(points[owned] ^ vantage), kind="stable")]
    inner, outer = np.array_split(owned, 2)

    def compute_distances(indices: np.ndarray) -> np.ndarray:
        return np.bitwise_count(points[indices] ^ vantage).astype(np.int16)

    yield from search(
        points,
        inner,
        queries[compute_distances(queries) - radius <= compute_distances(inner[-1])],
        radius,
    )
    queries = np.concatenate([queries, inner])
    yield from search(
        points,
        outer,
        queries[compute_distances(queries) + radius >= compute_distances(outer[0])],
        radius,
    )


def _reduce_to_spanning_pairs(pairs: Pairs, n_points: int) -> Pairs:
    """Reduce pairs to a spanning forest with union-find, linking each point to the lowest index in its component."""
    parent = np.arange(n_points)
    for left, right in pairs:
        while (unmerged := parent[left] != parent[right]).any():
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
    non_roots = np.flatnonzero(parent != np.arange(n_points))
    yield parent[non_roots], non_roots


def _search_forest(
    forest: DataFrame, radius: int, spanning: bool, shard_rows: int
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy()
        is_owned = shard["resides"].to_numpy()
        order = np.argsort(values)
        values, is_owned = values[order], is_owned[order]
        pairs = search(
            values.view(np.uint64),
            np.flatnonzero(is_owned),
            np.flatnonzero(~is_owned),
            radius,
        )
        edges = np.hstack(
            [
                np.empty((2, 0), int),
                *(_reduce_to_spanning_pairs(pairs, len(values)) if spanning else pairs),
            ]
        )
        return pa.table(
            {"a": values[edges.min(axis=0)], "b": values[edges.max(axis=0)]}
        )

    ship_package(forest.sparkSession)
    shards = _assign_shards(forest, radius, shard_rows)
    return (
        shards.groupBy("shard", "shift")
        .applyInArrow(search_shard, "a long, b long")
        .distinct()
    )


def _search_clusters_first(
    forest: DataFrame, oversized_trees: MaterializedFrame, radius: int, shard_rows: int
) -> DataFrame:
    """Find spanning pairs in two passes. The first treats the oversized trees as one cluster to avoid replication.

    It partitions each of those trees in two different ways, so pairs from one partitioning connect the other's shards.
    """
    duplicated_trees = skew_safe_join(
        forest, oversized_trees, ["shard"], "left_semi", sizes=oversized_trees.rows
    ).selectExpr(
        "explode(array(shard, ~shard)) AS shard", "fingerprint", "0L AS cluster"
    )
    local_pairs = save(
        _search_forest(duplicated_trees, radius, True, shard_rows), as_table=True
    ).rows
    clusters = save(
        connected_components(local_pairs).toDF("fingerprint", "cluster"), as_table=True
    )
    clustered = save(
        forest.join(clusters.lookup(), "fingerprint", "left"), as_table=True
    ).rows
    return local_pairs.union(_search_forest(clustered, radius, True, shard_rows))


def find_close_pairs(
    fingerprints: DataFrame,
    radius: int,
    spanning: bool = False,
    shard_rows: int = SHARD_ROWS,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """Return every pair ``a < b`` of distinct, non-null ``fingerprint`` values within Hamming distance ``radius``.

    With ``spanning``, the pairs only preserve the connected components and may contain duplicates. Each task reduces
    its pairs to a spanning forest, so the output for a dense component is linear in its size rather than quadratic.
    """
    deduplicated = save(fingerprints.select("fingerprint").dropna().distinct())
    forest = _build_forest(deduplicated, radius, tree_rows)
    max_tree_rows = _OVERSIZE_FACTOR * tree_rows
    if spanning and deduplicated.count > max_tree_rows:
        oversized_trees = save(
            forest.groupBy("shard").count().filter(f"count > {max_tree_rows}")
        )
        if oversized_trees.count:
            return _search_clusters_first(forest, oversized_trees, radius, shard_rows)
    return _search_forest(
        forest.selectExpr("*", "bigint(NULL) AS cluster"), radius, spanning, shard_rows
    )
