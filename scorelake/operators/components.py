"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.joins import join_dimension
from scorelake.operators.stacking import union_by_name
from scorelake.sources.scratch import MaterializedFrame, broadcast_if_small, save

# Leader pointers followed per iteration. Hash values decrease along a chain, so few chains are longer.
_HOPS = 3
# Every iteration self-joins the edges. Checkpointing them to a table at this interval resets Spark's size estimate.
_CHECKPOINT_INTERVAL = 3


def _normalise_edges(pairs: DataFrame, as_table: bool) -> MaterializedFrame:
    ordered = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .select(*named(a="least(a, b)", b="greatest(a, b)"))
    )
    return save(ordered.distinct(), as_table=as_table)


def _choose_leaders(edges: DataFrame, seed: int) -> MaterializedFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbours."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    candidates = [
        f"struct(xxhash64({seed}, {column}) AS lot, {column} AS leader)"
        for column in ("node", "other")
    ]
    return save(
        directed_edges.groupBy("node").agg(
            *named(leader=f"min(least({', '.join(candidates)})).leader")
        )
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, hops: int = 1
) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders. Nodes without a leader are unchanged."""
    for _ in range(hops):
        joined = join_dimension(
            df, leaders, on={column: "node"}, take={"_next": "leader"}, how="left"
        )
        df = with_sql_columns(joined, **{column: f"coalesce(_next, {column})"}).select(
            *df.columns
        )
    return df


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the two-column edge list ``pairs``, ignoring self-loops.

    A component is identified by one of its nodes. Each iteration merges nodes into their leaders and drops the
    resulting self-loops. The graph shrinks by a constant factor regardless of its shape, so even a long chain takes a
    logarithmic number of iterations, and no node's adjacency list is ever collected in one place.
    """
    edges = _normalise_edges(pairs, as_table=False)
    # Each iteration's node-to-leader mapping and its size in bytes.
    mappings: list[tuple[DataFrame, int]] = []
    while edges.count:
        leaders = _choose_leaders(edges.rows, seed=len(mappings))
        mapping = _replace_with_leaders(
            leaders.rows, "leader", leaders.lookup(), _HOPS - 1
        )
        mappings.append((mapping, leaders.size_bytes))
        lookup = broadcast_if_small(*mappings[-1])
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges.rows, "a", lookup), "b", lookup
        )
        edges = _normalise_edges(
            contracted, as_table=len(mappings) % _CHECKPOINT_INTERVAL == 0
        )

    labels = edges.rows.toDF("node", "leader")
    size_bytes = 0
    for mapping, mapping_bytes in reversed(mappings):
        labels = _replace_with_leaders(
            mapping, "leader", broadcast_if_small(labels, size_bytes)
        )
        size_bytes = mapping_bytes
    return labels.toDF("node", "component")


def build_group_edges(
    members: DataFrame, group_columns: list[str], node_column: str
) -> DataFrame:
    """Link every node to the minimum node of its group, which takes n edges rather than n squared."""
    hubs = save(members.groupBy(*group_columns).agg(*named(_hub=f"min({node_column})")))
    return members.join(hubs.lookup(), group_columns).select(node_column, "_hub")


def with_component(
    nodes: DataFrame, node_column: str, *edge_dfs: DataFrame
) -> DataFrame:
    """Add ``component`` to ``nodes``. An isolated node forms its own component."""
    components = connected_components(
        union_by_name(edges.toDF("a", "b") for edges in edge_dfs)
    )
    labelled = join_dimension(
        nodes,
        components,
        on={node_column: "node"},
        take={"_root": "component"},
        how="left",
    )
    return labelled.select(
        *nodes.columns, *named(component=f"coalesce(_root, {node_column})")
    )
