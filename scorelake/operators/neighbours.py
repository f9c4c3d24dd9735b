"""Exact k-nearest-neighbour search for low-dimensional points, without comparing all pairs.

1. Points with identical coordinates are grouped into one *site*, so duplicates add no search cost.
2. Sites are sorted along a Z-order curve. The ``k`` nearest of a site's neighbours on the curve give a search radius
   that is guaranteed to contain its ``k`` true nearest sites.
3. Each site queries the few cells that its radius overlaps, on a grid whose cell size is close to that radius. Dense
   regions use fine grids and sparse regions use coarse grids, so each site has few candidates.
4. Sites are indexed only in the cells that are queried. An outlier's coarse cell may still contain many sites, so
   large cells are salted across multiple join keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.ordered import build_ordered_groups
from scorelake.sources.scratch import MaterializedFrame, save

# The Z-order curve and grids use up to this many leading axes, each quantised into 2 ** _FINEST_LEVEL steps.
_GRID_AXES = 3
_FINEST_LEVEL = 20
# Larger cells are salted into buckets of about this many sites.
CELL_SITES = 256
# Sites per window partition when estimating search radii.
_STRETCH = 8192
# Tolerance added to each radius to cover floating-point error.
_SLACK = 1e-12


def _distance(first: str, second: str, axes: Sequence[str]) -> str:
    deltas = [f"({first}.{axis} - {second}.{axis})" for axis in axes]
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def _cell_index(coordinate: str, level: object) -> str:
    return f"CAST(floor(least(greatest({coordinate}, 0D), 1D) * shiftleft(1, {level})) AS int)"


def _top_n_per_group(rows: DataFrame, count: int, per: str, by: str) -> DataFrame:
    """Return the top ``count`` rows per group with their ``rank``. Spark pushes this limit below the shuffle."""
    return with_sql_columns(
        rows, rank=f"row_number() OVER (PARTITION BY {per} ORDER BY {by})"
    ).filter(f"rank <= {count}")


def _with_radius(sites: DataFrame, axes: Sequence[str], k: int) -> DataFrame:
    grid_axes = axes[:_GRID_AXES]
    quantised = with_sql_columns(
        sites,
        **{
            f"_{axis}": _cell_index(f"site.{axis}", _FINEST_LEVEL) for axis in grid_axes
        },
    )
    interleaved_bits = " + ".join(
        f"getbit(_{axis}, bit) * {1 << i}" for i, axis in enumerate(grid_axes)
    )
    morton_code = f"aggregate(sequence({_FINEST_LEVEL}, 0), 0L, (code, bit) -> shiftleft(code, {len(grid_axes)}) + {interleaved_bits})"
    z_ordered = build_ordered_groups(
        quantised.select("site", "ids", *named(code=morton_code)), (), ("code", "site")
    ).with_position("place")

    window = f"PARTITION BY place DIV {_STRETCH} ORDER BY place ROWS BETWEEN {2 * k} PRECEDING AND {2 * k} FOLLOWING"
    curve_neighbours = with_sql_columns(
        z_ordered.rows, around=f"collect_list(site) OVER ({window})"
    )
    distances = (
        f"sort_array(transform(around, other -> {_distance('site', 'other', axes)}))"
    )
    radii = curve_neighbours.select(
        "site",
        "ids",
        *named(radius=f"coalesce(get({distances}, {k}), {math.sqrt(len(axes))}D)"),
    )
    padded = with_sql_columns(radii, radius=f"radius + {_SLACK}")
    return with_sql_columns(
        padded,
        level=f"CAST(least(greatest(floor(-log2(radius)), 0), {_FINEST_LEVEL}) AS int)",
    )


def _meetings(
    sites: MaterializedFrame, axes: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the query side, the candidate (``other``) side and the join keys of the grid join."""
    cells = {f"cell_{axis}": f"site.{axis}" for axis in axes[:_GRID_AXES]}
    cell_key = ["level", *cells]
    queries = sites.rows.drop("ids")
    for cell, coordinate in cells.items():
        cell_range = f"sequence({_cell_index(f'{coordinate} - radius', 'level')}, {_cell_index(f'{coordinate} + radius', 'level')})"
        queries = with_sql_columns(queries, **{cell: f"explode({cell_range})"})

    levels = ", ".join(map(str, sites.measures["levels"] or [0]))
    indexed = sites.rows.select(
        "site", "ids", *named(level=f"explode(array({levels}))")
    )
    indexed = with_sql_columns(
        indexed,
        **{
            cell: _cell_index(coordinate, "level") for cell, coordinate in cells.items()
        },
    )
    salt_counts = indexed.groupBy(*cell_key).agg(
        *named(parts=f"int(ceil(count(*) / {CELL_SITES}))")
    )
    queried_cells = save(
        salt_counts.join(queries.select(*cell_key).distinct(), cell_key)
    ).lookup()
    return (
        with_sql_columns(
            queries.join(queried_cells, cell_key),
            part="explode(sequence(0, parts - 1))",
        ).drop("parts"),
        with_sql_columns(
            indexed.join(queried_cells, cell_key),
            other="site",
            part="pmod(hash(site), parts)",
        ).drop("site", "parts"),
        [*cell_key, "part"],
    )


def nearest_neighbours(
    points: DataFrame, id_column: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``id_column``, 1-based ``rank``, ``neighbour`` and ``distance``.

    IDs must be unique, and coordinates non-null and between 0 and 1. Distance is Euclidean; ties go to the lower ID.
    """
    point_sites = save(
        points.select(*named(id=id_column, site=f"struct({', '.join(axes)})"))
    ).rows
    # Only the k + 1 lowest IDs at a site can be among any point's k nearest neighbours.
    sites = (
        _top_n_per_group(point_sites, k + 1, per="site", by="id")
        .groupBy("site")
        .agg(*named(ids="collect_list(id)"))
    )
    sites_with_radius = save(_with_radius(sites, axes, k), levels="collect_set(level)")

    queries, indexed, join_keys = _meetings(sites_with_radius, axes)
    pairs = with_sql_columns(
        queries.join(indexed.hint("merge"), join_keys),
        distance=_distance("site", "other", axes),
    )
    within_radius = pairs.filter("distance <= radius")
    candidates = within_radius.select(
        "site", "distance", *named(neighbour="explode(ids)")
    )
    top_candidates = (
        _top_n_per_group(candidates, k + 1, per="site", by="distance, neighbour")
        .groupBy("site")
        .agg(*named(shortlist="sort_array(collect_list(struct(distance, neighbour)))"))
    )
    top_k_expr = f"slice(filter(shortlist, entry -> entry.neighbour != id), 1, {k})"
    neighbours = point_sites.join(save(top_candidates).lookup(), "site").selectExpr(
        "id", f"posexplode({top_k_expr}) AS (place, entry)"
    )
    return neighbours.select(
        *named(**{id_column: "id"}, rank="place + 1"),
        "entry.neighbour",
        "entry.distance",
    )
