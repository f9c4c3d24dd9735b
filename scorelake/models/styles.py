"""Batting styles: each batter's share of dot balls, 1-3 runs, fours and sixes, with peer search and clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.operators.neighbours import nearest_neighbours
from scorelake.plans.balls import latest_balls
from scorelake.schemas import TableSpec, required
from scorelake.sources.scratch import save
from scorelake.sources.tables import Table

# Maps each share column to the condition on runs off the bat that it counts.
SHARE_CONDITIONS = {
    "dot_share": "runs = 0",
    "running_share": "runs BETWEEN 1 AND 3",
    "four_share": "runs IN (4, 5)",
    "six_share": "runs >= 6",
}
# Minimum sample size for a meaningful batting style.
QUALIFYING_BALLS = 30

STYLE_CENTRES = TableSpec(
    "style_centres",
    required(
        style_group="int", batters="bigint", **dict.fromkeys(SHARE_CONDITIONS, "double")
    ),
)

_SEED = 7


def compute_batting_styles(deliveries: DataFrame) -> DataFrame:
    """Return ``batter``, ``balls`` and the four share columns for every qualifying batter."""
    share_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in SHARE_CONDITIONS.items()
    }
    styles = (
        latest_balls(deliveries)
        .groupBy("batter")
        .agg(*named(balls="count(*)", **share_exprs))
    )
    return styles.filter(f"balls >= {QUALIFYING_BALLS}")


def find_nearest_peers(styles: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find the batters most similar in style to each batter, using exact nearest-neighbour search."""
    neighbours = nearest_neighbours(styles, "batter", list(SHARE_CONDITIONS), num_peers)
    return neighbours.withColumnsRenamed({"rank": "peer_rank", "neighbour": "peer"})


def cluster_styles(
    styles: DataFrame, centres_table: Table, num_clusters: int = 4
) -> DataFrame:
    """Add a k-means ``style_group`` and overwrite ``centres_table`` with each cluster's size and centroid."""
    style_expr = f"struct({', '.join(SHARE_CONDITIONS)})"
    materialized = save(styles, differ=f"min({style_expr}) != max({style_expr})")
    clustered = with_sql_columns(materialized.rows, style_group="0")
    if materialized.measures["differ"]:
        features = VectorAssembler(
            inputCols=list(SHARE_CONDITIONS), outputCol="features"
        ).transform(materialized.rows)
        model = KMeans(
            k=num_clusters,
            seed=_SEED,
            maxIter=40,
            tol=1e-3,
            predictionCol="style_group",
        ).fit(features)
        clustered = model.transform(features).drop("features")
    mean_exprs = {name: f"avg({name})" for name in SHARE_CONDITIONS}
    centres_table.replace(
        clustered.groupBy("style_group").agg(*named(batters="count(*)", **mean_exprs))
    )
    return clustered
