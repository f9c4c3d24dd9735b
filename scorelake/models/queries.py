"""Named queries that run the ratings and ML models against a data directory.

``model_dir`` is a new directory for the model artifacts. If omitted, one is created in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.models import forecasts, ratings, styles
from scorelake.sources.datasets import read_table, read_tables
from scorelake.sources.scratch import new_scratch_path
from scorelake.sources.tables import Table


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by their results, adjusted for opponent strength."""
    return ratings.fit_team_strengths(read_table(spark, data_dir, "match_headers"))


def adjusted_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate batters and bowlers, adjusted for match format and opponent strength."""
    return ratings.fit_player_factors(
        *read_tables(spark, data_dir, "delivery_rows", "match_headers")
    )


def similar_batters(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find each qualifying batter's nearest neighbours by scoring style."""
    return styles.find_nearest_peers(
        styles.compute_batting_styles(read_table(spark, data_dir, "delivery_rows")),
        peers,
    )


def batter_style_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit four batting style clusters, save their centroids and assign each qualifying batter to one."""
    centroids_table = Table(
        spark, model_dir or new_scratch_path(spark, "styles"), styles.STYLE_CENTRES
    )
    return styles.cluster_styles(
        styles.compute_batting_styles(read_table(spark, data_dir, "delivery_rows")),
        centroids_table,
    )


def chase_win_probability(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: str = forecasts.TRAINING_CUTOFF,
) -> DataFrame:
    """Train a per-over win probability model for the chasing team on matches before ``cutoff``, and score the rest."""
    tables = read_tables(spark, data_dir, "match_headers", "delivery_rows")
    return forecasts.chase_win_probability(
        *tables, model_dir or new_scratch_path(spark, "chase"), cutoff
    )


def first_innings_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: str = forecasts.TRAINING_CUTOFF,
) -> DataFrame:
    """Train on matches before ``cutoff`` to predict the first-innings total at halfway, and score the rest."""
    tables = read_tables(spark, data_dir, "match_headers", "delivery_rows")
    return forecasts.first_innings_forecast(
        *tables, model_dir or new_scratch_path(spark, "forecast"), cutoff
    )
