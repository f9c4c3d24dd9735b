"""Identity resolution as named queries over a data folder. Mapping tables are written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.identity.networks import teammate_networks
from scorelake.identity.players import (
    PLAYER_IDENTITIES,
    person_careers,
    resolve_players,
)
from scorelake.identity.venues import (
    VENUE_ALIASES,
    build_venue_dimension,
    resolve_venues,
)
from scorelake.schemas import VENUE_DIM
from scorelake.sources.datasets import read_clean_layer, read_table, read_tables
from scorelake.sources.scratch import new_scratch_path
from scorelake.sources.tables import Table


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source name, team and gender to a person id, distinguishing different people with the same name."""
    identities_table = Table(
        spark, new_scratch_path(spark, "identity"), PLAYER_IDENTITIES
    )
    return identities_table.replace(resolve_players(read_clean_layer(spark, data_dir)))


def resolved_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute career batting and bowling totals per resolved person rather than per name."""
    return person_careers(
        read_clean_layer(spark, data_dir), player_identity_resolution(spark, data_dir)
    )


def venue_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated venue dimension and map each source name and city to its dimension row."""
    output_dir = new_scratch_path(spark, "identity")
    headers, sheets, known_venues = read_tables(
        spark, data_dir, "match_headers", "venue_sheets", "known_venues"
    )
    aliases = Table(spark, output_dir, VENUE_ALIASES).replace(
        resolve_venues(headers, sheets, known_venues)
    )
    Table(spark, output_dir, VENUE_DIM).replace(build_venue_dimension(aliases, sheets))
    return aliases


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into connected components of the teammate graph."""
    return teammate_networks(read_table(spark, data_dir, "roster_rows"))
