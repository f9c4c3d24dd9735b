"""Batch loads exposed as named queries over a data directory. Each writes to a new warehouse in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators.parallel import run_concurrently, repartition_scan
from scorelake.plans import backfill, dimensions, documents, facts, raw
from scorelake.plans.build import build_star
from scorelake.plans.clean import load_clean_table
from scorelake.plans.corrected import CorrectedStar
from scorelake.plans.key_repair import repair_match_keys
from scorelake.plans.restatement import RestatedStar, restate_after
from scorelake.plans.revisions import CurrentDocuments
from scorelake.plans.venue_sheets import SHEET_REJECTS, merge_venue_sheets
from scorelake.quality.audit import audit_match_numbers
from scorelake.sources.datasets import (
    read_clean_layer,
    read_table,
    read_tables,
    create_working_copy,
)
from scorelake.sources.scratch import new_scratch_path
from scorelake.sources.tables import Table
from scorelake.sources.warehouse import Warehouse, count_table_rows

# Default cutoff between the first and second refresh of a backfill.
FIRST_REFRESH = "2023-01-01"


def raw_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files and return the quarantined records with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    raw.load_raw(
        repartition_scan(read_table(spark, data_dir, "landing_files")),
        warehouse.raw,
        warehouse.raw_rejects,
    )
    return raw.describe_rejects(warehouse.raw_rejects.read())


def incremental_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new landing files to the raw table and return a summary of each inserted document."""
    files = read_table(spark, data_dir, "landing_files")
    inserted = raw.load_raw_incremental(
        files,
        create_working_copy(spark, data_dir, "raw_matches"),
        Warehouse.scratch(spark).raw_rejects,
    )
    return raw.describe_documents(inserted).drop("meta_members", "info_members")


def raw_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return a preview of the raw table, limited to ``rows`` rows."""
    return raw.preview(read_table(spark, data_dir, "raw_matches"), rows)


def latest_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a current-document table from the raw table, then merge the landing files into it."""
    current_documents = CurrentDocuments(spark, new_scratch_path(spark, "documents"))
    staging = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: current_documents.merge(read_table(spark, data_dir, "raw_matches")),
        lambda: raw.load_raw(
            repartition_scan(read_table(spark, data_dir, "landing_files")),
            staging.raw,
            staging.raw_rejects,
        ),
    )
    return current_documents.merge(staging.raw.read())


def document_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format version, creation date and revision of each raw document."""
    return documents.document_meta(read_table(spark, data_dir, "raw_matches"))


def document_values(
    spark: SparkSession, data_dir: str, path: str = "info", levels: int = 3
) -> DataFrame:
    """Flatten the raw documents at ``path`` into one row per value, including fields that no job reads."""
    return documents.flatten_at_path(
        read_table(spark, data_dir, "raw_matches"), path, levels
    )


def match_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referee and the four umpires of each raw document."""
    return documents.match_officials(read_table(spark, data_dir, "raw_matches"))


def match_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the innings of each raw document in batting order, with their targets and sizes."""
    return documents.match_innings(
        repartition_scan(read_table(spark, data_dir, "raw_matches"))
    )


def clean_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean match table. Duplicate match numbers are reported, not removed."""
    warehouse = Warehouse.scratch(spark)
    load_clean_table(
        read_table(spark, data_dir, "raw_matches"), warehouse, warehouse.clean_matches
    )
    audit_match_numbers(warehouse)
    return warehouse.clean_matches.read()


def clean_match_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean roster table from the documents' team sheets."""
    warehouse = Warehouse.scratch(spark)
    load_clean_table(
        read_table(spark, data_dir, "raw_matches"), warehouse, warehouse.clean_players
    )
    return warehouse.clean_players.read()


def clean_match_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean delivery table, with one row per ball, extra type and wicket."""
    warehouse = Warehouse.scratch(spark)
    load_clean_table(
        read_table(spark, data_dir, "raw_matches"),
        warehouse,
        warehouse.clean_deliveries,
    )
    return warehouse.clean_deliveries.read()


def match_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the clean tables with matches deduplicated and uniquely numbered, and return those matches."""
    return repair_match_keys(
        read_clean_layer(spark, data_dir), Warehouse.scratch(spark)
    )


def date_dim_load(
    spark: SparkSession, data_dir: str, days: str | None = None
) -> DataFrame:
    """Load the date dimension from the calendar table, or from comma-separated ``days``."""
    days_df = (
        dimensions.create_days_df(spark, days.split(","))
        if days
        else read_table(spark, data_dir, "calendar_days")
    )
    return dimensions.load_dimension(
        Warehouse.scratch(spark).date_dim, dimensions.date_members(days_df)
    )


def team_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the team dimension from both teams of every match, assigning surrogate keys in name order."""
    members = dimensions.team_members(read_table(spark, data_dir, "match_headers"))
    return dimensions.load_dimension(Warehouse.scratch(spark).team_dim, members)


def player_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the team dimension, then the player dimension with one row per team and player name."""
    warehouse = Warehouse.scratch(spark)
    headers, roster = read_tables(spark, data_dir, "match_headers", "roster_rows")
    players = dimensions.load_teams_and_players(
        warehouse, dimensions.team_members(headers), roster
    )
    return dimensions.with_team_names(players, warehouse.team_dim.lookup())


def venue_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the venue dimension with one row per venue and city, leaving its descriptive attributes unpopulated."""
    members = dimensions.venue_members(read_table(spark, data_dir, "match_headers"))
    venues = dimensions.load_dimension(Warehouse.scratch(spark).venue_dim, members)
    return venues.select("venue_id", "venue_name", "city")


def match_type_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match type dimension."""
    members = dimensions.match_type_members(
        read_table(spark, data_dir, "match_headers")
    )
    return dimensions.load_dimension(Warehouse.scratch(spark).match_type_dim, members)


def referee_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the referee dimension from the raw documents, with one row per official's name and role."""
    members = dimensions.referee_members(read_table(spark, data_dir, "raw_matches"))
    return dimensions.load_dimension(Warehouse.scratch(spark).referee_dim, members)


def incremental_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the date dimension from the calendar, extend it over the match date range and return the inserted days."""
    date_dim = Warehouse.scratch(spark).date_dim
    calendar, headers = read_tables(spark, data_dir, "calendar_days", "match_headers")
    dimensions.load_dimension(date_dim, dimensions.date_members(calendar))
    return dimensions.extend_dimension(
        date_dim, dimensions.date_members(dimensions.match_date_range(headers))
    )


def incremental_team_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new teams into the team dimension and return them."""
    members = dimensions.team_members(read_table(spark, data_dir, "match_headers"))
    return dimensions.extend_dimension(
        create_working_copy(spark, data_dir, "known_teams"), members
    )


def incremental_player_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new teams and then new players into their dimensions, and return the inserted players."""
    teams = create_working_copy(spark, data_dir, "known_teams")
    players = create_working_copy(spark, data_dir, "known_players")
    return dimensions.extend_players(
        teams, players, *read_tables(spark, data_dir, "match_headers", "roster_rows")
    )


def incremental_venue_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new (venue, city) pairs into the venue dimension and return them."""
    members = dimensions.venue_members(read_table(spark, data_dir, "match_headers"))
    inserted = dimensions.extend_dimension(
        create_working_copy(spark, data_dir, "known_venues"), members
    )
    return inserted.select("venue_id", "venue_name", "city")


def venue_attribute_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the venue sheets into the venue dimension, updating existing venues and inserting new ones."""
    sheets = read_table(spark, data_dir, "venue_sheets")
    venues = create_working_copy(spark, data_dir, "known_venues")
    return merge_venue_sheets(
        sheets,
        venues,
        Table(spark, new_scratch_path(spark, "quarantine"), SHEET_REJECTS),
    )


def match_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match fact and its dimensions, and return the denormalised fact rows."""
    warehouse = Warehouse.scratch(spark)
    headers, deliveries = read_tables(spark, data_dir, "match_headers", "delivery_rows")
    matches, _ = run_concurrently(
        spark,
        lambda: facts.aggregate_match_measures(
            headers, facts.batting_totals(deliveries)
        ),
        lambda: dimensions.load_dimensions(warehouse, headers),
    )
    match_facts = warehouse.match_fact.replace(
        facts.with_match_keys(matches, warehouse)
    )
    return facts.denormalise_match_facts(match_facts, warehouse)


def delivery_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery fact and its dimensions, and return the denormalised fact rows."""
    warehouse = Warehouse.scratch(spark)
    clean = read_clean_layer(spark, data_dir)
    dimensions.load_teams_and_players(
        warehouse, dimensions.team_members(clean.matches), clean.players
    )
    delivery_facts = warehouse.delivery_fact.replace(
        facts.delivery_fact_rows(clean.deliveries, warehouse)
    )
    return facts.denormalise_delivery_facts(delivery_facts, warehouse)


def match_fact_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corrected match fact: one row per match, with actual ball counts, boundaries and over limits."""
    headers, deliveries = read_tables(spark, data_dir, "match_headers", "delivery_rows")
    return CorrectedStar(Warehouse.scratch(spark)).load_match_fact(headers, deliveries)


def delivery_fact_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corrected delivery fact: one row per ball, with players looked up by team and name."""
    return CorrectedStar(Warehouse.scratch(spark)).load_delivery_fact(
        read_clean_layer(spark, data_dir)
    )


def incremental_match_fact(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_REFRESH
) -> DataFrame:
    """Backfill the match fact in two refreshes: data uploaded before ``cutoff``, then all data."""
    headers, deliveries = read_tables(spark, data_dir, "match_headers", "delivery_rows")
    return backfill.backfill_match_fact(
        Warehouse.scratch(spark), headers, deliveries, [cutoff]
    )


def incremental_delivery_fact(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_REFRESH
) -> DataFrame:
    """Backfill the delivery fact in two refreshes: data uploaded before ``cutoff``, then all data."""
    return backfill.backfill_delivery_fact(
        Warehouse.scratch(spark), *read_clean_layer(spark, data_dir), [cutoff]
    )


def star_restatement(
    spark: SparkSession, data_dir: str, cutoff: str = FIRST_REFRESH
) -> DataFrame:
    """Load the corrected facts as of ``cutoff``, apply the later uploads and report the changes."""
    return restate_after(
        RestatedStar(Warehouse.scratch(spark)),
        read_clean_layer(spark, data_dir),
        cutoff,
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six dimensions and both facts from the clean layer, and return each table's row count."""
    warehouse = Warehouse.scratch(spark)
    build_star(read_clean_layer(spark, data_dir), warehouse)
    return count_table_rows(
        {table.layout.name: table.read() for table in warehouse.star_tables}
    )
