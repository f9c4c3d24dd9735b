"""Data quality reports, exposed as named queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorelake.plans.build import build_star
from scorelake.plans.documents import with_match_number
from scorelake.quality import checks, distortions, profiles, scores, versions
from scorelake.quality.audit import audit_star
from scorelake.sources.datasets import read_clean_layer, read_table, read_tables
from scorelake.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column required by the clean layer or the star schema."""
    return checks.count_missing_values(
        *read_tables(spark, data_dir, "raw_matches", "match_headers")
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in the match tables, the existing dimensions and the calendar."""
    key_columns = {
        "match_headers": "match_type_number",
        "known_teams": "team_id",
        "known_players": "player_id",
        "known_venues": "venue_id",
        "calendar_days": "cal_date",
    }
    key_dfs = {
        table: read_table(spark, data_dir, table).select(key)
        for table, key in key_columns.items()
    }
    key_dfs["raw_matches"] = with_match_number(
        read_table(spark, data_dir, "raw_matches")
    ).select("match_type_number")
    return checks.count_primary_key_violations(key_dfs)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference a missing match, team, player or date."""
    reference_dfs = read_tables(
        spark, data_dir, "calendar_days", "known_teams", "known_players"
    )
    return checks.count_foreign_key_violations(
        read_clean_layer(spark, data_dir), *reference_dfs
    )


def check_value_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that exceed the precision or length declared for the fact table columns."""
    return checks.count_width_violations(read_table(spark, data_dir, "delivery_rows"))


def star_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, audit all its constraints, and return the key constraint findings for both fact tables."""
    warehouse = Warehouse.scratch(spark)
    build_star(read_clean_layer(spark, data_dir), warehouse)
    findings_df = audit_star(warehouse)
    is_fact_table = col("table_name").isin(
        [fact.layout.name for fact in warehouse.facts]
    )
    return findings_df.filter(is_fact_table).filter("rule != 'width'").drop("rule")


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, match and file counts and the date range for the raw table and each clean table."""
    return checks.compute_layer_stats(
        read_table(spark, data_dir, "raw_matches"), read_clean_layer(spark, data_dir)
    )


def null_token_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each profiled field is missing, a null token, coerced or unconvertible."""
    return profiles.profile_conversions(read_table(spark, data_dir, "raw_matches"))


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in each data version, with first/last seen timestamps."""
    return profiles.profile_json_fields(read_table(spark, data_dir, "raw_matches"))


def dropped_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why documents are excluded from the match fact table."""
    return distortions.find_dropped_matches(
        *read_tables(spark, data_dir, "match_headers", "delivery_rows")
    )


def match_copy_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each match version as an original, a resend, a revision or a different match reusing the number."""
    return versions.classify_copies(read_table(spark, data_dir, "match_headers"))


def match_copy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes in balls and runs between consecutive versions of each match."""
    return versions.diff_copies(read_table(spark, data_dir, "delivery_rows"))


def delivery_arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balls with missing or inconsistent runs, and gaps in the ball sequence."""
    return scores.find_arithmetic_errors(read_table(spark, data_dir, "delivery_rows"))


def match_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose recorded winner or tie is inconsistent with their teams or scores."""
    return scores.find_result_mismatches(
        *read_tables(spark, data_dir, "match_headers", "delivery_rows")
    )


def roster_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who bat or bowl but are missing from the expected team's roster."""
    return scores.find_roster_gaps(
        *read_tables(spark, data_dir, "delivery_rows", "roster_rows")
    )


def namesake_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player names listed under multiple teams and count the delivery rows they fan out in the fact table."""
    return distortions.find_ambiguous_player_names(
        *read_tables(spark, data_dir, "roster_rows", "delivery_rows")
    )


def score_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overcounting in stored team totals, split by cause: duplicate versions and multiple rows per ball."""
    return distortions.measure_score_inflation(
        read_table(spark, data_dir, "delivery_rows")
    )
