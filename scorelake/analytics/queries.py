"""Named queries that run the cricket reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelake.analytics import innings, matches, players, teams
from scorelake.sources.datasets import read_table, read_tables
from scorelake.sources.scratch import new_scratch_path
from scorelake.sources.tables import Table

# Default match number for match_lookup.
FEATURED_MATCH = 4667


def match_lookup(
    spark: SparkSession, data_dir: str, match_number: int = FEATURED_MATCH
) -> DataFrame:
    """Return all stored header rows for one match."""
    return matches.filter_by_match(
        read_table(spark, data_dir, "match_headers"), match_number
    )


def batter_scorecard(
    spark: SparkSession, data_dir: str, match_number: int | None = None
) -> DataFrame:
    """Return runs per team and batter for one match or all matches, without deduplication."""
    return matches.batter_scorecard(
        read_table(spark, data_dir, "delivery_rows"), match_number
    )


def team_totals(
    spark: SparkSession, data_dir: str, match_number: int | None = None
) -> DataFrame:
    """Return each batting team's score for one match or all matches, without deduplication."""
    return matches.team_totals(
        read_table(spark, data_dir, "delivery_rows"), match_number
    )


def venues_per_city(
    spark: SparkSession, data_dir: str, min_venues: int = 1, city: str | None = None
) -> DataFrame:
    """Return cities with at least ``min_venues`` venues, along with their venue names."""
    return matches.venues_per_city(
        read_table(spark, data_dir, "match_headers"), min_venues, city
    )


def innings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, wickets, legal balls, run rate and extras for each innings."""
    return innings.innings_summary(read_table(spark, data_dir, "delivery_rows"))


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per innings and over, with the cumulative score and the chasing team's lead."""
    return innings.over_progression(read_table(spark, data_dir, "delivery_rows"))


def batting_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard for each innings."""
    return innings.batting_card(read_table(spark, data_dir, "delivery_rows"))


def bowling_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling figures for each innings."""
    return innings.bowling_card(read_table(spark, data_dir, "delivery_rows"))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batting partnership with its total runs, ball count and runs per batter."""
    return innings.partnerships(read_table(spark, data_dir, "delivery_rows"))


def approx_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50, p90 and p99 scores per format and innings number."""
    return innings.score_quantiles(
        *read_tables(spark, data_dir, "delivery_rows", "match_headers")
    )


def career_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting statistics per team, player and format."""
    return players.career_batting(
        *read_tables(spark, data_dir, "delivery_rows", "match_headers")
    )


def career_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career bowling statistics per bowler and format, including best figures."""
    return players.career_bowling(
        *read_tables(spark, data_dir, "delivery_rows", "match_headers")
    )


def fielding_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catches, stumpings and run-outs per fielder."""
    return players.fielding_credits(read_table(spark, data_dir, "delivery_rows"))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's statistics against each bowler they have faced."""
    return players.matchups(read_table(spark, data_dir, "delivery_rows"))


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of matches, batters and batter-bowler pairs, per batting team and overall."""
    return players.estimated_matchups(read_table(spark, data_dir, "delivery_rows"))


def batter_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's five-match moving average, trailing-year runs and career runs after every dated match."""
    return players.rolling_form(
        *read_tables(spark, data_dir, "delivery_rows", "match_headers")
    )


def season_run_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` run scorers per season, format and gender."""
    return players.run_leaders(
        *read_tables(spark, data_dir, "delivery_rows", "match_headers"), top
    )


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each player's team spells to an SCD Type 2 history table."""
    spells = players.team_history(
        *read_tables(spark, data_dir, "roster_rows", "match_headers")
    )
    return Table(
        spark, new_scratch_path(spark, "history"), players.PLAYER_TEAM_HISTORY
    ).replace(spells)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results per format for each pair of teams that have played each other."""
    return teams.head_to_head(read_table(spark, data_dir, "match_headers"))


def event_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points table for each competition and season, with run rates for and against."""
    return teams.event_standings(
        *read_tables(spark, data_dir, "match_headers", "delivery_rows")
    )


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current win streaks."""
    return teams.win_streaks(read_table(spark, data_dir, "match_headers"))


def venue_toss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toss decisions, the toss winner's win rate and the mean first-innings score per venue and format."""
    return teams.venue_toss_profile(
        *read_tables(spark, data_dir, "match_headers", "delivery_rows")
    )


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scoring statistics by format, year and quarter, with subtotals."""
    return teams.scoring_rollup(
        *read_tables(spark, data_dir, "match_headers", "delivery_rows")
    )
