"""Lookups on the clean layer without deduplication: all copies of a match and all lines of a ball are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorelake.functions.expressions import with_sql_columns, concat_sorted_names, named
from scorelake.operators.ordered import build_ordered_groups
from scorelake.plans.copies import rename_to_match_id
from scorelake.plans.dimensions import venue_members


def filter_by_match(df: DataFrame, match_number: int | None) -> DataFrame:
    """Filter to ``match_number``, or return all rows if it is None. The filter is pushed down to the Parquet scan."""
    return (
        df
        if match_number is None
        else df.filter(col("match_type_number") == match_number)
    )


def batter_scorecard(
    deliveries: DataFrame, match_number: int | None = None
) -> DataFrame:
    """Sum runs per match, team and batter. ``list_position`` orders a match's rows by team and batter name."""
    match_deliveries = rename_to_match_id(filter_by_match(deliveries, match_number))
    scores = match_deliveries.groupBy("match_id", "team_name", "batter").agg(
        *named(score="sum(runs)")
    )
    ordered_scores = build_ordered_groups(
        scores, ["match_id"], ["team_name", "batter"]
    ).with_position("list_position")
    return with_sql_columns(
        ordered_scores.rows, list_position="CAST(list_position AS int)"
    )


def team_totals(deliveries: DataFrame, match_number: int | None = None) -> DataFrame:
    """Return runs off the bat, extras and their sum per match and team. The total is null for a team with no extras."""
    totals = named(
        batter_runs="sum(runs)",
        extra_runs="sum(extra_runs)",
        total_score="sum(runs) + sum(extra_runs)",
    )
    return (
        rename_to_match_id(filter_by_match(deliveries, match_number))
        .groupBy("match_id", "team_name")
        .agg(*totals)
    )


def venues_per_city(
    headers: DataFrame, min_venues: int = 1, city: str | None = None
) -> DataFrame:
    """Return venue counts and names for cities with at least ``min_venues`` venues, optionally filtered to ``city``.

    Only distinct venue names are collected per city, so the aggregation holds no more than the output row does.
    """
    venues = venue_members(headers)
    if city is not None:
        venues = venues.filter(col("city") == city)
    cities = venues.groupBy("city").agg(
        *named(venue_count="count(*)", venue_names=concat_sorted_names("venue_name"))
    )
    return cities.filter(col("venue_count") >= min_venues)
