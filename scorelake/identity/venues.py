"""Deduplicate venues across spelling variants, renames and missing cities.

Each alias is first mapped to a ``place`` key by normalizing its spelling and stripping a trailing ", City" from the
name, if that city appears in any alias. Places are then linked by deterministic rules, never by fuzzy name matching:

* an alias without a city links to the place with the same name, if that name occurs in exactly one city;
* places with the same most frequent coordinates in their venue sheets are one venue, unless their cities conflict;
* a name is a rename if it only appears in later versions of matches first recorded under one other name in that city.

The same name in two cities is treated as two venues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named, coalesce_na
from scorelake.functions.text import normalize_name
from scorelake.operators.components import build_group_edges, with_component
from scorelake.operators.ordered import build_ordered_groups
from scorelake.operators.ranking import max_row_per_key
from scorelake.operators.stacking import union_by_name
from scorelake.plans.dimensions import get_max_key
from scorelake.plans.venue_sheets import LATEST_ATTRIBUTES, cast_sheets
from scorelake.schemas import (
    DOCUMENT_VERSION_ORDER,
    NOT_AVAILABLE,
    TableSpec,
    optional,
    required,
)
from scorelake.sources.scratch import MaterializedFrame, save

VENUE_ALIASES = TableSpec(
    "venue_aliases",
    required(
        venue_name="string",
        city="string",
        venue_id="bigint",
        ground_name="string",
        ground_city="string",
    )
    + required(relation="string", header_rows="bigint", sheets="bigint")
    + optional(known_venue_id="bigint"),
)

_ALIAS_KEY = ["venue_name", "city"]
_FIXTURE_KEY = "struct(match_type_number, event_date, first_team, second_team)"


def _entries(
    match_venues: DataFrame, sheets: DataFrame, known_venues: DataFrame
) -> MaterializedFrame:
    """Return each distinct name and city across all sources, with its usage counts and normalized ``place`` key."""
    source_dfs = [
        match_venues.selectExpr(*_ALIAS_KEY, "1 AS header_row"),
        sheets.selectExpr(*_ALIAS_KEY, "1 AS sheet"),
        known_venues.select(*_ALIAS_KEY, "venue_id"),
    ]
    aggregates = named(
        header_rows="count(header_row)",
        sheets="count(sheet)",
        known_venue_id="min(venue_id)",
    )
    name_parts = with_sql_columns(
        union_by_name(source_dfs).groupBy(*_ALIAS_KEY).agg(*aggregates),
        whole=normalize_name("venue_name"),
        head=normalize_name("regexp_extract(venue_name, '^(.+),[^,]+$')"),
        tail=normalize_name("regexp_extract(venue_name, '^.+,([^,]+)$')"),
        town=f"IF(city = '{NOT_AVAILABLE}', '', {normalize_name('city')})",
    )
    name_parts = save(name_parts)
    cities = name_parts.totals("town", is_a_town="true").withColumnRenamed(
        "town", "tail"
    )
    place_sql = """IF(tail != '' AND is_a_town AND town IN ('', tail),
        struct(head AS name, tail AS city), struct(whole AS name, town AS city))"""
    aliases = with_sql_columns(
        name_parts.rows.join(cities, "tail", "left"), place=place_sql
    )
    return save(aliases.drop("whole", "head", "tail", "town", "is_a_town"))


def _link_by_unique_city(aliases: DataFrame) -> DataFrame:
    by_name = aliases.select("place.*").distinct().groupBy("name")
    cities = by_name.agg(
        *named(places="count(*)", blank="min(city)", given="max(city)")
    )
    unambiguous = cities.filter("places = 2 AND blank = ''")
    return unambiguous.selectExpr(
        "struct(name, blank AS city)", "struct(name, given AS city)"
    )


def _link_by_coordinates(aliases: MaterializedFrame, sheets: DataFrame) -> DataFrame:
    coord_cols = ["latitude", "longitude"]
    coord_counts = (
        sheets.dropna(subset=coord_cols)
        .join(aliases.lookup(), _ALIAS_KEY)
        .groupBy("place", *coord_cols)
        .count()
    )
    most_frequent_coords = max_row_per_key(
        coord_counts, ["place"], ["count"], coord_cols
    )
    # Exclude (0, 0), the default value for missing coordinates.
    valid_coords = save(
        with_sql_columns(
            most_frequent_coords.filter("latitude != 0 OR longitude != 0"),
            town="nullif(place.city, '')",
        )
    )
    city_lookup = valid_coords.totals(
        *coord_cols,
        only_town="IF(min(town) <=> max(town), coalesce(min(town), ''), NULL)",
    )
    imputed_df = with_sql_columns(
        valid_coords.rows.join(city_lookup, coord_cols),
        town="coalesce(town, only_town)",
    )
    return build_group_edges(
        imputed_df.dropna(subset="town"), [*coord_cols, "town"], "place"
    )


def _link_renamed_venues(
    aliases: MaterializedFrame, match_venues: DataFrame
) -> DataFrame:
    match_versions = with_sql_columns(
        match_venues.join(aliases.lookup(), _ALIAS_KEY), fixture=_FIXTURE_KEY
    )
    original_places = match_versions.groupBy("fixture").agg(
        *named(
            original=f"min(struct({', '.join(DOCUMENT_VERSION_ORDER)}, place)).place"
        )
    )
    by_place = (
        match_versions.select("fixture", "place")
        .distinct()
        .join(original_places, "fixture")
        .groupBy("place")
    )
    rename_candidates = by_place.agg(
        *named(original="min(original)", is_single="min(original) = max(original)")
    )
    return rename_candidates.filter("is_single AND place.city = original.city").select(
        "place", "original"
    )


def resolve_venues(
    headers: DataFrame, sheets: DataFrame, known_venues: DataFrame
) -> DataFrame:
    """Map each source name and city to its canonical venue, with its ``relation`` to that venue.

    The canonical alias is the most frequent one that has a city. A venue keeps its lowest known id so that stored facts
    stay valid; ``known_venue_id`` maps the other ids. New venues get ids above the highest known id.
    """
    match_venues = with_sql_columns(
        headers.dropna(subset="venue"), venue_name="venue", city=coalesce_na("city")
    )
    sheets = cast_sheets(sheets)
    aliases = _entries(match_venues, sheets, known_venues)
    edge_dfs = (
        _link_by_unique_city(aliases.rows),
        _link_by_coordinates(aliases, sheets),
        _link_renamed_venues(aliases, match_venues),
    )
    alias_components = save(with_component(aliases.rows, "place", *edge_dfs)).rows

    sort_fields_sql = (
        f"city = '{NOT_AVAILABLE}' AS has_no_city, -(header_rows + sheets) AS rarity"
    )
    canonical_alias_sql = f"min(struct({sort_fields_sql}, venue_name, city, place))"
    venues = alias_components.groupBy("component").agg(
        *named(best=canonical_alias_sql, kept_id="min(known_venue_id)")
    )
    numbered_venues = (
        build_ordered_groups(
            with_sql_columns(venues, is_new="kept_id IS NULL"), ["is_new"], ["best"]
        )
        .with_position("place_no")
        .rows
    )
    return with_sql_columns(
        alias_components.join(numbered_venues, "component"),
        venue_id=f"coalesce(kept_id, {get_max_key(known_venues.select('venue_id'))} + place_no)",
        ground_name="best.venue_name",
        ground_city="best.city",
        relation="""CASE
            WHEN venue_name = best.venue_name AND city = best.city THEN 'main'
            WHEN place = best.place THEN 'spelling'
            WHEN place.name != best.place.name THEN 'other_name'
            WHEN place.city = '' THEN 'no_city'
            ELSE 'other_city'
        END""",
    ).select(*VENUE_ALIASES.columns)


def build_venue_dimension(aliases: DataFrame, sheets: DataFrame) -> DataFrame:
    """Build the venue dimension: one row per venue, with the latest attributes from the sheets of all its aliases."""
    resolved_sheets = cast_sheets(sheets).join(
        aliases.select(*_ALIAS_KEY, "venue_id"), _ALIAS_KEY
    )
    attributes = resolved_sheets.groupBy("venue_id").agg(*named(**LATEST_ATTRIBUTES))
    return (
        aliases.filter("relation = 'main'")
        .select("venue_id", *_ALIAS_KEY)
        .join(attributes, "venue_id", "left")
    )
