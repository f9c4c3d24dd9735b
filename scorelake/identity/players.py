"""Assign one id per person across spellings and teams, distinguishing different people with the same name.

A *stint* is a combination of normalized name, team and gender. Stints with the same name are assumed to be one person
unless they conflict on a *slot*: a person cannot play for two teams in the same match or on the same day, nor for two
teams in one competition or two national teams in the same season. On a conflict, the stint with the most matches keeps
the name's primary identity. The displaced stints are regrouped into a second person by the same rule, and so on, so a
second player with that name also keeps a single id across teams.

Conflicts are detected with one aggregation per slot, avoiding pairwise comparisons however common a name is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.analytics.innings import BATTING_AGGREGATES, BOWLING_AGGREGATES
from scorelake.functions.expressions import with_sql_columns, named, coalesce_na
from scorelake.functions.text import normalize_name
from scorelake.operators.ordered import with_surrogate_keys
from scorelake.operators.ranking import max_row_per_key
from scorelake.operators.stacking import union_by_name
from scorelake.plans.balls import latest_balls
from scorelake.plans.copies import with_copy_id
from scorelake.schemas import (
    DOCUMENT_VERSION_ORDER,
    NOT_AVAILABLE,
    TableSpec,
    optional,
    required,
)
from scorelake.sources.scratch import save
from scorelake.sources.warehouse import CleanLayer

PLAYER_IDENTITIES = TableSpec(
    "player_identities",
    required(player_name="string", team_name="string", gender="string")
    + required(
        person_id="bigint",
        person_name="string",
        has_namesake="boolean",
        matches="bigint",
    )
    + optional(first_date="date", last_date="date"),
    natural_key=("player_name", "team_name", "gender"),
)

_MATCH_COPY_KEY = ["match_id", "copy"]
_ALIAS_KEY = list(PLAYER_IDENTITIES.natural_key)
_NAME_KEY = ["name_key", "side_gender"]
_STINT_KEY = [*_NAME_KEY, "team_key"]
_PERSON_KEY = [*_NAME_KEY, "branch"]
# A name that still conflicts after this many rounds is too common to match on; each remaining stint gets its own id.
_MAX_REGROUP_ROUNDS = 4
# Slots in which a person can play for only one team. Each is null if the header lacks the required fields.
_SLOT_EXPRESSIONS = (
    "concat_ws(' ', 'match', match_id, event_date)",
    "concat('day ', event_date)",
    "concat('event ', season, ' ', event_name)",
    "IF(team_type = 'international', concat('nation ', season), NULL)",
)


def _with_player_team(
    player_groups: DataFrame, headers: DataFrame, *header_cols: str
) -> DataFrame:
    """Resolve each player group's team, and add ``gender`` and ``header_cols`` from its match version's header.

    Bowlers are recorded under the batting team and flagged ``is_opposed``; their ``team_name`` becomes the opponent.
    ``team_key`` is the normalized name. A roster name that adds a suffix to a header's team, such as "Northland XI",
    gets that team's key. If the header is missing or names only one team, the batting teams are used as a fallback.
    """
    header_attributes = (
        with_copy_id(headers)
        .select(*_MATCH_COPY_KEY, "first_team", "second_team", "gender", *header_cols)
        .distinct()
    )
    batting_teams_sql = f"sort_array(collect_set(IF(is_opposed, team_name, NULL)) OVER (PARTITION BY {', '.join(_MATCH_COPY_KEY)}))"
    teams_sql = f"IF(first_team != second_team, array(first_team, second_team), {batting_teams_sql})"
    with_team_keys = with_sql_columns(
        with_sql_columns(
            player_groups.join(header_attributes, _MATCH_COPY_KEY, "left"),
            sides=teams_sql,
        ),
        side_keys=f"transform(sides, side -> {normalize_name('side')})",
        team_key=normalize_name("team_name"),
    )
    prefix_lengths_sql = "transform(side_keys, key -> IF(startswith(team_key || ' ', key || ' '), length(key), NULL))"
    with_team_index = with_sql_columns(
        with_sql_columns(with_team_keys, fits=prefix_lengths_sql),
        listed_at="CAST(array_position(fits, array_max(fits)) AS int) - 1",
    )
    return with_sql_columns(
        with_team_index,
        team_name=f"IF(is_opposed, {coalesce_na('get(sides, 1 - listed_at)')}, team_name)",
        team_key="IF(is_opposed, get(side_keys, 1 - listed_at), coalesce(get(side_keys, listed_at), team_key))",
        gender=coalesce_na("gender"),
    ).select(*player_groups.columns, "team_key", "gender", *header_cols)


def _collect_appearances(clean_layer: CleanLayer) -> DataFrame:
    """Return one row per match version, team and player in the rosters or deliveries, with the ``slots`` it occupies."""
    team_keys = ("match_type_number", *DOCUMENT_VERSION_ORDER, "team_name")
    unpivot_roles_sql = "stack(3, batter, false, non_striker, false, bowler, true) AS (player_name, is_opposed)"
    source_dfs = [
        clean_layer.deliveries.select(*team_keys, "batter", "non_striker", "bowler")
        .distinct()
        .selectExpr(*team_keys, unpivot_roles_sql),
        with_sql_columns(
            clean_layer.players, team_name="country", is_opposed="false"
        ).select(*team_keys, "player_name", "is_opposed"),
    ]
    player_groups = (
        union_by_name(source_dfs)
        .groupBy(*team_keys, "is_opposed")
        .agg(*named(names="collect_set(player_name)"))
    )
    resolved_groups = _with_player_team(
        with_copy_id(player_groups),
        clean_layer.matches,
        "event_date",
        "event_name",
        "season",
        "team_type",
    )
    lineups = (
        with_sql_columns(
            resolved_groups, slots=f"array({', '.join(_SLOT_EXPRESSIONS)})"
        )
        .groupBy(
            *_MATCH_COPY_KEY, "team_name", "team_key", "gender", "event_date", "slots"
        )
        .agg(*named(names="array_distinct(flatten(collect_list(names)))"))
    )
    return save(lineups, as_table=True).rows.selectExpr(
        "* EXCEPT (names)", "explode(names) AS player_name"
    )


def _build_aliases(appearances: DataFrame) -> DataFrame:
    """Map each source name, team and gender to its stint.

    A missing gender is imputed from the name's most frequent gender for that team, or failing that, across all teams.
    """
    aggregates = named(
        team_key="coalesce(min(team_key), '')",
        matches="count(DISTINCT match_id)",
        first_date="min(event_date)",
        last_date="max(event_date)",
    )
    aliases = save(
        with_sql_columns(
            appearances.groupBy(*_ALIAS_KEY).agg(*aggregates),
            name_key=normalize_name("player_name"),
        )
    ).rows
    imputed_df = with_sql_columns(
        aliases, side_gender=f"nullif(gender, '{NOT_AVAILABLE}')"
    )
    known_gender_df = imputed_df.dropna(subset="side_gender")
    for group_keys in (["name_key", "team_key"], ["name_key"]):
        gender_lookup = known_gender_df.groupBy(*group_keys).agg(
            *named(usual="max(struct(matches, gender)).gender")
        )
        imputed_df = with_sql_columns(
            imputed_df.join(gender_lookup, group_keys, "left"),
            side_gender="coalesce(side_gender, usual)",
        ).drop("usual")
    return save(imputed_df.fillna({"side_gender": NOT_AVAILABLE})).rows


def _assign_identity_branches(aliases: DataFrame, appearances: DataFrame) -> DataFrame:
    """Assign a ``branch`` to each stint that isn't part of its name's primary identity."""
    aliases_with_team = aliases.filter("team_key != ''")
    stints = aliases_with_team.groupBy(*_STINT_KEY).agg(*named(weight="sum(matches)"))
    multi_stint_names = stints.groupBy(*_NAME_KEY).count().filter("count > 1")
    ambiguous_aliases = save(
        aliases_with_team.join(stints, _STINT_KEY)
        .join(multi_stint_names, _NAME_KEY)
        .select(*_ALIAS_KEY, *_STINT_KEY, "weight")
    )

    ambiguous_appearances = appearances.select(*_ALIAS_KEY, "slots").join(
        ambiguous_aliases.lookup(), _ALIAS_KEY
    )
    stint_slots = save(
        ambiguous_appearances.selectExpr(
            *_STINT_KEY, "weight", "explode(slots) AS slot"
        )
        .dropna()
        .distinct()
    )
    displaced_by_round = [stint_slots.rows.limit(0)]
    while stint_slots.count and len(displaced_by_round) <= _MAX_REGROUP_ROUNDS:
        slot_owners = stint_slots.totals(
            *_NAME_KEY, "slot", holder="max(struct(weight, team_key)).team_key"
        )
        conflicts = stint_slots.rows.join(slot_owners, [*_NAME_KEY, "slot"]).filter(
            "team_key != holder"
        )
        stint_slots = save(stint_slots.rows.join(conflicts, _STINT_KEY, "left_semi"))
        displaced_by_round.append(stint_slots.rows)
    branch_sql = (
        f"IF(count(*) < {_MAX_REGROUP_ROUNDS}, string(count(*)), 'with ' || team_key)"
    )
    return (
        union_by_name(df.select(*_STINT_KEY).distinct() for df in displaced_by_round)
        .groupBy(*_STINT_KEY)
        .agg(*named(branch=branch_sql))
    )


def resolve_players(clean_layer: CleanLayer) -> DataFrame:
    """Map each source name, team and gender, from any match version, to a resolved person.

    ``person_name`` is the person's most frequent spelling, and ``has_namesake`` is true if another person shares it.
    """
    appearances = _collect_appearances(clean_layer)
    aliases = _build_aliases(appearances)
    resolved_aliases = save(
        aliases.join(
            _assign_identity_branches(aliases, appearances), _STINT_KEY, "left"
        ).fillna({"branch": ""})
    ).rows

    spelling_counts = resolved_aliases.groupBy(*_PERSON_KEY, "player_name").agg(
        *named(uses="sum(matches)")
    )
    canonical_name_agg = named(
        person_name="min(struct(-uses AS rank, player_name)).player_name"
    )
    people = with_surrogate_keys(
        spelling_counts.groupBy(*_PERSON_KEY).agg(*canonical_name_agg),
        "person_id",
        _PERSON_KEY,
    )
    namesake_flags = people.groupBy("name_key").agg(*named(has_namesake="count(*) > 1"))
    return (
        resolved_aliases.join(people, _PERSON_KEY)
        .join(namesake_flags, "name_key")
        .select(*PLAYER_IDENTITIES.columns)
    )


def person_careers(clean_layer: CleanLayer, identities: DataFrame) -> DataFrame:
    """Aggregate batting and bowling totals per person across all teams, spellings and formats."""
    aggregates = {**BATTING_AGGREGATES, **BOWLING_AGGREGATES}
    matchups = (
        latest_balls(clean_layer.deliveries)
        .groupBy("match_id", "team_name", "batter", "bowler")
        .agg(*named(**aggregates))
    )
    team_matchups = matchups.groupBy("match_id", "team_name").agg(
        *named(duels=f"collect_list(struct(batter, bowler, {', '.join(aggregates)}))")
    )
    latest_versions = max_row_per_key(
        with_copy_id(clean_layer.deliveries), ["match_id"], ["copy"]
    )
    player_groups = with_sql_columns(
        team_matchups.join(latest_versions, "match_id"),
        is_opposed="explode(array(false, true))",
    )
    resolved_groups = _with_player_team(player_groups, clean_layer.matches)
    player_stats = with_sql_columns(
        resolved_groups.selectExpr("*", "inline(duels)"),
        player_name="IF(is_opposed, bowler, batter)",
    )
    career_aggregates = {
        name: f"sum(IF(is_opposed = {name in BOWLING_AGGREGATES}, {name}, 0))"
        for name in aggregates
    }
    by_person = player_stats.join(identities, _ALIAS_KEY).groupBy(
        "person_id", "person_name"
    )
    return by_person.agg(
        *named(matches="count(DISTINCT match_id)", **career_aggregates)
    )
