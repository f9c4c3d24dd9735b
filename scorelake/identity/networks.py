"""Connected components of the teammate graph, showing which teams are linked by shared players."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorelake.operators.components import build_group_edges, with_component
from scorelake.sources.scratch import save


def teammate_networks(roster: DataFrame) -> DataFrame:
    """Return each player's ``network``, labeled with the name that sorts first, and its player and team counts.

    Players are teammates if they share a team's roster in any version of a match. Names are not normalized.
    """
    edges = build_group_edges(roster, ["match_type_number", "country"], "player_name")
    player_teams = save(
        with_component(
            roster.select("player_name", "country").distinct(), "player_name", edges
        )
    )
    aggregates = {
        "network": "min(player_name)",
        "network_size": "count(DISTINCT player_name)",
        "network_teams": "count(DISTINCT country)",
    }
    members = player_teams.rows.select("player_name", "component").distinct()
    return members.join(
        player_teams.totals("component", **aggregates), "component"
    ).select("player_name", *aggregates)
