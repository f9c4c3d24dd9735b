"""Warehouse table schemas: columns, types, nullability, keys and width limits.

Parquet enforces none of this. Required columns are enforced on every write; keys and widths are audited afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple


class Field(NamedTuple):
    name: str
    type: str
    required: bool


def required(**types: str) -> tuple[Field, ...]:
    """Build non-nullable fields from ``name=type`` arguments."""
    return tuple(Field(name, type_, True) for name, type_ in types.items())


def optional(**types: str) -> tuple[Field, ...]:
    """Build nullable fields from ``name=type`` arguments."""
    return tuple(Field(name, type_, False) for name, type_ in types.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. ``key`` is the primary key; ``natural_key`` identifies a dimension member.

    Files are sorted by ``sorted_by`` on write, so filters on that column can skip most Parquet pages.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    natural_key: tuple[str, ...] = ()
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)
    sorted_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.fields if column.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column.name}` {column.type}" for column in self.fields)

    def part(self, name: str, *columns: str, sorted_by: str | None = None) -> TableSpec:
        """Return the spec for a table with a subset of this table's columns."""
        return TableSpec(
            name,
            tuple(column for column in self.fields if column.name in columns),
            sorted_by=sorted_by,
        )

    def quarantine(self) -> TableSpec:
        """Return the spec for this table's rejected rows: the same columns, all nullable, plus ``reason``."""
        nullable_fields = tuple(
            column._replace(required=False) for column in self.fields
        )
        return TableSpec(
            f"{self.name}_rejects", nullable_fields + required(reason="string")
        )


# Sentinel values for a missing name, a missing delivery event and an unknown dimension member.
NOT_AVAILABLE = "NA"
NO_EVENT = "None"
UNKNOWN_KEY = 0

LINEAGE = required(
    stg_file_name="string",
    stg_file_row_number="bigint",
    stg_file_hashkey="string",
    stg_modified_ts="timestamp_ntz",
)
LINEAGE_COLUMNS = tuple(column.name for column in LINEAGE)
# Columns that identify a loaded document (one version of a match), and the sort order from oldest to latest version.
DOCUMENT_VERSION_COLUMNS = ("stg_file_name", "stg_file_row_number", "stg_modified_ts")
DOCUMENT_VERSION_ORDER = ("stg_modified_ts", "stg_file_name", "stg_file_row_number")

LISTED_FILES = TableSpec(
    "listed_files",
    required(file_name="string", size_bytes="bigint", modified_ts="timestamp_ntz"),
)
LANDED_FILES = TableSpec(
    "landed_files",
    required(file_name="string", modified_ts="timestamp_ntz", body="string"),
)

JSON_ROOT_KEYS = ("meta", "info", "innings")
RAW = TableSpec("raw", required(**dict.fromkeys(JSON_ROOT_KEYS, "string")) + LINEAGE)
LOAD_HISTORY = TableSpec(
    "load_history",
    required(
        file_name="string",
        modified_ts="timestamp_ntz",
        status="string",
        raw_rows="bigint",
        rejects="bigint",
    )
    + optional(first_reason="string", prefix="string"),
)
RAW_REJECTS = TableSpec(
    "raw_rejects",
    required(
        stg_file_name="string",
        stg_file_row_number="bigint",
        stg_modified_ts="timestamp_ntz",
        reason="string",
    )
    + optional(stg_file_hashkey="string", rejected_text="string"),
)

CLEAN_MATCHES = TableSpec(
    "clean_matches",
    required(match_type_number="bigint")
    + optional(event_name="string", match_stage="string")
    + optional(event_date="date", event_year="int", event_month="int", event_day="int")
    + optional(match_type="string", season="string", team_type="string", overs="string")
    + optional(
        city="string",
        venue="string",
        gender="string",
        first_team="string",
        second_team="string",
    )
    + optional(
        match_result="string",
        winner="string",
        toss_winner="string",
        toss_decision="string",
    )
    + LINEAGE,
    key="match_type_number",
)
CLEAN_PLAYERS = TableSpec(
    "clean_players",
    required(match_type_number="bigint", country="string", player_name="string")
    + LINEAGE,
    parents={"match_type_number": CLEAN_MATCHES},
)
CLEAN_DELIVERIES = TableSpec(
    "clean_deliveries",
    required(match_type_number="bigint", innings_no="int", ball_no="int", line_no="int")
    + required(
        team_name="string",
        over_no="int",
        bowler="string",
        batter="string",
        non_striker="string",
    )
    + optional(
        runs="bigint",
        extras="bigint",
        total="bigint",
        extra_type="string",
        extra_runs="bigint",
    )
    + optional(
        player_out="string", player_out_kind="string", player_out_fielders="string"
    )
    + LINEAGE,
    parents={"match_type_number": CLEAN_MATCHES},
)

DATE_DIM = TableSpec(
    "date_dim",
    required(date_id="bigint", full_dt="date")
    + optional(
        day="int",
        month="int",
        year="int",
        quarter="int",
        dayofweek="int",
        dayofmonth="int",
        dayofyear="int",
    )
    + optional(dayofweekname="string", isweekend="boolean"),
    key="date_id",
    natural_key=("full_dt",),
    widths={"dayofweekname": 3},
)
TEAM_DIM = TableSpec(
    "team_dim",
    required(team_id="bigint", team_name="string"),
    key="team_id",
    natural_key=("team_name",),
)
PLAYER_DIM = TableSpec(
    "player_dim",
    required(player_id="bigint", team_id="bigint", player_name="string"),
    key="player_id",
    natural_key=("team_id", "player_name"),
    parents={"team_id": TEAM_DIM},
)
VENUE_ATTRIBUTES = (
    optional(
        state_name="string",
        country="string",
        continent="string",
        end_names="string",
        capacity="bigint",
    )
    + optional(
        pitch="string",
        flood_light="boolean",
        established_dt="date",
        playing_area="string",
    )
    + optional(
        other_sports="string",
        curator="string",
        latitude="decimal(10,6)",
        longitude="decimal(10,6)",
    )
)
VENUE_DIM = TableSpec(
    "venue_dim",
    required(venue_id="bigint", venue_name="string", city="string") + VENUE_ATTRIBUTES,
    key="venue_id",
    natural_key=("venue_name", "city"),
)
MATCH_TYPE_DIM = TableSpec(
    "match_type_dim",
    required(match_type_id="bigint", match_type="string"),
    key="match_type_id",
    natural_key=("match_type",),
)
REFEREE_DIM = TableSpec(
    "referee_dim",
    required(referee_id="bigint", referee_name="string", referee_type="string"),
    key="referee_id",
    natural_key=("referee_name", "referee_type"),
)

SIDES = ("team_a", "team_b")
# Per-side measures in the match fact table, mapped to their maximum number of digits.
SIDE_MEASURE_DIGITS = {
    "overs_played": 2,
    "bowls_played": 3,
    "extra_bowls_played": 3,
    "extra_runs_scored": 3,
    "fours": 3,
    "sixes": 3,
    "total_score": 3,
    "wicket_lost": 2,
}
MEASURE_DIGITS = {
    f"{name}_by_{side}": digits
    for side in SIDES
    for name, digits in SIDE_MEASURE_DIGITS.items()
}

MATCH_FACT = TableSpec(
    "match_fact",
    required(
        match_id="bigint",
        date_id="bigint",
        referee_id="bigint",
        team_a_id="bigint",
        team_b_id="bigint",
    )
    + required(match_type_id="bigint", venue_id="bigint")
    + optional(
        total_overs="bigint",
        balls_per_over="bigint",
        **dict.fromkeys(MEASURE_DIGITS, "bigint"),
    )
    + required(
        toss_winner_team_id="bigint",
        toss_decision="string",
        match_result="string",
        winner_team_id="bigint",
    ),
    key="match_id",
    parents={
        "date_id": DATE_DIM,
        "referee_id": REFEREE_DIM,
        "team_a_id": TEAM_DIM,
        "team_b_id": TEAM_DIM,
        "match_type_id": MATCH_TYPE_DIM,
        "venue_id": VENUE_DIM,
        "toss_winner_team_id": TEAM_DIM,
        "winner_team_id": TEAM_DIM,
    },
    widths={"total_overs": 3, "balls_per_over": 1, **MEASURE_DIGITS},
)
DELIVERY_FACT = TableSpec(
    "delivery_fact",
    required(
        match_id="bigint",
        team_id="bigint",
        bowler_id="bigint",
        batter_id="bigint",
        non_striker_id="bigint",
    )
    + optional(over_no="int", runs="bigint", extra_runs="bigint")
    + optional(extra_type="string", player_out="string", player_out_kind="string"),
    parents={
        "match_id": MATCH_FACT,
        "team_id": TEAM_DIM,
        "bowler_id": PLAYER_DIM,
        "batter_id": PLAYER_DIM,
        "non_striker_id": PLAYER_DIM,
    },
    widths={"extra_type": 255, "player_out": 255, "player_out_kind": 255},
)

CORRECTED_MATCH_FACT = replace(MATCH_FACT, name="match_fact_corrected")
CORRECTED_DELIVERY_FACT = TableSpec(
    "delivery_fact_corrected",
    required(match_id="bigint", innings_no="int", ball_no="int", over_no="int")
    + required(team_id="bigint", bowling_team_id="bigint")
    + required(bowler_id="bigint", batter_id="bigint", non_striker_id="bigint")
    + required(runs="bigint", extras="bigint", wickets="bigint", is_legal="boolean"),
)

CALENDAR_DAYS = TableSpec("calendar_days", optional(cal_date="date"))
VENUE_SHEETS = TableSpec(
    "venue_sheets",
    required(sheet_id="bigint", sent_ts="timestamp_ntz")
    + optional(
        venue_name="string",
        city="string",
        **{column.name: "string" for column in VENUE_ATTRIBUTES},
    ),
)

MATCH_NUMBER_PROBLEMS = TableSpec(
    "match_number_problems",
    required(match_type_number="bigint", problem="string")
    + required(match_count="bigint", roster_count="bigint", delivery_count="bigint"),
)
STAR_FINDINGS = TableSpec(
    "star_findings",
    required(
        table_name="string",
        column_name="string",
        rule="string",
        rows_checked="bigint",
        violations="bigint",
    ),
)
