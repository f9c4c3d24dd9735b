"""Flatten raw match documents into typed rows.

These are pure projections with no shuffle, shared by the batch and streaming loads to keep the two consistent.
Invalid rows are not filtered out: missing or uncastable values become null, and the caller decides how to handle them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from scorelake.functions.expressions import with_sql_columns, named, coalesce_na, quoted
from scorelake.functions.json_values import (
    ANY_ARRAY,
    as_date,
    as_integer,
    as_json,
    as_text,
    json_type,
    array_size_or_zero,
    require_utf8,
    from_json_sql,
)
from scorelake.operators.flatten import flatten
from scorelake.schemas import (
    CLEAN_DELIVERIES,
    CLEAN_MATCHES,
    CLEAN_PLAYERS,
    LINEAGE_COLUMNS,
)

_META_SCHEMA = "struct<data_version: variant, created: variant, revision: variant>"
_DETAILS_SCHEMA = """struct<
    match_type_number: variant, event: struct<name: variant, match_number: variant, stage: variant>,
    dates: array<variant>, match_type: variant, season: variant, team_type: variant, overs: variant,
    city: variant, venue: variant, gender: variant, teams: array<variant>,
    outcome: struct<winner: variant, result: variant>, toss: struct<winner: variant, decision: variant>
>"""
_ROSTER_SCHEMA = (
    "struct<match_type_number: variant, players: map<string, array<variant>>>"
)
_OFFICIALS_SCHEMA = """struct<match_type_number: variant, officials: struct<
    match_referees: array<variant>, reserve_umpires: array<variant>, tv_umpires: array<variant>, umpires: array<variant>
>>"""
_INNINGS_OUTLINE_SCHEMA = f"""array<struct<
    team: variant, target: struct<runs: variant>, overs: array<struct<deliveries: {ANY_ARRAY}>>
>>"""
_INNINGS_SCHEMA = """array<struct<team: variant, overs: array<struct<over: variant, deliveries: array<struct<
    bowler: variant, batter: variant, non_striker: variant,
    runs: struct<batter: variant, extras: variant, total: variant>,
    extras: map<string, variant>,
    wickets: array<struct<player_out: variant, kind: variant, fielders: variant>>
>>>>>>"""

# Map each official's role to the array field and index that hold the official's name.
OFFICIAL_ROLES = {
    "match_referee": ("match_referees", 0),
    "reserve_umpire": ("reserve_umpires", 0),
    "tv_umpire": ("tv_umpires", 0),
    "first_umpire": ("umpires", 0),
    "second_umpire": ("umpires", 1),
}

_DOCUMENT_KEY = ("stg_file_name", "stg_file_row_number")


def _with_parsed_columns(raw: DataFrame, **expressions: str) -> DataFrame:
    require_utf8(raw.sparkSession)
    return with_sql_columns(raw, **expressions)


def with_match_number(raw: DataFrame) -> DataFrame:
    """Add the match key, ``match_type_number``, to raw rows."""
    parsed_df = _with_parsed_columns(
        raw,
        match_type_number=from_json_sql("info", "struct<match_type_number: variant>")
        + ".match_type_number",
    )
    return with_sql_columns(
        parsed_df, match_type_number=as_integer("match_type_number")
    )


def with_meta(raw: DataFrame) -> DataFrame:
    """Add ``data_version``, ``created`` and ``revision`` to raw rows."""
    return with_sql_columns(
        _with_parsed_columns(raw, _meta=from_json_sql("meta", _META_SCHEMA)),
        data_version=as_text("_meta.data_version"),
        created=as_date("_meta.created"),
        revision=as_integer("_meta.revision"),
    ).drop("_meta")


def document_meta(raw: DataFrame) -> DataFrame:
    """Return one row per document with its format version, creation date and revision."""
    return with_meta(raw).select(*_DOCUMENT_KEY, "data_version", "created", "revision")


def flatten_at_path(
    raw: DataFrame, path: str, levels: int, outer: bool = True
) -> DataFrame:
    """Flatten each document's JSON at ``path``, such as ``info.registry`` or ``innings[0].powerplays``, into rows.

    This exposes fields that have no column in the clean layer. Each row has the full ``path``, its last ``key`` and
    ``index``, the ``json_type`` and the ``value`` as a string. Values nested deeper than ``levels`` remain JSON.
    """
    root, subpath = re.fullmatch(r"(\w*)(.*)", path).groups()
    if root not in ("meta", "info", "innings"):
        raise ValueError(f"a path starts with meta, info or innings, not {root!r}")
    initial_columns = named(
        path=quoted(path),
        value=f"try_variant_get(try_parse_json({root}), {quoted('$' + subpath)})",
    )
    extracted_df = with_match_number(raw).select(
        *_DOCUMENT_KEY, "match_type_number", *initial_columns
    )
    return with_sql_columns(
        flatten(extracted_df, levels, outer),
        value="try_cast(value AS string)",
        json_type=json_type("value"),
    )


def match_details(raw: DataFrame) -> DataFrame:
    """Return one row per document with its stage, start date, teams in source order, result and toss."""
    text_fields = (
        "match_type",
        "season",
        "team_type",
        "overs",
        "city",
        "venue",
        "gender",
    )
    details = _with_parsed_columns(
        raw, info=from_json_sql("info", _DETAILS_SCHEMA)
    ).select(
        *LINEAGE_COLUMNS,
        *named(
            match_type_number=as_integer("info.match_type_number"),
            event_name=as_text("info.event.name"),
            match_number=as_text("info.event.match_number"),
            stage=as_text("info.event.stage"),
            event_date=as_date("get(info.dates, 0)"),
            **{field: as_text(f"info.{field}") for field in text_fields},
            first_team=as_text("get(info.teams, 0)"),
            second_team=as_text("get(info.teams, 1)"),
            winner=as_text("info.outcome.winner"),
            result=as_text("info.outcome.result"),
            toss_winner=as_text("info.toss.winner"),
            toss_decision=as_text("info.toss.decision"),
        ),
    )
    return with_sql_columns(
        details,
        match_stage=coalesce_na("coalesce(match_number, stage)"),
        event_year="year(event_date)",
        event_month="month(event_date)",
        event_day="day(event_date)",
        match_result="""IF(winner IS NOT NULL, 'Result Declared',
            CASE result WHEN 'tie' THEN 'Tie' WHEN 'no result' THEN 'No Result' ELSE result END)""",
        winner=coalesce_na("winner"),
        toss_decision="initcap(toss_decision)",
    ).select(*CLEAN_MATCHES.columns)


def match_players(raw: DataFrame) -> DataFrame:
    """Return one row per document, team and roster entry. ``country`` holds the team name, even for clubs."""
    documents = with_sql_columns(
        _with_parsed_columns(raw, info=from_json_sql("info", _ROSTER_SCHEMA)),
        number=as_integer("info.match_type_number"),
    )
    # With an inner explode, Spark would push down a non-empty filter that parses the document two more times.
    rosters = documents.selectExpr(
        "*", "explode_outer(info.players) AS (country, names)"
    )
    players = rosters.selectExpr("*", "explode(names) AS name")
    return with_sql_columns(
        players, match_type_number="number", player_name=as_text("name")
    ).select(*CLEAN_PLAYERS.columns)


def match_officials(raw: DataFrame) -> DataFrame:
    """Return one row per document with its referee and four umpires."""
    name_exprs = {
        role: as_text(f"get(info.officials.{field}, {index})")
        for role, (field, index) in OFFICIAL_ROLES.items()
    }
    parsed_df = _with_parsed_columns(raw, info=from_json_sql("info", _OFFICIALS_SCHEMA))
    return parsed_df.select(
        *_DOCUMENT_KEY,
        *named(match_type_number=as_integer("info.match_type_number"), **name_exprs),
    )


def _explode_innings(raw: DataFrame, schema: str) -> DataFrame:
    innings = with_match_number(raw).selectExpr(
        "match_type_number",
        *LINEAGE_COLUMNS,
        f"posexplode({from_json_sql('innings', schema)}) AS (innings_at, innings)",
    )
    return with_sql_columns(
        innings, innings_no="innings_at + 1", team_name=as_text("innings.team")
    )


def match_innings(raw: DataFrame) -> DataFrame:
    """Return one row per document and innings, numbered in batting order, with its target, over count and delivery count."""
    delivery_count_expr = f"aggregate(innings.overs, 0L, (so_far, entry) -> so_far + {array_size_or_zero('entry.deliveries')})"
    return _explode_innings(raw, _INNINGS_OUTLINE_SCHEMA).select(
        *_DOCUMENT_KEY,
        "match_type_number",
        "innings_no",
        "team_name",
        *named(
            target_runs=as_integer("innings.target.runs"),
            over_count=f"CAST({array_size_or_zero('innings.overs')} AS bigint)",
            delivery_count=f"coalesce({delivery_count_expr}, 0)",
        ),
    )


def explode_deliveries(raw: DataFrame) -> DataFrame:
    """Return one row per delivery, numbered within its innings, with extras and wickets still nested."""
    passthrough_columns = (
        "match_type_number",
        "innings_no",
        "team_name",
        *LINEAGE_COLUMNS,
    )
    innings = with_sql_columns(
        _explode_innings(raw, _INNINGS_SCHEMA),
        sizes=f"transform(innings.overs, one -> {array_size_or_zero('one.deliveries')})",
    )
    overs = with_sql_columns(
        innings.selectExpr(
            *passthrough_columns,
            "sizes",
            "posexplode(innings.overs) AS (over_at, entry)",
        ),
        balls_before="aggregate(slice(sizes, 1, over_at), 0, (so_far, size) -> so_far + size)",
        over_no=f"try_cast(try_add({as_integer('entry.over')}, 1) AS int)",
    )
    balls = overs.selectExpr(
        *passthrough_columns,
        "over_no",
        "balls_before",
        "posexplode(entry.deliveries) AS (ball_at, ball)",
    )
    return balls.select(
        *passthrough_columns,
        "over_no",
        *named(
            ball_no="balls_before + ball_at + 1",
            **{
                role: as_text(f"ball.{role}")
                for role in ("bowler", "batter", "non_striker")
            },
            runs=as_integer("ball.runs.batter"),
            extras=as_integer("ball.runs.extras"),
            total=as_integer("ball.runs.total"),
            extras_by_type="ball.extras",
            wickets="ball.wickets",
        ),
    )


def match_deliveries(raw: DataFrame) -> DataFrame:
    """Return one row (a *line*) per delivery, extra type and wicket. A delivery's runs are repeated on each line."""
    delivery_lines = (
        explode_deliveries(raw)
        .selectExpr(
            "*",
            "posexplode_outer(sort_array(map_keys(extras_by_type))) AS (extra_at, extra_type)",
        )
        .selectExpr("*", "posexplode_outer(wickets) AS (wicket_at, wicket)")
    )
    return with_sql_columns(
        delivery_lines,
        line_no=f"coalesce(extra_at, 0) * greatest({array_size_or_zero('wickets')}, 1) + coalesce(wicket_at, 0) + 1",
        extra_runs=as_integer("extras_by_type[extra_type]"),
        player_out=as_text("wicket.player_out"),
        player_out_kind=as_text("wicket.kind"),
        player_out_fielders=as_json("wicket.fielders"),
    ).select(*CLEAN_DELIVERIES.columns)
