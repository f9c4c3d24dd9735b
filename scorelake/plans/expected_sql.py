"""What the batch loads return, stated independently as DuckDB SQL over the input tables. The tests compare the two.

The statements follow the definitions literally, pairing rows where the jobs aggregate first. Surrogate keys whose
numbering is open are numbered in natural-key order, as the loads do.
"""

from __future__ import annotations

LINEAGE = "stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts"
NULL_TOKENS_SQL = r"('\n', 'null', '')"


def text_at(value: str, path: str = "$") -> str:
    text = f"json_extract_string({value}, '{path}')"
    kind = f"json_type({value}, '{path}')"
    return f"CASE WHEN {kind} NOT IN ('OBJECT', 'ARRAY') AND {text} NOT IN {NULL_TOKENS_SQL} THEN {text} END"


def string_at(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN {text_at(value, path)} END"


def integer_at(value: str, path: str = "$") -> str:
    text = f"json_extract_string({value}, '{path}')"
    kind = f"json_type({value}, '{path}')"
    return f"""CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') OR {kind} = 'VARCHAR' AND {text} SIMILAR TO '[0-9]{{1,18}}'
        THEN TRY_CAST({text} AS BIGINT) END"""


def parse_date_sql(text: str) -> str:
    return f"CASE WHEN {text} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN TRY_CAST({text} AS DATE) END"


def date_at(value: str, path: str = "$") -> str:
    return parse_date_sql(f"json_extract_string({value}, '{path}')")


def normalise_json_type(kind: str) -> str:
    return f"""CASE WHEN {kind} = 'VARCHAR' THEN 'string' WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower({kind}) END"""


def unnest_json_array(value: str, path: str, name: str) -> str:
    """Select-list items: each element of a JSON list as ``name``, and its position from 1 as ``name_at``."""
    found = f"json_extract({value}, '{path}[*]')"
    return f"unnest({found}) AS {name}, generate_subscripts({found}, 1) AS {name}_at"


def latest_copy(table: str) -> str:
    return f"""SELECT DISTINCT match_type_number AS match_id, * EXCLUDE (match_type_number) FROM {table}
    QUALIFY rank() OVER (PARTITION BY match_type_number
        ORDER BY stg_modified_ts DESC, stg_file_name DESC, stg_file_row_number DESC) = 1"""


def balls_from(lines: str) -> str:
    return f"""SELECT match_id, innings_no, ball_no, stg_file_name, stg_file_row_number, stg_modified_ts,
        arg_min(over_no, line_no) AS over_no, arg_min(team_name, line_no) AS team_name,
        arg_min(bowler, line_no) AS bowler, arg_min(batter, line_no) AS batter,
        arg_min(non_striker, line_no) AS non_striker, arg_min(coalesce(runs, 0), line_no) AS runs,
        arg_min(coalesce(extras, 0), line_no) AS extras, arg_min(coalesce(total, 0), line_no) AS total,
        count(DISTINCT player_out) AS wickets,
        count(*) FILTER (extra_type IN ('wides', 'noballs')) = 0 AS is_legal,
        count(*) FILTER (extra_type = 'wides') > 0 AS is_wide
    FROM {lines} GROUP BY ALL"""


LATEST = f"""WITH RECURSIVE headers AS ({latest_copy("match_headers")}),
roster AS ({latest_copy("roster_rows")}),
lines AS ({latest_copy("delivery_rows")}),
balls AS ({balls_from("lines")})"""

MATCH_NUMBER = integer_at("info", "$.match_type_number")

LANDED = f"""WITH parsed AS (
    SELECT file_name AS stg_file_name, sha256(body) AS stg_file_hashkey, modified_ts AS stg_modified_ts,
        CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'ARRAY' THEN body ELSE '[' || body || ']' END
            AS listed
    FROM landing_files),
documents AS (SELECT * EXCLUDE (listed), {unnest_json_array("listed", "$", "doc")} FROM parsed),
judged AS (
    SELECT *, doc_at AS stg_file_row_number, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, '$.meta') IS DISTINCT FROM 'OBJECT' THEN 'bad_meta'
        WHEN coalesce(json_type(doc, '$.info'), 'NULL') = 'NULL' THEN 'bad_info'
        WHEN json_type(doc, '$.innings') IS DISTINCT FROM 'ARRAY' THEN 'bad_innings' END AS reason
    FROM documents),
loaded AS (
    SELECT {LINEAGE}, json_extract(doc, '$.meta') AS meta, json_extract(doc, '$.info') AS info,
        json_extract(doc, '$.innings') AS innings
    FROM judged WHERE reason IS NULL)"""


def details_from(raw: str) -> str:
    plain = ", ".join(
        f"{text_at('info', f'$.{name}')} AS {name}"
        for name in (
            "match_type",
            "season",
            "team_type",
            "overs",
            "city",
            "venue",
            "gender",
        )
    )
    winner = text_at("info", "$.outcome.winner")
    result = text_at("info", "$.outcome.result")
    return f"""SELECT {MATCH_NUMBER} AS match_type_number, {text_at("info", "$.event.name")} AS event_name,
        coalesce({text_at("info", "$.event.match_number")}, {text_at("info", "$.event.stage")}, 'NA') AS match_stage,
        {date_at("info", "$.dates[0]")} AS event_date,
        year(event_date) AS event_year, month(event_date) AS event_month, day(event_date) AS event_day, {plain},
        {text_at("info", "$.teams[0]")} AS first_team, {text_at("info", "$.teams[1]")} AS second_team,
        CASE WHEN {winner} IS NOT NULL THEN 'Result Declared' WHEN {result} = 'tie' THEN 'Tie'
            WHEN {result} = 'no result' THEN 'No Result' ELSE {result} END AS match_result,
        coalesce({winner}, 'NA') AS winner, {text_at("info", "$.toss.winner")} AS toss_winner,
        array_to_string(
            [upper(w[1]) || lower(w[2:]) FOR w IN string_split({text_at("info", "$.toss.decision")}, ' ')], ' '
        ) AS toss_decision, {LINEAGE}
    FROM {raw} WHERE match_type_number IS NOT NULL"""


def listed_players_from(raw: str) -> str:
    return f"""SELECT match_type_number, country, {text_at("listed")} AS player_name, {LINEAGE} FROM (
        SELECT {MATCH_NUMBER} AS match_type_number, sheet.key AS country, {unnest_json_array("sheet.value", "$", "listed")},
            {LINEAGE}
        FROM {raw}, json_each(info, '$.players') AS sheet WHERE json_type(info, '$.players') = 'OBJECT')"""


def players_from(raw: str) -> str:
    return f"FROM ({listed_players_from(raw)}) WHERE match_type_number IS NOT NULL AND player_name IS NOT NULL"


def listed_deliveries_from(raw: str) -> str:
    return f"""WITH numbered AS (SELECT *, row_number() OVER () AS raw_no, {MATCH_NUMBER} AS number FROM {raw}),
    played AS (SELECT raw_no, number, {LINEAGE}, {unnest_json_array("innings", "$", "turn")} FROM numbered),
    bowled AS (
        SELECT * EXCLUDE (turn), {text_at("turn", "$.team")} AS team_name, {unnest_json_array("turn", "$.overs", "spell")}
        FROM played),
    listed AS (
        SELECT * EXCLUDE (spell), {integer_at("spell", "$.over")} + 1 AS over_no,
            {unnest_json_array("spell", "$.deliveries", "ball")}
        FROM bowled)
    SELECT number AS match_type_number, turn_at AS innings_no,
        row_number() OVER (PARTITION BY raw_no, turn_at ORDER BY spell_at, ball_at) AS ball_no, team_name, over_no,
        {text_at("ball", "$.bowler")} AS bowler, {text_at("ball", "$.batter")} AS batter,
        {text_at("ball", "$.non_striker")} AS non_striker, raw_no, ball, {LINEAGE}
    FROM listed"""


def deliveries_from(raw: str) -> str:
    return f"""WITH nested AS (
        SELECT *, json_keys(ball, '$.extras') AS types, json_extract(ball, '$.wickets[*]') AS fallen
        FROM ({listed_deliveries_from(raw)})),
    by_extra AS (SELECT *, unnest(IF(len(types) > 0, types, [NULL])) AS extra_type FROM nested),
    by_wicket AS (SELECT *, unnest(range(1, greatest(len(fallen), 1) + 1)) AS nth FROM by_extra),
    flat AS (SELECT *, fallen[nth] AS wicket, json_extract(ball, '/extras/' || extra_type) AS given FROM by_wicket)
    SELECT match_type_number, innings_no, ball_no,
        row_number() OVER (PARTITION BY raw_no, innings_no, ball_no ORDER BY extra_type, nth) AS line_no,
        team_name, over_no, bowler, batter, non_striker, {integer_at("ball", "$.runs.batter")} AS runs,
        {integer_at("ball", "$.runs.extras")} AS extras, {integer_at("ball", "$.runs.total")} AS total,
        extra_type, {integer_at("given")} AS extra_runs, {text_at("wicket", "$.player_out")} AS player_out,
        {text_at("wicket", "$.kind")} AS player_out_kind,
        CASE WHEN json_extract_string(wicket, '$.fielders') NOT IN {NULL_TOKENS_SQL}
            THEN json_extract(wicket, '$.fielders')::VARCHAR END AS player_out_fielders, {LINEAGE}
    FROM flat
    WHERE COLUMNS(['match_type_number', 'team_name', 'over_no', 'bowler', 'batter', 'non_striker']) IS NOT NULL"""


def teams_from(headers: str) -> str:
    return f"""(SELECT DISTINCT team_name FROM (SELECT unnest([first_team, second_team]) AS team_name FROM {headers})
        WHERE team_name IS NOT NULL)"""


def squads_from(headers: str, roster: str) -> str:
    return f"(SELECT DISTINCT country AS team_name, player_name FROM {roster} WHERE country IN {teams_from(headers)})"


def venues_from(headers: str) -> str:
    return f"(SELECT DISTINCT venue AS venue_name, coalesce(city, 'NA') AS city FROM {headers} WHERE venue IS NOT NULL)"


def days_from(headers: str) -> str:
    return f"""(SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS full_dt
        FROM {headers})"""


def _side_measures_sql(side: str) -> str:
    def over_pairs(aggregate: str, value: str) -> str:
        return f"{aggregate}(IF(team_name = {side}, {value}, 0))::BIGINT"

    return f"""{over_pairs("max", "over_no")} AS overs_played_by_{side},
        {over_pairs("sum", "1")} AS bowls_played_by_{side},
        {over_pairs("sum", "extras")} AS extra_bowls_played_by_{side},
        {over_pairs("sum", "extra_runs")} AS extra_runs_scored_by_{side}, 0 AS fours_by_{side}, 0 AS sixes_by_{side},
        {over_pairs("sum", "runs")} + extra_runs_scored_by_{side} AS total_score_by_{side},
        {over_pairs("sum", "(player_out IS NOT NULL)::INT")} AS wicket_lost_by_{side}"""


def match_facts_from(headers: str, deliveries: str) -> str:
    return f"""(WITH described AS (
        SELECT match_type_number AS match_id, event_date, first_team AS team_a, second_team AS team_b, match_type,
            venue, city, toss_winner, toss_decision, match_result, winner
        FROM {headers} WHERE toss_winner IN {teams_from(headers)} AND winner IN {teams_from(headers)}),
    complete AS (FROM described WHERE COLUMNS(*) IS NOT NULL)
    SELECT complete.*, 0 AS referee_id, 50 AS total_overs, 6 AS balls_per_over, {_side_measures_sql("team_a")}, {_side_measures_sql("team_b")}
    FROM complete JOIN {deliveries} ON match_id = match_type_number GROUP BY ALL)"""


def delivery_facts_from(headers: str, roster: str, deliveries: str) -> str:
    return f"""(WITH squads AS {squads_from(headers, roster)}
    SELECT match_type_number AS match_id, team_name, bowler, bowler_team, batter, batter_team, non_striker,
        non_striker_team, over_no, runs, coalesce(extra_runs, 0) AS extra_runs,
        coalesce(COLUMNS(['extra_type', 'player_out', 'player_out_kind']), 'None')
    FROM {deliveries}
    JOIN squads AS bowling (bowler_team, bowler) USING (bowler)
    JOIN squads AS batting (batter_team, batter) USING (batter)
    JOIN squads AS waiting (non_striker_team, non_striker) USING (non_striker)
    WHERE team_name IN {teams_from(headers)})"""


def star_from(headers: str, roster: str, deliveries: str) -> dict[str, str]:
    """A subquery for each table of the star that gets rows."""
    return {
        "date_dim": days_from(headers),
        "team_dim": teams_from(headers),
        "player_dim": squads_from(headers, roster),
        "venue_dim": venues_from(headers),
        "match_type_dim": f"(SELECT DISTINCT match_type FROM {headers} WHERE match_type IS NOT NULL)",
        "match_fact": match_facts_from(headers, deliveries),
        "delivery_fact": delivery_facts_from(headers, roster, deliveries),
    }


def early(table: str) -> str:
    return f"(FROM {table} WHERE stg_modified_ts < TIMESTAMP '2023-01-01')"


def two_refreshes_sql(first: str, second: str) -> str:
    return f"""(WITH before AS {first} SELECT *, 1 AS refresh_no FROM before
        UNION ALL SELECT *, 2 FROM {second} WHERE match_id NOT IN (SELECT match_id FROM before))"""


_CLEAN = ("match_headers", "roster_rows", "delivery_rows")
STAR = star_from(*_CLEAN)
_EARLY_STAR = star_from(*map(early, _CLEAN))

LANDING_MANIFEST = r"""
SELECT file_name, modified_ts, strlen(body) AS size_bytes, sha256(body) AS content_hash,
    file_name SIMILAR TO 'matches/json/.*\.json(\.gz)?' AS matches_pattern,
    (SELECT count(*) FROM raw_matches WHERE stg_file_name = file_name) AS raw_rows,
    CASE WHEN file_name NOT IN (SELECT stg_file_name FROM raw_matches) THEN 'pending'
        WHEN EXISTS (FROM raw_matches WHERE stg_file_name = file_name AND stg_file_hashkey = sha256(body)) THEN 'loaded'
        ELSE 'rewritten' END AS load_status,
    count(*) OVER (PARTITION BY body) AS same_content
FROM landing_files"""

RAW_LOAD_REJECTS = f"""{LANDED}
SELECT stg_file_name AS file_name, doc_at AS document_no, reason, stg_modified_ts AS modified_ts
FROM judged WHERE reason IS NOT NULL
UNION ALL SELECT stg_file_name, 0, 'malformed', stg_modified_ts FROM parsed WHERE listed IS NULL"""

INCREMENTAL_RAW_LOAD = f"""{LANDED}
SELECT {LINEAGE}, json_array_length(innings)::INT AS innings_count
FROM loaded ANTI JOIN raw_matches USING (stg_file_name)"""

LATEST_REVISION_MERGE = f"""{LANDED},
offered AS (
    SELECT {MATCH_NUMBER} AS match_id, coalesce({integer_at("meta", "$.revision")}, 0) AS revision, *
    FROM (SELECT {LINEAGE}, meta, info, true AS is_stored FROM raw_matches
        UNION ALL SELECT {LINEAGE}, meta, info, false FROM loaded))
SELECT match_id, revision, stg_file_name, stg_file_row_number, stg_modified_ts,
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER (PARTITION BY match_id) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM offered WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id
    ORDER BY revision DESC, stg_modified_ts DESC, stg_file_name DESC, stg_file_row_number DESC, is_stored DESC) = 1"""

DOCUMENT_META = f"""
SELECT stg_file_name, stg_file_row_number, {text_at("meta", "$.data_version")} AS data_version,
    {date_at("meta", "$.created")} AS created, {integer_at("meta", "$.revision")} AS revision
FROM raw_matches"""

DOCUMENT_VALUES = f"""
WITH RECURSIVE walk AS (
    SELECT stg_file_name, stg_file_row_number, {MATCH_NUMBER} AS match_type_number, 'info' AS path,
        NULL::VARCHAR AS key, NULL::INT AS index, info::JSON AS node, 0 AS level
    FROM raw_matches
    UNION ALL
    SELECT stg_file_name, stg_file_row_number, match_type_number,
        walk.path || CASE WHEN json_type(node) = 'ARRAY' THEN '[' || child.key || ']'
            WHEN child.key != '' AND translate(child.key, '.[]"', '') = child.key THEN '.' || child.key
            ELSE '["' || replace(child.key, '"', '""') || '"]' END,
        IF(json_type(node) = 'ARRAY', walk.key, child.key),
        IF(json_type(node) = 'ARRAY', TRY_CAST(child.key AS INT), index), child.value, level + 1
    FROM walk, json_each(node) AS child WHERE level < 3 AND json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT * EXCLUDE (node, level), json_extract_string(node, '$') AS value, {normalise_json_type("json_type(node)")} AS json_type
FROM walk WHERE level = 3 OR json_type(node) NOT IN ('OBJECT', 'ARRAY') OR node::VARCHAR IN ('{{}}', '[]')"""

MATCH_OFFICIALS = f"""
SELECT stg_file_name, stg_file_row_number, {MATCH_NUMBER} AS match_type_number,
    {text_at("info", "$.officials.match_referees[0]")} AS match_referee,
    {text_at("info", "$.officials.reserve_umpires[0]")} AS reserve_umpire,
    {text_at("info", "$.officials.tv_umpires[0]")} AS tv_umpire,
    {text_at("info", "$.officials.umpires[0]")} AS first_umpire,
    {text_at("info", "$.officials.umpires[1]")} AS second_umpire
FROM raw_matches"""

MATCH_INNINGS = f"""
SELECT stg_file_name, stg_file_row_number, {MATCH_NUMBER} AS match_type_number, turn_at AS innings_no,
    {text_at("turn", "$.team")} AS team_name, {integer_at("turn", "$.target.runs")} AS target_runs,
    len(json_extract(turn, '$.overs[*]')) AS over_count,
    len(json_extract(turn, '$.overs[*].deliveries[*]')) AS delivery_count
FROM (SELECT *, {unnest_json_array("innings", "$", "turn")} FROM raw_matches)"""

CLEAN_MATCH_DETAILS = details_from("raw_matches")
CLEAN_MATCH_PLAYERS = players_from("raw_matches")
CLEAN_MATCH_DELIVERIES = deliveries_from("raw_matches")

_CALENDAR = "(SELECT DISTINCT cal_date AS full_dt FROM calendar_days WHERE cal_date IS NOT NULL)"
_DAY_ATTRIBUTES = """full_dt, day(full_dt) AS day, month(full_dt) AS month, year(full_dt) AS year,
    quarter(full_dt) AS quarter, isodow(full_dt) AS dayofweek, day(full_dt) AS dayofmonth,
    dayofyear(full_dt) AS dayofyear, strftime(full_dt, '%a') AS dayofweekname, isodow(full_dt) > 5 AS isweekend"""

DATE_DIM_LOAD = f"SELECT row_number() OVER (ORDER BY full_dt) AS date_id, {_DAY_ATTRIBUTES} FROM {_CALENDAR}"

TEAM_DIM_LOAD = f"SELECT row_number() OVER (ORDER BY team_name) AS team_id, * FROM {STAR['team_dim']}"

PLAYER_DIM_LOAD = f"""
SELECT row_number() OVER (ORDER BY team_id, player_name) AS player_id, team_id, team_name, player_name
FROM {STAR["player_dim"]} JOIN ({TEAM_DIM_LOAD}) USING (team_name)"""

VENUE_DIM_LOAD = f"SELECT row_number() OVER (ORDER BY venue_name, city) AS venue_id, * FROM {STAR['venue_dim']}"

MATCH_TYPE_DIM_LOAD = f"""
SELECT row_number() OVER (ORDER BY match_type) AS match_type_id, * FROM {STAR["match_type_dim"]}"""

REFEREE_DIM_LOAD = f"""
SELECT row_number() OVER (ORDER BY referee_name, referee_type) AS referee_id, * FROM (
    SELECT DISTINCT referee_name, referee_type FROM ({MATCH_OFFICIALS})
    UNPIVOT (referee_name FOR referee_type
        IN (match_referee, reserve_umpire, tv_umpire, first_umpire, second_umpire)))"""

INCREMENTAL_DATE_DIM = f"""
SELECT (SELECT count(*) FROM {_CALENDAR}) + row_number() OVER (ORDER BY full_dt) AS date_id, {_DAY_ATTRIBUTES}
FROM ({STAR["date_dim"]} EXCEPT {_CALENDAR})"""

INCREMENTAL_TEAM_DIM = f"""
SELECT (SELECT greatest(max(team_id), 0) FROM known_teams) + row_number() OVER (ORDER BY team_name) AS team_id, *
FROM {STAR["team_dim"]} ANTI JOIN known_teams USING (team_name)"""

INCREMENTAL_PLAYER_DIM = f"""
WITH used AS (SELECT team_id FROM known_teams UNION SELECT team_id FROM known_players),
teams AS (
    SELECT team_id, team_name, false AS team_is_new FROM known_teams
    UNION ALL
    SELECT (SELECT greatest(max(team_id), 0) FROM used) + row_number() OVER (ORDER BY team_name), team_name, true
    FROM {STAR["team_dim"]} ANTI JOIN known_teams USING (team_name)),
listed AS (
    SELECT DISTINCT team_id, team_name, player_name, team_is_new FROM roster_rows JOIN teams ON country = team_name)
SELECT (SELECT greatest(max(player_id), 0) FROM known_players) + row_number() OVER (ORDER BY team_id, player_name)
    AS player_id, *
FROM listed ANTI JOIN known_players USING (team_id, player_name)"""

_LAST_VENUE_ID = "(SELECT greatest(max(venue_id), 0) FROM known_venues)"

INCREMENTAL_VENUE_DIM = f"""
SELECT {_LAST_VENUE_ID} + row_number() OVER (ORDER BY venue_name, city) AS venue_id, *
FROM {STAR["venue_dim"]} ANTI JOIN known_venues USING (venue_name, city)"""


def _parse_coordinate_sql(name: str, limit: int) -> str:
    return rf"""CASE WHEN {name} SIMILAR TO '-?[0-9]+(\.[0-9]{{1,6}})?' AND abs(TRY_CAST({name} AS DOUBLE)) <= {limit}
        THEN TRY_CAST({name} AS DECIMAL(10, 6)) END AS {name}"""


VENUE_ATTRIBUTE_MERGE = rf"""
WITH plain AS (
    SELECT sheet_id, sent_ts, nullif(nullif(nullif(COLUMNS(* EXCLUDE (sheet_id, sent_ts)), '\n'), 'null'), '')
    FROM venue_sheets),
typed AS (
    SELECT * REPLACE (coalesce(city, 'NA') AS city,
        CASE WHEN capacity SIMILAR TO '[0-9]{{1,9}}' THEN TRY_CAST(capacity AS BIGINT) END AS capacity,
        CASE flood_light WHEN '1' THEN true WHEN '0' THEN false END AS flood_light,
        {parse_date_sql("established_dt")} AS established_dt, {_parse_coordinate_sql("latitude", 90)}, {_parse_coordinate_sql("longitude", 180)})
    FROM plain WHERE venue_name IS NOT NULL),
sent AS (
    SELECT venue_name, city, true AS has_sheet,
        arg_max(COLUMNS(* EXCLUDE (sheet_id, sent_ts, venue_name, city)), (sent_ts, sheet_id))
    FROM typed GROUP BY venue_name, city)
SELECT coalesce(known.venue_id,
        {_LAST_VENUE_ID} + row_number() OVER (PARTITION BY known.venue_id ORDER BY venue_name, city)) AS venue_id,
    venue_name, city,
    CASE WHEN known.venue_id IS NULL THEN 'inserted' WHEN has_sheet THEN 'updated' ELSE 'kept' END AS outcome,
    sent.* EXCLUDE (venue_name, city, has_sheet)
FROM known_venues AS known FULL JOIN sent USING (venue_name, city)"""

MATCH_FACT_LOAD = f"FROM {STAR['match_fact']}"
DELIVERY_FACT_LOAD = f"FROM {STAR['delivery_fact']}"


def _corrected_side_measures_sql(side: str) -> str:
    measures = {
        "overs_played": ("max", "over_no"),
        "bowls_played": ("sum", "is_legal::INT"),
        "extra_bowls_played": ("sum", "(NOT is_legal)::INT"),
        "extra_runs_scored": ("sum", "extras"),
        "fours": ("sum", "(runs = 4)::INT"),
        "sixes": ("sum", "(runs = 6)::INT"),
        "total_score": ("sum", "runs + extras"),
        "wicket_lost": ("sum", "wickets"),
    }
    return ", ".join(
        f"coalesce({aggregate}({value}) FILTER (team_name = {side}), 0)::BIGINT AS {name}_by_{side}"
        for name, (aggregate, value) in measures.items()
    )


OVER_LIMIT = (
    "CASE WHEN overs SIMILAR TO '[0-9]{1,3}' THEN TRY_CAST(overs AS BIGINT) END"
)

MATCH_FACT_CORRECTED = f"""{LATEST},
described AS (
    SELECT match_id, event_date, first_team AS team_a, second_team AS team_b, match_type, venue,
        coalesce(city, 'NA') AS city, match_result, winner, {OVER_LIMIT} AS total_overs
    FROM headers)
SELECT described.*, {_corrected_side_measures_sql("team_a")}, {_corrected_side_measures_sql("team_b")}
FROM described LEFT JOIN balls USING (match_id) GROUP BY ALL"""


def _roster_lookup_sql(role: str, team: str) -> str:
    return f"(SELECT min(player_name) FROM roster_rows WHERE country = {team} AND player_name = {role}) AS {role}"


DELIVERY_FACT_CORRECTED = f"""{LATEST},
opposed AS (
    SELECT balls.*, CASE WHEN team_name = first_team THEN second_team WHEN team_name = second_team THEN first_team END
        AS bowling_team
    FROM balls LEFT JOIN headers USING (match_id))
SELECT match_id, innings_no, ball_no, over_no, team_name, bowling_team, {_roster_lookup_sql("bowler", "bowling_team")},
    {_roster_lookup_sql("batter", "team_name")}, {_roster_lookup_sql("non_striker", "team_name")}, runs, extras, wickets, is_legal
FROM opposed"""

INCREMENTAL_MATCH_FACT = f"""
SELECT match_id, event_date, team_a, team_b, match_type, venue, city, toss_winner, toss_decision, match_result, winner,
    refresh_no, COLUMNS('^(overs_played|bowls_played|wicket_lost)_by')
FROM {two_refreshes_sql(_EARLY_STAR["match_fact"], STAR["match_fact"])}"""

INCREMENTAL_DELIVERY_FACT = f"""
SELECT match_id, team_name, refresh_no, count(*) AS fact_rows, sum(coalesce(runs, 0))::BIGINT AS runs,
    sum(extra_runs)::BIGINT AS extra_runs
FROM {two_refreshes_sql(_EARLY_STAR["delivery_fact"], STAR["delivery_fact"])} GROUP BY ALL"""

STAR_SCHEMA_BUILD = "SELECT 'referee_dim' AS table_name, 0 AS row_count" + "".join(
    f"\nUNION ALL SELECT '{name}', count(*) FROM {rows}" for name, rows in STAR.items()
)

RAW_PATH_QUERY = f"""
WITH awarded AS (
    SELECT *, {text_at("info", "$.player_of_match[0]")} AS best_player,
        IF(json_type(info, '$.registry.people') = 'OBJECT', json_extract(info,
            '/registry/people/' || replace(replace(best_player, '~', '~0'), '/', '~1')), NULL) AS code
    FROM raw_matches)
SELECT stg_file_name, stg_file_row_number, {integer_at("meta", "$.revision")} AS revision,
    {MATCH_NUMBER} AS match_type_number, {integer_at("info", "$.outcome.by.runs")} AS won_by_runs,
    {integer_at("info", "$.outcome.by.wickets")} AS won_by_wickets,
    {text_at("info", "$.outcome.eliminator")} AS eliminator, {date_at("info", "$.dates[1]")} AS second_day, best_player,
    {text_at("code")} AS best_player_code, {text_at("innings", "$[0].powerplays[0].type")} AS powerplay_type,
    len([flag FOR flag IN json_extract(innings, '$[*].super_over') IF flag::VARCHAR = 'true']) AS tie_breaks
FROM awarded"""


def _rows_per_copy(table: str) -> str:
    return f"""(SELECT match_type_number, copy, count(*) AS n, list_sort(list(line)) AS lines FROM (
        SELECT DISTINCT match_type_number, (stg_modified_ts, stg_file_name, stg_file_row_number) AS copy,
            json_array(*COLUMNS(* EXCLUDE ({LINEAGE})))::VARCHAR AS line FROM {table}) GROUP BY ALL)"""


MATCH_KEY_REPAIR = f"""
WITH headed AS (
    SELECT DISTINCT *, (stg_modified_ts, stg_file_name, stg_file_row_number) AS copy,
        json_array(event_date, match_type, gender, list_sort([first_team, second_team])) AS fixture
    FROM match_headers),
judged AS (
    SELECT headed.*, coalesce(roster.n, 0) AS roster_count, coalesce(played.n, 0) AS delivery_count,
        row_number() OVER (PARTITION BY match_type_number, own.lines, roster.lines, played.lines ORDER BY copy) > 1
            AS is_resend
    FROM headed JOIN {_rows_per_copy("match_headers")} AS own USING (match_type_number, copy)
    LEFT JOIN {_rows_per_copy("roster_rows")} AS roster USING (match_type_number, copy)
    LEFT JOIN {_rows_per_copy("delivery_rows")} AS played USING (match_type_number, copy)),
kept AS (
    SELECT *, min(copy) OVER own AS first, count(*) FILTER (is_resend) OVER own AS resends,
        count(*) FILTER (NOT is_resend) OVER own - 1 AS revisions
    FROM judged WINDOW own AS (PARTITION BY match_type_number, fixture)
    QUALIFY row_number() OVER (own ORDER BY is_resend, copy DESC) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY match_type_number ORDER BY first) AS fixture_no FROM kept)
SELECT match_type_number, fixture_no, IF(fixture_no = 1, match_type_number,
        1000000000000 + row_number() OVER (PARTITION BY fixture_no = 1 ORDER BY match_type_number, fixture_no)
    ) AS match_id,
    event_date, revisions, resends, stg_file_name, stg_file_row_number, stg_modified_ts, roster_count, delivery_count
FROM ranked"""

STAR_RESTATEMENT = f"""{LATEST},
seen AS (
    SELECT match_type_number AS match_id, CASE WHEN max(stg_modified_ts) < '2023-01-01' THEN 'kept'
        WHEN min(stg_modified_ts) < '2023-01-01' THEN 'restated' ELSE 'inserted' END AS outcome
    FROM (FROM match_headers UNION ALL BY NAME FROM delivery_rows) GROUP BY ALL),
before AS (
    SELECT match_id, count(*) AS balls_before, sum(runs + extras)::BIGINT AS runs_before
    FROM ({balls_from(f"({latest_copy(early('delivery_rows'))})")}) GROUP BY ALL),
after AS (
    SELECT match_id, count(*) AS balls, sum(runs + extras)::BIGINT AS total_runs, sum(wickets)::BIGINT AS wickets
    FROM balls GROUP BY ALL),
scores AS (
    SELECT match_id, sum(IF(team_name = first_team, runs + extras, 0))::BIGINT AS score_a,
        sum(IF(team_name = second_team, runs + extras, 0))::BIGINT AS score_b
    FROM headers LEFT JOIN balls USING (match_id) GROUP BY ALL)
SELECT match_id, outcome, coalesce(COLUMNS(['balls_before', 'runs_before', 'balls', 'total_runs', 'wickets']), 0),
    score_a, score_b
FROM seen LEFT JOIN before USING (match_id) LEFT JOIN after USING (match_id) LEFT JOIN scores USING (match_id)"""
