"""What the quality reports return, stated independently as DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from scorelake.plans.expected_sql import (
    LATEST,
    MATCH_NUMBER,
    STAR,
    NULL_TOKENS_SQL,
    balls_from,
    date_at,
    integer_at,
    listed_deliveries_from,
    listed_players_from,
    normalise_json_type,
    string_at,
)

_UNION = "\nUNION ALL "
_TEAMS = STAR["team_dim"]
_RAW_NUMBERS = f"""(SELECT {MATCH_NUMBER} AS match_type_number, {date_at("info", "$.dates[0]")} AS event_date,
    stg_file_name FROM raw_matches)"""

_REQUIRED = {
    "matches": (_RAW_NUMBERS, "match_type_number"),
    "players": (
        f"({listed_players_from('raw_matches')})",
        "match_type_number player_name",
    ),
    "deliveries": (
        f"({listed_deliveries_from('raw_matches')})",
        "match_type_number team_name over_no bowler batter non_striker",
    ),
    "headers": (
        "(FROM match_headers)",
        "event_date first_team second_team match_type venue toss_winner toss_decision match_result",
    ),
}
_SUBJECTS = ", ".join(
    f"{subject} AS {rows}" for subject, (rows, _) in _REQUIRED.items()
)
CHECK_NOT_NULL = f"WITH {_SUBJECTS} " + _UNION.join(
    f"""SELECT '{subject}' AS subject, '{column}' AS column_name, count(*) AS rows_checked,
        count(*) - count({column}) AS null_rows, null_rows = 0 AS passed FROM {subject}"""
    for subject, (_, columns) in _REQUIRED.items()
    for column in columns.split()
)

CHECK_PRIMARY_KEY = _UNION.join(
    f"""SELECT '{table}' AS table_name, coalesce(sum(n)::BIGINT, 0) AS rows_checked,
        coalesce(sum(n) FILTER (k IS NULL)::BIGINT, 0) AS null_keys, count(k) FILTER (n > 1) AS repeated_keys,
        coalesce(sum(n - 1) FILTER (k IS NOT NULL)::BIGINT, 0) AS surplus_rows,
        coalesce(max(n) FILTER (k IS NOT NULL), 0) AS most_rows, null_keys + repeated_keys = 0 AS passed
    FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY k)"""
    for table, key in {
        "raw_matches": MATCH_NUMBER,
        "match_headers": "match_type_number",
        "known_teams": "team_id",
        "known_players": "player_id",
        "known_venues": "venue_id",
        "calendar_days": "cal_date",
    }.items()
)

_MATCHES = "(SELECT match_type_number FROM match_headers)"
_PLAYER_NAMES = "(SELECT player_name FROM roster_rows)"
CHECK_FOREIGN_KEY = _UNION.join(
    f"""SELECT '{table}' AS child_table, '{column}' AS child_column,
        (SELECT count({column}) FROM {table}) AS rows_checked,
        count({column}) AS orphan_rows, count(DISTINCT {column}) AS orphan_values
    FROM {table} ANTI JOIN {parent} AS parent (known) ON {column} = known"""
    for table, column, parent in [
        ("roster_rows", "match_type_number", _MATCHES),
        ("delivery_rows", "match_type_number", _MATCHES),
        ("roster_rows", "country", _TEAMS),
        ("delivery_rows", "team_name", _TEAMS),
        ("match_headers", "toss_winner", _TEAMS),
        ("match_headers", "winner", _TEAMS),
        ("delivery_rows", "bowler", _PLAYER_NAMES),
        ("delivery_rows", "batter", _PLAYER_NAMES),
        ("delivery_rows", "non_striker", _PLAYER_NAMES),
        ("match_headers", "event_date", "calendar_days"),
        ("known_players", "team_id", "(SELECT team_id FROM known_teams)"),
    ]
)


def _digit_count_sql(measure: str) -> str:
    return f"SELECT length(abs({measure})::VARCHAR) AS width FROM delivery_rows GROUP BY match_type_number, team_name"


CHECK_VALUE_WIDTH = _UNION.join(
    f"""SELECT '{column}' AS column_name, {limit} AS width_limit, count(width) AS values_checked,
        count(*) FILTER (width > {limit}) AS violations, max(width) AS widest FROM ({widths})"""
    for column, limit, widths in [
        ("overs_played", 2, _digit_count_sql("max(over_no)")),
        ("bowls_played", 3, _digit_count_sql("count(*)")),
        ("extra_bowls_played", 3, _digit_count_sql("sum(coalesce(extras, 0))::BIGINT")),
        (
            "extra_runs_scored",
            3,
            _digit_count_sql("sum(coalesce(extra_runs, 0))::BIGINT"),
        ),
        (
            "total_score",
            3,
            _digit_count_sql(
                "sum(coalesce(runs, 0) + coalesce(extra_runs, 0))::BIGINT"
            ),
        ),
        ("wicket_lost", 2, _digit_count_sql("count(player_out)")),
        *[
            (column, 255, f"SELECT length({column}) AS width FROM delivery_rows")
            for column in ("extra_type", "player_out", "player_out_kind")
        ],
    ]
)

STAR_CONSTRAINT_AUDIT = f"""
WITH match_fact AS {STAR["match_fact"]}, delivery_fact AS {STAR["delivery_fact"]}
SELECT 'match_fact' AS table_name, 'match_id' AS column_name, count(*) AS rows_checked,
    count(*) - count(DISTINCT match_id) AS violations FROM match_fact
UNION ALL SELECT 'match_fact', 'referee_id', count(*), count(*) FROM match_fact
UNION ALL SELECT 'match_fact',
    unnest(['date_id', 'team_a_id', 'team_b_id', 'match_type_id', 'venue_id', 'toss_winner_team_id', 'winner_team_id']),
    count(*), 0 FROM match_fact
UNION ALL SELECT 'delivery_fact', unnest(['team_id', 'bowler_id', 'batter_id', 'non_striker_id']), count(*), 0
    FROM delivery_fact
UNION ALL SELECT 'delivery_fact', 'match_id', count(*),
    count(*) FILTER (match_id NOT IN (SELECT match_id FROM match_fact)) FROM delivery_fact"""

LAYER_COUNTS = _UNION.join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT match_type_number) AS match_count,
        count(DISTINCT stg_file_name) AS file_count, (SELECT min(event_date) FROM {dated}) AS first_date,
        (SELECT max(event_date) FROM {dated}) AS last_date FROM {rows}"""
    for table, rows, dated in [
        ("raw_matches", _RAW_NUMBERS, _RAW_NUMBERS),
        *[
            (
                name,
                name,
                f"match_headers WHERE match_type_number IN (SELECT match_type_number FROM {name})",
            )
            for name in ("match_headers", "roster_rows", "delivery_rows")
        ],
    ]
)

_CAST_OUTCOMES = {
    "integer": f"CASE WHEN {integer_at('v')} IS NULL THEN 6 WHEN json_type(v) = 'VARCHAR' THEN 5 ELSE 4 END",
    "date": f"IF({date_at('v')} IS NULL, 6, 4)",
    "text": "CASE WHEN json_type(v) IN ('OBJECT', 'ARRAY') THEN 6 WHEN json_type(v) = 'VARCHAR' THEN 4 ELSE 5 END",
}
NULL_TOKEN_CAST_AUDIT = _UNION.join(
    f"""SELECT '{root}.{member}' AS path, count(*) FILTER (n = 1) AS absent, count(*) FILTER (n = 2) AS json_null,
        count(*) FILTER (n = 3) AS null_token, count(*) FILTER (n = 4) AS native, count(*) FILTER (n = 5) AS coerced,
        count(*) FILTER (n = 6) AS unconvertible
    FROM (
        SELECT CASE WHEN kind IS NULL THEN 1 WHEN kind = 'NULL' THEN 2
            WHEN json_extract_string(v, '$') IN {NULL_TOKENS_SQL} THEN 3 ELSE {_CAST_OUTCOMES[wanted]} END AS n
        FROM (SELECT json_extract({root}, '$.{member}') AS v, json_type({root}, '$.{member}') AS kind
            FROM raw_matches))"""
    for root, member, wanted in [
        ("meta", "revision", "integer"),
        ("info", "match_type_number", "integer"),
        ("meta", "created", "date"),
        ("info", "dates[0]", "date"),
        *[
            ("info", name, "text")
            for name in (
                "city",
                "match_type",
                "season",
                "event.match_number",
                "outcome.winner",
            )
        ],
    ]
)

DOCUMENT_SCHEMA_DRIFT = f"""
WITH versions AS (SELECT coalesce({string_at("meta", "$.data_version")}, 'NA') AS data_version, * FROM raw_matches),
objects AS (
    SELECT data_version, stg_modified_ts, 'meta' AS place, meta::JSON AS body FROM versions
    UNION ALL SELECT data_version, stg_modified_ts, 'info', info::JSON FROM versions
    UNION ALL SELECT data_version, stg_modified_ts, 'innings', unnest(json_extract(innings, '$[*]')) FROM versions
    UNION ALL SELECT data_version, stg_modified_ts, 'delivery',
        unnest(json_extract(innings, '$[*].overs[*].deliveries[*]')) FROM versions),
members AS (
    SELECT *, unnest(json_keys(body)) AS member_name, unnest(json_type(body, '$.*')) AS kind
    FROM objects WHERE json_type(body) = 'OBJECT')
SELECT data_version, place, member_name, {normalise_json_type("kind")} AS json_type,
    count(*) AS occurrences, min(stg_modified_ts) AS first_seen, max(stg_modified_ts) AS last_seen
FROM members GROUP BY ALL"""

DROPPED_MATCH_AUDIT = f"""
FROM (
    SELECT stg_file_name, stg_file_row_number, stg_modified_ts, match_type_number AS match_id,
        event_date IS NULL AS no_date, first_team IS NULL OR second_team IS NULL AS no_team,
        match_type IS NULL AS no_format, venue IS NULL AS no_venue, city IS NULL AS no_city,
        toss_decision IS NULL OR toss_winner IS NULL OR toss_winner NOT IN {_TEAMS} AS no_toss,
        match_result IS NULL OR winner NOT IN {_TEAMS} AS no_winner, n IS NULL AS no_deliveries,
        coalesce(n, 0) AS delivery_count
    FROM (SELECT DISTINCT * FROM match_headers)
    LEFT JOIN (SELECT match_type_number, count(*) AS n FROM delivery_rows GROUP BY ALL) USING (match_type_number))
WHERE no_date OR no_team OR no_format OR no_venue OR no_city OR no_toss OR no_winner OR no_deliveries"""

MATCH_COPY_DIFF = f"""
WITH balls AS ({balls_from("(SELECT match_type_number AS match_id, * FROM delivery_rows)")}),
later AS (
    SELECT *, (team_name, over_no, bowler, batter, non_striker, runs, extras, total) AS play,
        dense_rank() OVER (PARTITION BY match_id
            ORDER BY stg_modified_ts, stg_file_name, stg_file_row_number) AS copy_no
    FROM balls),
earlier AS (SELECT * REPLACE (copy_no + 1 AS copy_no) FROM later),
changes AS (
    SELECT match_id, copy_no, max(later.stg_file_name) AS stg_file_name, count(*) - count(earlier.total) AS balls_added,
        count(*) - count(later.total) AS balls_removed, count(*) FILTER (later.play != earlier.play) AS balls_changed,
        sum(later.total)::BIGINT - sum(earlier.total)::BIGINT AS runs_change
    FROM later FULL JOIN earlier USING (match_id, copy_no, innings_no, ball_no) GROUP BY ALL)
FROM changes WHERE runs_change IS NOT NULL"""

MATCH_COPY_KINDS = """
WITH copies AS (
    SELECT match_type_number AS match_id, stg_file_name, stg_file_row_number, stg_modified_ts,
        (stg_file_hashkey, stg_file_row_number) AS content,
        (event_date, list_sort([first_team, second_team])) AS fixture, count(*) - 1 AS reloads
    FROM match_headers GROUP BY ALL)
SELECT match_id, row_number() OVER by_age AS copy_no, stg_file_name, stg_file_row_number, stg_modified_ts,
    CASE WHEN copy_no = 1 THEN 'original' WHEN list_contains(list(content) OVER earlier, content) THEN 'resend'
        WHEN list_contains(list(fixture::JSON) OVER earlier, fixture::JSON) THEN 'revision' ELSE 'other_match'
    END AS kind, reloads
FROM copies WINDOW by_age AS (PARTITION BY match_id ORDER BY stg_modified_ts, stg_file_name, stg_file_row_number),
    earlier AS (by_age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

MATCH_RESULT_AUDIT = f"""{LATEST},
played AS (
    SELECT *, innings_no > 2 AND IF(match_type IS NULL, overs IS NOT NULL, match_type != 'Test') AS breaks_tie
    FROM headers LEFT JOIN balls USING (match_id) WHERE winner != 'NA' OR match_result = 'Tie'),
scored AS (
    SELECT match_id, first_team, second_team, winner, match_result,
        sum(runs + extras) FILTER (team_name = first_team AND NOT breaks_tie)::BIGINT AS first_score,
        sum(runs + extras) FILTER (team_name = second_team AND NOT breaks_tie)::BIGINT AS second_score,
        sum(runs + extras) FILTER (team_name = first_team AND breaks_tie)::BIGINT AS first_tie_break,
        sum(runs + extras) FILTER (team_name = second_team AND breaks_tie)::BIGINT AS second_tie_break
    FROM played GROUP BY ALL)
SELECT *, CASE WHEN NOT list_contains(['NA', first_team, second_team], winner) THEN 'winner_not_listed'
    WHEN first_team IS NULL OR second_team IS NULL OR first_team = second_team THEN 'teams_unknown'
    WHEN first_score + second_score IS NULL THEN 'score_unknown'
    WHEN winner = first_team AND first_score < second_score OR winner = second_team AND second_score < first_score
        THEN 'winner_scored_less'
    WHEN match_result = 'Tie' AND first_score != second_score THEN 'tie_not_level'
    WHEN winner = first_team AND first_tie_break > second_tie_break THEN NULL
    WHEN winner = second_team AND second_tie_break > first_tie_break THEN NULL
    WHEN winner != 'NA' AND first_score = second_score THEN 'winner_only_level' END AS problem
FROM scored WHERE problem IS NOT NULL"""

DELIVERY_ARITHMETIC_AUDIT = f"""{LATEST},
by_type AS (
    SELECT match_id, innings_no, ball_no, extra_type, max(extra_runs) AS most FROM lines
    WHERE extra_type IS NOT NULL GROUP BY ALL),
firsts AS (FROM lines QUALIFY row_number() OVER (PARTITION BY match_id, innings_no, ball_no ORDER BY line_no) = 1),
judged AS (
    SELECT *, coalesce(lag(ball_no) OVER (PARTITION BY match_id, innings_no ORDER BY ball_no), 0) + 1 AS due
    FROM firsts LEFT JOIN (SELECT match_id, innings_no, ball_no, sum(most)::BIGINT AS itemised
FROM by_type GROUP BY ALL)
        USING (match_id, innings_no, ball_no))
SELECT match_id, innings_no, ball_no, 'missing_runs' AS problem, NULL AS expected, NULL AS recorded
    FROM judged WHERE runs + extras + total IS NULL
UNION ALL SELECT match_id, innings_no, ball_no, 'wrong_total', runs + extras, total
    FROM judged WHERE total != runs + extras
UNION ALL SELECT match_id, innings_no, ball_no, 'wrong_extras', coalesce(itemised, 0), extras
    FROM judged WHERE extras != coalesce(itemised, 0)
UNION ALL SELECT match_id, innings_no, ball_no, 'gap', due, ball_no FROM judged WHERE ball_no != due"""

ROSTER_GAP_AUDIT = f"""{LATEST},
duties AS (
    SELECT match_id, innings_no, ball_no, team_name, unnest([batter, non_striker, bowler]) AS player_name,
        unnest(['batting', 'batting', 'bowling']) AS duty
    FROM lines),
gaps AS (
    SELECT match_id, team_name, player_name, duty, count(DISTINCT (innings_no, ball_no)) AS balls FROM duties AS d
    WHERE NOT EXISTS (FROM roster AS r WHERE r.match_id = d.match_id AND r.player_name = d.player_name
        AND IF(duty = 'batting', country = team_name, country != team_name))
    GROUP BY ALL)
SELECT *, CASE WHEN match_id NOT IN (SELECT match_id FROM roster) THEN 'no_sheet'
    WHEN EXISTS (FROM roster AS r WHERE r.match_id = gaps.match_id AND r.player_name = gaps.player_name)
        THEN 'wrong_team'
    ELSE 'not_listed' END AS problem
FROM gaps"""

NAMESAKE_PLAYERS = """
WITH per_match AS (
    SELECT player_name, match_type_number, count(DISTINCT country) AS sides FROM roster_rows GROUP BY ALL),
mentions AS (SELECT unnest(list_distinct([bowler, batter, non_striker])) AS mentioned FROM delivery_rows)
SELECT player_name, count(DISTINCT country) AS team_count,
    string_agg(DISTINCT country, ' | ' ORDER BY country) AS teams,
    count(DISTINCT match_type_number) AS matches,
    count(DISTINCT match_type_number) FILTER (sides > 1) AS shared_matches,
    (SELECT count(*) FROM mentions WHERE mentioned = player_name) AS delivery_count
FROM roster_rows JOIN per_match USING (player_name, match_type_number) GROUP BY player_name HAVING team_count > 1"""

SCORE_INFLATION_AUDIT = f"""{LATEST},
as_stored AS (
    SELECT match_type_number AS match_id,
        team_name, sum(coalesce(runs, 0) + coalesce(extra_runs, 0))::BIGINT AS stored_score
    FROM delivery_rows GROUP BY ALL),
in_copy AS (
    SELECT match_id, team_name, sum(coalesce(runs, 0) + coalesce(extra_runs, 0))::BIGINT AS a FROM lines GROUP BY ALL),
by_ball AS (SELECT match_id, team_name, sum(runs + extras)::BIGINT AS b FROM balls GROUP BY ALL)
SELECT as_stored.*, coalesce(a, 0) AS copy_score, coalesce(b, 0) AS ball_score,
    stored_score - copy_score AS excess_from_copies, copy_score - ball_score AS excess_from_lines
FROM as_stored LEFT JOIN in_copy USING (match_id, team_name) LEFT JOIN by_ball USING (match_id, team_name)"""
