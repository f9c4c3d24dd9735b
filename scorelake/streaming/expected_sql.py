"""DuckDB batch queries that give tests the expected output of each streaming job after all input is processed."""

from __future__ import annotations

from scorelake.plans import expected_sql as batch

STREAM_MATCH_DETAILS = batch.CLEAN_MATCH_DETAILS
STREAM_MATCH_PLAYERS = batch.CLEAN_MATCH_PLAYERS
STREAM_MATCH_DELIVERIES = batch.CLEAN_MATCH_DELIVERIES

STREAM_ARRIVAL_WINDOWS = """
SELECT time_bucket(INTERVAL 5 MINUTES, modified_ts) AS window_start, count(*) AS files,
    count(*) FILTER (file_name LIKE '%.gz') AS gzipped_files, sum(strlen(body))::BIGINT AS body_bytes,
    count(*) FILTER (NOT json_valid(body)) AS malformed_files
FROM landing_files GROUP BY ALL"""

STREAM_DOCUMENT_DEDUP = f"""
SELECT stg_file_hashkey, stg_file_row_number,
    first(stg_file_name ORDER BY stg_modified_ts, stg_file_name) AS first_file_name,
    min(stg_modified_ts) AS first_modified_ts,
    first({batch.MATCH_NUMBER} ORDER BY stg_modified_ts, stg_file_name) AS match_type_number,
    count(*) AS arrivals, count(DISTINCT stg_file_name) AS file_names
FROM raw_matches GROUP BY ALL"""

STREAM_MATCH_SCOREBOARD = f"""
WITH balls AS ({batch.balls_from("(SELECT match_type_number AS match_id, * FROM delivery_rows)")}),
copies AS (
    SELECT DISTINCT match_type_number AS match_id, stg_file_name, stg_file_row_number, stg_modified_ts, first_team,
        second_team, winner
    FROM match_headers)
SELECT copies.*, sum(IF(team_name = first_team, runs + extras, 0))::BIGINT AS first_score,
    sum(IF(team_name = first_team, wickets, 0))::BIGINT AS first_wickets,
    sum(IF(team_name = second_team, runs + extras, 0))::BIGINT AS second_score,
    sum(IF(team_name = second_team, wickets, 0))::BIGINT AS second_wickets
FROM copies LEFT JOIN balls USING (match_id, stg_file_name, stg_file_row_number, stg_modified_ts) GROUP BY ALL"""

STREAM_CURRENT_TEAM_TOTALS = f"""{batch.LATEST}
SELECT team_name, count(DISTINCT match_id) AS matches, count(*) AS balls, sum(runs + extras)::BIGINT AS total_runs,
    sum(wickets)::BIGINT AS wickets
FROM balls GROUP BY team_name"""
