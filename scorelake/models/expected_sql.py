"""DuckDB reference queries for the model inputs. The tests fit brute-force reference models to their results."""

from __future__ import annotations

from scorelake.plans.expected_sql import LATEST, OVER_LIMIT

DECIDED_GAMES = f"""{LATEST}
SELECT winner, IF(winner = first_team, second_team, first_team) AS loser
FROM headers WHERE first_team != second_team AND winner IN (first_team, second_team)"""

BALLS_WITH_PAR = f"""{LATEST}
SELECT batter, bowler, greatest(runs, 0) AS runs,
    avg(greatest(runs, 0)) OVER (PARTITION BY coalesce(match_type, 'NA')) AS par
FROM balls LEFT JOIN headers USING (match_id)"""

BATTING_STYLES = f"""{LATEST}
SELECT batter, count(*) AS balls, avg((runs = 0)::INT) AS dot_share, avg((runs IN (1, 2, 3))::INT) AS running_share,
    avg((runs IN (4, 5))::INT) AS four_share, avg((runs >= 6)::INT) AS six_share
FROM balls GROUP BY batter HAVING count(*) >= 30"""

_LIMITED = f"""{LATEST},
limited AS (
    SELECT match_id, winner, {OVER_LIMIT} AS over_limit, event_date < DATE '2023-01-01' AS is_training
    FROM headers WHERE over_limit IS NOT NULL AND event_date IS NOT NULL)"""

SCORED_CHASES = f"""{_LIMITED},
targets AS (
    SELECT match_id, 1 + sum(runs + extras) FILTER (innings_no = 1)::BIGINT AS target,
        min(team_name) FILTER (innings_no = 2) AS chaser
    FROM balls GROUP BY ALL),
overs AS (SELECT match_id, over_no, sum(runs + extras)::BIGINT AS runs FROM balls WHERE innings_no = 2 GROUP BY ALL)
SELECT match_id, over_no, target - sum(runs) OVER (PARTITION BY match_id ORDER BY over_no)::BIGINT AS runs_needed,
    winner = chaser AS chaser_won
FROM overs JOIN targets USING (match_id) JOIN limited USING (match_id)
WHERE NOT is_training AND winner != 'NA' AND target IS NOT NULL"""

FIRST_INNINGS_AT_HALFWAY = f"""{_LIMITED}
SELECT match_id, sum(IF(over_no <= over_limit / 2, runs + extras, 0))::BIGINT AS halfway_runs,
    sum(runs + extras)::BIGINT AS final_runs,
    over_limit, is_training
FROM balls JOIN limited USING (match_id) WHERE innings_no = 1
GROUP BY match_id, over_limit, is_training HAVING max(over_no) > over_limit / 2"""
