"""What the cricket reports return, stated independently as DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from scorelake.plans.expected_sql import LATEST, STAR, string_at

_IS_BOWLER_WICKET = "player_out_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')"

_BATTING_CTES = f"""{LATEST},
at_crease AS (
    SELECT *, batter AS player_name, 0 AS waiting FROM balls UNION ALL SELECT *, non_striker, 1 FROM balls),
outs AS (
    SELECT match_id, innings_no, player_out AS player_name, true AS was_out,
        last(player_out_kind ORDER BY ball_no, line_no) AS how_out
    FROM lines WHERE player_out IS NOT NULL GROUP BY ALL)"""

_BOWLING_CTES = f"""{LATEST},
charges AS (
    SELECT match_id, innings_no, ball_no, count(DISTINCT player_out) FILTER ({_IS_BOWLER_WICKET}) AS taken,
        coalesce(max(extra_runs) FILTER (extra_type = 'wides'), 0)
            + coalesce(max(extra_runs) FILTER (extra_type = 'noballs'), 0) AS penalties
    FROM lines GROUP BY ALL),
by_over AS (
    SELECT match_id, innings_no, bowler, over_no, sum(is_legal::INT)::BIGINT AS legal,
        sum(runs + penalties)::BIGINT AS conceded,
        sum(taken)::BIGINT AS taken
    FROM balls JOIN charges USING (match_id, innings_no, ball_no) GROUP BY ALL),
cards AS (
    SELECT match_id, innings_no, bowler, sum(legal)::BIGINT AS legal_balls,
        count(*) FILTER (legal >= 6 AND conceded = 0) AS maidens, sum(conceded)::BIGINT AS runs_conceded,
        sum(taken)::BIGINT AS wickets
    FROM by_over GROUP BY ALL)"""

TEAM_SIDES_CTES = f"""{LATEST},
sides AS (
    SELECT *, unnest([first_team, second_team]) AS team_name, unnest([second_team, first_team]) AS opponent
    FROM headers WHERE first_team != second_team)"""

MATCH_LOOKUP = "FROM match_headers WHERE match_type_number = 4667"

BATTER_SCORECARD = """
SELECT match_type_number AS match_id, team_name, batter, sum(runs)::BIGINT AS score,
    row_number() OVER (PARTITION BY match_type_number ORDER BY team_name, batter) AS list_position
FROM delivery_rows GROUP BY match_type_number, team_name, batter"""

TEAM_TOTALS = """
SELECT *, batter_runs + extra_runs AS total_score FROM (
    SELECT match_type_number AS match_id, team_name, sum(runs)::BIGINT AS batter_runs,
        sum(extra_runs)::BIGINT AS extra_runs
    FROM delivery_rows GROUP BY ALL)"""

VENUES_PER_CITY = f"""
SELECT city, count(*) AS venue_count, string_agg(venue_name, ' | ' ORDER BY venue_name) AS venue_names
FROM {STAR["venue_dim"]} GROUP BY city"""

INNINGS_SUMMARY = f"""{LATEST},
by_type AS (
    SELECT match_id, innings_no, ball_no, extra_type, max(extra_runs) AS most FROM lines GROUP BY ALL),
itemised AS (
    SELECT match_id, innings_no, ball_no, sum(most) FILTER (extra_type = 'wides')::BIGINT AS w,
        sum(most) FILTER (extra_type = 'noballs')::BIGINT AS n, sum(most) FILTER (extra_type = 'byes')::BIGINT AS b,
        sum(most) FILTER (extra_type = 'legbyes')::BIGINT AS l,
        sum(most) FILTER (extra_type NOT IN ('wides', 'noballs', 'byes', 'legbyes'))::BIGINT AS o
    FROM by_type GROUP BY ALL)
SELECT match_id, innings_no, team_name, sum(runs + extras)::BIGINT AS total_runs, sum(wickets)::BIGINT AS wickets,
    sum(is_legal::INT)::BIGINT AS legal_balls, 6 * total_runs / nullif(legal_balls, 0) AS run_rate,
    coalesce(sum(w)::BIGINT, 0) AS wides, coalesce(sum(n)::BIGINT, 0) AS noballs, coalesce(sum(b)::BIGINT, 0) AS byes,
    coalesce(sum(l)::BIGINT, 0) AS legbyes, coalesce(sum(o)::BIGINT, 0) AS other_extras
FROM balls JOIN itemised USING (match_id, innings_no, ball_no) GROUP BY match_id, innings_no, team_name"""

OVER_PROGRESSION = f"""{LATEST},
overs AS (
    SELECT match_id, innings_no, over_no, sum(runs + extras)::BIGINT AS over_runs, sum(wickets)::BIGINT AS over_wickets
    FROM balls GROUP BY ALL)
SELECT o.*, sum(p.over_runs) FILTER (p.innings_no = o.innings_no)::BIGINT AS runs_so_far,
    sum(p.over_wickets) FILTER (p.innings_no = o.innings_no)::BIGINT AS wickets_so_far,
    sum(p.over_runs) FILTER (p.innings_no = o.innings_no AND p.over_no >= o.over_no - 4)::BIGINT AS last_five_runs,
    IF(o.innings_no = 2, runs_so_far - coalesce(sum(p.over_runs) FILTER (p.innings_no = 1)::BIGINT, 0), NULL)
        AS ahead_by
FROM overs AS o JOIN overs AS p ON p.match_id = o.match_id AND p.over_no <= o.over_no
GROUP BY o.match_id, o.innings_no, o.over_no, o.over_runs, o.over_wickets"""

BATTING_CARD = f"""{_BATTING_CTES},
cards AS (
    SELECT match_id, innings_no, player_name, min((ball_no, waiting)) AS arrival,
        sum(runs * (1 - waiting))::BIGINT AS scored,
        count(*) FILTER (waiting = 0 AND NOT is_wide) AS balls_faced,
        count(*) FILTER (waiting = 0 AND runs = 4) AS fours, count(*) FILTER (waiting = 0 AND runs = 6) AS sixes
    FROM at_crease GROUP BY ALL)
SELECT match_id, innings_no, player_name,
    row_number() OVER (PARTITION BY match_id, innings_no ORDER BY arrival) AS batting_position,
    scored AS runs, balls_faced, fours, sixes, was_out IS NOT NULL AS is_out, how_out
FROM cards LEFT JOIN outs USING (match_id, innings_no, player_name)"""

BOWLING_CARD = f"{_BOWLING_CTES} SELECT *, 6 * runs_conceded / nullif(legal_balls, 0) AS economy FROM cards"

PARTNERSHIPS = f"""{LATEST},
paired AS (SELECT *, least(batter, non_striker) AS player_a, greatest(batter, non_striker) AS player_b FROM balls),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, innings_no ORDER BY ball_no)
        - row_number() OVER (PARTITION BY match_id, innings_no, player_a, player_b ORDER BY ball_no) AS island
    FROM paired)
SELECT match_id, innings_no,
    row_number() OVER (PARTITION BY match_id, innings_no ORDER BY min(ball_no)) AS partnership_no,
    player_a, player_b, min(ball_no) AS first_ball, count(*) AS balls, sum(runs + extras)::BIGINT AS total_runs,
    sum(IF(batter = player_a, runs, 0))::BIGINT AS runs_a, sum(IF(batter = player_b, runs, 0))::BIGINT AS runs_b,
    arg_max(wickets, ball_no) > 0 AS ended_by_wicket
FROM islands GROUP BY match_id, innings_no, player_a, player_b, island"""

INNINGS_SCORES = f"""{LATEST}
SELECT coalesce(match_type, 'NA') AS match_type, innings_no, match_id, sum(runs + extras)::BIGINT AS score
FROM balls LEFT JOIN headers USING (match_id) GROUP BY ALL"""

CAREER_BATTING = f"""{_BATTING_CTES},
cards AS (
    SELECT match_id, innings_no, team_name, player_name, sum(runs * (1 - waiting))::BIGINT AS scored,
        count(*) FILTER (waiting = 0 AND NOT is_wide) AS faced
    FROM at_crease GROUP BY ALL),
careers AS (
    SELECT team_name, player_name, coalesce(match_type, 'NA') AS match_type,
        count(*) AS innings, count(was_out) AS outs,
        sum(scored)::BIGINT AS runs, sum(faced)::BIGINT AS balls_faced, max(scored) AS highest,
        count(*) FILTER (scored BETWEEN 50 AND 99) AS fifties, count(*) FILTER (scored >= 100) AS hundreds
    FROM cards LEFT JOIN outs USING (match_id, innings_no, player_name) LEFT JOIN headers USING (match_id) GROUP BY ALL)
SELECT *, runs / nullif(outs, 0) AS average, 100 * runs / nullif(balls_faced, 0) AS strike_rate FROM careers"""

CAREER_BOWLING = f"""{_BOWLING_CTES},
careers AS (
    SELECT bowler, coalesce(match_type, 'NA') AS match_type, count(*) AS innings,
        sum(legal_balls)::BIGINT AS legal_balls,
        sum(runs_conceded)::BIGINT AS runs_conceded, sum(wickets)::BIGINT AS wickets, max(wickets) AS best_wickets,
        first(runs_conceded ORDER BY cards.wickets DESC, cards.runs_conceded) AS best_runs
    FROM cards LEFT JOIN headers USING (match_id) GROUP BY ALL)
SELECT *, runs_conceded / nullif(wickets, 0) AS average, 6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM careers"""

FIELDING_CREDITS = f"""{LATEST},
dismissals AS (
    SELECT match_id, innings_no, ball_no, player_out, player_out_kind AS kind, bowler,
        IF(json_valid(player_out_fielders), player_out_fielders, '[]') AS fielders
    FROM lines WHERE player_out IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, innings_no, ball_no, player_out ORDER BY line_no) = 1),
listed AS (
    SELECT *, unnest(json_extract(fielders, '$[*]')) AS entry FROM dismissals
    WHERE kind IN ('caught', 'stumped', 'run out')),
credits AS (
    SELECT match_id, innings_no, ball_no, player_out, kind, {string_at("entry", "$.name")} AS fielder FROM listed
    UNION SELECT match_id, innings_no, ball_no, player_out, 'caught', bowler FROM dismissals
    WHERE kind = 'caught and bowled')
SELECT fielder, count(*) FILTER (kind = 'caught') AS catches, count(*) FILTER (kind = 'stumped') AS stumpings,
    count(*) FILTER (kind = 'run out') AS run_outs, count(DISTINCT match_id) AS matches
FROM credits WHERE fielder IS NOT NULL GROUP BY fielder"""

BATTER_BOWLER_MATCHUPS = f"""{LATEST},
victims AS (
    SELECT DISTINCT match_id, innings_no, ball_no, player_out AS batter, true AS fell FROM lines WHERE {_IS_BOWLER_WICKET})
SELECT batter, bowler, count(DISTINCT match_id) AS matches, count(*) AS balls, sum(runs)::BIGINT AS runs,
    count(*) FILTER (runs = 0 AND extras = 0) AS dots, count(*) FILTER (runs IN (4, 6)) AS boundaries,
    count(fell) AS dismissals, avg(runs) AS runs_per_ball
FROM balls LEFT JOIN victims USING (match_id, innings_no, ball_no, batter) GROUP BY ALL"""

EXACT_DISTINCT_MATCHUPS = """
SELECT IF(grouping(team_name) = 1, 'all', 'team') AS scope, coalesce(team_name, '*') AS team_name,
    count(*) AS row_count, count(DISTINCT match_type_number) AS matches, count(DISTINCT batter) AS batters,
    count(DISTINCT (batter, bowler)) AS matchups
FROM delivery_rows GROUP BY ROLLUP (team_name)"""

BATTER_ROLLING_FORM = f"""{LATEST},
scores AS (
    SELECT batter, match_id, event_date, sum(runs)::BIGINT AS runs FROM balls JOIN headers USING (match_id)
    WHERE event_date IS NOT NULL GROUP BY ALL)
SELECT *, sum(runs) OVER career::BIGINT AS career_runs, avg(runs) OVER (career ROWS 4 PRECEDING) AS last_five_average,
    sum(runs) OVER (PARTITION BY batter ORDER BY event_date RANGE INTERVAL 364 DAYS PRECEDING)::BIGINT AS year_runs,
    event_date - lag(event_date) OVER career AS days_since_last
FROM scores WINDOW career AS (PARTITION BY batter ORDER BY event_date, match_id)"""

SEASON_RUN_LEADERS = f"""{LATEST},
totals AS (
    SELECT coalesce(season, 'NA') AS season, coalesce(match_type, 'NA') AS match_type, coalesce(gender, 'NA') AS gender,
        team_name, batter, sum(runs)::BIGINT AS runs, count(DISTINCT match_id) AS matches
    FROM balls JOIN headers USING (match_id) GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY season, match_type, gender ORDER BY runs DESC) AS run_rank
FROM totals QUALIFY run_rank <= 10"""

PLAYER_TEAM_HISTORY = f"""{LATEST},
appearances AS (
    SELECT DISTINCT player_name, country, match_id, event_date FROM roster JOIN headers USING (match_id)
    WHERE event_date IS NOT NULL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY event_date, match_id, country) AS place,
        place - row_number() OVER (PARTITION BY player_name, country ORDER BY event_date, match_id) AS island
    FROM appearances)
SELECT player_name, row_number() OVER spells AS spell_no, country AS team_name, count(*) AS matches,
    min(event_date) AS valid_from, max(event_date) AS last_played, lead(min(event_date)) OVER spells AS valid_to
FROM islands GROUP BY player_name, country, island WINDOW spells AS (PARTITION BY player_name ORDER BY min(place))"""

HEAD_TO_HEAD = f"""{TEAM_SIDES_CTES}
SELECT team_name AS team_a, opponent AS team_b, coalesce(match_type, 'NA') AS match_type, count(*) AS matches,
    count(*) FILTER (winner = team_name) AS wins_a, count(*) FILTER (winner = opponent) AS wins_b,
    count(*) FILTER (winner NOT IN (team_name, opponent) AND match_result = 'Tie') AS "ties",
    matches - wins_a - wins_b - "ties" AS undecided, min(event_date) AS first_date, max(event_date) AS last_date
FROM sides WHERE team_name < opponent GROUP BY 1, 2, 3"""

EVENT_STANDINGS = f"""{TEAM_SIDES_CTES},
batting AS (
    SELECT match_id, team_name, sum(runs + extras)::BIGINT AS runs, sum(is_legal::INT)::BIGINT AS legal
    FROM balls GROUP BY ALL),
records AS (
    SELECT event_name, coalesce(season, 'NA') AS season, coalesce(gender, 'NA') AS gender, s.team_name,
        count(*) AS played, count(*) FILTER (winner = s.team_name) AS won, count(*) FILTER (winner = opponent) AS lost,
        count(*) FILTER (winner NOT IN (s.team_name, opponent)) AS shared,
        6 * sum(own.runs)::BIGINT / nullif(sum(own.legal)::BIGINT, 0) AS run_rate_for,
        6 * sum(other.runs)::BIGINT / nullif(sum(other.legal)::BIGINT, 0) AS run_rate_against
    FROM sides AS s
    LEFT JOIN batting AS own ON own.match_id = s.match_id AND own.team_name = s.team_name
    LEFT JOIN batting AS other ON other.match_id = s.match_id AND other.team_name = opponent
    WHERE event_name IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (run_rate_for, run_rate_against), 2 * won + shared AS points,
    rank() OVER (PARTITION BY event_name, season, gender ORDER BY 2 * won + shared DESC, won DESC) AS standing,
    run_rate_for, run_rate_against
FROM records"""

TEAM_WIN_STREAKS = f"""{TEAM_SIDES_CTES},
results AS (
    SELECT team_name, coalesce(gender, 'NA') AS gender, event_date, match_id, winner = team_name AS won
    FROM sides WHERE event_date IS NOT NULL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY team_name, gender ORDER BY event_date, match_id) AS place,
        place - row_number() OVER (PARTITION BY team_name, gender, won ORDER BY event_date, match_id) AS island
    FROM results),
streaks AS (
    SELECT team_name, gender, island, count(*) AS wins, min(event_date) AS began, max(event_date) AS ended,
        max(place) AS last_place
    FROM islands WHERE won GROUP BY ALL)
SELECT team_name, gender, matches, coalesce(max(wins), 0) AS longest_streak,
    first(began ORDER BY wins DESC, last_place) AS streak_start,
    first(ended ORDER BY wins DESC, last_place) AS streak_end,
    coalesce(max(wins) FILTER (last_place = matches), 0) AS current_streak
FROM (SELECT team_name, gender, count(*) AS matches FROM results GROUP BY ALL)
LEFT JOIN streaks USING (team_name, gender) GROUP BY ALL"""

VENUE_TOSS_PROFILE = f"""{LATEST},
openings AS (SELECT match_id, sum(runs + extras)::BIGINT AS score FROM balls WHERE innings_no = 1 GROUP BY ALL)
SELECT venue, coalesce(city, 'NA') AS city, coalesce(match_type, 'NA') AS match_type, count(*) AS matches,
    count(*) FILTER (toss_decision = 'Bat') AS chose_bat, count(*) FILTER (toss_decision = 'Field') AS chose_field,
    count(toss_winner) FILTER (winner != 'NA') AS decided,
    avg((toss_winner = winner)::INT) FILTER (winner != 'NA') AS toss_win_share,
    avg(score) AS mean_first_score, max(score) AS top_first_score
FROM headers LEFT JOIN openings USING (match_id) WHERE venue IS NOT NULL GROUP BY ALL"""

SCORING_ROLLUP = f"""{LATEST},
played AS (
    SELECT match_id, match_type, event_date, year(event_date) AS event_year, quarter(event_date) AS event_quarter,
        ball_no, runs + extras AS score, wickets
    FROM headers LEFT JOIN balls USING (match_id))
SELECT 3 - bit_count(grouping(match_type, event_year, event_quarter))::INT AS depth,
    match_type, event_year, event_quarter,
    count(DISTINCT match_id) AS matches, count(DISTINCT match_id) FILTER (isodow(event_date) > 5) AS weekend_matches,
    count(ball_no) AS balls, coalesce(sum(score)::BIGINT, 0) AS total_runs,
    coalesce(sum(wickets)::BIGINT, 0) AS wickets,
    avg(score) AS runs_per_ball
FROM played GROUP BY ROLLUP (match_type, event_year, event_quarter) HAVING matches > 0"""
