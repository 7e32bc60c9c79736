"""Expected results of the football queries, written in DuckDB SQL over the source tables."""

from __future__ import annotations

from pitchworks.functions.expected_sql import (
    parse_day_sql,
    has_text,
    loaded_table_sql,
    non_blank,
)
from pitchworks.schemas import (
    BOOKMAKERS,
    EVENT_KINDS,
    LEAGUE,
    MATCH,
    MATCH_CORE,
    SIDES,
    SKILLS,
    SLOTS,
    TEAM,
)

_CORE_COLUMNS = ", ".join(MATCH_CORE)


def _union_all(selects) -> str:
    return "\nUNION ALL ".join(selects)


def build_standings_ctes(source: str, season_prefix: str) -> str:
    """Build the CTEs for the standings job. The final CTE is `points`."""
    return f"""
    season_matches AS (
        SELECT * FROM {loaded_table_sql(MATCH, source, MATCH_CORE)} WHERE coalesce(season, '') LIKE '{season_prefix}%'),
    named AS (
        SELECT m.*, {parse_day_sql("date")} AS day,
               (SELECT min(name) FROM {loaded_table_sql(LEAGUE)} l WHERE l.id = m.league_id) AS league_name,
               (SELECT min(team_long_name) FROM {loaded_table_sql(TEAM)}
                WHERE team_api_id = home_team_api_id) AS home_team,
               (SELECT min(team_long_name) FROM {loaded_table_sql(TEAM)}
                WHERE team_api_id = away_team_api_id) AS away_team
        FROM season_matches m),
    team_rows AS (
        SELECT league_id, league_name, season, stage, day, home_team, side, id,
               if(side = 0, home_team, away_team) AS team_name_stats,
               if(team_name_stats = home_team, home_team_goal, away_team_goal) AS goal_scored,
               if(team_name_stats = home_team, away_team_goal, home_team_goal) AS goal_conceded,
               CASE sign(goal_scored - goal_conceded) WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END
                   AS outcome
        FROM named, (VALUES (0), (1)) sides(side)
        WHERE COLUMNS('^(league_id|season|stage|day|(home|away)_team(_goal)?)$') IS NOT NULL),
    records AS (
        SELECT *, gf - ga AS gd, 3 * w + d AS cum_points,
               cum_points * 10000 + gd * 50 + gf AS rank_score
        FROM (SELECT *, count(*) FILTER (outcome = 'W') OVER so_far AS w,
                     count(*) FILTER (outcome = 'D') OVER so_far AS d,
                     count(*) FILTER (outcome = 'L') OVER so_far AS l,
                     (sum(goal_scored) OVER so_far)::BIGINT AS gf,
                     (sum(goal_conceded) OVER so_far)::BIGINT AS ga
              FROM team_rows
              WINDOW so_far AS (PARTITION BY league_id, season, team_name_stats
                                ORDER BY day, home_team, side, id ROWS UNBOUNDED PRECEDING))),
    points AS (
        SELECT league_id, league_name, season, stage::BIGINT AS stage,
               rank() OVER (PARTITION BY league_id, season, stage ORDER BY rank_score DESC)
                   AS table_position,
               team_name_stats, w, d, l, gf, ga, gd, cum_points
        FROM records)"""


def _build_games_ctes(source: str) -> str:
    """Build the CTEs `matches` (deduplicated by id), `played` and `games` (one row per side of a played match)."""
    sides_sql = _union_all(
        f"""SELECT *, '{side}' AS side, {side}_team_api_id AS team_api_id,
                   {opponent_side}_team_api_id AS opponent,
                   {side}_team_goal AS scored, {opponent_side}_team_goal AS conceded FROM played"""
        for side, opponent_side in (SIDES, SIDES[::-1])
    )
    return f"""
    matches AS (SELECT DISTINCT ON (id) *, {parse_day_sql("date")} AS day FROM {source}),
    played AS (
        SELECT * FROM matches
        WHERE league_id IS NOT NULL AND {has_text("season")} AND home_team_goal IS NOT NULL
          AND away_team_goal IS NOT NULL AND home_team_api_id <> away_team_api_id),
    games AS (
        SELECT *, CASE sign(scored - conceded) WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END AS outcome,
               CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS earned
        FROM ({sides_sql}))"""


def _table_position_sql(partition_by: str) -> str:
    return f"""rank() OVER (PARTITION BY {partition_by} ORDER BY points * 10000 + gd * 50 + gf DESC)
               AS table_position"""


def build_short_tables_sql(source: str) -> str:
    """Build a query for each team's matches played, points, goals for, goal difference and position per league season."""
    return f"""
    WITH {_build_games_ctes(source)}
    SELECT *, {_table_position_sql("league_id, season")}
    FROM (SELECT league_id, season, team_api_id, {_SHORT_RECORD_AGGREGATES} FROM games GROUP BY ALL)"""


def _child_text_sql(tag: str) -> str:
    return f"regexp_extract_all(event, '(?s)<{tag}>(.*?)</{tag}>', 1)[1]"


def _child_integer_sql(tag: str, sql_type: str = "BIGINT") -> str:
    return rf"try_cast(regexp_extract({_child_text_sql(tag)}, '^\s*([+-]?\d+)\s*$', 1) AS {sql_type})"


GAMES_CTES = _build_games_ctes("football_match")

_RESULT_AGGREGATES = """
    count(*) FILTER (outcome = 'W') AS w, count(*) FILTER (outcome = 'D') AS d,
    count(*) FILTER (outcome = 'L') AS l, sum(scored)::BIGINT AS gf, sum(conceded)::BIGINT AS ga"""

_SHORT_RECORD_AGGREGATES = """
    count(outcome) AS played, coalesce(sum(earned), 0)::BIGINT AS points,
    coalesce(sum(scored), 0)::BIGINT AS gf, coalesce(sum(scored - conceded), 0)::BIGINT AS gd"""

_SNAPSHOTS_CTE = f"""
    snapshots AS (
        SELECT DISTINCT id, player_api_id, overall_rating, potential, {parse_day_sql("date")} AS day
        FROM player_attributes
        WHERE player_api_id IS NOT NULL AND overall_rating IS NOT NULL AND day IS NOT NULL),
    daily AS (
        SELECT * FROM snapshots
        QUALIFY row_number() OVER (PARTITION BY player_api_id, day ORDER BY id DESC) = 1)"""

_SLOTS_UNION = _union_all(
    f"""SELECT id AS match_id, '{side}' AS side, {slot} AS slot, season, day,
               {side}_team_api_id AS team_api_id, {side}_player_{slot} AS player_api_id,
               {side}_player_x{slot} AS x, {side}_player_y{slot} AS y FROM matches"""
    for side in SIDES
    for slot in SLOTS
)
_SLOTS_CTE = f"slots AS ({_SLOTS_UNION})"

_CAREERS_CTE = """
    careers AS (
        SELECT *, lag(team_api_id) OVER (PARTITION BY player_api_id
                                         ORDER BY day, match_id, team_api_id) AS team_before
        FROM (SELECT DISTINCT match_id, day, team_api_id, player_api_id FROM slots)
        WHERE COLUMNS(*) IS NOT NULL)"""

_PLAYER_NAMES_SUBQUERY = f"""
    (SELECT player_api_id, min({non_blank("player_name")}) AS player_name FROM player GROUP BY 1)"""

_MARKUP_UNION = _union_all(
    f"SELECT id, '{kind}' AS kind, {kind} AS markup FROM matches"
    for kind in EVENT_KINDS
)
_EVENTS_CTE = f"""
    match_events AS (
        SELECT id AS match_id, kind, event_no::INTEGER AS event_no,
               {_child_integer_sql("elapsed", "INTEGER")} AS elapsed, {_child_integer_sql("team")} AS team_api_id,
               {_child_integer_sql("player1")} AS player1, {_child_integer_sql("player2")} AS player2,
               {_child_text_sql("goal_type")} AS goal_type, {_child_text_sql("card_type")} AS card_type,
               {_child_integer_sql("homepos", "INTEGER")} AS homepos,
               {_child_integer_sql("awaypos", "INTEGER")} AS awaypos
        FROM (SELECT id, kind, unnest(found) AS event, generate_subscripts(found, 1) AS event_no
              FROM (SELECT id, kind,
                           regexp_extract_all(regexp_replace(markup, '<value *?/>', '<value></value>', 'g'),
                                              '(?s)<value>(.*?)</value>', 1) AS found
                    FROM ({_MARKUP_UNION}))))"""

_ODDS_UNION = _union_all(
    f"""SELECT id AS match_id, '{bookmaker}' AS bookmaker,
               {bookmaker}h AS home_odds, {bookmaker}d AS draw_odds, {bookmaker}a AS away_odds FROM matches"""
    for bookmaker in BOOKMAKERS
)
_QUOTES_CTE = f"""
    quotes AS (
        SELECT *, 1 / home_odds + 1 / draw_odds + 1 / away_odds AS overround,
               1 / home_odds / overround AS p_home, 1 / draw_odds / overround AS p_draw,
               1 / away_odds / overround AS p_away
        FROM ({_ODDS_UNION})
        WHERE COLUMNS('_odds$') > 1 AND isfinite(COLUMNS('_odds$')))"""

MERGE_MATCH_FEED = f"""
    SELECT * FROM (SELECT {_CORE_COLUMNS}, NULL::BIGINT AS feed_id FROM football_match
                   UNION ALL SELECT {_CORE_COLUMNS}, feed_id FROM match_feed)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_id DESC NULLS LAST) = 1"""

DASHBOARD_BACKFILL = f"""
    WITH messages AS (SELECT *, (received_at + INTERVAL 17 HOUR)::DATE AS arrival FROM match_feed),
    known AS (
        SELECT * FROM (SELECT DISTINCT arrival AS morning FROM messages),
             (SELECT {_CORE_COLUMNS}, NULL AS feed_id, NULL AS arrival FROM football_match
              UNION ALL SELECT {_CORE_COLUMNS}, feed_id, arrival FROM messages)
        WHERE arrival IS NULL OR arrival <= morning
        QUALIFY row_number() OVER (PARTITION BY morning, id ORDER BY feed_id DESC NULLS LAST) = 1),
    sides AS (
        SELECT morning, league_id, season, unnest([home_team_api_id, away_team_api_id]) AS team,
               unnest([home_team_goal, away_team_goal]) AS scored,
               unnest([away_team_goal, home_team_goal]) AS conceded
        FROM known WHERE league_id IS NOT NULL AND {has_text("season")} AND home_team_api_id <> away_team_api_id),
    records AS (
        SELECT morning, league_id, season, team, count(*) AS played, sum(scored) AS gf, gf - sum(conceded) AS gd,
               sum(if(scored > conceded, 3, (scored = conceded)::INTEGER)) AS points
        FROM sides WHERE scored IS NOT NULL AND conceded IS NOT NULL GROUP BY 1, 2, 3, 4)
    SELECT morning, league_id, season, (sum(played) // 2)::BIGINT AS matches, sum(gf)::BIGINT AS goals,
           first(team ORDER BY points * 10000 + gd * 50 + gf DESC, team) AS leader,
           first(points ORDER BY points * 10000 + gd * 50 + gf DESC, team)::BIGINT AS leader_points
    FROM records GROUP BY 1, 2, 3"""

LEAGUE_STANDINGS = f"""
    WITH {build_standings_ctes("football_match", "2015")}
    SELECT * EXCLUDE (league_id) FROM points"""

PUBLISH_POINTS_DATABASE = LEAGUE_STANDINGS

PREVIEW_POINTS = f"""
    WITH {build_standings_ctes("football_match", "2015")}
    SELECT (row_number() OVER (ORDER BY league_id, season, stage, table_position, team_name_stats,
                                        w, d, l, gf, ga))::INTEGER AS row_no, *
    FROM points QUALIFY row_no <= 20"""

MATCH_EXTRACT = f"""
    SELECT id, league_id,
           (SELECT min(name) FROM {loaded_table_sql(LEAGUE)} l WHERE l.id = m.league_id) AS league_name,
           stage, season, date, match_api_id, home_team_api_id,
           (SELECT min(team_long_name) FROM {loaded_table_sql(TEAM)}
            WHERE team_api_id = home_team_api_id) AS home_team,
           away_team_api_id,
           (SELECT min(team_long_name) FROM {loaded_table_sql(TEAM)}
            WHERE team_api_id = away_team_api_id) AS away_team,
           home_team_goal, away_team_goal, goal
    FROM {loaded_table_sql(MATCH)} m WHERE season LIKE '2015%'"""

SEASON_PARTITIONED_MATCHES = f"""
    SELECT season, count(*) AS row_count, count(DISTINCT id) AS matches,
           count(DISTINCT league_id) AS leagues,
           sum(coalesce(home_team_goal, 0) + coalesce(away_team_goal, 0))::BIGINT AS goals,
           sum(strlen(concat({", ".join(EVENT_KINDS)})))::BIGINT AS event_bytes
    FROM {loaded_table_sql(MATCH)} GROUP BY season"""

DISTRIBUTE_PLAYER_TABLES = f"""
    WITH {_SNAPSHOTS_CTE},
    people AS (
        SELECT * FROM player WHERE player_api_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY player_api_id ORDER BY id) = 1),
    newest AS (
        SELECT *, count(*) OVER (PARTITION BY player_api_id) AS taken FROM snapshots
        QUALIFY row_number() OVER (PARTITION BY player_api_id ORDER BY day DESC, id DESC) = 1)
    SELECT player_api_id, player_name, height, weight, coalesce(taken, 0) AS snapshots,
           day AS rated_on, overall_rating, potential
    FROM people LEFT JOIN newest USING (player_api_id)"""

STANDINGS_WEEKLY_REFRESH = (
    f"""WITH {build_standings_ctes(f"({MERGE_MATCH_FEED})", "")} SELECT * FROM points"""
)

STANDINGS_CORRECTIONS_DIFF = f"""
    SELECT league_id, season, team_api_id,
           CASE WHEN o.points IS NULL THEN 'added' WHEN n.points IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           o.points AS old_points, n.points AS new_points,
           o.table_position AS old_position, n.table_position AS new_position
    FROM ({build_short_tables_sql("football_match")}) o
    FULL JOIN ({build_short_tables_sql(f"({MERGE_MATCH_FEED})")}) n USING (league_id, season, team_api_id)
    WHERE old_points IS DISTINCT FROM new_points OR old_position IS DISTINCT FROM new_position"""

FINAL_TABLES = f"""
    WITH {GAMES_CTES},
    records AS (
        SELECT league_id, season, team_api_id,
               (SELECT min({non_blank("team_long_name")}) FROM team t
                WHERE t.team_api_id = games.team_api_id) AS team_name,
               count(*) AS played, {_RESULT_AGGREGATES}, gf - ga AS gd, 3 * w + d AS points
        FROM games GROUP BY league_id, season, team_api_id)
    SELECT *, {_table_position_sql("league_id, season")} FROM records"""

HOME_AWAY_TABLES = f"""
    WITH {GAMES_CTES}
    SELECT *, {_table_position_sql("league_id, season, venue")}
    FROM (SELECT league_id, season, side AS venue, team_api_id, {_RESULT_AGGREGATES},
                 gf - ga AS gd, 3 * w + d AS points
          FROM games GROUP BY 1, 2, 3, 4)"""

STANDINGS_MOVEMENT = f"""
    WITH {GAMES_CTES},
    staged AS (SELECT * FROM games WHERE stage IS NOT NULL),
    records AS (
        SELECT s.league_id, s.season, s.stage, t.team_api_id, {_SHORT_RECORD_AGGREGATES}
        FROM (SELECT DISTINCT league_id, season, stage FROM staged) s
        JOIN (SELECT DISTINCT league_id, season, team_api_id FROM staged) t USING (league_id, season)
        LEFT JOIN staged g ON g.league_id = s.league_id AND g.season = s.season
                          AND g.team_api_id = t.team_api_id AND g.stage <= s.stage
        GROUP BY ALL)
    SELECT *, lag(table_position) OVER (PARTITION BY league_id, season, team_api_id ORDER BY stage)
              - table_position AS places_gained
    FROM (SELECT *, {_table_position_sql("league_id, season, stage")} FROM records)"""

STANDINGS_BY_MONTH = f"""
    WITH {GAMES_CTES},
    dated AS (SELECT * FROM games WHERE day IS NOT NULL),
    records AS (
        SELECT s.league_id, s.season, month_end, t.team_api_id, {_SHORT_RECORD_AGGREGATES}
        FROM (SELECT DISTINCT league_id, season, last_day(day) AS month_end FROM dated) s
        JOIN (SELECT DISTINCT league_id, season, team_api_id FROM dated) t USING (league_id, season)
        LEFT JOIN dated g ON g.league_id = s.league_id AND g.season = s.season
                         AND g.team_api_id = t.team_api_id AND g.day <= month_end
        GROUP BY ALL)
    SELECT *, max(played) OVER (PARTITION BY league_id, season, month_end) - played AS games_in_hand,
           {_table_position_sql("league_id, season, month_end")}
    FROM records"""

LEAGUE_TURNOVER = f"""
    WITH members AS ({build_short_tables_sql("football_match")}),
    steps AS (
        SELECT *, lag(season) OVER (PARTITION BY league_id ORDER BY season) AS previous_season
        FROM (SELECT DISTINCT league_id, season FROM members) QUALIFY previous_season IS NOT NULL)
    SELECT s.league_id, s.season, team_api_id, previous_season,
           if(m.season = s.season, 'joined', 'left') AS change, played, points
    FROM steps s
    JOIN members m ON m.league_id = s.league_id AND m.season IN (s.season, previous_season)
    WHERE NOT EXISTS (
        SELECT 1 FROM members o
        WHERE o.league_id = m.league_id AND o.team_api_id = m.team_api_id
          AND o.season = if(m.season = s.season, previous_season, s.season))"""

LEAGUE_ROLLUP = f"""
    WITH {GAMES_CTES},
    placed AS (
        SELECT *, coalesce((SELECT min({non_blank("c.name")})
                            FROM league l JOIN country c ON c.id = l.country_id
                            WHERE l.id = league_id), 'unknown') AS country_name
        FROM played)
    SELECT CASE grouping(country_name, league_id, season)
               WHEN 0 THEN 'season' WHEN 1 THEN 'league' WHEN 3 THEN 'country' ELSE 'total'
           END AS grain,
           country_name, league_id, season, count(*) AS matches,
           count(*) FILTER (home_team_goal > away_team_goal) AS home_wins,
           count(*) FILTER (home_team_goal = away_team_goal) AS draws,
           count(*) FILTER (home_team_goal < away_team_goal) AS away_wins,
           sum(home_team_goal + away_team_goal)::BIGINT AS goals,
           avg(home_team_goal + away_team_goal) AS goals_per_match
    FROM placed GROUP BY ROLLUP (country_name, league_id, season) HAVING count(*) > 0"""

TEAM_FORM = f"""
    WITH {GAMES_CTES}
    SELECT id AS match_id, team_api_id, day AS match_day, outcome,
           coalesce(string_agg(outcome, '') OVER recent, '') AS form,
           coalesce(sum(earned) OVER recent, 0)::BIGINT AS form_points,
           coalesce(sum(scored - conceded) OVER recent, 0)::BIGINT AS form_gd,
           (day - max(day) OVER recent)::INTEGER AS rest_days
    FROM games WHERE day IS NOT NULL
    WINDOW recent AS (PARTITION BY league_id, season, team_api_id ORDER BY day, id
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

TEAM_STREAKS = f"""
    WITH {GAMES_CTES},
    marked AS (
        SELECT team_api_id, kind, day, contains(letters, outcome) AS fits,
               count(*) FILTER (NOT contains(letters, outcome))
                   OVER (PARTITION BY team_api_id, kind ORDER BY day, id) AS breaks
        FROM games, (VALUES ('winning', 'W'), ('unbeaten', 'WD'), ('losing', 'L'), ('winless', 'DL'))
                    kinds(kind, letters)
        WHERE day IS NOT NULL)
    SELECT team_api_id, kind, count(*) AS matches, min(day) AS first_day, max(day) AS last_day
    FROM marked WHERE fits GROUP BY team_api_id, kind, breaks
    QUALIFY row_number() OVER (PARTITION BY team_api_id, kind ORDER BY count(*) DESC, breaks) = 1"""

HEAD_TO_HEAD = f"""
    WITH {GAMES_CTES}
    SELECT team_api_id AS team_a, opponent AS team_b, count(*) AS meetings,
           count(*) FILTER (outcome = 'W') AS a_wins, count(*) FILTER (outcome = 'D') AS draws,
           count(*) FILTER (outcome = 'L') AS b_wins,
           sum(scored)::BIGINT AS a_goals, sum(conceded)::BIGINT AS b_goals, max(day) AS last_day
    FROM games WHERE team_api_id < opponent GROUP BY ALL"""

TACTICS_RESULTS = f"""
    WITH {GAMES_CTES},
    tactics AS (
        SELECT team_api_id, {parse_day_sql("date")} AS day, buildupplayspeedclass, defencepressureclass
        FROM team_attributes WHERE day IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY team_api_id, day ORDER BY id DESC) = 1)
    SELECT coalesce({non_blank("buildupplayspeedclass")}, 'unknown') AS speed_class,
           coalesce({non_blank("defencepressureclass")}, 'unknown') AS pressure_class,
           count(*) AS games, {_RESULT_AGGREGATES}, (3 * w + d) / count(*) AS points_per_game
    FROM (SELECT * FROM games WHERE day IS NOT NULL) ASOF LEFT JOIN tactics USING (team_api_id, day)
    GROUP BY 1, 2"""

FACT_APPEARANCES = f"""
    WITH {GAMES_CTES}, {_SLOTS_CTE}
    SELECT match_id, side, slot, season, team_api_id, player_api_id, player_name, x, y
    FROM slots LEFT JOIN {_PLAYER_NAMES_SUBQUERY} USING (player_api_id) WHERE player_api_id IS NOT NULL"""

LINEUP_STRENGTH = f"""
    WITH {GAMES_CTES}, {_SLOTS_CTE}, {_SNAPSHOTS_CTE}
    SELECT match_id, side, team_api_id, count(player_api_id)::INTEGER AS players,
           count(overall_rating)::INTEGER AS rated,
           avg(overall_rating) AS mean_rating, max(overall_rating) AS best_rating
    FROM (SELECT * FROM slots WHERE day IS NOT NULL) ASOF LEFT JOIN daily USING (player_api_id, day)
    GROUP BY ALL"""

FORMATION_RESULTS = f"""
    WITH {GAMES_CTES}, {_SLOTS_CTE},
    shapes AS (
        SELECT match_id, side, string_agg(players, '-' ORDER BY y) AS formation
        FROM (SELECT match_id, side, y, count(y) AS players FROM slots WHERE slot > 1 GROUP BY ALL)
        GROUP BY ALL HAVING sum(players) = 10)
    SELECT own.formation, other.formation AS opponent_formation, count(*) AS games, {_RESULT_AGGREGATES}
    FROM games g
    JOIN shapes own ON own.match_id = g.id AND own.side = g.side
    JOIN shapes other ON other.match_id = g.id AND other.side <> g.side
    GROUP BY ALL"""

TEAMMATE_PARTNERSHIPS = f"""
    WITH {GAMES_CTES}, {_SLOTS_CTE},
    starters AS (SELECT DISTINCT match_id AS id, side, player_api_id FROM slots),
    pairs AS (
        SELECT team_api_id, a.player_api_id AS player_a, b.player_api_id AS player_b,
               count(*) AS starts, sum(earned)::BIGINT AS points
        FROM games JOIN starters a USING (id, side) JOIN starters b USING (id, side)
        WHERE player_a < player_b GROUP BY ALL)
    SELECT team_api_id,
           (row_number() OVER (PARTITION BY team_api_id
                               ORDER BY starts DESC, points DESC, player_a, player_b))::INTEGER
               AS pair_rank,
           player_a, player_b, starts, points
    FROM pairs QUALIFY pair_rank <= 10"""

PLAYER_SPELLS = f"""
    WITH {GAMES_CTES}, {_SLOTS_CTE}, {_CAREERS_CTE}
    SELECT player_api_id, spell_no::INTEGER AS spell_no, team_api_id,
           min(day) AS first_day, max(day) AS last_day, count(*) AS appearances,
           max(nullif(team_before, team_api_id)) AS previous_team
    FROM (SELECT *, count(*) FILTER (team_api_id IS DISTINCT FROM team_before)
                        OVER (PARTITION BY player_api_id ORDER BY day, match_id, team_api_id) AS spell_no
          FROM careers)
    GROUP BY ALL"""

TRANSFER_PAGERANK = f"""
    WITH RECURSIVE {GAMES_CTES}, {_SLOTS_CTE}, {_CAREERS_CTE},
    moves AS MATERIALIZED (SELECT * FROM careers WHERE team_before <> team_api_id),
    clubs AS MATERIALIZED (
        SELECT team_api_id, count(*) OVER () AS n,
               (SELECT count(*) FROM moves m WHERE m.team_api_id = t.team_api_id) AS moves_in,
               (SELECT count(*) FROM moves m WHERE m.team_before = t.team_api_id) AS moves_out
        FROM (SELECT DISTINCT team_api_id FROM careers) t),
    scores AS (
        SELECT 0 AS pass, team_api_id, moves_out, 1 / n AS score FROM clubs
        UNION ALL
        SELECT s.pass + 1, team_api_id, s.moves_out,
               0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(s.moves_out = 0, score, 0)) OVER () / n)
        FROM scores s JOIN clubs USING (team_api_id)
        LEFT JOIN (SELECT m.team_api_id, sum(score / moves_out) AS received
                   FROM moves m JOIN scores ON scores.team_api_id = team_before
                   GROUP BY 1) USING (team_api_id)
        WHERE s.pass < 20)
    SELECT team_api_id, moves_in, clubs.moves_out, score
    FROM scores JOIN clubs USING (team_api_id) WHERE pass = 20"""

PLAYER_RATING_HISTORY = f"""
    WITH {_SNAPSHOTS_CTE}
    SELECT player_api_id, (row_number() OVER career)::INTEGER AS version_no, overall_rating, potential,
           day AS valid_from, lead(day) OVER career AS valid_to,
           overall_rating - lag(overall_rating) OVER career AS rating_change
    FROM (SELECT * FROM daily WINDOW days AS (PARTITION BY player_api_id ORDER BY day)
          QUALIFY overall_rating IS DISTINCT FROM lag(overall_rating) OVER days
               OR potential IS DISTINCT FROM lag(potential) OVER days)
    WINDOW career AS (PARTITION BY player_api_id ORDER BY day)"""

PLAYER_AGE_CURVE = f"""
    WITH {_SNAPSHOTS_CTE},
    births AS (
        SELECT player_api_id, {parse_day_sql("birthday")} AS born FROM player
        QUALIFY row_number() OVER (PARTITION BY player_api_id ORDER BY id) = 1)
    SELECT (strftime(day, '%Y%m%d')::INTEGER - strftime(born, '%Y%m%d')::INTEGER) // 10000 AS age,
           count(*) AS snapshots, count(DISTINCT player_api_id) AS players,
           avg(overall_rating) AS mean_rating, median(overall_rating)::DOUBLE AS median_rating
    FROM snapshots JOIN births USING (player_api_id) WHERE day >= born GROUP BY 1"""

APPROX_SKILL_PERCENTILES = f"""
    WITH ranked AS (
        SELECT *, cume_dist() OVER (PARTITION BY year, attribute ORDER BY value) AS share
        FROM (UNPIVOT (SELECT year({parse_day_sql("date")})::INTEGER AS year,
                              overall_rating, potential, {", ".join(SKILLS)}
                       FROM player_attributes WHERE year IS NOT NULL)
              ON COLUMNS(* EXCLUDE (year)) INTO NAME attribute VALUE value))
    SELECT year, attribute, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
           min(value) FILTER (share >= 0.1) AS p10, min(value) FILTER (share >= 0.5) AS p50,
           min(value) FILTER (share >= 0.9) AS p90, min(value) FILTER (share >= 0.99) AS p99
    FROM ranked GROUP BY ALL"""

FACT_MATCH_EVENTS = f"""
    WITH {GAMES_CTES}, {_EVENTS_CTE}
    SELECT match_id, kind, event_no, elapsed, team_api_id, player1, player2,
           coalesce(goal_type, card_type) AS detail, homepos, awaypos
    FROM match_events"""

TOP_SCORERS = f"""
    WITH {GAMES_CTES}, {_EVENTS_CTE},
    scored AS (
        SELECT league_id, season, player1, player2, goal_type
        FROM match_events JOIN matches ON id = match_id
        WHERE kind = 'goal' AND goal_type IS DISTINCT FROM 'o'
          AND league_id IS NOT NULL AND {has_text("season")}),
    scorers AS (
        SELECT league_id, season, player1 AS player_api_id, count(*) AS goals,
               count(*) FILTER (goal_type = 'p') AS penalties
        FROM scored WHERE player1 IS NOT NULL GROUP BY ALL),
    helpers AS (
        SELECT league_id, season, player2 AS player_api_id, count(*) AS helped
        FROM scored GROUP BY ALL)
    SELECT league_id, season, player_api_id, player_name, goals, penalties,
           coalesce(helped, 0) AS assists,
           (rank() OVER (PARTITION BY league_id, season ORDER BY goals DESC))::INTEGER AS scorer_rank
    FROM scorers LEFT JOIN helpers USING (league_id, season, player_api_id)
    LEFT JOIN {_PLAYER_NAMES_SUBQUERY} USING (player_api_id)
    QUALIFY scorer_rank <= 10"""

TEAM_EVENT_STATS = f"""
    WITH {GAMES_CTES}, {_EVENTS_CTE},
    counts AS (
        SELECT league_id, season, g.team_api_id,
               count(*) FILTER (kind = 'shoton') AS shots_on,
               count(*) FILTER (kind = 'shotoff') AS shots_off,
               count(*) FILTER (kind = 'corner') AS corners,
               count(*) FILTER (kind = 'foulcommit') AS fouls,
               count(*) FILTER (kind = 'card' AND card_type = 'y') AS yellow_cards,
               count(*) FILTER (kind = 'card' AND card_type IN ('y2', 'r')) AS red_cards
        FROM games g LEFT JOIN match_events e ON match_id = id AND e.team_api_id = g.team_api_id
        GROUP BY ALL),
    shares AS (
        SELECT match_id AS id, homepos, awaypos FROM match_events
        WHERE kind = 'possession' AND homepos IS NOT NULL AND awaypos IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY event_no DESC) = 1)
    SELECT league_id, season, team_api_id, count(*) FILTER ({has_text("shoton")}) AS detailed_matches,
           shots_on, shots_off, corners, fouls, yellow_cards, red_cards,
           count(homepos) AS possession_matches,
           avg(if(side = 'home', homepos, awaypos)) AS mean_possession
    FROM games JOIN counts USING (league_id, season, team_api_id) LEFT JOIN shares USING (id)
    GROUP BY ALL"""

MATCH_COMEBACKS = f"""
    WITH {GAMES_CTES}, {_EVENTS_CTE},
    swings AS (
        SELECT id, side, event_no,
               CASE e.team_api_id WHEN g.team_api_id THEN 1 WHEN opponent THEN -1 END
                   * if(goal_type = 'o', -1, 1) AS swing
        FROM games g JOIN match_events e ON match_id = id AND kind = 'goal'),
    replays AS (
        SELECT id, side, count(*) FILTER (swing IS NULL) AS strays,
               count(*) FILTER (swing = 1) AS ours, count(*) FILTER (swing = -1) AS theirs,
               min(margin) AS worst, max(margin) AS best
        FROM (SELECT *, sum(swing) OVER (PARTITION BY id, side ORDER BY event_no) AS margin FROM swings)
        GROUP BY ALL)
    SELECT league_id, season, team_api_id, count(*) AS matches,
           count(*) FILTER (worst < 0) AS trailed, count(*) FILTER (best > 0) AS led,
           sum(if(worst < 0, earned, 0))::BIGINT AS points_recovered,
           sum(if(best > 0, 3 - earned, 0))::BIGINT AS points_dropped
    FROM games LEFT JOIN replays USING (id, side)
    WHERE {has_text("goal")} AND coalesce(strays, 0) = 0
      AND coalesce(ours, 0) = scored AND coalesce(theirs, 0) = conceded
    GROUP BY ALL"""

FACT_ODDS = f"WITH {GAMES_CTES}, {_QUOTES_CTE} SELECT * FROM quotes"

BOOKMAKER_ACCURACY = f"""
    WITH {GAMES_CTES}, {_QUOTES_CTE}
    SELECT bookmaker, season, count(*) AS quotes,
           avg(-ln(CASE outcome WHEN 'W' THEN p_home WHEN 'D' THEN p_draw ELSE p_away END)) AS log_loss,
           avg((p_home - (outcome = 'W')::INTEGER) ** 2 + (p_draw - (outcome = 'D')::INTEGER) ** 2
               + (p_away - (outcome = 'L')::INTEGER) ** 2) AS brier,
           count(*) FILTER (CASE outcome WHEN 'W' THEN home_odds < least(draw_odds, away_odds)
                                         WHEN 'D' THEN draw_odds < least(home_odds, away_odds)
                                         ELSE away_odds < least(home_odds, draw_odds) END)
               AS favourite_hits,
           avg(overround) AS mean_overround
    FROM quotes JOIN games ON id = match_id AND side = 'home' GROUP BY ALL"""

EXPECTED_POINTS = f"""
    WITH {GAMES_CTES}, {_QUOTES_CTE},
    market AS (
        SELECT match_id AS id, avg(p_home) AS p_home, avg(p_draw) AS p_draw, avg(p_away) AS p_away
        FROM quotes GROUP BY 1)
    SELECT league_id, season, team_api_id, count(*) AS matches, sum(earned)::BIGINT AS points,
           sum(3 * if(side = 'home', p_home, p_away) + p_draw) AS expected_points,
           points / expected_points AS performance
    FROM games JOIN market USING (id) GROUP BY 1, 2, 3"""
