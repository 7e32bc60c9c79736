"""DuckDB reference queries over the source tables for each step of the standings job."""

from __future__ import annotations

from pitchworks.football.queries_sql import build_standings_ctes
from pitchworks.functions.expected_sql import first_token

_STANDINGS_CTES = f"WITH {build_standings_ctes('football_match', '')}"
_TEAM_ROW_SELECT = f"{_STANDINGS_CTES} SELECT id, side, team_name_stats"

FILTER_SEASON = (
    f"{_STANDINGS_CTES} SELECT * FROM season_matches WHERE season LIKE '2015%'"
)
PREVIEW_ROWS = "SELECT * FROM football_match ORDER BY id LIMIT 5"
SORT_MATCHES = (
    f"{_STANDINGS_CTES} SELECT * FROM season_matches ORDER BY date NULLS FIRST, id"
)
FIRST_TOKEN = f"{_STANDINGS_CTES} SELECT id, date, {first_token('date')} AS token FROM season_matches"
PARSE_DATE = f"{_STANDINGS_CTES} SELECT id, date, day FROM named"

LOOKUP_LEAGUE = f"{_STANDINGS_CTES} SELECT id, league_id, league_name FROM named"
LOOKUP_HOME_TEAM = (
    f"{_STANDINGS_CTES} SELECT id, home_team_api_id, home_team FROM named"
)
LOOKUP_AWAY_TEAM = f"""{_STANDINGS_CTES}
    SELECT id, away_team_api_id, away_team,
           (SELECT nullif(count(*), 0) FROM team WHERE team_api_id = away_team_api_id)
               AS away_team_rows
    FROM named"""
PROJECT_COLUMNS = f"""{_STANDINGS_CTES}
    SELECT id, league_id, league_name, stage, season, date, match_api_id, home_team_api_id,
           home_team, away_team_api_id, away_team, home_team_goal, away_team_goal
    FROM named"""
RENAME_COLUMNS = f"""{_STANDINGS_CTES}
    SELECT id AS match_id, league_name AS league, home_team AS home, away_team AS away,
           home_team_goal AS home_goals, away_team_goal AS away_goals
    FROM named"""

UNION_HOME_AWAY = f"{_STANDINGS_CTES} SELECT * EXCLUDE (league_name) FROM team_rows"
SORT_TEAM_ROWS = f"{UNION_HOME_AWAY} ORDER BY day, home_team, side, id"
DERIVE_COLUMN = f"{_TEAM_ROW_SELECT} FROM team_rows"
GOALS_SCORED = f"{_TEAM_ROW_SELECT}, goal_scored FROM team_rows"
GOALS_CONCEDED = f"{_TEAM_ROW_SELECT}, goal_conceded FROM team_rows"
MATCH_OUTCOME = f"{_TEAM_ROW_SELECT}, outcome FROM team_rows"
POINTS_EARNED = f"""{_TEAM_ROW_SELECT},
    CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points_earned FROM team_rows"""
OUTCOME_FLAGS = f"""{_TEAM_ROW_SELECT},
    (outcome = 'W')::INTEGER AS won, (outcome = 'D')::INTEGER AS draw,
    (outcome = 'L')::INTEGER AS loss FROM team_rows"""

RUNNING_POINTS = f"{_TEAM_ROW_SELECT}, cum_points FROM records"
RUNNING_WINS = f"{_TEAM_ROW_SELECT}, w FROM records"
RUNNING_DRAWS = f"{_TEAM_ROW_SELECT}, d FROM records"
RUNNING_LOSSES = f"{_TEAM_ROW_SELECT}, l FROM records"
RUNNING_GOALS_FOR = f"{_TEAM_ROW_SELECT}, gf FROM records"
RUNNING_GOALS_AGAINST = f"{_TEAM_ROW_SELECT}, ga FROM records"
GOAL_DIFFERENCE = f"{_TEAM_ROW_SELECT}, gd FROM records"
RANK_SCORE = f"{_TEAM_ROW_SELECT}, rank_score FROM records"

TABLE_POSITION = f"{_STANDINGS_CTES} SELECT * FROM points"
SORT_STANDINGS = f"""{TABLE_POSITION}
    ORDER BY league_id, season, stage, table_position, team_name_stats"""
DROP_COLUMNS = f"{_STANDINGS_CTES} SELECT * EXCLUDE (league_id) FROM points"
