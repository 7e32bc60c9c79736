"""DuckDB SQL over the source tables that defines the expected results of the data quality reports."""

from __future__ import annotations

from pitchworks.football.queries_sql import GAMES_CTES, build_standings_ctes
from pitchworks.functions.expected_sql import has_text, loaded_text
from pitchworks.listening.queries_sql import STAR_CTES
from pitchworks.schemas import (
    ARTISTS,
    FOOTBALL_EXPORTS,
    LISTENING_EXPORTS,
    PLAYER_SLOTS,
    SONGPLAYS,
    SONGS,
    SOURCE_TABLES,
    TEXT,
    USERS,
    WHOLE_NUMBER,
)

_UNION = "\nUNION ALL "

CHECK_NOT_EMPTY = _UNION.join(
    f"""SELECT {position} AS position, '{spec.name}' AS table_name, count(*) AS row_count,
               count(*) > 0 AS passed FROM {spec.name}"""
    for position, spec in enumerate(FOOTBALL_EXPORTS, start=1)
)

COUNT_ROWS = _UNION.join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SOURCE_TABLES
)

CHECK_NOT_NULL = f"WITH {STAR_CTES}\n" + _UNION.join(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_rows, null_rows = 0 AS passed FROM all_{spec.name}"""
    for spec in (SONGPLAYS, USERS, SONGS, ARTISTS)
    for name in spec.required
)


def _duplicate_keys_sql(specs) -> str:
    return _UNION.join(
        f"""SELECT '{spec.name}' AS table_name, '{key}' AS column_name, {key}::VARCHAR AS key_value,
                   count(*) AS row_count, count(DISTINCT whole_row) AS versions
            FROM {spec.name} whole_row WHERE {has_text("key_value")}
            GROUP BY {key} HAVING count(*) > 1"""
        for spec in specs
        for key in spec.keys
    )


CHECK_KEYS = _duplicate_keys_sql(FOOTBALL_EXPORTS)

CHECK_STAR_KEYS = f"""
    WITH {STAR_CTES} SELECT * EXCLUDE (column_name) FROM ({_duplicate_keys_sql([SONGPLAYS, USERS, SONGS])})"""

CHECK_REFERENCES = _UNION.join(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, missing_id, count(*) AS uses
        FROM (SELECT unnest([{columns}]) AS missing_id FROM (SELECT DISTINCT ON (id) * FROM {child}))
        ANTI JOIN {parent} ON {key} = missing_id WHERE missing_id IS NOT NULL GROUP BY missing_id"""
    for child, columns, parent, key in [
        ("league", "country_id", "country", "id"),
        ("football_match", "country_id", "country", "id"),
        ("football_match", "league_id", "league", "id"),
        ("football_match", "home_team_api_id, away_team_api_id", "team", "team_api_id"),
        ("team_attributes", "team_api_id", "team", "team_api_id"),
        ("football_match", ", ".join(PLAYER_SLOTS), "player", "player_api_id"),
        ("player_attributes", "player_api_id", "player", "player_api_id"),
    ]
)

CHECK_STANDINGS_INPUT = f"""
    WITH {GAMES_CTES},
    clubs AS (
        SELECT team_api_id, bool_or({has_text("team_long_name")}) AS named, count(*) AS team_rows
        FROM team GROUP BY 1)
    SELECT * FROM (
        SELECT id AS match_id, season,
               unnest([if(league_id IS NULL, 'no_league', NULL),
                       if(stage IS NULL, 'no_stage', NULL),
                       if(home_team_goal IS NULL OR away_team_goal IS NULL, 'no_score', NULL),
                       if(day IS NULL, 'bad_date', NULL),
                       if(home.named, NULL, 'no_home_name'),
                       if(away.named, NULL, 'no_away_name'),
                       if(away.team_rows > 1, 'ambiguous_away_team', NULL)]) AS reason
        FROM matches LEFT JOIN clubs home ON home.team_api_id = home_team_api_id
        LEFT JOIN clubs away ON away.team_api_id = away_team_api_id)
    WHERE reason IS NOT NULL"""

CHECK_SCHEDULE = f"""
    WITH {GAMES_CTES},
    marked AS (
        SELECT league_id, season, team_api_id, opponent, side, stage,
               count(*) OVER (PARTITION BY league_id, season, team_api_id, opponent, side) AS meetings,
               count(stage) OVER (PARTITION BY league_id, season, team_api_id, stage) AS bookings,
               day > (SELECT min(p.day) FROM played p WHERE p.league_id = g.league_id
                      AND p.season = g.season AND p.stage > g.stage) AS late
        FROM games g)
    SELECT league_id, season, count(DISTINCT team_api_id) AS teams, count(*) // 2 AS matches,
           teams * (teams - 1) - count(DISTINCT (team_api_id, opponent)) FILTER (side = 'home')
               AS missing_pairings,
           count(DISTINCT (team_api_id, opponent)) FILTER (side = 'home' AND meetings > 1)
               AS repeated_pairings,
           count(DISTINCT (team_api_id, stage)) FILTER (bookings > 1) AS double_bookings,
           count(*) FILTER (late AND side = 'home') AS postponed
    FROM marked GROUP BY 1, 2"""

CHECK_POINTS_TABLE = f"""
    WITH {build_standings_ctes("football_match", "")}
    SELECT m.league_id, m.season, count(DISTINCT team_name_stats) AS teams,
           count(id) // 2 AS counted_matches, exported - counted_matches AS set_aside_matches,
           count(*) FILTER (outcome = 'W') AS w, count(*) FILTER (outcome = 'L') AS l,
           coalesce(sum(goal_scored), 0)::BIGINT AS gf, coalesce(sum(goal_conceded), 0)::BIGINT AS ga,
           w = l AND gf = ga AS balanced
    FROM (SELECT league_id, season, count(*) AS exported FROM season_matches GROUP BY ALL) m
    LEFT JOIN team_rows USING (league_id, season) GROUP BY 1, 2, exported"""

LOG_DELIVERY_LAG = """
    SELECT event_date, count(*) AS events, sum(deliveries - 1)::BIGINT AS repeats,
           avg((log_date <= event_date)::INTEGER) AS share_same_day,
           avg((log_date <= event_date + 7)::INTEGER) AS share_within_week,
           max(log_date - event_date)::INTEGER AS longest_lag_days
    FROM (SELECT epoch_ms(ts)::DATE AS event_date, min(log_date) AS log_date, count(*) AS deliveries
          FROM staging_events WHERE ts IS NOT NULL GROUP BY userid, sessionid, iteminsession, ts)
    GROUP BY 1"""

NULL_PROFILE = _UNION.join(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS "nulls",
               count({name}) FILTER (NOT {has_text(f"{name}::VARCHAR")}) AS blanks,
               count(DISTINCT {name}) AS distinct_values FROM {spec.name}"""
    for spec in FOOTBALL_EXPORTS
    for name in spec.columns
)

_LOSS_METRICS_SQL = {
    TEXT: f"""
        count(cell) FILTER (NOT {has_text("cell")}) AS blanked,
        count(*) FILTER (cell <> {loaded_text("cell")}) AS truncated,
        coalesce(sum(strlen(cell) - strlen({loaded_text("cell")})), 0)::BIGINT AS bytes_lost,
        0::BIGINT AS rounded""",
    WHOLE_NUMBER: "0, 0, 0, count(*) FILTER (cell <> round(cell))",
}

LOAD_LOSS_REPORT = _UNION.join(
    f"""SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, {_LOSS_METRICS_SQL[field.dataType]}
        FROM (SELECT "{field.name}" AS cell FROM {spec.name})"""
    for spec in (*FOOTBALL_EXPORTS, *LISTENING_EXPORTS)
    for field in spec.schema
    if field.dataType in _LOSS_METRICS_SQL
)
