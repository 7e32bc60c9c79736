"""Expected results of each cleansing rule and write mode, as DuckDB SQL over the source tables."""

from __future__ import annotations

from pitchworks.football.steps_sql import DROP_COLUMNS
from pitchworks.functions.expected_sql import loaded_table_sql, non_blank, truncated
from pitchworks.listening.queries_sql import DIM_ARTISTS, FACT_SONGPLAYS, STAR_CTES
from pitchworks.schemas import (
    EVENT_KINDS,
    FOOTBALL_TABLES,
    LISTENING_TABLES,
    PLAYER,
    STAGING_SONGS,
    TEXT,
    TableSpec,
)


def _song_transform_sql(transform) -> str:
    string_columns = [
        field.name for field in STAGING_SONGS.schema if field.dataType == TEXT
    ]
    return f"SELECT * REPLACE ({', '.join(f'{transform(name)} AS {name}' for name in string_columns)}) FROM staging_songs"


def _row_counts_sql(loaded_spec: TableSpec, specs: tuple[TableSpec, ...]) -> str:
    return "\nUNION ALL ".join(
        f"""SELECT {position} AS position, '{spec.name}' AS table_name, count(*) AS row_count,
                   count(*) > 0 AS passed FROM {loaded_spec.name} WHERE {spec is loaded_spec}"""
        for position, spec in enumerate(specs, start=1)
    )


EMPTY_AS_NULL = _song_transform_sql("nullif({}, '')".format)
BLANK_AS_NULL = _song_transform_sql(non_blank)
TRUNCATE_COLUMNS = f"""
    SELECT id, {", ".join(f"{truncated(kind)} AS {kind}" for kind in EVENT_KINDS)}
    FROM football_match"""
COERCE_TYPES = f"SELECT * FROM {loaded_table_sql(PLAYER)}"

SQL_SOURCE = (
    "SELECT id, season, stage, home_team_goal, away_team_goal FROM football_match"
)
INSERT_SELECT = f"""
    WITH {STAR_CTES}
    SELECT DISTINCT userid, NULL::VARCHAR AS first_name, last_name, NULL::VARCHAR AS gender, level
    FROM users"""

CREATE_TABLES_IF_ABSENT = _row_counts_sql(PLAYER, FOOTBALL_TABLES)
CREATE_TABLES_STRICT = _row_counts_sql(STAGING_SONGS, LISTENING_TABLES)
REPLACE_TABLE = DROP_COLUMNS
LOAD_FACT = FACT_SONGPLAYS
LOAD_DIMENSION_APPEND = (
    f"WITH {STAR_CTES} SELECT * FROM songs UNION ALL SELECT * FROM songs"
)
LOAD_DIMENSION_RELOAD = DIM_ARTISTS
