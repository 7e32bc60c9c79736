"""Run each cleansing rule and write mode in isolation to show its effect on the data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchworks.football.queries import league_standings
from pitchworks.functions import cleansing
from pitchworks.listening.inputs import load_plays
from pitchworks.listening.queries import dim_artists, dim_songs, fact_songplays
from pitchworks.plans.loads import insert_query, load_table, run_sql
from pitchworks.quality.checks import not_empty_report
from pitchworks.schemas import (
    EVENT_KINDS,
    FOOTBALL_TABLES,
    LISTENING_TABLES,
    MATCH,
    PLAYER,
    POINTS,
    STAGING_SONGS,
    USERS,
)
from pitchworks.sources.parquet import read_cleansed_sources, read_raw_sources, sources
from pitchworks.sources.warehouse import Warehouse

# Examples of user-supplied SQL.
RESULTS_QUERY = (
    "SELECT id, season, stage, home_team_goal, away_team_goal FROM football_match"
)
USER_LEVELS_QUERY = "SELECT DISTINCT level, lastname, userid FROM plays"


def _transform_string_columns(
    df: DataFrame, transform: Callable[[str], Column]
) -> DataFrame:
    return df.withColumns(
        {name: transform(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def empty_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the song catalogue with empty strings replaced by null."""
    return _transform_string_columns(
        *sources(spark, folder, STAGING_SONGS), cleansing.empty_as_null
    )


def blank_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the song catalogue with blank strings replaced by null."""
    return _transform_string_columns(
        *sources(spark, folder, STAGING_SONGS), cleansing.blank_as_null
    )


def truncate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's event markup truncated to the column's byte limit."""
    [matches] = sources(spark, folder, MATCH)
    return _transform_string_columns(
        matches.select("id", *EVENT_KINDS), cleansing.truncate_bytes
    )


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast every player column to string and then to its declared type. Fails on invalid numbers."""
    [players] = sources(spark, folder, PLAYER)
    strings_df = players.select(*(col(name).cast("string") for name in PLAYER.columns))
    return strings_df.withColumns(
        {
            field.name: cleansing.cast_csv_field(field.name, field.dataType)
            for field in PLAYER.schema
        }
    )


def sql_source(
    spark: SparkSession, folder: str, query: str = RESULTS_QUERY
) -> DataFrame:
    """Run a SQL query against the exported `football_match` table."""
    return run_sql(spark, query, read_raw_sources(spark, folder, MATCH))


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a three-column query into the users table by position and return the table. Guests are quarantined."""
    warehouse = Warehouse(spark)
    tables = {"plays": load_plays(spark, folder)}
    insert_query(
        warehouse,
        USERS,
        USER_LEVELS_QUERY,
        tables,
        ["level", "last_name", "userid"],
        strict=False,
    )
    return warehouse.read(USERS.name)


def create_tables_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts after creating the missing football tables. The preloaded player table is unchanged."""
    warehouse = Warehouse(spark)
    load_table(warehouse, PLAYER, *read_cleansed_sources(spark, folder, PLAYER))
    warehouse.create(FOOTBALL_TABLES)
    return not_empty_report(spark, warehouse.read_all(FOOTBALL_TABLES))


def create_tables_strict(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Create the listening tables, stage the catalogue and return row counts. Fails if any table exists."""
    warehouse = Warehouse(spark, target)
    warehouse.create(LISTENING_TABLES, if_absent=False)
    load_table(
        warehouse, STAGING_SONGS, *read_cleansed_sources(spark, folder, STAGING_SONGS)
    )
    return not_empty_report(spark, warehouse.read_all(LISTENING_TABLES))


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points table after overwriting its data and schema with the standings of all seasons."""
    warehouse = Warehouse(spark)
    warehouse.create([POINTS])
    return league_standings(spark, folder, warehouse.path, season_prefix=None)


def _run_load_twice(
    load: Callable[..., DataFrame], spark: SparkSession, folder: str, **mode
) -> DataFrame:
    target = Warehouse(spark).path
    load(spark, folder, target, **mode)
    return load(spark, folder, target, **mode)


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the songplays fact table after a rerun. It is always overwritten, so the load is idempotent."""
    return _run_load_twice(fact_songplays, spark, folder)


def load_dimension_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the song dimension after a rerun in append mode, which duplicates every row."""
    return _run_load_twice(dim_songs, spark, folder, reload=False)


def load_dimension_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Return the artist dimension after a rerun in overwrite mode, which adds no duplicates."""
    return _run_load_twice(dim_artists, spark, folder, reload=True)
