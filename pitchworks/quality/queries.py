"""Data quality reports over a folder of source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pitchworks.football import standings
from pitchworks.football.games import TEAM_ID_COLUMNS
from pitchworks.football.inputs import load_standings_inputs
from pitchworks.football.tables import find_schedule_gaps
from pitchworks.listening import incremental, star
from pitchworks.listening.inputs import load_star_inputs
from pitchworks.plans.loads import quarantine_table_name
from pitchworks.quality import checks, profiles
from pitchworks.quality.checks import ForeignKey
from pitchworks.schemas import (
    COUNTRY,
    FOOTBALL_EXPORTS,
    LEAGUE,
    LISTENING_EXPORTS,
    MATCH,
    PLAYER,
    PLAYER_ATTRIBUTES,
    PLAYER_SLOTS,
    POINTS,
    SOURCE_TABLES,
    STAGING_EVENTS,
    TEAM,
    TEAM_ATTRIBUTES,
)
from pitchworks.sources.parquet import read_raw_sources, sources
from pitchworks.sources.warehouse import Warehouse

FOOTBALL_LINKS = (
    ForeignKey(LEAGUE.name, ["country_id"], COUNTRY.name, "id"),
    ForeignKey(MATCH.name, ["country_id"], COUNTRY.name, "id"),
    ForeignKey(MATCH.name, ["league_id"], LEAGUE.name, "id"),
    ForeignKey(MATCH.name, TEAM_ID_COLUMNS, TEAM.name, "team_api_id"),
    ForeignKey(MATCH.name, PLAYER_SLOTS, PLAYER.name, "player_api_id"),
    ForeignKey(TEAM_ATTRIBUTES.name, ["team_api_id"], TEAM.name, "team_api_id"),
    ForeignKey(PLAYER_ATTRIBUTES.name, ["player_api_id"], PLAYER.name, "player_api_id"),
)


def check_not_empty(
    spark: SparkSession, folder: str, tables: Iterable[str] | None = None
) -> DataFrame:
    """Report whether each of `tables` has rows, defaulting to the football exports.

    Pass the report to `checks.require_not_empty` to fail on an empty table, as both refresh jobs do.
    """
    specs = (
        FOOTBALL_EXPORTS if tables is None else [SOURCE_TABLES[name] for name in tables]
    )
    return checks.not_empty_report(spark, read_raw_sources(spark, folder, *specs))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of every source table."""
    return check_not_empty(spark, folder, SOURCE_TABLES).select(
        "table_name", "row_count"
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count NOT NULL violations for each required column of the listening star schema.

    Pass the report to `checks.require_not_null` to fail on violations, as every strict load does.
    """
    return star.count_not_null_violations(*load_star_inputs(spark, folder))


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values in the unique keys of the football tables."""
    return checks.repeated_keys(
        read_raw_sources(spark, folder, *FOOTBALL_EXPORTS), FOOTBALL_EXPORTS
    )


def check_star_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate play, user and song IDs in the listening star schema."""
    return star.find_duplicate_keys(
        star.build_star_tables(*load_star_inputs(spark, folder))
    )


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values in the football tables that have no parent row."""
    return checks.find_orphan_ids(
        read_raw_sources(spark, folder, *FOOTBALL_EXPORTS), FOOTBALL_LINKS
    )


def check_standings_input(spark: SparkSession, folder: str) -> DataFrame:
    """List the matches that would fail a strict standings run, with every failure reason."""
    return standings.list_input_faults(*sources(spark, folder, MATCH, TEAM))


def check_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, repeated, double-booked and postponed matches in each league season."""
    return find_schedule_gaps(*sources(spark, folder, MATCH))


def check_points_table(
    spark: SparkSession, folder: str, season_prefix: str | None = None
) -> DataFrame:
    """Reconcile the points table for each league season and count its quarantined matches."""
    warehouse = Warehouse(spark)
    inputs = load_standings_inputs(spark, folder, season_prefix)
    standings.write_points(warehouse, *inputs, season_prefix, with_league_id=True)
    return standings.reconcile_points(
        warehouse.read(POINTS.name), warehouse.read(quarantine_table_name(POINTS.name))
    )


def log_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of each day's events that arrived the same day and within a week."""
    return incremental.compute_delivery_lag(*sources(spark, folder, STAGING_EVENTS))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, blanks and distinct values in every column of the football tables."""
    return profiles.null_profile(
        spark, read_raw_sources(spark, folder, *FOOTBALL_EXPORTS)
    )


def load_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the silent data loss that a load causes in each string and double column."""
    tables = read_raw_sources(spark, folder, *FOOTBALL_EXPORTS, *LISTENING_EXPORTS)
    return profiles.profile_load_losses(spark, tables)
