"""Intermediate results of the standings job, for tracing a value in the points table to its matches.

Each view runs the job's own code over all seasons and stops after the corresponding step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pitchworks.football import standings
from pitchworks.football.inputs import load_standings_inputs
from pitchworks.football.queries import MATCH_EXTRACT_COLUMNS
from pitchworks.functions import dates, scoring
from pitchworks.operators.reshape import sort_with_tiebreaker
from pitchworks.schemas import MATCH
from pitchworks.sources.parquet import sources

# Key columns that identify one team's row for one match.
_TEAM_ROW = ["id", "side", "team_name_stats"]


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    return load_standings_inputs(spark, folder, None)[0]


def _load_named_matches(
    spark: SparkSession, folder: str, refusing: str | None = None
) -> DataFrame:
    matches, leagues, teams = load_standings_inputs(spark, folder, None)
    validated_matches = standings.validate_matches(matches, teams)
    if refusing:
        standings.require_valid_matches(validated_matches, refusing)
    return standings.with_league_name(validated_matches, leagues)


def _team_rows(spark: SparkSession, folder: str) -> DataFrame:
    matches, _, teams = load_standings_inputs(spark, folder, None)
    return standings.team_rows(standings.validate_matches(matches, teams))


def _select_from_team_rows(
    spark: SparkSession, folder: str, *values: Column | str
) -> DataFrame:
    return _team_rows(spark, folder).select(*_TEAM_ROW, *values)


def _select_running_total(
    spark: SparkSession, folder: str, value: Column | str
) -> DataFrame:
    return standings.with_running_totals(_team_rows(spark, folder)).select(
        *_TEAM_ROW, value
    )


def filter_season(
    spark: SparkSession, folder: str, prefix: str = standings.DEFAULT_SEASON_PREFIX
) -> DataFrame:
    """Return the matches whose season starts with `prefix`."""
    return load_standings_inputs(spark, folder, prefix)[0]


def preview_rows(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return all columns of the `count` source matches with the lowest ids."""
    [matches] = sources(spark, folder, MATCH)
    return matches.orderBy("id").limit(count)


def sort_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches sorted by their raw date string."""
    return sort_with_tiebreaker(_matches(spark, folder), "date", "id")


def first_token(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's date string without the time of day."""
    return _matches(spark, folder).select(
        "id", "date", dates.first_token("date").alias("token")
    )


def parse_date(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse each match's date. An invalid date yields null, or raises if `strict` is set."""
    return _load_named_matches(spark, folder, "bad_date" if strict else None).select(
        "id", "date", "day"
    )


def lookup_league(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's league name, or null for an unknown league."""
    return _load_named_matches(spark, folder).select("id", "league_id", "league_name")


def lookup_home_team(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's home team name, taking the minimum if the team has several."""
    return _load_named_matches(spark, folder).select(
        "id", "home_team_api_id", "home_team"
    )


def lookup_away_team(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return each match's away team name and team row count. With `strict`, raise on duplicate team rows."""
    named_matches = _load_named_matches(
        spark, folder, "ambiguous_away_team" if strict else None
    )
    return named_matches.select("id", "away_team_api_id", "away_team", "away_team_rows")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the match columns needed for the standings, plus the league and team names."""
    return _load_named_matches(spark, folder).select(
        [name for name in MATCH_EXTRACT_COLUMNS if name != "goal"]
    )


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match results with display-friendly column names."""
    column_mapping = {
        "id": "match_id",
        "league_name": "league",
        "home_team": "home",
        "away_team": "away",
        "home_team_goal": "home_goals",
        "away_team_goal": "away_goals",
    }
    return (
        _load_named_matches(spark, folder)
        .select(*column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def union_home_away(spark: SparkSession, folder: str) -> DataFrame:
    """Return a home row and an away row for each valid match."""
    return _team_rows(spark, folder)


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team name for each home or away row."""
    return _select_from_team_rows(spark, folder)


def sort_team_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home and away rows in the order used for running totals."""
    return sort_with_tiebreaker(_team_rows(spark, folder), *standings.MATCH_ORDER)


def goals_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Return the goals scored by each team in each match."""
    return _select_from_team_rows(spark, folder, "goal_scored")


def goals_conceded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the goals conceded by each team in each match."""
    return _select_from_team_rows(spark, folder, "goal_conceded")


def match_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome (W, D or L) for each team in each match."""
    return _select_from_team_rows(spark, folder, "outcome")


def points_earned(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points earned by each team in each match."""
    return _select_from_team_rows(
        spark, folder, scoring.points_for_outcome("outcome").alias("points_earned")
    )


def outcome_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return 0/1 win, draw and loss flags for each team in each match."""
    increments = standings.build_record_increments()
    flags = (
        increments["w"].alias("won"),
        increments["d"].alias("draw"),
        increments["l"].alias("loss"),
    )
    return _select_from_team_rows(spark, folder, *flags)


def running_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative points after each match."""
    return _select_running_total(spark, folder, "cum_points")


def running_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative wins after each match."""
    return _select_running_total(spark, folder, "w")


def running_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative draws after each match."""
    return _select_running_total(spark, folder, "d")


def running_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative losses after each match."""
    return _select_running_total(spark, folder, "l")


def running_goals_for(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative goals scored after each match."""
    return _select_running_total(spark, folder, "gf")


def running_goals_against(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative goals conceded after each match."""
    return _select_running_total(spark, folder, "ga")


def goal_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's cumulative goal difference after each match."""
    return _select_running_total(spark, folder, "gd")


def rank_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's rank score after each match."""
    return _select_running_total(
        spark, folder, scoring.rank_score("cum_points", "gd", "gf").alias("rank_score")
    )


def table_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standings for all seasons, including `league_id`."""
    matches, leagues, teams = load_standings_inputs(spark, folder, None)
    return standings.compute_standings(
        standings.validate_matches(matches, teams), leagues
    )


def sort_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standings sorted in output order."""
    return sort_with_tiebreaker(table_position(spark, folder), *standings.POINTS_ORDER)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standings with only the output columns."""
    return table_position(spark, folder).drop("league_id")
