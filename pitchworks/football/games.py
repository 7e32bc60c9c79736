"""Base datasets for the football reports: played matches, and one row per team per match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit

from pitchworks.functions.cleansing import has_text
from pitchworks.functions.columns import ColumnLike, all_not_null, record
from pitchworks.functions.dates import parse_day
from pitchworks.functions.scoring import outcome, points_for_outcome, rank_score
from pitchworks.operators.ranking import competition_rank
from pitchworks.operators.reshape import deduplicate_by_id

LEAGUE_SEASON_KEY = ["league_id", "season"]
TEAM_SEASON_KEY = [*LEAGUE_SEASON_KEY, "team_api_id"]
TEAM_ID_COLUMNS = ("home_team_api_id", "away_team_api_id")
GOAL_COLUMNS = ("home_team_goal", "away_team_goal")


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse the `date` string into a `day` column and drop rows without a valid date."""
    return df.withColumn("day", parse_day("date")).filter(all_not_null("day"))


def get_played_matches(matches: DataFrame, *extra_cols: ColumnLike) -> DataFrame:
    """Return deduplicated matches that have a league, a season, a score and two different teams.

    The result contains `id`, those columns and `extra_cols`.
    """
    is_played = (
        all_not_null("league_id", *GOAL_COLUMNS)
        & has_text("season")
        & (col("home_team_api_id") != col("away_team_api_id"))
    )
    return deduplicate_by_id(
        matches.filter(is_played),
        *LEAGUE_SEASON_KEY,
        *TEAM_ID_COLUMNS,
        *GOAL_COLUMNS,
        *extra_cols,
    )


def get_dated_matches(matches: DataFrame, *extra_cols: ColumnLike) -> DataFrame:
    """Return the matches from `get_played_matches` that have a valid `day`."""
    return get_played_matches(filter_valid_dates(matches), "day", *extra_cols)


def explode_sides(matches: DataFrame, **side_cols: Sequence[ColumnLike]) -> DataFrame:
    """Explode each match into two rows in a single scan, adding `side` ("home" or "away") and `team_api_id`.

    Each `side_cols` entry maps an output column name to a (home value, away value) pair.
    """
    column_pairs = {
        "side": (lit("home"), lit("away")),
        "team_api_id": TEAM_ID_COLUMNS,
        **side_cols,
    }
    home, away = (
        record(**{name: pair[idx] for name, pair in column_pairs.items()})
        for idx in (0, 1)
    )
    return matches.select("*", inline(array(home, away)))


def games(played_matches: DataFrame, **side_cols: Sequence[ColumnLike]) -> DataFrame:
    """Apply `explode_sides` to played matches, adding `opponent`, `scored`, `conceded`, `outcome` and `points`."""
    sides = explode_sides(
        played_matches,
        opponent=TEAM_ID_COLUMNS[::-1],
        scored=GOAL_COLUMNS,
        conceded=GOAL_COLUMNS[::-1],
        **side_cols,
    )
    return sides.withColumn("outcome", outcome("scored", "conceded")).withColumn(
        "points", points_for_outcome("outcome")
    )


def build_record_aggregates(*names: str) -> list[Column]:
    """Build the named aggregates over the output of `games`: played, w, d, l, gf, ga, gd or points."""
    agg_exprs = {
        "played": "count(*)",
        "w": "count_if(outcome = 'W')",
        "d": "count_if(outcome = 'D')",
        "l": "count_if(outcome = 'L')",
        "gf": "sum(scored)",
        "ga": "sum(conceded)",
        "gd": "sum(scored) - sum(conceded)",
        "points": "sum(points)",
    }
    return [expr(agg_exprs[name]).alias(name) for name in names]


def with_table_position(
    team_records: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add `table_position`, ranking teams by `points`, `gd` and `gf` within `partition_cols`."""
    return competition_rank(
        team_records, partition_cols, rank_score("points", "gd", "gf"), "table_position"
    )
