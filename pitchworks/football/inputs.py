"""Load the input tables for the standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchworks.football.standings import filter_by_season_prefix
from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.schemas import LEAGUE, MATCH, MATCH_CORE, TEAM
from pitchworks.sources.parquet import sources


def load_standings_inputs(
    spark: SparkSession, source_dir: str, season_prefix: str | None
) -> list[DataFrame]:
    """Read matches, leagues and teams and apply the load rules.

    Seasons are filtered before the load rules so that the predicate is pushed down to the Parquet scan.
    """
    matches, leagues, teams = sources(spark, source_dir, MATCH, LEAGUE, TEAM)
    season_matches = filter_by_season_prefix(matches.select(MATCH_CORE), season_prefix)
    return [apply_load_rules(df) for df in (season_matches, leagues, teams)]
