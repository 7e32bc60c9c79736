"""The points table: each team's running record and table position after each of its matches.

Downstream consumers rely on three non-obvious rules:

* Teams are keyed by name, so teams with the same name in one league season share a record.
* Totals accumulate in date order but are ranked per stage. The row of a postponed match therefore
  includes the later stages played before it.
* A team that has no match in a stage has no row for that stage.

See `tables` for standings keyed by team id and without gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    isnull,
    posexplode,
    row_number,
    size,
    when,
)

from pitchworks.functions.cleansing import blank_as_null, has_text
from pitchworks.functions.columns import flag, floor_div, matching_labels, total
from pitchworks.functions.dates import parse_day
from pitchworks.functions.scoring import (
    DEFAULT_RANK_WEIGHTS,
    RankWeights,
    outcome,
    points_for_outcome,
    rank_score,
)
from pitchworks.operators.joins import lookup
from pitchworks.operators.ordered import running_totals
from pitchworks.operators.ranking import competition_rank
from pitchworks.operators.reshape import (
    sort_with_tiebreaker,
    get_latest_records,
    deduplicate_by_id,
    union_all,
)
from pitchworks.operators.skew import get_hot_key_threshold, hot_keys
from pitchworks.plans.loads import quarantine_table_name
from pitchworks.quality.checks import DataQualityError
from pitchworks.schemas import MATCH_CORE, POINTS, SIDES
from pitchworks.session import checkpoint
from pitchworks.sources.warehouse import Warehouse

DEFAULT_SEASON_PREFIX = "2015"

# Output columns and sort order of the points table.
POINTS_COLUMNS = "league_name season stage table_position team_name_stats w d l gf ga gd cum_points".split()
POINTS_ORDER = ["league_id", "season", "stage", "table_position", "team_name_stats"]

# Sort order for a team's running totals; side is 0 for home and 1 for away.
MATCH_ORDER = ["day", "home_team", "side", "id"]


def filter_by_season_prefix(matches: DataFrame, prefix: str | None) -> DataFrame:
    """Return the matches whose season starts with `prefix`, or all matches if no prefix is given."""
    return matches.filter(col("season").startswith(prefix)) if prefix else matches


def with_league_name(df: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add `league_name`, the minimum name for the league id, or null if there is none."""
    return lookup(df, leagues, {"league_id": "id"}, league_name=F.min("name"))


def with_team_names(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `home_team` and `away_team` (the minimum name per team id) and each side's team row count."""
    for side in SIDES:
        aggregates = {
            f"{side}_team": F.min(blank_as_null("team_long_name")),
            f"{side}_team_rows": F.count("*"),
        }
        matches = lookup(
            matches, teams, {f"{side}_team_api_id": "team_api_id"}, **aggregates
        )
    return matches


def validate_matches(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the core match columns with team names, `day` and any validation errors in `faults`."""
    named_matches = with_team_names(
        matches.select(*MATCH_CORE, parse_day("date").alias("day")), teams
    )
    faults = matching_labels(
        no_league=isnull("league_id"),
        no_season=~has_text("season"),
        no_stage=isnull("stage"),
        no_score=isnull("home_team_goal") | isnull("away_team_goal"),
        bad_date=isnull("day"),
        no_home_name=isnull("home_team"),
        no_away_name=isnull("away_team"),
    )
    return named_matches.withColumn("faults", faults)


def _strict_faults() -> Column:
    """Return `faults` extended with the strict-mode check for duplicate away team rows."""
    return concat(
        "faults", matching_labels(ambiguous_away_team=col("away_team_rows") > 1)
    )


def require_valid_matches(
    validated_matches: DataFrame, reason: str | None = None
) -> None:
    """Raise for the first match that fails strict validation, checking only `reason` if given."""
    faults = validated_matches.select("id", explode(_strict_faults()).alias("reason"))
    if (
        first_fault := (faults.filter(col("reason") == reason) if reason else faults)
        .orderBy("id", "reason")
        .first()
    ):
        raise DataQualityError(
            f"Match {first_fault.id} cannot enter the standings: {first_fault.reason}"
        )


def list_input_faults(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per match and `reason` that would fail a strict run of its season."""
    faults = deduplicate_by_id(
        validate_matches(matches, teams),
        "season",
        explode(_strict_faults()).alias("reason"),
    )
    return faults.filter(col("reason") != "no_season").withColumnRenamed(
        "id", "match_id"
    )


def team_rows(validated_matches: DataFrame) -> DataFrame:
    """Explode each valid match into a home row and an away row, with that team's goals and outcome."""
    sides = validated_matches.filter(size("faults") == 0).select(
        "*",
        posexplode(array("home_team", "away_team")).alias("side", "team_name_stats"),
    )
    # Compare by name, not side: if both teams have the same name, both rows get the home result.
    is_home = col("team_name_stats") == col("home_team")
    home_goals = col("home_team_goal")
    away_goals = col("away_team_goal")
    return sides.select(
        "league_id",
        "season",
        "stage",
        *MATCH_ORDER,
        "team_name_stats",
        when(is_home, home_goals).otherwise(away_goals).alias("goal_scored"),
        when(is_home, away_goals).otherwise(home_goals).alias("goal_conceded"),
    ).withColumn("outcome", outcome("goal_scored", "goal_conceded"))


def build_record_increments() -> dict[str, Column]:
    """Return the increment that a row of `team_rows` contributes to each running total."""
    result = col("outcome")
    return {
        "w": flag(result == "W"),
        "d": flag(result == "D"),
        "l": flag(result == "L"),
        "gf": col("goal_scored"),
        "ga": col("goal_conceded"),
        "cum_points": points_for_outcome(result),
    }


def with_running_totals(df: DataFrame, may_be_hot: bool = True) -> DataFrame:
    """Add running totals per league, season and team name to the output of `team_rows`."""
    team_season_key = ["league_id", "season", "team_name_stats"]
    totals = running_totals(
        df, team_season_key, MATCH_ORDER, build_record_increments(), may_be_hot
    )
    return totals.withColumn("gd", col("gf") - col("ga"))


def compute_standings(
    validated_matches: DataFrame,
    leagues: DataFrame,
    weights: RankWeights = DEFAULT_RANK_WEIGHTS,
) -> DataFrame:
    """Compute the unsorted rows of the points table, including `league_id`.

    A team or stage can be a hot key only if its league season is, so one count usually rules out skew.
    """
    df = team_rows(validated_matches)
    league_season_key = ["league_id", "season"]
    hot_seasons = hot_keys(
        validated_matches,
        league_season_key,
        get_hot_key_threshold(df.sparkSession) // 2,
    )
    if hot_seasons is None:
        ranked = _rank_team_rows(df, weights, may_be_hot=False)
    else:
        regular_df, skewed_df = (
            df.join(hot_seasons, league_season_key, how)
            for how in ("left_anti", "left_semi")
        )
        ranked = _rank_team_rows(regular_df, weights, may_be_hot=False).unionByName(
            _rank_team_rows(skewed_df, weights, may_be_hot=True)
        )
    return with_league_name(ranked, leagues).select("league_id", *POINTS_COLUMNS)


def _rank_team_rows(df: DataFrame, weights: RankWeights, may_be_hot: bool) -> DataFrame:
    records = with_running_totals(df, may_be_hot).select(
        "league_id",
        "season",
        col("stage").cast("long").alias("stage"),
        "team_name_stats",
        *build_record_increments(),
        "gd",
    )
    return competition_rank(
        records,
        ["league_id", "season", "stage"],
        rank_score("cum_points", "gd", "gf", weights),
        "table_position",
        may_be_hot,
    )


def write_points(
    warehouse: Warehouse,
    matches: DataFrame,
    leagues: DataFrame,
    teams: DataFrame,
    season_prefix: str | None = DEFAULT_SEASON_PREFIX,
    strict: bool = False,
    with_league_id: bool = False,
) -> None:
    """Overwrite the points table with sorted standings computed from the three loaded tables.

    Invalid matches are written to the quarantine table with their faults. With `strict`, the
    first invalid match fails the run instead. A failed run leaves the existing points table intact.
    """
    validated_matches = checkpoint(
        validate_matches(filter_by_season_prefix(matches, season_prefix), teams)
    )
    if strict:
        require_valid_matches(validated_matches)
    quarantined_matches = validated_matches.filter(size("faults") > 0).select(
        *MATCH_CORE, "faults"
    )
    warehouse.table(quarantine_table_name(POINTS.name)).replace(quarantined_matches)
    points = sort_with_tiebreaker(
        compute_standings(validated_matches, leagues), *POINTS_ORDER
    )
    warehouse.table(POINTS.name).replace(
        points if with_league_id else points.drop("league_id")
    )


def reconcile_points(points: DataFrame, quarantined_matches: DataFrame) -> DataFrame:
    """Reconcile the totals of each league season in a points table written with `league_id`.

    A season is `balanced` if, across the teams' final records, wins equal losses and goals for
    equal goals against. A win between same-named teams, or of a team over itself, breaks this.
    """
    league_season_key = ["league_id", "season"]
    record_columns = ["w", "l", "gf", "ga"]
    played = col("w") + col("d") + col("l")
    final_records = get_latest_records(
        points.select(
            *league_season_key,
            "team_name_stats",
            played.alias("played"),
            *record_columns,
        ),
        [*league_season_key, "team_name_stats"],
        ["played"],
    )
    return (
        union_all([final_records, quarantined_matches.select(*league_season_key, "id")])
        .groupBy(league_season_key)
        .agg(
            F.count("team_name_stats").alias("teams"),
            floor_div(total("played"), 2).alias("counted_matches"),
            F.count("id").alias("set_aside_matches"),
            *(total(name).alias(name) for name in record_columns),
        )
        .withColumn("balanced", expr("w = l AND gf = ga"))
    )


def preview_points_table(points: DataFrame, count: int = 20) -> DataFrame:
    """Return the first `count` rows, with row numbers, of a points table written with `league_id`."""
    sort_columns = [*POINTS_ORDER, "w", "d", "l", "gf", "ga"]
    first_rows = points.orderBy(*sort_columns).limit(count)
    return first_rows.select(
        row_number().over(Window.orderBy(*sort_columns)).alias("row_no"), "*"
    )
