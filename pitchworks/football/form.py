"""Team form, streaks, head-to-head records and results by tactics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    avg,
    col,
    count,
    datediff,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from pitchworks.football.games import (
    TEAM_SEASON_KEY,
    filter_valid_dates,
    get_dated_matches,
    games,
    get_played_matches,
    build_record_aggregates,
)
from pitchworks.functions.cleansing import blank_as_unknown
from pitchworks.functions.columns import record
from pitchworks.functions.dates import parse_day
from pitchworks.operators.ordered import as_of_join, runs, with_preceding_values
from pitchworks.operators.reshape import get_latest_records


def team_form(matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Return each team's result in each match, with its form over the preceding `window_size` matches."""
    goal_difference = col("scored").cast("long") - col("conceded")
    results = games(get_dated_matches(matches)).select(
        *TEAM_SEASON_KEY,
        "day",
        "id",
        "outcome",
        "points",
        goal_difference.alias("margin"),
    )
    game_struct = struct("day", "outcome", "points", "margin")

    def sum_array(column: str) -> Column:
        return aggregate(column, lit(0).cast("long"), lambda acc, x: acc + x)

    return with_preceding_values(
        results, TEAM_SEASON_KEY, ["day", "id"], game_struct, window_size, "recent"
    ).select(
        col("id").alias("match_id"),
        "team_api_id",
        col("day").alias("match_day"),
        "outcome",
        array_join("recent.outcome", "").alias("form"),
        sum_array("recent.points").alias("form_points"),
        sum_array("recent.margin").alias("form_gd"),
        datediff("day", array_max("recent.day")).alias("rest_days"),
    )


def team_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest winning, unbeaten, losing and winless streaks. Ties go to the earliest."""
    # Split each team's matches into streaks twice: by whether it won, and by whether it lost.
    streak_kinds = array(
        when(col("outcome") == "W", "winning").otherwise("winless"),
        when(col("outcome") == "L", "losing").otherwise("unbeaten"),
    )
    labelled = games(get_dated_matches(matches)).select(
        "*", posexplode(streak_kinds).alias("cut", "kind")
    )
    streaks = runs(labelled, ["team_api_id", "cut"], ["day", "id"], "kind")
    longest_streak = max_by(
        record(matches="length", first_day="first_at", last_day="last_at"),
        struct("length", -col("run_no")),
    )
    return (
        streaks.groupBy("team_api_id", "kind")
        .agg(longest_streak.alias("longest"))
        .select("team_api_id", "kind", "longest.*")
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the all-time record of each pair of teams that have met, with the lower id as `team_a`."""
    team_games = games(get_played_matches(matches, parse_day("date").alias("day")))
    return (
        team_games.filter(col("team_api_id") < col("opponent"))
        .groupBy(col("team_api_id").alias("team_a"), col("opponent").alias("team_b"))
        .agg(
            *build_record_aggregates("played", "w", "d", "l", "gf", "ga"),
            F.max("day").alias("last_day"),
        )
        .withColumnsRenamed(
            {
                "played": "meetings",
                "w": "a_wins",
                "d": "draws",
                "l": "b_wins",
                "gf": "a_goals",
                "ga": "b_goals",
            }
        )
    )


def with_tactics_as_of(
    team_days: DataFrame, snapshots: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` from the latest tactics snapshot for each `team_api_id` as of `day`."""
    dated_snapshots = filter_valid_dates(snapshots).select(
        "team_api_id", "day", "id", *columns
    )
    daily_snapshots = get_latest_records(
        dated_snapshots, ["team_api_id", "day"], ["id"]
    ).drop("id")
    return as_of_join(team_days, daily_snapshots, ["team_api_id"], "day")


def tactics_results(matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate results by the team's build-up speed and defensive pressure as of match day."""
    class_columns = {
        "speed_class": "buildupplayspeedclass",
        "pressure_class": "defencepressureclass",
    }
    results = games(get_dated_matches(matches)).select(
        "team_api_id", "day", "scored", "conceded", "outcome", "points"
    )
    return (
        with_tactics_as_of(results, snapshots, *class_columns.values())
        .groupBy(
            *(
                blank_as_unknown(column).alias(name)
                for name, column in class_columns.items()
            )
        )
        .agg(
            count("*").alias("games"),
            *build_record_aggregates("w", "d", "l", "gf", "ga"),
            avg("points").alias("points_per_game"),
        )
    )
