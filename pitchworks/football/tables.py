"""League tables keyed by team id (final, by venue, by stage and by month) and reports on their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    isnull,
    lag,
    last_day,
    lit,
    struct,
    when,
    zeroifnull,
)

from pitchworks.football.games import (
    LEAGUE_SEASON_KEY,
    TEAM_ID_COLUMNS,
    TEAM_SEASON_KEY,
    get_dated_matches,
    games,
    explode_sides,
    get_played_matches,
    build_record_aggregates,
    with_table_position,
)
from pitchworks.functions.cleansing import blank_as_null, blank_as_unknown
from pitchworks.functions.columns import all_not_null, hash_bucket, flag, total
from pitchworks.functions.dates import parse_day
from pitchworks.operators.joins import lookup
from pitchworks.operators.reshape import union_all
from pitchworks.session import checkpoint

_RECORD_COLUMNS = ("w", "d", "l", "gf", "ga", "gd", "points")
_SHORT_RECORD_COLUMNS = ("played", "points", "gf", "gd")
_STRIP_TEAMS = 200


def league_tables(matches: DataFrame) -> DataFrame:
    """Build a summary table for each league season: played, points, gf, gd and position."""
    records = (
        games(get_played_matches(matches))
        .groupBy(TEAM_SEASON_KEY)
        .agg(*build_record_aggregates(*_SHORT_RECORD_COLUMNS))
    )
    return with_table_position(records, LEAGUE_SEASON_KEY)


def final_tables(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the full final table for each league season, with team names."""
    records = (
        games(get_played_matches(matches))
        .groupBy(TEAM_SEASON_KEY)
        .agg(*build_record_aggregates("played", *_RECORD_COLUMNS))
    )
    team_name = F.min(blank_as_null("team_long_name"))
    named_records = lookup(
        with_table_position(records, LEAGUE_SEASON_KEY),
        teams,
        ["team_api_id"],
        team_name=team_name,
    )
    return named_records.select(
        *TEAM_SEASON_KEY, "team_name", "played", *_RECORD_COLUMNS, "table_position"
    )


def build_home_away_tables(matches: DataFrame) -> DataFrame:
    """Build separate home and away tables for each league season."""
    table_key = [*LEAGUE_SEASON_KEY, "venue"]
    venue_games = games(get_played_matches(matches)).withColumnRenamed("side", "venue")
    return with_table_position(
        venue_games.groupBy(*table_key, "team_api_id").agg(
            *build_record_aggregates(*_RECORD_COLUMNS)
        ),
        table_key,
    )


def _build_team_step_grid(df: DataFrame, step_column: str) -> DataFrame:
    """Cross join the teams and steps of each league season, salting large leagues for parallelism."""
    teams = df.select(TEAM_SEASON_KEY).distinct()
    salted_key = [*LEAGUE_SEASON_KEY, "strip"]
    teams = lookup(
        teams, teams, LEAGUE_SEASON_KEY, strip=ceil(count("*") / _STRIP_TEAMS)
    )
    teams = teams.withColumn("strip", hash_bucket(col("strip"), "team_api_id"))
    steps = (
        df.select(*LEAGUE_SEASON_KEY, step_column)
        .distinct()
        .join(teams.select(salted_key).distinct(), LEAGUE_SEASON_KEY)
    )
    # Set the partition count explicitly: AQE would coalesce the partitions, which are small until the join.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        teams.repartition(num_partitions, *salted_key)
        .join(steps, salted_key)
        .drop("strip")
    )


def _build_cumulative_tables(played_games: DataFrame, step_column: str) -> DataFrame:
    """Build each league season's cumulative table, with all teams, at each value of `step_column`.

    A team's window partition has one row per stage or month, regardless of how many matches it plays.
    """
    step_totals = checkpoint(
        played_games.groupBy(*TEAM_SEASON_KEY, step_column).agg(
            *build_record_aggregates(*_SHORT_RECORD_COLUMNS)
        )
    )
    grid = _build_team_step_grid(step_totals, step_column)
    cumulative_window = Window.partitionBy(TEAM_SEASON_KEY).orderBy(step_column)
    records = grid.join(step_totals, [*TEAM_SEASON_KEY, step_column], "left").select(
        *LEAGUE_SEASON_KEY,
        step_column,
        "team_api_id",
        *(
            F.sum(zeroifnull(name)).over(cumulative_window).alias(name)
            for name in _SHORT_RECORD_COLUMNS
        ),
    )
    return with_table_position(records, [*LEAGUE_SEASON_KEY, step_column])


def standings_movement(matches: DataFrame) -> DataFrame:
    """Build the table after each stage with each team's places gained, including teams that did not play."""
    stage_games = games(
        get_played_matches(matches.filter(all_not_null("stage")), "stage")
    )
    previous_position = lag("table_position").over(
        Window.partitionBy(TEAM_SEASON_KEY).orderBy("stage")
    )
    return _build_cumulative_tables(stage_games, "stage").withColumn(
        "places_gained", previous_position - col("table_position")
    )


def standings_by_month(matches: DataFrame) -> DataFrame:
    """Build the table at each month end, counting postponed matches in the month they were played."""
    monthly_games = games(get_dated_matches(matches)).withColumn(
        "month_end", last_day("day")
    )
    tables = checkpoint(_build_cumulative_tables(monthly_games, "month_end"))
    table_key = [*LEAGUE_SEASON_KEY, "month_end"]
    return lookup(tables, tables, table_key, most_played=F.max("played")).select(
        *table_key,
        "team_api_id",
        *_SHORT_RECORD_COLUMNS,
        (col("most_played") - col("played")).alias("games_in_hand"),
        "table_position",
    )


def diff_standings(old_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Return the teams whose points or position differ between two versions of the matches."""
    versioned_matches = union_all(
        get_played_matches(matches).withColumn("version", lit(version))
        for version, matches in (("old", old_matches), ("new", new_matches))
    )
    records = (
        games(versioned_matches)
        .groupBy(*TEAM_SEASON_KEY, "version")
        .agg(*build_record_aggregates("points", "gf", "gd"))
    )
    pivoted = (
        with_table_position(records, [*LEAGUE_SEASON_KEY, "version"])
        .groupBy(TEAM_SEASON_KEY)
        .pivot("version", ["old", "new"])
        .agg(F.max("points").alias("points"), F.max("table_position").alias("position"))
    )
    change_type = (
        when(isnull("old_points"), "added")
        .when(isnull("new_points"), "removed")
        .when(
            expr("old_points != new_points OR old_position != new_position"), "changed"
        )
    )
    return pivoted.select(
        *TEAM_SEASON_KEY,
        change_type.alias("change"),
        "old_points",
        "new_points",
        "old_position",
        "new_position",
    ).filter(all_not_null("change"))


def compute_league_turnover(matches: DataFrame) -> DataFrame:
    """Return teams present in only one of two consecutive league seasons, with their record in that season."""
    records = checkpoint(
        games(get_played_matches(matches))
        .groupBy(TEAM_SEASON_KEY)
        .agg(*build_record_aggregates("played", "points"))
    )
    previous_season = lag("season").over(
        Window.partitionBy("league_id").orderBy("season")
    )
    season_pairs = (
        records.select(LEAGUE_SEASON_KEY)
        .distinct()
        .withColumn("previous_season", previous_season)
        .filter(all_not_null("previous_season"))
        .selectExpr(
            "*",
            "stack(2, 'joined', season, 'left', previous_season) AS (change, member_of)",
        )
    )
    return (
        records.withColumnRenamed("season", "member_of")
        .join(season_pairs, ["league_id", "member_of"])
        .groupBy(*TEAM_SEASON_KEY, "previous_season")
        .agg(
            count("*").alias("seasons"),
            F.max(struct("change", "played", "points")).alias("own"),
        )
        .filter(col("seasons") == 1)
        .select(*TEAM_SEASON_KEY, "previous_season", "own.*")
    )


def compute_league_rollup(
    matches: DataFrame, leagues: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate results and goals per league season, with league and country subtotals and a grand total."""
    home_goals = col("home_team_goal")
    away_goals = col("away_team_goal")
    measures = {
        "matches": count("*"),
        "home_wins": count_if(home_goals > away_goals),
        "draws": count_if(home_goals == away_goals),
        "away_wins": count_if(home_goals < away_goals),
        "goals": F.sum(home_goals) + F.sum(away_goals),
    }
    season_totals = (
        get_played_matches(matches)
        .groupBy(LEAGUE_SEASON_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    with_country_id = lookup(
        season_totals, leagues, {"league_id": "id"}, country_id=F.min("country_id")
    )
    with_country_name = lookup(
        with_country_id, countries, {"country_id": "id"}, country_name=F.min("name")
    )
    grain = (
        when(grouping("country_name") == 1, "total")
        .when(grouping("league_id") == 1, "country")
        .when(grouping("season") == 1, "league")
        .otherwise("season")
    )
    return (
        with_country_name.withColumn("country_name", blank_as_unknown("country_name"))
        .rollup("country_name", *LEAGUE_SEASON_KEY)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("grain", "country_name", *LEAGUE_SEASON_KEY, *measures)
        .withColumn("goals_per_match", col("goals") / col("matches"))
    )


def find_schedule_gaps(matches: DataFrame) -> DataFrame:
    """Count each league season's deviations from a double round-robin played on schedule."""
    played_matches = checkpoint(
        get_played_matches(matches, "stage", parse_day("date").alias("day"))
    )
    repeated_flag = flag(count("*") > 1)
    pairing_counts = played_matches.groupBy(*LEAGUE_SEASON_KEY, *TEAM_ID_COLUMNS).agg(
        lit(1).alias("pairings"),
        count("*").alias("matches"),
        repeated_flag.alias("repeated_pairings"),
    )
    team_counts = (
        explode_sides(played_matches)
        .groupBy(*TEAM_SEASON_KEY, "stage")
        .agg((count("stage") > 1).alias("double"))
        .groupBy(TEAM_SEASON_KEY)
        .agg(lit(1).alias("teams"), count_if("double").alias("double_bookings"))
    )
    count_columns = (
        "teams",
        "matches",
        "pairings",
        "repeated_pairings",
        "double_bookings",
        "postponed",
    )
    return (
        union_all(
            [pairing_counts, team_counts, _count_postponed_matches(played_matches)]
        )
        .groupBy(LEAGUE_SEASON_KEY)
        .agg(*(total(name).alias(name) for name in count_columns))
        .withColumn("pairings", expr("teams * (teams - 1) - pairings"))
        .withColumnRenamed("pairings", "missing_pairings")
    )


def _count_postponed_matches(played_matches: DataFrame) -> DataFrame:
    """Count, per stage and day, the matches played after the first match of a higher stage."""
    match_days = (
        played_matches.filter(all_not_null("stage", "day"))
        .groupBy(*LEAGUE_SEASON_KEY, col("stage").cast("long").alias("stage"), "day")
        .agg(count("*").alias("postponed"))
    )
    higher_stages_window = (
        Window.partitionBy(LEAGUE_SEASON_KEY)
        .orderBy(desc("stage"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_postponed = col("day") > F.min("day").over(higher_stages_window)
    return match_days.withColumn("overtaken", is_postponed).filter("overtaken")
