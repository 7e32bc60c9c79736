"""Entry points for the football jobs and reports, which read from a directory of source tables.

Jobs that write output take a `target` warehouse directory. If it is omitted, they write to a new
directory in the cluster's shared storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchworks.football import (
    chances,
    dashboard,
    events,
    feed,
    form,
    identity,
    layout,
    lineups,
    odds,
    players,
    ratings,
    screening,
    standings,
    tables,
)
from pitchworks.football.inputs import load_standings_inputs
from pitchworks.football.standings import DEFAULT_SEASON_PREFIX
from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.operators.skew import repartition_if_few_splits
from pitchworks.plans.loads import load_query
from pitchworks.schemas import (
    COUNTRY,
    LEAGUE,
    MATCH,
    MATCH_FEED,
    PLAYER,
    PLAYER_ATTRIBUTES,
    POINTS,
    TEAM,
    TEAM_ATTRIBUTES,
)
from pitchworks.session import checkpoint
from pitchworks.sources.batches import CATCH_UP_WEEKS
from pitchworks.sources.parquet import read_cleansed_sources, sources
from pitchworks.sources.warehouse import Warehouse

# Spark SQL query that joins matches to their league and team names.
MATCH_EXTRACT_QUERY = """
    WITH league_names AS (SELECT id, min(name) AS name FROM league GROUP BY id),
         team_names AS (SELECT team_api_id, min(team_long_name) AS name FROM team GROUP BY 1)
    SELECT m.id, m.league_id, l.name, m.stage, m.season, m.date, m.match_api_id,
           m.home_team_api_id, h.name, m.away_team_api_id, a.name,
           m.home_team_goal, m.away_team_goal, m.goal
    FROM football_match m
    LEFT JOIN (SELECT /*+ REBALANCE */ * FROM league_names) l ON l.id = m.league_id
    LEFT JOIN (SELECT /*+ REBALANCE */ * FROM team_names) h ON h.team_api_id = m.home_team_api_id
    LEFT JOIN (SELECT /*+ REBALANCE */ * FROM team_names) a ON a.team_api_id = m.away_team_api_id
"""
MATCH_EXTRACT_COLUMNS = """
    id league_id league_name stage season date match_api_id home_team_api_id home_team
    away_team_api_id away_team home_team_goal away_team_goal goal
""".split()


def league_standings(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    season_prefix: str | None = DEFAULT_SEASON_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Write the points table: each team's cumulative record and position at every stage."""
    warehouse = Warehouse(spark, target)
    inputs = load_standings_inputs(spark, folder, season_prefix)
    standings.write_points(warehouse, *inputs, season_prefix, strict)
    return warehouse.read(POINTS.name)


def preview_points(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Write a new points table and return its first `count` rows."""
    warehouse = Warehouse(spark)
    inputs = load_standings_inputs(spark, folder, DEFAULT_SEASON_PREFIX)
    standings.write_points(warehouse, *inputs, with_league_id=True)
    return standings.preview_points_table(warehouse.read(POINTS.name), count)


def match_extract(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    season_prefix: str | None = DEFAULT_SEASON_PREFIX,
    query: str = MATCH_EXTRACT_QUERY,
    table: str = "match_extract",
    columns: Sequence[str] = tuple(MATCH_EXTRACT_COLUMNS),
    reload: bool = True,
) -> DataFrame:
    """Load the result of an SQL query into `columns` of `table`, in date order.

    By default, this extracts one season's matches with league and team names. The query can read the cleansed
    `league`, `team` and `football_match` tables. Matches are filtered by `season_prefix` if one is set.
    """
    matches, leagues, teams = sources(spark, folder, MATCH, LEAGUE, TEAM)
    raw_tables = {
        MATCH.name: standings.filter_by_season_prefix(matches, season_prefix),
        LEAGUE.name: leagues,
        TEAM.name: teams,
    }
    cleansed_tables = {name: apply_load_rules(df) for name, df in raw_tables.items()}
    target_table = Warehouse(spark, target).table(table)
    load_query(
        target_table,
        query,
        cleansed_tables,
        columns,
        reload,
        [name for name in ("date", "id") if name in columns],
    )
    return target_table.read()


def season_partitioned_matches(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write cleansed matches partitioned by season and return season totals from the written data."""
    path = f"{Warehouse(spark, target).path}/matches_by_season"
    layout.write_by_season(
        apply_load_rules(repartition_if_few_splits(*sources(spark, folder, MATCH))),
        path,
    )
    return layout.compute_season_totals(layout.read_by_season(spark, path))


def distribute_player_tables(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write players and snapshots bucketed by player and return each player's current profile.

    If no catalog `database` is given, a new one is created in the cluster's shared storage.
    """
    if database is None:
        database = f"pitchworks_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {database} LOCATION {Warehouse(spark).path!r}")
    buckets = buckets or spark.sparkContext.defaultParallelism
    player_dfs = []
    for spec in (PLAYER, PLAYER_ATTRIBUTES):
        layout.write_by_player(
            *sources(spark, folder, spec), f"{database}.{spec.name}", buckets
        )
        player_dfs.append(
            layout.read_by_player(spark, f"{database}.{spec.name}", buckets)
        )
    return players.get_current_profiles(*player_dfs)


def merge_match_feed(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    weeks_per_batch: int = CATCH_UP_WEEKS,
) -> DataFrame:
    """Upsert the match feed messages into the stored matches in batches."""
    matches, messages = sources(spark, folder, MATCH, MATCH_FEED)
    store = feed.MatchStore(Warehouse(spark, target))
    store.seed(matches)
    store.catch_up(messages, weeks_per_batch)
    return store.matches.read().drop(feed.SEASON_YEAR)


def standings_weekly_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    weeks_per_batch: int = CATCH_UP_WEEKS,
) -> DataFrame:
    """Incrementally refresh the points table for all seasons, recomputing only changed league seasons."""
    matches, messages = sources(spark, folder, MATCH, MATCH_FEED)
    summary_fn = feed.make_points_summary_fn(
        *read_cleansed_sources(spark, folder, LEAGUE, TEAM)
    )
    store = feed.MatchStore(
        Warehouse(spark, target), feed.CURRENT_POINTS_TABLE, summary_fn
    )
    store.seed(matches)
    store.catch_up(messages, weeks_per_batch)
    return store.summary.read().drop(feed.SEASON_YEAR)


def standings_corrections_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the teams whose final points or position change after applying the match feed."""
    matches, messages = sources(spark, folder, MATCH, MATCH_FEED)
    return tables.diff_standings(matches, feed.apply_feed_messages(matches, messages))


def dashboard_backfill(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    morning: dt.date | None = None,
    hour: int = 7,
) -> DataFrame:
    """Backfill the league dashboard for every past morning, or just `morning`, using point-in-time results."""
    warehouse = Warehouse(spark, target)
    dashboard.backfill_dashboards(
        warehouse, *sources(spark, folder, MATCH, MATCH_FEED), morning, hour
    )
    return warehouse.read(dashboard.DASHBOARD_TABLE)


def title_chances(
    spark: SparkSession,
    folder: str,
    played_share: float = 0.5,
    trials: int = chances.DEFAULT_TRIALS,
) -> DataFrame:
    """Estimate each team's probability of finishing first or last from mid-season standings and market odds."""
    return chances.simulate_title_chances(
        *sources(spark, folder, MATCH), played_share, trials
    )


def final_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final standings for every league season."""
    return tables.final_tables(*sources(spark, folder, MATCH, TEAM))


def home_away_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return separate home and away standings for every league season."""
    return tables.build_home_away_tables(*sources(spark, folder, MATCH))


def standings_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled standings after every stage, with each team's change in position."""
    return tables.standings_movement(*sources(spark, folder, MATCH))


def standings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standings as of each month end, with games in hand."""
    return tables.standings_by_month(*sources(spark, folder, MATCH))


def league_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the teams that joined or left a league between seasons."""
    return tables.compute_league_turnover(*sources(spark, folder, MATCH))


def league_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate goals and home advantage by country, league and season, with subtotals."""
    return tables.compute_league_rollup(*sources(spark, folder, MATCH, LEAGUE, COUNTRY))


def team_form(spark: SparkSession, folder: str, length: int = 5) -> DataFrame:
    """Return each team's result in every match, with its form over the previous `length` matches."""
    return form.team_form(*sources(spark, folder, MATCH), length)


def team_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's longest winning, unbeaten, losing and winless streaks."""
    return form.team_streaks(*sources(spark, folder, MATCH))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time head-to-head record for every pair of teams that have played each other."""
    return form.head_to_head(*sources(spark, folder, MATCH))


def tactics_results(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate results by each team's recorded tactics as of match day."""
    return form.tactics_results(*sources(spark, folder, MATCH, TEAM_ATTRIBUTES))


def fact_appearances(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the line-ups as a fact table with one row per player slot."""
    appearances_df = lineups.appearances(*sources(spark, folder, MATCH, PLAYER))
    return Warehouse(spark, target).save("appearances", appearances_df)


def lineup_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratings of every starting line-up as of match day."""
    return lineups.lineup_strength(*sources(spark, folder, MATCH, PLAYER_ATTRIBUTES))


def formation_results(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate results by formation and opponent formation."""
    return lineups.compute_formation_results(*sources(spark, folder, MATCH))


def teammate_partnerships(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Return the player pairs with the most starts together for each team."""
    return lineups.compute_teammate_partnerships(*sources(spark, folder, MATCH), top)


def player_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's spells of consecutive appearances for the same team."""
    return lineups.player_spells(*sources(spark, folder, MATCH))


def transfer_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Score teams by PageRank in the player transfer graph."""
    return lineups.compute_transfer_pagerank(*sources(spark, folder, MATCH))


def player_rating_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each player's rating history as an SCD Type 2 dimension."""
    history = players.build_rating_history(*sources(spark, folder, PLAYER_ATTRIBUTES))
    return Warehouse(spark, target).save("player_rating_history", history)


def player_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and median player rating by age."""
    return players.compute_age_curve(*sources(spark, folder, PLAYER, PLAYER_ATTRIBUTES))


def approx_skill_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly percentiles for every player skill."""
    return players.compute_skill_percentiles(*sources(spark, folder, PLAYER_ATTRIBUTES))


def similar_players(
    spark: SparkSession, folder: str, count: int = 5, probes: int = 8
) -> DataFrame:
    """Find each player's approximate nearest neighbours by skills, searching the `probes` nearest cells."""
    return players.find_similar_players(
        *sources(spark, folder, PLAYER_ATTRIBUTES), count, probes
    )


def fact_match_events(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Parse the event markup, which the standard load would truncate, and write it as a fact table."""
    events_df = events.match_events(*sources(spark, folder, MATCH))
    return Warehouse(spark, target).save("match_events", events_df)


def top_scorers(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Return the top scorers of every league season."""
    return events.top_scorers(*sources(spark, folder, MATCH, PLAYER), top)


def team_event_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate shots, corners, fouls, cards and possession per team and season."""
    return events.compute_team_event_stats(*sources(spark, folder, MATCH))


def match_comebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points that teams gained from losing positions and dropped from winning positions."""
    return events.compute_match_comebacks(*sources(spark, folder, MATCH))


def fact_odds(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the odds as a fact table with one row per match and bookmaker."""
    return Warehouse(spark, target).save(
        "odds", odds.quotes(*sources(spark, folder, MATCH))
    )


def bookmaker_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Score each bookmaker's odds against actual results, per season."""
    return odds.compute_bookmaker_accuracy(*sources(spark, folder, MATCH))


def expected_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's actual points with the expected points implied by betting odds."""
    return odds.expected_points(*sources(spark, folder, MATCH))


def elo_ratings(spark: SparkSession, folder: str, k: float = 20.0) -> DataFrame:
    """Return every team's Elo rating at the end of each season."""
    return ratings.compute_elo_ratings(*sources(spark, folder, MATCH), k)


def opponent_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return Colley ratings, which adjust each team's results for opponent strength."""
    return ratings.compute_colley_ratings(*sources(spark, folder, MATCH))


def suspicious_matches(
    spark: SparkSession, folder: str, threshold: int = 2
) -> DataFrame:
    """Return the match records that need review before they are included in the standings."""
    return screening.find_suspicious_matches(
        *sources(spark, folder, MATCH, PLAYER_ATTRIBUTES), threshold
    )


def team_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve team rows to clubs, linking renamed teams and separating clubs that share a name."""
    return identity.resolve_clubs(*sources(spark, folder, TEAM, MATCH))


def standings_by_club(
    spark: SparkSession, folder: str, season_prefix: str | None = DEFAULT_SEASON_PREFIX
) -> DataFrame:
    """Return the points table with one name per resolved club, so that clubs sharing a name are not merged."""
    matches, leagues, _ = load_standings_inputs(spark, folder, season_prefix)
    clubs = team_identity_resolution(spark, folder)
    teams = checkpoint(
        clubs.selectExpr("team_api_id", "standings_name AS team_long_name")
    )
    return standings.compute_standings(
        standings.validate_matches(matches, teams), leagues
    )
