"""Detect match records with inconsistent scores, odds, line-ups or events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat,
    count,
    create_map,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    signum,
    size,
    sort_array,
    transform,
    when,
)

from pitchworks.football.events import extract_event_team_ids, replay_goal_events
from pitchworks.football.games import (
    GOAL_COLUMNS,
    LEAGUE_SEASON_KEY,
    TEAM_ID_COLUMNS,
    explode_sides,
)
from pitchworks.football.lineups import lineup_strength, build_lineup_arrays
from pitchworks.football.odds import select_by_result, with_market_probabilities
from pitchworks.functions.columns import all_not_null, matching_labels
from pitchworks.functions.dates import parse_day
from pitchworks.functions.markup import extract_child_integer, extract_events
from pitchworks.operators.joins import lookup, matching
from pitchworks.operators.reshape import deduplicate_by_id
from pitchworks.operators.skew import repartition_if_few_splits
from pitchworks.schemas import SIDES, SLOTS
from pitchworks.session import checkpoint

# Severity: 3 = impossible, 2 = almost certainly a data entry error, 1 = unusual but possible.
SIGNAL_WEIGHTS = {
    "team_plays_itself": 3,
    "impossible_score": 3,
    "goals_contradict_score": 3,
    "player_on_both_sides": 2,
    "events_of_another_team": 2,
    "lineup_of_another_team": 2,
    "entered_twice": 2,
    "player_listed_twice": 1,
    "scorers_not_in_lineups": 1,
    "bookmakers_disagree": 1,
    "odds_without_margin": 1,
    "result_defies_odds": 1,
    "result_defies_lineups": 1,
    "odds_defy_lineups": 1,
}

MAX_PLAUSIBLE_GOALS = 20
BLOWOUT_MARGIN = 3
LONG_SHOT_PROBABILITY = 0.10
CLEAR_FAVOURITE_EDGE = 0.35
RATING_GAP_THRESHOLD = 5.0
LINEUP_MAJORITY_THRESHOLD = 8


def find_suspicious_matches(
    matches: DataFrame, snapshots: DataFrame, threshold: int = 2
) -> DataFrame:
    """Return matches whose total signal weight is at least `threshold`, listing the signals in `reasons`.

    The default threshold flags a match with two weight-1 signals or any single higher-weight signal.
    """
    core_columns = [*LEAGUE_SEASON_KEY, *TEAM_ID_COLUMNS, *GOAL_COLUMNS]
    home_players, away_players = map(array_compact, build_lineup_arrays())
    scorers = transform(
        extract_events("goal"), lambda goal: extract_child_integer(goal, "player1")
    )
    enriched = with_market_probabilities(
        repartition_if_few_splits(matches)
    ).withColumns(
        {
            "replay": replay_goal_events(),
            "home_players": home_players,
            "away_players": away_players,
            "scorers": array_distinct(array_compact(scorers)),
        }
    )
    screened = deduplicate_by_id(
        enriched,
        *core_columns,
        parse_day("date").alias("match_day"),
        (col("p_home") - col("p_away")).alias("market_edge"),
        matching_labels(
            **_score_signals(), **_lineup_signals(), **_odds_signals()
        ).alias("reasons"),
    )
    fixtures = matches.withColumn("match_day", parse_day("date"))
    screened = lookup(
        screened, fixtures, ["match_day", *TEAM_ID_COLUMNS], first_id=F.min("id")
    )

    rated_lineups = lineup_strength(matches, snapshots).filter(
        col("rated") >= LINEUP_MAJORITY_THRESHOLD
    )
    home_rating, away_rating = (
        F.max(when(col("side") == side, col("mean_rating"))) for side in SIDES
    )
    screened = lookup(
        screened,
        rated_lineups,
        {"id": "match_id"},
        rating_edge=home_rating - away_rating,
    )
    screened = lookup(
        screened, _find_one_off_appearances(matches), ["id"], guests=count("*")
    )

    weights = create_map(
        *(lit(part) for item in SIGNAL_WEIGHTS.items() for part in item)
    )
    return (
        screened.withColumn(
            "reasons", concat("reasons", matching_labels(**_context_signals()))
        )
        .select(
            col("id").alias("match_id"),
            "match_day",
            *core_columns,
            aggregate(
                "reasons", lit(0), lambda acc, reason: acc + weights[reason]
            ).alias("suspicion"),
            array_join(sort_array("reasons"), ",").alias("reasons"),
        )
        .filter(col("suspicion") >= threshold)
    )


def _find_one_off_appearances(matches: DataFrame) -> DataFrame:
    """Return the match `id` of each player's only start for a team in a season with multiple starts for another."""
    starts = explode_sides(matches, lineup=build_lineup_arrays()).withColumn(
        "player", explode("lineup")
    )
    player_team_seasons = checkpoint(
        starts.filter(all_not_null("player"))
        .groupBy("player", "season", "team_api_id")
        .agg(F.min("id").alias("id"), (F.min("id") < F.max("id")).alias("regular"))
    )
    return matching(
        player_team_seasons.filter("NOT regular"),
        player_team_seasons.filter("regular"),
        ["player", "season"],
    )


def _score_signals() -> dict[str, Column]:
    # Truncated markup may be missing goals, so it only contradicts the score if it has too many.
    is_markup_complete = col("goal").rlike(r"(</goal>|<goal\s*/>)\s*\z")
    has_extra_goals = expr(
        "replay.home > home_team_goal OR replay.away > away_team_goal"
    )
    has_missing_goals = expr(
        "replay.home < home_team_goal OR replay.away < away_team_goal"
    )
    event_team_ids = extract_event_team_ids(
        concat(extract_events("goal"), extract_events("card"))
    )
    return {
        "team_plays_itself": col("home_team_api_id") == col("away_team_api_id"),
        "impossible_score": (least(*GOAL_COLUMNS) < 0)
        | (greatest(*GOAL_COLUMNS) > MAX_PLAUSIBLE_GOALS),
        "goals_contradict_score": has_extra_goals
        | (has_missing_goals & is_markup_complete),
        "events_of_another_team": exists(
            event_team_ids, lambda team_id: ~team_id.isin(*map(col, TEAM_ID_COLUMNS))
        ),
    }


def _lineup_signals() -> dict[str, Column]:
    home_players = col("home_players")
    away_players = col("away_players")
    scorers = col("scorers")
    starters = concat(home_players, away_players)
    distinct_player_count = size(array_distinct(home_players)) + size(
        array_distinct(away_players)
    )
    return {
        "player_on_both_sides": arrays_overlap(home_players, away_players),
        "player_listed_twice": distinct_player_count < size(starters),
        "scorers_not_in_lineups": (size(starters) == 2 * len(SLOTS))
        & (size(scorers) > 1)
        & ~arrays_overlap(scorers, starters),
    }


def _odds_signals() -> dict[str, Column]:
    result_probability = select_by_result(col("p_home"), col("p_draw"), col("p_away"))
    home_odds = col("quotes.home_odds")
    return {
        "bookmakers_disagree": array_max(home_odds) > 2 * array_min(home_odds),
        "odds_without_margin": array_min("quotes.overround") < 1,
        "result_defies_odds": result_probability < LONG_SHOT_PROBABILITY,
    }


def _context_signals() -> dict[str, Column]:
    """Return signals that depend on other rows: player ratings, player clubs and duplicate fixtures."""
    stronger_side = when(
        F.abs("rating_edge") >= RATING_GAP_THRESHOLD, signum("rating_edge")
    )
    goal_difference = col("home_team_goal").cast("long") - col("away_team_goal")
    return {
        "lineup_of_another_team": col("guests") >= LINEUP_MAJORITY_THRESHOLD,
        "entered_twice": col("id") > col("first_id"),
        "result_defies_lineups": stronger_side * goal_difference <= -BLOWOUT_MARGIN,
        "odds_defy_lineups": stronger_side * col("market_edge")
        <= -CLEAR_FAVOURITE_EDGE,
    }
