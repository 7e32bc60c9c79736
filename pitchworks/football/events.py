"""Parse goals, shots, cards and possession from each match's untruncated event markup.

The reports reduce the markup to a few values during the scan, so the markup itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from pitchworks.football.games import (
    LEAGUE_SEASON_KEY,
    TEAM_ID_COLUMNS,
    TEAM_SEASON_KEY,
    games,
    get_played_matches,
)
from pitchworks.football.players import with_player_name
from pitchworks.functions.cleansing import has_text
from pitchworks.functions.columns import all_not_null, record, total
from pitchworks.functions.markup import (
    extract_child_integer,
    extract_child_text,
    extract_events,
)
from pitchworks.functions.scoring import WIN_POINTS
from pitchworks.operators.ranking import competition_rank
from pitchworks.operators.reshape import deduplicate_by_id
from pitchworks.operators.skew import repartition_if_few_splits
from pitchworks.schemas import EVENT_KINDS

# Codes used in an event's goal_type and card_type fields.
OWN_GOAL_CODE = "o"
PENALTY_CODE = "p"
YELLOW_CARD_CODES = ["y"]
RED_CARD_CODES = ["y2", "r"]


def match_events(matches: DataFrame) -> DataFrame:
    """Return one row per event, numbered in document order within its match and kind."""
    with_markup = deduplicate_by_id(
        matches.dropna(how="all", subset=EVENT_KINDS), *EVENT_KINDS
    )
    events = with_markup.unpivot("id", EVENT_KINDS, "kind", "markup").select(
        "id", "kind", posexplode(extract_events("markup")).alias("at", "event")
    )
    detail = coalesce(
        extract_child_text("event", "goal_type"),
        extract_child_text("event", "card_type"),
    )
    return events.select(
        col("id").alias("match_id"),
        "kind",
        (col("at") + 1).alias("event_no"),
        extract_child_integer("event", "elapsed", "int").alias("elapsed"),
        extract_child_integer("event", "team").alias("team_api_id"),
        extract_child_integer("event", "player1").alias("player1"),
        extract_child_integer("event", "player2").alias("player2"),
        detail.alias("detail"),
        extract_child_integer("event", "homepos", "int").alias("homepos"),
        extract_child_integer("event", "awaypos", "int").alias("awaypos"),
    )


def _is_goal_type(event: Column, code: str) -> Column:
    return extract_child_text(event, "goal_type").eqNullSafe(code)


def top_scorers(matches: DataFrame, players: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the scorers ranked `top_n` or better in each league season, excluding own goals."""
    goals = transform(
        F.filter(
            extract_events("goal"), lambda event: ~_is_goal_type(event, OWN_GOAL_CODE)
        ),
        lambda event: record(
            players=array(
                extract_child_integer(event, "player1"),
                extract_child_integer(event, "player2"),
            ),
            penalty=_is_goal_type(event, PENALTY_CODE),
        ),
    )
    league_matches = matches.filter(
        all_not_null("league_id", "goal") & has_text("season")
    )
    is_scorer = col("role") == 0
    scorers = (
        deduplicate_by_id(league_matches, *LEAGUE_SEASON_KEY, goals.alias("goals"))
        .select(*LEAGUE_SEASON_KEY, inline("goals"))
        .select("*", posexplode("players").alias("role", "player_api_id"))
        .filter(all_not_null("player_api_id"))
        .groupBy(*LEAGUE_SEASON_KEY, "player_api_id")
        .agg(
            count_if(is_scorer).alias("goals"),
            count_if(is_scorer & col("penalty")).alias("penalties"),
            count_if(~is_scorer).alias("assists"),
        )
        .filter(col("goals") > 0)
    )
    ranked = competition_rank(scorers, LEAGUE_SEASON_KEY, col("goals"), "scorer_rank")
    return with_player_name(ranked.filter(col("scorer_rank") <= top_n), players).select(
        *LEAGUE_SEASON_KEY,
        "player_api_id",
        "player_name",
        "goals",
        "penalties",
        "assists",
        col("scorer_rank").cast("int").alias("scorer_rank"),
    )


def extract_event_team_ids(events: Column) -> Column:
    """Return the team id of each event, or null where it is missing."""
    return transform(events, lambda event: extract_child_integer(event, "team"))


def _filter_card_events(codes: list[str]) -> Column:
    return F.filter(
        extract_events("card"),
        lambda event: extract_child_text(event, "card_type").isin(codes),
    )


def _last_possession() -> Column:
    """Return the home and away shares from the last possession event that has both."""
    readings = transform(
        extract_events("possession"),
        lambda event: record(
            home=extract_child_integer(event, "homepos", "int"),
            away=extract_child_integer(event, "awaypos", "int"),
        ),
    )
    complete_readings = F.filter(
        readings, lambda reading: all_not_null(reading["home"], reading["away"])
    )
    return try_element_at(complete_readings, lit(-1))


def compute_team_event_stats(matches: DataFrame) -> DataFrame:
    """Aggregate shots, corners, fouls, cards and mean possession per team and league season."""
    events_by_metric = {
        "shots_on": extract_events("shoton"),
        "shots_off": extract_events("shotoff"),
        "corners": extract_events("corner"),
        "fouls": extract_events("foulcommit"),
        "yellow_cards": _filter_card_events(YELLOW_CARD_CODES),
        "red_cards": _filter_card_events(RED_CARD_CODES),
    }

    def count_team_events(team_column: str) -> Column:
        return record(
            **{
                name: size(F.filter(name, lambda team_id: team_id == col(team_column)))
                for name in events_by_metric
            }
        )

    match_summaries = get_played_matches(
        repartition_if_few_splits(matches).withColumns(
            {
                name: extract_event_team_ids(events)
                for name, events in events_by_metric.items()
            }
        ),
        array(*map(count_team_events, TEAM_ID_COLUMNS)).alias("counts"),
        has_text("shoton").alias("detailed"),
        _last_possession().alias("shares"),
    )
    counts = col("counts")
    return (
        games(
            match_summaries,
            own=(counts[0], counts[1]),
            share=("shares.home", "shares.away"),
        )
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            count_if("detailed").alias("detailed_matches"),
            *(F.sum(f"own.{name}").alias(name) for name in events_by_metric),
            count("share").alias("possession_matches"),
            avg("share").alias("mean_possession"),
        )
    )


def replay_goal_events() -> Column:
    """Replay a match's goal events in document order.

    Returns a struct with the `home` and `away` goal totals and whether each side ever led. The
    totals are null if any event belongs to neither team.
    """

    def home_goal_indicator(event: Column) -> Column:
        team_id = extract_child_integer(event, "team")
        is_home_team = when(team_id == col("home_team_api_id"), True).when(
            team_id == col("away_team_api_id"), False
        )
        return (is_home_team != _is_goal_type(event, OWN_GOAL_CODE)).cast("int")

    def add_goal(score: Column, home_goal: Column) -> Column:
        home = score["home"] + home_goal
        away = score["away"] + 1 - home_goal
        return record(
            home=home,
            away=away,
            home_led=score["home_led"] | (home > away),
            away_led=score["away_led"] | (home < away),
        )

    initial_score = record(
        home=lit(0), away=lit(0), home_led=lit(False), away_led=lit(False)
    )
    return aggregate(
        transform(extract_events("goal"), home_goal_indicator), initial_score, add_goal
    )


def compute_match_comebacks(matches: DataFrame) -> DataFrame:
    """Compute points recovered after trailing and points dropped after leading, per team and league season.

    Only matches whose goal events reconcile with the final score are included.
    """
    replayed = get_played_matches(
        matches.filter(has_text("goal")), replay_goal_events().alias("replay")
    )
    reconciled = replayed.filter(
        "replay.home = home_team_goal AND replay.away = away_team_goal"
    )
    lead_columns = ("replay.home_led", "replay.away_led")
    points = col("points")
    return (
        games(reconciled, ahead=lead_columns, behind=lead_columns[::-1])
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            count("*").alias("matches"),
            count_if("behind").alias("trailed"),
            count_if("ahead").alias("led"),
            total(when(col("behind"), points)).alias("points_recovered"),
            total(when(col("ahead"), WIN_POINTS - points)).alias("points_dropped"),
        )
    )
