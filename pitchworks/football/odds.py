"""Convert bookmaker odds to implied probabilities and compare them with match results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    size,
    try_divide,
    when,
)

from pitchworks.football.games import (
    TEAM_SEASON_KEY,
    games,
    get_played_matches,
    build_record_aggregates,
)
from pitchworks.functions.columns import flag
from pitchworks.functions.scoring import DRAW_POINTS, WIN_POINTS
from pitchworks.operators.reshape import deduplicate_by_id
from pitchworks.schemas import BOOKMAKERS, ODDS

MATCH_RESULTS = ("home", "draw", "away")


def _bookmaker_odds() -> Column:
    """Build an array of all ten bookmakers' quotes for a match, including invalid ones."""
    quote_exprs = (
        f"named_struct('bookmaker', '{name}', 'home_odds', {name}h, 'draw_odds', {name}d,"
        f" 'away_odds', {name}a, 'overround', try_divide(1, {name}h) + try_divide(1, {name}d)"
        f" + try_divide(1, {name}a))"
        for name in BOOKMAKERS
    )
    return expr(f"array({', '.join(quote_exprs)})")


def _is_valid_quote(offer: Column) -> Column:
    """Check that all three odds are finite and above 1. Spark sorts NaN above infinity, so NaN is rejected too."""
    odds = [offer[f"{result}_odds"] for result in MATCH_RESULTS]
    return (
        offer["overround"].isNotNull()
        & (least(*odds) > 1)
        & (greatest(*odds) < float("inf"))
    )


def _implied_probability(quote: Column, result: str) -> Column:
    """Return the quote's implied probability of `result`, with the bookmaker's margin removed."""
    return 1 / quote[f"{result}_odds"] / quote["overround"]


def _explode_valid_quotes(matches: DataFrame, *keep_cols: str) -> DataFrame:
    quote = col("quote")
    return (
        matches.withColumn("quote", explode(_bookmaker_odds()))
        .filter(_is_valid_quote(quote))
        .select(
            *keep_cols,
            "quote.*",
            *(_implied_probability(quote, r).alias(f"p_{r}") for r in MATCH_RESULTS),
        )
    )


def with_market_probabilities(matches: DataFrame) -> DataFrame:
    """Add the valid `quotes` and their mean probabilities `p_home`, `p_draw` and `p_away` (null if no quotes)."""

    def mean_probability(result: str) -> Column:
        probability_sum = aggregate(
            "quotes",
            lit(0.0),
            lambda acc, quote: acc + _implied_probability(quote, result),
        )
        return try_divide(probability_sum, size("quotes"))

    matches_with_quotes = matches.withColumn(
        "quotes", F.filter(_bookmaker_odds(), _is_valid_quote)
    )
    return matches_with_quotes.withColumns(
        {f"p_{result}": mean_probability(result) for result in MATCH_RESULTS}
    )


def select_by_result(home: Column, draw: Column, away: Column) -> Column:
    """Return `home`, `draw` or `away` according to a played match's actual result."""
    home_goals = col("home_team_goal")
    away_goals = col("away_team_goal")
    return (
        when(home_goals > away_goals, home)
        .when(home_goals < away_goals, away)
        .otherwise(draw)
    )


def quotes(matches: DataFrame) -> DataFrame:
    """Return one row per match and bookmaker with valid odds, including margin-free probabilities."""
    return _explode_valid_quotes(
        deduplicate_by_id(matches, *ODDS), "id"
    ).withColumnRenamed("id", "match_id")


def compute_bookmaker_accuracy(matches: DataFrame) -> DataFrame:
    """Compute log loss, Brier score, number of winning favourites and mean overround per bookmaker and season."""
    result = select_by_result(*map(lit, MATCH_RESULTS)).alias("result")
    result_probability = select_by_result(*(col(f"p_{name}") for name in MATCH_RESULTS))
    squared_error = sum(
        F.pow(col(f"p_{name}") - flag(col("result") == name), 2)
        for name in MATCH_RESULTS
    )
    home_odds, draw_odds, away_odds = (col(f"{name}_odds") for name in MATCH_RESULTS)
    was_favourite = select_by_result(
        home_odds < least(draw_odds, away_odds),
        draw_odds < least(home_odds, away_odds),
        away_odds < least(home_odds, draw_odds),
    )
    played_matches = get_played_matches(matches, result, *ODDS)
    return (
        _explode_valid_quotes(
            played_matches, "season", "home_team_goal", "away_team_goal", "result"
        )
        .groupBy("bookmaker", "season")
        .agg(
            count("*").alias("quotes"),
            avg(-log(result_probability)).alias("log_loss"),
            avg(squared_error).alias("brier"),
            count_if(was_favourite).alias("favourite_hits"),
            avg("overround").alias("mean_overround"),
        )
    )


def expected_points(matches: DataFrame) -> DataFrame:
    """Compare actual and market-expected points per team and season, over matches with valid odds."""
    matches_with_probabilities = with_market_probabilities(
        get_played_matches(matches, *ODDS)
    )
    expected_match_points = col("p_win") * WIN_POINTS + col("p_draw") * DRAW_POINTS
    return (
        games(matches_with_probabilities, p_win=("p_home", "p_away"))
        .filter(isnotnull("p_win"))
        .groupBy(TEAM_SEASON_KEY)
        .agg(
            count("*").alias("matches"),
            *build_record_aggregates("points"),
            F.sum(expected_match_points).alias("expected_points"),
        )
        .withColumn("performance", col("points") / col("expected_points"))
    )
