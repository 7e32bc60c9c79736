"""Elo and Colley team ratings, where each team's rating depends on its opponents' ratings.

Leagues are independent, so they are rated in parallel, each within a single task. Leagues above
the row limit fall back to a slower distributed algorithm that gives the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, lit, max_by, struct

from pitchworks.football.games import (
    LEAGUE_SEASON_KEY,
    TEAM_ID_COLUMNS,
    TEAM_SEASON_KEY,
    get_dated_matches,
    games,
    get_played_matches,
    build_record_aggregates,
)
from pitchworks.football.odds import select_by_result
from pitchworks.operators.graph import connected_components
from pitchworks.operators.joins import lookup
from pitchworks.operators.linear import conjugate_gradient
from pitchworks.operators.ordered import with_row_number
from pitchworks.operators.reshape import get_latest_records, union_all
from pitchworks.operators.skew import split_hot_keys
from pitchworks.session import checkpoint

# Maximum number of rows in a group that is rated within a single task.
MAX_GROUP_ROWS = 250_000

INITIAL_RATING = 1500.0
_MAX_ITERATIONS = 1_000
_GROUP_KEY = ["league_id", "group"]


def compute_elo_ratings(
    matches: DataFrame, k: float = 20.0, group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute each team's end-of-season Elo rating, carrying ratings across seasons within a league.

    Large leagues are processed sequentially, one July-to-June year at a time. Splitting at any date
    gives exact results; this boundary is chosen because leagues that play in groups redraw them then.
    """
    home_score = select_by_result(lit(1.0), lit(0.5), lit(0.0)).alias("home_score")
    default_group = lit(0).cast("long").alias("group")
    results = get_dated_matches(matches).select(
        *LEAGUE_SEASON_KEY, "day", "id", *TEAM_ID_COLUMNS, home_score, default_group
    )
    small_leagues, large_leagues = split_hot_keys(results, ["league_id"], group_rows)
    ratings = _replay_results(small_leagues, None, k)
    if large_leagues is not None:
        season_year = F.year(add_months("day", -6))
        yearly_ratings = []
        current_ratings = None
        for (year,) in sorted(large_leagues.select(season_year).distinct().collect()):
            yearly_ratings.append(
                checkpoint(
                    _compute_elo_for_span(
                        large_leagues.filter(season_year == year),
                        current_ratings,
                        k,
                        group_rows,
                    )
                )
            )
            current_ratings = _update_current_ratings(
                current_ratings, yearly_ratings[-1]
            )
        ratings = ratings.unionByName(_merge_span_results(yearly_ratings))
    return ratings.select(*TEAM_SEASON_KEY, "matches", "rating")


def _merge_span_results(span_ratings: list[DataFrame]) -> DataFrame:
    """Merge ratings from several time spans into each team's latest state and total matches per season."""
    return get_latest_records(
        union_all(span_ratings), TEAM_SEASON_KEY, ["day", "id"], {"matches": "matches"}
    )


def _update_current_ratings(
    current_ratings: DataFrame | None, span_ratings: DataFrame
) -> DataFrame:
    """Upsert a span's ratings into `current_ratings`, keeping the latest row per league and team."""
    team_key = ["league_id", "team_api_id"]
    updates = span_ratings.select(*team_key, "rating", "day", "id")
    return checkpoint(
        get_latest_records(
            (
                updates
                if current_ratings is None
                else current_ratings.unionByName(updates)
            ),
            team_key,
            ["day", "id"],
        )
    )


def _compute_elo_for_span(
    results: DataFrame, current_ratings: DataFrame | None, k: float, max_rows: int
) -> DataFrame:
    """Compute Elo ratings for a time span of results, starting from `current_ratings`.

    Large leagues are split into connected components of teams, which are rated in parallel. A
    component that still exceeds `max_rows` is split chronologically into two halves, which are
    rated recursively and may themselves separate into smaller components.
    """
    small_leagues, large_leagues = split_hot_keys(results, ["league_id"], max_rows)
    if large_leagues is None:
        return _replay_results(small_leagues, current_ratings, k)
    grouped = _assign_connected_components(large_leagues)
    within_limit = col("group_rows") <= max_rows
    ratings = _replay_results(
        small_leagues.unionByName(grouped.filter(within_limit).drop("group_rows")),
        current_ratings,
        k,
    )
    if grouped.filter(~within_limit).isEmpty():
        return ratings
    numbered = with_row_number(
        grouped.filter(~within_limit), _GROUP_KEY, ["day", "id"], "place"
    )
    is_early = col("place") * 2 <= col("group_rows")
    early_results, late_results = (
        numbered.filter(condition).select(results.columns)
        for condition in (is_early, ~is_early)
    )
    early_ratings = checkpoint(
        _compute_elo_for_span(early_results, current_ratings, k, max_rows)
    )
    return _merge_span_results(
        [
            ratings,
            early_ratings,
            _compute_elo_for_span(
                late_results,
                _update_current_ratings(current_ratings, early_ratings),
                k,
                max_rows,
            ),
        ]
    )


def _assign_connected_components(results: DataFrame) -> DataFrame:
    """Set `group` to the smallest team id in each result's connected component, and add the count `group_rows`."""
    home_team_col = TEAM_ID_COLUMNS[0]
    components = connected_components(
        results.select(*TEAM_ID_COLUMNS).toDF("a", "b")
    ).toDF(home_team_col, "group")
    grouped = (
        results.drop("group")
        .join(components, home_team_col, "left")
        .withColumn("group", coalesce("group", home_team_col))
    )
    return checkpoint(lookup(grouped, grouped, _GROUP_KEY, group_rows=count("*")))


def _replay_results(
    results: DataFrame, current_ratings: DataFrame | None, k: float
) -> DataFrame:
    """Apply Elo updates chronologically within each group and return each team's final state per season."""
    for team_col in TEAM_ID_COLUMNS:
        if current_ratings is not None:
            join_keys = {"league_id": "league_id", team_col: "team_api_id"}
            latest_rating = max_by("rating", struct("day", "id"))
            results = lookup(
                results,
                current_ratings,
                join_keys,
                **{f"{team_col}_prior": latest_rating},
            )
            results = results.fillna(INITIAL_RATING, [f"{team_col}_prior"])
        else:
            results = results.withColumn(f"{team_col}_prior", lit(INITIAL_RATING))
    input_columns = [
        "season",
        "home_score",
        *TEAM_ID_COLUMNS,
        *(f"{team_col}_prior" for team_col in TEAM_ID_COLUMNS),
    ]

    def apply_elo_updates(group: pa.Table) -> pa.Table:
        group = group.sort_by([("day", "ascending"), ("id", "ascending")])
        ratings, season_states = {}, {}
        columns = (group[name].to_numpy().tolist() for name in input_columns)
        for row_index, (season, score, home, away, home_prior, away_prior) in enumerate(
            zip(*columns)
        ):
            home_rating = ratings.get(home, home_prior)
            away_rating = ratings.get(away, away_prior)
            delta = k * (score - 1 / (1 + 10 ** ((away_rating - home_rating) / 400)))
            ratings[home], ratings[away] = home_rating + delta, away_rating - delta
            for team in (home, away):
                played = season_states.get((season, team), (0,))[0]
                season_states[season, team] = (
                    played + 1,
                    ratings[team],
                    team,
                    row_index,
                )
        played, rating, team, row_index = map(list, zip(*season_states.values()))
        last_matches = group.select(["league_id", "season", "day", "id"]).take(
            row_index
        )
        rating_columns = {"team_api_id": team, "rating": rating, "matches": played}
        return pa.table(
            {
                **dict(zip(last_matches.column_names, last_matches.columns)),
                **rating_columns,
            }
        )

    return results.groupBy(_GROUP_KEY).applyInArrow(
        apply_elo_updates,
        "league_id bigint, season string, day date, id bigint,"
        " team_api_id bigint, rating double, matches bigint",
    )


def compute_colley_ratings(
    matches: DataFrame, tolerance: float = 1e-11, group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute each team's Colley rating over all seasons of its league, and its mean opponent rating.

    For every team, (2 + matches) * rating - the sum of its opponents' ratings
    = 1 + (wins - losses) / 2. Both solvers solve for the offset from the mean rating of 0.5.
    """
    games_by_pair = games(get_played_matches(matches)).groupBy(
        "league_id", "team_api_id", "opponent"
    )
    head_to_head, large_leagues = split_hot_keys(
        games_by_pair.agg(*build_record_aggregates("played", "w", "l")),
        ["league_id"],
        group_rows,
    )
    ratings = _solve_per_league(head_to_head, tolerance)
    if large_leagues is not None:
        ratings = ratings.unionByName(_solve_distributed(large_leagues, tolerance))
        head_to_head = head_to_head.unionByName(large_leagues)
    ratings = checkpoint(ratings)
    played = col("played")
    return (
        head_to_head.join(
            ratings.withColumnRenamed("team_api_id", "opponent"),
            ["league_id", "opponent"],
        )
        .groupBy("league_id", "team_api_id")
        .agg(
            F.sum(played).alias("matches"),
            F.sum("w").alias("wins"),
            F.sum("l").alias("losses"),
            (F.sum(played * col("rating")) / F.sum(played)).alias("opponent_rating"),
        )
        .join(ratings, ["league_id", "team_api_id"])
        .select(
            "league_id",
            "team_api_id",
            "matches",
            "wins",
            "losses",
            "rating",
            "opponent_rating",
        )
    )


def _solve_per_league(head_to_head: DataFrame, tolerance: float) -> DataFrame:
    """Solve each league's sparse linear system in a single task using the conjugate gradient method."""

    def solve_league(group: pa.Table) -> pa.Table:
        teams, team_indices = np.unique(
            group["team_api_id"].to_numpy(), return_inverse=True
        )
        opponent_indices = np.searchsorted(teams, group["opponent"].to_numpy())
        played = group["played"].to_numpy()
        diagonal = 2 + np.bincount(team_indices, played)
        residual = (
            np.bincount(team_indices, group["w"].to_numpy() - group["l"].to_numpy()) / 2
        )
        rating = np.full(len(teams), 0.5)
        direction = residual / diagonal
        iterations = 0
        while np.abs(residual).max() > tolerance:
            if (iterations := iterations + 1) > _MAX_ITERATIONS + len(teams):
                raise ArithmeticError(
                    f"The ratings of league {group['league_id'][0]} do not converge"
                )
            matvec = diagonal * direction - np.bincount(
                team_indices, played * direction[opponent_indices]
            )
            residual_norm_sq = residual @ (residual / diagonal)
            step_size = residual_norm_sq / (direction @ matvec)
            rating += step_size * direction
            residual -= step_size * matvec
            direction = (
                residual / diagonal
                + residual @ (residual / diagonal) / residual_norm_sq * direction
            )
        league_ids = pa.repeat(group["league_id"][0], len(teams))
        return pa.table(
            {"league_id": league_ids, "team_api_id": teams, "rating": rating}
        )

    return head_to_head.groupBy("league_id").applyInArrow(
        solve_league, "league_id bigint, team_api_id bigint, rating double"
    )


def _solve_distributed(head_to_head: DataFrame, tolerance: float) -> DataFrame:
    """Solve the linear systems of all large leagues with the distributed conjugate gradient solver."""
    equations = head_to_head.groupBy("league_id", "team_api_id").agg(
        F.sum("played") + 2, (F.sum("w") - F.sum("l")) / 2
    )
    off_diagonal = head_to_head.select(
        "league_id", "team_api_id", "opponent", -col("played")
    )
    solution = conjugate_gradient(
        equations.toDF("system", "node", "diagonal", "constant"),
        off_diagonal.toDF("system", "node", "other", "weight"),
        tolerance,
    )
    return solution.select("system", "node", col("solution") + 0.5).toDF(
        "league_id", "team_api_id", "rating"
    )
