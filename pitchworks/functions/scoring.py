"""Scoring rules: match outcomes, points and the rank score that orders a league table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import when

from pitchworks.functions.columns import ColumnLike, as_column

WIN_POINTS = 3
DRAW_POINTS = 1


class RankWeights(NamedTuple):
    """Weights of points, goal difference and goals scored in a team's rank score.

    The score is a weighted sum, not a series of tiebreakers: by default, 50 goals scored are
    worth one goal of goal difference.
    """

    points: int = 10_000
    goal_difference: int = 50
    goals_for: int = 1


DEFAULT_RANK_WEIGHTS = RankWeights()


def outcome(scored: ColumnLike, conceded: ColumnLike) -> Column:
    """Return W, D or L from the team's perspective, or null if either goal count is null."""
    scored = as_column(scored)
    conceded = as_column(conceded)
    return (
        when(scored > conceded, "W")
        .when(scored == conceded, "D")
        .when(scored < conceded, "L")
    )


def points_for_outcome(result: ColumnLike) -> Column:
    """Return the points for an outcome. Anything other than a win or a loss counts as a draw."""
    result = as_column(result)
    return when(result == "W", WIN_POINTS).when(result == "L", 0).otherwise(DRAW_POINTS)


def rank_score(
    points: ColumnLike,
    goal_difference: ColumnLike,
    goals_for: ColumnLike,
    weights: RankWeights = DEFAULT_RANK_WEIGHTS,
) -> Column:
    """Compute the weighted score used to rank teams, highest first."""
    return (
        as_column(points) * weights.points
        + as_column(goal_difference) * weights.goal_difference
        + as_column(goals_for) * weights.goals_for
    )
