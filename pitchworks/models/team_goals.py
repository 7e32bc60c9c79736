"""Goal prediction from each team's attack and defence strengths, based on Maher (1982)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, datediff, greatest, lit

from pitchworks.football.games import get_dated_matches, games
from pitchworks.models.common import FitResult, compute_metrics
from pitchworks.schemas import SIDES
from pitchworks.session import checkpoint

CUT = dt.date(2015, 7, 1)
STRENGTHS_TABLE = "team_strengths"

# Lower bound on the mean home and away goals, and the fallback mean when there is no training data.
_MIN_EXPECTED_GOALS = 0.01
_DEFAULT_EXPECTED_GOALS = 1.0


def forecast_goals(
    matches: DataFrame,
    cutoff_date: dt.date = CUT,
    half_life_days: float = 730,
    prior_goals: float = 20,
    iterations: int = 3,
) -> FitResult:
    """Fit team strengths on matches before `cutoff_date` and predict the goals in the rest.

    A team's expected goals are the home or away mean, times its attack, divided by the opponent's
    defence. A prior of `prior_goals` pseudo-goals shrinks both strengths towards the average of 1, which
    is also the default for unseen teams. A match's weight halves every `half_life_days`.
    """
    dated_matches = checkpoint(get_dated_matches(matches))
    train_df = dated_matches.filter(col("day") < cutoff_date)
    mean_goals = compute_metrics(
        train_df,
        **{
            side: coalesce(avg(f"{side}_team_goal"), lit(_DEFAULT_EXPECTED_GOALS))
            for side in SIDES
        },
    )
    base_rates = [lit(max(mean_goals[side], _MIN_EXPECTED_GOALS)) for side in SIDES]
    decay_weight = F.pow(0.5, datediff(lit(cutoff_date), "day") / half_life_days)
    matchups = checkpoint(
        games(train_df, usually_scored=base_rates, usually_conceded=base_rates[::-1])
        .groupBy("team_api_id", "opponent")
        .agg(
            *(
                F.sum(decay_weight * greatest(name, lit(0))).alias(name)
                for name in ("scored", "conceded", "usually_scored", "usually_conceded")
            )
        )
    )
    strengths = _fit_strengths(matchups, prior_goals, iterations)

    test_df = dated_matches.filter(col("day") >= cutoff_date)
    for side in SIDES:
        side_strengths = strengths.toDF(
            f"{side}_team_api_id", f"{side}_attack", f"{side}_defence"
        )
        test_df = test_df.join(
            side_strengths, side_strengths.columns[0], "left"
        ).fillna(1.0, side_strengths.columns[1:])
    predictions = checkpoint(
        test_df.select(
            col("id").alias("match_id"),
            col("home_team_goal").alias("home_goals"),
            col("away_team_goal").alias("away_goals"),
            (base_rates[0] * col("home_attack") / col("away_defence")).alias(
                "home_expected"
            ),
            (base_rates[1] * col("away_attack") / col("home_defence")).alias(
                "away_expected"
            ),
        )
    )

    def mean_squared_error(
        home_pred: Column | float, away_pred: Column | float
    ) -> Column:
        return (
            avg(
                (col("home_goals") - home_pred) ** 2
                + (col("away_goals") - away_pred) ** 2
            )
            / 2
        )

    metrics = compute_metrics(
        predictions,
        matches=count("*"),
        mse=mean_squared_error(col("home_expected"), col("away_expected")),
        baseline_mse=mean_squared_error(mean_goals["home"], mean_goals["away"]),
    )
    return FitResult(predictions, metrics, {STRENGTHS_TABLE: strengths})


def _fit_strengths(
    matchups: DataFrame, prior_goals: float, iterations: int
) -> DataFrame:
    """Iteratively estimate strengths by comparing each team's goals with an average team's against the same opponents."""

    def update_strengths(rated_matchups: DataFrame) -> DataFrame:
        expected_scored = F.sum(col("usually_scored") / col("defence"))
        expected_conceded = F.sum(col("usually_conceded") * col("attack"))
        return checkpoint(
            rated_matchups.groupBy("team_api_id").agg(
                (
                    (F.sum("scored") + prior_goals) / (expected_scored + prior_goals)
                ).alias("attack"),
                (
                    (expected_conceded + prior_goals)
                    / (F.sum("conceded") + prior_goals)
                ).alias("defence"),
            )
        )

    strengths = update_strengths(
        matchups.withColumns({"attack": lit(1.0), "defence": lit(1.0)})
    )
    for _ in range(iterations - 1):
        opponent_strengths = strengths.withColumnRenamed("team_api_id", "opponent")
        strengths = update_strengths(matchups.join(opponent_strengths, "opponent"))
    return strengths
