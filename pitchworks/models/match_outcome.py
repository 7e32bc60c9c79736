"""Match outcome prediction (home win, draw or away win) from features available before kick-off."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    first,
    least,
    lit,
    log,
    signum,
    struct,
    unix_date,
    zeroifnull,
)

from pitchworks.football.form import with_tactics_as_of
from pitchworks.football.games import get_dated_matches, games
from pitchworks.football.lineups import lineup_strength
from pitchworks.models.common import FitResult, to_feature_vector, compute_metrics
from pitchworks.schemas import SLOTS
from pitchworks.session import checkpoint

CUT = dt.date(2015, 7, 1)
OUTCOME_COLUMNS = {"H": "p_home", "D": "p_draw", "A": "p_away"}

_TACTIC_COLUMNS = ("chancecreationshooting", "defencepressure")
_FORM_WINDOW_DAYS = 730
# Smoothing prior: this many pseudo-draws shrink the form of a team with few matches towards 0.
_PRIOR_MATCHES = 10
# Weight of the base rate blended into each prediction, which keeps every probability above 0.
_BASE_RATE_WEIGHT = 0.05


def forecast_outcomes(
    matches: DataFrame,
    player_snapshots: DataFrame,
    team_snapshots: DataFrame,
    cutoff_date: dt.date = CUT,
) -> FitResult:
    """Train a multinomial logistic regression on matches before `cutoff_date` and predict the rest.

    The features are the home-minus-away differences in recent goal difference, line-up rating and tactics.
    """
    examples = checkpoint(
        _build_match_features(matches, player_snapshots, team_snapshots)
    )
    train_df = examples.filter(col("day") < cutoff_date)
    test_df = examples.filter(col("day") >= cutoff_date)
    counts_by_label = dict(train_df.groupBy("label").count().collect())
    counts = [counts_by_label.get(label, 0) for label in range(len(OUTCOME_COLUMNS))]
    base_rates = [(count + 1) / (sum(counts) + len(counts)) for count in counts]

    model_probs = lit(base_rates)
    if all(counts):
        regression = LogisticRegression(
            family="multinomial",
            regParam=0.01,
            elasticNetParam=0.5,
            maxIter=30,
            tol=1e-5,
        )
        test_df = regression.fit(train_df).transform(test_df)
        model_probs = vector_to_array(col("probability"))
    blended_probs = array(
        *(
            model_probs[label] * (1 - _BASE_RATE_WEIGHT) + rate * _BASE_RATE_WEIGHT
            for label, rate in enumerate(base_rates)
        )
    )
    predictions = checkpoint(
        test_df.select("match_id", "label", blended_probs.alias("chances"))
    )

    label = col("label")
    baseline_probs = lit([count / max(sum(counts), 1) for count in counts])
    metrics = compute_metrics(
        predictions,
        matches=F.count("*"),
        log_loss=avg(-log(col("chances")[label])),
        baseline_log_loss=avg(coalesce(-log(baseline_probs[label]), lit(float("inf")))),
    )
    output_df = predictions.select(
        "match_id",
        lit(list(OUTCOME_COLUMNS))[label].alias("outcome"),
        *(
            col("chances")[i].alias(name)
            for i, name in enumerate(OUTCOME_COLUMNS.values())
        ),
    )
    return FitResult(output_df, metrics)


def _build_match_features(
    matches: DataFrame, player_snapshots: DataFrame, team_snapshots: DataFrame
) -> DataFrame:
    """Return one row per played match with its `day`, `label` and `features`."""
    team_matches = checkpoint(
        games(get_dated_matches(matches)).select(
            col("id").alias("match_id"),
            "side",
            "team_api_id",
            "day",
            (col("scored").cast("long") - col("conceded")).alias("margin"),
        )
    )
    # Join as of the previous day to avoid leakage: a match-day snapshot may have been taken after the match.
    pre_match_form = _compute_recent_form(team_matches).withColumn(
        "day", date_sub("day", 1)
    )
    team_features = with_tactics_as_of(
        pre_match_form, team_snapshots, *_TACTIC_COLUMNS
    ).withColumn("day", date_add("day", 1))
    lineup_ratings = lineup_strength(matches, player_snapshots, days_before=1).drop(
        "team_api_id"
    )
    side_stats = struct("margin", "form", "mean_rating", "rated", *_TACTIC_COLUMNS)
    pivoted_df = (
        team_matches.join(team_features, ["team_api_id", "day"])
        .join(lineup_ratings, ["match_id", "side"], "left")
        .groupBy("match_id", "day")
        .pivot("side", ["home", "away"])
        .agg(first(side_stats, ignorenulls=True))
    )

    def home_away_diff(name: str) -> Column:
        return zeroifnull(col(f"home.{name}") - col(f"away.{name}"))

    coverage = zeroifnull(least("home.rated", "away.rated")) / len(SLOTS)
    return pivoted_df.select(
        "match_id",
        "day",
        (1 - signum("home.margin")).cast("int").alias("label"),
        to_feature_vector(
            [
                home_away_diff("form"),
                home_away_diff("mean_rating") * coverage,
                *map(home_away_diff, _TACTIC_COLUMNS),
            ]
        ),
    )


def _compute_recent_form(team_matches: DataFrame) -> DataFrame:
    """Compute each team's smoothed mean goal difference over a trailing window that excludes the match day."""
    trailing_window = (
        Window.partitionBy("team_api_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-_FORM_WINDOW_DAYS, -1)
    )
    daily_totals = team_matches.groupBy("team_api_id", "day").agg(
        F.sum("margin").alias("margin"), F.count("*").alias("played")
    )
    form = F.sum("margin").over(trailing_window) / (
        F.sum("played").over(trailing_window) + _PRIOR_MATCHES
    )
    return daily_totals.select("team_api_id", "day", zeroifnull(form).alias("form"))
