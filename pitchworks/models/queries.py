"""Entry points that run each model on a folder of source tables.

Each writes its evaluation and baseline metrics to the table `<name>_metrics` in the `target`
warehouse folder, which defaults to a new folder under the cluster's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitchworks.models import (
    churn,
    match_outcome,
    player_rating,
    recommendations,
    team_goals,
    team_styles,
)
from pitchworks.schemas import MATCH, PLAYER_ATTRIBUTES, STAGING_EVENTS, TEAM_ATTRIBUTES
from pitchworks.sources.parquet import sources
from pitchworks.sources.warehouse import Warehouse


def match_outcome_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cut: dt.date = match_outcome.CUT,
) -> DataFrame:
    """Predict home win, draw and away win probabilities for matches on or after `cut`."""
    inputs = sources(spark, folder, MATCH, PLAYER_ATTRIBUTES, TEAM_ATTRIBUTES)
    result = match_outcome.forecast_outcomes(*inputs, cut)
    return result.publish(Warehouse(spark, target), "match_outcome_model")


def team_goals_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cut: dt.date = team_goals.CUT,
) -> DataFrame:
    """Predict both teams' expected goals for matches on or after `cut`. Also writes `team_strengths`."""
    result = team_goals.forecast_goals(*sources(spark, folder, MATCH), cut)
    return result.publish(Warehouse(spark, target), "team_goals_model")


def player_rating_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cut: dt.date = player_rating.CUT,
) -> DataFrame:
    """Predict the overall rating from skill attributes for snapshots on or after `cut`."""
    result = player_rating.estimate_ratings(
        *sources(spark, folder, PLAYER_ATTRIBUTES), cut
    )
    return result.publish(Warehouse(spark, target), "player_rating_model")


def team_style_clusters(
    spark: SparkSession, folder: str, target: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster teams by playing style. Also writes `team_style_centres`."""
    result = team_styles.cluster_styles(
        *sources(spark, folder, TEAM_ATTRIBUTES), clusters
    )
    return result.publish(Warehouse(spark, target), "team_style_clusters")


def song_recommendations(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cut: dt.date = recommendations.CUT,
    probes: int = recommendations.NUM_PROBES,
) -> DataFrame:
    """Recommend ten unplayed tracks to each listener, training on plays before `cut`."""
    result = recommendations.recommend_tracks(
        *sources(spark, folder, STAGING_EVENTS), cut, probes=probes
    )
    return result.publish(Warehouse(spark, target), "song_recommendations")


def listener_churn_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cut: dt.date = churn.CUTOFF_DATE,
) -> DataFrame:
    """Predict each listener's probability of being inactive for the four weeks starting at `cut`."""
    result = churn.forecast_churn(*sources(spark, folder, STAGING_EVENTS), cut)
    return result.publish(Warehouse(spark, target), "listener_churn_model")
