"""Cluster teams into playing styles by their latest tactics scores."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, avg, col, count, expr, lit, var_pop

from pitchworks.football.games import filter_valid_dates
from pitchworks.functions.columns import record
from pitchworks.models.common import SEED, FitResult, to_feature_vector, compute_metrics
from pitchworks.operators.reshape import get_latest_records, create_literal_df
from pitchworks.schemas import TACTICS
from pitchworks.session import checkpoint, run_concurrently

CENTRES_TABLE = "team_style_centres"

# Dribbling is excluded because it is missing from older snapshots.
STYLE_SCORES = [
    phase + score
    for phase, (scores, _) in TACTICS.items()
    for score in scores
    if score != "dribbling"
]


def cluster_styles(
    snapshots: DataFrame, clusters: int = 4, restarts: int = 3
) -> FitResult:
    """Assign each team to the nearest of at most `clusters` styles, using the best of `restarts` k-means runs."""
    valid_snapshots = filter_valid_dates(
        snapshots.dropna(subset=["team_api_id", *STYLE_SCORES])
    )
    profiles = checkpoint(
        get_latest_records(
            valid_snapshots.select("team_api_id", "day", "id", *STYLE_SCORES),
            ["team_api_id"],
            ["day", "id"],
        )
    )
    centres = sorted(_fit_centres(profiles, clusters, restarts))
    candidates = [
        record(distance=_distance_to(centre), cluster=lit(cluster_id))
        for cluster_id, centre in enumerate(centres)
    ]
    nearest = array_min(
        array(*candidates).cast("array<struct<distance: double, cluster: int>>")
    )
    assigned_df = profiles.withColumn("nearest", nearest)
    metrics = compute_metrics(
        assigned_df,
        teams=count("*"),
        mean_squared_distance=avg(col("nearest.distance") ** 2),
        baseline_mean_squared_distance=sum(map(var_pop, STYLE_SCORES)),
    )
    centres_df = create_literal_df(
        snapshots.sparkSession,
        [(cluster_id, *centre) for cluster_id, centre in enumerate(centres)],
        ", ".join(["cluster int", *(f"{score} double" for score in STYLE_SCORES)]),
    )
    result_df = assigned_df.select(
        "team_api_id",
        col("day").alias("snapshot_day"),
        "nearest.cluster",
        "nearest.distance",
    )
    return FitResult(result_df, metrics, {CENTRES_TABLE: centres_df})


def _fit_centres(
    profiles: DataFrame, clusters: int, restarts: int
) -> list[list[float]]:
    if profiles.isEmpty():
        return []
    if clusters == 1:
        return [list(profiles.agg(*map(avg, STYLE_SCORES)).first())]
    features_df = profiles.select(to_feature_vector(STYLE_SCORES))
    estimators = [
        KMeans(k=clusters, maxIter=100, tol=1e-9, seed=SEED + run)
        for run in range(restarts)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _distance_to(centre: list[float]) -> Column:
    squared_diffs = (
        f"pow({score} - {coord!r}D, 2)"
        for score, coord in zip(STYLE_SCORES, centre, strict=True)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")
