"""Test models against baselines on held-out data, for data leakage, and on edge-case input."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from pitchworks.football.queries import similar_players
from pitchworks.football.queries_sql import GAMES_CTES
from pitchworks.functions.dates import parse_day, day_start_millis
from pitchworks.functions.expected_sql import parse_day_sql, has_text
from pitchworks.models import (
    churn,
    match_outcome,
    queries,
    recommendations,
    team_goals,
    team_styles,
)
from pitchworks.schemas import (
    MATCH,
    PLAYER_ATTRIBUTES,
    SKILLS,
    STAGING_EVENTS,
    TEAM_ATTRIBUTES,
)
from pitchworks.session import run_concurrently
from pitchworks.sources.parquet import sources
from tests.comparing import assert_rows_equal, connect_duckdb

MODELS = """
    match_outcome_model team_goals_model player_rating_model team_style_clusters song_recommendations
    listener_churn_model
""".split()


@pytest.fixture
def fit(spark, folders, warehouse):
    """Return a function that fits a model on the sample data and returns its output and stored metrics."""

    def run_model(name):
        result_pdf = getattr(queries, name)(
            spark, folders["sample"], warehouse.path
        ).toPandas()
        return result_pdf, dict(warehouse.read(f"{name}_metrics").collect())

    return run_model


@pytest.fixture
def sql(folders):
    with connect_duckdb(folders["sample"]) as connection:
        yield lambda query: connection.execute(query).fetchall()


def _get_latest_complete_vectors(
    sql, table: str, key: str, columns: list[str]
) -> dict[int, np.ndarray]:
    rows = sql(
        f"""SELECT * FROM (SELECT {key}, {parse_day_sql("date")} AS day, id, {", ".join(columns)} FROM {table})
            WHERE COLUMNS(*) IS NOT NULL ORDER BY day, id"""
    )
    return {row[0]: np.array(row[3:]) for row in rows}


def test_outcome_model_beats_class_prior_baseline_without_leakage(
    spark, folders, fit, sql
):
    predictions, metrics = fit("match_outcome_model")
    home_games = f"WITH {GAMES_CTES} SELECT translate(outcome, 'WL', 'HA'), id FROM games WHERE side = 'home'"
    train_counts = Counter(
        outcome for outcome, _ in sql(f"{home_games} AND day < '2015-07-01'")
    )
    assert_rows_equal(
        list(zip(predictions.outcome, predictions.match_id)),
        sql(f"{home_games} AND day >= '2015-07-01'"),
    )
    probabilities = predictions[["p_home", "p_draw", "p_away"]].to_numpy()
    assert (probabilities > 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    loss = -np.log(
        probabilities[predictions.index, predictions.outcome.map("HDA".index)]
    ).mean()
    baseline_loss = -np.log(
        predictions.outcome.map(train_counts) / train_counts.total()
    ).mean()
    assert (metrics["log_loss"], metrics["baseline_log_loss"]) == pytest.approx(
        (loss, baseline_loss)
    )
    assert loss < baseline_loss

    [(last_day,)] = sql(
        f"WITH {GAMES_CTES} SELECT max(day) FROM played WHERE day < '2015-10-01'"
    )
    matches, players, teams = sources(
        spark, folders["sample"], MATCH, PLAYER_ATTRIBUTES, TEAM_ATTRIBUTES
    )
    perturbed_goals = when(parse_day("date") >= last_day, 9).otherwise(0) + col(
        "away_team_goal"
    )
    perturbed = match_outcome.forecast_outcomes(
        matches.withColumn("away_team_goal", perturbed_goals),
        *(
            snapshots.where(parse_day("date") < last_day)
            for snapshots in (players, teams)
        ),
    )
    early_ids = [
        row[1]
        for row in sql(f"{home_games} AND day BETWEEN '2015-07-01' AND '{last_day}'")
    ]
    before, after = (
        pdf.set_index("match_id").p_home[early_ids]
        for pdf in (predictions, perturbed.rows.toPandas())
    )
    assert np.allclose(before, after, atol=1e-6)


def test_goals_model_beats_training_mean_baseline(fit, sql, warehouse):
    predictions, metrics = fit("team_goals_model")
    [train_means] = sql(
        f"WITH {GAMES_CTES} SELECT avg(home_team_goal), avg(away_team_goal) FROM played WHERE day < '2015-07-01'"
    )
    goals = predictions[["home_goals", "away_goals"]].to_numpy()
    forecasts = predictions[["home_expected", "away_expected"]].to_numpy()
    mse = np.square(goals - forecasts).mean()
    baseline_mse = np.square(goals - train_means).mean()
    assert (metrics["mse"], metrics["baseline_mse"]) == pytest.approx(
        (mse, baseline_mse)
    )
    assert mse < baseline_mse and (forecasts > 0).all()
    assert warehouse.read(team_goals.STRENGTHS_TABLE).columns == [
        "team_api_id",
        "attack",
        "defence",
    ]


def test_rating_model_halves_baseline_rmse(fit):
    predictions, metrics = fit("player_rating_model")
    rmse = np.sqrt(
        np.square(predictions.overall_rating - predictions.predicted_rating).mean()
    )
    assert metrics["rmse"] == pytest.approx(rmse) and predictions.id.is_unique
    assert (
        rmse
        < 0.5 * predictions.overall_rating.std(ddof=0)
        <= 0.5 * metrics["baseline_rmse"]
    )


def test_teams_are_assigned_to_nearest_centroid(fit, sql, warehouse):
    assignments, _ = fit("team_style_clusters")
    team_vectors = _get_latest_complete_vectors(
        sql, "team_attributes", "team_api_id", team_styles.STYLE_SCORES
    )
    assert sorted(assignments.team_api_id) == sorted(team_vectors)
    profiles = np.array([team_vectors[team] for team in assignments.team_api_id])
    centroids = np.array(
        [row[1:] for row in sorted(warehouse.read(team_styles.CENTRES_TABLE).collect())]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == assignments.cluster).all() and np.allclose(
        distances.min(axis=1), assignments.distance
    )
    assert (
        np.square(assignments.distance).sum()
        < 0.6 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_recommendations_exclude_played_tracks_and_beat_popularity_baseline(fit, sql):
    recs, metrics = fit("song_recommendations")
    train_tracks = defaultdict(set)
    test_tracks = defaultdict(set)
    for user, ts, *track in sql(
        f"""SELECT userid, ts, artist, song FROM staging_events WHERE page = 'NextSong'
            AND userid + ts IS NOT NULL AND {has_text("artist")} AND {has_text("song")}"""
    ):
        (train_tracks if ts < day_start_millis(recommendations.CUT) else test_tracks)[
            user
        ].add(tuple(track))
    listener_counts = Counter(
        track for tracks in train_tracks.values() for track in tracks
    )
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )

    hits = baseline_hits = 0
    assert set(recs.userid) == set(train_tracks)
    for user, user_recs in recs.sort_values("rec_rank").groupby("userid"):
        tracks = set(zip(user_recs.artist, user_recs.song))
        assert (
            list(user_recs.rec_rank) == list(range(1, 11))
            and user_recs.score.is_monotonic_decreasing
        )
        assert len(tracks & (listener_counts.keys() - train_tracks[user])) == 10
        hits += len(tracks & test_tracks[user])
        baseline_hits += len(
            test_tracks[user].intersection(
                [track for track in popular_tracks if track not in train_tracks[user]][
                    :10
                ]
            )
        )
    assert (metrics["hits"], metrics["baseline_hits"]) == (
        hits,
        baseline_hits,
    ) and hits > baseline_hits


def test_churn_model_meets_auc_threshold_without_leakage(spark, folders, fit, sql):
    predictions, metrics = fit("listener_churn_model")
    start = day_start_millis(churn.CUTOFF_DATE)
    end = day_start_millis(churn.CUTOFF_DATE + dt.timedelta(28))
    labels_sql = f"""SELECT userid, count(*) FILTER (ts >= {start} AND ts < {end}) = 0
                 FROM staging_events WHERE userid IS NOT NULL GROUP BY 1 HAVING min(ts) < {start}"""
    assert_rows_equal(
        list(zip(predictions.userid, predictions.churned)), sql(labels_sql)
    )
    score_diffs = (
        predictions.p_churn[predictions.churned].to_numpy()[:, None]
        - predictions.p_churn[~predictions.churned].to_numpy()
    )
    auc = (np.sign(score_diffs).mean() + 1) / 2
    assert auc >= 0.7 and metrics["area_under_roc"] == pytest.approx(auc)

    [events] = sources(spark, folders["sample"], STAGING_EVENTS)
    pre_cutoff_scores = dict(
        churn.forecast_churn(events.where(col("ts") < start))
        .rows.drop("churned")
        .collect()
    )
    assert np.allclose(
        predictions.userid.map(pre_cutoff_scores), predictions.p_churn, atol=1e-6
    )


def test_churn_model_runs_after_session_uses_observation(spark, fit):
    spark.range(1).observe(Observation(), count("*")).collect()
    predictions, metrics = fit("listener_churn_model")
    assert predictions.p_churn.between(0, 1).all() and metrics["area_under_roc"] >= 0.7


def test_similar_players_approximate_exact_nearest_neighbours(spark, folders, sql):
    profiles = _get_latest_complete_vectors(
        sql, "player_attributes", "player_api_id", SKILLS
    )
    rows = similar_players(spark, folders["sample"]).collect()
    assert Counter(row.player_api_id for row in rows) == dict.fromkeys(profiles, 5)
    distances = [
        np.linalg.norm(profiles[row.player_api_id] - profiles[row.neighbour_id])
        for row in rows
    ]
    assert [row.distance for row in rows] == pytest.approx(distances)
    vectors = np.array(list(profiles.values()))
    assert sum(distances) <= 1.1 * sum(
        np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6].sum()
        for vector in vectors
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_predictions_are_finite_on_edge_case_input(spark, folders, tables):
    def run_model(name):
        return (
            getattr(queries, name)(spark, folders[tables])
            .drop("overall_rating", "player_api_id")
            .toPandas()
        )

    for predictions in run_concurrently(
        spark, [partial(run_model, name) for name in MODELS]
    ):
        assert predictions.empty == (tables == "empty")
        assert np.isfinite(predictions.select_dtypes("number")).all(axis=None)


def test_models_predict_with_empty_training_set(spark, folders):
    def run_model(name):
        return getattr(queries, name)(
            spark, folders["awkward"], cut=dt.date(2000, 1, 1)
        ).toPandas()

    for predictions in run_concurrently(
        spark, [partial(run_model, name) for name in MODELS[:3]]
    ):
        assert len(predictions) > 100 and (predictions.iloc[:, -1] > 0).all()
