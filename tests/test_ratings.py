"""Test Elo and Colley ratings against brute-force results, whether or not a league fits in one task."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from pitchworks.football import ratings
from pitchworks.football.queries_sql import GAMES_CTES
from pitchworks.schemas import MATCH
from pitchworks.sources.parquet import sources
from tests.awkward import write_tables
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.helpers import make_match


@pytest.fixture(scope="module")
def leagues(folders, tmp_path_factory):
    """Add an "open" dataset with three groups reshuffled each season and two fixed, disconnected groups."""
    rng = random.Random(4)
    match_ids = itertools.count()
    matches = []
    for year in (2014, 2015):
        teams = rng.sample(range(9), 9)
        for league, group in [
            (1, teams[:3]),
            (1, teams[3:6]),
            (1, teams[6:]),
            (1, [20, 21]),
            (2, [1, 2]),
        ]:
            for home, away in itertools.permutations(group, 2):
                day = dt.date(year, 8, rng.randint(1, 4))
                score = (rng.randrange(3), rng.randrange(3))
                matches.append(
                    make_match(
                        next(match_ids),
                        home,
                        away,
                        score,
                        league_id=league,
                        season=str(year),
                        date=str(day),
                    )
                )
    return {
        **folders,
        "open": write_tables(tmp_path_factory.mktemp("open"), {MATCH.name: matches}),
    }


CASES = [("sample", 10**6), ("awkward", 10**6), ("empty", 10**6), ("open", 10)]

# In these cases, connected components do not fit in one task and some seasons span several years.
BISECTION_CASES = [("open", 4), ("awkward", 30)]


def _fetch_match_results(data_dir: str, condition: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(f"""WITH {GAMES_CTES}
                SELECT league_id, season, home_team_api_id, away_team_api_id,
                       sign(home_team_goal - away_team_goal)
                FROM played WHERE {condition} ORDER BY day, id""").fetchall()


@pytest.mark.parametrize(("tables", "group_rows"), CASES + BISECTION_CASES)
def test_elo_matches_sequential_replay(spark, leagues, tables, group_rows):
    current_ratings = defaultdict(lambda: 1500.0)
    match_counts = defaultdict(int)
    season_end_ratings = {}
    for league, season, home, away, sign in _fetch_match_results(
        leagues[tables], "day IS NOT NULL"
    ):
        expected_score = 1 / (
            1
            + 10
            ** ((current_ratings[league, away] - current_ratings[league, home]) / 400)
        )
        for team, direction in ((home, 1), (away, -1)):
            current_ratings[league, team] += (
                direction * 32 * ((sign + 1) / 2 - expected_score)
            )
            match_counts[league, season, team] += 1
            season_end_ratings[league, season, team] = current_ratings[league, team]
    ratings_df = ratings.compute_elo_ratings(
        *sources(spark, leagues[tables], MATCH), 32, group_rows
    )
    assert_rows_equal(
        ratings_df,
        [(*key, match_counts[key], value) for key, value in season_end_ratings.items()],
    )


@pytest.mark.parametrize(("tables", "group_rows"), CASES)
def test_colley_matches_dense_solver(spark, leagues, tables, group_rows):
    results = _fetch_match_results(leagues[tables], "true")
    teams = sorted({(row[0], team) for row in results for team in row[2:4]})
    match_matrix, win_matrix = np.zeros((2, len(teams), len(teams)), dtype=int)
    for league, _, home, away, sign in results:
        for team, opponent, outcome in ((home, away, sign), (away, home, -sign)):
            cell = teams.index((league, team)), teams.index((league, opponent))
            match_matrix[cell] += 1
            win_matrix[cell] += outcome > 0
    played = match_matrix.sum(axis=1)
    wins = win_matrix.sum(axis=1)
    losses = win_matrix.sum(axis=0)
    rating = np.linalg.solve(
        np.diag(2 + played) - match_matrix, 1 + (wins - losses) / 2
    )
    columns = (
        column.tolist()
        for column in (played, wins, losses, rating, match_matrix @ rating / played)
    )
    ratings_df = ratings.compute_colley_ratings(
        *sources(spark, leagues[tables], MATCH), group_rows=group_rows
    )
    assert_rows_equal(
        ratings_df, [(*team, *values) for team, *values in zip(teams, *columns)]
    )
