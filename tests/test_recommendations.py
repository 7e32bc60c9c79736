"""Test that top-k search for unplayed tracks is exact within the probed cells and emits few candidate pairs."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from pitchworks.models.recommendations import recommend_tracks
from pitchworks.operators.neighbours import top_dot_products
from pitchworks.operators.reshape import create_literal_df
from pitchworks.schemas import STAGING_EVENTS
from tests.comparing import assert_rows_equal
from tests.helpers import make_dataframe, play


@pytest.mark.parametrize("tile_points", [7, 1000])
def test_top_dot_products_match_brute_force_with_ties_and_exclusions(
    spark, tile_points
):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (60, 3)).astype(float).tolist()
    # Cell 2 has fewer than k candidates, cell 3 has no queries and cell 4 has no candidates.
    cells = [2, 2, 3, *(i % 2 for i in range(57))]
    candidates = list(zip(range(60), vectors, cells))
    queries, expected = [], []
    for point, vector in enumerate(vectors[:30]):
        probed_cells, excluded = [(0, 1), (1, 2), (2, 4)][point % 3], rng.choice(
            60, 2 * point, replace=False
        ).tolist()
        queries += [(point, vector, cell, excluded) for cell in probed_cells]
        scored = [
            (-np.dot(vector, other), i)
            for i, other, cell in candidates
            if cell in probed_cells and i not in excluded
        ]
        expected += [
            (point, rank, i, 0 - float(neg_score))
            for rank, (neg_score, i) in enumerate(sorted(scored)[:4], 1)
        ]

    ddl = "point bigint, vector array<float>, cell int"
    input_dfs = create_literal_df(
        spark, queries, f"{ddl}, barred array<bigint>"
    ), create_literal_df(spark, candidates, ddl)
    assert_rows_equal(top_dot_products(*input_dfs, 4, tile_points), expected)


def test_als_scores_only_top_and_popular_candidates_per_listener(spark):
    plays = [
        play(user, song=f"Song {5 * user + i}") for user in range(12) for i in range(8)
    ]
    with mock.patch.object(
        ALSModel, "transform", autospec=True, side_effect=ALSModel.transform
    ) as transform_spy:
        recs_df = recommend_tracks(
            make_dataframe(spark, STAGING_EVENTS, plays), count=3
        ).rows
    assert recs_df.count() == 12 * 3
    assert transform_spy.call_args.args[1].count() <= 12 * 2 * 3
