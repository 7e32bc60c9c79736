"""Tests for nearest neighbour search with one-bit quantisation, checked against exact distances."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pitchworks.llm.cells import VoronoiCells
from pitchworks.llm.neighbours import Quantiser, build_index, search
from tests.llm.corpora import add_conflicting_columns


def embeddings(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def scattered() -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(3000, 32)) * rng.uniform(0.5, 2, (3000, 1)) + 5


def clustered() -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.normal(1e6, 10, (20, 32))[rng.integers(20, size=3000)] + rng.normal(
        size=(3000, 32)
    )


@pytest.mark.parametrize("make, most_visited", [(scattered, 1), (clustered, 0.15)])
def test_cells_within_radius_contain_all_neighbours(make, most_visited):
    vectors = make()
    cells = VoronoiCells(vectors[:1500], 60, seed=0)
    distances = np.array(
        [np.linalg.norm(vectors - query, axis=1) for query in vectors[::10]]
    )
    radii = np.sort(distances)[:, 10]
    cell_ids = cells.of(vectors)
    visited = np.array(
        [
            np.isin(cell_ids, probed_cells)
            for probed_cells in cells.within(vectors[::10], radii)
        ]
    )
    assert visited[distances <= radii[:, None]].all() and visited.mean() <= most_visited
    assert len(cells.within(vectors[:1], np.array([math.inf]))[0]) == len(cells.centres)


def test_distance_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    vectors = rng.normal(3, 2, (2000, 40))
    queries = rng.normal(3, 2, (50, 40))
    quantiser = Quantiser(40, 128, seed=1)
    centroid = vectors.mean(axis=0)
    codes, *scalars = quantiser.encode(vectors - centroid)
    estimates, errors = quantiser.estimate(queries - centroid, codes, *scalars)
    z_scores = (estimates - ((queries[:, None] - vectors) ** 2).sum(axis=2)) / errors
    assert codes.shape == (2000, 16)
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.05


@pytest.mark.parametrize(
    "make, cell_values", [(scattered, 96_000), (scattered, 8_000), (clustered, 2_000)]
)
def test_search_has_high_recall_and_exact_scores_across_tiles(spark, make, cell_values):
    vectors = make()
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, cell_values=cell_values)
    results = search(
        index, embeddings_df.filter("vec_id % 3 = 0"), block_values=20_000
    ).collect()
    distances = np.array(
        [np.linalg.norm(vectors - query, axis=1) for query in vectors[::3]]
    )
    expected = {
        (3 * i, int(vec_id))
        for i, row in enumerate(distances)
        for vec_id in row.argsort()[1:11]
    }
    assert len(results) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in results}) > 0.98 * len(
        expected
    )
    assert [row.score for row in results] == pytest.approx(
        [distances[row.query_id // 3, row.vec_id] for row in results]
    )


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    embeddings_df = embeddings(
        spark, [(i, [1.0, 2.0 + i * (1 - i % 2)]) for i in range(1, 400)]
    )
    results_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id = 3"),
        k=3,
        block_values=100,
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (3, 1, 1, 0.0),
        (3, 2, 5, 0.0),
        (3, 3, 7, 0.0),
    ]


def test_ties_between_duplicates_at_cell_centroid_are_broken_by_id(spark):
    embeddings_df = embeddings(
        spark, [(i, [0.1, 0.7 + 9 * (i % 2)]) for i in range(400)]
    )
    queries_df = embeddings(spark, [(-i, [i / 7, 0.3]) for i in range(1, 20)])
    results = search(
        build_index(embeddings_df, cell_values=400), queries_df, k=2
    ).collect()
    assert len(results) == 38 and {(row["rank"], row.vec_id) for row in results} == {
        (1, 0),
        (2, 2),
    }


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=3),
    ]
    embeddings_df = embeddings(spark, rows)
    assert sorted(
        map(tuple, search(build_index(embeddings_df), embeddings_df).collect())
    ) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    assert search(build_index(embeddings(spark, [])), embeddings_df).isEmpty()
