"""Test the generic operators against brute-force results, with both hot and non-hot keys."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id

from pitchworks.operators import graph, joins, ordered, ranking, reshape
from pitchworks.operators.cooccurrence import top_cooccurring_items
from pitchworks.operators.neighbours import nearest_neighbours
from pitchworks.operators.reshape import create_literal_df
from pitchworks.operators.skew import split_hot_keys, repartition_if_few_splits
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def series():
    """Return sorted (key, time, value) tuples. Key 0 has most of the rows and key 3 has only one."""
    rng = random.Random(5)
    rows_per_key = {0: 150, 1: 30, 2: 3, 3: 1}
    return [
        (key, time, 1 if 40 < time < 200 else rng.randrange(3))
        for key, size in rows_per_key.items()
        for time in sorted(rng.sample(range(300), size))
    ]


@pytest.fixture
def rows(spark, series):
    return create_literal_df(spark, series, "key int, time int, value int").repartition(
        3
    )


def _group_by_key(series):
    return [list(group) for _, group in itertools.groupby(series, lambda row: row[0])]


@pytest.mark.usefixtures("hot_keys")
class TestOrdered:
    def test_only_high_frequency_keys_are_hot(self, rows):
        regular_df, hot_df = split_hot_keys(rows, ["key"])
        assert_rows_equal(regular_df.groupBy("key").count(), [(2, 3), (3, 1)])
        assert_rows_equal(hot_df.groupBy("key").count(), [(0, 150), (1, 30)])

    def test_running_totals(self, rows, series):
        expected = [
            (*row, total)
            for group in _group_by_key(series)
            for row, total in zip(group, itertools.accumulate(row[2] for row in group))
        ]
        assert_rows_equal(
            ordered.running_totals(rows, ["key"], ["time"], {"total": "value"}),
            expected,
        )

    def test_duplicates_spanning_slices_get_unique_row_numbers(self, spark):
        duplicates_df = spark.range(200, numPartitions=7).select(lit(1).alias("same"))
        numbered_df = ordered.with_row_number(duplicates_df, [], ["same"], "n")
        assert_rows_equal(numbered_df, [(1, n) for n in range(1, 201)])

    @pytest.mark.parametrize("count", [1, 60])
    def test_preceding_values_cross_slice_boundaries(self, rows, series, count):
        expected = [
            (*row, [prev_row[1] for prev_row in group[max(0, i - count) : i]])
            for group in _group_by_key(series)
            for i, row in enumerate(group)
        ]
        assert_rows_equal(
            ordered.with_preceding_values(
                rows, ["key"], ["time"], col("time"), count, "seen"
            ),
            expected,
        )

    def test_runs_can_span_entire_slices(self, rows, series):
        expected = []
        for group in _group_by_key(series):
            runs = [
                list(run) for _, run in itertools.groupby(group, lambda row: row[2])
            ]
            for i, run in enumerate(runs):
                (key, first_at, state), last_at = run[0], run[-1][1]
                previous_state = runs[i - 1][0][2] if i else None
                next_at = runs[i + 1][0][1] if i + 1 < len(runs) else None
                expected.append(
                    (
                        key,
                        i + 1,
                        state,
                        len(run),
                        previous_state,
                        first_at,
                        last_at,
                        next_at,
                    )
                )
        columns = (
            "key run_no value length previous_state first_at last_at next_at".split()
        )
        assert_rows_equal(
            ordered.runs(rows, ["key"], ["time"], "value").select(columns), expected
        )

    def test_as_of_join_matches_latest_row_at_or_before_timestamp(
        self, spark, rows, series
    ):
        probes = [
            (key, time)
            for key in (0, 1, 2, 3, 9, None)
            for time in (*range(-1, 305, 3), 50, None)
        ]

        def get_value_as_of(key, time):
            history = [
                row[2]
                for row in series
                if row[0] == key and time is not None and row[1] <= time
            ]
            return history[-1] if history else None

        joined_df = ordered.as_of_join(
            create_literal_df(spark, probes, "key int, time int"), rows, ["key"], "time"
        )
        assert_rows_equal(
            joined_df, [(*probe, get_value_as_of(*probe)) for probe in probes]
        )

    def test_competition_rank_leaves_gaps_after_ties(self, rows, series):
        def score(row):
            return row[1] % 11 - 5

        expected = [
            (*row, 1 + sum(score(other) > score(row) for other in group))
            for group in _group_by_key(series)
            for row in group
        ]
        assert_rows_equal(
            ranking.competition_rank(rows, ["key"], col("time") % 11 - 5, "rank"),
            expected,
        )


def test_single_row_group_is_repartitioned_without_data_loss(spark, tmp_path):
    pq.write_table(pa.table({"n": range(30_000)}), tmp_path / "one.parquet")
    result = (
        repartition_if_few_splits(spark.read.parquet(str(tmp_path)))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.n for row in result) == list(range(30_000))
    assert (
        max(Counter(row.task for row in result).values())
        <= 60_000 / spark.sparkContext.defaultParallelism
    )


def test_get_latest_records_keeps_whole_row_and_sorts_nulls_first(spark):
    df = create_literal_df(
        spark,
        [(1, None, "old", 2), (1, 0, None, 3)],
        "key int, at int, note string, n int",
    )
    assert_rows_equal(
        reshape.get_latest_records(df, ["key"], ["at"], {"n": "n"}), [(1, 0, None, 5)]
    )


def test_repeat_rows_handles_counts_exceeding_one_array(spark):
    repeated_df = reshape.repeat_rows(
        create_literal_df(spark, [(1,), (20_001,)], "times bigint"), "times", "n"
    )
    counts_df = repeated_df.groupBy("times").agg(
        F.count("*"), count_distinct("n"), F.max("n")
    )
    assert_rows_equal(counts_df, [(1,) * 4, (20_001,) * 4])


def test_joins_do_not_fan_out_or_match_null_keys(spark):
    df = create_literal_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    lookup_df = create_literal_df(
        spark, [(1, "b"), (1, "a"), (None, "z")], "key int, name string"
    )
    enriched_df = joins.lookup(df, lookup_df, ["key"], name=F.min("name"))
    assert_rows_equal(enriched_df, [(1, "a"), (1, "a"), (2, None), (None, None)])
    assert_rows_equal(joins.matching(df, lookup_df, ["key"]), [(1,), (1,)])
    assert_rows_equal(joins.anti_join(df, lookup_df, ["key"]), [(2,), (None,)])


def test_connected_components_handles_long_shuffled_chain(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(990, 1010)]
    edges = create_literal_df(
        spark, [*itertools.pairwise(chain), *star, (5, None)], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 990) for node in range(991, 1010)
    ]
    assert_rows_equal(graph.connected_components(edges), expected)


@pytest.mark.parametrize(
    ("tile_items", "min_shared"), [(1000, 2), (12, 2), (12, 1), (2, 3)]
)
def test_cooccurrence_is_exact_with_oversized_and_tiled_baskets(
    spark, monkeypatch, tile_items, min_shared
):
    monkeypatch.setattr("pitchworks.operators.cooccurrence._BLOCK_MASKS", 20)
    rng = random.Random(3)
    sizes = [45, 40, 30, *(rng.randint(1, 7) for _ in range(110))]
    baskets = [rng.sample(range(50 if size > 7 else 30), size) for size in sizes]
    item_counts = Counter(itertools.chain(*baskets))
    candidates_by_item = defaultdict(list)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    for (item, other), count in pair_counts.items():
        if count >= min_shared:
            candidates_by_item[item].append((-count, other))
    expected = [
        (
            item,
            rank,
            other,
            -neg_count,
            -neg_count / (item_counts[item] + item_counts[other] + neg_count),
        )
        for item, candidates in candidates_by_item.items()
        for rank, (neg_count, other) in enumerate(sorted(candidates)[:3], start=1)
    ]
    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    df = create_literal_df(spark, basket_items, "basket int, item int")
    assert_rows_equal(top_cooccurring_items(df, min_shared, 3, tile_items), expected)


def _collect_neighbours(spark, vectors, **options):
    points = create_literal_df(
        spark, enumerate(vectors), "point bigint, vector array<int>"
    )
    return nearest_neighbours(points, 5, **options).collect()


def test_nearest_neighbours_approximate_exact_search_with_tiled_cells(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(4000, 3)) @ rng.normal(size=(3, 12)) * 9
        + rng.normal(size=(4000, 12)) * 4
    )
    vectors = vectors.astype(int)
    vectors[:1300] = vectors[0]
    result = _collect_neighbours(spark, vectors.tolist(), tile_points=150)

    assert Counter(row.point for row in result) == dict.fromkeys(range(4000), 5)
    assert len(
        {(row.point, row.neighbour) for row in result if row.point != row.neighbour}
    ) == len(result)
    distances = [
        np.linalg.norm(vectors[row.point] - vectors[row.neighbour]) for row in result
    ]
    assert [row.distance for row in result] == pytest.approx(distances)
    exact_total = sum(
        np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6].sum()
        for vector in vectors
    )
    assert sum(distances) <= 1.02 * exact_total


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([[1]], []), ([[1], [4]], [(0, 1, 1, 3.0), (1, 1, 0, 3.0)])],
)
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(
    spark, vectors, expected
):
    assert_rows_equal(_collect_neighbours(spark, vectors), expected)
