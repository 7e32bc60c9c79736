"""Test the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from pitchworks.cli import get_query_registry
from pitchworks.football import layout, players
from pitchworks.football.queries import MATCH_EXTRACT_QUERY
from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.listening import star
from pitchworks.operators import joins, ordered, ranking, reshape
from pitchworks.plans.loads import run_sql
from pitchworks.schemas import MATCH, MATCH_CORE, PLAYER, PLAYER_ATTRIBUTES
from pitchworks.session import checkpoint, configured
from pitchworks.sources.parquet import sources
from tests.comparing import assert_rows_equal
from tests.helpers import make_dataframe, make_match, get_physical_plan

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows count as a skewed partition.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS key", "xxhash64(id) AS at"
    )


def _join_catalogue(facts, keys):
    plays = facts.selectExpr(
        "string(key) AS song", "string(key) AS artist", "key AS length", "at"
    )
    columns = ("title", "artist_name", "song_id", "artist_id")
    songs = keys.selectExpr(
        *(f"string(key + at * {i}) AS {name}" for i, name in enumerate(columns)),
        "key AS duration",
    )
    return star.join_catalogue(plays, songs)


def _run_extract_query(facts, keys):
    columns = [f"key AS {name}" for name in MATCH_CORE if name != "season"]
    tables = {
        "football_match": facts.selectExpr(*columns, "'2015' AS season", "at AS goal"),
        "league": keys.selectExpr("key AS id", "at AS name"),
        "team": keys.selectExpr("key AS team_api_id", "at AS team_long_name"),
    }
    return run_sql(facts.sparkSession, MATCH_EXTRACT_QUERY, tables)


JOINS = {
    "lookup": lambda facts, keys: joins.lookup(facts, keys, ["key"], last=F.max("at")),
    "matching": lambda facts, keys: joins.matching(facts, keys, ["key"]),
    "as_of": lambda facts, keys: ordered.as_of_join(
        facts, keys.withColumn("v", lit(1)), ["key"], "at"
    ),
    "checkpoint": lambda facts, keys: facts.join(
        checkpoint(keys.groupBy("key").count()), "key"
    ),
    "catalogue": _join_catalogue,
    "extract": _run_extract_query,
}


@pytest.mark.parametrize("join", JOINS)
def test_aqe_skew_join_applies_when_broadcast_is_disabled(spark, skewed, join):
    keys = spark.range(1000, numPartitions=4).selectExpr(
        "id % 500 AS key", "id div 500 AS at"
    )
    with configured(spark, LARGE_CLUSTER_SETTINGS):
        joined_df = JOINS[join](skewed, keys)
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit.*?Partial",
        get_physical_plan(ranking.top_k(skewed, ["key"], ["at"], 3, "n")),
        re.S,
    )


def test_sort_spreads_equal_keys_across_partitions(skewed, hot_keys):
    sorted_rows = (
        reshape.sort_with_tiebreaker(skewed, "key")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.task for row in sorted_rows if row.key == 0}) >= 3
    assert [row.key for row in sorted_rows] == sorted(row.key for row in sorted_rows)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("filter_season", "StringStartsWith(season,2015)", "shoton"),
        ("join_plays_songs", "EqualTo(page,NextSong)", "useragent"),
        ("head_to_head", "IsNotNull(league_id)", "home_player_1"),
        ("active_listeners", "EqualTo(page,NextSong)", "artist"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, folders, name, pushed, unread):
    plan = get_physical_plan(get_query_registry()[name](spark, folders["sample"]))
    assert pushed in "".join(re.findall("PushedFilters.*", plan))
    assert unread not in "".join(re.findall("ReadSchema.*", plan))
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)


def test_season_partition_pruning_and_dynamic_overwrite(spark, tmp_path):
    path = str(tmp_path / "matches")

    def write_matches(*matches):
        layout.write_by_season(
            apply_load_rules(make_dataframe(spark, MATCH, matches)), path
        )

    write_matches(
        make_match(1, 1, 2, season="2014/2015"),
        make_match(2, 1, 2),
        make_match(3, 1, 2, season=" "),
    )
    other_season_mtimes = {
        file: file.stat().st_mtime_ns
        for file in tmp_path.glob("matches/season=2014*/*")
    }
    write_matches(make_match(4, 1, 2))

    stored_df = layout.read_by_season(spark, path).select("id", "season")
    assert_rows_equal(stored_df, [(1, "2014/2015"), (3, None), (4, "2015/2016")])
    assert other_season_mtimes and other_season_mtimes == {
        file: file.stat().st_mtime_ns for file in other_season_mtimes
    }
    season_df = layout.read_by_season(spark, path, "2015/2016")
    assert re.search(r"PartitionFilters: .*= 2015/2016", get_physical_plan(season_df))
    assert_rows_equal(season_df.select("id"), [(4,)])


def test_season_partitions_have_readable_names_and_one_file_each(spark, tmp_path):
    seasons = ["Saison été", "x" * 200, "é" * 100]
    matches = make_dataframe(
        spark, MATCH, [make_match(i, 1, 2, season=seasons[i % 3]) for i in range(30)]
    )
    layout.write_by_season(apply_load_rules(matches.repartition(4)), str(tmp_path))
    partition_values = {
        row.season
        for row in spark.read.parquet(str(tmp_path)).select("season").collect()
    }
    assert {"Saison+%C3%A9t%C3%A9", "x" * 200} < partition_values and len(
        list(tmp_path.glob("*/*.parquet"))
    ) == 3
    assert [
        layout.read_by_season(spark, str(tmp_path), season).count()
        for season in seasons
    ] == [10] * 3


def test_bucketed_join_avoids_shuffle_unless_bucket_is_skewed(spark, folders):
    players_df, snapshots_df = sources(
        spark, folders["sample"], PLAYER, PLAYER_ATTRIBUTES
    )
    skewed_df = snapshots_df.withColumn(
        "player_api_id", expr("if(id % 3 = 0, 1, player_api_id)")
    )
    bucketed = {}
    for name, df in {
        "people": players_df,
        "even": snapshots_df,
        "crowded": skewed_df,
    }.items():
        layout.write_by_player(df, f"bucketed_{name}", 8)
        bucketed[name] = layout.read_by_player(spark, f"bucketed_{name}", 8)

    assert "hashpartitioning" not in get_physical_plan(
        players.get_current_profiles(bucketed["people"], bucketed["even"])
    )
    assert "hashpartitioning" in get_physical_plan(
        players.get_current_profiles(bucketed["people"], bucketed["crowded"])
    )
    assert bucketed["crowded"].count() == snapshots_df.count()
