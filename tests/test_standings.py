"""Tests for the points table against hand-computed results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from pitchworks.football.games import with_table_position
from pitchworks.football.queries import league_standings
from pitchworks.football.standings import write_points
from pitchworks.operators.reshape import create_literal_df
from pitchworks.quality.checks import DataQualityError
from pitchworks.schemas import MATCH
from tests.comparing import assert_rows_equal
from tests.helpers import make_dataframe, make_match, make_league_tables


def test_standings_handle_ties_and_postponements_and_exclude_other_seasons(
    spark, warehouse, hot_keys
):
    matches = [
        make_match(1, 1, 2, (2, 0)),
        make_match(2, 3, 4, (1, 1)),
        make_match(3, 2, 3, (0, 3), stage=2, date="2015-08-15"),
        make_match(4, 4, 1, (1, 0), stage=2, date="2015-08-29"),
        make_match(5, 1, 3, (1, 1), stage=3, date="2015-08-22"),
        make_match(6, 2, 4, (2, 1), stage=3, date="2015-08-22"),
        make_match(7, 2, 1, (9, 0), season="2014/2015", date="2015-03-01"),
    ]
    write_points(
        warehouse, make_dataframe(spark, MATCH, matches), *make_league_tables(spark)
    )

    # Ash and Dale played their stage 2 match last, so their stage 2 totals cover three matches.
    expected = [
        (1, 1, "Ash", 1, 0, 0, 2, 0, 2, 3),
        (1, 2, "Cedar", 0, 1, 0, 1, 1, 0, 1),
        (1, 2, "Dale", 0, 1, 0, 1, 1, 0, 1),
        (1, 4, "Birch", 0, 0, 1, 0, 2, -2, 0),
        (2, 1, "Cedar", 1, 1, 0, 4, 1, 3, 4),
        (2, 2, "Ash", 1, 1, 1, 3, 2, 1, 4),
        (2, 3, "Dale", 1, 1, 1, 3, 3, 0, 4),
        (2, 4, "Birch", 0, 0, 2, 0, 5, -5, 0),
        (3, 1, "Cedar", 1, 2, 0, 5, 2, 3, 5),
        (3, 2, "Ash", 1, 1, 0, 3, 1, 2, 4),
        (3, 3, "Birch", 1, 0, 2, 2, 6, -4, 3),
        (3, 4, "Dale", 0, 1, 1, 2, 3, -1, 1),
    ]
    files = sorted(warehouse.read("points").inputFiles())
    rows_in_file_order = [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert rows_in_file_order == [("North", "2015/2016", *row) for row in expected]


def test_same_name_teams_are_merged_and_both_get_home_result(spark, warehouse):
    matches_df = make_dataframe(
        spark, MATCH, [make_match(1, 1, 5, (2, 1), league_id=9)]
    )
    write_points(warehouse, matches_df, *make_league_tables(spark, (5, "Ash")))
    points_df = warehouse.read("points").select(
        "league_name", "team_name_stats", "w", "gf", "table_position"
    )
    assert_rows_equal(points_df, [(None, "Ash", 1, 2, 2), (None, "Ash", 2, 4, 1)])


def test_ranking_uses_weighted_sum_instead_of_sequential_tiebreakers(spark):
    records = [(1, "Ash", 60, 10, 30), (1, "Birch", 60, 9, 81), (1, "Cedar", 60, 9, 80)]
    standings_df = create_literal_df(
        spark, records, "league int, team string, points int, gd int, gf int"
    )
    ranked_df = with_table_position(standings_df, ["league"]).select(
        "team", "table_position"
    )
    assert_rows_equal(ranked_df, [("Ash", 2), ("Birch", 1), ("Cedar", 2)])


def test_invalid_matches_are_quarantined_with_reasons(spark, warehouse):
    matches = [
        make_match(1, 1, 2),
        make_match(2, 1, 77, (None, 1), date="TBD"),
        make_match(3, None, 2, stage=None),
    ]
    write_points(
        warehouse, make_dataframe(spark, MATCH, matches), *make_league_tables(spark)
    )
    assert warehouse.read("points").count() == 2
    assert_rows_equal(
        warehouse.read("points_set_aside").select("id", "faults"),
        [
            (2, ["no_score", "bad_date", "no_away_name"]),
            (3, ["no_stage", "no_home_name"]),
        ],
    )


def test_strict_mode_raises_and_preserves_existing_table(spark, warehouse):
    lookups = make_league_tables(spark, (2, "Alder"))

    def write_strict(*matches):
        write_points(
            warehouse, make_dataframe(spark, MATCH, matches), *lookups, strict=True
        )

    write_strict(make_match(1, 2, 1))
    with pytest.raises(DataQualityError, match="Match 2 .* ambiguous_away_team"):
        write_strict(make_match(2, 1, 2))
    with pytest.raises(DataQualityError, match="Match 3 .* no_league"):
        write_strict(make_match(3, 1, 3, league_id=None))
    assert_rows_equal(
        warehouse.read("points").select("team_name_stats"), [("Alder",), ("Ash",)]
    )


def test_standings_invariants_hold_for_all_seasons(spark, folders):
    points_df = league_standings(spark, folders["sample"], season_prefix=None)
    assert points_df.select("season").distinct().count() == 8
    assert points_df.filter(
        "cum_points != 3 * w + d OR gd != gf - ga OR table_position < 1"
    ).isEmpty()
