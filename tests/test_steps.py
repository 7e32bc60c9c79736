"""Tests for individual steps and custom SQL loads against hand-computed results, including row order."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchworks import cli
from pitchworks.football import queries, steps
from pitchworks.plans import loads
from pitchworks.plans.queries import compact_event_log
from pitchworks.plans.steps import coerce_types
from pitchworks.quality.checks import DataQualityError
from pitchworks.quality.queries import check_points_table
from pitchworks.schemas import USERS
from pitchworks.sources.warehouse import Table
from tests.awkward import write_tables
from tests.comparing import assert_rows_equal
from tests.helpers import make_match, make_feed_message, get_physical_plan, play


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    matches = [
        make_match(1, 2, 1, (0, 1), stage=2, date="2015-08-22"),
        make_match(2, 1, 2, season=" ", date="TBD"),
        make_match(3, 3, 1, (0, 2), date="2015-08-15"),
        make_match(4, 2, 3, (1, 1), stage=3, date="2015-08-01"),
    ]
    team_names = [(1, "Ash"), (2, "Birch"), (2, "Brook"), (3, "Cedar")]
    tables = {
        "football_match": matches,
        "team": [
            {"id": row_id, "team_api_id": team_id, "team_long_name": name}
            for row_id, (team_id, name) in enumerate(team_names)
        ],
        "player": [{"id": 1, "height": float("nan")}],
        "match_feed": [
            make_feed_message(1, 0, make_match(3, 3, 1, (5, 0))),
            make_feed_message(2, 1, make_match(3, 3, 1, (None, None))),
        ],
        "staging_events": [play(), play(log_date=dt.date(2018, 12, 1))],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize(
    "step",
    "first_token parse_date lookup_league lookup_home_team lookup_away_team project_columns rename_columns".split(),
)
def test_step_retains_match_with_blank_season(spark, folder, step):
    assert getattr(steps, step)(spark, folder).count() == 4


def test_counted_and_quarantined_matches_reconcile_with_input(spark, folder):
    counts_df = check_points_table(spark, folder).select(
        "season", "counted_matches", "set_aside_matches"
    )
    assert_rows_equal(counts_df, [("2015/2016", 3, 0), (None, 0, 1)])


def test_strict_steps_raise_on_invalid_data(spark, folder):
    for step, reason in (
        (steps.parse_date, "bad_date"),
        (steps.lookup_away_team, "ambiguous_away_team"),
    ):
        with pytest.raises(DataQualityError, match=f"Match 2 .* {reason}"):
            step(spark, folder, strict=True)
    with pytest.raises(Exception, match="Column height takes decimal"):
        coerce_types(spark, folder).collect()


def test_matches_and_team_rows_are_sorted(spark, folder):
    assert [row.id for row in steps.sort_matches(spark, folder).collect()] == [
        4,
        3,
        1,
        2,
    ]
    team_rows = [
        (row.id, row.side) for row in steps.sort_team_rows(spark, folder).collect()
    ]
    assert team_rows == [(4, 0), (4, 1), (3, 0), (3, 1), (1, 0), (1, 1)]


def test_standings_are_sorted_across_partitions(spark, folders, hot_keys):
    rows = steps.sort_standings(spark, folders["awkward"]).collect()
    sort_keys = [
        (row.league_id, row.season.encode(), row.stage, row.table_position)
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_match_extract_writes_in_date_order_and_pushes_down_season_filter(
    spark, folder, monkeypatch
):
    plans, original_replace = [], Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda *args: (
            plans.append(get_physical_plan(args[1])),
            original_replace(*args),
        ),
    )
    files = sorted(queries.match_extract(spark, folder).inputFiles())
    assert [
        match_id
        for file in files
        for match_id in pq.read_table(Path.from_uri(file))["id"].to_pylist()
    ] == [4, 3, 1]
    assert "StringStartsWith(season,2015)" in plans[0]


def test_match_extract_accepts_custom_query_table_columns_and_write_mode(
    spark, folder, warehouse
):
    overrides = {
        "query": "SELECT count(*) FROM football_match",
        "table": "sizes",
        "columns": ["matches"],
    }
    for reload in (False, True, False):
        queries.match_extract(
            spark, folder, warehouse.path, None, reload=reload, **overrides
        )
    assert_rows_equal(warehouse.read("sizes").select("matches"), [(4,), (4,)])


def test_insert_rejects_or_quarantines_constraint_violations(spark, warehouse):
    query = "SELECT * FROM VALUES ('free', 1), ('paid', NULL), (repeat('é', 129), 2)"
    warehouse.create([USERS])
    cli.main(
        [
            "insert",
            "users",
            query,
            "--target",
            warehouse.path,
            "--columns",
            "level",
            "userid",
        ]
    )
    with pytest.raises(
        loads.ConstraintViolationError,
        match="2 of 3 .* userid is required; level holds at most 256 bytes",
    ):
        loads.insert_query(
            warehouse,
            USERS,
            query,
            warehouse.read_all([USERS]),
            ["level", "userid"],
            reload=True,
        )
    assert_rows_equal(warehouse.read("users"), [(1, None, None, None, "free")])
    assert warehouse.read("users_set_aside").count() == 2


def test_dashboard_backfill_overwrites_only_requested_date_partition(
    spark, folder, warehouse
):
    first_date = dt.date(2016, 8, 1)
    second_date = dt.date(2016, 8, 2)
    queries.dashboard_backfill(spark, folder, warehouse.path)
    original_dirs = warehouse.table("league_dashboard").folders()
    dashboard_df = queries.dashboard_backfill(
        spark, folder, warehouse.path, morning=first_date
    ).drop("league_id", "season")
    assert_rows_equal(
        dashboard_df, [(first_date, 3, 8, 3, 4), (second_date, 2, 3, 1, 3)]
    )
    assert [
        path in warehouse.table("league_dashboard").folders() for path in original_dirs
    ] == [False, True]


def test_simulated_title_chances_approximate_exact_probabilities(spark, folder):
    # Ash has beaten Cedar. Birch has yet to play both, giving nine equally likely outcomes.
    expected = [
        (1, 3, 13 / 3, 35 / 54, 1 / 27),
        (2, 0, 8 / 3, 17 / 54, 17 / 54),
        (1, 0, 4 / 3, 1 / 27, 35 / 54),
    ]
    rows = (
        queries.title_chances(spark, folder, trials=20_000)
        .orderBy("team_api_id")
        .collect()
    )
    assert [row[3:] for row in rows] == [
        pytest.approx(expected_row, abs=0.015) for expected_row in expected
    ]


def test_compaction_retains_superseded_files_during_grace_period(spark, folder):
    assert [
        compact_event_log(spark, folder, grace_seconds=grace_seconds).first().files
        for grace_seconds in (0, 60)
    ] == [1, 3]
