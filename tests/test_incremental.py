"""Tests for incremental jobs: late-arriving and redelivered data, restarts, and crashes between writes."""

from __future__ import annotations

import datetime as dt
from unittest import mock

import pyarrow.parquet as pq
import pytest

from pitchworks.football import feed
from pitchworks.football.tables import league_tables
from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.functions.dates import DAY_MS, week_block
from pitchworks.listening import incremental, queries
from pitchworks.schemas import MATCH, MATCH_FEED, STAGING_EVENTS, STAGING_SONGS
from pitchworks.sources.batches import iter_pending_batches
from tests.comparing import assert_rows_equal
from tests.helpers import (
    NOON_EPOCH_MS,
    make_arrow_table,
    make_dataframe,
    make_match,
    make_feed_message,
    play,
    song,
    crash_before_write,
)

DECEMBER = dt.date(2018, 12, 1)


def test_restart_resumes_and_late_message_does_not_overwrite_newer_data(
    spark, warehouse
):
    messages = [
        make_feed_message(2, 0, make_match(1, 1, 2, (2, 2))),
        make_feed_message(3, 6, make_match(5, 3, 4)),
    ]
    store = feed.MatchStore(warehouse)
    store.seed(
        make_dataframe(
            spark, MATCH, [make_match(1, 1, 2), make_match(2, 3, 4, season="2009/2010")]
        )
    )
    store.catch_up(make_dataframe(spark, MATCH_FEED, messages))
    folders_before_restart = store.matches.folders()

    restarted_store = feed.MatchStore(warehouse)
    restarted_store.seed(make_dataframe(spark, MATCH, []))
    restarted_store.catch_up(
        make_dataframe(
            spark,
            MATCH_FEED,
            [*messages, make_feed_message(1, 9, make_match(1, 1, 2, (7, 7)))],
        )
    )
    assert_rows_equal(
        restarted_store.matches.read().select("id", "home_team_goal", "feed_id"),
        [
            (1, 2, 2),
            (2, 1, None),
            (5, 1, 3),
        ],
    )
    assert (store.matches.folders(), max(store.matches.position())) == (
        folders_before_restart,
        "2016-08-10",
    )


def test_single_message_writes_only_affected_match_and_league_season(spark, warehouse):
    store = feed.MatchStore(warehouse, "tables", league_tables)
    store.seed(
        make_dataframe(
            spark, MATCH, [make_match(i, 1, 2, league_id=i % 5) for i in range(20)]
        )
    )
    tables = (store.matches, store.summary)
    folders_before = [set(table.folders()) for table in tables]
    store.apply(
        make_dataframe(
            spark, MATCH_FEED, [make_feed_message(1, 0, make_match(6, 1, 2, (0, 3)))]
        )
    )
    for table, old_folders, expected_written, expected_total in zip(
        tables, folders_before, (1, 2), (20, 10)
    ):
        new_folders = [
            folder
            for folder in set(table.folders()) - old_folders
            if "/superseded/" not in folder
        ]
        assert old_folders < set(table.folders())
        assert (spark.read.parquet(*new_folders).count(), table.read().count()) == (
            expected_written,
            expected_total,
        )


def test_upsert_finds_moved_match_without_reading_unrelated_seasons(spark, warehouse):
    store = feed.MatchStore(warehouse)
    store.seed(
        make_dataframe(
            spark, MATCH, [make_match(1, 1, 2), make_match(2, 3, 4, season="2009/2010")]
        )
    )
    updates = [
        {"league_id": None},
        {"season": "2016/2017", "league_id": 7},
        {"season": None},
        {"league_id": 8},
    ]
    with mock.patch.object(store.matches, "read", wraps=store.matches.read) as read_spy:
        for feed_id, update in enumerate(updates, start=1):
            store.apply(
                make_dataframe(
                    spark,
                    MATCH_FEED,
                    [make_feed_message(feed_id, 0, make_match(1, 1, 2, **update))],
                )
            )
    assert all(2009 not in call.args[0] for call in read_spy.call_args_list)
    assert_rows_equal(
        store.matches.read().select("id", "league_id", "feed_id"),
        [(1, 8, 4), (2, 1, None)],
    )


@pytest.mark.parametrize(
    ("days", "sizes"),
    [([0, 6], [2]), ([0, 7], [1, 1]), (range(0, 210, 7), [12, 12, 6])],
)
def test_multiple_weeks_always_split_into_multiple_batches(spark, days, sizes):
    messages_df = make_dataframe(
        spark,
        MATCH_FEED,
        [make_feed_message(day, day, make_match(1, 1, 2)) for day in days],
    )
    assert [
        batch.rows.count()
        for batch in iter_pending_batches(
            messages_df, "received_at", week_block, None, 12
        )
    ] == sizes


@pytest.mark.parametrize(
    "job",
    [
        queries.dim_users_append,
        queries.users_upsert,
        queries.songplays_incremental_load,
    ],
)
def test_incremental_load_with_late_arriving_rows_matches_full_refresh(
    spark, warehouse, tmp_path, job
):
    events_dir = tmp_path / "staging_events.parquet"
    events_dir.mkdir()
    pq.write_table(
        make_arrow_table(STAGING_SONGS, [song()]), tmp_path / "staging_songs.parquet"
    )
    batches = [
        [play(1), play(2, log_date=DECEMBER)],
        [
            play(1),
            play(1, NOON_EPOCH_MS + 1, level="paid"),
            play(2),
            play(3, log_date=dt.date(2018, 10, 31)),
        ],
    ]
    for i, events in enumerate(batches):
        pq.write_table(
            make_arrow_table(STAGING_EVENTS, events), events_dir / f"{i}.parquet"
        )
        incremental_df = job(spark, str(tmp_path), warehouse.path)
    assert_rows_equal(incremental_df, job(spark, str(tmp_path)).collect())


def test_only_changed_league_seasons_are_recomputed_even_after_crash(spark, warehouse):
    recomputed_keys = []

    def summarise(matches_df):
        recomputed_keys.append(
            {(row.league_id, row.season) for row in matches_df.collect()}
        )
        return league_tables(matches_df)

    store = feed.MatchStore(warehouse, "tables", summarise)
    store.seed(
        make_dataframe(
            spark,
            MATCH,
            [
                make_match(1, 1, 2),
                make_match(2, 3, 4, league_id=2),
                make_match(3, 5, 6, league_id=3),
            ],
        )
    )
    moved_and_annulled_df = make_dataframe(
        spark,
        MATCH_FEED,
        [
            make_feed_message(1, 0, make_match(1, 1, 2, season="2016/2017")),
            make_feed_message(2, 0, make_match(3, 5, 6, (None, None), league_id=3)),
        ],
    )
    with crash_before_write("tables_matches"):
        store.catch_up(moved_and_annulled_df)
    assert store.matches.read().filter("feed_id IS NOT NULL").isEmpty()

    store.catch_up(moved_and_annulled_df)
    store.apply(moved_and_annulled_df)
    assert recomputed_keys[1:] == [{(1, "2016/2017"), (3, "2015/2016")}] * 2
    assert_rows_equal(
        store.summary.read().select("league_id", "season", "team_api_id", "points"),
        [
            (1, "2016/2017", 1, 3),
            (1, "2016/2017", 2, 0),
            (2, "2015/2016", 3, 3),
            (2, "2015/2016", 4, 0),
        ],
    )


def test_each_batch_is_appended_exactly_once(spark, warehouse):
    events = [
        play(),
        play(),
        play(None),
        play(log_date=DECEMBER),
        play(None, log_date=DECEMBER),
    ]
    incremental.append_users(
        warehouse, make_dataframe(spark, STAGING_EVENTS, events[:3])
    )
    [november_folder] = warehouse.table("users").folders()
    with crash_before_write("users"):
        incremental.append_users(
            warehouse, make_dataframe(spark, STAGING_EVENTS, events)
        )
    incremental.append_users(warehouse, make_dataframe(spark, STAGING_EVENTS, events))
    assert (
        warehouse.read("users").count(),
        warehouse.read("users_set_aside").count(),
    ) == (2, 2)
    assert warehouse.table("users").folders()[0] == november_folder


def test_late_play_does_not_overwrite_newer_user_record(spark, warehouse):
    events = [
        play(1, level="paid"),
        play(1, NOON_EPOCH_MS - 1, log_date=DECEMBER),
        play(2, log_date=DECEMBER),
    ]
    incremental.upsert_users(
        warehouse, make_dataframe(spark, STAGING_EVENTS, events[:1])
    )
    with crash_before_write(incremental.CURRENT_USERS):
        incremental.upsert_users(
            warehouse, make_dataframe(spark, STAGING_EVENTS, events)
        )
    assert_rows_equal(
        warehouse.read(incremental.CURRENT_USERS).select("userid"), [(1,)]
    )
    incremental.upsert_users(warehouse, make_dataframe(spark, STAGING_EVENTS, events))
    assert_rows_equal(
        warehouse.read(incremental.CURRENT_USERS).select("userid", "level"),
        [(1, "paid"), (2, "free")],
    )


@pytest.mark.parametrize("again", [False, True])
def test_redelivered_plays_are_deduplicated_and_late_plays_land_in_event_date_partition(
    spark, warehouse, again
):
    initial_events = [
        play(registration=0.0),
        play(ts=NOON_EPOCH_MS + DAY_MS),
        play(None),
    ]
    # The lengths are equal once load rules are applied, but the raw values differ, so these are distinct events.
    late_events = [
        play(registration=-0.0),
        play(None),
        play(registration=0.0, length=100.3),
    ]
    events_df = make_dataframe(
        spark,
        STAGING_EVENTS,
        initial_events + [{**event, "log_date": DECEMBER} for event in late_events],
    )
    songplays = incremental.DailySongplays(
        warehouse, apply_load_rules(make_dataframe(spark, STAGING_SONGS, [song()]))
    )
    songplays.catch_up(events_df)
    if again:
        songplays.add(events_df)
    report_df = incremental.build_daily_load_report(songplays.fact.read())
    assert_rows_equal(
        report_df,
        [(dt.date(2018, 11, 1), 2, 2, 1, 1, 1), (dt.date(2018, 11, 2), 1, 1, 0, 1, 1)],
    )
    assert songplays.set_aside.read().count() == 1
    assert (
        sum(folder.endswith("2018-11-02") for folder in songplays.fact.folders()) == 1
    )


def test_only_duplicate_plays_are_materialised_in_intermediate_tables(spark, warehouse):
    songplays = incremental.DailySongplays(
        warehouse, apply_load_rules(make_dataframe(spark, STAGING_SONGS, [song()]))
    )
    songplays.add(
        make_dataframe(spark, STAGING_EVENTS, [play(0), play(1, log_date=DECEMBER)])
    )
    batch = [*map(play, range(100)), play(2, log_date=DECEMBER)]
    with mock.patch.object(
        incremental, "stored", wraps=incremental.stored
    ) as stored_spy:
        songplays.add(make_dataframe(spark, STAGING_EVENTS, batch))
    assert max(call.args[0].count() for call in stored_spy.call_args_list) == 3
    assert_rows_equal(
        songplays.fact.read().select("userid", "log_date"),
        [(user_id, dt.date(2018, 11, 1)) for user_id in range(100)],
    )
