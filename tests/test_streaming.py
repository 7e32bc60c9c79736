"""Tests that streams restarted after a mid-batch failure neither lose nor duplicate rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pyarrow.parquet as pq
import pytest

from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.functions.dates import DAY_MS, MINUTE_MS
from pitchworks.listening.incremental import DAILY_SONGPLAYS
from pitchworks.schemas import MATCH, MATCH_FEED, STAGING_EVENTS, STAGING_SONGS
from pitchworks.streaming import football, listening
from pitchworks.streaming.runner import Landing
from tests.comparing import assert_rows_equal
from tests.helpers import (
    NOON_EPOCH_MS,
    make_arrow_table,
    make_dataframe,
    make_match,
    make_feed_message,
    play,
    song,
    crash_after_write,
)


@pytest.fixture
def inbox(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def land(inbox):
    file_counter = itertools.count()
    return lambda spec, *rows: pq.write_table(
        make_arrow_table(spec, rows), inbox / f"{next(file_counter)}.parquet"
    )


@pytest.fixture
def run(warehouse, inbox):
    """Return a function that runs a stream until all available input is processed.

    If `crash_after` names a table, the stream first crashes after writing to it and is then restarted.
    """

    def run_stream(start_stream, *inputs, crash_after=None):
        if crash_after:
            with crash_after_write(crash_after):
                run_stream(start_stream, *inputs)
        start_stream(
            warehouse, Landing(str(inbox), files_per_batch=1), *inputs
        ).awaitTermination()

    return run_stream


def test_live_standings_retract_revised_scores(spark, warehouse, land, run):
    matches_df = make_dataframe(spark, MATCH, [make_match(1, 1, 2)])
    land(
        MATCH_FEED,
        make_feed_message(5, 0, make_match(1, 1, 2, (0, 2))),
        make_feed_message(6, 0, make_match(2, 1, 3)),
    )
    run(football.start_live_tables, matches_df)
    land(
        MATCH_FEED,
        make_feed_message(4, 1, make_match(1, 1, 2, (9, 0))),
        make_feed_message(7, 1, make_match(2, 1, 3, (None, None))),
    )
    run(football.start_live_tables, matches_df, crash_after=football.LIVE_TABLES)
    standings_df = warehouse.read(football.LIVE_TABLES).select(
        "team_api_id", "played", "points", "table_position"
    )
    assert_rows_equal(standings_df, [(1, 1, 0, 2), (2, 1, 3, 1)])


def test_player_stream_keeps_latest_record_by_file_name_and_ingests_old_files(
    warehouse, inbox, run
):
    # Synthetic files containing one record with too few fields, one invalid number and one missing ID.
    (inbox / "b.csv").write_text("header\n1,,early,,,,\n1,,last,,,,\n2,x\n")
    run(football.start_player_files)
    (inbox / "a.csv").write_text(
        "header\n1,,older,,,,\n2,,new,,,1e2,\n,,nobody,,,,\n3,,fine,,,,\n"
    )
    os.utime(inbox / "a.csv", (NOON_EPOCH_MS // 1000, NOON_EPOCH_MS // 1000))
    run(football.start_player_files, crash_after=football.CURRENT_PLAYERS)
    players_df = warehouse.read(football.CURRENT_PLAYERS).select(
        "id", "player_name", "file_name", "versions"
    )
    assert_rows_equal(players_df, [(1, "last", "b.csv", 3), (3, "fine", "a.csv", 1)])
    assert_rows_equal(
        warehouse.read(football.REJECTED_PLAYERS),
        [
            ("b.csv", "field_count", None, "2,x"),
            ("a.csv", "bad_number", "height", "2,,new,,,1e2,"),
            ("a.csv", "no_id", None, ",,nobody,,,,"),
        ],
    )


def test_songplay_redelivered_months_later_is_deduplicated(spark, warehouse, land, run):
    songs_df = apply_load_rules(make_dataframe(spark, STAGING_SONGS, [song()]))
    land(STAGING_EVENTS, play(1), play(None), play(2, NOON_EPOCH_MS + 200 * DAY_MS))
    run(listening.start_songplays, songs_df)
    land(
        STAGING_EVENTS,
        play(1, log_date=dt.date(2019, 7, 1)),
        play(None),
        play(3, song="Other"),
    )
    run(listening.start_songplays, songs_df, crash_after=DAILY_SONGPLAYS)
    assert_rows_equal(
        warehouse.read(DAILY_SONGPLAYS).select("userid", "songid"),
        [(1, "S1"), (2, "S1"), (3, None)],
    )
    assert warehouse.read(f"{DAILY_SONGPLAYS}_set_aside").count() == 1


def test_late_event_updates_its_event_time_window(warehouse, land, run):
    land(
        STAGING_EVENTS,
        play(),
        play(ts=NOON_EPOCH_MS + 61 * DAY_MS, level=" "),
        play(ts=None),
    )
    run(listening.start_hourly_traffic)
    land(
        STAGING_EVENTS,
        play(ts=NOON_EPOCH_MS + 59 * MINUTE_MS, page="Error", status=404),
    )
    run(listening.start_hourly_traffic, crash_after=listening.HOURLY_TRAFFIC)
    assert_rows_equal(
        warehouse.read(listening.HOURLY_TRAFFIC).drop("month_end"),
        [
            (dt.datetime(2018, 11, 1, 12), "free", 2, 1, 1, 100.2),
            (dt.datetime(2019, 1, 1, 12), "unknown", 1, 1, 0, 100.2),
        ],
    )


def test_late_play_merges_two_sessions(warehouse, land, run):
    session_gap_ms = 30 * MINUTE_MS
    land(
        STAGING_EVENTS,
        *(
            play(ts=NOON_EPOCH_MS + offset_ms)
            for offset_ms in (
                0,
                2 * session_gap_ms,
                3 * session_gap_ms + 1,
                90 * DAY_MS,
                -90 * DAY_MS,
            )
        ),
    )
    run(listening.start_listening_spells)
    assert warehouse.read(listening.LISTENING_SESSIONS).count() == 5
    original_dirs = set(warehouse.table(listening.LISTENING_SESSIONS).folders())
    land(STAGING_EVENTS, play(ts=NOON_EPOCH_MS + session_gap_ms, level="paid"))
    run(listening.start_listening_spells, crash_after=listening.LISTENING_SESSIONS)
    assert original_dirs < set(warehouse.table(listening.LISTENING_SESSIONS).folders())
    sessions_df = warehouse.read(listening.LISTENING_SESSIONS).selectExpr(
        f"first_ts - {NOON_EPOCH_MS}", "last_ts - first_ts", "plays", "paid_plays"
    )
    assert_rows_equal(
        sessions_df,
        [
            (0, 2 * session_gap_ms, 3, 1),
            *(
                (offset_ms, 0, 1, 0)
                for offset_ms in (3 * session_gap_ms + 1, 90 * DAY_MS, -90 * DAY_MS)
            ),
        ],
    )
