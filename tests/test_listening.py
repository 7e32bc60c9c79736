"""Test the listening star schema against hand-computed cases and sketch estimates against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.functions.expected_sql import has_text
from pitchworks.listening import catalogue, queries, star
from pitchworks.quality.checks import DataQualityError
from pitchworks.schemas import STAGING_EVENTS, STAGING_SONGS
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.helpers import make_dataframe, play, song


@pytest.fixture
def loaded(spark):
    def build_staging_tables(events, songs):
        return apply_load_rules(
            make_dataframe(spark, STAGING_EVENTS, events)
        ), apply_load_rules(make_dataframe(spark, STAGING_SONGS, songs))

    return build_staging_tables


def test_play_ids_and_time_dimension_columns(loaded):
    # Covers truncated milliseconds, a Sunday, ISO week 1 in December, and a daylight-saving gap.
    cases = {
        1541106106796: (
            "2018-11-01 21:01:46",
            21,
            1,
            44,
            11,
            2018,
            4,
            "e30eb65b5ce5534fed9764a7996916ec",
        ),
        1541289600000: (
            "2018-11-04 00:00:00",
            0,
            4,
            44,
            11,
            2018,
            0,
            "d91cf98fe066886b53405c1032869974",
        ),
        1546214400000: (
            "2018-12-31 00:00:00",
            0,
            31,
            1,
            12,
            2018,
            1,
            "c08ebef19eccbd1f833d377659b56fa3",
        ),
        1520735400000: (
            "2018-03-11 02:30:00",
            2,
            11,
            10,
            3,
            2018,
            0,
            "557397736cb914734a6eee41f453605f",
        ),
    }
    fact_df = star.songplays(*loaded([play(ts=ts) for ts in cases], []))
    assert_rows_equal(fact_df.select("playid"), [case[-1:] for case in cases.values()])
    assert_rows_equal(
        star.times(fact_df),
        [(dt.datetime.fromisoformat(case[0]), *case[1:-1]) for case in cases.values()],
    )


def test_catalogue_join_fans_out_on_duplicates_and_never_matches_null_keys(loaded):
    events = [
        play(1),
        play(2, song="echo"),
        play(3, song=" "),
        play(4, length=100.5),
        play(5, page="nextsong"),
    ]
    fact_df = star.songplays(
        *loaded(events, [song(), song(), song(song_id="S2"), song(title="")])
    )
    assert_rows_equal(
        fact_df.select("userid", "songid"),
        [(1, "S1"), (1, "S1"), (1, "S2"), (2, None), (3, None), (4, None)],
    )


def test_strict_fact_load_fails_before_writing(warehouse, loaded):
    star.write_songplays(warehouse, *loaded([play(1)], []), strict=True)
    incomplete_inputs = loaded([play(2), play(3, sessionid=None)], [])
    with pytest.raises(DataQualityError, match="songplays.playid"):
        star.write_songplays(warehouse, *incomplete_inputs, strict=True)
    assert_rows_equal(warehouse.read("songplays").select("userid"), [(1,)])

    star.write_songplays(warehouse, *incomplete_inputs)
    assert_rows_equal(warehouse.read("songplays").select("userid"), [(2,)])
    assert_rows_equal(warehouse.read("songplays_set_aside").select("userid"), [(3,)])


def test_fuzzy_match_allows_at_most_one_edit_and_two_seconds_difference(loaded):
    expected = [
        ("ECHO ", 100, "S1", 0),
        ("Echo", 102, "S1", 0),
        ("Ech😀", 100, "S1", 1),
        ("cho", 100, "S1", 1),
        ("Echos", 98, "S1", 1),
        ("Eco", 100, "S0", 1),
        ("Ecoh", 100, None, None),
        ("Echo", 103, None, None),
    ]
    events = [
        play(),
        *(play(song=title, length=float(length)) for title, length, *_ in expected),
    ]
    result_df = catalogue.fuzzy_match_unmatched_plays(
        *loaded(events, [song(), song(song_id="S0", title="Ecco")])
    )
    assert_rows_equal(result_df.select("song", "length", "song_id", "edits"), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_listener_estimates_are_close_to_exact_counts(spark, folders, tables):
    with connect_duckdb(folders[tables]) as connection:
        exact_counts = connection.execute(
            f"""SELECT artist, period, count(*), count(DISTINCT userid)
                FROM (SELECT *, unnest([strftime(epoch_ms(ts), '%Y-%m'), 'all']) AS period
                      FROM staging_events)
                WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL AND {has_text("artist")}
                GROUP BY ALL"""
        ).fetchall()
    estimates = sorted(
        queries.approx_artist_listeners(spark, folders[tables]).collect()
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in sorted(exact_counts)]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in sorted(exact_counts)], rel=0.05
    )
