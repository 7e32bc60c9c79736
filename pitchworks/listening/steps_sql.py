"""DuckDB SQL equivalents of each step of the songplays fact, run against the source tables."""

from __future__ import annotations

from pitchworks.listening.queries_sql import STAR_CTES

_SELECT = f"WITH {STAR_CTES} SELECT"

FILTER_PLAYS = f"{_SELECT} * EXCLUDE (start_time, play_key) FROM plays"
DERIVED_TABLE = f"{_SELECT} * EXCLUDE (play_key) FROM plays"
EPOCH_TO_TIMESTAMP = f"{_SELECT} ts, start_time FROM plays"
CONCAT_KEY = f"{_SELECT} sessionid, start_time, play_key FROM plays"
MD5_KEY = f"{_SELECT} sessionid, start_time, md5(play_key) AS playid FROM plays"
JOIN_PLAYS_SONGS = (
    f"{_SELECT} userid, ts, artist, song, length, songid, artistid FROM matched"
)

EXTRACT_HOUR = f'{_SELECT} start_time, hour FROM "time"'
EXTRACT_DAY = f'{_SELECT} start_time, day FROM "time"'
EXTRACT_WEEK = f'{_SELECT} start_time, week FROM "time"'
EXTRACT_MONTH = f'{_SELECT} start_time, month FROM "time"'
EXTRACT_YEAR = f'{_SELECT} start_time, year FROM "time"'
EXTRACT_WEEKDAY = f'{_SELECT} start_time, weekday FROM "time"'
