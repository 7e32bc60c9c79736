"""Reference DuckDB SQL defining the expected results of the listening queries over the source tables."""

from __future__ import annotations

from pitchworks.functions.expected_sql import has_text, loaded_table_sql, non_blank
from pitchworks.schemas import STAGING_EVENTS, STAGING_SONGS


def build_star_ctes(events_source: str) -> str:
    """Return the CTEs for the star schema. The `all_*` CTEs include rows that would be quarantined."""
    return f"""
    catalogue AS {loaded_table_sql(STAGING_SONGS)},
    plays AS (
        SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time,
               sessionid || strftime(start_time, '%Y-%m-%d %H:%M:%S') AS play_key
        FROM {loaded_table_sql(STAGING_EVENTS, events_source)} WHERE page = 'NextSong'),
    matched AS (
        SELECT plays.*, song_id AS songid, artist_id AS artistid
        FROM plays LEFT JOIN catalogue ON song = title AND artist = artist_name AND length = duration),
    all_songplays AS (
        SELECT md5(play_key) AS playid, start_time, userid, level, songid, artistid, sessionid,
               location, useragent AS user_agent, log_date
        FROM matched),
    all_users AS (
        SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
        FROM plays),
    all_songs AS (
        SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
        FROM catalogue),
    all_artists AS (
        SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
               artist_latitude AS lattitude, artist_longitude AS longitude
        FROM catalogue),
    songplays AS (
        SELECT * EXCLUDE (log_date) FROM all_songplays
        WHERE playid IS NOT NULL AND userid IS NOT NULL),
    users AS (SELECT * FROM all_users WHERE userid IS NOT NULL),
    songs AS (SELECT * FROM all_songs WHERE songid IS NOT NULL),
    artists AS (SELECT * FROM all_artists WHERE artistid IS NOT NULL),
    "time" AS (
        SELECT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
               week(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
               year(start_time)::INTEGER AS year, dayofweek(start_time)::INTEGER AS weekday
        FROM songplays)"""


STAR_CTES = build_star_ctes("staging_events")

# The star schema with redelivered events deduplicated, keeping the earliest log_date.
DEDUPLICATED_STAR_CTES = build_star_ctes(
    "(SELECT * EXCLUDE (log_date), min(log_date) AS log_date FROM staging_events GROUP BY ALL)"
)

_DAY_EXPR = "epoch_ms(ts)::DATE"
_WEEK_EXPR = "date_trunc('week', epoch_ms(ts))::DATE"
_USER_EVENTS_SOURCE = "staging_events WHERE userid IS NOT NULL AND ts IS NOT NULL"

FACT_SONGPLAYS = f"WITH {STAR_CTES} SELECT * FROM songplays"
DIM_USERS = f"WITH {STAR_CTES} SELECT * FROM users"
DIM_SONGS = f"WITH {STAR_CTES} SELECT * FROM songs"
DIM_ARTISTS = f"WITH {STAR_CTES} SELECT * FROM artists"
DIM_TIME = f'WITH {STAR_CTES} SELECT * FROM "time"'

DIM_USERS_APPEND = f"""
    WITH {STAR_CTES}
    SELECT userid, firstname AS first_name, lastname AS last_name, gender, level
    FROM plays WHERE userid IS NOT NULL GROUP BY 1, 2, 3, 4, 5, last_day(log_date)"""

USERS_UPSERT = f"""
    WITH {STAR_CTES}
    SELECT userid, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
    FROM plays WHERE userid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts DESC, iteminsession DESC, level DESC,
                                                            firstname DESC, lastname DESC, gender DESC) = 1"""

SONGPLAYS_INCREMENTAL_LOAD = f"""
    WITH {DEDUPLICATED_STAR_CTES}
    SELECT start_time::DATE AS play_date, count(*) AS fact_rows, count(songid) AS matched_rows,
           count(*) FILTER (log_date > start_time::DATE) AS late_rows,
           count(DISTINCT playid) AS playids, count(DISTINCT userid) AS listeners
    FROM all_songplays WHERE playid IS NOT NULL AND userid IS NOT NULL GROUP BY 1"""

USER_LEVEL_HISTORY = f"""
    WITH observed AS (
        SELECT userid, ts, max(level) AS level
        FROM {_USER_EVENTS_SOURCE} AND level IN ('free', 'paid') GROUP BY ALL),
    periods AS (
        SELECT userid, level, epoch_ms(min(ts)) AS valid_from, count(*) AS observations
        FROM (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY ts)
                        - row_number() OVER (PARTITION BY userid, level ORDER BY ts) AS island
              FROM observed)
        GROUP BY userid, level, island)
    SELECT userid, (row_number() OVER history)::INTEGER AS period_no, level, valid_from,
           lead(valid_from) OVER history AS valid_to, observations
    FROM periods WINDOW history AS (PARTITION BY userid ORDER BY valid_from)"""

SESSION_SUMMARY = f"""
    SELECT userid, sessionid, epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
           count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
           coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS seconds_played,
           first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
           last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
    FROM (SELECT DISTINCT * EXCLUDE (log_date) FROM {_USER_EVENTS_SOURCE} AND sessionid IS NOT NULL)
    GROUP BY ALL"""

PLAYS_TIME_CUBE = f"""
    SELECT weekday, hour, level, count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM (SELECT dayofweek(epoch_ms(ts))::INTEGER AS weekday, hour(epoch_ms(ts))::INTEGER AS hour,
                 coalesce({non_blank("level")}, 'unknown') AS level, userid
          FROM staging_events WHERE page = 'NextSong' AND ts IS NOT NULL)
    GROUP BY CUBE (weekday, hour, level) HAVING count(*) > 0"""

ACTIVE_LISTENERS = f"""
    WITH visits AS (
        SELECT *, min(day) OVER (PARTITION BY userid) AS debut
        FROM (SELECT DISTINCT userid, {_DAY_EXPR} AS day FROM {_USER_EVENTS_SOURCE} AND page = 'NextSong'))
    SELECT play_date, count(DISTINCT userid) FILTER (day = play_date) AS active_1d,
           count(DISTINCT userid) FILTER (day > play_date - 7) AS active_7d,
           count(DISTINCT userid) AS active_28d,
           count(DISTINCT userid) FILTER (debut = play_date) AS new_listeners
    FROM (SELECT DISTINCT day AS play_date FROM visits)
    JOIN visits ON day BETWEEN play_date - 27 AND play_date GROUP BY 1"""

RETENTION_COHORTS = f"""
    WITH visits AS (
        SELECT DISTINCT userid, {_WEEK_EXPR} AS week FROM {_USER_EVENTS_SOURCE} AND page = 'NextSong'),
    members AS (
        SELECT userid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM visits GROUP BY 1)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, count(*) AS active,
           cohort_size, count(*) / cohort_size AS retention
    FROM visits JOIN members USING (userid) GROUP BY 1, 2, cohort_size"""

UPGRADE_FUNNEL = f"""
    WITH visits AS (
        SELECT *, (SELECT min(s.ts) FROM staging_events s
                   WHERE s.userid = v.userid AND page = 'Submit Upgrade'
                     AND s.ts BETWEEN v.ts AND v.ts + 1800000) AS submitted_at
        FROM (SELECT DISTINCT userid, ts FROM {_USER_EVENTS_SOURCE} AND page = 'Upgrade') v),
    followed AS (
        SELECT *, EXISTS (SELECT 1 FROM staging_events p
                          WHERE p.userid = v.userid AND page = 'NextSong' AND level = 'paid'
                            AND p.ts > submitted_at AND p.ts <= submitted_at + 86400000) AS played
        FROM visits v)
    SELECT {_WEEK_EXPR} AS week_start, count(*) AS visits, count(submitted_at) AS submitted,
           count(*) FILTER (played) AS activated, submitted / count(*) AS conversion
    FROM followed GROUP BY 1"""

_TRACK_PLAYS_SOURCE = f"staging_events WHERE page = 'NextSong' AND {has_text('artist')} AND {has_text('song')}"

WEEKLY_TOP_SONGS = f"""
    WITH chart AS (
        SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song))::INTEGER
                  AS chart_rank
        FROM (SELECT {_WEEK_EXPR} AS week_start, artist, song, count(*) AS plays,
                     count(DISTINCT userid) AS listeners
              FROM {_TRACK_PLAYS_SOURCE} AND ts IS NOT NULL GROUP BY ALL))
    SELECT c.week_start, c.chart_rank, c.artist, c.song, c.plays, c.listeners,
           p.chart_rank AS previous_rank
    FROM chart c
    LEFT JOIN chart p ON p.artist = c.artist AND p.song = c.song AND p.week_start = c.week_start - 7
    WHERE c.chart_rank <= 20"""

APPROX_HEAVY_TRACKS = f"""
    SELECT artist, song, count(*) AS plays, (sum(count(*)) OVER ())::BIGINT AS total_plays
    FROM {_TRACK_PLAYS_SOURCE} GROUP BY 1, 2 QUALIFY plays / total_plays >= 0.002"""

ARTIST_MONTHLY_PLAYS = f"""
    WITH {STAR_CTES}
    SELECT artistid, date_trunc('month', start_time)::DATE AS month,
           (SELECT min(name) FROM artists a WHERE a.artistid = p.artistid) AS artist_name,
           count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
           count(DISTINCT userid) AS listeners, coalesce(sum(shortest), 0)::BIGINT AS seconds
    FROM songplays p
    LEFT JOIN (SELECT songid, min(duration) AS shortest FROM songs GROUP BY 1) USING (songid)
    WHERE artistid IS NOT NULL GROUP BY 1, 2"""

ARTIST_AFFINITY = f"""
    WITH heard AS (
        SELECT *, count(*) OVER (PARTITION BY artist) AS sessions
        FROM (SELECT DISTINCT userid, sessionid, artist FROM staging_events
              WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL
                AND {has_text("artist")}))
    SELECT a.artist,
           (row_number() OVER (PARTITION BY a.artist ORDER BY count(*) DESC, b.artist))::INTEGER
               AS partner_rank,
           b.artist AS other_artist, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
    FROM heard a JOIN heard b USING (userid, sessionid) WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions HAVING count(*) >= 2
    QUALIFY partner_rank <= 5"""

ARTIST_IDENTITY_GROUPS = f"""
    WITH RECURSIVE listed AS (
        SELECT artist_id, lower(trim({non_blank("artist_name")}, ' ')) AS name,
               {non_blank("song_id")} AS song_id
        FROM staging_songs WHERE {has_text("artist_id")}),
    names AS (SELECT DISTINCT artist_id, name FROM listed),
    reach AS (
        SELECT artist_id, artist_id AS reached FROM names
        UNION
        SELECT reach.artist_id, b.artist_id
        FROM reach JOIN names a ON a.artist_id = reached JOIN names b USING (name)),
    members AS (SELECT artist_id, min(reached) AS group_id FROM reach GROUP BY 1)
    SELECT * FROM members JOIN (
        SELECT group_id, count(DISTINCT artist_id) AS group_size, count(DISTINCT song_id) AS group_songs
        FROM listed JOIN members USING (artist_id) GROUP BY 1) USING (group_id)"""

# DuckDB's edit distance counts bytes, so check for a single edit by character instead: the titles
# must be equal after deleting one character from either, or from both at the same position.
UNMATCHED_PLAY_REPAIR = f"""
    WITH {STAR_CTES},
    missed AS (
        SELECT artist, song, length, count(*) AS plays
        FROM plays ANTI JOIN catalogue ON song = title AND artist = artist_name AND length = duration
        WHERE artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL GROUP BY ALL),
    near AS (
        SELECT missed.*, song_id, lower(trim(song, ' ')) AS a, lower(trim(title, ' ')) AS b
        FROM missed JOIN catalogue ON lower(trim(artist, ' ')) = lower(trim(artist_name, ' '))
        WHERE abs(length - duration) <= 2 AND song_id IS NOT NULL),
    best AS (
        SELECT artist, song, length, song_id, (a <> b)::INTEGER AS edits FROM near
        WHERE list_bool_or([
            left(a, n) || a[n + 2:] IN (b, left(b, n) || b[n + 2:]) OR left(b, n) || b[n + 2:] = a
            FOR n IN range(len(a) + 1)])
        QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY edits, song_id) = 1)
    SELECT * FROM missed LEFT JOIN best USING (artist, song, length)"""
