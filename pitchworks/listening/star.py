"""Build the listening star schema (the songplays fact and four dimensions) from staging rows.

Dimensions are deduplicated on the full row, so a user seen at two levels has two rows. Plays in
the same second of a session share a `playid`. `find_duplicate_keys` reports both cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, lit, md5

from pitchworks.functions.columns import all_not_null
from pitchworks.functions.dates import calendar_parts, utc_second
from pitchworks.operators.reshape import repeat_rows, union_all
from pitchworks.plans.loads import quarantine_table_name
from pitchworks.quality.checks import not_null_report, repeated_keys, require_not_null
from pitchworks.schemas import ARTISTS, SONGPLAYS, SONGS, USERS
from pitchworks.sources.warehouse import Warehouse

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """Return a predicate that matches song play events (case-sensitive)."""
    return col("page") == PLAY_PAGE


def has_required_fields() -> Column:
    """Return a predicate that checks the source fields of the fact's required columns are not null."""
    return all_not_null("userid", "sessionid", "ts")


def play_key() -> Column:
    """Concatenate the session id and start time with no separator; null if either is null."""
    # Use a cast because date_format would shift a time that falls in a daylight-saving gap.
    return concat(col("sessionid").cast("string"), col("start_time").cast("string"))


def get_timestamped_plays(events: DataFrame) -> DataFrame:
    """Filter events to plays and add `start_time` and `playid`."""
    return (
        events.filter(is_play())
        .withColumn("start_time", utc_second("ts"))
        .withColumn("playid", md5(play_key()))
    )


def join_catalogue(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join plays to the catalogue on title, artist and length.

    Duplicate catalogue rows are collapsed to a count before the join and expanded after it. This
    limits skew to the plays, the side of a left join that adaptive query execution can split.
    """
    catalogue_counts = catalogue.groupBy(
        col("title").alias("song"),
        col("artist_name").alias("artist"),
        col("duration").alias("length"),
        col("song_id").alias("songid"),
        col("artist_id").alias("artistid"),
    ).agg(count("*").alias("_copies"))
    joined = plays.join(catalogue_counts, ["song", "artist", "length"], "left")
    return repeat_rows(joined, coalesce("_copies", lit(1)), "_copy").drop(
        "_copies", "_copy"
    )


def songplays(events: DataFrame, catalogue: DataFrame, *extra_cols: str) -> DataFrame:
    """Build fact rows for all plays, including incomplete ones, with any `extra_cols` from the events."""
    joined = join_catalogue(get_timestamped_plays(events), catalogue)
    return joined.withColumnRenamed("useragent", "user_agent").select(
        *SONGPLAYS.columns, *extra_cols
    )


def users(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct user rows from play events, with any `extra_cols` from the events."""
    user_rows = events.filter(is_play()).select(
        "userid", "firstname", "lastname", "gender", "level", *extra_cols
    )
    return user_rows.distinct().toDF(*USERS.columns, *extra_cols)


def songs(catalogue: DataFrame) -> DataFrame:
    """Return the distinct song rows from the catalogue."""
    song_rows = catalogue.select("song_id", "title", "artist_id", "year", "duration")
    return song_rows.distinct().toDF(*SONGS.columns)


def artists(catalogue: DataFrame) -> DataFrame:
    """Return the distinct artist rows from the catalogue."""
    artist_rows = catalogue.select(
        "artist_id",
        "artist_name",
        "artist_location",
        "artist_latitude",
        "artist_longitude",
    )
    return artist_rows.distinct().toDF(*ARTISTS.columns)


def times(fact: DataFrame) -> DataFrame:
    """Extract the date parts of each fact row's start time, without deduplicating."""
    return fact.select("start_time").withColumns(calendar_parts("start_time"))


def write_songplays(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame, strict: bool = False
) -> None:
    """Overwrite the songplays fact table, quarantining plays with no user, session or timestamp.

    With `strict`, any such play fails the load before anything is written.
    """
    if strict:
        require_not_null(not_null_report(get_timestamped_plays(events), SONGPLAYS))
    warehouse.replace_all(
        {
            SONGPLAYS.name: songplays(events.filter(has_required_fields()), catalogue),
            quarantine_table_name(SONGPLAYS.name): events.filter(
                is_play() & ~has_required_fields()
            ),
        }
    )


def build_star_tables(events: DataFrame, catalogue: DataFrame) -> dict[str, DataFrame]:
    """Return the rows a load would write to the fact and the user, song and artist dimensions."""
    return {
        SONGPLAYS.name: songplays(events.filter(has_required_fields()), catalogue),
        USERS.name: users(events).filter(all_not_null(*USERS.required)),
        SONGS.name: songs(catalogue).filter(all_not_null(*SONGS.required)),
        ARTISTS.name: artists(catalogue).filter(all_not_null(*ARTISTS.required)),
    }


def count_not_null_violations(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the NOT NULL violations in each required column before any rows are quarantined."""
    return union_all(
        [
            not_null_report(songplays(events, catalogue), SONGPLAYS),
            not_null_report(users(events), USERS),
            not_null_report(songs(catalogue), SONGS),
            not_null_report(artists(catalogue), ARTISTS),
        ]
    )


def find_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the play, user and song ids that appear in more than one row of their table."""
    return repeated_keys(tables, [SONGPLAYS, USERS, SONGS]).drop("column_name")
