"""Intermediate steps of the songplays fact and time dimension, for tracing a row to its source event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchworks.listening import star
from pitchworks.listening.inputs import load_plays, load_star_inputs


def _load_timestamped_plays(spark: SparkSession, folder: str) -> DataFrame:
    return star.get_timestamped_plays(load_plays(spark, folder))


def _select_date_part(spark: SparkSession, folder: str, part: str) -> DataFrame:
    events, catalogue = load_star_inputs(spark, folder)
    fact = star.songplays(events.filter(star.has_required_fields()), catalogue)
    return star.times(fact).select("start_time", part)


def filter_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loaded events filtered to song plays."""
    return load_plays(spark, folder)


def derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loaded plays with `start_time` added."""
    return _load_timestamped_plays(spark, folder).drop("playid")


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each play's epoch milliseconds and the corresponding whole-second timestamp."""
    return _load_timestamped_plays(spark, folder).select("ts", "start_time")


def concat_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the concatenated key that is hashed to produce each `playid`."""
    return _load_timestamped_plays(spark, folder).select(
        "sessionid", "start_time", star.play_key().alias("play_key")
    )


def md5_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each play's `playid`, which is null if the session id or timestamp is missing."""
    return _load_timestamped_plays(spark, folder).select(
        "sessionid", "start_time", "playid"
    )


def join_plays_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Left join plays to the catalogue; unmatched plays have null song and artist ids."""
    joined = star.join_catalogue(*load_star_inputs(spark, folder))
    return joined.select(
        "userid", "ts", "artist", "song", "length", "songid", "artistid"
    )


def extract_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row's hour (0 to 23)."""
    return _select_date_part(spark, folder, "hour")


def extract_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row's day of the month."""
    return _select_date_part(spark, folder, "day")


def extract_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row's ISO week number."""
    return _select_date_part(spark, folder, "week")


def extract_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row's month (1 to 12)."""
    return _select_date_part(spark, folder, "month")


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row's calendar year, which may differ from its ISO week-numbering year."""
    return _select_date_part(spark, folder, "year")


def extract_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row's day of the week (0 is Sunday)."""
    return _select_date_part(spark, folder, "weekday")
