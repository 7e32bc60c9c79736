"""Readers for the cleansed inputs of the listening star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.listening.star import is_play
from pitchworks.schemas import STAGING_EVENTS, STAGING_SONGS
from pitchworks.sources.parquet import read_cleansed_sources, sources


def load_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the play events, filtering before cleansing so the predicate is pushed down to the scan."""
    [events] = sources(spark, folder, STAGING_EVENTS)
    return apply_load_rules(events.filter(is_play()))


def load_star_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the cleansed play events and song catalogue."""
    return [
        load_plays(spark, folder),
        *read_cleansed_sources(spark, folder, STAGING_SONGS),
    ]
