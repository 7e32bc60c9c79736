"""Test data builders and helpers for injecting write failures and inspecting query plans."""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pitchworks.operators.skew import HOT_KEY_CONF_KEY
from pitchworks.schemas import LEAGUE, TEAM, TableSpec
from pitchworks.sources.warehouse import Table

# Treat keys with five or more rows as hot and disable partition coalescing, so that hot keys get split.
LOW_SKEW_THRESHOLD_SETTINGS = {
    HOT_KEY_CONF_KEY: "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Noon UTC on 1 November 2018.
NOON_EPOCH_MS = 1_541_073_600_000


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's source schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.source_schema))


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the spec's source schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.source_schema)


def make_match(
    match_id: int, home: int | None, away: int | None, score: tuple = (1, 0), **others
) -> dict:
    """Build a match row for league 1, stage 1 of 2015/2016. `others` overrides the defaults."""
    return {
        "id": match_id,
        "league_id": 1,
        "season": "2015/2016",
        "stage": 1,
        "date": "2015-08-08 00:00:00",
        "home_team_api_id": home,
        "away_team_api_id": away,
        "home_team_goal": score[0],
        "away_team_goal": score[1],
        **others,
    }


def make_feed_message(feed_id: int, day_offset: int, payload: dict) -> dict:
    """Build a match result message received `day_offset` days after Monday 1 August 2016."""
    received_at = dt.datetime(2016, 8, 1) + dt.timedelta(day_offset)
    return {**payload, "feed_id": feed_id, "received_at": received_at}


def make_league_tables(
    spark: SparkSession, *extra_teams: tuple[int, str]
) -> list[DataFrame]:
    """Build the league and team DataFrames for one league with four teams plus any `extra_teams`."""
    names = [(1, "Ash"), (2, "Birch"), (3, "Cedar"), (4, "Dale"), *extra_teams]
    teams = [
        {"id": i, "team_api_id": team_id, "team_long_name": name}
        for i, (team_id, name) in enumerate(names)
    ]
    return [
        make_dataframe(spark, LEAGUE, [{"id": 1, "name": "North"}]),
        make_dataframe(spark, TEAM, teams),
    ]


def play(userid: int | None = 1, ts: int | None = NOON_EPOCH_MS, **others) -> dict:
    """Build a free-tier song play event logged on 1 November 2018. `others` overrides the defaults."""
    return {
        "page": "NextSong",
        "userid": userid,
        "sessionid": 139,
        "ts": ts,
        "level": "free",
        "artist": "Ann",
        "song": "Echo",
        "length": 100.2,
        "log_date": dt.date(2018, 11, 1),
        **others,
    }


def song(**others) -> dict:
    """Build the song catalogue row that matches the default `play` event."""
    return {
        "song_id": "S1",
        "artist_id": "A1",
        "artist_name": "Ann",
        "title": "Echo",
        "duration": 99.5,
        **others,
    }


@contextmanager
def _crash_on_write(table: str, after_writing: bool) -> Iterator[None]:
    original_write = Table.replace_partitions

    def write_with_failure(self: Table, *args) -> None:
        is_target = self.path.endswith(f"/{table}")
        if after_writing or not is_target:
            original_write(self, *args)
        if is_target:
            raise RuntimeError("stopped by the test")

    with patch.object(Table, "replace_partitions", write_with_failure), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


def crash_before_write(table: str) -> AbstractContextManager:
    """Inject a failure just before `table` is written and assert that the block raises it."""
    return _crash_on_write(table, after_writing=False)


def crash_after_write(table: str) -> AbstractContextManager:
    """Inject a failure just after `table` is written and assert that the block raises it."""
    return _crash_on_write(table, after_writing=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final adaptive plan if `df` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
