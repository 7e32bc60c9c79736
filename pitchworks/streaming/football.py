"""Streaming jobs for match result messages and incoming player files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from pitchworks.football.feed import MatchStore
from pitchworks.football.tables import league_tables
from pitchworks.plans.loads import append_or_overwrite, upsert
from pitchworks.schemas import MATCH_FEED, PLAYER
from pitchworks.session import checkpoint
from pitchworks.sources.deliveries import validate_landed_records
from pitchworks.sources.records import STANDARD_CSV, CsvFormat, read_lines
from pitchworks.sources.warehouse import Warehouse
from pitchworks.streaming.runner import Landing

LIVE_TABLES = "live_tables"
CURRENT_PLAYERS = "current_players"
REJECTED_PLAYERS = "current_players_quarantine"


def start_live_tables(
    warehouse: Warehouse, landing: Landing, matches: DataFrame
) -> StreamingQuery:
    """Keep every league table up to date, seeded from the exported `matches`.

    A revised or annulled result is retracted by recomputing its league season.
    """
    match_store = MatchStore(warehouse, LIVE_TABLES, league_tables)
    match_store.seed(matches)
    messages = landing.parquet(warehouse.spark, MATCH_FEED)
    return landing.start(messages, warehouse, LIVE_TABLES, match_store.apply)


def start_player_files(
    warehouse: Warehouse, landing: Landing, csv_format: CsvFormat = STANDARD_CSV
) -> StreamingQuery:
    """Upsert valid records from player files as they arrive, and quarantine invalid ones.

    For each player, keep the last record from the file whose name sorts last, regardless of arrival order.
    `versions` counts all of the player's valid records.
    """
    players_table = warehouse.table(CURRENT_PLAYERS)
    quarantine_table = warehouse.table(REJECTED_PLAYERS)
    lines = read_lines(landing.reader(warehouse.spark), landing.path, csv_format)

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        validated_df = validate_landed_records(batch_df, PLAYER.schema, csv_format)
        return validated_df.withColumn(
            "reason", coalesce("reason", when(isnull("id"), "no_id"))
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(validate_batch(batch_df))
        append_or_overwrite(
            quarantine_table,
            _select_rejected_records(validated_df),
            reload=False,
            position=batch_id,
        )
        upsert(
            players_table,
            _select_valid_records(validated_df),
            ["id"],
            ["file_name", "file_path", "place"],
            batch_id,
            ["versions"],
        )
        quarantine_table.compact()

    empty_df = validate_batch(
        warehouse.spark.createDataFrame([], lines.schema).limit(0)
    )
    players_table.create(_select_valid_records(empty_df).schema)
    quarantine_table.create(_select_rejected_records(empty_df).schema)
    return landing.start(lines, warehouse, CURRENT_PLAYERS, apply_batch)


def _select_valid_records(validated_df: DataFrame) -> DataFrame:
    versions = lit(1).cast("long").alias("versions")
    return validated_df.filter(isnull("reason")).select(
        *PLAYER.columns, "file_name", versions, "file_path", "place"
    )


def _select_rejected_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnotnull("reason")).select(
        "file_name", "reason", "column_name", "raw_record"
    )
