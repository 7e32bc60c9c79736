"""Listening refresh job: build and validate a star schema from an event log and a song catalogue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from pitchworks.listening import star
from pitchworks.plans.loads import load_table, stage_table
from pitchworks.quality.checks import (
    not_empty_report,
    require_not_empty,
    require_not_null,
)
from pitchworks.schemas import (
    ARTISTS,
    LISTENING_EXPORTS,
    LISTENING_TABLES,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)
from pitchworks.session import run_concurrently, stored, tidily
from pitchworks.sources.records import STANDARD_CSV, CsvFormat
from pitchworks.sources.warehouse import CountingWarehouse, Warehouse


def set_up_listening(spark: SparkSession, target: str) -> None:
    """Create the seven listening tables. Fails if any of them already exists."""
    Warehouse(spark, target).create(LISTENING_TABLES, if_absent=False)


def refresh_listening(
    spark: SparkSession,
    input_folder: str,
    target: str,
    reload_dimensions: bool = True,
    *,
    csv_format: CsvFormat = STANDARD_CSV,
    strict: bool = False,
) -> None:
    """Stage `staging_events.csv` and `staging_songs.csv`, then load the fact and dimension tables.

    The fact table is always overwritten. Dimensions are overwritten if `reload_dimensions` is set
    and appended to otherwise. Rows with a null in a required column are quarantined; with `strict`
    they fail the run before any fact or dimension table is written.
    """
    warehouse = CountingWarehouse(spark, target)
    for spec in LISTENING_TABLES:
        if not warehouse.table(spec.name).exists():
            raise FileNotFoundError(
                f"Table {spec.name} is missing; set up {target} first"
            )

    run_concurrently(
        spark,
        [
            partial(
                stage_table,
                warehouse,
                spec,
                f"{input_folder}/{spec.name}.csv",
                csv_format,
            )
            for spec in LISTENING_EXPORTS
        ],
    )
    events, catalogue = warehouse.read_all(LISTENING_EXPORTS).values()
    if strict:
        require_not_null(star.count_not_null_violations(events, catalogue))

    load_dimension = partial(load_table, warehouse, reload=reload_dimensions)

    def load_fact_and_time_dimension() -> None:
        star.write_songplays(warehouse, events, catalogue)
        load_dimension(TIME, star.times(warehouse.read(SONGPLAYS.name)))

    def load_users() -> None:
        # Materialize so the dimension and quarantine writes don't each scan the much larger event log.
        with tidily(spark):
            load_dimension(USERS, stored(star.users(events)))

    run_concurrently(
        spark,
        [
            load_fact_and_time_dimension,
            load_users,
            partial(load_dimension, SONGS, star.songs(catalogue)),
            partial(load_dimension, ARTISTS, star.artists(catalogue)),
        ],
    )
    tables = warehouse.read_all(LISTENING_TABLES)
    require_not_empty(
        not_empty_report(spark, tables, warehouse.known_counts(LISTENING_TABLES))
    )
