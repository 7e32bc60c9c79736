"""Football refresh job: build and validate eight tables from seven CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from pitchworks.football.standings import DEFAULT_SEASON_PREFIX, write_points
from pitchworks.plans.loads import stage_table
from pitchworks.plans.run_log import Retries, RunLog
from pitchworks.quality.checks import not_empty_report, require_not_empty
from pitchworks.schemas import (
    FOOTBALL_EXPORTS,
    FOOTBALL_TABLES,
    LEAGUE,
    MATCH,
    POINTS,
    TEAM,
    TableSpec,
)
from pitchworks.session import run_concurrently
from pitchworks.sources.records import STANDARD_CSV, CsvFormat
from pitchworks.sources.warehouse import CountingWarehouse


def refresh_football(
    spark: SparkSession,
    input_folder: str,
    target: str,
    season_prefix: str | None = DEFAULT_SEASON_PREFIX,
    *,
    file_names: Mapping[str, str] | None = None,
    csv_format: CsvFormat = STANDARD_CSV,
    strict: bool = False,
    run_id: str | None = None,
    retries: Retries | None = None,
    take_over: bool = False,
) -> RunLog:
    """Load the exports concurrently, rebuild the points table and check that no table is empty.

    Each table is read from `<table>.csv` in `input_folder` unless overridden in `file_names`. Pass
    the `run_id` of an interrupted run to resume it, skipping completed tasks. Each task that
    writes a table is recorded under that table's name.
    """
    warehouse = CountingWarehouse(spark, target)
    run_log = RunLog(warehouse, "refresh_football", run_id, retries)

    def stage_export(spec: TableSpec) -> None:
        path = f"{input_folder}/{(file_names or {}).get(spec.name, f'{spec.name}.csv')}"
        run_log.once(spec.name, partial(stage_table, warehouse, spec, path, csv_format))

    def build_points() -> None:
        matches, leagues, teams = warehouse.read_all([MATCH, LEAGUE, TEAM]).values()
        write_points(warehouse, matches, leagues, teams, season_prefix, strict)

    def check_not_empty() -> None:
        tables = warehouse.read_all(FOOTBALL_TABLES)
        require_not_empty(
            not_empty_report(spark, tables, warehouse.known_counts(FOOTBALL_TABLES))
        )

    with run_log.started(take_over):
        run_log.once("create_tables", partial(warehouse.create, FOOTBALL_TABLES))
        run_concurrently(
            spark, [partial(stage_export, spec) for spec in FOOTBALL_EXPORTS]
        )
        run_log.once(POINTS.name, build_points)
        run_log.once("check_not_empty", check_not_empty)
    return run_log
