"""Run the refreshes, streams and reports from the command line."""

from __future__ import annotations

import argparse
import ast
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from pitchworks.football import queries as football_queries
from pitchworks.football import steps as football_steps
from pitchworks.football.standings import DEFAULT_SEASON_PREFIX
from pitchworks.listening import queries as listening_queries
from pitchworks.listening import steps as listening_steps
from pitchworks.models import queries as model_queries
from pitchworks.plans import queries as plan_queries
from pitchworks.plans import steps as plan_steps
from pitchworks.plans.explore import explore_files
from pitchworks.plans.football_refresh import refresh_football
from pitchworks.plans.listening_refresh import refresh_listening, set_up_listening
from pitchworks.plans.loads import insert_query
from pitchworks.plans.player_files import REJECTED_FILES_TABLE, stage_player_files
from pitchworks.plans.run_log import Retries
from pitchworks.quality import queries as quality_queries
from pitchworks.schemas import FOOTBALL_TABLES, LISTENING_TABLES, MATCH, STAGING_SONGS
from pitchworks.session import build_session
from pitchworks.sources.records import CsvFormat
from pitchworks.sources.warehouse import Warehouse
from pitchworks.streaming import football as football_streams
from pitchworks.streaming import listening as listening_streams
from pitchworks.streaming.runner import Landing

_QUERY_MODULES = (
    football_queries,
    listening_queries,
    quality_queries,
    plan_queries,
    model_queries,
    football_steps,
    listening_steps,
    plan_steps,
)

_TABLE_SPECS = {spec.name: spec for spec in (*FOOTBALL_TABLES, *LISTENING_TABLES)}

# Maps each stream name to its start function and its input tables in the target warehouse.
_STREAMS = {
    "live-tables": (football_streams.start_live_tables, [MATCH]),
    "player-files": (football_streams.start_player_files, []),
    "songplays": (listening_streams.start_songplays, [STAGING_SONGS]),
    "hourly-traffic": (listening_streams.start_hourly_traffic, []),
    "listening-spells": (listening_streams.start_listening_spells, []),
}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions, keyed by name. Each reads a directory of source tables."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def _setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, where the value is a date, a Python literal or a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    with suppress(ValueError):
        return name, dt.datetime.strptime(value, "%Y-%m-%d").date()
    with suppress(ValueError, SyntaxError):
        return name, ast.literal_eval(value)
    return name, value


def _build_csv_format(args: argparse.Namespace) -> CsvFormat:
    return CsvFormat(args.delimiter, args.header_lines, "\r" if args.cr_only else "\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_query_registry()[args.name]
    parameters = inspect.signature(query).parameters
    settings = dict(args.set)
    for name, value in settings.items():
        if name not in parameters:
            valid_names = ", ".join(list(parameters)[2:]) or "no settings"
            raise SystemExit(f"{args.name} takes {valid_names}, not {name}")
        if value is not None and parameters[name].annotation.startswith("str"):
            settings[name] = str(value)
    result_df = query(spark, args.tables, **settings)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _refresh_football(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh_football(
        spark,
        args.input,
        args.target,
        args.season_prefix,
        file_names=dict(args.file),
        csv_format=_build_csv_format(args),
        strict=args.strict,
        run_id=args.run_id,
        retries=Retries(args.retries, args.retry_delay),
        take_over=args.take_over,
    )


def _set_up_listening(spark: SparkSession, args: argparse.Namespace) -> None:
    set_up_listening(spark, args.target)


def _refresh_listening(spark: SparkSession, args: argparse.Namespace) -> None:
    reload = args.dimensions == "reload"
    refresh_listening(
        spark,
        args.input,
        args.target,
        reload,
        csv_format=_build_csv_format(args),
        strict=args.strict,
    )


def _stage_players(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.target)
    stage_player_files(warehouse, args.input, _build_csv_format(args))
    warehouse.read(REJECTED_FILES_TABLE).show(truncate=False)


def _insert(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.target)
    tables = warehouse.read_all(
        spec for spec in _TABLE_SPECS.values() if warehouse.table(spec.name).exists()
    )
    insert_query(
        warehouse,
        _TABLE_SPECS[args.table],
        args.sql,
        tables,
        args.columns,
        args.reload,
        args.strict,
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    profile_df = explore_files(
        spark, {path: path for path in args.paths}, csv_format=_build_csv_format(args)
    )
    print(profile_df.toPandas().to_string(index=False))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_stream, input_specs = _STREAMS[args.name]
    warehouse = Warehouse(spark, args.target)
    landing_zone = Landing(args.input, args.files_per_batch, args.poll_every)
    start_stream(
        warehouse, landing_zone, *warehouse.read_all(input_specs).values()
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    target_options = argparse.ArgumentParser(add_help=False)
    target_options.add_argument(
        "--target", required=True, help="warehouse folder to write to"
    )
    io_options = argparse.ArgumentParser(add_help=False, parents=[target_options])
    io_options.add_argument("--input", required=True, help="folder of delivered files")
    csv_options = argparse.ArgumentParser(add_help=False)
    csv_options.add_argument("--delimiter", default=",")
    csv_options.add_argument("--header-lines", type=int, default=CsvFormat.header_lines)
    csv_options.add_argument(
        "--cr-only",
        action="store_true",
        help="share large files among tasks at CR, not at LF",
    )
    strict_options = argparse.ArgumentParser(add_help=False)
    strict_options.add_argument(
        "--strict", action="store_true", help="fail instead of setting rows aside"
    )

    parser = argparse.ArgumentParser(prog="pitchworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable | None, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    football = add_command(
        "refresh-football",
        _refresh_football,
        "load the football exports",
        io_options,
        csv_options,
        strict_options,
    )
    football.add_argument(
        "--season-prefix", default=DEFAULT_SEASON_PREFIX, help='"" for all seasons'
    )
    football.add_argument(
        "--file", type=_setting, action="append", default=[], metavar="TABLE=NAME"
    )
    football.add_argument("--run-id", help="give the id of a stopped run to resume it")
    football.add_argument("--retries", type=int, default=Retries.times)
    football.add_argument(
        "--retry-delay", type=float, default=Retries.delay_seconds, metavar="SECONDS"
    )
    football.add_argument(
        "--take-over", action="store_true", help="the active run is known to be dead"
    )

    add_command(
        "set-up-listening",
        _set_up_listening,
        "create the listening tables",
        target_options,
    )
    listening = add_command(
        "refresh-listening",
        _refresh_listening,
        "load the listening star",
        io_options,
        csv_options,
        strict_options,
    )
    listening.add_argument(
        "--dimensions", choices=("reload", "append"), default="reload"
    )

    add_command(
        "stage-players",
        _stage_players,
        "load player files that have no bad record",
        io_options,
        csv_options,
    )
    insert = add_command(
        "insert",
        _insert,
        "fill a declared table from SQL over the stored ones",
        target_options,
        strict_options,
    )
    insert.add_argument("table", choices=_TABLE_SPECS)
    insert.add_argument("sql")
    insert.add_argument(
        "--columns", nargs="+", help="the target columns, in the order of the query's"
    )
    insert.add_argument(
        "--reload", action="store_true", help="drop the table's rows first"
    )

    add_command(
        "explore", _explore, "look at CSV files without a schema", csv_options
    ).add_argument("paths", nargs="+")

    stream = add_command(
        "stream", _stream, "keep a table current from a landing folder", io_options
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--files-per-batch", type=int, default=Landing.files_per_batch)
    stream.add_argument(
        "--poll-every", help='such as "1 minute"; without it, stop when caught up'
    )

    add_command("list", None, "name the queries")
    query = add_command("query", _query, "run one query over a folder of source tables")
    query.add_argument("name", choices=get_query_registry(), metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="folder that holds <table>.parquet"
    )
    query.add_argument(
        "--output", help="new Parquet folder for the result; without it, show some rows"
    )
    query.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and other Spark settings come from spark-submit."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in get_query_registry().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitchworks").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
