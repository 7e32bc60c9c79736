"""End-to-end tests for the football and listening refresh jobs, their run log and the CLI."""

from __future__ import annotations

import csv
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from pitchworks.cli import main
from pitchworks.plans.football_refresh import refresh_football
from pitchworks.plans.listening_refresh import refresh_listening, set_up_listening
from pitchworks.plans.run_log import Retries, RunActiveError, RunLog
from pitchworks.quality.checks import DataQualityError
from pitchworks.schemas import (
    FOOTBALL_EXPORTS,
    FOOTBALL_TABLES,
    LISTENING_TABLES,
    MATCH,
    PLAYER,
    STAGING_EVENTS,
    STAGING_SONGS,
    TEAM,
    TableSpec,
)
from tests.comparing import assert_rows_equal
from tests.helpers import make_match, play, song

NO_RETRIES = Retries(times=0)


def write_csv_export(
    output_dir: Path, spec: TableSpec, rows: list[dict], file_name: str | None = None
) -> None:
    with open(output_dir / (file_name or f"{spec.name}.csv"), "w", newline="") as file:
        writer = csv.DictWriter(file, spec.columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


@pytest.fixture
def without_matches(tmp_path) -> Path:
    """Return a directory containing every football export except matches."""
    for spec in FOOTBALL_EXPORTS:
        if spec is not MATCH:
            write_csv_export(tmp_path, spec, [{"id": 1}])
    write_csv_export(
        tmp_path,
        TEAM,
        [{"id": i, "team_api_id": i, "team_long_name": f"T{i}"} for i in (1, 2)],
    )
    return tmp_path


def test_restart_runs_only_unfinished_tasks(spark, warehouse, without_matches):
    def run_refresh() -> RunLog:
        return refresh_football(
            spark, str(without_matches), warehouse.path, run_id="r", retries=NO_RETRIES
        )

    with pytest.raises(AnalysisException, match="football_match.csv"):
        run_refresh()
    assert (
        warehouse.read("points").isEmpty()
        and "league_id" in warehouse.read("points").columns
    )
    initial_team_dirs = warehouse.table("team").folders()

    write_csv_export(without_matches, MATCH, [make_match(1, 1, 2)])
    run = run_refresh()
    loaded_on_restart = {
        spec.name for spec in FOOTBALL_TABLES if run.finished_in(spec.name) != 1
    }
    assert (
        loaded_on_restart == {"football_match", "points"}
        and run.finished_in("check_not_empty") == 2
    )
    assert warehouse.table("team").folders() == initial_team_dirs
    assert_rows_equal(
        warehouse.read("points").select("stage", "team_name_stats", "cum_points"),
        [(1, "T1", 3), (1, "T2", 0)],
    )


def test_new_run_reloads_all_tables_and_reports_empty_table(
    spark, warehouse, without_matches
):
    write_csv_export(
        without_matches, MATCH, [make_match(1, 1, 2, season="2009/2010")], "Match.csv"
    )
    command = f"""refresh-football --input {without_matches} --target {warehouse.path}
                  --season-prefix 2009 --file football_match=Match.csv --retries 0""".split()
    main(command)
    write_csv_export(without_matches, PLAYER, [])
    with pytest.raises(DataQualityError, match="Table player is empty"):
        main(command)
    assert (warehouse.read("team").count(), warehouse.read("points").count()) == (2, 2)


def test_task_is_retried_three_times_with_five_minute_delay(warehouse, monkeypatch):
    retry_delays = []
    monkeypatch.setattr("pitchworks.plans.run_log.sleep", retry_delays.append)
    with RunLog(warehouse, "job").started() as run:
        with pytest.raises(ZeroDivisionError):
            run.once("hopeless", lambda: 1 / 0)
        assert retry_delays == [300] * 3 and run.finished_in("hopeless") is None
        run.once("shaky", lambda: 1 / (len(retry_delays) - 3))
        assert len(retry_delays) == 4 and run.finished_in("shaky") == 1


def test_concurrent_run_is_rejected_unless_taking_over(warehouse):
    with RunLog(warehouse, "job", "first").started():
        with (
            pytest.raises(RunActiveError, match="first"),
            RunLog(warehouse, "job").started(),
        ):
            pass
        with RunLog(warehouse, "job", "first").started(take_over=True) as resumed_run:
            assert resumed_run.starts() == 2
    with RunLog(warehouse, "job").started() as next_run:
        assert next_run.starts() == 1


def test_listening_refresh_overwrites_fact_table_and_reloads_or_appends_dimensions(
    spark, warehouse, tmp_path
):
    write_csv_export(
        tmp_path,
        STAGING_EVENTS,
        [play(), play(level="paid"), play(None), play(page="Home")],
    )
    write_csv_export(tmp_path, STAGING_SONGS, [song()])
    refresh_args = (spark, str(tmp_path), warehouse.path)

    def get_row_counts() -> list[int]:
        return [df.count() for df in warehouse.read_all(LISTENING_TABLES).values()]

    with pytest.raises(FileNotFoundError, match="set up"):
        refresh_listening(*refresh_args)
    set_up_listening(spark, warehouse.path)
    with pytest.raises(FileExistsError):
        set_up_listening(spark, warehouse.path)
    with pytest.raises(DataQualityError, match="songplays.userid"):
        refresh_listening(*refresh_args, strict=True)
    assert get_row_counts() == [4, 1, 0, 0, 0, 0, 0]

    refresh_listening(*refresh_args)
    main(
        f"refresh-listening --input {tmp_path} --target {warehouse.path} --dimensions append".split()
    )
    assert get_row_counts() == [4, 1, 2, 4, 2, 2, 4]
    refresh_listening(*refresh_args)
    assert get_row_counts() == [4, 1, 2, 2, 1, 1, 2]
    assert warehouse.read("songplays_set_aside").count() == 1


def test_listening_refresh_computes_users_once_and_counts_rows_without_table_scans(
    spark, warehouse, tmp_path
):
    write_csv_export(
        tmp_path,
        STAGING_EVENTS,
        [play(), play(), play(None), play(None), play(2, ts=None, level=" "), {}],
    )
    write_csv_export(
        tmp_path, STAGING_SONGS, [song(), song(), song(song_id=None, title=None)]
    )
    set_up_listening(spark, warehouse.path)
    with (
        patch(
            "pitchworks.plans.listening_refresh.require_not_empty"
        ) as mock_require_not_empty,
        patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy,
    ):
        refresh_listening(spark, str(tmp_path), warehouse.path)

    input_files = [
        "".join(call.args[0]._df.inputFiles()) for call in write_spy.call_args_list
    ]
    # Three writes scan staging_events: the fact table, the quarantined plays and the users.
    assert sum("/staging_events/" in files for files in input_files) == 3
    [report_df] = mock_require_not_empty.call_args.args
    assert not report_df.inputFiles()
    row_counts = [
        (name, df.count()) for name, df in warehouse.read_all(LISTENING_TABLES).items()
    ]
    assert_rows_equal(report_df.select("table_name", "row_count"), row_counts)
    assert_rows_equal(
        warehouse.read("users").select("userid", "level"), [(1, "free"), (2, None)]
    )
    assert_rows_equal(
        warehouse.read("users_set_aside").select("userid", "level"), [(None, "free")]
    )


@pytest.mark.parametrize(
    ("events", "catalogue", "empty"),
    [
        ([], [], "staging_events"),
        ([play(None)], [song()], "songplays"),
        ([play()], [song(song_id=None)], "songs"),
    ],
)
def test_listening_refresh_reports_first_empty_table(
    spark, warehouse, tmp_path, events, catalogue, empty
):
    write_csv_export(tmp_path, STAGING_EVENTS, events)
    write_csv_export(tmp_path, STAGING_SONGS, catalogue)
    set_up_listening(spark, warehouse.path)
    with pytest.raises(DataQualityError, match=f"Table {empty} is empty"):
        refresh_listening(spark, str(tmp_path), warehouse.path)


def test_cli_lists_and_runs_queries_by_name(spark, folders, tmp_path, capsys):
    main(["list"])
    assert "league_standings" in capsys.readouterr().out
    main(
        f"query filter_season --tables {folders['sample']} --set prefix=2012 --output {tmp_path}/out".split()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("season").distinct(),
        [("2012/2013",)],
    )
    with pytest.raises(SystemExit, match="takes prefix, not typo"):
        main(f"query filter_season --tables {folders['sample']} --set typo=1".split())


def test_cli_explores_stages_and_streams_player_files(warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    write_csv_export(landing_dir, PLAYER, [{"id": 1, "height": 182.5}], "good.csv")
    # Include a synthetic malformed record so that one file is rejected.
    write_csv_export(landing_dir, PLAYER, [{"id": 2}, {"id": "abc"}], "bad.csv")
    path_args = f"--input {landing_dir} --target {warehouse.path}"

    main(["explore", str(landing_dir / "good.csv")])
    assert "fractional" in capsys.readouterr().out
    main(f"stage-players {path_args}".split())
    assert "bad.csv" in capsys.readouterr().out
    main(f"stream player-files {path_args}".split())
    assert_rows_equal(warehouse.read("delivered_players").select("id"), [(1,)])
    assert_rows_equal(warehouse.read("current_players").select("id"), [(1,), (2,)])
