"""Test that CSV record parsing is independent of input splits. All malformed input is synthetic."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from pitchworks.plans import loads, player_files
from pitchworks.schemas import COUNTRY, LEAGUE
from pitchworks.session import checkpoint, configured
from pitchworks.sources.csv import read_csv_with_schema, read_inferred
from pitchworks.sources.records import (
    STANDARD_CSV,
    CsvFormat,
    read_lines,
    assemble_records,
)
from pitchworks.streaming import football
from pitchworks.streaming.runner import Landing
from tests.comparing import assert_rows_equal

FILE_CASES = {
    "stray": ('h\n1,Jo"e\n2,"a\nb"\n', ['1,Jo"e', '2,"a\nb"']),
    "unclosed": ('h\n1,"A\n2,B\n3,"C"\n4,"D\nE"', ['1,"A', "2,B", '3,"C"', '4,"D\nE"']),
    "windows": ('h\r\n1,"a\r\nb"\r\n2,c', ['1,"a\r\nb"', "2,c"]),
    "carriage_returns": ('h\r1,a\r2,"b\rc"\r', ["1,a", '2,"b\rc"']),
    "blank_lines": ("\n1,a\n\n2,b\n", ["1,a", "", "2,b"]),
    "either_way": ("h\n" + '1,"\nx\n"\n' * 9, ['1,"\nx\n"'] * 9),
}


@pytest.mark.parametrize("split_bytes", ["128m", "11", "4"])
def test_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    for name, (content, _) in FILE_CASES.items():
        (tmp_path / name).write_bytes(content.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines = checkpoint(read_lines(spark.read, str(tmp_path), STANDARD_CSV))
    rows = (
        assemble_records(lines, STANDARD_CSV)
        .filter("NOT is_header")
        .orderBy("place")
        .collect()
    )
    for name, (_, expected) in FILE_CASES.items():
        assert [
            row.raw_record for row in rows if row.file_path.endswith(name)
        ] == expected


def test_large_file_is_read_in_parallel_with_schema_inference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pitchworks.sources.records.BROADCAST_ROWS", 0)
    rng = random.Random(1)
    rows = [
        (i, "x".join(rng.choices(["\n", "\r\n", "\r", '"', ";", "é"], k=3)))
        for i in range(300)
    ]
    with open(tmp_path / "c.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=";").writerows([("id", "long\nname"), *rows])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        inferred_df = read_inferred(spark, str(tmp_path / "c.csv"), CsvFormat(";"))
    assert inferred_df.dtypes == [("id", "bigint"), ("long\nname", "string")]
    assert_rows_equal(inferred_df, rows)
    assert inferred_df.select(spark_partition_id()).distinct().count() > 2


def test_reads_multiple_header_lines_with_carriage_return_line_endings(spark, tmp_path):
    (tmp_path / "c.csv").write_bytes(b'title\rid,name\r1,"a\rb"\r2,c\r')
    df = read_csv_with_schema(
        spark,
        str(tmp_path / "c.csv"),
        COUNTRY.schema,
        CsvFormat(header_lines=2, line_end="\r"),
    )
    assert_rows_equal(df, [(1, "a\rb"), (2, "c")])


def test_failed_deliveries_are_recorded_without_blocking_other_loads(
    warehouse, tmp_path
):
    (tmp_path / "country").write_text('h\n1,Jo"e\n')
    (tmp_path / "league").write_text("h\n1,2,North\n")
    loads.stage_deliveries(
        warehouse,
        [(spec, str(tmp_path / spec.name), STANDARD_CSV) for spec in (COUNTRY, LEAGUE)],
    )
    [failure] = warehouse.read(loads.FAILED_DELIVERIES_TABLE).collect()
    assert failure.table_name == "country" and failure.reason.endswith('1,Jo"e')
    assert (warehouse.read("country").count(), warehouse.read("league").count()) == (
        0,
        1,
    )


def test_batch_and_streaming_detect_same_malformed_records(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    bad_records = ['1,1,Jo"e,,,,', '1,1,"A"x,,,,', "", '6,6,"Bob,,,,']
    landing_dir.mkdir()
    for i, record in enumerate(bad_records):
        (landing_dir / f"{i}.csv").write_text(f"header\n{record}\n{10 + i},,,,,,\n")
    (landing_dir / "blank header.csv").write_text("\n20,,,,,,\n")

    player_files.stage_player_files(warehouse, str(landing_dir))
    assert_rows_equal(
        warehouse.read(player_files.REJECTED_FILES_TABLE),
        [(f"{i}.csv", 1, 0) for i in range(4)],
    )
    assert_rows_equal(
        warehouse.read(player_files.DELIVERED_PLAYERS_TABLE).select("id"), [(20,)]
    )
    football.start_player_files(warehouse, Landing(str(landing_dir))).awaitTermination()
    assert_rows_equal(
        warehouse.read(football.REJECTED_PLAYERS).select("raw_record"),
        list(zip(bad_records)),
    )
    assert_rows_equal(
        warehouse.read(football.CURRENT_PLAYERS).select("id"),
        list(zip([10, 11, 12, 13, 20])),
    )
