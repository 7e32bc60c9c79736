"""Tests that schema inference and file exploration parse records only once. All edge case input is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error

from pitchworks.plans.explore import explore_files
from pitchworks.quality.profiles import profile_column_types
from pitchworks.session import configured
from pitchworks.sources.csv import read_inferred
from pitchworks.sources.records import (
    STANDARD_CSV,
    read_first_record,
    read_lines,
    assemble_records,
    peek_first_line,
)
from tests.comparing import assert_rows_equal
from tests.helpers import get_physical_plan


def test_columns_are_profiled_without_rescanning_records(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text(
        'id,a.b,x,X,\n1,1,TRUE,"", \n1,1,TRUE,"", \n,NaN,false,,"a\nb"\n,,,,\n'
    )
    profile_df = explore_files(spark, {"c": str(path)}, show_rows=0)
    expected = [
        ("c", 1, "id", 2, "integer", "bigint"),
        ("c", 2, "a.b", 3, "fractional", "double"),
        ("c", 3, "_c2", 3, "other", "boolean"),
        ("c", 4, "_c3", 0, "empty", "string"),
        ("c", 5, "_c4", 3, "other", "string"),
    ]
    assert "Scan parquet" not in get_physical_plan(
        profile_df
    ) and "Scan text" not in get_physical_plan(profile_df)
    assert_rows_equal(profile_df, expected)
    assert_rows_equal(
        profile_column_types({"c": read_inferred(spark, str(path))}), expected
    )


def test_simple_files_are_read_without_materialisation_or_shuffle(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text('id,name\n1,"a,b"\n,\n2, \n')
    df = read_inferred(spark, str(tmp_path))
    assert "Scan parquet" not in get_physical_plan(
        df
    ) and "Exchange" not in get_physical_plan(df)
    assert_rows_equal(df, [(1, "a,b"), (None, None), (2, " ")] * 2)


@pytest.mark.parametrize(
    "header",
    ["id,é\r", "id,name\r0,z", "\ufeffid,name", "", 'id,"long\nname"', 'i"d,name'],
)
def test_peeked_header_matches_scanned_header(spark, tmp_path, header):
    (tmp_path / "c.csv").write_bytes(f"{header}\n1,a\n".encode())
    lines_df = read_lines(spark.read, str(tmp_path), STANDARD_CSV)
    first_line = peek_first_line(lines_df, STANDARD_CSV)
    records_df = assemble_records(lines_df, STANDARD_CSV)
    unreadable_df = lines_df.withColumn("value", raise_error("scanned for the header"))
    assert read_first_record(
        unreadable_df, records_df, STANDARD_CSV, first_line
    ) == read_first_record(lines_df, records_df, STANDARD_CSV)


@pytest.mark.parametrize(
    ("content", "name"), [("", "_c0"), ("\n", "_c0"), ("id\n", "id")]
)
def test_file_without_records_has_one_empty_column(spark, tmp_path, content, name):
    (tmp_path / "c.csv").write_text(content)
    assert_rows_equal(
        explore_files(spark, {"c": str(tmp_path / "c.csv")}),
        [("c", 1, name, 0, "empty", "string")],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_header_is_read_from_first_line_of_first_file(spark, tmp_path, line_end):
    (tmp_path / "a 1+1%.csv").write_bytes(
        line_end.join(["id,name", "1,a", "2,b"]).encode()
    )
    (tmp_path / "b.csv").write_text("a,b\n" + "3,c\n" * 9)
    lines_df = read_lines(spark.read, str(tmp_path), STANDARD_CSV)
    unreadable_df = assemble_records(lines_df, STANDARD_CSV).withColumn(
        "raw_record", raise_error("searched all records")
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5"}):
        assert read_first_record(lines_df, unreadable_df, STANDARD_CSV) == "id,name"


@pytest.mark.parametrize(
    ("content", "names"),
    [("", ["a", "b"]), ('id,"long\nname"\n', ["id", "long\nname"])],
)
def test_header_detection_handles_empty_first_file_and_quoted_newline(
    spark, tmp_path, content, names
):
    (tmp_path / "a.csv").write_text(content)
    (tmp_path / "b.csv").write_text("a,b\n3,c\n")
    assert read_inferred(spark, str(tmp_path)).columns == names
