"""Test that CSV files are copied only when line numbers are needed. All edge-case input is synthetic."""

from __future__ import annotations

import gzip
from unittest.mock import patch

import pytest

from pitchworks.schemas import COUNTRY
from pitchworks.session import configured, stored
from pitchworks.sources import records
from pitchworks.sources.csv import read_csv_with_schema
from pitchworks.sources.records import (
    CsvFormat,
    read_lines,
    assemble_records,
    peek_first_line,
)
from tests.comparing import assert_rows_equal
from tests.helpers import get_physical_plan

TINY_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "7"}

FOLDER_CASES = {
    "header twice in a file": [b"h\n1\nh\n2\n"],
    "another header": [b"h\n1\n", b"g\n2\n"],
    "header below another": [b"h\n1\n", b"\nh\n2\n"],
    "empty files": [b"", b"h\n1\n", b""],
    "blank lines": [b"h\n\n1\n\n", b"h"],
    "mixed line ends": [b'h\r1\r\n"2\r2"\r3\n'],
    "stray quote": [b'h\nJo"e\n2\n'],
    "unclosed quote": [b'h\n"A\n2\n'],
    "byte order mark": [b"\xef\xbb\xbfh\n1\n", b"h\n2\n"],
    "not UTF-8": [b"\xe9\n1\n"],
    "long header": [b"h" * 70_000 + b"\n1\n"],
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_simple_files_are_read_in_place_regardless_of_split_size(
    spark, tmp_path, line_end
):
    for name in ("a 1+1%.csv", "b.csv"):
        (tmp_path / name).write_bytes(
            line_end.join(["Key,Title", '1,"a,""b"""', ",", "2, "]).encode()
        )
    df = read_csv_with_schema(spark, str(tmp_path), COUNTRY.schema)
    assert "Scan parquet" not in get_physical_plan(
        df
    ) and "Exchange" not in get_physical_plan(df)
    with configured(spark, TINY_SPLIT_SETTINGS):
        assert_rows_equal(df.select("*"), [(1, 'a,"b"'), (None, None), (2, None)] * 2)


@pytest.mark.parametrize("header_lines", [0, 1])
@pytest.mark.parametrize("case", FOLDER_CASES)
def test_first_line_hint_does_not_change_records(spark, tmp_path, case, header_lines):
    for i, content in enumerate(FOLDER_CASES[case]):
        (tmp_path / f"{i}.csv").write_bytes(content)
    csv_format = CsvFormat(header_lines=header_lines)
    lines = read_lines(spark.read, str(tmp_path), csv_format)
    with_hint, without_hint = (
        assemble_records(lines, csv_format, first_line)
        .orderBy("place")
        .drop("place")
        .collect()
        for first_line in (peek_first_line(lines, csv_format), None)
    )
    assert with_hint == without_hint


def test_reads_gzip_compressed_file(spark, tmp_path):
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"id,name\n1,a\n"))
    assert_rows_equal(
        read_csv_with_schema(spark, str(tmp_path), COUNTRY.schema), [(1, "a")]
    )


@pytest.mark.parametrize(("settings", "counts"), [({}, 1), (TINY_SPLIT_SETTINGS, 2)])
def test_split_sizes_are_recomputed_only_if_copy_has_different_splits(
    spark, tmp_path, monkeypatch, settings, counts
):
    def store_with_settings(df):
        with configured(spark, settings):
            return stored(df)

    (tmp_path / "c.csv").write_text("id,name\n" + '1,"a\nb\nc"\n2,d\n' * 3)
    monkeypatch.setattr(records, "stored", store_with_settings)
    with patch.object(
        records, "_split_sizes", wraps=records._split_sizes
    ) as split_sizes_spy:
        assert_rows_equal(
            read_csv_with_schema(spark, str(tmp_path), COUNTRY.schema),
            [(1, "a\nb\nc"), (2, "d")] * 3,
        )
    assert split_sizes_spy.call_count == counts
