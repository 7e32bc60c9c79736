"""Tests that small-file compaction preserves all rows without buffering them in memory."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_rows_equal
from tests.helpers import get_physical_plan

ROWS = [(0, None), (1, 1), (2, None), (3, 1), (4, None), (5, 1), (6, 2)]


@pytest.fixture
def table(spark, warehouse):
    """Return a table with three files each in partitions null and 1, and one file in partition 2."""
    table = warehouse.table("log", "part")
    table.append(
        spark.range(6, numPartitions=3).selectExpr("id", "nullif(id % 2, 0) AS part")
    )
    table.append(spark.range(6, 7).selectExpr("id", "2L AS part"), position=5)
    return table


def test_compaction_avoids_shuffle_and_sort_on_write(table):
    single_file_folder = table.folders()[-1]
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        table.merge_small_files(grace_seconds=0)
    assert write_spy.call_count == 2
    for (writer, _), options in write_spy.call_args_list:
        assert not options.get("partitionBy") and "Exchange" not in get_physical_plan(
            writer._df
        )
    assert_rows_equal(table.read(), ROWS)
    assert single_file_folder in table.folders() and table.position() == 5
    assert len(list(Path(table.path).rglob("*.parquet"))) == 3


def test_failed_compaction_leaves_table_intact(table):
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, **options):
        original_write(writer, path, **options)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(DataFrameWriter, "parquet", write_then_fail), pytest.raises(
        RuntimeError, match="stopped by"
    ):
        table.merge_small_files(grace_seconds=0)
    assert_rows_equal(table.read(), ROWS)


def test_compaction_does_not_restore_superseded_rows(spark, table):
    table.replace_keys(
        spark.range(1).selectExpr("id", "2L AS part"), spark.range(6).filter("id != 2")
    )
    table.merge_small_files(grace_seconds=0)
    assert_rows_equal(table.read(), [(0, 2), (2, None), (6, 2)])
    assert "1" not in table.partitions()


def test_unpartitioned_table_is_compacted_to_target_file_size(spark, warehouse):
    table = warehouse.table("plain")
    table.append(spark.range(1200, numPartitions=12))
    total_bytes = sum(
        file.stat().st_size for file in Path(table.path).rglob("*.parquet")
    )
    table.merge_small_files(total_bytes // 3, grace_seconds=0)
    assert_rows_equal(table.read(), [(i,) for i in range(1200)])
    assert len(list(Path(table.path).rglob("*.parquet"))) == 3
