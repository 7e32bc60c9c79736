"""Tests for tables, CSV files, the database and the shared directory. Malformed input is synthetic."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from pitchworks import session
from pitchworks.operators.reshape import create_literal_df
from pitchworks.plans import loads, player_files
from pitchworks.plans.explore import explore_files
from pitchworks.quality.checks import (
    DataQualityError,
    not_empty_report,
    require_not_empty,
)
from pitchworks.schemas import COUNTRY, LEAGUE, PLAYER_RECORDS, USERS
from pitchworks.sources.csv import read_csv_with_schema, write_csv
from pitchworks.sources.files import JsonRecordStore
from pitchworks.sources.records import CsvFormat
from pitchworks.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal
from tests.helpers import make_dataframe


def _make_failing_dataframe(spark):
    return spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("lost")).alias("id")
    )


class TestTable:
    def test_replace_overwrites_rows_and_schema_without_affecting_existing_readers(
        self, spark, warehouse
    ):
        snapshot_df = warehouse.save("t", spark.range(2))
        warehouse.table("t").replace(
            snapshot_df.select((col("id") + 10).alias("other"))
        )
        assert_rows_equal(snapshot_df, [(0,), (1,)])
        assert_rows_equal(
            Warehouse(spark, warehouse.path).read("t").select("other"), [(10,), (11,)]
        )

    @pytest.mark.parametrize("write", ["replace", "append"])
    def test_failed_write_preserves_rows_and_position(self, spark, warehouse, write):
        table = warehouse.table("t")
        table.replace(spark.range(2), position=1)
        with pytest.raises(Exception, match="lost"):
            getattr(table, write)(_make_failing_dataframe(spark), position=2)
        assert_rows_equal(table.read(), [(0,), (1,)])
        assert table.has_applied(1) and not table.has_applied(2)

    def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
        self, spark, warehouse
    ):
        table = warehouse.table("t", "part")
        table.replace(
            create_literal_df(
                spark, [(1, "a"), (2, "b"), (3, "c")], "part int, note string"
            )
        )
        untouched_dir = table.folders()[0]
        table.replace_partitions(
            create_literal_df(spark, [(2, "new")], "part int, note string"), [2, 3]
        )
        assert_rows_equal(table.read(), [(1, "a"), (2, "new")])
        assert_rows_equal(table.read([2]), [(2, "new")])
        assert untouched_dir in table.folders() and table.partitions() == {"1", "2"}

    @pytest.mark.parametrize("partition_by", [None, "part"])
    def test_compaction_preserves_rows_and_position(
        self, spark, warehouse, partition_by
    ):
        table = warehouse.table("t", partition_by)
        rows = [(1, "a"), (1, "a"), (2, "b"), (1, "c")]
        for position, row in enumerate(rows):
            table.append(
                create_literal_df(spark, [row], "part int, note string"), position
            )
        table.compact(max_folders=2)
        assert_rows_equal(table.read(), rows)
        assert (len(table.folders()), table.position()) == (2 if partition_by else 1, 3)

    def test_replace_keys_defers_rewrite_until_compaction(self, spark, warehouse):
        table = warehouse.table("t")
        table.replace(spark.range(4).withColumn("version", lit(0)))
        [base_dir] = table.folders()
        for version in range(1, 7):
            table.replace_keys(
                spark.range(1).withColumn("version", lit(version)), spark.range(2)
            )
            assert table.read().count() == 3
        for is_compacted in (False, True):
            assert_rows_equal(warehouse.read("t"), [(0, 6), (2, 0), (3, 0)])
            assert (base_dir in table.folders()) != is_compacted
            table.compact(max_folders=1)

    def test_clean_up_removes_only_superseded_directories_from_current_run(
        self, spark, warehouse
    ):
        warehouse.save("t", spark.range(1))
        table, data_dirs = warehouse.table("t"), warehouse.table("t").folders()
        for row_count in (2, 3):
            table.replace(spark.range(row_count))
            data_dirs += table.folders()
        for grace_seconds, expected_exists in (
            (60, [True, True, True]),
            (0, [True, False, True]),
        ):
            table.clean_up(grace_seconds)
            assert [
                Path(data_dir).exists() for data_dir in data_dirs
            ] == expected_exists

    def test_append_rejects_schema_mismatch(self, spark, warehouse):
        warehouse.create([COUNTRY])
        with pytest.raises(ValueError, match="holds struct"):
            warehouse.table("country").append(spark.range(1))

    def test_create_skips_or_raises_on_existing_table(self, spark, warehouse):
        warehouse.save("league", spark.range(1))
        with pytest.raises(FileExistsError, match="league"):
            warehouse.create([COUNTRY, LEAGUE], if_absent=False)
        with pytest.raises(FileNotFoundError):
            warehouse.read("country")
        warehouse.create([COUNTRY, LEAGUE])
        assert (warehouse.read("country").schema, warehouse.read("league").count()) == (
            COUNTRY.schema,
            1,
        )


def test_record_store_rejects_duplicate_names(spark, tmp_path):
    store = JsonRecordStore(spark, str(tmp_path))
    for number in range(1, 12):
        assert store.last_number("n") == number - 1
        store.add(f"n-{number}", {"number": number})
    with pytest.raises(FileExistsError):
        store.add("n-3", {})
    assert store.read("n-3") == {"number": 3}


def test_cleanup_context_removes_only_its_own_scratch_tables(spark):
    outer_file = session.stored(spark.range(1)).inputFiles()[0]
    with session.tidily(spark):
        inner_file = session.stored(spark.range(1)).inputFiles()[0]
    assert (
        Path.from_uri(outer_file).exists()
        and not Path.from_uri(inner_file).parent.exists()
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.scratch_folder(configured_spark).startswith(
        "hdfs:///shared/pitchworks-"
    )


@pytest.mark.parametrize(
    ("master", "alone"),
    [("local", True), ("local[8]", True), ("local-cluster[2,1,1024]", False)],
)
def test_is_local_mode_matches_only_single_process_masters(master, alone):
    assert (
        session.is_local_mode(
            SimpleNamespace(sparkContext=SimpleNamespace(master=master))
        )
        == alone
    )


class TestCsv:
    def test_fields_are_mapped_by_position_and_cleansed(self, spark, tmp_path):
        (tmp_path / "c.csv").write_text(
            'name,id\n1,"a ""q"",\nb"\n ,  pad \n 3 ,"  "\n4,' + "é" * 200
        )
        df = read_csv_with_schema(spark, str(tmp_path / "c.csv"), COUNTRY.schema)
        assert_rows_equal(
            df, [(1, 'a "q",\nb'), (None, "  pad "), (3, None), (4, "é" * 128)]
        )

    def test_custom_format_round_trips(self, spark, tmp_path):
        rows = [(1, "a;b"), (2, 'say "c"')]
        path = str(tmp_path / "c.csv")
        csv_format = CsvFormat(delimiter=";", header_lines=0)
        write_csv(
            create_literal_df(spark, rows, "id bigint, name string"), path, csv_format
        )
        assert_rows_equal(
            read_csv_with_schema(spark, path, COUNTRY.schema, csv_format), rows
        )

    @pytest.mark.parametrize(
        "record", ["7.0,a", "abc,a", "9" * 20 + ",a", "1", "1,a,b"]
    )
    def test_invalid_record_fails_load_and_preserves_existing_rows(
        self, spark, warehouse, tmp_path, record
    ):
        warehouse.save(
            "country", create_literal_df(spark, [(5, "old")], "id bigint, name string")
        )
        (tmp_path / "c.csv").write_text(f"id,name\n1,fine\n{record}\n")
        with pytest.raises(Exception, match="Column id takes bigint|Malformed record"):
            loads.stage_table(warehouse, COUNTRY, str(tmp_path / "c.csv"))
        assert_rows_equal(warehouse.read("country"), [(5, "old")])

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_reads_multiline_records_across_file_splits(
        self, spark, tmp_path, line_end
    ):
        names = ["plain", 'a "q"; b', "two\nlines", '\n\n"\n1;"x"\r\n', "é" * 99]
        rows = [(i, names[i % 5]) for i in range(400)]
        with open(tmp_path / "c.csv", "w", newline="") as file:
            csv.writer(file, delimiter=";", lineterminator=line_end).writerows(
                [("id", "long\nname"), *rows]
            )
        with session.configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            csv_format = CsvFormat(delimiter=";")
            assert_rows_equal(
                read_csv_with_schema(
                    spark, str(tmp_path / "c.csv"), COUNTRY.schema, csv_format
                ),
                rows,
            )

    @pytest.mark.parametrize(
        "records",
        ["1,a,b", '1,"open\n2,b', '1,5"\n2,6"', '1,"open' + "\n2,b" * 100_001],
        ids=["extra field", "unclosed quote", "stray quotes", "endless record"],
    )
    def test_read_raises_on_malformed_records(self, spark, tmp_path, records):
        (tmp_path / "c.csv").write_text(f"id,name\n{records}\n")
        with pytest.raises(Exception, match="Malformed record"):
            read_csv_with_schema(
                spark, str(tmp_path / "c.csv"), COUNTRY.schema
            ).collect()

    def test_explore_files_prints_rows_and_profiles_column_types(
        self, spark, tmp_path, capsys
    ):
        (tmp_path / "c.csv").write_text(
            "a,b,c,d,e\n1,1,2015-08-08,, \n99999999999999999999,2.0,,,\n"
        )
        profile_df = explore_files(spark, {"c": str(tmp_path / "c.csv")}).drop(
            "table_name", "inferred_type"
        )
        expected = [
            (1, "a", 2, "integer"),
            (2, "b", 2, "fractional"),
            (3, "c", 1, "other"),
            (4, "d", 0, "empty"),
        ]
        assert_rows_equal(profile_df, [*expected, (5, "e", 1, "other")])
        assert "2015-08-08" in capsys.readouterr().out


class TestPlayerDeliveries:
    def test_invalid_record_rejects_entire_file(self, warehouse, tmp_path):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        valid_record = '1,2,"Lo,\nZib",3,1990-01-01,182.5,\n'
        for file_name, records in {
            "ok 1+1.csv": valid_record * 2,
            "short.csv": valid_record + "1,2",
            "bare.csv": "",
        }.items():
            (landing_dir / file_name).write_text("header\n" + records)
        player_files.stage_player_files(warehouse, str(landing_dir))
        expected_row = ("ok 1+1.csv", 1, 2, "Lo,\nZib", 3, "1990-01-01", 183, None)
        assert_rows_equal(
            warehouse.read(player_files.DELIVERED_PLAYERS_TABLE), [expected_row] * 2
        )
        assert_rows_equal(
            warehouse.read(player_files.REJECTED_FILES_TABLE), [("short.csv", 1, 0)]
        )

    def test_invalid_records_are_quarantined_individually(self, spark, warehouse):
        raw_records = [
            "header",
            "1,2,a,3,b,4,5",
            "1,x,a,y,b,4,5",
            '1,2,a"a,3,b,4,5',
            "",
            "x,2,a,3,b,4",
        ]
        records = [
            {"file_name": "f", "record_no": i + 1, "raw_record": raw_record}
            for i, raw_record in enumerate(raw_records)
        ]
        player_files.load_or_quarantine_player_records(
            warehouse, make_dataframe(spark, PLAYER_RECORDS, records)
        )
        quarantine_df = warehouse.read(player_files.QUARANTINE_TABLE).select(
            "record_no", "reason", "column_name"
        )
        assert_rows_equal(
            quarantine_df,
            [
                (3, "bad_number", "player_api_id"),
                *((record_no, "field_count", None) for record_no in (4, 5, 6)),
            ],
        )
        assert_rows_equal(
            warehouse.read(player_files.DELIVERED_PLAYERS_TABLE),
            [("f", 1, 2, "a", 3, "b", 4, 5)],
        )


class TestLoads:
    def test_append_duplicates_rows_reload_overwrites_and_strict_raises(
        self, spark, warehouse
    ):
        users_df = make_dataframe(spark, USERS, [{"userid": 1}, {"level": "free"}])

        def get_row_counts():
            return (
                warehouse.read("users").count(),
                warehouse.read("users_set_aside").count(),
            )

        loads.load_table(warehouse, USERS, users_df)
        loads.load_table(warehouse, USERS, users_df)
        with pytest.raises(
            DataQualityError, match="users.userid is null in 1 of 2 rows"
        ):
            loads.load_table(warehouse, USERS, users_df, reload=True, strict=True)
        assert get_row_counts() == (2, 2)
        loads.load_table(warehouse, USERS, users_df, reload=True)
        assert get_row_counts() == (1, 1)

    def test_query_columns_map_to_target_columns_by_position(self, spark, warehouse):
        warehouse.create([LEAGUE])
        table = warehouse.table("league")
        source_tables = {"numbers": spark.range(1)}
        query = "SELECT '{a}' AS id, int(id + :step) AS name FROM numbers; "
        for reload in (False, False, True, False):
            loads.load_query(
                table,
                query,
                source_tables,
                ["name", "id"],
                reload,
                arguments={"step": 4},
            )
        assert_rows_equal(table.read(), [(4, None, "{a}")] * 2)
        assert not spark.catalog.tableExists("numbers")
        for columns, expected_error in (
            (["name"], "2 query columns for 1"),
            (["name", "typo"], "no column typo"),
        ):
            with pytest.raises(ValueError, match=expected_error):
                loads.load_query(
                    table, query, source_tables, columns, arguments={"step": 4}
                )

    def test_require_not_empty_reports_first_empty_table(self, spark):
        tables = {
            "nulls": make_dataframe(spark, COUNTRY, [{}]),
            "zeta": spark.range(0),
            "alpha": spark.range(0),
        }
        with pytest.raises(DataQualityError, match="Table zeta is empty"):
            require_not_empty(not_empty_report(spark, tables))
        require_not_empty(not_empty_report(spark, {}))
