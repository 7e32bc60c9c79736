"""Load and table maintenance jobs over a folder of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    trunc,
    zeroifnull,
)

from pitchworks.functions.columns import row_fingerprint, flag, total
from pitchworks.functions.dates import utc_day, week_block
from pitchworks.listening import star
from pitchworks.listening.inputs import load_star_inputs
from pitchworks.operators.reshape import union_all
from pitchworks.plans import player_files
from pitchworks.plans.loads import ConstraintViolationError, insert_query
from pitchworks.schemas import (
    PLAYER_RECORDS,
    SONGPLAYS,
    STAGING_EVENTS,
    USERS,
    TableSpec,
)
from pitchworks.sources.batches import iter_pending_batches
from pitchworks.sources.parquet import read_raw_sources, sources
from pitchworks.sources.warehouse import TARGET_FILE_BYTES, Warehouse


class SqlLoad(NamedTuple):
    """A user-supplied query with its target table, target columns and write mode."""

    target: TableSpec
    query: str
    columns: Sequence[str] | None = None
    reload: bool = False


_USERS_QUERY = "SELECT DISTINCT userid, firstname, lastname, gender, level FROM plays WHERE userid IS NOT NULL"
_PAIRS_QUERY = "SELECT DISTINCT {}, userid FROM staging_events WHERE userid IS NOT NULL"

# Loads for the listening star schema. Some deliberately violate table constraints and must be rejected.
STAR_LOADS = (
    SqlLoad(
        SONGPLAYS,
        "SELECT * FROM matched_plays WHERE playid IS NOT NULL AND userid IS NOT NULL",
        reload=True,
    ),
    SqlLoad(SONGPLAYS, "SELECT * FROM matched_plays", reload=True),
    SqlLoad(USERS, _USERS_QUERY),
    SqlLoad(USERS, _PAIRS_QUERY.format("level"), ["level", "userid"]),
    SqlLoad(USERS, _PAIRS_QUERY.format("lastname"), ["last_name", "userid"]),
    SqlLoad(USERS, _USERS_QUERY, reload=True),
)


def csv_reject_report(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the valid delivered player records and return the rejected ones with location and reason."""
    warehouse = Warehouse(spark, target)
    player_files.load_or_quarantine_player_records(
        warehouse, *sources(spark, folder, PLAYER_RECORDS)
    )
    return warehouse.read(player_files.QUARANTINE_TABLE)


def declared_sql_loads(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    loads: Sequence[SqlLoad] = STAR_LOADS,
) -> DataFrame:
    """Run SQL loads in order and report whether each was accepted, with the resulting table statistics.

    Queries can reference the raw `staging_events`, the loaded `plays`, and `matched_plays`, which has
    the fact table's columns.
    """
    warehouse, (plays, catalogue) = Warehouse(spark, target), load_star_inputs(
        spark, folder
    )
    tables = read_raw_sources(spark, folder, STAGING_EVENTS)
    tables |= {"plays": plays, "matched_plays": star.songplays(plays, catalogue)}
    warehouse.create([load.target for load in loads])

    def run_load(load_no: int, load: SqlLoad) -> DataFrame:
        try:
            input_count, violation_count = (
                insert_query(
                    warehouse,
                    load.target,
                    load.query,
                    tables,
                    load.columns,
                    load.reload,
                ),
                0,
            )
        except ConstraintViolationError as error:
            input_count, violation_count = error.offered, error.violations
        target_df = warehouse.read(load.target.name)
        string_columns = [name for name, dtype in target_df.dtypes if dtype == "string"]
        return target_df.select(
            lit(load_no).alias("load_no"),
            lit(load.target.name).alias("table_name"),
            lit(input_count).cast("long").alias("offered"),
            lit(violation_count).cast("long").alias("violations"),
            lit(not violation_count).alias("accepted"),
            count("*").alias("row_count"),
            total(sum(flag(isnull(name)) for name in target_df.columns)).alias(
                "null_cells"
            ),
            total(
                sum((zeroifnull(octet_length(name)) for name in string_columns), lit(0))
            ).alias("text_bytes"),
        )

    return union_all(
        run_load(load_no, load) for load_no, load in enumerate(loads, start=1)
    )


def compact_event_log(
    spark: SparkSession,
    folder: str,
    file_bytes: int = TARGET_FILE_BYTES,
    grace_seconds: float = 0,
) -> DataFrame:
    """Append weekly event batches to a new month-partitioned table, compact it and return monthly statistics."""
    [events] = sources(spark, folder, STAGING_EVENTS)
    month = trunc(utc_day("ts"), "month")
    table = Warehouse(spark).table("event_log", "month")
    table.create(events.withColumn("month", month).schema)
    for batch in iter_pending_batches(events, "log_date", week_block):
        table.append(batch.rows.withColumn("month", month), batch.position)
    table.merge_small_files(file_bytes, grace_seconds)

    monthly_stats_df = (
        table.read()
        .groupBy("month")
        .agg(
            count("*").alias("row_count"),
            count_distinct(row_fingerprint(events.columns)).alias("distinct_rows"),
            count_distinct("log_date").alias("log_dates"),
        )
    )
    data_files_df = spark.read.load(
        table.path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    partition_month = regexp_extract("path", "/month=([^/]+)/[^/]+$", 1).try_cast(
        "date"
    )
    file_counts_df = data_files_df.groupBy(partition_month.alias("folder")).agg(
        count("*").alias("files")
    )
    return monthly_stats_df.join(
        file_counts_df, col("month").eqNullSafe(col("folder"))
    ).drop("folder")
