"""Load delivered player files with either file-level rejection or record-level quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull

from pitchworks.operators.joins import anti_join
from pitchworks.operators.skew import repartition_if_few_splits
from pitchworks.schemas import PLAYER
from pitchworks.session import checkpoint
from pitchworks.sources.deliveries import validate_landed_records, validate_raw_records
from pitchworks.sources.records import STANDARD_CSV, CsvFormat, read_lines
from pitchworks.sources.warehouse import Warehouse

DELIVERED_PLAYERS_TABLE = "delivered_players"
REJECTED_FILES_TABLE = "rejected_player_files"
QUARANTINE_TABLE = "player_quarantine"
_QUARANTINE_COLUMNS = ["file_name", "record_no", "reason", "column_name", "raw_record"]


def stage_player_files(
    warehouse: Warehouse, landing_path: str, csv_format: CsvFormat = STANDARD_CSV
) -> None:
    """Load the fully valid files in `landing_path` and record the rest with error counts by reason."""
    lines_df = read_lines(warehouse.spark.read, landing_path, csv_format)
    validated_df = checkpoint(
        validate_landed_records(lines_df, PLAYER.schema, csv_format).select(
            "file_name", "reason", *PLAYER.columns
        )
    )
    rejected_files_df = (
        validated_df.filter(isnotnull("reason"))
        .groupBy("file_name")
        .agg(
            count_if(col("reason") == "field_count").alias("bad_field_counts"),
            count_if(col("reason") == "bad_number").alias("bad_numbers"),
        )
    )
    warehouse.table(REJECTED_FILES_TABLE).replace(rejected_files_df)
    accepted_df = anti_join(
        validated_df, warehouse.read(REJECTED_FILES_TABLE), ["file_name"]
    )
    warehouse.table(DELIVERED_PLAYERS_TABLE).replace(
        accepted_df.select("file_name", *PLAYER.columns)
    )


def load_or_quarantine_player_records(
    warehouse: Warehouse, records_df: DataFrame
) -> None:
    """Load valid records and quarantine invalid ones with their location, reason and raw text.

    `records_df` must have `file_name`, `record_no` (1 is the header) and `raw_record` columns.
    """
    data_df = (
        repartition_if_few_splits(records_df)
        .filter(col("record_no") != 1)
        .select("file_name", "record_no", "raw_record")
    )
    validated_df = checkpoint(validate_raw_records(data_df, PLAYER.schema))
    is_invalid = isnotnull("reason")
    warehouse.replace_all(
        {
            QUARANTINE_TABLE: validated_df.filter(is_invalid).select(
                _QUARANTINE_COLUMNS
            ),
            DELIVERED_PLAYERS_TABLE: validated_df.filter(~is_invalid).select(
                "file_name", *PLAYER.columns
            ),
        }
    )
