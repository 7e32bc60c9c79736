"""Record-level validation of incoming CSV files, so that invalid records can be quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from pitchworks.functions.cleansing import has_text, loaded_text, parse_plain_number
from pitchworks.schemas import TEXT
from pitchworks.sources.records import STANDARD_CSV, CsvFormat, assemble_records


def validate_landed_records(
    lines_df: DataFrame, schema: StructType, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Assemble and validate data records from the lines of a landing folder, adding `file_name` to each.

    A delivery is a single file or a `file_name=<name>` partition folder whose part files sort in
    record order and each start with a header.
    """
    records_df = (
        assemble_records(lines_df, csv_format).filter("NOT is_header").drop("is_header")
    )
    return validate_raw_records(
        records_df.withColumn("file_name", _extract_file_name(col("file_path"))),
        schema,
        csv_format,
    )


def _extract_file_name(url: Column) -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = percent_decode(url)
    partition_value = substring_index(substring_index(path, "/file_name=", -1), "/", 1)
    return when(
        path.contains("/file_name="), percent_decode(partition_value)
    ).otherwise(substring_index(path, "/", -1))


def validate_raw_records(
    records_df: DataFrame, schema: StructType, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Parse `raw_record` into typed columns and add `reason` and `column_name`, both null for valid records."""
    parsed_df = records_df.withColumn(
        "_fields", csv_format.fields("raw_record", schema.names)
    )
    numeric_cols = {
        f.name: parse_plain_number(f.name, f.dataType)
        for f in schema
        if f.dataType != TEXT
    }
    string_cols = {f.name: loaded_text(f.name) for f in schema if f.dataType == TEXT}
    first_invalid_column = coalesce(
        *(
            when(number.isNull() & has_text(name), name)
            for name, number in numeric_cols.items()
        ),
        lit(None).cast(TEXT),
    )
    reason = when(~col("_well_formed"), "field_count").when(
        isnotnull("column_name"), "bad_number"
    )
    return (
        parsed_df.select(*records_df.columns, "_fields.*")
        .withColumn("_well_formed", csv_format.is_record("raw_record", len(schema)))
        .withColumn("column_name", when(col("_well_formed"), first_invalid_column))
        .withColumns({"reason": reason, **numeric_cols, **string_cols})
        .drop("_well_formed")
    )
