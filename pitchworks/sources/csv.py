"""Read and write CSV tables using the parsing rules in `records`. A path may be a file or a folder."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from pitchworks.functions.cleansing import cast_csv_field
from pitchworks.functions.columns import quoted
from pitchworks.sources.records import (
    STANDARD_CSV,
    CsvFormat,
    read_first_record,
    read_lines,
    assemble_records,
    peek_first_line,
)

# Type inference patterns, with numeric types ordered from narrowest to widest. The first match wins.
_NUMERIC_PATTERNS = {
    "bigint": r"[+-]?\d{1,18}",
    "decimal(38,0)": r"[+-]?\d{1,38}",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity",
}
_TYPE_PATTERNS = {**_NUMERIC_PATTERNS, "boolean": "(?i)true|false"}
_INFERRED_TYPES = [*_TYPE_PATTERNS, "string"]

# Column metadata key for the non-null count recorded during schema inference.
NON_NULL_COUNT_KEY = "filled"


def _fields(
    records_df: DataFrame, column_names: list[str], csv_format: CsvFormat
) -> DataFrame:
    """Parse data records into string columns. A malformed record fails any action that reads the rows."""
    malformed_error = raise_error(
        concat(lit("Malformed record in "), "file_path", lit(": "), "raw_record")
    )
    valid_record = when(
        csv_format.is_record("raw_record", len(column_names)), col("raw_record")
    ).otherwise(malformed_error)
    return records_df.filter("NOT is_header").select(
        inline(array(csv_format.fields(valid_record, column_names)))
    )


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Read CSV fields into `schema` by position, ignoring the header names.

    Fields are read as strings and cleansed before casting, so blank numbers become null. A stray or
    unclosed quote, a wrong field count or a malformed number fails the action that reads it.
    """
    lines_df = read_lines(spark.read, path, csv_format)
    fields_df = _fields(
        assemble_records(lines_df, csv_format, peek_first_line(lines_df, csv_format)),
        schema.names,
        csv_format,
    )
    return fields_df.withColumns(
        {field.name: cast_csv_field(field.name, field.dataType) for field in schema}
    )


def read_inferred(
    spark: SparkSession, path: str, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Read CSV with column names from the header and types inferred from a full scan.

    A column is numeric or boolean if all its values are, and string otherwise. Empty fields are null.
    The same scan records each column's non-null count in its metadata under `NON_NULL_COUNT_KEY`.
    """
    lines_df = read_lines(spark.read, path, csv_format)
    first_line = peek_first_line(lines_df, csv_format)
    records_df = assemble_records(lines_df, csv_format, first_line)
    first_record = (
        read_first_record(lines_df, records_df, csv_format, first_line) or '""'
    )
    first_fields = next(csv.reader([first_record], delimiter=csv_format.delimiter))
    lowercase_names = [name.lower() for name in first_fields]
    column_names = [
        (
            name
            if csv_format.header_lines
            and name
            and lowercase_names.count(name.lower()) == 1
            else f"_c{index}"
        )
        for index, name in enumerate(first_fields)
    ]
    fields_df = _fields(records_df, column_names, csv_format)

    cells_df = fields_df.selectExpr("posexplode(array(*)) AS (at, text)").filter(
        col("text") != ""
    )
    type_index_col = coalesce(
        *(
            when(col("text").rlike(rf"\A(?:{pattern})\z"), index)
            for index, pattern in enumerate(_TYPE_PATTERNS.values())
        ),
        lit(_INFERRED_TYPES.index("string")),
    )
    type_counts = {name: {} for name in column_names}
    for column_index, type_index, count in (
        cells_df.groupBy("at", type_index_col).count().collect()
    ):
        type_counts[column_names[column_index]][_INFERRED_TYPES[type_index]] = count
    return fields_df.select(
        *(_cast_to_inferred_type(name, type_counts[name]) for name in column_names)
    )


def _cast_to_inferred_type(name: str, type_counts: dict[str, int]) -> Column:
    """Cast a string column to the type that fits all its values, given the value count per inferred type."""
    typed_col = expr(
        f"CAST(nullif({quoted(name)}, '') AS {_get_widest_type(list(type_counts))})"
    )
    return typed_col.alias(
        name, metadata={NON_NULL_COUNT_KEY: sum(type_counts.values())}
    )


def _get_widest_type(dtypes: list[str]) -> str:
    if dtypes and _NUMERIC_PATTERNS.keys() >= set(dtypes):
        return max(dtypes, key=list(_NUMERIC_PATTERNS).index)
    return dtypes[0] if len(dtypes) == 1 else "string"


def write_csv(df: DataFrame, path: str, csv_format: CsvFormat = STANDARD_CSV) -> None:
    """Write `df` to a new folder of CSV part files that round-trip through this module's readers."""
    if csv_format.header_lines > 1:
        raise ValueError("An export has one header line or none")
    writer = df.write.options(**csv_format.options())
    writer.csv(path, header=csv_format.header_lines > 0, lineSep=csv_format.line_end)
