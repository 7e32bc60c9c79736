"""Table profiling: column statistics and the data loss that the load rules would cause."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    octet_length,
    posexplode,
    rint,
    sha2,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from pitchworks.functions.cleansing import has_text, loaded_text
from pitchworks.functions.columns import row_fingerprint, quoted, total
from pitchworks.operators.reshape import create_literal_df, union_all

_DIGEST_LENGTH = 64


class _UnpivotedColumns:
    """The columns of several tables, unpivoted to one (`column_no`, `value`) row per cell.

    This lets hundreds of columns share one small aggregation while preserving their data types.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self._spark = spark
        self._tables = tables
        self._columns = sorted(
            (table, dtype, name)
            for table, df in tables.items()
            for name, dtype in df.dtypes
        )
        self.kinds = {dtype for _, dtype, _ in self._columns}

    def of_kind(self, dtype: str) -> DataFrame:
        """Unpivot all columns of the given Spark data type."""
        dfs = []
        for table, df in self._tables.items():
            matching_columns = [
                column for column in self._columns if column[:2] == (table, dtype)
            ]
            if matching_columns:
                columns_sql = ", ".join(quoted(name) for _, _, name in matching_columns)
                dfs.append(
                    df.selectExpr(f"posexplode(array({columns_sql}))").selectExpr(
                        f"pos + {self._columns.index(matching_columns[0])} AS column_no",
                        "col AS value",
                    )
                )
        return union_all(dfs)

    def report(self, counts_df: DataFrame, dtypes: Collection[str]) -> DataFrame:
        """Replace `column_no` in `counts_df` with table and column names, filling missing counts with zero."""
        names_df = create_literal_df(
            self._spark,
            [
                (index, table, name)
                for index, (table, dtype, name) in enumerate(self._columns)
                if dtype in dtypes
            ],
            "column_no int, table_name string, column_name string",
        )
        return names_df.join(counts_df, "column_no", "left").drop("column_no").fillna(0)


def null_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, null, blank string and exact distinct counts for every column."""
    unpivoted = _UnpivotedColumns(spark, tables)
    value, frequency = col("value"), col("count")

    def compute_counts(dtype: str) -> DataFrame:
        is_blank, group_key = lit(False), value
        if dtype == "string":
            is_blank = value.isNotNull() & ~has_text("value")
            # Group long strings by their hash to avoid shuffling the full values.
            is_long = octet_length(value) >= _DIGEST_LENGTH
            group_key = when(is_long, sha2(value, 256)).otherwise(value)
        return (
            unpivoted.of_kind(dtype)
            .groupBy("column_no", group_key.alias("value"), is_blank.alias("blank"))
            .count()
            .groupBy("column_no")
            .agg(
                F.sum(frequency).alias("row_count"),
                F.sum(when(value.isNull(), frequency)).alias("nulls"),
                F.sum(when(col("blank"), frequency)).alias("blanks"),
                count(value).alias("distinct_values"),
            )
        )

    return unpivoted.report(
        union_all(map(compute_counts, sorted(unpivoted.kinds))), unpivoted.kinds
    )


def profile_load_losses(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the values that a load would nullify, truncate or round in each string and double column."""
    unpivoted = _UnpivotedColumns(spark, tables)
    value = col("value")
    loss_dfs = [
        create_literal_df(
            spark, [], "column_no int, blank boolean, cut int, fraction boolean"
        )
    ]
    if "string" in unpivoted.kinds:
        is_blank = value.isNotNull() & ~has_text("value")
        truncated_bytes = octet_length(value) - octet_length(loaded_text("value"))
        loss_dfs.append(
            unpivoted.of_kind("string").select(
                "column_no", is_blank.alias("blank"), truncated_bytes.alias("cut")
            )
        )
    if "double" in unpivoted.kinds:
        has_fraction = value != rint(value)
        loss_dfs.append(
            unpivoted.of_kind("double").select(
                "column_no", has_fraction.alias("fraction")
            )
        )
    counts_df = (
        union_all(loss_dfs)
        .groupBy("column_no")
        .agg(
            count_if("blank").alias("blanked"),
            count_if(col("cut") > 0).alias("truncated"),
            F.sum("cut").alias("bytes_lost"),
            count_if("fraction").alias("rounded"),
        )
    )
    return unpivoted.report(counts_df, ("string", "double"))


def profile_column_types(
    tables: Mapping[str, DataFrame],
    non_null_counts: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Return each column's position, non-null count and type category, for tables with inferred schemas.

    A table is not scanned if `non_null_counts` already holds its per-column counts.
    """

    def count_non_nulls(table: str, df: DataFrame) -> DataFrame:
        if non_null_counts and table in non_null_counts:
            return create_literal_df(
                df.sparkSession, [(non_null_counts[table],)], "counts array<bigint>"
            )
        counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
        return df.selectExpr(f"array({counts_sql}) AS counts")

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        def lookup_by_position(values: list[str]) -> Column:
            return lit(values)[col("pos")]

        type_category = lookup_by_position(
            [_get_type_category(field.dataType) for field in df.schema]
        )
        return (
            count_non_nulls(table, df)
            .select(posexplode("counts").alias("pos", "filled"))
            .select(
                lit(table).alias("table_name"),
                (col("pos") + 1).alias("position"),
                lookup_by_position(df.columns).alias("column_name"),
                "filled",
                when(col("filled") == 0, "empty")
                .otherwise(type_category)
                .alias("kind"),
                lookup_by_position([dtype for _, dtype in df.dtypes]).alias(
                    "inferred_type"
                ),
            )
        )

    return union_all(profile_table(table, df) for table, df in tables.items())


def _get_type_category(dtype: DataType) -> str:
    if isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    ):
        return "integer"
    return "fractional" if isinstance(dtype, NumericType) else "other"


def compute_control_totals(
    tables: Mapping[str, DataFrame], distinct_rows: bool = False
) -> DataFrame:
    """Compute per-table control totals for reconciling a load with its source.

    Returns `row_count`, `null_cells`, `text_bytes` and `decimal_sum`. Enabling `distinct_rows` adds
    a distinct row count, which shuffles one fingerprint per row.
    """

    def compute_row_totals(table: str, df: DataFrame) -> DataFrame:
        def sum_across_columns(sql_template: str, type_class: type) -> Column:
            names = [
                quoted(field.name)
                for field in df.schema
                if isinstance(field.dataType, type_class)
            ]
            return expr(" + ".join(["0L", *map(sql_template.format, names)]))

        return df.select(
            lit(table).alias("table_name"),
            sum_across_columns("int(isnull({}))", DataType).alias("nulls"),
            sum_across_columns("ifnull(octet_length({}), 0)", StringType).alias(
                "bytes"
            ),
            sum_across_columns("ifnull({}, 0)", DecimalType).alias("decimals"),
            *([row_fingerprint(df.columns).alias("content")] if distinct_rows else []),
        )

    spark = next(iter(tables.values())).sparkSession
    table_names_df = create_literal_df(
        spark, [(table,) for table in tables], "table_name string"
    )
    return (
        union_all(
            [
                table_names_df,
                *(compute_row_totals(table, df) for table, df in tables.items()),
            ]
        )
        .groupBy("table_name")
        .agg(
            count("nulls").alias("row_count"),
            *(
                [count_distinct("content").alias("distinct_rows")]
                if distinct_rows
                else []
            ),
            total("nulls").alias("null_cells"),
            total("bytes").alias("text_bytes"),
            total("decimals").cast("decimal(38,0)").alias("decimal_sum"),
        )
    )
