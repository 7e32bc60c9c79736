"""Data quality checks. Each returns a report; the `require_` functions raise if a report has failures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
)

from pitchworks.functions.cleansing import has_text
from pitchworks.functions.columns import all_not_null, row_fingerprint, record
from pitchworks.operators.reshape import create_literal_df, deduplicate_by_id, union_all
from pitchworks.schemas import TableSpec


class DataQualityError(ValueError):
    """Raised when data fails an enforced quality check."""


def not_empty_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    known_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return `position`, `table_name`, `row_count` and `passed` for each table, in the order given.

    Tables with a row count in `known_counts` are not scanned.
    """

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        if known_counts and name in known_counts:
            return create_literal_df(spark, [(known_counts[name],)], "row_count bigint")
        return df.select(count("*").alias("row_count"))

    if not tables:
        return create_literal_df(
            spark,
            [],
            "position int, table_name string, row_count bigint, passed boolean",
        )
    counts_df = union_all(
        count_rows(name, df).select(
            lit(position).alias("position"), lit(name).alias("table_name"), "row_count"
        )
        for position, (name, df) in enumerate(tables.items(), start=1)
    )
    return counts_df.withColumn("passed", col("row_count") > 0)


def require_not_empty(report_df: DataFrame) -> None:
    """Raise `DataQualityError` for the first empty table in a `not_empty_report`, if any."""
    first_failure = report_df.filter(~col("passed")).orderBy("position").first()
    if first_failure:
        raise DataQualityError(f"Table {first_failure.table_name} is empty")


def not_null_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the nulls in `df` for each required column of `spec`."""
    column_stats = array(
        *(
            record(
                table_name=lit(spec.name),
                column_name=lit(name),
                row_count=count("*"),
                null_rows=count_if(isnull(name)),
            )
            for name in spec.required
        )
    )
    counts_df = df.agg(column_stats.alias("columns")).select(inline("columns"))
    return counts_df.withColumn("passed", col("null_rows") == 0)


def require_not_null(report_df: DataFrame) -> None:
    """Raise `DataQualityError` listing the required columns with nulls in a `not_null_report`, if any."""
    error_messages = [
        f"{row.table_name}.{row.column_name} is null in {row.null_rows} of {row.row_count} rows"
        for row in report_df.filter(~col("passed")).collect()
    ]
    if error_messages:
        raise DataQualityError("; ".join(error_messages))


def repeated_keys(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]
) -> DataFrame:
    """Return the duplicate non-blank values in each declared key column.

    `versions` counts the distinct rows sharing a key value, so it is 1 for exact duplicates. Only the
    key and a row fingerprint are shuffled, and all tables share those shuffles.
    """
    key_values_df = union_all(
        _explode_key_values(tables[spec.name], spec) for spec in specs
    )
    return (
        key_values_df.filter(has_text("key_value"))
        .groupBy("table_name", "column_name", "key_value")
        .agg(count("*").alias("row_count"), count_distinct("content").alias("versions"))
        .filter(col("row_count") > 1)
    )


def _explode_key_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    key_structs = (
        record(column_name=lit(key), key_value=col(key).cast("string"))
        for key in spec.keys
    )
    return df.select(
        row_fingerprint(df.columns).alias("content"), array(*key_structs).alias("keys")
    ).select(lit(spec.name).alias("table_name"), inline("keys"), "content")


class ForeignKey(NamedTuple):
    """Child table columns that each reference the same parent table column."""

    child: str
    columns: Sequence[str]
    parent: str
    parent_column: str


def find_orphan_ids(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return foreign key values missing from their parent table, with reference counts per child table."""

    def get_referenced_ids(child_table: str) -> DataFrame:
        child_fks = [fk for fk in foreign_keys if fk.child == child_table]
        id_structs = (
            record(parent_table=lit(fk.parent), ids=array(*fk.columns))
            for fk in child_fks
        )
        return (
            deduplicate_by_id(
                tables[child_table], *(name for fk in child_fks for name in fk.columns)
            )
            .select(lit(child_table).alias("child_table"), inline(array(*id_structs)))
            .select("child_table", "parent_table", explode("ids").alias("missing_id"))
        )

    referenced_ids_df = union_all(
        map(get_referenced_ids, dict.fromkeys(fk.child for fk in foreign_keys))
    )
    parent_ids_df = union_all(
        tables[parent].select(
            lit(parent).alias("parent_table"), col(key).alias("missing_id")
        )
        for parent, key in dict.fromkeys(
            (fk.parent, fk.parent_column) for fk in foreign_keys
        )
    )
    return (
        referenced_ids_df.filter(all_not_null("missing_id"))
        .groupBy("child_table", "parent_table", "missing_id")
        .agg(count("*").alias("uses"))
        .join(
            parent_ids_df.distinct().withColumn("known", lit(True)),
            parent_ids_df.columns,
            "left",
        )
        .filter(isnull("known"))
        .select("child_table", "parent_table", "missing_id", "uses")
    )
