"""Helpers for loading tables from CSV files, fact or dimension DataFrames, and SQL queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_if, isnull, octet_length, size
from pyspark.sql.types import StructType

from pitchworks.functions.columns import (
    ColumnLike,
    all_not_null,
    matching_labels,
    quoted,
)
from pitchworks.operators.joins import semi_join_with_pushdown
from pitchworks.operators.reshape import (
    sort_with_tiebreaker,
    get_latest_records,
    create_literal_df,
)
from pitchworks.quality.checks import (
    DataQualityError,
    not_null_report,
    require_not_null,
)
from pitchworks.schemas import TEXT, MAX_TEXT_BYTES, TableSpec
from pitchworks.session import run_concurrently, stored, tidily
from pitchworks.sources.csv import read_csv_with_schema
from pitchworks.sources.records import STANDARD_CSV, CsvFormat
from pitchworks.sources.warehouse import Position, Table, Warehouse

FAILED_DELIVERIES_TABLE = "failed_deliveries"


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from `table`."""
    return f"{table}_set_aside"


def append_or_overwrite(
    table: Table, rows: DataFrame, reload: bool, position: Position = None
) -> None:
    """Append to a table, or overwrite it if `reload` is set. No-op if `position` is already applied."""
    if table.has_applied(position):
        return
    if reload:
        table.replace(rows, position)
    else:
        table.append(rows, position)


def stage_table(
    warehouse: Warehouse,
    spec: TableSpec,
    path: str,
    csv_format: CsvFormat = STANDARD_CSV,
) -> None:
    """Overwrite a table from a CSV export. Any malformed record fails the load and leaves it unchanged."""
    with tidily(warehouse.spark):
        warehouse.table(spec.name).replace(
            read_csv_with_schema(warehouse.spark, path, spec.schema, csv_format)
        )


def stage_deliveries(
    warehouse: Warehouse, deliveries: Sequence[tuple[TableSpec, str, CsvFormat]]
) -> None:
    """Stage several tables concurrently, recording failures and reasons in `FAILED_DELIVERIES_TABLE`."""

    def try_stage_table(
        spec: TableSpec, path: str, csv_format: CsvFormat
    ) -> tuple | None:
        try:
            return stage_table(warehouse, spec, path, csv_format)
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            return spec.name, path, error.getMessageParameters()["errorMessage"]

    warehouse.create([spec for spec, _, _ in deliveries])
    failures = filter(
        None,
        run_concurrently(
            warehouse.spark,
            [partial(try_stage_table, *delivery) for delivery in deliveries],
        ),
    )
    failures_df = create_literal_df(
        warehouse.spark, failures, "table_name string, path string, reason string"
    )
    warehouse.table(FAILED_DELIVERIES_TABLE).replace(failures_df)


def load_table(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    reload: bool = False,
    strict: bool = False,
    position: Position = None,
) -> None:
    """Append rows to the table defined by `spec`, or overwrite it if `reload` is set.

    Rows with a null in a required column go to the quarantine table. With `strict` they fail the
    load before anything is written.
    """
    rows = align_columns_by_position(rows.select(spec.columns), spec.schema)
    has_required_values = all_not_null(*spec.required)
    if spec.required:
        if strict:
            require_not_null(not_null_report(rows, spec))
        append_or_overwrite(
            warehouse.table(quarantine_table_name(spec.name)),
            rows.filter(~has_required_values),
            reload,
            position,
        )
    append_or_overwrite(
        warehouse.table(spec.name), rows.filter(has_required_values), reload, position
    )


def count_rows_per_partition(rows: DataFrame, partition_col: ColumnLike) -> dict:
    """Return row counts by partition. Safe to collect: partitions are few (days, years or hash buckets)."""
    return dict(rows.groupBy(partition_col).count().collect())


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position: Position = None,
    sum_columns: Sequence[str] = (),
) -> None:
    """Merge rows into a table, keeping the latest record per key by `order_by` and summing `sum_columns`.

    Only keys present in the batch are rewritten. Any partition column must be determined by the keys.
    """
    if table.has_applied(position):
        return
    sums = {name: name for name in sum_columns}
    with tidily(table.spark):
        updates_df = stored(get_latest_records(rows, keys, order_by, sums))
        table.create(updates_df.schema)
        partition_counts = (
            count_rows_per_partition(updates_df, table.partition_by)
            if table.partition_by
            else None
        )
        existing_df = stored(
            semi_join_with_pushdown(table.read(partition_counts), updates_df, keys)
        )
        merged_df = get_latest_records(
            existing_df.unionByName(updates_df), keys, order_by, sums
        )
        table.replace_keys(
            merged_df.sortWithinPartitions(*keys), existing_df.select(*keys), position
        )
    table.compact()


def align_columns_by_position(
    rows: DataFrame, schema: StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast rows to `schema` as INSERT INTO does: map to `columns` by position and set the rest to null."""
    columns = list(schema.names if columns is None else columns)
    if unknown_columns := [name for name in columns if name not in schema.names]:
        raise ValueError(f"The target table has no column {', '.join(unknown_columns)}")
    if len(columns) != len(rows.columns):
        raise ValueError(
            f"{len(rows.columns)} query columns for {len(columns)} target columns"
        )
    return rows.toDF(*columns).selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    arguments: dict | None = None,
) -> DataFrame:
    """Run a Spark SQL query with `tables` exposed as named CTEs, leaving no temp views behind.

    `arguments` binds the query's `:name` parameter markers.
    """
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{t_{name}}})" for name in tables
    )
    table_bindings = {f"t_{name}": df for name, df in tables.items()}
    return spark.sql(f"WITH {ctes} ({escaped_query}\n)", arguments, **table_bindings)


def load_query(
    target: Table,
    query: str,
    tables: Mapping[str, DataFrame],
    columns: Sequence[str] | None = None,
    reload: bool = False,
    order_by: Sequence[str] = (),
    arguments: dict | None = None,
) -> None:
    """Load a query result into a table without constraints, mapping to `columns` by position.

    A missing target is created with the query's column types. `reload` overwrites existing rows.
    """
    result_df = run_sql(target.spark, query, tables, arguments)
    if target.exists():
        result_df = align_columns_by_position(result_df, target.read().schema, columns)
    elif columns is not None:
        result_df = result_df.toDF(*columns)
    append_or_overwrite(
        target,
        sort_with_tiebreaker(result_df, *order_by) if order_by else result_df,
        reload,
    )


class ConstraintViolationError(DataQualityError):
    """Input rows violate a table's constraints. `offered` counts all input rows, `violations` the invalid ones."""

    def __init__(
        self,
        table: str,
        constraints: Sequence[str],
        input_count: int,
        violation_count: int,
    ):
        super().__init__(
            f"{violation_count} of {input_count} rows break the rules of {table}: {'; '.join(constraints)}"
        )
        self.offered = input_count
        self.violations = violation_count


def _build_violation_conditions(spec: TableSpec) -> dict[str, Column]:
    """Map each constraint's description to a condition that is true for rows violating it."""
    string_columns = [field.name for field in spec.schema if field.dataType == TEXT]
    return {
        **{f"{name} is required": isnull(name) for name in spec.required},
        **{
            f"{name} holds at most {MAX_TEXT_BYTES} bytes": octet_length(name)
            > MAX_TEXT_BYTES
            for name in string_columns
        },
    }


def insert_query(
    warehouse: Warehouse,
    spec: TableSpec,
    query: str,
    tables: Mapping[str, DataFrame],
    columns: Sequence[str] | None = None,
    reload: bool = False,
    strict: bool = True,
) -> int:
    """Append a query result to a table, or overwrite it if `reload` is set, and return the input row count.

    Query columns are mapped to `columns` by position and cast to their types. Strings are neither
    truncated nor cleansed. Any row with a null required column or an oversized string raises
    `ConstraintViolationError` and leaves the table unchanged. Without `strict`, such rows are
    quarantined instead.
    """
    violation_conditions = _build_violation_conditions(spec)
    is_invalid = size(matching_labels(**violation_conditions)) > 0
    violated_constraints_agg = matching_labels(
        **{
            label: bool_or(condition)
            for label, condition in violation_conditions.items()
        }
    )
    with tidily(warehouse.spark):
        result_df = stored(
            align_columns_by_position(
                run_sql(warehouse.spark, query, tables), spec.schema, columns
            )
        )
        input_count, violation_count, violated_constraints = result_df.agg(
            count("*"), count_if(is_invalid), violated_constraints_agg
        ).first()
        if not strict:
            append_or_overwrite(
                warehouse.table(quarantine_table_name(spec.name)),
                result_df.filter(is_invalid),
                reload,
            )
        elif violation_count:
            raise ConstraintViolationError(
                spec.name, violated_constraints, input_count, violation_count
            )
        append_or_overwrite(
            warehouse.table(spec.name), result_df.filter(~is_invalid), reload
        )
    return input_count
