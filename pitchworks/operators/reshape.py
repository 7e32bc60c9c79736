"""Operators that union, repeat, deduplicate or sort rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchworks.functions.columns import ColumnLike, as_column

_MAX_ARRAY_LENGTH = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local values, such as column names or metrics, that needs no Spark tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def deduplicate_by_id(df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Select `id` and `columns` and deduplicate, assuming rows with the same `id` are exact duplicates.

    The projection runs first, so only those columns are shuffled, and duplicates within a task
    are removed before the shuffle.
    """
    return df.select("id", *columns).distinct()


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    sums: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls lowest), with optional `sums` over all the key's rows.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    sums = sums or {}
    value_cols = [name for name in df.columns if name not in keys and name not in sums]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_last"),
        *(F.sum(amount).alias(name) for name, amount in sums.items()),
    )
    return latest_df.select(*keys, "_last.*", *sums)


def repeat_rows(
    df: DataFrame, times: ColumnLike, index_col: str, spread: bool = False
) -> DataFrame:
    """Repeat each row `times` times (at least once), numbering the copies from 1 in `index_col`.

    The sequence is exploded in two steps, so a large count never builds one huge array. `spread`
    repartitions between the steps, so the copies are also distributed across tasks.
    """
    times = as_column(times)
    chunk_starts = sequence(lit(1), times, lit(_MAX_ARRAY_LENGTH))
    chunk_end = least(col("_start") + (_MAX_ARRAY_LENGTH - 1), times)
    chunks_df = df.withColumn("_start", explode(chunk_starts))
    if spread:
        chunks_df = chunks_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
    return chunks_df.withColumn(index_col, explode(sequence("_start", chunk_end))).drop(
        "_start"
    )


def _with_tiebreaker(df: DataFrame) -> DataFrame:
    """Add a tiebreaker that lets tied rows span range partitions and is stable across task retries."""
    return df.withColumn("_origin", spark_partition_id())


def sort_with_tiebreaker(df: DataFrame, *order_by: ColumnLike) -> DataFrame:
    """Sort globally, allowing tied rows to span adjacent partitions."""
    return _with_tiebreaker(df).orderBy(*order_by, "_origin").drop("_origin")


def range_partition_evenly(df: DataFrame, *order_by: ColumnLike) -> DataFrame:
    """Range-partition evenly like `sort_with_tiebreaker`, without sorting within partitions."""
    return _with_tiebreaker(df).repartitionByRange(*order_by, "_origin").drop("_origin")
