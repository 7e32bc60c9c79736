"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: ColumnLike) -> Column:
    """Return true where none of the columns is null."""
    return reduce(operator.and_, map(isnotnull, columns), lit(True))


def record(**fields: ColumnLike) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(column).alias(name) for name, column in fields.items()))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def total(column: ColumnLike) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def floor_div(dividend: ColumnLike, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def hash_bucket(num_buckets: Column | int, *columns: ColumnLike) -> Column:
    """Hash the columns to a deterministic bucket number from 0 to `num_buckets` - 1."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def row_fingerprint(column_names: Iterable[str]) -> Column:
    """Compute a 128-bit hash of the columns for null-safe row comparison.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_args = ", ".join(
        f"{name}, isnull({name})" for name in map(quoted, column_names)
    )
    return expr(
        f"named_struct('high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args}))"
    )


def matching_labels(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true, in argument order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
