"""Lookup joins that avoid row fan-out and tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from pitchworks.functions.columns import quoted, record

# Maximum number of narrow rows (a few IDs or numbers each) to broadcast: about 10 MB.
BROADCAST_ROWS = 200_000

# Maximum number of key values to collect and push down as an IN filter.
_MAX_PUSHDOWN_KEYS = 500

# Number of 64-bit words in a key bitmap. Limits its broadcast to about 30 MB.
_BITMAP_WORDS = 1 << 20


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known `row_count` is small; otherwise let Spark decide.

    Spark cannot estimate the size of a checkpoint, and would shuffle the other side before finding out.
    """
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def lookup(
    df: DataFrame,
    source: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    /,
    **values: Column,
) -> DataFrame:
    """Aggregate `source` by join key and join the resulting `values` onto `df`.

    `on` lists the join keys, or maps their names in `df` to those in `source`. Spark
    broadcasts the aggregated source if it is small and shuffles both sides otherwise.
    """
    key_mapping = on if isinstance(on, Mapping) else {name: name for name in on}
    # AQE only splits a skewed key when both sides of the join read directly from a shuffle.
    # Grouping by a struct prevents the join from reusing the aggregate's partitioning.
    key_struct = record(
        **{f"part{i}": name for i, name in enumerate(key_mapping.values())}
    )
    aggregated_df = source.groupBy(key_struct.alias("_key")).agg(
        *(value.alias(name) for name, value in values.items())
    )
    return df.join(
        aggregated_df.select("_key.*", *values).toDF(*key_mapping, *values),
        list(key_mapping),
        how,
    )


def matching(df: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `source` (a semi join). Either side may have duplicate keys."""
    return lookup(df, source, on, "left_semi", _rows=count("*"))


def semi_join_with_pushdown(
    df: DataFrame, source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi join like `matching`, pushing a filter down to the `df` scan if the first key is a low-cardinality integer."""
    key = on[0]
    if isinstance(source.schema[key].dataType, IntegralType):
        values = (
            source.select(key)
            .dropna()
            .distinct()
            .limit(_MAX_PUSHDOWN_KEYS + 1)
            .collect()
        )
        if len(values) <= _MAX_PUSHDOWN_KEYS:
            df = df.filter(
                f"{quoted(key)} IN ({', '.join(str(value) for (value,) in values) or 'NULL'})"
            )
    return matching(df, source, on)


def anti_join(df: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `source`. Null keys never match, so those rows are kept."""
    return lookup(df, source, on, "left_anti", _rows=count("*"))


def split_by_key_bitmap(
    df: DataFrame, source: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may occur in `source` and rows whose key definitely does not.

    Broadcasts a fixed-size bitmap of the keys in `source`, so `df` is not shuffled. Beyond about ten
    million keys the bitmap saturates and false positives increase, so an exact join must follow.
    """
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    bitmap = source.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == bitmap["_word"]) & (
        bitmap["_bits"].bitwiseAND(bit_mask) != 0
    )
    candidate_df, unmatched_df = (
        df.join(broadcast(bitmap), is_set, how) for how in ("left_semi", "left_anti")
    )
    return candidate_df, unmatched_df


def join_with_prefilter(
    df: DataFrame, source: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, shuffling only the rows of the wide `df` that may have a match.

    `source` is read twice, so it should be materialised.
    """
    candidate_df, unmatched_df = split_by_key_bitmap(df, source, key)
    joined_df = candidate_df.join(source, key, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )
