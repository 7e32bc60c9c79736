"""Ordered per-key window operations that never process a whole hot key in one task.

Non-hot keys use a plain window. The rows of hot keys are range-partitioned by (key, order) into
slices of about equal size, and the same window is applied within each slice. A second window, over
one summary row per key and slice, then carries state across slice boundaries.

Keys must not be null, and the `order_by` columns are sorted ascending.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    reverse,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pitchworks.functions.columns import ColumnLike, all_not_null, flag, record
from pitchworks.operators.joins import broadcast_if_small
from pitchworks.operators.reshape import union_all
from pitchworks.operators.skew import get_hot_key_threshold, split_hot_keys
from pitchworks.session import checkpoint

_SLICE_COLUMN = "_slice"

# Maximum history rows per key for which an as-of join compares each probe with every row.
_SHORT_HISTORY_ROWS = 200

# Computes an operator's result within the partitions of a window.
_WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def _apply_per_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: _WindowTransform,
) -> DataFrame:
    """Apply `transform` within each slice. Slice boundaries are sampled, so a checkpoint keeps them stable.

    `df` must keep its row order across task retries, as a checkpoint does, because a row's
    position determines its slice when a boundary falls among tied rows.
    """
    # Use a fixed partition count: AQE would coalesce slices of duplicate rows, which compress to almost nothing.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced_df = (
        df.withColumn(_SLICE_COLUMN, monotonically_increasing_id())
        .repartitionByRange(num_partitions, *keys, *order_by, _SLICE_COLUMN)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
        .repartitionById(num_partitions, _SLICE_COLUMN)
    )
    return checkpoint(
        transform(
            sliced_df, Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
        )
    )


def _apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: _WindowTransform,
    merge_slices: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` per key. Hot keys are processed in slices and combined by `merge_slices`."""
    non_hot_df, hot_df = split_hot_keys(df, keys)
    result_df = transform(non_hot_df, Window.partitionBy(*keys).orderBy(*order_by))
    if hot_df is None:
        return result_df
    return result_df.unionByName(
        merge_slices(_apply_per_slice(hot_df, keys, order_by, transform)).select(
            result_df.columns
        )
    )


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_carry(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str], carry: Column
) -> DataFrame:
    """Add `_carry` by evaluating `carry` over `summaries`, which has one row per key and slice.

    Slices are range partitions, so the broadcast holds one row per slice, plus at most `MAX_HOT_KEYS`
    if the carry into a key's first slice is not null.
    """
    carry_df = summaries.select(*keys, _SLICE_COLUMN, carry.alias("_carry")).filter(
        isnotnull("_carry")
    )
    return df.join(broadcast(carry_df), [*keys, _SLICE_COLUMN], "left")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, ColumnLike],
    may_be_hot: bool = True,
) -> DataFrame:
    """Add a new column per amount with its cumulative sum per key, including the current row.

    Pass `may_be_hot=False` when no key can be hot, to skip a checkpoint and a count.
    """

    def add_cumulative_sums(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        cumulative_window = _cumulative_window(window)
        return input_df.withColumns(
            {
                name: F.sum(amount).over(cumulative_window)
                for name, amount in amounts.items()
            }
        )

    def add_preceding_slice_totals(sliced_df: DataFrame) -> DataFrame:
        summaries = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        preceding_slices = _before(_cross_slice_window(keys))
        carry = record(**{name: F.sum(name).over(preceding_slices) for name in amounts})
        return _with_carry(sliced_df, summaries, keys, carry).withColumns(
            {
                name: expr(f"coalesce({name} + _carry.{name}, {name}, _carry.{name})")
                for name in amounts
            }
        )

    if not may_be_hot:
        return add_cumulative_sums(df, Window.partitionBy(*keys).orderBy(*order_by))
    return _apply_per_key(
        df, keys, order_by, add_cumulative_sums, add_preceding_slice_totals
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each key."""
    return running_totals(df, keys, order_by, {output_col: lit(1)})


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    count: int,
    output_col: str,
) -> DataFrame:
    """Add the array `output_col` with `value` from up to `count` preceding rows, oldest first."""
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}")

    def collect_preceding_values(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {
                output_col: collect_list(value).over(window.rowsBetween(-count, -1)),
                "_is_last": lead(lit(False), 1, True).over(window),
            }
        )

    def prepend_preceding_slice_values(sliced_df: DataFrame) -> DataFrame:
        slice_tails = collect_list(array_append(output_col, value))
        carry = flatten(
            slice_tails.over(_cross_slice_window(keys).rowsBetween(-count, -1))
        )
        latest_values = reverse(
            F.slice(reverse(concat("_carry", output_col)), 1, count)
        )
        return _with_carry(
            sliced_df, sliced_df.filter("_is_last"), keys, carry
        ).withColumn(output_col, latest_values)

    return _apply_per_key(
        df, keys, order_by, collect_preceding_values, prepend_preceding_slice_values
    ).drop("_is_last")


def runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], state_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null `state_col` into runs (gaps and islands).

    Returns the keys, `run_no` (1-based), the state, the run's `length`, `previous_state`, and three
    values of the first `order_by` column: `first_at`, `last_at` and the next run's start, `next_at`.
    """
    time = order_by[0]
    order_only_cols = [name for name in order_by if name != state_col]

    def find_runs(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        """Filter to the first and last row of each run, and derive one row per run from them."""
        flagged_df = input_df.withColumns(
            {
                "_row": row_number().over(window).cast("long"),
                "previous_state": lag(state_col).over(window),
                "_ends": ~col(state_col).eqNullSafe(lead(state_col).over(window)),
            }
        )
        is_run_start = ~col(state_col).eqNullSafe(col("previous_state"))
        is_run_end = col("_ends")

        def get_run_end_value(name: str) -> Column:
            return when(is_run_end, col(name)).otherwise(lead(name).over(window))

        return (
            flagged_df.filter(is_run_start | is_run_end)
            .withColumns(
                {
                    "length": get_run_end_value("_row") - col("_row") + 1,
                    "last_at": get_run_end_value(time),
                }
            )
            .filter(is_run_start)
            .withColumns(
                {
                    "run_no": row_number().over(window).cast("long"),
                    "first_at": col(time),
                    "next_at": lead(time).over(window),
                }
            )
            .drop("_row", "_ends", *order_only_cols)
        )

    projected_df = df.select(*keys, *order_only_cols, state_col)
    return _apply_per_key(
        projected_df,
        keys,
        order_by,
        find_runs,
        lambda partial_runs: _merge_split_runs(partial_runs, keys, state_col),
    )


def _merge_split_runs(
    partial_runs: DataFrame, keys: Sequence[str], state_col: str
) -> DataFrame:
    """Merge each slice's first run with the previous slice's last run if they have the same state."""
    slice_window = _cross_slice_window(keys)
    summaries = (
        partial_runs.groupBy(*keys, _SLICE_COLUMN)
        .agg(
            F.count("*").alias("_runs"),
            F.min("first_at").alias("first_at"),
            min_by(state_col, "run_no").alias("_first"),
            max_by(state_col, "run_no").alias("_last"),
        )
        .withColumn("_before", lag("_last").over(slice_window))
    )
    num_new_runs = col("_runs") - flag(col("_first") == col("_before"))
    carry = record(
        runs=F.sum(num_new_runs).over(_cumulative_window(slice_window)) - col("_runs"),
        previous_state="_before",
        next_at=lead("first_at").over(slice_window),
    )
    return (
        _with_carry(partial_runs, summaries, keys, carry)
        .groupBy(*keys, (col("run_no") + col("_carry.runs")).alias("run_no"), state_col)
        .agg(
            F.sum("length").alias("length"),
            min_by(
                coalesce("previous_state", "_carry.previous_state"), _SLICE_COLUMN
            ).alias("previous_state"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            max_by(coalesce("next_at", "_carry.next_at"), _SLICE_COLUMN).alias(
                "next_at"
            ),
        )
    )


def as_of_join(
    probes: DataFrame, history: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Join each probe row to the value columns of its key's latest `history` row at or before `time`.

    `history` must have at most one row per key and time. Probes with no match, or with a null key or
    time, get nulls. Short histories use a range join on validity intervals. Long ones are unioned with
    their probes, sorted and forward-filled, so the cost never grows with the product of both sides.
    """
    keys = list(keys)
    value_cols = [name for name in history.columns if name not in (*keys, time)]
    history = checkpoint(
        history.filter(all_not_null(*keys, time)).select(
            *keys, time, struct(*value_cols).alias("_state")
        )
    )
    threshold = min(_SHORT_HISTORY_ROWS, get_hot_key_threshold(history.sparkSession))
    long_history_keys = checkpoint(
        history.groupBy(keys).count().filter(col("count") > threshold).drop("count")
    )
    if long_history_keys.isEmpty():
        joined_df = _as_of_join_by_interval(probes, history, keys, time)
    else:
        long_history_keys = broadcast_if_small(
            long_history_keys, long_history_keys.count()
        )
        joined_df = union_all(
            join_fn(
                probes.join(long_history_keys, keys, how),
                history.join(long_history_keys, keys, how),
                keys,
                time,
            )
            for join_fn, how in (
                (_as_of_join_by_interval, "left_anti"),
                (_as_of_join_by_forward_fill, "left_semi"),
            )
        )
    return joined_df.select(*probes.columns, "_state.*")


def _as_of_join_by_interval(
    probes: DataFrame, history: DataFrame, keys: list[str], time: str
) -> DataFrame:
    # Partition by a struct so that the join gets its own shuffle, where AQE can split skewed partitions.
    valid_until = lead(time).over(Window.partitionBy(struct(*keys)).orderBy(time))
    intervals = history.select(
        *(col(key).alias(f"_{key}") for key in keys),
        col(time).alias("_from"),
        valid_until.alias("_until"),
        "_state",
    )
    in_interval = (col(time) >= col("_from")) & (
        isnull("_until") | (col(time) < col("_until"))
    )
    key_conditions = [col(key) == col(f"_{key}") for key in keys]
    return probes.join(intervals, [*key_conditions, in_interval], "left").select(
        *probes.columns, "_state"
    )


def _as_of_join_by_forward_fill(
    probes: DataFrame, history: DataFrame, keys: list[str], time: str
) -> DataFrame:
    timeline = checkpoint(
        union_all([probes.withColumn("_is_probe", lit(True)), history])
    )
    last_state = last("_state", ignorenulls=True)
    sliced_df = _apply_per_slice(
        timeline,
        keys,
        [time, "_is_probe"],
        lambda df, window: df.withColumn(
            "_state", last_state.over(_cumulative_window(window))
        ),
    )
    change_time = when(isnull("_is_probe"), col(time))
    summaries = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        max_by("_state", change_time).alias("_state")
    )
    carry = last_state.over(_before(_cross_slice_window(keys)))
    return _with_carry(sliced_df.filter("_is_probe"), summaries, keys, carry).select(
        *probes.columns, coalesce("_state", "_carry").alias("_state")
    )
