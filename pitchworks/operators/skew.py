"""Detect hot keys and skewed input splits that hold too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc, spark_partition_id

from pitchworks.session import checkpoint

HOT_KEY_CONF_KEY = "spark.pitchworks.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000

# Limits the broadcast size. Any key outside the largest MAX_HOT_KEYS holds under 0.001% of the rows.
MAX_HOT_KEYS = 100_000

# Partitions with at most this many rows are not worth a shuffle.
_SMALL_INPUT_ROWS = 20_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered too large for one task."""
    return int(spark.conf.get(HOT_KEY_CONF_KEY, str(DEFAULT_HOT_KEY_THRESHOLD)))


def hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame | None:
    """Return the keys with more than `threshold` rows, with a broadcast hint, or None if there are none."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_key_counts = (
        key_counts.filter(col("_rows") > threshold)
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    arrow_table = hot_key_counts.toArrow()
    if not arrow_table.num_rows:
        return None
    return broadcast(
        df.sparkSession.createDataFrame(arrow_table, hot_key_counts.schema).drop(
            "_rows"
        )
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-hot-key rows and hot-key rows (None if there are none). Evaluates `df` once."""
    df = checkpoint(df)
    hot_keys_df = hot_keys(
        df, keys, threshold or get_hot_key_threshold(df.sparkSession)
    )
    if hot_keys_df is None:
        return df, None
    if not keys:
        return df.limit(0), df
    non_hot_df, hot_df = (
        df.join(hot_keys_df, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return non_hot_df.select(df.columns), hot_df.select(df.columns)


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a source with few files and skewed input splits, ahead of expensive per-row work.

    A Parquet row group is read by a single task, and a single-file export often has only one.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    is_skewed = max(partition_sizes, default=0) > max(
        _SMALL_INPUT_ROWS, 2 * sum(partition_sizes) / parallelism
    )
    return df.repartition(parallelism) if is_skewed else df
