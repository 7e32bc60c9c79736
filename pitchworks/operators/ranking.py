"""Ranking operators that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pitchworks.functions.columns import ColumnLike
from pitchworks.operators.ordered import running_totals
from pitchworks.operators.skew import split_hot_keys


def competition_rank(
    df: DataFrame,
    keys: Sequence[str],
    score: Column,
    output_col: str,
    may_be_hot: bool = True,
) -> DataFrame:
    """Rank the rows of each group by an integer score, highest first. Ties share a rank (1, 2, 2, 4).

    The rows of hot keys are never sorted. A rank is one more than the number of higher-scoring rows,
    so it is derived from a running total of the row counts per score.
    """
    df = df.withColumn("_deficit", -score)
    non_hot_df, hot_df = split_hot_keys(df, keys) if may_be_hot else (df, None)
    rank = F.rank().over(Window.partitionBy(*keys).orderBy("_deficit"))
    ranked_df = non_hot_df.withColumn(output_col, rank.cast("long"))
    if hot_df is not None:
        score_counts = hot_df.groupBy(*keys, "_deficit").agg(count("*").alias("_tied"))
        score_ranks = running_totals(
            score_counts, keys, ["_deficit"], {"_through": "_tied"}
        ).select(
            *keys, "_deficit", (col("_through") - col("_tied") + 1).alias(output_col)
        )
        ranked_df = ranked_df.unionByName(
            hot_df.join(score_ranks, [*keys, "_deficit"], "left")
        )
    return ranked_df.drop("_deficit")


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered from 1 in `output_col`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per
    group. This holds for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (default 1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)
