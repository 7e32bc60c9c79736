"""Split the unprocessed rows of a growing input table into incremental batches.

A job stores a manifest with a signature for each processed arrival day: the day's row count and a
checksum of its source files' metadata. A day whose signature changes is reprocessed, so
late-arriving rows are never missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct

from pitchworks.functions.columns import row_fingerprint

# Maximum number of weeks per batch when processing a backlog.
CATCH_UP_WEEKS = 12

BatchManifest = dict[str, str]


class Batch(NamedTuple):
    """A batch of rows and the manifest to commit with them."""

    rows: DataFrame
    position: BatchManifest


def _origin(df: DataFrame) -> Column:
    """Return each row's source file metadata, which needs no data scan, or a row fingerprint if unavailable."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return row_fingerprint(df.columns)
    return struct(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )


def iter_pending_batches(
    df: DataFrame,
    arrival_column: str,
    period_fn: Callable[[str], Column],
    committed_manifest: BatchManifest | None = None,
    periods_per_batch: int = 1,
) -> Iterator[Batch]:
    """Yield batches of new and changed days, grouped into calendar periods by `period_fn`, oldest first.

    `arrival_column` is a date or timestamp column. A batch holds at most `periods_per_batch` periods
    and at most half of the pending periods, rounded up. A changed day is replayed in full, so
    processing must be idempotent.
    """
    arrival_time, manifest = col(arrival_column), dict(committed_manifest or {})
    day = arrival_time.cast("date").cast("string")
    signature = concat_ws(
        " ", count("*"), F.sum(F.hash(_origin(df)).cast("decimal(20,0)"))
    )
    daily_stats_df = df.groupBy(
        period_fn(arrival_column).alias("period"), day.alias("day")
    ).agg(
        signature.alias("receipt"),
        F.min(arrival_time).cast("string").alias("first"),
        F.max(arrival_time).cast("string").alias("last"),
    )
    pending_days = sorted(
        row for row in daily_stats_df.collect() if manifest.get(row.day) != row.receipt
    )
    periods = [
        list(group) for _, group in groupby(pending_days, lambda row: row.period)
    ]
    for batch_periods in batched(
        periods, max(min(periods_per_batch, math.ceil(len(periods) / 2)), 1)
    ):
        batch_days = [row for period_days in batch_periods for row in period_days]
        manifest = manifest | {row.day: row.receipt for row in batch_days}
        start, end = (
            lit(bound).cast(df.schema[arrival_column].dataType)
            for bound in (batch_days[0].first, batch_days[-1].last)
        )
        yield Batch(
            df.filter(
                arrival_time.between(start, end)
                & day.isin([row.day for row in batch_days])
            ),
            manifest,
        )
