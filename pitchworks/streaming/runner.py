"""Shared setup for streaming jobs, with a landing folder as the source and a warehouse table as the sink.

No job uses a watermark, because late rows must never be dropped. Unbounded state is kept in the
sink table rather than in a state store. Spark replays interrupted batches, so each job is either
idempotent or commits the batch ID along with the rows and skips batches that it has already
applied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from pitchworks.schemas import TableSpec
from pitchworks.session import tidily
from pitchworks.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Landing:
    """A folder where input files arrive.

    If `poll_every` is set (e.g. "1 minute"), a stream runs until it is stopped. Otherwise it processes
    the available files and terminates.
    """

    path: str
    files_per_batch: int = 1000
    poll_every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that reads up to `files_per_batch` files per micro-batch."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def parquet(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the folder's Parquet files as a stream with the declared schema."""
        return self.reader(spark).schema(spec.source_schema).parquet(self.path)

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        job_name: str,
        apply_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a job's streaming query, checkpointing alongside its tables so that it resumes after a restart."""

        def apply_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with tidily(warehouse.spark):
                apply_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(apply_batch_with_cleanup)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.path}/_streams/{job_name}")
            .trigger(**trigger)
            .start()
        )
