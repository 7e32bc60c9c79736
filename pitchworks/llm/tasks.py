"""Helpers for running NumPy code on text inside Spark tasks, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchworks.functions.columns import ColumnLike, as_column, quoted
from pitchworks.llm.arrays import get_run_offsets, run_start_mask

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays can use up to 100 times the memory of the input text.
BATCH_BYTES = 1 << 20


def to_utf8_bytes(text: ColumnLike) -> Column:
    """Cast a text column to UTF-8 bytes, mapping null to empty bytes."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Set the session's maximum Arrow batch size to `BATCH_BYTES`, unless it is already configured."""
    if df.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _coalesce_batches(
    batches: Iterable[pa.Array], min_bytes: int
) -> Iterator[pa.Array]:
    """Concatenate consecutive batches until they reach `min_bytes`. The last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) >= min_bytes:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema_ddl: str,
    *input_cols: ColumnLike,
    batch_bytes: int = 0,
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed by applying `func` to Arrow arrays of `input_cols`.

    Existing columns with the same names are replaced. The rest pass through without being sent to Python.
    Set `batch_bytes` to request larger batches when `func` amortises work across the rows of a batch.
    """
    _limit_arrow_batch_size(df)
    output_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _coalesce_batches(batches, batch_bytes):
            yield _to_record_batch(
                func(*batch.flatten()), arrow_schema
            ).to_struct_array()

    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in output_schema.names
    ]
    input_struct = struct(
        *(as_column(col).alias(f"input{i}") for i, col in enumerate(input_cols))
    )
    # The `inline` generator stops Spark from re-evaluating the UDF for a filter on its output columns.
    return df.select(*passthrough_cols, inline(array(compute_columns(input_struct))))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It yields each output batch as a sequence of columns."""
    _limit_arrow_batch_size(df)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, schema) for columns in func(batches)
        ),
        schema_ddl,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups and their offsets. The caller must bound the group size.

    Unlike `applyInArrow`, which makes one call per group, this processes many small groups per call.
    """

    def process_buffer(buffer: list[pa.RecordBatch]) -> Sequence:
        batch = pa.concat_batches(buffer)
        return func(batch, get_run_offsets(run_start_mask(batch[key].to_numpy())))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        buffer = []
        for batch in batches:
            last_group_start = get_run_offsets(run_start_mask(batch[key].to_numpy()))[
                -2
            ]
            if last_group_start or (buffer and buffer[0][key][0] != batch[key][0]):
                yield process_buffer([*buffer, batch[:last_group_start]])
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield process_buffer(buffer)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema_ddl
    )
