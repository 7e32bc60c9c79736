"""Exploratory profiling of CSV exports with unknown schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchworks.quality.profiles import profile_column_types
from pitchworks.session import run_concurrently
from pitchworks.sources.csv import NON_NULL_COUNT_KEY, read_inferred
from pitchworks.sources.records import STANDARD_CSV, CsvFormat


def explore_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    show_rows: int = 5,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Print the first rows of each named export and return a profile of the inferred columns."""
    read_tasks = [
        partial(read_inferred, spark, path, csv_format) for path in paths.values()
    ]
    tables = dict(zip(paths, run_concurrently(spark, read_tasks), strict=True))
    if show_rows:
        for name, df in tables.items():
            print(name)
            df.show(show_rows)
    non_null_counts = {
        name: [field.metadata[NON_NULL_COUNT_KEY] for field in df.schema]
        for name, df in tables.items()
    }
    return profile_column_types(tables, non_null_counts)
