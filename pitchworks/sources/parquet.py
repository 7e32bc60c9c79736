"""Read source tables stored at `<folder>/<name>.parquet`, each a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.schemas import TableSpec


def read_raw_sources(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> dict[str, DataFrame]:
    """Read the raw source tables, keyed by table name."""
    return {
        spec.name: spark.read.schema(spec.source_schema).parquet(
            f"{folder}/{spec.name}.parquet"
        )
        for spec in specs
    }


def sources(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    """Read the raw source tables in the order of `specs`."""
    return list(read_raw_sources(spark, folder, *specs).values())


def read_cleansed_sources(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the source tables in the order of `specs` and apply the load rules."""
    return [apply_load_rules(df) for df in sources(spark, folder, *specs)]
