"""Storage layouts for large football tables: matches partitioned by season, player tables bucketed by player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sha2,
    url_encode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pitchworks.functions.columns import total
from pitchworks.operators.reshape import range_partition_evenly
from pitchworks.schemas import EVENT_KINDS, MATCH, TEXT

PLAYER_KEY = "player_api_id"
_MAX_FOLDER_NAME_BYTES = 255


def _season_partition_value(season: Column) -> Column:
    """Return the season, URL-encoded unless it is printable ASCII, or its hash if too long for a directory name."""
    encoded_season = when(season.rlike(r"\A[ -~]*\z"), season).otherwise(
        url_encode(season)
    )
    # Spark percent-encodes these characters in partition paths, so each takes three bytes.
    escaped_length = length(encoded_season) + 2 * regexp_count(
        encoded_season, lit(r"""["#%'*/:=?\\\[\]^{]""")
    )
    return when(
        escaped_length <= _MAX_FOLDER_NAME_BYTES - len("season="), encoded_season
    ).otherwise(sha2(season, 256))


def write_by_season(matches: DataFrame, path: str) -> None:
    """Write cleansed matches as plain Parquet partitioned by season.

    Only the partitions present in `matches` are overwritten. Rebalancing writes a small season to one file and
    splits a large one across tasks.
    """
    output_df = matches.withColumn("season_text", col("season")).withColumn(
        "season", _season_partition_value(col("season"))
    )
    writer = (
        output_df.hint("rebalance", "season")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("season").parquet(path)


def read_by_season(
    spark: SparkSession, path: str, season: str | None = None
) -> DataFrame:
    """Read matches written by `write_by_season`, pruning to a single partition if `season` is given."""
    schema = StructType(list(MATCH.schema)).add("season_text", TEXT)
    matches = spark.read.schema(schema).parquet(path)
    if season is not None:
        matches = matches.filter(
            col("season") == _season_partition_value(lit(season))
        ).filter(col("season_text") == season)
    return matches.withColumn("season", col("season_text")).selectExpr(*MATCH.columns)


def compute_season_totals(matches: DataFrame) -> DataFrame:
    """Compute the row count, distinct matches and leagues, goals and event markup bytes per season."""
    return matches.groupBy("season").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("matches"),
        count_distinct("league_id").alias("leagues"),
        (total("home_team_goal") + total("away_team_goal")).alias("goals"),
        F.sum(sum(zeroifnull(octet_length(kind)) for kind in EVENT_KINDS)).alias(
            "event_bytes"
        ),
    )


def _bucket_id(num_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to a row."""
    return pmod(F.hash(PLAYER_KEY), lit(num_buckets))


def write_by_player(df: DataFrame, table_name: str, num_buckets: int) -> None:
    """Write a catalog table bucketed by player, so that joins on the player key avoid a shuffle.

    Range partitioning by bucket id gives most buckets one or two files and splits a skewed bucket across tasks.
    """
    writer = (
        range_partition_evenly(df, _bucket_id(num_buckets), "id")
        .write.format("parquet")
        .mode("overwrite")
    )
    writer.bucketBy(num_buckets, PLAYER_KEY).sortBy(PLAYER_KEY).saveAsTable(table_name)


def read_by_player(
    spark: SparkSession, table_name: str, num_buckets: int, max_skew: float = 2.5
) -> DataFrame:
    """Read a table written by `write_by_player`.

    Each bucket is read by a single task. If a bucket has more than `max_skew` times the mean row count,
    the files are read as plain Parquet instead, which balances the tasks at the cost of a shuffle.
    """
    bucketed_df = spark.table(table_name)
    unbucketed_df = spark.read.schema(bucketed_df.schema).parquet(
        _get_table_location(spark, table_name)
    )
    bucket_sizes = unbucketed_df.groupBy(_bucket_id(num_buckets)).count()
    max_bucket_rows, total_rows = bucket_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    return (
        unbucketed_df
        if total_rows and max_bucket_rows * num_buckets > max_skew * total_rows
        else bucketed_df
    )


def _get_table_location(spark: SparkSession, table_name: str) -> str:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table_name}
    )
    return details.filter(col("col_name") == "Location").first().data_type
