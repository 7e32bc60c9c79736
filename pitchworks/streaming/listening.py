"""Streaming jobs for app events: the songplay fact table, hourly traffic and listening sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from pitchworks.functions.cleansing import blank_as_unknown
from pitchworks.functions.columns import all_not_null, floor_div, total
from pitchworks.functions.dates import DAY_MS, MINUTE_MS, month_end, utc_hour, utc_time
from pitchworks.listening.audience import PAID, filter_user_events
from pitchworks.listening.incremental import DAILY_SONGPLAYS, DailySongplays
from pitchworks.listening.star import is_play
from pitchworks.operators.joins import lookup, semi_join_with_pushdown
from pitchworks.plans.loads import upsert
from pitchworks.schemas import STAGING_EVENTS
from pitchworks.session import configured, stored
from pitchworks.sources.warehouse import Position, Table, Warehouse
from pitchworks.streaming.runner import Landing

HOURLY_TRAFFIC = "hourly_traffic"
LISTENING_SESSIONS = "listening_spells"
FIRST_ERROR_STATUS = 400
_STATE_STORE_PARTITIONS = 8
_WEEK_MS = 7 * DAY_MS


def start_songplays(
    warehouse: Warehouse, landing: Landing, catalogue: DataFrame
) -> StreamingQuery:
    """Match new plays against the loaded `catalogue` and append them to the daily songplay fact table."""
    events = landing.parquet(warehouse.spark, STAGING_EVENTS).filter(is_play())
    daily_songplays = DailySongplays(warehouse, catalogue)
    return landing.start(
        events,
        warehouse,
        DAILY_SONGPLAYS,
        lambda batch_df, _: daily_songplays.add(batch_df),
    )


def start_hourly_traffic(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Count events, plays and errors per UTC hour and level, updating past hours as late events arrive.

    The state holds one row per hour and level, so it grows with time rather than with event volume.
    """
    hourly_counts = (
        landing.parquet(warehouse.spark, STAGING_EVENTS)
        .filter(all_not_null("ts"))
        .groupBy(
            utc_hour("ts").alias("hour_start"), blank_as_unknown("level").alias("level")
        )
        .agg(
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_if(col("status") >= FIRST_ERROR_STATUS).alias("errors"),
            total(when(is_play(), col("length"))).alias("seconds_played"),
        )
        .withColumn("month_end", month_end("hour_start"))
    )
    table = warehouse.table(HOURLY_TRAFFIC, "month_end")
    table.create(hourly_counts.schema)

    def apply_batch(updates_df: DataFrame, _batch_id: int) -> None:
        # Counts only increase, so the row with more events is the newer one.
        upsert(table, updates_df, ["hour_start", "level"], ["events"])

    # This setting determines the number of state store partitions, each of which is written in every batch.
    with configured(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(_STATE_STORE_PARTITIONS)}
    ):
        return landing.start(
            hourly_counts, warehouse, HOURLY_TRAFFIC, apply_batch, "update"
        )


def start_listening_spells(
    warehouse: Warehouse, landing: Landing, gap_minutes: int = 30
) -> StreamingQuery:
    """Sessionize each user's plays, ending a session after more than `gap_minutes` of inactivity."""
    if gap_minutes < 1:
        raise ValueError(f"gap_minutes must be at least 1, not {gap_minutes}")
    gap_ms = gap_minutes * MINUTE_MS
    table = warehouse.table(LISTENING_SESSIONS, "end_week")
    empty_events = warehouse.spark.createDataFrame([], STAGING_EVENTS.source_schema)
    table.create(
        _merge_intervals_into_sessions(
            _aggregate_play_intervals(empty_events, gap_ms), gap_ms
        ).schema
    )
    plays = filter_user_events(landing.parquet(warehouse.spark, STAGING_EVENTS)).filter(
        is_play()
    )
    apply_batch = partial(_upsert_sessions, table, gap_ms)
    return landing.start(
        plays.select("userid", "ts", "level"),
        warehouse,
        LISTENING_SESSIONS,
        apply_batch,
    )


def _upsert_sessions(
    table: Table, gap_ms: int, plays: DataFrame, position: Position
) -> None:
    """Merge new plays into each user's stored sessions within `gap_ms` of their time range, replacing only those."""
    if table.has_applied(position):
        return
    new_intervals = stored(_aggregate_play_intervals(plays, gap_ms))
    earliest_ts = new_intervals.agg(F.min("first_ts")).first()[0]
    if earliest_ts is None:
        return
    weeks = [
        week
        for week in table.partitions()
        if int(week) >= (earliest_ts - gap_ms) // _WEEK_MS
    ]
    existing_sessions = semi_join_with_pushdown(
        table.read(weeks), new_intervals, ["userid"]
    )
    sessions_with_bounds = lookup(
        existing_sessions,
        new_intervals,
        ["userid"],
        since=F.min("first_ts") - gap_ms,
        until=F.max("last_ts") + gap_ms,
    )
    affected_sessions = stored(
        sessions_with_bounds.filter("last_ts >= since AND first_ts <= until").select(
            new_intervals.columns
        )
    )
    merged_sessions = _merge_intervals_into_sessions(
        affected_sessions.unionByName(new_intervals), gap_ms
    ).hint("rebalance", "end_week")
    table.replace_keys(
        merged_sessions, affected_sessions.select("userid", "first_ts"), position
    )
    table.compact()


def _aggregate_play_intervals(plays: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate plays to one row per user and `gap_ms` interval, as those plays always share a session.

    This limits the downstream window to a few rows per user per hour, regardless of play volume.
    """
    return (
        plays.groupBy("userid", floor_div("ts", gap_ms).alias("interval"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("plays"),
            count_if(col("level") == PAID).alias("paid_plays"),
        )
        .drop("interval")
    )


def _merge_intervals_into_sessions(intervals: DataFrame, gap_ms: int) -> DataFrame:
    user_window = Window.partitionBy("userid").orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("breaks", col("first_ts") > previous_end_ts + gap_ms)
        .withColumn("spell", count_if("breaks").over(user_window))
        .groupBy("userid", "spell")
        .agg(
            utc_time(F.min("first_ts")).alias("started_at"),
            utc_time(F.max("last_ts")).alias("ended_at"),
            F.sum("plays").alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            floor_div(F.max("last_ts"), _WEEK_MS).alias("end_week"),
        )
        .drop("spell")
    )
