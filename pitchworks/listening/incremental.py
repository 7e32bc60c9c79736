"""Incremental loads of the listening star schema, one log delivery at a time.

Each table commits its source position together with its rows, so a restarted job resumes after
the last completed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import filterfalse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    md5,
)

from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.functions.columns import all_not_null, row_fingerprint, flag
from pitchworks.functions.dates import month_end, utc_day, utc_second
from pitchworks.listening import star
from pitchworks.operators.joins import lookup, anti_join, split_by_key_bitmap
from pitchworks.operators.reshape import union_all
from pitchworks.plans.loads import (
    load_table,
    count_rows_per_partition,
    quarantine_table_name,
    upsert,
)
from pitchworks.schemas import STAGING_EVENTS, USERS
from pitchworks.session import stored, tidily
from pitchworks.sources.batches import iter_pending_batches
from pitchworks.sources.warehouse import Position, Warehouse

CURRENT_USERS = "current_users"
DAILY_SONGPLAYS = "songplays_by_day"
USERS_JOURNAL = "users_by_delivery"

# Sort order for a user's versions; the upsert keeps the last one.
_USER_ORDER = ["last_ts", "iteminsession", "level", "first_name", "last_name", "gender"]

# The event columns needed to build a fact row.
_FACT_INPUT = (
    "page ts userid sessionid level artist song length location useragent".split()
)

# Maps log_date to the delivery period that it belongs to.
PeriodFn = Callable[[str], Column]


def append_users(
    warehouse: Warehouse, log: DataFrame, period: PeriodFn = month_end
) -> None:
    """Append each delivery's distinct users to the user dimension, keeping all existing rows.

    Each delivery's users are first recorded in a write-ahead journal, so late-arriving rows for an
    earlier delivery add only the users not already recorded for it.
    """
    warehouse.create([USERS])
    journal = warehouse.table(USERS_JOURNAL, "entry")
    users_table = warehouse.table(USERS.name)

    def apply_pending_entries() -> int:
        entry_ids = sorted(map(int, journal.partitions()))
        for entry_id in filterfalse(users_table.has_applied, entry_ids):
            load_table(warehouse, USERS, journal.read([entry_id]), position=entry_id)
        return len(entry_ids)

    next_entry_id = apply_pending_entries()
    for batch in iter_pending_batches(log, "log_date", period, journal.position()):
        batch_users = star.users(
            apply_load_rules(batch.rows).withColumn("delivery", period("log_date")),
            "delivery",
        )
        batch_users = batch_users.withColumns(
            {
                "row_key": row_fingerprint(batch_users.columns),
                "entry": lit(next_entry_id),
            }
        )
        journal.create(batch_users.schema)
        journal.append(
            anti_join(batch_users, journal.read(), ["row_key"]), batch.position
        )
        next_entry_id = apply_pending_entries()


def _get_user_versions(events: DataFrame) -> DataFrame:
    return apply_load_rules(
        events.filter(star.is_play() & all_not_null("userid", "ts"))
    ).select(
        "userid",
        col("firstname").alias("first_name"),
        col("lastname").alias("last_name"),
        "gender",
        "level",
        col("ts").alias("last_ts"),
        "iteminsession",
    )


def upsert_users(
    warehouse: Warehouse,
    log: DataFrame,
    period: PeriodFn = col,
    periods_per_batch: int = 1,
) -> None:
    """Upsert one row per user from their latest play by event time, regardless of arrival order."""
    table = warehouse.table(CURRENT_USERS)
    table.create(_get_user_versions(log).schema)
    for batch in iter_pending_batches(
        log, "log_date", period, table.position(), periods_per_batch
    ):
        upsert(
            table,
            _get_user_versions(batch.rows),
            ["userid"],
            _USER_ORDER,
            batch.position,
        )


class DailySongplays:
    """The songplays fact table, partitioned by `play_date`, with redelivered events deduplicated.

    Each row stores a fingerprint of its event. A duplicate has the same timestamp as the original, so a
    batch is compared only with the partitions it touches, and there is no cutoff for late-arriving events.
    """

    def __init__(self, warehouse: Warehouse, catalogue: DataFrame):
        self.fact = warehouse.table(DAILY_SONGPLAYS, "play_date")
        self.set_aside = warehouse.table(quarantine_table_name(DAILY_SONGPLAYS))
        self._catalogue = catalogue
        empty_events = warehouse.spark.createDataFrame([], STAGING_EVENTS.source_schema)
        self.fact.create(
            self._fact_rows(_deduplicate_events(empty_events, _FACT_INPUT)).schema
        )
        self.set_aside.create(
            _deduplicate_events(empty_events, STAGING_EVENTS.columns).schema
        )

    def catch_up(
        self, log: DataFrame, period: PeriodFn = col, periods_per_batch: int = 1
    ) -> None:
        """Load all events that have arrived since the last batch, including late data for earlier days."""
        for batch in iter_pending_batches(
            log, "log_date", period, self.fact.position(), periods_per_batch
        ):
            with tidily(log.sparkSession):
                self.add(batch.rows, batch.position)

    def add(self, events: DataFrame, position: Position = None) -> None:
        """Append new plays and quarantine invalid ones. Reprocessing a batch is idempotent."""
        plays = events.filter(star.is_play())
        invalid_plays = _deduplicate_events(
            plays.filter(~star.has_required_fields()), STAGING_EVENTS.columns
        )
        self.set_aside.replace_keys(
            *_find_earliest_deliveries(invalid_plays, self.set_aside.read())
        )

        valid_plays = plays.filter(star.has_required_fields())
        affected_partitions = count_rows_per_partition(valid_plays, _play_date())
        new_plays, superseded_keys = _find_new_plays(
            valid_plays, self.fact.read(affected_partitions)
        )
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        fact_rows = self._fact_rows(new_plays).hint("rebalance", "play_date")
        # The play id hash does not compress, so compute it after the last shuffle.
        self.fact.replace_keys(
            fact_rows.withColumn("playid", md5(star.play_key())),
            superseded_keys,
            position,
        )
        for table in (self.fact, self.set_aside):
            table.compact()

    def _fact_rows(self, plays: DataFrame) -> DataFrame:
        cleansed_plays = apply_load_rules(plays).withColumn("play_date", _play_date())
        return star.songplays(
            cleansed_plays, self._catalogue, "event_key", "log_date", "play_date"
        )


def _play_date() -> Column:
    return utc_second("ts").cast("date")


def _event_key() -> Column:
    return row_fingerprint(STAGING_EVENTS.columns).alias("event_key")


def _deduplicate_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate on `event_key`, a hash of all log fields, keeping `columns` and the earliest `log_date`."""
    return events.groupBy(_event_key(), *columns).agg(
        F.min("log_date").alias("log_date")
    )


def _find_earliest_deliveries(
    events: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the events to write and the keys of the `existing` rows that they supersede.

    An event is written if it is not in `existing` or has an earlier `log_date` than the row there.
    """
    joined = lookup(events, existing, ["event_key"], held_since=F.min("log_date"))
    earliest = stored(
        joined.filter(isnull("held_since") | (col("log_date") < col("held_since")))
    )
    return earliest.drop("held_since"), earliest.filter(isnotnull("held_since")).select(
        "event_key"
    )


def _find_new_plays(
    plays: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate `plays` and return the plays to write and superseded keys, as in `_find_earliest_deliveries`.

    Duplicates are detected from the keys alone, so unique plays are neither shuffled nor materialized here.
    """
    keyed_plays = plays.select("*", _event_key())
    all_keys = union_all(
        [
            keyed_plays.select("event_key", lit(True).alias("is_new")),
            existing.select("event_key", "log_date"),
        ]
    )
    duplicate_keys = stored(
        all_keys.groupBy("event_key")
        .agg(
            count("*").alias("copies"),
            F.max("is_new").alias("is_new"),
            F.min("log_date").alias("log_date"),
        )
        .filter("is_new AND copies > 1")
    )
    possible_duplicates, unique_plays = split_by_key_bitmap(
        keyed_plays, duplicate_keys, "event_key"
    )
    earliest, superseded_keys = _find_earliest_deliveries(
        _deduplicate_events(possible_duplicates, _FACT_INPUT), duplicate_keys
    )
    return earliest.union(unique_plays.select(earliest.columns)), superseded_keys


def build_daily_load_report(fact: DataFrame) -> DataFrame:
    """Count total, matched and late rows, and distinct play ids and listeners, per day of `DailySongplays`."""
    return fact.groupBy("play_date").agg(
        count("*").alias("fact_rows"),
        count("songid").alias("matched_rows"),
        count_if(col("log_date") > col("play_date")).alias("late_rows"),
        count_distinct("playid").alias("playids"),
        count_distinct("userid").alias("listeners"),
    )


def compute_delivery_lag(log: DataFrame) -> DataFrame:
    """Compute the share of each UTC day's events delivered on the same day and within a week.

    This shows how complete the previous day's data is on a morning dashboard. Events are deduplicated
    on user, session, item in session and timestamp, so a redelivered event does not count as late.
    """
    lag_days = datediff("log_date", utc_day("ts"))
    return (
        log.filter(all_not_null("ts"))
        .groupBy("userid", "sessionid", "iteminsession", "ts")
        .agg(F.min("log_date").alias("log_date"), (count("*") - 1).alias("repeats"))
        .groupBy(utc_day("ts").alias("event_date"))
        .agg(
            count("*").alias("events"),
            F.sum("repeats").alias("repeats"),
            avg(flag(lag_days <= 0)).alias("share_same_day"),
            avg(flag(lag_days <= 7)).alias("share_within_week"),
            F.max(lag_days).alias("longest_lag_days"),
        )
    )
