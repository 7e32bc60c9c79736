"""Upsert result feed messages into the match table and incrementally maintain a derived summary table.

Each message is a full snapshot of a match, and the highest `feed_id` wins. Late, duplicate or
differently batched messages therefore produce the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct

from pitchworks.football.standings import compute_standings, validate_matches
from pitchworks.functions.cleansing import apply_load_rules, truncate_bytes
from pitchworks.functions.dates import week_block
from pitchworks.operators.joins import (
    broadcast_if_small,
    matching,
    anti_join,
    semi_join_with_pushdown,
)
from pitchworks.operators.reshape import (
    sort_with_tiebreaker,
    get_latest_records,
    deduplicate_by_id,
)
from pitchworks.plans.loads import count_rows_per_partition
from pitchworks.schemas import MATCH_CORE
from pitchworks.session import checkpoint, stored, tidily
from pitchworks.sources.batches import iter_pending_batches
from pitchworks.sources.warehouse import Position, Warehouse

CURRENT_POINTS_TABLE = "current_points"
SEASON_YEAR = "season_year"
_MATCH_LOCATOR_COLUMNS = ["id", SEASON_YEAR, "league_id"]

# Takes all matches of one or more league seasons and returns summary rows that include league_id and season.
SummaryFn = Callable[[DataFrame], DataFrame]


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the core columns and `feed_id` of the latest message for each match."""
    return get_latest_records(
        messages.select(*MATCH_CORE, "feed_id"), ["id"], ["feed_id"]
    )


def apply_feed_messages(matches: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the core match columns after upserting the latest message for each match."""
    latest_versions = get_latest_versions(messages).select(MATCH_CORE)
    return anti_join(matches.select(MATCH_CORE), messages, ["id"]).unionByName(
        latest_versions
    )


def make_points_summary_fn(leagues: DataFrame, teams: DataFrame) -> SummaryFn:
    """Return a function that computes standings for all seasons, with names from the loaded league and team tables."""
    return lambda matches: compute_standings(
        validate_matches(apply_load_rules(matches), teams), leagues
    )


def _with_season_year(df: DataFrame) -> DataFrame:
    """Add the partition column: the season's start year, or 0 if it cannot be parsed."""
    return df.withColumn(
        SEASON_YEAR, expr("ifnull(try_cast(left(season, 4) AS INT), 0)")
    )


def _sort_by_season_and_league(df: DataFrame) -> DataFrame:
    return sort_with_tiebreaker(df, SEASON_YEAR, "league_id")


def _with_season_key(df: DataFrame) -> DataFrame:
    """Add a season join key, truncated as on load so that it is the same in the matches and in any summary."""
    return df.withColumn("_season", truncate_bytes("season"))


class MatchStore:
    """Stores the current version of every match and, optionally, a summary that is kept in sync with it.

    The summary is table `name` and the matches are table `<name>_matches`, so jobs that share a
    warehouse never update each other's matches. Both are partitioned by season and sorted by league. A
    batch reads only the affected leagues, and writes only its own matches and their league seasons.

    Table `<name>_places` is an index, sorted by id, of the seasons and leagues in which to look for a match.
    It is append-only and written before the matches, so it still covers every stored match after a failure.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "current",
        summary_fn: SummaryFn | None = None,
    ):
        self.matches = warehouse.table(f"{name}_matches", SEASON_YEAR)
        self.summary = warehouse.table(name, SEASON_YEAR)
        self._places = warehouse.table(f"{name}_places")
        self._summarise = summary_fn

    def seed(self, matches: DataFrame) -> None:
        """Initialize any missing tables from a match export."""
        if not self.matches.exists():
            initial_matches = deduplicate_by_id(
                matches, *MATCH_CORE[1:], lit(None).cast("long").alias("feed_id")
            )
            self.matches.replace(
                _sort_by_season_and_league(_with_season_year(initial_matches))
            )
        if not self._places.exists():
            self._places.replace(
                sort_with_tiebreaker(
                    self.matches.read().select(_MATCH_LOCATOR_COLUMNS), "id"
                )
            )
        if self._summarise and not self.summary.exists():
            self.summary.replace(
                _sort_by_season_and_league(
                    _with_season_year(self._summarise(self.matches.read()))
                )
            )

    def catch_up(self, feed: DataFrame, weeks_per_batch: int = 1) -> None:
        """Apply the messages received since the last applied batch, in batches of whole weeks."""
        for batch in iter_pending_batches(
            feed, "received_at", week_block, self.matches.position(), weeks_per_batch
        ):
            with tidily(feed.sparkSession):
                self.apply(batch.rows, batch.position)

    def apply(self, messages: DataFrame, position: Position = None) -> None:
        """Upsert one batch and recompute the affected league seasons, including any that a match moved out of.

        The matches are written last, so after a failure the batch is still detected as new and
        retrying it completes the summaries.
        """
        changes = checkpoint(self._changes(messages))
        partition_counts = count_rows_per_partition(changes, SEASON_YEAR)
        affected_keys = broadcast_if_small(
            _with_season_key(changes), sum(partition_counts.values())
        )
        upserts = changes.filter("is_new").drop("is_new")

        if partition_counts:
            self._places.append(upserts.select(_MATCH_LOCATOR_COLUMNS))
            self._places.compact()
        if self._summarise and partition_counts:
            existing_matches, stale_summary = (
                semi_join_with_pushdown(
                    _with_season_key(table.read(partition_counts)),
                    affected_keys,
                    ["league_id", "_season"],
                ).drop("_season")
                for table in (self.matches, self.summary)
            )
            updated_summary = self._summarise(
                stored(
                    anti_join(existing_matches, affected_keys, ["id"]).unionByName(
                        upserts
                    )
                )
            )
            self.summary.replace_keys(
                _sort_by_season_and_league(_with_season_year(updated_summary)),
                stale_summary.select("league_id", "season"),
            )
            self.summary.compact()
        self.matches.replace_keys(
            _sort_by_season_and_league(upserts),
            changes.filter("NOT is_new").select("id"),
            position,
        )
        self.matches.compact()

    def _stored_versions(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored matches whose ids are in `keys_df`, pruning the scan to their seasons and leagues."""
        index_entries = stored(
            semi_join_with_pushdown(self._places.read(), keys_df, ["id"])
        )
        candidates = self.matches.read(
            count_rows_per_partition(index_entries, SEASON_YEAR)
        )
        null_league_matches = matching(
            candidates.filter(isnull("league_id")), index_entries, ["id"]
        )
        return null_league_matches.unionByName(
            semi_join_with_pushdown(candidates, index_entries, ["league_id", "id"])
        )

    def _changes(self, messages: DataFrame) -> DataFrame:
        """Return the messages that insert or update a match (`is_new`) and the stored rows they supersede."""
        incoming = stored(_with_season_year(get_latest_versions(messages)))
        existing = self._stored_versions(incoming)
        combined = existing.withColumn("is_new", lit(False)).unionByName(
            incoming.withColumn("is_new", lit(True))
        )
        # At most two rows share an id here. If their feed ids are equal, the stored row wins.
        is_incoming_newer = max_by("is_new", struct("feed_id", ~col("is_new")))
        return (
            combined.withColumn(
                "_wins", is_incoming_newer.over(Window.partitionBy("id"))
            )
            .filter("_wins")
            .drop("_wins")
        )
