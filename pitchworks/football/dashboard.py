"""Point-in-time snapshots of the daily league dashboard, based on the results received by each report date.

Snapshots are computed incrementally. Each match version adds a delta to its teams' totals on the date
it takes effect, and that delta is retracted when a newer version supersedes it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lead,
    lit,
    min_by,
    size,
    struct,
    timestamp_add,
)

from pitchworks.football.games import (
    LEAGUE_SEASON_KEY,
    TEAM_SEASON_KEY,
    games,
    get_played_matches,
)
from pitchworks.functions.columns import floor_div, record
from pitchworks.functions.scoring import rank_score
from pitchworks.operators.reshape import get_latest_records, union_all
from pitchworks.schemas import MATCH_CORE
from pitchworks.sources.warehouse import Warehouse

DASHBOARD_TABLE = "league_dashboard"


def _next_report_date(hour: int) -> Column:
    """Return the date of the first daily cutoff, at `hour` UTC, after a message was received."""
    return timestamp_add("HOUR", lit(24 - hour), "received_at").cast("date")


def build_dashboards(
    matches: DataFrame, messages: DataFrame, report_dates: Sequence[dt.date], hour: int
) -> DataFrame:
    """Return each league season's match count, goals and leader as of each of `report_dates`, which must be sorted."""
    date_array = lit([day.isoformat() for day in report_dates]).cast("array<date>")
    first_report_index = size(
        F.filter(date_array, lambda day: day < _next_report_date(hour))
    )
    all_versions = union_all(
        [
            matches.select(*MATCH_CORE, lit(0).alias("since")),
            messages.select(*MATCH_CORE, first_report_index.alias("since"), "feed_id"),
        ]
    )

    def valid_until(*partition_keys: str) -> Column:
        return lead("since", default=len(report_dates)).over(
            Window.partitionBy(*partition_keys).orderBy("since")
        )

    latest_feed_id = F.max("feed_id").over(Window.partitionBy("id").orderBy("since"))
    effective_versions = (
        get_latest_records(all_versions, ["id", "since"], ["feed_id"])
        .withColumn("newest", latest_feed_id)
        .filter("feed_id <=> newest")
    )
    team_games = games(
        get_played_matches(
            effective_versions.withColumn("until", valid_until("id")), "since", "until"
        )
    )
    change_events = inline(
        array(record(at="since", sign=lit(1)), record(at="until", sign=lit(-1)))
    )
    metrics = {
        "played": lit(1),
        "points": col("points"),
        "gf": col("scored"),
        "ga": col("conceded"),
    }
    deltas = team_games.select("*", change_events).groupBy(
        *TEAM_SEASON_KEY, col("at").alias("since")
    )
    deltas = deltas.agg(
        *(
            F.sum(col("sign") * metric.cast("long")).alias(name)
            for name, metric in metrics.items()
        )
    )

    cumulative_window = Window.partitionBy(TEAM_SEASON_KEY).orderBy("since")
    running_totals = {name: F.sum(name).over(cumulative_window) for name in metrics}
    team_totals = deltas.withColumns(
        {"until": valid_until(*TEAM_SEASON_KEY), **running_totals}
    )
    report_date = explode(
        F.slice(date_array, col("since") + 1, col("until") - col("since"))
    )
    rank_key = struct(-rank_score("points", col("gf") - col("ga"), "gf"), "team_api_id")
    return (
        team_totals.filter(col("played") > 0)
        .withColumn("morning", report_date)
        .groupBy("morning", *LEAGUE_SEASON_KEY)
        .agg(
            floor_div(F.sum("played"), 2).alias("matches"),
            F.sum("gf").alias("goals"),
            min_by("team_api_id", rank_key).alias("leader"),
            min_by("points", rank_key).alias("leader_points"),
        )
    )


def backfill_dashboards(
    warehouse: Warehouse,
    matches: DataFrame,
    messages: DataFrame,
    report_date: dt.date | None = None,
    hour: int = 7,
) -> None:
    """Overwrite the dashboard partition of every report date with a message, or only that of `report_date` if given."""
    report_dates = (
        [report_date]
        if report_date
        else sorted(
            day
            for (day,) in messages.select(_next_report_date(hour)).distinct().collect()
        )
    )
    dashboard_df = build_dashboards(matches, messages, report_dates, hour).hint(
        "rebalance", "morning"
    )
    warehouse.table(DASHBOARD_TABLE, "morning").replace_partitions(
        dashboard_df, report_dates
    )
