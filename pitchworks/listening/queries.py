"""Entry points for the listening jobs and reports, which read from a folder of source tables.

Jobs that write tables take a `target` warehouse folder, which defaults to a new directory in the
cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchworks.functions.cleansing import apply_load_rules
from pitchworks.functions.dates import week_block
from pitchworks.listening import audience, catalogue, charts, incremental, star
from pitchworks.listening.inputs import load_plays, load_star_inputs
from pitchworks.operators.skew import repartition_if_few_splits
from pitchworks.plans.loads import load_table
from pitchworks.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)
from pitchworks.sources.batches import CATCH_UP_WEEKS
from pitchworks.sources.parquet import read_cleansed_sources, sources
from pitchworks.sources.warehouse import Warehouse


def _load_dimension(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, reload: bool
) -> DataFrame:
    load_table(warehouse, spec, df, reload)
    return warehouse.read(spec.name)


def fact_songplays(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild the songplays fact table by joining plays to the song catalogue."""
    warehouse = Warehouse(spark, target)
    events, songs = sources(spark, folder, STAGING_EVENTS, STAGING_SONGS)
    star.write_songplays(
        warehouse,
        apply_load_rules(repartition_if_few_splits(events.filter(star.is_play()))),
        apply_load_rules(songs),
        strict,
    )
    return warehouse.read(SONGPLAYS.name)


def dim_users(
    spark: SparkSession, folder: str, target: str | None = None, reload: bool = True
) -> DataFrame:
    """Load the user dimension from the play events."""
    users = star.users(load_plays(spark, folder))
    return _load_dimension(Warehouse(spark, target), USERS, users, reload)


def dim_songs(
    spark: SparkSession, folder: str, target: str | None = None, reload: bool = False
) -> DataFrame:
    """Load the song dimension from the catalogue."""
    songs = star.songs(*read_cleansed_sources(spark, folder, STAGING_SONGS))
    return _load_dimension(Warehouse(spark, target), SONGS, songs, reload)


def dim_artists(
    spark: SparkSession, folder: str, target: str | None = None, reload: bool = False
) -> DataFrame:
    """Load the artist dimension from the catalogue."""
    artists = star.artists(*read_cleansed_sources(spark, folder, STAGING_SONGS))
    return _load_dimension(Warehouse(spark, target), ARTISTS, artists, reload)


def dim_time(
    spark: SparkSession, folder: str, target: str | None = None, reload: bool = False
) -> DataFrame:
    """Rebuild the songplays fact table, then load the time dimension from it."""
    warehouse = Warehouse(spark, target)
    times = star.times(fact_songplays(spark, folder, warehouse.path))
    return _load_dimension(warehouse, TIME, times, reload)


def dim_users_append(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append each month's distinct users to the user dimension."""
    warehouse = Warehouse(spark, target)
    incremental.append_users(warehouse, *sources(spark, folder, STAGING_EVENTS))
    return warehouse.read(USERS.name)


def users_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    weeks_per_batch: int = CATCH_UP_WEEKS,
) -> DataFrame:
    """Upsert the event log in batches, keeping one current row per user."""
    warehouse = Warehouse(spark, target)
    incremental.upsert_users(
        warehouse, *sources(spark, folder, STAGING_EVENTS), week_block, weeks_per_batch
    )
    return warehouse.read(incremental.CURRENT_USERS).select(*USERS.columns, "last_ts")


def songplays_incremental_load(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    weeks_per_batch: int = CATCH_UP_WEEKS,
) -> DataFrame:
    """Incrementally load the date-partitioned songplays fact table and return a daily load report."""
    loader = incremental.DailySongplays(
        Warehouse(spark, target), *read_cleansed_sources(spark, folder, STAGING_SONGS)
    )
    loader.catch_up(
        *sources(spark, folder, STAGING_EVENTS), week_block, weeks_per_batch
    )
    return incremental.build_daily_load_report(loader.fact.read())


def user_level_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each user's free and paid subscription periods as an SCD Type 2 dimension."""
    history = audience.build_level_history(*sources(spark, folder, STAGING_EVENTS))
    return Warehouse(spark, target).save("user_level_history", history)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's start and end, event and play counts, listening time, and entry and exit pages."""
    return audience.summarize_sessions(*sources(spark, folder, STAGING_EVENTS))


def plays_time_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners by weekday, hour and level, with all subtotals."""
    return audience.build_time_cube(*sources(spark, folder, STAGING_EVENTS))


def active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners."""
    return audience.active_listeners(*sources(spark, folder, STAGING_EVENTS))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly listener retention, with cohorts defined by the week of the first play."""
    return audience.compute_retention_cohorts(*sources(spark, folder, STAGING_EVENTS))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly funnel from upgrade page visit to submission to paid play."""
    return audience.upgrade_funnel(*sources(spark, folder, STAGING_EVENTS))


def weekly_top_songs(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Return the weekly song chart, with each song's rank in the previous week."""
    return charts.weekly_top_songs(*sources(spark, folder, STAGING_EVENTS), top)


def approx_heavy_tracks(
    spark: SparkSession, folder: str, share: float = 0.002
) -> DataFrame:
    """Find the tracks with at least `share` of all plays."""
    return charts.find_heavy_hitter_tracks(
        *sources(spark, folder, STAGING_EVENTS), share
    )


def artist_monthly_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate plays and listening time per artist and month."""
    tables = star.build_star_tables(*load_star_inputs(spark, folder))
    return charts.compute_artist_monthly_plays(
        *(tables[spec.name] for spec in (SONGPLAYS, SONGS, ARTISTS))
    )


def artist_affinity(
    spark: SparkSession, folder: str, min_shared: int = 2, top: int = 5
) -> DataFrame:
    """For each artist, return the artists most often played in the same sessions."""
    return charts.compute_artist_affinity(
        *sources(spark, folder, STAGING_EVENTS), min_shared, top
    )


def approx_artist_listeners(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a listener sketch per artist and day, then merge them into monthly and all-time estimates."""
    daily_sketches = charts.build_daily_listener_sketches(
        *sources(spark, folder, STAGING_EVENTS)
    )
    return charts.estimate_listeners_from_sketches(
        Warehouse(spark, target).save("artist_days", daily_sketches)
    )


def artist_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group artist ids that are linked by shared names."""
    return catalogue.group_artist_identities(*sources(spark, folder, STAGING_SONGS))


def unmatched_play_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the played tracks with no exact catalogue match, each with its best fuzzy match, if any."""
    return catalogue.fuzzy_match_unmatched_plays(*load_star_inputs(spark, folder))
