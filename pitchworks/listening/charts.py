"""Track and artist charts, using exact aggregations and approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from pitchworks.functions.cleansing import has_text
from pitchworks.functions.columns import all_not_null, total
from pitchworks.functions.dates import utc_day, week_start
from pitchworks.listening.audience import PAID, filter_user_events
from pitchworks.listening.star import is_play
from pitchworks.operators.cooccurrence import top_cooccurring_items
from pitchworks.operators.joins import lookup
from pitchworks.operators.ordered import with_row_number
from pitchworks.session import checkpoint

TRACK_KEY = ["artist", "song"]

# 2 ** 14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# The smallest support that Spark's frequent-items sketch accepts.
_MIN_SUPPORT = 1e-4


def filter_track_plays(events: DataFrame) -> DataFrame:
    """Return the play events with a non-blank artist and song."""
    return events.filter(is_play() & has_text("artist") & has_text("song"))


def weekly_top_songs(events: DataFrame, top: int = 20) -> DataFrame:
    """Return each week's `top` tracks by plays, with their rank among all tracks in the previous week."""
    weekly_counts = (
        filter_track_plays(events)
        .filter(all_not_null("ts"))
        .groupBy(week_start(utc_day("ts")).alias("week_start"), *TRACK_KEY)
        .agg(count("*").alias("plays"), count_distinct("userid").alias("listeners"))
        .withColumn("fewer", -col("plays"))
    )
    ranked = checkpoint(
        with_row_number(weekly_counts, ["week_start"], ["fewer", *TRACK_KEY], "place")
    )
    previous_ranks = ranked.select(
        date_add("week_start", 7).alias("week_start"),
        *TRACK_KEY,
        col("place").cast("int").alias("previous_rank"),
    )
    return (
        ranked.filter(col("place") <= top)
        .join(previous_ranks, ["week_start", *TRACK_KEY], "left")
        .withColumn("chart_rank", col("place").cast("int"))
        .select(
            "week_start",
            "chart_rank",
            *TRACK_KEY,
            "plays",
            "listeners",
            "previous_rank",
        )
    )


def find_heavy_hitter_tracks(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the tracks with at least `share` of all plays, without shuffling the long tail.

    A frequent-items sketch with 2 / `share` counters selects candidates with no false negatives.
    A second pass counts the candidates exactly and aggregates all other tracks into one row.
    """
    if not 2 * _MIN_SUPPORT <= share <= 1:
        raise ValueError(f"share must be from {2 * _MIN_SUPPORT} to 1, not {share}")
    plays = filter_track_plays(events).select(
        *TRACK_KEY, xxhash64(*TRACK_KEY).alias("code")
    )
    candidate_hashes = plays.freqItems(["code"], share / 2).first()[0]
    return (
        plays.groupBy(
            when(col("code").isin(candidate_hashes), struct(*TRACK_KEY)).alias("track")
        )
        .agg(count("*").alias("plays"))
        # Only one row per candidate remains, so this unpartitioned window is small.
        .withColumn("total_plays", F.sum("plays").over(Window.partitionBy()))
        .filter(all_not_null("track") & (col("plays") / col("total_plays") >= share))
        .select("track.*", "plays", "total_plays")
    )


def compute_artist_monthly_plays(
    fact: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Aggregate plays, listeners and listening time per artist and month from the star schema.

    Dimensions are reduced to one row per join key first, so duplicate keys cannot cause fan-out.
    """
    month = trunc(col("start_time").cast("date"), "month")
    monthly_totals = (
        lookup(
            fact.filter(all_not_null("artistid")),
            songs,
            ["songid"],
            duration=F.min("duration"),
        )
        .groupBy("artistid", month.alias("month"))
        .agg(
            count("*").alias("plays"),
            count_if(col("level") == PAID).alias("paid_plays"),
            count_distinct("userid").alias("listeners"),
            total(col("duration").cast("long")).alias("seconds"),
        )
    )
    return lookup(
        monthly_totals, artists, ["artistid"], artist_name=F.min("name")
    ).select(
        "artistid",
        "month",
        "artist_name",
        "plays",
        "paid_plays",
        "listeners",
        "seconds",
    )


def compute_artist_affinity(
    events: DataFrame, min_shared: int = 2, top: int = 5
) -> DataFrame:
    """Return each artist's `top` co-occurring artists among those sharing at least `min_shared` sessions."""
    plays = events.filter(
        is_play() & all_not_null("userid", "sessionid") & has_text("artist")
    )
    basket_items = plays.select(
        struct("userid", "sessionid").alias("basket"), col("artist").alias("item")
    )
    return top_cooccurring_items(basket_items, min_shared, top).toDF(
        "artist", "partner_rank", "other_artist", "shared_sessions", "jaccard"
    )


def build_daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Return the exact play count and a HyperLogLog sketch of listeners per artist and day."""
    return (
        filter_user_events(events)
        .filter(is_play() & has_text("artist"))
        .groupBy("artist", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("userid", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_listeners_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up each artist's plays and estimated listeners per month and overall (period "all")."""
    month = format_string("%04d-%02d", year("day"), F.month("day"))
    return (
        daily_sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("artist", "period")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
        )
    )
