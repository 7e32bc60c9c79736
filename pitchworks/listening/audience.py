"""Audience analytics: sessions, activity, retention and subscription levels. All times are UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from pitchworks.functions.cleansing import blank_as_unknown
from pitchworks.functions.columns import all_not_null, floor_div, total
from pitchworks.functions.dates import (
    DAY_MS,
    MINUTE_MS,
    calendar_parts,
    utc_day,
    utc_time,
    week_start,
)
from pitchworks.listening.star import is_play
from pitchworks.operators.joins import lookup
from pitchworks.operators.ordered import as_of_join, runs
from pitchworks.schemas import STAGING_EVENTS

FREE, PAID = "free", "paid"


def filter_user_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null user id and timestamp."""
    return events.filter(all_not_null("userid", "ts"))


def build_level_history(events: DataFrame) -> DataFrame:
    """Build each user's history of free and paid subscription periods (SCD Type 2).

    If a user has both levels at the same timestamp, paid takes precedence.
    """
    observations = (
        filter_user_events(events)
        .filter(col("level").isin(FREE, PAID))
        .groupBy("userid", "ts")
        .agg(bool_or(col("level") == PAID).alias("paid"))
    )
    return runs(observations, ["userid"], ["ts"], "paid").select(
        "userid",
        col("run_no").cast("int").alias("period_no"),
        when(col("paid"), PAID).otherwise(FREE).alias("level"),
        utc_time("first_at").alias("valid_from"),
        utc_time("next_at").alias("valid_to"),
        col("length").alias("observations"),
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's start and end, event and play counts, listening time, and entry and exit pages."""
    page_view = struct("ts", "iteminsession", "page")
    return (
        filter_user_events(events)
        .filter(all_not_null("sessionid"))
        .select(STAGING_EVENTS.columns)
        .distinct()
        .groupBy("userid", "sessionid")
        .agg(
            utc_time(F.min("ts")).alias("started_at"),
            utc_time(F.max("ts")).alias("ended_at"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            total(when(is_play(), col("length"))).alias("seconds_played"),
            F.min(page_view)["page"].alias("entry_page"),
            F.max(page_view)["page"].alias("exit_page"),
        )
    )


def build_time_cube(events: DataFrame) -> DataFrame:
    """Count plays and exact distinct listeners by weekday, hour and level, with all subtotals.

    Plays are pre-aggregated per listener, so the cube expands those rows instead of the raw events.
    """
    date_parts = calendar_parts(utc_time("ts"))
    return (
        events.filter(is_play() & all_not_null("ts"))
        .groupBy(
            date_parts["weekday"].alias("weekday"),
            date_parts["hour"].alias("hour"),
            blank_as_unknown("level").alias("level"),
            "userid",
        )
        .count()
        .cube("weekday", "hour", "level")
        .agg(F.sum("count").alias("plays"), count_distinct("userid").alias("listeners"))
    )


def active_listeners(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each day with a play, count the exact distinct listeners in each trailing window.

    Each active day is forward-filled until the user's next one, up to the longest of `window_days`.
    A user then has at most one row per date, so plain counts can replace distinct counts.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("userid").orderBy("day")
    days_covered = least(
        datediff(lead("day").over(user_window), "day"), lit(max_window_days)
    )
    days_since_play = col("age")
    return (
        filter_user_events(events)
        .filter(is_play())
        .select("userid", utc_day("ts").alias("day"))
        .distinct()
        .select(
            "day",
            days_covered.alias("days"),
            lag("day").over(user_window).isNull().alias("new"),
        )
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", days_since_play).alias("play_date"))
        .agg(
            *(
                count_if(days_since_play < days).alias(f"active_{days}d")
                for days in window_days
            ),
            count_if(col("new") & (days_since_play == 0)).alias("new_listeners"),
            F.min(days_since_play).alias("quiet_days"),
        )
        .filter(col("quiet_days") == 0)
        .drop("quiet_days")
    )


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly listener retention, with cohorts defined by the week of the first play."""
    cohort_activity = (
        filter_user_events(events)
        .filter(is_play())
        .select("userid", week_start(utc_day("ts")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active"))
    )
    # Every member is active in week 0, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_size", cohort_size).withColumn(
        "retention", col("active") / col("cohort_size")
    )


def upgrade_funnel(
    events: DataFrame,
    submit_within_ms: int = 30 * MINUTE_MS,
    play_within_ms: int = DAY_MS,
) -> DataFrame:
    """Compute the weekly funnel from upgrade page visit to submission to paid play.

    A visit converts if a submission follows within `submit_within_ms`, and activates if a paid
    play follows that submission within `play_within_ms`.
    """
    events = filter_user_events(events)

    def get_page_views(page: str) -> DataFrame:
        """Return distinct views of `page`, with `ts` negated as `countdown` for a forward as-of join."""
        page_views = (
            events.filter(col("page") == page).select("userid", "ts").distinct()
        )
        return page_views.withColumn("countdown", -col("ts"))

    submissions = get_page_views("Submit Upgrade").withColumnRenamed(
        "ts", "submitted_at"
    )
    submitted_at = col("submitted_at")
    visits = (
        as_of_join(get_page_views("Upgrade"), submissions, ["userid"], "countdown")
        .withColumn(
            "submitted_at",
            when(submitted_at <= col("ts") + submit_within_ms, submitted_at),
        )
        .withColumn("span", floor_div(submitted_at, play_within_ms))
        .withColumn("next_span", col("span") + 1)
    )
    # With time buckets of `play_within_ms`, only the last play in the submission's bucket and the
    # first play in the next bucket need to be checked.
    paid_plays = events.filter(is_play() & (col("level") == PAID)).withColumn(
        "span", floor_div("ts", play_within_ms)
    )
    visits = lookup(visits, paid_plays, ["userid", "span"], last_play=F.max("ts"))
    visits = lookup(
        visits,
        paid_plays,
        {"userid": "userid", "next_span": "span"},
        next_play=F.min("ts"),
    )
    is_activated = (col("last_play") > submitted_at) | (
        col("next_play") <= submitted_at + play_within_ms
    )
    return visits.groupBy(week_start(utc_day("ts")).alias("week_start")).agg(
        count("*").alias("visits"),
        count(submitted_at).alias("submitted"),
        count_if(is_activated).alias("activated"),
        (count(submitted_at) / count("*")).alias("conversion"),
    )
