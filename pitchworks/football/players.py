"""Transformations and reports for players and their dated rating snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile,
    posexplode,
    row_number,
    struct,
    when,
    year,
    zeroifnull,
)

from pitchworks.football.games import filter_valid_dates
from pitchworks.functions.cleansing import blank_as_null
from pitchworks.functions.columns import all_not_null, flag, record
from pitchworks.functions.dates import parse_day
from pitchworks.operators.joins import lookup
from pitchworks.operators.neighbours import nearest_neighbours
from pitchworks.operators.reshape import get_latest_records, deduplicate_by_id
from pitchworks.schemas import SKILLS

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_player_name(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add `player_name`: the minimum non-blank name for each `player_api_id`, or null if there is none."""
    return lookup(
        df, players, ["player_api_id"], player_name=F.min(blank_as_null("player_name"))
    )


def _get_rated_snapshots(snapshots: DataFrame) -> DataFrame:
    valid_snapshots = filter_valid_dates(
        snapshots.filter(all_not_null("player_api_id", "overall_rating"))
    )
    return valid_snapshots.select(
        "id", "player_api_id", "day", "overall_rating", "potential"
    )


def get_daily_ratings(snapshots: DataFrame) -> DataFrame:
    """Return one rating and potential per player and day, keeping the snapshot with the highest id."""
    return get_latest_records(
        _get_rated_snapshots(snapshots), ["player_api_id", "day"], ["id"]
    ).drop("id")


def build_rating_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's rating and potential.

    Snapshots are first deduplicated to one per day, which bounds the size of each player's window partition.
    """
    player_window = Window.partitionBy("player_api_id").orderBy("day")
    tracked_values = struct("overall_rating", "potential")
    changes = (
        get_daily_ratings(snapshots)
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(player_window)),
        )
        .filter("changed")
    )
    return changes.select(
        "player_api_id",
        row_number().over(player_window).alias("version_no"),
        "overall_rating",
        "potential",
        col("day").alias("valid_from"),
        lead("day").over(player_window).alias("valid_to"),
        (col("overall_rating") - lag("overall_rating").over(player_window)).alias(
            "rating_change"
        ),
    )


def get_current_profiles(players: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each player's name, height, weight and latest rating. Needs no shuffle on tables bucketed by player."""
    unique_players = (
        players.filter(all_not_null("player_api_id"))
        .groupBy("player_api_id")
        .agg(min_by(struct("player_name", "height", "weight"), "id").alias("person"))
    )
    rating_struct = record(
        rated_on="day", overall_rating="overall_rating", potential="potential"
    )
    latest_ratings = (
        _get_rated_snapshots(snapshots)
        .distinct()
        .groupBy("player_api_id")
        .agg(
            count("*").alias("snapshots"),
            max_by(rating_struct, struct("day", "id")).alias("last"),
        )
    )
    return unique_players.join(latest_ratings, "player_api_id", "left").select(
        "player_api_id",
        "person.*",
        zeroifnull("snapshots").alias("snapshots"),
        "last.*",
    )


def compute_age_curve(players: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the mean and exact median rating by age in completed years."""
    group_cols = ["player_api_id", "day", "overall_rating"]
    rating_counts = (
        deduplicate_by_id(_get_rated_snapshots(snapshots), *group_cols)
        .groupBy(group_cols)
        .count()
    )
    birth_date = min_by(parse_day("birthday"), "id")
    is_before_birthday = expr(
        "(month(day), dayofmonth(day)) < (month(born), dayofmonth(born))"
    )
    age = year("day") - year("born") - flag(is_before_birthday)
    age_rating_counts = (
        lookup(rating_counts, players, ["player_api_id"], "inner", born=birth_date)
        .filter(col("day") >= col("born"))
        .groupBy(age.alias("age"), "player_api_id", "overall_rating")
        .agg(F.sum("count").alias("count"))
    )
    # Aggregate separately: combined with a distinct count, the percentile would keep one histogram per player.
    sample_sizes = age_rating_counts.groupBy("age").agg(
        F.sum("count").alias("snapshots"),
        count_distinct("player_api_id").alias("players"),
    )
    averages = age_rating_counts.groupBy("age").agg(
        (F.sum(col("overall_rating") * col("count")) / F.sum("count")).alias(
            "mean_rating"
        ),
        percentile("overall_rating", 0.5, col("count")).alias("median_rating"),
    )
    return sample_sizes.join(averages, "age")


def compute_skill_percentiles(snapshots: DataFrame) -> DataFrame:
    """Compute yearly percentiles for every rating attribute.

    Ratings have only about a hundred distinct values, so a histogram is smaller and faster than a
    quantile sketch, and gives exact results.
    """
    attributes = ["overall_rating", "potential", *SKILLS]
    histogram = (
        filter_valid_dates(snapshots)
        .select(year("day").alias("year"), array(*attributes).alias("values"))
        .select("year", posexplode("values").alias("at", "value"))
        .filter(all_not_null("value"))
        .groupBy("year", "at", "value")
        .count()
    )
    attribute_window = Window.partitionBy("year", "at")
    cumulative_share = F.sum("count").over(attribute_window.orderBy("value")) / F.sum(
        "count"
    ).over(attribute_window)
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy("year", lit(attributes)[col("at")].alias("attribute"))
        .agg(
            F.sum("count").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(
                F.min(when(col("share") >= quantile, col("value"))).alias(name)
                for name, quantile in PERCENTILES.items()
            ),
        )
    )


def find_similar_players(
    snapshots: DataFrame, num_neighbours: int = 5, num_probes: int = 8
) -> DataFrame:
    """Find `num_neighbours` approximate nearest neighbours per player, using the latest complete skill vectors."""
    complete_snapshots = filter_valid_dates(
        snapshots.dropna(subset=["player_api_id", *SKILLS])
    )
    skill_vectors = complete_snapshots.groupBy(col("player_api_id").alias("point")).agg(
        max_by(array(*SKILLS), struct("day", "id")).alias("vector")
    )
    return nearest_neighbours(skill_vectors, num_neighbours, num_probes).toDF(
        "player_api_id", "neighbour_rank", "neighbour_id", "distance"
    )
