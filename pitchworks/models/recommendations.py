"""Collaborative filtering recommendations of tracks that a listener has not played yet."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    first,
    isnull,
    least,
    lit,
    sqrt,
    transform,
)

from pitchworks.functions.dates import day_start_millis
from pitchworks.listening.audience import filter_user_events
from pitchworks.listening.charts import TRACK_KEY, filter_track_plays
from pitchworks.models.common import SEED, FitResult, compute_metrics
from pitchworks.operators.neighbours import (
    sample_centres,
    top_dot_products,
    nearest_cells,
)
from pitchworks.operators.ordered import with_row_number
from pitchworks.operators.ranking import top_k
from pitchworks.operators.reshape import create_literal_df, repeat_rows, union_all
from pitchworks.session import checkpoint, stored

CUT = dt.date(2019, 3, 1)
NUM_PROBES = 4

_USER_ITEM_KEYS = ["user", "item"]
_OUTPUT_DDL = "userid bigint, rec_rank int, artist string, song string, score double"


def recommend_tracks(
    events: DataFrame,
    cutoff_date: dt.date = CUT,
    count: int = 10,
    probes: int = NUM_PROBES,
) -> FitResult:
    """Recommend `count` unplayed tracks to each listener, training on plays before `cutoff_date`.

    Implicit-feedback ALS learns the latent factors. Scoring every listener-track pair would not scale,
    so candidates come from an inverted file (IVF) index, which partitions the n tracks into about
    sqrt(n) cells by their normalised factors. Each listener is scored against all unplayed tracks in
    the `probes` nearest cells, plus the most popular unplayed tracks.
    """
    user_tracks = checkpoint(
        filter_user_events(filter_track_plays(events))
        .groupBy("userid", *TRACK_KEY)
        .agg((F.min("ts") < day_start_millis(cutoff_date)).alias("known"))
    )
    train_df = user_tracks.filter("known")
    # ALS requires small integer IDs. A track's ID is its popularity rank.
    track_popularity = train_df.groupBy(TRACK_KEY).agg(
        (-F.count("*")).alias("obscurity")
    )
    tracks = checkpoint(
        with_row_number(track_popularity, [], ["obscurity", *TRACK_KEY], "item")
    )
    user_track_counts = train_df.groupBy("userid").agg(F.count("*").alias("library"))
    users = checkpoint(with_row_number(user_track_counts, [], ["userid"], "user"))
    num_users = users.count()
    if not num_users:
        empty_df = create_literal_df(events.sparkSession, [], _OUTPUT_DDL)
        return FitResult(empty_df, {"listeners": 0, "hits": 0, "baseline_hits": 0})

    pairs = checkpoint(
        user_tracks.join(tracks, TRACK_KEY)
        .join(users, "userid")
        .select(*_USER_ITEM_KEYS, "known")
    )
    train_pairs = pairs.filter("known").select(_USER_ITEM_KEYS)
    model = _fit_als(train_pairs)
    popular_recs = checkpoint(
        _recommend_by_popularity(users, train_pairs, tracks.count(), count)
    )
    candidates = (
        _recommend_by_factors(model, train_pairs, probes, count)
        .unionByName(popular_recs)
        .distinct()
    )
    top_recs = checkpoint(
        top_k(
            model.transform(candidates),
            ["user"],
            [desc("prediction"), "item"],
            count,
            "rec_rank",
        )
    )

    hits_df = union_all([top_recs, popular_recs]).join(
        pairs.filter("NOT known"), _USER_ITEM_KEYS, "left_semi"
    )
    hit_metrics = compute_metrics(
        hits_df, hits=F.count("rec_rank"), baseline_hits=count_if(isnull("rec_rank"))
    )
    output_df = (
        top_recs.join(users, "user")
        .join(tracks, "item")
        .select(
            "userid",
            "rec_rank",
            *TRACK_KEY,
            col("prediction").cast("double").alias("score"),
        )
    )
    return FitResult(output_df, {"listeners": num_users, **hit_metrics})


def _fit_als(train_pairs: DataFrame) -> ALSModel:
    num_blocks = train_pairs.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=10,
        maxIter=6,
        regParam=0.1,
        implicitPrefs=True,
        alpha=5.0,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=SEED,
    )
    return als.fit(train_pairs.withColumn("rating", lit(1.0)))


def _recommend_by_factors(
    model: ALSModel, train_pairs: DataFrame, probes: int, count: int
) -> DataFrame:
    """Return each user's top `count` unplayed tracks from the `probes` cells nearest to their normalised factors."""

    def l2_normalise(factors: DataFrame) -> DataFrame:
        norm = sqrt(aggregate("features", lit(1e-30), lambda acc, x: acc + x * x))
        unit_vector = transform("features", lambda x: x / col("length"))
        return checkpoint(
            factors.withColumn("length", norm).select(
                "id", "features", unit_vector.alias("vector")
            )
        )

    user_factors = l2_normalise(model.userFactors)
    item_factors = l2_normalise(model.itemFactors)
    centroids = sample_centres(item_factors)

    def assign_cells(factors: DataFrame, num_cells: int) -> DataFrame:
        cell = explode(nearest_cells(factors, centroids, num_cells))
        return factors.select(col("id").cast("long"), "features", cell).toDF(
            "point", "vector", "cell"
        )

    item_index = stored(assign_cells(item_factors, 1))
    item_cells = item_index.select(col("point").alias("item"), "cell")
    user_queries = stored(
        assign_cells(user_factors, probes)
        .join(
            train_pairs.join(item_cells, "item").withColumnRenamed("user", "point"),
            ["point", "cell"],
            "left",
        )
        .groupBy("point", "cell")
        .agg(first("vector").alias("vector"), collect_list("item").alias("barred"))
    )
    return (
        top_dot_products(user_queries, item_index, count)
        .select("point", "neighbour")
        .toDF(*_USER_ITEM_KEYS)
    )


def _recommend_by_popularity(
    users: DataFrame, train_pairs: DataFrame, num_tracks: int, count: int
) -> DataFrame:
    """Return each user's `count` most popular unplayed tracks.

    These fall within the top `library` + `count` ranks, where `library` is the number of tracks the user
    has played, so the cost scales with the number of plays.
    """
    max_rank = least(col("library") + count, lit(num_tracks))
    unplayed = (
        repeat_rows(users, max_rank, "item", spread=True)
        .select(_USER_ITEM_KEYS)
        .join(train_pairs, _USER_ITEM_KEYS, "left_anti")
    )
    return top_k(unplayed, ["user"], ["item"], count, "place").select(_USER_ITEM_KEYS)
