"""Entity resolution for the song catalogue: artist grouping and fuzzy matching of unmatched plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    levenshtein,
    sequence,
    struct,
)

from pitchworks.functions.cleansing import blank_as_null, normalize_name, has_text
from pitchworks.functions.columns import all_not_null, floor_div
from pitchworks.listening.star import is_play
from pitchworks.operators.graph import connected_components
from pitchworks.operators.joins import lookup, matching, anti_join
from pitchworks.session import checkpoint

_TRACK_MATCH_KEY = ["artist", "song", "length"]


def group_artist_identities(catalogue: DataFrame) -> DataFrame:
    """Group artist ids into connected components linked by shared names, ignoring case."""
    valid_rows = catalogue.filter(has_text("artist_id"))
    artist_names = (
        valid_rows.filter(has_text("artist_name"))
        .select(
            col("artist_id").alias("a"), normalize_name("artist_name").alias("name")
        )
        .distinct()
    )
    # Link each id to the smallest id with the same name, which avoids generating all pairs.
    components = connected_components(
        lookup(artist_names, artist_names, ["name"], b=F.min("a"))
    )
    songs = checkpoint(
        valid_rows.select("artist_id", blank_as_null("song_id").alias("song_id"))
        .distinct()
        .join(components.toDF("artist_id", "group_id"), "artist_id", "left")
        .withColumn("group_id", coalesce("group_id", "artist_id"))
    )
    return lookup(
        songs.select("artist_id", "group_id").distinct(),
        songs,
        ["group_id"],
        group_size=count_distinct("artist_id"),
        group_songs=count_distinct("song_id"),
    ).select("artist_id", "group_id", "group_size", "group_songs")


def _spellings(title_col: str) -> Column:
    """Return the hashes of a title and of each of its single-character deletions.

    Two titles within edit distance 1 share at least one hash (symmetric delete matching).
    """
    return expr(
        f"""array_distinct(transform(
                sequence(0, length({title_col})),
                at -> xxhash64(left({title_col}, at - 1) || substring({title_col}, at + 1))))"""
    )


def fuzzy_match_unmatched_plays(
    events: DataFrame, catalogue: DataFrame, tolerance_seconds: int = 2
) -> DataFrame:
    """Return the played tracks with no exact catalogue match, each with its best fuzzy match, if any.

    A candidate has the same artist and a title within edit distance 1, ignoring case and surrounding
    spaces, and a duration within `tolerance_seconds`. The join is blocked on artist, title variant
    and duration bucket, which avoids comparing all pairs of titles for artists with many songs.
    """
    catalogue_tracks = catalogue.select(
        "artist_name", "title", "duration", "song_id"
    ).toDF(*_TRACK_MATCH_KEY, "song_id")
    play_counts = (
        events.filter(is_play() & all_not_null(*_TRACK_MATCH_KEY))
        .groupBy(_TRACK_MATCH_KEY)
        .agg(count("*").alias("plays"))
    )
    unmatched = checkpoint(
        anti_join(play_counts, catalogue_tracks, _TRACK_MATCH_KEY).withColumn(
            "act", normalize_name("artist")
        )
    )

    bucket_width = 2 * tolerance_seconds + 1
    bucket_bounds = (
        floor_div(col("length").cast("long") + offset, bucket_width)
        for offset in (-tolerance_seconds, tolerance_seconds)
    )
    bucketed = unmatched.withColumns(
        {"heard": normalize_name("song"), "band": explode(sequence(*bucket_bounds))}
    )
    unmatched_variants = bucketed.withColumn("spelling", explode(_spellings("heard")))
    songs = (
        catalogue_tracks.filter(all_not_null(*catalogue_tracks.columns))
        .groupBy(
            normalize_name("artist").alias("act"),
            normalize_name("song").alias("title"),
            col("length").cast("long").alias("duration"),
        )
        .agg(F.min("song_id").alias("song_id"))
        .withColumn("band", floor_div("duration", bucket_width))
    )
    catalogue_variants = matching(songs, bucketed, ["act", "band"]).withColumn(
        "spelling", explode(_spellings("title"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the exploded variants, so a broadcast is unsafe.
    candidates = (
        unmatched_variants.join(
            catalogue_variants.hint("merge"), ["spelling", "band", "act"]
        )
        .filter(F.abs(col("length") - col("duration")) <= tolerance_seconds)
        .withColumn("edits", levenshtein("heard", "title"))
        .filter(col("edits") <= 1)
    )
    best_matches = lookup(
        unmatched, candidates, _TRACK_MATCH_KEY, best=F.min(struct("edits", "song_id"))
    )
    return best_matches.select(*_TRACK_MATCH_KEY, "plays", "best.song_id", "best.edits")
