"""Entity resolution for teams: link rows of the same club and separate clubs that share a name.

The points table identifies teams by name, so a renamed club is split and clubs with the same name are merged.
Using `standings_name` avoids both problems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from pitchworks.football.games import get_dated_matches, explode_sides
from pitchworks.functions.cleansing import blank_as_null, normalize_name
from pitchworks.functions.columns import all_not_null
from pitchworks.operators.graph import connected_components
from pitchworks.operators.joins import lookup
from pitchworks.operators.ordered import with_preceding_values
from pitchworks.operators.reshape import deduplicate_by_id
from pitchworks.session import checkpoint


def resolve_clubs(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each team row with its resolved `club_id`, the club's names and the following flags.

    * `renamed`: the club has rows under several names. The latest named row provides the club name.
    * `re_registered`: the club has played under several successive team ids.
    * `has_namesake`: another club has a row with the same name.

    A row without a team id is assigned to the club with the same FIFA id, or to no club if there is none.
    """
    team_rows = deduplicate_by_id(
        teams,
        "team_api_id",
        "team_fifa_api_id",
        blank_as_null("team_long_name").alias("name"),
    ).withColumn("name_key", normalize_name("name"))
    team_rows = lookup(
        team_rows, teams, ["team_fifa_api_id"], member=F.min("team_api_id")
    )
    team_rows = checkpoint(
        team_rows.withColumn("member", coalesce("team_api_id", "member"))
    )

    clubs = connected_components(_find_successor_pairs(team_rows, matches)).toDF(
        "member", "club_id"
    )
    team_rows = checkpoint(
        team_rows.join(clubs, "member", "left").withColumn(
            "club_id", coalesce("club_id", "member")
        )
    )
    team_rows = checkpoint(
        lookup(team_rows, team_rows, ["name_key"], owners=count_distinct("club_id"))
    )
    named_row_id = when(all_not_null("name"), col("id"))
    enriched_teams = lookup(
        team_rows,
        team_rows,
        ["club_id"],
        newest=max_by(struct("name", "owners"), named_row_id),
        renamed=F.min("name_key") != F.max("name_key"),
        re_registered=F.min("team_api_id") != F.max("team_api_id"),
    )
    disambiguated_name = concat(
        coalesce("newest.name", lit("Unnamed")), lit(" #"), "club_id"
    )
    return enriched_teams.select(
        "id",
        "team_api_id",
        col("name").alias("team_long_name"),
        "club_id",
        col("newest.name").alias("club_name"),
        when(col("newest.owners") == 1, col("newest.name"))
        .otherwise(disambiguated_name)
        .alias("standings_name"),
        "renamed",
        "re_registered",
        (col("owners") > 1).alias("has_namesake"),
    ).fillna(False)


def _get_team_activity_spans(matches: DataFrame) -> DataFrame:
    """Return the date and league of each team id's first and last match."""
    appearance = struct("day", "league_id")
    return (
        explode_sides(get_dated_matches(matches))
        .groupBy("team_api_id")
        .agg(F.min(appearance).alias("debut"), F.max(appearance).alias("farewell"))
    )


def _find_successor_pairs(team_rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Return pairs of team ids where `a` is the successor of `b`.

    The ids must share a FIFA id, or share a name and a league without conflicting FIFA ids. Ids with
    overlapping activity spans are different clubs. Each id is compared only with the one that started
    just before it under the same blocking key, so common names do not cause quadratic comparisons.
    """
    blocking_keys = array(col("team_fifa_api_id").cast("string"), "name_key")
    candidates = (
        team_rows.select("*", posexplode(blocking_keys).alias("by_name", "clue"))
        .filter(all_not_null("clue"))
        .groupBy("by_name", "clue", "team_api_id")
        .agg(F.max("team_fifa_api_id").alias("game_id"))
        .join(_get_team_activity_spans(matches), "team_api_id")
    )
    predecessor_fields = struct("team_api_id", "game_id", "farewell")
    candidate_pairs = with_preceding_values(
        candidates,
        ["by_name", "clue"],
        ["debut", "team_api_id"],
        predecessor_fields,
        1,
        "before",
    ).withColumn("before", explode("before"))
    same_league = "before.farewell.league_id = debut.league_id"
    no_fifa_id_conflict = "ifnull(before.game_id = game_id, true)"
    return candidate_pairs.filter(
        f"before.farewell.day < debut.day AND (by_name = 0 OR {same_league} AND {no_fifa_id_conflict})"
    ).select(col("team_api_id").alias("a"), col("before.team_api_id").alias("b"))
