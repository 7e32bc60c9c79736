"""Line-up reports: appearances, line-up strength, formations, partnerships and transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    avg,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from pitchworks.football.games import (
    TEAM_ID_COLUMNS,
    filter_valid_dates,
    games,
    explode_sides,
    get_played_matches,
    build_record_aggregates,
)
from pitchworks.football.players import get_daily_ratings, with_player_name
from pitchworks.functions.columns import all_not_null, total
from pitchworks.operators.graph import pagerank
from pitchworks.operators.ordered import as_of_join, runs
from pitchworks.operators.ranking import top_k
from pitchworks.operators.reshape import (
    deduplicate_by_id,
    range_partition_evenly,
    union_all,
)
from pitchworks.schemas import COORDINATES, PLAYER_SLOTS, SIDES, SLOTS, lineup_columns
from pitchworks.session import checkpoint


def build_lineup_arrays(axis: str = "") -> list[Column]:
    """Build the home and away arrays of player ids, or of player coordinates if `axis` is given."""
    return [expr(f"array({', '.join(lineup_columns(side, axis))})") for side in SIDES]


def _distinct_player_ids(lineup: Column) -> Column:
    """Return the sorted, distinct, non-null player ids in a line-up."""
    return sort_array(array_except(lineup, array(lit(None))))


def appearances(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per filled player slot, with the player's name and pitch coordinates."""
    sides = explode_sides(
        deduplicate_by_id(
            matches, "season", *TEAM_ID_COLUMNS, *COORDINATES, *PLAYER_SLOTS
        ),
        lineup=build_lineup_arrays(),
        xs=build_lineup_arrays("x"),
        ys=build_lineup_arrays("y"),
    )
    slot_index = col("at")
    slots = (
        sides.select("*", posexplode("lineup").alias("at", "player_api_id"))
        .filter(all_not_null("player_api_id"))
        .withColumns(
            {
                "match_id": col("id"),
                "slot": slot_index + 1,
                "x": col("xs")[slot_index],
                "y": col("ys")[slot_index],
            }
        )
    )
    return with_player_name(slots, players).select(
        "match_id",
        "side",
        "slot",
        "season",
        "team_api_id",
        "player_api_id",
        "player_name",
        "x",
        "y",
    )


def lineup_strength(
    matches: DataFrame, snapshots: DataFrame, days_before: int = 0
) -> DataFrame:
    """Compute each side's mean and best player rating as of match day, or `days_before` days earlier."""
    sides = explode_sides(
        deduplicate_by_id(
            filter_valid_dates(matches), "day", *TEAM_ID_COLUMNS, *PLAYER_SLOTS
        ),
        lineup=build_lineup_arrays(),
    )
    slots = sides.select(
        col("id").alias("match_id"),
        "side",
        "team_api_id",
        date_sub("day", days_before).alias("day"),
        explode_outer(array_compact("lineup")).alias("player_api_id"),
    )
    ratings = get_daily_ratings(snapshots).drop("potential")
    # The join partitions slots by player, so partial aggregation would hold a group for nearly
    # every slot. Repartition by match first.
    return (
        as_of_join(slots, ratings, ["player_api_id"], "day")
        .select(
            "match_id",
            "side",
            "team_api_id",
            isnotnull("player_api_id").alias("filled"),
            "overall_rating",
        )
        .repartition("match_id")
        .groupBy("match_id", "side", "team_api_id")
        .agg(
            count_if("filled").cast("int").alias("players"),
            count("overall_rating").cast("int").alias("rated"),
            avg("overall_rating").alias("mean_rating"),
            F.max("overall_rating").alias("best_rating"),
        )
    )


def _formation(y_cols: list[str]) -> Column:
    """Format the number of players in each line from defence to attack, e.g. "4-4-2"."""
    y_coords = array(*y_cols)
    lines = sort_array(array_distinct(y_coords))
    line_sizes = transform(
        lines, lambda line: len(y_cols) - size(array_remove(y_coords, line))
    )
    return array_join(line_sizes.cast("array<string>"), "-")


def compute_formation_results(matches: DataFrame) -> DataFrame:
    """Aggregate results by formation and opponent formation, for matches where both are fully known."""
    home_y_cols, away_y_cols = (lineup_columns(side, "y")[1:] for side in SIDES)
    matches_with_formations = get_played_matches(
        matches.dropna(subset=home_y_cols + away_y_cols),
        _formation(home_y_cols).alias("home_shape"),
        _formation(away_y_cols).alias("away_shape"),
    )
    formation_cols = ("home_shape", "away_shape")
    return (
        games(
            matches_with_formations,
            formation=formation_cols,
            opponent_formation=formation_cols[::-1],
        )
        .groupBy("formation", "opponent_formation")
        .agg(
            count("*").alias("games"),
            *build_record_aggregates("w", "d", "l", "gf", "ga"),
        )
    )


def compute_teammate_partnerships(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each team's `top_n` player pairs by starts together. A line-up yields at most 55 pairs."""
    remaining_players = F.slice("squad", col("at") + 2, len(SLOTS))
    team_lineups = games(
        get_played_matches(matches, *PLAYER_SLOTS), lineup=build_lineup_arrays()
    )
    # Co-locate each team's line-ups so that partial aggregation combines most pairs before the shuffle.
    pairs = (
        range_partition_evenly(
            team_lineups.select("team_api_id", "points", "lineup"), "team_api_id"
        )
        .withColumn("squad", _distinct_player_ids(col("lineup")))
        .select(
            "team_api_id",
            "points",
            "squad",
            posexplode("squad").alias("at", "player_a"),
        )
        .withColumn("player_b", explode(remaining_players))
        .groupBy("team_api_id", "player_a", "player_b")
        .agg(count("*").alias("starts"), *build_record_aggregates("points"))
    )
    order_by = [desc("starts"), desc("points"), "player_a", "player_b"]
    return top_k(pairs, ["team_api_id"], order_by, top_n, "pair_rank").select(
        "team_api_id", "pair_rank", "player_a", "player_b", "starts", "points"
    )


def player_spells(matches: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for the same team into spells."""
    home_players, away_players = map(_distinct_player_ids, build_lineup_arrays())
    # Count each player only once if a match lists the same team on both sides.
    is_same_team = col("home_team_api_id") == col("away_team_api_id")
    away_players = when(
        is_same_team, array_except(away_players, home_players)
    ).otherwise(away_players)
    player_appearances = (
        explode_sides(
            deduplicate_by_id(
                filter_valid_dates(matches), "day", *TEAM_ID_COLUMNS, *PLAYER_SLOTS
            ),
            squad=(home_players, away_players),
        )
        .filter(all_not_null("team_api_id"))
        .withColumn("player_api_id", explode("squad"))
    )
    return runs(
        player_appearances,
        ["player_api_id"],
        ["day", "id", "team_api_id"],
        "team_api_id",
    ).select(
        "player_api_id",
        col("run_no").cast("int").alias("spell_no"),
        "team_api_id",
        col("first_at").alias("first_day"),
        col("last_at").alias("last_day"),
        col("length").alias("appearances"),
        col("previous_state").alias("previous_team"),
    )


def compute_transfer_pagerank(matches: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each team's incoming and outgoing transfer counts and its PageRank in the transfer graph."""
    spell_counts = checkpoint(
        player_spells(matches)
        .groupBy(
            col("previous_team").alias("source"), col("team_api_id").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    transfer_edges = spell_counts.filter(all_not_null("source"))
    team_nodes = spell_counts.select(col("target").alias("node")).distinct()
    metric_dfs = [
        transfer_edges.select(
            col("target").alias("node"), col("weight").alias("moves_in")
        ),
        transfer_edges.select(
            col("source").alias("node"), col("weight").alias("moves_out")
        ),
        pagerank(team_nodes, transfer_edges, iterations),
    ]
    return (
        union_all(metric_dfs)
        .groupBy(col("node").alias("team_api_id"))
        .agg(*(total(name).alias(name) for name in ("moves_in", "moves_out", "score")))
    )
