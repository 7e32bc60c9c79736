"""Monte Carlo simulation of each team's probability of finishing its season first or last.

Each simulated result is derived from a hash of the match id and trial number, so both teams get the same
result in any partition and no league has to be collected into a single task. A team's points across all
trials are packed into one binary array, so the row count does not grow with the number of trials.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sequence,
    when,
    xxhash64,
)

from pitchworks.football.games import (
    GOAL_COLUMNS,
    LEAGUE_SEASON_KEY,
    TEAM_ID_COLUMNS,
    TEAM_SEASON_KEY,
    games,
)
from pitchworks.football.odds import with_market_probabilities
from pitchworks.functions.cleansing import has_text
from pitchworks.functions.columns import all_not_null, hash_bucket, total
from pitchworks.functions.scoring import DRAW_POINTS, WIN_POINTS
from pitchworks.operators.joins import lookup
from pitchworks.operators.reshape import sort_with_tiebreaker, deduplicate_by_id
from pitchworks.schemas import ODDS
from pitchworks.session import stored

# Keeps the standard error of each estimated probability at or below 0.016.
DEFAULT_TRIALS = 1_000

# Approximate limit on the final scores (teams x trials) ranked at once. Larger leagues are split into chunks of teams.
MAX_SCORES_PER_CHUNK = 2_000_000

_CHUNK_KEY = [*LEAGUE_SEASON_KEY, "strip"]
_RANDOM_DRAW_BATCH_SIZE = 16_000
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)


def _build_fixtures(matches: DataFrame, played_share: float) -> DataFrame:
    """Return one row per team and scheduled match, with an `is_open` flag and market-implied probabilities."""
    is_scheduled = (
        all_not_null("league_id", "stage")
        & has_text("season")
        & (col(TEAM_ID_COLUMNS[0]) != col(TEAM_ID_COLUMNS[1]))
    )
    scheduled_df = deduplicate_by_id(
        matches.where(is_scheduled),
        *LEAGUE_SEASON_KEY,
        "stage",
        *TEAM_ID_COLUMNS,
        *GOAL_COLUMNS,
        *ODDS,
    )
    with_probabilities = with_market_probabilities(scheduled_df).fillna(
        1 / 3, ["p_home", "p_draw", "p_away"]
    )
    is_open = ~all_not_null(*GOAL_COLUMNS) | (
        col("stage") > played_share * col("last_stage")
    )
    with_last_stage = lookup(
        with_probabilities,
        matches.where(is_scheduled),
        LEAGUE_SEASON_KEY,
        last_stage=F.max("stage"),
    )
    fixtures = games(
        with_last_stage.withColumn("is_open", is_open), p_win=("p_home", "p_away")
    )
    return fixtures.select(
        *TEAM_SEASON_KEY, "id", "side", "is_open", "points", "p_win", "p_draw"
    )


def simulate_title_chances(
    matches: DataFrame,
    played_share: float = 0.5,
    trials: int = DEFAULT_TRIALS,
    strip_scores: int = MAX_SCORES_PER_CHUNK,
) -> DataFrame:
    """Return each team's current points, expected final points and probabilities of finishing first and last.

    Matches after `played_share` of the stages, and matches without a score, are open and get simulated.
    Teams that tie for a position share it equally.
    """
    fixtures = stored(_build_fixtures(matches, played_share))
    is_open = col("is_open")
    expected_points = when(
        is_open, col("p_win") * WIN_POINTS + col("p_draw") * DRAW_POINTS
    ).otherwise(col("points"))
    team_totals = stored(
        fixtures.groupBy(TEAM_SEASON_KEY).agg(
            count_if(is_open).alias("open_matches"),
            total(when(~is_open, col("points"))).alias("points"),
            F.sum(expected_points).alias("mean_final_points"),
        )
    )
    num_chunks = ceil(count("*") * trials / strip_scores).cast("int")
    large_leagues = broadcast(
        team_totals.groupBy(LEAGUE_SEASON_KEY)
        .agg(num_chunks.alias("strips"))
        .where("strips > 1")
    )
    return team_totals.join(
        _compute_finish_probabilities(fixtures, large_leagues, trials), TEAM_SEASON_KEY
    )


def _simulate_points(fixtures: DataFrame, trials: int) -> DataFrame:
    """Simulate each team's `points` per trial, packed using the smallest unsigned integer type that fits.

    A team whose games span several batches or tasks gets a partial result from each; these must be summed.
    """
    group_keys = [*_CHUNK_KEY, "team_api_id"]

    def simulate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prime1, prime2, prime3, prime5 = _XXH64_PRIMES
        trial_terms = np.arange(1, trials + 1, dtype=np.uint64) * prime1
        games_per_step = _RANDOM_DRAW_BATCH_SIZE // trials or 1

        def sample_uniform(seeds: np.ndarray) -> np.ndarray:
            """Return the XXH64 hash of each trial number under each seed, scaled to between -0.5 and 0.5."""
            state = (seeds.view(np.uint64) + (prime5 + 4)) ^ trial_terms
            state = (state << 23 | state >> 41) * prime2 + prime3
            state = (state ^ state >> 33) * prime2
            state = (state ^ state >> 29) * prime3
            return (state ^ state >> 32).view(np.int64) * 2.0**-64

        for batch in batches:
            is_open = batch["is_open"].to_numpy()
            earned_points = batch["banked"].to_numpy()
            seed, sign, p_win, p_unbeaten = (
                batch[[name]].to_numpy()
                for name in ("seed", "sign", "p_win", "p_unbeaten")
            )
            rows = []
            for team_key, team_indices in batch.groupby(
                group_keys, sort=False
            ).indices.items():
                points = np.full(trials, earned_points[team_indices].sum())
                open_indices = team_indices[is_open[team_indices]]
                for start in range(0, len(open_indices), games_per_step):
                    indices = open_indices[start : start + games_per_step]
                    samples = sample_uniform(seed[indices]) * sign[indices] + 0.5
                    points += (samples < p_win[indices]).sum(axis=0, dtype=np.int32) * (
                        WIN_POINTS - DRAW_POINTS
                    )
                    points += (samples < p_unbeaten[indices]).sum(
                        axis=0, dtype=np.int32
                    ) * DRAW_POINTS
                rows.append(
                    (
                        *team_key,
                        points.astype(np.min_scalar_type(points.max())).tobytes(),
                    )
                )
            yield pd.DataFrame(rows, columns=[*group_keys, "points"])

    simulation_input = sort_with_tiebreaker(fixtures, *TEAM_SEASON_KEY).select(
        *group_keys,
        "is_open",
        when(col("is_open"), 0).otherwise(col("points")).alias("banked"),
        xxhash64("id").alias("seed"),
        when(col("side") == "home", 1.0).otherwise(-1.0).alias("sign"),
        "p_win",
        (col("p_win") + col("p_draw")).alias("p_unbeaten"),
    )
    return simulation_input.mapInPandas(
        simulate_batches, f"{_get_schema_ddl(fixtures, group_keys)}, points binary"
    )


def _compute_finish_probabilities(
    fixtures: DataFrame, large_leagues: DataFrame, trials: int
) -> DataFrame:
    """Compute each team's `p_first` and `p_last`.

    `large_leagues` holds the chunk count (`strips`) of each league season with more than one chunk.
    Every trial is ranked twice, each ranking being a `contest`: by points for first place and by negated
    points for last place. For large leagues, a first pass aggregates each ranking's maximum score and
    tie count across chunks.
    """

    def unpack_scores(chunk: pa.Table) -> tuple[pa.Table, np.ndarray]:
        _, first_indices, team_indices = np.unique(
            chunk["team_api_id"].to_numpy(), return_index=True, return_inverse=True
        )
        final_points = np.zeros((len(first_indices), trials), dtype=np.int64)
        for team_index, packed in zip(team_indices, chunk["points"].to_pylist()):
            final_points[team_index] += np.frombuffer(
                packed, f"u{len(packed) // trials}"
            )
        return chunk.select(TEAM_SEASON_KEY).take(first_indices), np.hstack(
            [final_points, -final_points]
        )

    def compute_chunk_maxima(chunk: pa.Table) -> pa.Table:
        teams, scores = unpack_scores(chunk)
        max_scores = scores.max(axis=0)
        key_columns = {
            name: pa.repeat(teams[name][0], len(max_scores))
            for name in LEAGUE_SEASON_KEY
        }
        return pa.table(
            {
                **key_columns,
                "contest": np.arange(len(max_scores)),
                "best": max_scores,
                "tied": (scores == max_scores).sum(axis=0),
            }
        )

    def compute_probabilities(chunk: pa.Table, league_maxima: pa.Table) -> pa.Table:
        teams, scores = unpack_scores(chunk)
        if league_maxima.num_rows:
            max_scores, tie_counts = (
                league_maxima.sort_by("contest")[name].to_numpy()
                for name in ("best", "tied")
            )
        else:
            max_scores = scores.max(axis=0)
            tie_counts = (scores == max_scores).sum(axis=0)
        p_first, p_last = (
            shares.mean(axis=1)
            for shares in np.hsplit((scores == max_scores) / tie_counts, 2)
        )
        return teams.append_column("p_first", [p_first]).append_column(
            "p_last", [p_last]
        )

    def simulate_by_chunk(join_type: str) -> GroupedData:
        chunk_id = hash_bucket(coalesce("strips", lit(1)), "team_api_id")
        return _simulate_points(
            fixtures.join(large_leagues, LEAGUE_SEASON_KEY, join_type).withColumn(
                "strip", chunk_id
            ),
            trials,
        ).groupBy(_CHUNK_KEY)

    league_maxima_df = (
        simulate_by_chunk("inner")
        .applyInArrow(
            compute_chunk_maxima,
            f"{_get_schema_ddl(fixtures, LEAGUE_SEASON_KEY)}, contest bigint, best bigint, tied bigint",
        )
        .groupBy(*LEAGUE_SEASON_KEY, "contest", "best")
        .agg(F.sum("tied").alias("tied"))
        .groupBy(*LEAGUE_SEASON_KEY, "contest")
        .agg(F.max("best").alias("best"), max_by("tied", "best").alias("tied"))
        .join(large_leagues, LEAGUE_SEASON_KEY)
        .withColumn("strip", explode(sequence(lit(0), col("strips") - 1)))
    )
    cogrouped = simulate_by_chunk("left").cogroup(league_maxima_df.groupBy(_CHUNK_KEY))
    return cogrouped.applyInArrow(
        compute_probabilities,
        f"{_get_schema_ddl(fixtures, TEAM_SEASON_KEY)}, p_first double, p_last double",
    )


def _get_schema_ddl(df: DataFrame, columns: list[str]) -> str:
    return df.select(columns).schema.toNullable().toDDL()
