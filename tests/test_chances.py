"""Tests for title probabilities, checked against a match-by-match reference simulation."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from pitchworks.football.chances import simulate_title_chances
from pitchworks.schemas import MATCH
from pitchworks.session import configured
from tests.helpers import make_dataframe, make_match, get_physical_plan

TRIALS = 200
NUM_TEAMS = 5

# Teams 0 and 1 play each other often enough for their points to overflow a byte.
PAIRINGS = [*itertools.permutations(range(NUM_TEAMS), 2), *[(0, 1)] * 250]


@pytest.fixture(scope="module")
def matches(spark):
    """Return one home win for team 2, plus an unplayed match per pairing with a 50% home win probability."""
    odds = {"b365h": 2.0, "b365d": 4.0, "b365a": 4.0}
    unplayed = [
        make_match(match_id, *teams, (None, None), stage=2, **odds)
        for match_id, teams in enumerate(PAIRINGS)
    ]
    return make_dataframe(spark, MATCH, [make_match(-1, 2, 3), *unplayed])


@pytest.mark.parametrize(
    ("options", "batch_rows"), [({}, 10_000), ({"strip_scores": TRIALS}, 7)]
)
def test_title_chances_match_reference_regardless_of_chunking(
    spark, matches, options, batch_rows
):
    points = np.zeros((NUM_TEAMS, TRIALS))
    points[2] = 3
    trials_df = spark.range(len(PAIRINGS)).selectExpr(
        "id", f"explode(sequence(1, {TRIALS})) AS trial"
    )
    for match_id, trial, hash_value in trials_df.selectExpr(
        "*", "xxhash64(id, trial)"
    ).collect():
        uniform = hash_value / 2**64 + 0.5
        points[PAIRINGS[match_id], trial - 1] += (
            (3, 0) if uniform < 0.5 else (1, 1) if uniform < 0.75 else (0, 3)
        )
    first_and_last_masks = [points == points.max(axis=0), points == points.min(axis=0)]
    expected = np.array(
        [(mask / mask.sum(axis=0)).mean(axis=1) for mask in first_and_last_masks]
    ).T

    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        rows = sorted(
            simulate_title_chances(matches, trials=TRIALS, **options).collect()
        )
    assert np.array([(row.p_first, row.p_last) for row in rows]) == pytest.approx(
        expected, abs=1e-12
    )


def test_matches_are_not_exploded_into_one_row_per_trial(matches):
    assert "trial#" not in get_physical_plan(simulate_title_chances(matches))
