"""Tests for line-up strength when the ratings table is too large to broadcast."""

from __future__ import annotations

import re

from pitchworks.football.lineups import lineup_strength
from pitchworks.schemas import MATCH, PLAYER_ATTRIBUTES
from pitchworks.session import configured
from tests.comparing import assert_rows_equal
from tests.helpers import make_dataframe, make_match, get_physical_plan


def test_lineups_are_not_aggregated_in_the_player_join_stage(spark):
    matches_df = make_dataframe(
        spark,
        MATCH,
        [
            make_match(
                1,
                1,
                2,
                home_player_1=7,
                home_player_2=7,
                home_player_3=8,
                home_player_4=9,
            )
        ],
    )
    ratings = [(7, "2015-01-01", 60), (7, "2015-08-09", 99), (8, "2015-08-08", 90)]
    snapshots = [
        {"id": i, "player_api_id": player_id, "date": date, "overall_rating": rating}
        for i, (player_id, date, rating) in enumerate(ratings)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = lineup_strength(
            matches_df, make_dataframe(spark, PLAYER_ATTRIBUTES, snapshots)
        )
        plan_nodes = re.findall("Aggregate|Exchange|Join", get_physical_plan(result_df))
        assert_rows_equal(
            result_df,
            [(1, "home", 1, 4, 3, 70.0, 90), (1, "away", 2, 0, 0, None, None)],
        )
    assert plan_nodes[plan_nodes.index("Join") - 1] == "Exchange"
