"""Tests for match anomaly detection and club entity resolution. All records are synthetic."""

from __future__ import annotations

import pytest

from pitchworks.football import queries
from pitchworks.football.identity import resolve_clubs
from pitchworks.football.screening import find_suspicious_matches
from pitchworks.schemas import MATCH, PLAYER_ATTRIBUTES, PLAYER_SLOTS, TEAM
from pitchworks.sources.parquet import sources
from tests.awkward import write_tables
from tests.comparing import assert_rows_equal
from tests.helpers import make_dataframe, make_match


def _make_goals_xml(*team_ids: int, scorer: int = 1, kind: str = "n") -> str:
    events = (
        f"<value><team>{team_id}</team><player1>{scorer + i}</player1><goal_type>{kind}</goal_type></value>"
        for i, team_id in enumerate(team_ids)
    )
    return f"<goal>{''.join(events)}</goal>"


def _make_detailed_match(match_id: int, score=(1, 0), **overrides) -> dict:
    """Build a valid match, dated by its ID, in which the much stronger home team is the favourite."""
    defaults = {
        "goal": _make_goals_xml(1),
        "b365h": 1.2,
        "b365d": 6.0,
        "b365a": 15.0,
        "date": f"2015-8-{match_id}",
    }
    return make_match(
        match_id,
        1,
        2,
        score,
        **{**dict(zip(PLAYER_SLOTS, range(22))), **defaults, **overrides},
    )


def test_flags_contradictions_but_not_isolated_anomalies(spark):
    unflagged_matches = [
        _make_detailed_match(1),
        _make_detailed_match(1),
        _make_detailed_match(2, goal=_make_goals_xml(2, kind="o")),
        _make_detailed_match(3, (3, 0), goal=_make_goals_xml(1, 1)[:-30]),
        _make_detailed_match(4, (0, 1), goal=_make_goals_xml(2)),
        _make_detailed_match(5, home_player_2=0),
        {"id": 6},
    ]
    flagged_by_reasons = {
        "goals_contradict_score": _make_detailed_match(11, (2, 0)),
        "events_of_another_team": _make_detailed_match(12, goal=_make_goals_xml(9)),
        "player_on_both_sides": _make_detailed_match(13, away_player_1=0),
        "impossible_score": _make_detailed_match(14, (31, 0), goal=None),
        "team_plays_itself": make_match(15, 1, 1),
        "lineup_of_another_team": _make_detailed_match(20, away_team_api_id=3),
        "odds_without_margin,player_listed_twice": _make_detailed_match(
            21, b365h=2.0, home_player_2=0
        ),
        "entered_twice": _make_detailed_match(16, date="2015-08-01"),
        "result_defies_lineups,result_defies_odds": _make_detailed_match(
            17, (0, 3), goal=None
        ),
        "player_listed_twice,scorers_not_in_lineups": _make_detailed_match(
            18, (2, 0), goal=_make_goals_xml(1, 1, scorer=50), home_player_2=0
        ),
        "bookmakers_disagree,odds_defy_lineups": _make_detailed_match(
            19, b365h=15.0, b365a=1.2, bwh=4.0, bwd=6.0, bwa=1.5
        ),
    }
    ratings = [
        {
            "id": player_id,
            "player_api_id": player_id,
            "date": "2015-01-01",
            "overall_rating": 80 if player_id < 11 else 60,
        }
        for player_id in range(22)
    ]
    suspicious_df = find_suspicious_matches(
        make_dataframe(
            spark, MATCH, [*unflagged_matches, *flagged_by_reasons.values()]
        ),
        make_dataframe(spark, PLAYER_ATTRIBUTES, ratings),
    )
    assert_rows_equal(
        suspicious_df.select("match_id", "reasons"),
        [(row["id"], reasons) for reasons, row in flagged_by_reasons.items()],
    )


def test_flags_under_two_percent_of_sample_matches(spark, folders):
    [matches_df] = sources(spark, folders["sample"], MATCH)
    assert (
        0
        < queries.suspicious_matches(spark, folders["sample"]).count()
        < 0.02 * matches_df.count()
    )


def test_resolve_clubs_merges_renames_and_new_ids_but_separates_same_name_clubs(spark):
    rows = [
        (1, 7, "Ash"),
        (1, 7, "Ash United"),
        (2, 8, "Birch"),
        (3, 9, "Birch"),
        (4, None, "Cedar"),
    ]
    rows += [
        (5, 11, "cedar "),
        (6, 12, "Dale"),
        (7, 13, "Dale"),
        (None, 7, None),
        (None, None, "Lost"),
    ]
    teams = [dict(zip(TEAM.columns, (row_id, *row))) for row_id, row in enumerate(rows)]
    early = {"date": "2010-08-01"}
    late = {"date": "2015-08-01"}
    matches = [
        make_match(1, 2, 3),
        make_match(2, 4, 6, **early),
        make_match(3, 5, 7, **late),
    ]
    resolved_df = resolve_clubs(
        make_dataframe(spark, TEAM, teams * 2), make_dataframe(spark, MATCH, matches)
    )
    assert_rows_equal(
        resolved_df.select(
            "id",
            "club_id",
            "standings_name",
            "renamed",
            "re_registered",
            "has_namesake",
        ),
        [
            *((row_id, 1, "Ash United", True, False, False) for row_id in (0, 1, 8)),
            (2, 2, "Birch #2", False, False, True),
            (3, 3, "Birch #3", False, False, True),
            *((row_id, 4, "cedar ", False, True, False) for row_id in (4, 5)),
            (6, 6, "Dale #6", False, False, True),
            (7, 7, "Dale #7", False, False, True),
            (9, None, None, False, False, False),
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_club_ids_and_standings_names_map_one_to_one(spark, folders, tables):
    rows = queries.team_identity_resolution(spark, folders[tables]).collect()
    pairs = {(row.club_id, row.standings_name) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({name for _, name in pairs})
    assert len(rows) == len({row.id for row in rows})


def test_standings_by_club_keeps_same_name_clubs_separate(spark, tmp_path):
    teams = [
        {"id": team_id, "team_api_id": team_id, "team_long_name": "Ash"}
        for team_id in (1, 2)
    ]
    input_dir = write_tables(
        tmp_path, {TEAM.name: teams, MATCH.name: [make_match(1, 1, 2, (2, 1))]}
    )
    standings_df = queries.standings_by_club(spark, input_dir).select(
        "table_position", "team_name_stats", "w", "gf"
    )
    assert_rows_equal(standings_df, [(1, "Ash #1", 1, 2), (2, "Ash #2", 0, 1)])
