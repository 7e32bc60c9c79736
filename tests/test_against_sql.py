"""Check that every query with reference SQL returns the same columns, types and rows as DuckDB."""

from __future__ import annotations

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from pitchworks.cli import get_query_registry
from pitchworks.session import configured
from tests.comparing import assert_matches_sql, started_together
from tests.helpers import LOW_SKEW_THRESHOLD_SETTINGS

QUERIES = get_query_registry()


def _get_reference_sql(name: str) -> str | None:
    sql_module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


def _get_dataset_names(name: str) -> tuple[str, ...]:
    is_step = QUERIES[name].__module__.endswith(".steps")
    return ("awkward",) if is_step else ("awkward", "sample", "empty")


CASES = [
    (name, tables)
    for name in QUERIES
    if _get_reference_sql(name)
    for tables in _get_dataset_names(name)
]

# Queries that handle hot (skewed) keys separately.
ORDERED_QUERIES = """
    league_standings final_tables standings_movement standings_by_month standings_corrections_diff
    team_form team_streaks tactics_results lineup_strength player_spells top_scorers
    user_level_history upgrade_funnel weekly_top_songs
""".split()


def _assert_query_matches_sql(
    spark, folders, name: str, tables: str = "awkward"
) -> None:
    assert_matches_sql(
        QUERIES[name](spark, folders[tables]), _get_reference_sql(name), folders[tables]
    )


# Both fixtures are class-scoped so that no comparison runs under the other fixture's Spark config.
@pytest.fixture(scope="class")
def comparisons(request, spark, folders):
    with started_together(
        request, partial(_assert_query_matches_sql, spark, folders)
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def hot_comparisons(request, spark, folders):
    compare = partial(_assert_query_matches_sql, spark, folders)
    with configured(spark, LOW_SKEW_THRESHOLD_SETTINGS), started_together(
        request, compare
    ) as futures:
        yield futures


class TestUsualSettings:
    @pytest.mark.parametrize(("name", "tables"), CASES)
    def test_query_matches_reference_sql(self, request, comparisons, name, tables):
        comparisons[request.node.nodeid].result()


def test_expanding_league_in_team_chunks_preserves_standings(
    spark, folders, monkeypatch
):
    monkeypatch.setattr("pitchworks.football.tables._STRIP_TEAMS", 2)
    _assert_query_matches_sql(spark, folders, "standings_movement")


class TestHotKeys:
    @pytest.mark.parametrize("name", ORDERED_QUERIES)
    def test_splitting_hot_keys_preserves_results(self, request, hot_comparisons, name):
        hot_comparisons[request.node.nodeid].result()
