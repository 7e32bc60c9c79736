"""Tests that loads remove their scratch tables from the shared directory."""

from __future__ import annotations

import uuid

import pytest

from pitchworks.football.queries import merge_match_feed
from pitchworks.listening.queries import songplays_incremental_load
from pitchworks.plans import loads
from pitchworks.schemas import USERS
from tests.comparing import assert_rows_equal


@pytest.fixture
def shared(tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "pitchworks.session.scratch_folder",
        lambda spark: str(shared_dir / uuid.uuid4().hex),
    )
    return shared_dir


def test_upsert_removes_scratch_tables(spark, warehouse, shared):
    for batch in ([(1, 1), (2, 1)], [(2, 2)]):
        batch_df = spark.createDataFrame(batch, "id long, version long")
        loads.upsert(warehouse.table("versions"), batch_df, ["id"], ["version"])
    assert_rows_equal(warehouse.read("versions"), [(1, 1), (2, 2)])
    assert not any(shared.iterdir())


def test_insert_removes_scratch_tables_on_failure_and_success(spark, warehouse, shared):
    source_tables = {"given": spark.createDataFrame([(1,), (None,)], "id long")}
    with pytest.raises(loads.ConstraintViolationError):
        loads.insert_query(
            warehouse, USERS, "SELECT id FROM given", source_tables, ["userid"]
        )
    loads.insert_query(
        warehouse, USERS, "SELECT id FROM given WHERE id > 0", source_tables, ["userid"]
    )
    assert_rows_equal(warehouse.read(USERS.name).select("userid"), [(1,)])
    assert not any(shared.iterdir())


@pytest.mark.parametrize("job", [merge_match_feed, songplays_incremental_load])
def test_incremental_load_removes_scratch_tables_for_every_batch(
    spark, folders, shared, job
):
    assert job(spark, folders["awkward"]).collect()
    assert not any(shared.iterdir())
