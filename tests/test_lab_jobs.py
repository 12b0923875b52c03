"""Tests for the jobs that update the work table, master snapshots and run log."""

import json
from datetime import date

import pytest

from lipomix.lab import summaries
from lipomix.schemas import FORMULATIONS_SCHEMA
from lipomix.sources.tables import load_table, create_local_table
from tests.odd_tables import make_formulation, run
from tests.support import collect_by_key, rows, stop, expect_injected_failure, table

DAY = date(2026, 1, 15)
NEXT_DAY = date(2026, 1, 16)


@pytest.fixture
def store(workspace):
    workspace.store.create_master(DAY)
    workspace.store.checkout()
    return workspace.store


def append_formulation(spark, store, row_id):
    store.work.append(
        table(spark, "formulations", [make_formulation(row_id, [("DPPC", 1.0)])])
    )


def test_create_master_initializes_schema_and_fails_if_exists(store):
    assert store.work.read().schema == FORMULATIONS_SCHEMA
    with pytest.raises(FileExistsError):
        store.create_master(DAY)


def test_checkout_requires_master(workspace):
    with pytest.raises(FileNotFoundError, match="no master"):
        workspace.store.checkout()


def test_versions_are_numbered_per_day_and_checkout_discards_unpublished_changes(
    spark, store
):
    append_formulation(spark, store, 1)
    first = store.promote(DAY, " first ")
    second = store.promote(DAY, "second")
    third = store.promote(NEXT_DAY, "third")
    assert first[:5] == (1, "v001", "2026-01-15", "first", 1)
    assert (second.version_tag, third.version_tag, third.id) == ("v002", "v001", 3)
    assert third.archived_name == second.snapshot_name
    assert store.stored_names("archive") == store.stored_names("master")[:-1]

    append_formulation(spark, store, 2)
    assert store.checkout() == third.snapshot_name
    assert list(collect_by_key(store.work.read(), "id")) == [1]


def test_promote_rejects_blank_comment_before_writing(store):
    with pytest.raises(ValueError, match="comment"):
        store.promote(DAY, "  ")
    assert len(store.stored_names("master")) == 1


@pytest.mark.parametrize(("work_goes_on", "version"), [(False, "v001"), (True, "v002")])
def test_failed_promotion_snapshot_is_not_published_or_overwritten(
    spark, store, monkeypatch, work_goes_on, version
):
    append_formulation(spark, store, 1)
    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(store.manifest, "append", stop)
        store.promote(DAY, "stopped")
    assert store.latest_master() == "formulations_2026-01-15"

    if work_goes_on:
        append_formulation(spark, store, 2)
    assert store.promote(DAY, "again").version_tag == version
    assert store.table("master", "formulations_2026-01-15_v001").read().count() == 1


def test_inspect_work_table_reports_first_rows_blank_rows_and_api_results(
    spark, odd_dir
):
    report = summaries.inspect_work_table(
        load_table(spark, odd_dir, "formulations"), "Beta"
    )
    assert [row.id for row in report["first_rows"].collect()] == [2, 3, 4, 5, 6]
    assert [row.id for row in report["first_blank_rows"].collect()] == [8]
    assert rows(report["api_results"]) == [
        {"api": "Beta", "ee_mean": -3.0, "ee_std": None}
    ]


def test_quantities_are_cast_to_numeric_and_invalid_values_become_null(spark):
    schema = "lipid_1_qty string, lipid_2_qty string, lipid_3_qty double, api_qty int"
    raw_df = create_local_table(spark, [(" 2.5", "lots", float("nan"), 3)], schema)
    assert tuple(summaries.with_numeric_quantities(raw_df).first()) == (
        2.5,
        None,
        None,
        3.0,
    )
