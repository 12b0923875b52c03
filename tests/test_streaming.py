"""Tests that streaming jobs produce the same result when restarted after a post-write failure."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from lipomix.features.dataset import LabTables
from lipomix.plans import streams_sql
from lipomix.sources import files
from lipomix.sources import stored as stored_tables
from lipomix.sources.scratch import get_checkpoint_root
from lipomix.sources.stored import StoredTable
from lipomix.sources.tables import load_table
from lipomix.streaming import searches, sheets
from lipomix.streaming.catalogue import follow_corrections
from lipomix.streaming.feeds import Feed
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    rows,
    run_sql,
    stop,
    expect_injected_failure,
)

SOURCE_TABLES = {
    "sheet_import": "formulation_sheet",
    "daily_sheet_stats": "formulation_sheet",
    "feature_enrichment": "formulation_sheet",
    "backup_upsert": "api_backup_sheet",
    "study_progress": "search_trials",
    "candidate_leaderboard": "candidate_pool",
    "run_trend": "run_records",
}


@pytest.fixture
def jobs(spark, workspace, odd_dir):
    tables = LabTables.load(spark, odd_dir)
    return {
        "sheet_import": sheets.follow_experiments,
        "daily_sheet_stats": sheets.follow_daily_stats,
        "feature_enrichment": lambda feed, sink: sheets.start_feature_enrichment(
            feed, sink, tables
        ),
        "backup_upsert": follow_corrections,
        "study_progress": searches.follow_studies,
        "candidate_leaderboard": searches.follow_leaderboard,
        "run_trend": searches.follow_run_trend,
    }


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_restart_does_not_lose_or_duplicate_rows(
    workspace, odd_dir, tmp_path, monkeypatch, jobs, name
):
    source_table = SOURCE_TABLES[name]
    sink = workspace.table("result")
    if name == "backup_upsert":
        sink = workspace.adopt(odd_dir, "api_properties")
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    feed = Feed(str(input_dir), workspace.checkpoint_folder(name), files_per_batch=1)

    def write_input_file(index):
        records = EDGE_CASE_TABLES[source_table][index::3]
        pq.write_table(
            make_arrow_table(source_table, records), input_dir / f"{index}.parquet"
        )

    write_input_file(0)
    jobs[name](feed, sink).awaitTermination()

    original_write = StoredTable._write
    write_input_file(1)
    with monkeypatch.context() as patch, expect_injected_failure():
        patch.setattr(StoredTable, "_write", lambda *args: stop(original_write(*args)))
        jobs[name](feed, sink).awaitTermination()

    write_input_file(2)
    jobs[name](feed, sink).awaitTermination()
    expected = run_sql(getattr(streams_sql, f"STREAM_{name.upper()}"), odd_dir)
    assert_same_rows(rows(sink.read().select(*expected[0])), expected)


def test_batches_from_new_checkpoint_are_not_skipped_as_duplicates(
    spark, workspace, odd_dir
):
    sheet_df = load_table(spark, odd_dir, "formulation_sheet")
    sink = workspace.table("result")
    for input_df in (sheet_df.filter("row_id < 20"), sheet_df):
        query = sheets.follow_experiments(Feed.replaying(input_df), sink)
        query.awaitTermination()
        assert len(query.recentProgress) == 3
    assert_same_rows(
        rows(sink.read()), run_sql(streams_sql.STREAM_SHEET_IMPORT, odd_dir)
    )


def test_query_with_trigger_interval_stays_active(spark, workspace, odd_dir):
    feed = Feed.replaying(load_table(spark, odd_dir, "candidate_pool"))
    sink = workspace.table("result")
    query = searches.follow_leaderboard(
        replace(feed, interval="100 milliseconds"), sink, k=1
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert sorted(row.api for row in sink.read().collect()) == [
            "Alpha",
            "Beta",
            "Twice",
        ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("name", "column"),
    [("sheet_import", "l_1"), ("backup_upsert", "logp"), ("run_trend", "id")],
)
def test_file_with_missing_column_fails_stream_before_write(
    workspace, odd_dir, tmp_path, jobs, name, column
):
    sink = workspace.table("result")
    input_dir = tmp_path / "new files"
    if name == "backup_upsert":
        sink = workspace.adopt(odd_dir, "api_properties")
    versions_before = list(sink.versions())
    input_dir.mkdir()
    valid_table = make_arrow_table(
        SOURCE_TABLES[name], EDGE_CASE_TABLES[SOURCE_TABLES[name]]
    )
    pq.write_table(valid_table, input_dir / "a.parquet")
    pq.write_table(valid_table.drop_columns(column), input_dir / "b.parquet")
    feed = Feed(str(input_dir), workspace.checkpoint_folder(name))
    with pytest.raises(Exception, match=rf"b.parquet lacks the columns \['{column}'\]"):
        jobs[name](feed, sink).awaitTermination()
    assert list(sink.versions()) == versions_before


def test_input_is_deduplicated_before_reaching_state_store(spark, workspace, odd_dir):
    sheet_df = load_table(spark, odd_dir, "formulation_sheet")
    sink = workspace.table("result")
    duplicated_df = sheet_df.selectExpr("*", "explode(sequence(1, 500))").drop("col")
    query = sheets.follow_experiments(Feed.replaying(duplicated_df), sink)
    query.awaitTermination()
    expected = run_sql(streams_sql.STREAM_SHEET_IMPORT, odd_dir)
    assert_same_rows(rows(sink.read()), expected)
    for (state,) in (progress.stateOperators for progress in query.recentProgress):
        assert (
            state.numRowsTotal
            == len(expected)
            >= state.customMetrics["numDroppedDuplicateRows"]
        )


def test_batches_rewrite_only_affected_partitions_and_leave_no_temp_files(
    spark, workspace, odd_dir, monkeypatch
):
    monkeypatch.setattr(stored_tables, "PARTITION_BYTES", 1)
    monkeypatch.setattr(stored_tables, "MAX_PARTITIONS", 16)
    catalogue = workspace.adopt(odd_dir, "api_properties")
    corrections_feed = Feed.replaying(
        load_table(spark, odd_dir, "api_backup_sheet"), n_batches=4
    )
    runs_feed = Feed.replaying(load_table(spark, odd_dir, "run_records"))
    temp_entries_before = files.list_names(spark, get_checkpoint_root(spark))
    follow_corrections(corrections_feed, catalogue).awaitTermination()
    searches.follow_run_trend(runs_feed, workspace.table("trend")).awaitTermination()
    assert files.list_names(spark, get_checkpoint_root(spark)) == temp_entries_before

    version_dirs = {path.split("/")[-3] for path in catalogue.read().inputFiles()}
    assert len(version_dirs) > 1 and min(version_dirs).startswith(
        "0000000002-partitions"
    )
    expected = run_sql(streams_sql.STREAM_BACKUP_UPSERT, odd_dir)
    assert_same_rows(rows(catalogue.read().select(*expected[0])), expected)
