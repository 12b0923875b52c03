"""Tests that an export is rejected if any file lacks a column, leaving stored data unchanged."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lipomix.plans import catalogue, catalogue_sql, lab, lab_sql, streams_sql
from lipomix.schemas import TABLE_SCHEMAS
from lipomix.sources.sheets import HEADER_TO_COLUMN, read_sheet
from lipomix.streaming.feeds import Feed
from lipomix.streaming.sheets import follow_daily_stats
from lipomix.workspace import Workspace
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import make_arrow_table, assert_same_rows, rows, run_sql

STORED_TABLES = ("formulations", "lipid_properties", "api_properties")
INPUT_TABLES = "formulation_sheet lipid_sheet api_backup_sheet api_requests compound_registry".split()


def test_read_sheet_validates_raw_headers_and_reports_invalid_file_count(
    spark, tmp_path
):
    schema = TABLE_SCHEMAS["formulation_sheet"]
    column_to_header = {
        column: header
        for header, column in HEADER_TO_COLUMN.items()
        if column in schema.names
    }
    valid_sheet = make_arrow_table(
        "formulation_sheet", EDGE_CASE_TABLES["formulation_sheet"]
    ).rename_columns(column_to_header)
    pq.write_table(valid_sheet, tmp_path / "a.parquet")
    assert read_sheet(spark, str(tmp_path), schema).schema == schema
    for name in "bc":
        pq.write_table(
            valid_sheet.drop_columns(["Qty.1", "EE (%)"]), tmp_path / f"{name}.parquet"
        )
    with pytest.raises(
        ValueError, match=r"b.parquet lacks the columns \['Qty.1', 'EE .*; 2 files"
    ):
        read_sheet(spark, str(tmp_path), schema)


@pytest.fixture(scope="module")
def mounted(spark, tmp_path_factory):
    """Return a function that maps a local path to a ViewFS URI, accessible only through Hadoop."""
    base_dir = tmp_path_factory.getbasetemp()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lab.link./files", base_dir.as_uri()
    )
    return lambda path: f"viewfs://lab/files/{Path(path).relative_to(base_dir)}"


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        (lab.import_formulation_sheet, lab_sql.IMPORT_FORMULATION_SHEET),
        (catalogue.import_lipid_sheet, catalogue_sql.IMPORT_LIPID_SHEET),
        (catalogue.import_backup_properties, catalogue_sql.IMPORT_BACKUP_PROPERTIES),
        (catalogue.build_api_catalogue, catalogue_sql.BUILD_API_CATALOGUE),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_imports_support_hadoop_filesystem_paths(
    spark, odd_dir, mounted, analysis, sql
):
    assert_same_rows(rows(analysis(spark, mounted(odd_dir))), run_sql(sql, odd_dir))


def test_stream_supports_hadoop_filesystem_paths(spark, odd_dir, tmp_path, mounted):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    valid_sheet = make_arrow_table(
        "formulation_sheet", EDGE_CASE_TABLES["formulation_sheet"]
    )
    pq.write_table(valid_sheet, input_dir / "a.parquet")
    daily_stats = Workspace(spark, mounted(tmp_path / "workspace")).table("days")
    feed = Feed(mounted(input_dir), str(tmp_path / "checkpoint"))
    follow_daily_stats(feed, daily_stats).awaitTermination()

    pq.write_table(valid_sheet.drop_columns("qty"), input_dir / "b.parquet")
    with pytest.raises(
        Exception, match=r"viewfs://.*b.parquet lacks the columns \['qty'\]"
    ):
        follow_daily_stats(feed, daily_stats).awaitTermination()
    assert_same_rows(
        rows(daily_stats.read()), run_sql(streams_sql.STREAM_DAILY_SHEET_STATS, odd_dir)
    )
