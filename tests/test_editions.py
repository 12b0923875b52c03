"""Tests for diffing a new catalogue edition against the stored one without modifying it."""

from lipomix import cli
from lipomix.catalogue.editions import (
    compare_editions,
    lipid_changes,
    get_lossy_changes,
)
from lipomix.plans import catalogue_sql
from lipomix.sources.stored import VersionedFolder
from lipomix.sources.tables import create_local_table, table_path
from tests.odd_tables import make_formulation, lipid
from tests.support import assert_same_rows, collect_by_key, rows, run_sql, table


def test_lipid_changes_reports_change_types_and_affected_experiments(spark):
    stored = [
        lipid(1, "same"),
        lipid(2, "edited"),
        lipid(3, "spoilt"),
        lipid(4, "gone"),
    ]
    stored += [lipid(5, "unused"), lipid(6, "same")]
    incoming = [
        lipid(1, "same"),
        lipid(2, "edited", logp=-1.0),
        lipid(7, "same"),
        lipid(8, "Gone"),
    ]
    incoming += [lipid(3, "spoilt", logp=-1.0, tpsa=None), lipid(9, None)]
    experiments = [
        make_formulation(1, [("gone", 1.0), ("gone", 2.0), ("spoilt", 1.0)]),
        make_formulation(2, [("gone", 1.0), ("edited", 1.0)]),
        make_formulation(3, [("unused", 1.0)], ee=None),
    ]
    editions = (
        table(spark, "lipid_properties", records) for records in (stored, incoming)
    )
    changes = lipid_changes(*editions, table(spark, "formulations", experiments))
    assert {
        name: list(row.values())[1:]
        for name, row in collect_by_key(changes, "lipid_name").items()
    } == {
        "same": ["unchanged", [], [], 0],
        "edited": ["changed", ["logp"], [], 1],
        "spoilt": ["changed", ["logp", "tpsa"], ["tpsa"], 1],
        "gone": ["removed", [], [], 2],
        "unused": ["removed", [], [], 0],
        "Gone": ["added", [], [], 0],
    }
    assert [row["lipid_name"] for row in rows(get_lossy_changes(changes))] == [
        "gone",
        "spoilt",
    ]


def test_compare_editions_treats_missing_columns_as_null(spark):
    stored_df = create_local_table(
        spark, [(1, "a", 1.0)], "row_id long, name string, dropped double"
    )
    incoming_df = create_local_table(
        spark, [(5, "a", "x")], "row_id long, name string, new string"
    )
    (row,) = rows(compare_editions(stored_df, incoming_df, "name"))
    assert (row["changed_columns"], row["lost_columns"]) == (
        ["dropped", "new"],
        ["dropped"],
    )


def test_preview_reports_changes_without_modifying_tables(spark, workspace, odd_dir):
    def source_path(name):
        return table_path(odd_dir, name)

    table_names = "formulations", "api_properties", "lipid_properties"
    tables = [workspace.adopt(odd_dir, name) for name in table_names]
    versions_before = [stored_table.latest() for stored_table in tables]
    api_args = [
        "--requests",
        source_path("api_requests"),
        "--registry",
        source_path("compound_registry"),
    ]
    api_args += ["--backup", source_path("api_backup_sheet")]
    for command, args, sql in (
        (
            "import-lipids",
            [source_path("lipid_sheet")],
            catalogue_sql.LIPID_EDITION_CHANGES,
        ),
        ("build-apis", api_args, catalogue_sql.API_EDITION_CHANGES),
    ):
        cli.main([workspace.root, command, *args, "--preview"])
        report_dir = VersionedFolder(spark, workspace.reports_folder(command)).latest()
        assert_same_rows(
            rows(spark.read.parquet(f"{report_dir}/changes")), run_sql(sql, odd_dir)
        )
    assert [stored_table.latest() for stored_table in tables] == versions_before
