"""Tests for versioned tables, sheet exports and checkpoint storage."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from lipomix.schemas import (
    API_BACKUP_SHEET_SCHEMA,
    FORMULATION_SHEET_SCHEMA,
    FORMULATIONS_SCHEMA,
    LIPID_SHEET_SCHEMA,
)
from lipomix.session import map_concurrently
from lipomix.sources import files
from lipomix.sources import stored as stored_tables
from lipomix.sources.reuse import SavedResults, compute_content_hash
from lipomix.sources.scratch import get_checkpoint_root, materialize
from lipomix.sources.sheets import CSV_OPTIONS, HEADER_TO_COLUMN, read_sheet
from lipomix.sources.stored import StoredTable, publish_reports
from lipomix.sources.tables import (
    load_table,
    create_local_table,
    table_path,
    add_missing_columns,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    inject_failure,
    rows,
    stop,
    expect_injected_failure,
)


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table")


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_append_and_replace(spark, stored):
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.append(spark.range(2))
    stored.append(spark.range(1))
    assert ids(stored) == [0, 0, 1]
    stored.replace(stored.read().selectExpr("id + 5 AS id"))
    assert ids(stored) == [5, 5, 6]
    assert len(stored.superseded()) == 2


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, stored, write):
    stored.replace(spark.range(100, 101))
    with expect_injected_failure():
        write(
            stored,
            inject_failure(spark.range(50, numPartitions=5), "id = 49"),
            "batch-1",
        )
    assert ids(stored) == [100]
    write(stored, spark.range(1), "batch-1")
    assert 0 in ids(stored)


def test_tagged_write_is_idempotent_after_compaction(spark, stored):
    stored.append(spark.range(1), "batch-1")
    stored.compact()
    stored.append(spark.range(1), "batch-1")
    assert ids(stored) == [0]


def test_listing_versions_avoids_per_version_existence_checks(stored, monkeypatch):
    for _ in range(20):
        with stored.publish("delta") as version_dir:
            os.makedirs(version_dir)
    monkeypatch.setattr(
        files, "exists", lambda _, path: pytest.fail(f"Asked for {path}")
    )
    assert [version.number for version in stored.versions()] == list(range(20, 0, -1))


def test_commit_marker_inside_version_dir_is_recognised(stored):
    for name in ("0000000001-full/_COMMITTED", "0000000002-full/part-0"):
        files.write_text(stored.spark, f"{stored.path}/{name}", "")
    assert stored.latest().endswith("0000000001-full")


def test_append_rejects_mismatched_columns(spark, stored):
    stored.append(spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        stored.append(spark.range(1).withColumn("extra", lit(1)))


def test_writes_to_adopted_table_leave_source_file_unchanged(spark, stored, odd_dir):
    source_path = Path(table_path(odd_dir, "formulations"))
    original_bytes = source_path.read_bytes()
    n_rows = stored.adopt(source_path, FORMULATIONS_SCHEMA).read().count()
    stored.append(add_missing_columns(spark.range(-1, 0), FORMULATIONS_SCHEMA))
    assert stored.read().count() == n_rows + 1
    stored.replace(stored.read().limit(0))
    assert source_path.read_bytes() == original_bytes


def test_upsert_rewrites_only_affected_partitions(spark, stored, monkeypatch):
    monkeypatch.setattr(stored_tables, "PARTITION_BYTES", 2000)
    stored.replace(spark.range(5000, numPartitions=1).withColumn("value", lit("old")))
    stored.upsert(spark.range(1).withColumn("value", lit("first")), "id")
    before = set(stored.read().inputFiles())
    stored.upsert(
        spark.range(7, 8).selectExpr("id", "'second' AS value", "1 AS added"), "id"
    )
    after = set(stored.read().inputFiles())
    assert len(before) > 8 and len(before - after) == len(after - before) == 1

    expected = {i: {"id": i, "value": "old", "added": None} for i in range(5000)}
    expected[0]["value"], expected[7] = "first", {
        "id": 7,
        "value": "second",
        "added": 1,
    }
    assert collect_by_key(stored.read(), "id") == expected
    assert [Path(path).name for path in stored.superseded()] == ["0000000001-full"]


def test_upserts_match_reference_dict_as_table_grows(spark, stored, monkeypatch):
    monkeypatch.setattr(stored_tables, "PARTITION_BYTES", 500)
    batches = [
        [],
        [1, 1, None],
        range(600),
        [None, 1, 1, 1],
        range(590, 620),
        [],
        [1, 700],
    ]
    expected = {}
    for batch_id, keys in enumerate(batches):
        updates_df = create_local_table(
            spark, [(key, batch_id) for key in keys], "key int, batch int"
        )
        stored.upsert(updates_df, "key")
        expected |= {
            key: [{"key": key, "batch": batch_id}] * keys.count(key) for key in keys
        }
        if batch_id == 4:
            stored.append(
                create_local_table(spark, [(700, 4), (701, 4)], "key int, batch int")
            )
            expected |= {key: [{"key": key, "batch": 4}] for key in (700, 701)}
        assert_same_rows(rows(stored.read()), sum(expected.values(), []))
    assert len(stored.read().inputFiles()) > 4


def test_upsert_is_atomic_and_rejects_missing_columns(spark, stored):
    stored.upsert(spark.range(3).withColumn("value", lit(0)), "id")
    with expect_injected_failure():
        stored.upsert(
            inject_failure(spark.range(9), "id = 8").withColumn("value", lit(1)), "id"
        )
    with pytest.raises(ValueError, match="value"):
        stored.upsert(spark.range(9), "id")
    assert sorted(collect_by_key(stored.read(), "id", "value")) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_content_hash_detects_changes_and_ignores_row_order(spark):
    def hash_records(*records):
        return compute_content_hash(
            create_local_table(spark, list(records), "a array<double>, b string")
        )

    first, second = ([1.0, None], "x"), ([], None)
    assert hash_records(first, second) == hash_records(second, first)
    variants = [
        (first,),
        (first, second),
        (first, first, second),
        (([None, 1.0], "x"), second),
        (),
    ]
    assert len({hash_records(*records) for records in variants}) == len(variants)


def test_result_is_computed_once_per_input_and_recomputed_after_failure(
    spark, tmp_path
):
    compute_calls = []

    def compute(result_dir: str) -> str:
        files.write_text(spark, f"{result_dir}/result", str(len(compute_calls)))
        compute_calls.append(result_dir)
        return load(result_dir)

    def load(result_dir: str) -> str:
        return files.read_text(spark, f"{result_dir}/result")

    def get_or_compute(inputs, compute=compute):
        return SavedResults(spark, tmp_path).get("numbers", inputs, compute, load)

    with expect_injected_failure():
        get_or_compute((1,), lambda result_dir: stop(compute(result_dir)))
    assert map_concurrently(spark, get_or_compute, [(1,)] * 4) == ["1"] * 4
    assert [get_or_compute((2,)), get_or_compute((1,)), len(compute_calls)] == [
        "2",
        "1",
        3,
    ]


def test_publishing_reports_preserves_earlier_versions(spark, tmp_path):
    first = publish_reports(tmp_path, {"numbers": spark.range(2)}, "csv")
    second = publish_reports(tmp_path, {"numbers": spark.range(3)}, "csv")
    counts = [
        spark.read.csv(f"{path}/numbers", header=True).count()
        for path in (first, second)
    ]
    assert counts == [2, 3]


@pytest.mark.parametrize(
    ("name", "schema"),
    [
        ("formulation_sheet", FORMULATION_SHEET_SCHEMA),
        ("lipid_sheet", LIPID_SHEET_SCHEMA),
        ("api_backup_sheet", API_BACKUP_SHEET_SCHEMA),
    ],
)
def test_csv_exports_with_original_headers_round_trip(
    spark, sample_dir, tmp_path, name, schema
):
    sheet_df = load_table(spark, sample_dir, name)
    export_df = sheet_df.select(
        *reversed(sheet_df.columns), lit("ignored").alias("Remarks")
    )
    export_df = export_df.withColumnsRenamed(
        {column: header for header, column in HEADER_TO_COLUMN.items()}
    )
    options = CSV_OPTIONS | {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    export_df.repartition(2).write.options(**options).csv(str(tmp_path / "export"))
    assert_same_rows(
        rows(read_sheet(spark, str(tmp_path / "export"), schema, "csv")), rows(sheet_df)
    )


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_read_sheet_rejects_export_missing_required_column(
    spark, odd_dir, tmp_path, fmt
):
    sheet_df = load_table(spark, odd_dir, "formulation_sheet").drop("ee_pct")
    sheet_df.write.format(fmt).option("header", True).save(str(tmp_path / "export"))
    with pytest.raises(ValueError, match="ee_pct"):
        read_sheet(spark, str(tmp_path / "export"), FORMULATION_SHEET_SCHEMA, fmt)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        get_checkpoint_root(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
