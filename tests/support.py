"""Helpers for building small tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from lipomix.schemas import TABLE_SCHEMAS

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every lab table as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by ``key_cols``, asserting that the keys are unique."""
    records = rows(df)
    rows_by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in records
    }
    assert len(rows_by_key) == len(records), f"{key_cols} is not unique"
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return conn.sql(sql).to_arrow_table().to_pylist()


def compute_mae(records: list[dict], prediction_col: str) -> float:
    return fmean(abs(row["ee_mean"] - row[prediction_col]) for row in records)


def compute_baseline_mae(train: list[dict], test: list[dict]) -> float:
    train_mean = fmean(row["ee_mean"] for row in train)
    return fmean(abs(row["ee_mean"] - train_mean) for row in test)


def group_by_split(records) -> list[list[dict]]:
    return [
        [row for row in records if row["split"] == split] for split in ("train", "test")
    ]


def inject_failure(df: DataFrame, condition: str = "true") -> DataFrame:
    """Return ``df`` with a filter that raises when a row matching ``condition`` is evaluated."""
    return df.where(
        f"assert_true(NOT ({condition}), '{_INJECTED_FAILURE_MESSAGE}') IS NULL"
    )


def stop(*_args, **_kwargs):
    """Raise an injected failure. Patch this over a job step to fail the job at that step."""
    raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


def expect_injected_failure():
    return pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with a float tolerance. Column order must match."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            key: (actual_row[key], expected_row[key])
            for key in actual_row
            if not _values_match(actual_row[key], expected_row[key])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _row_sort_key(row: dict) -> list:
    return [
        repr(_strip_timezone(value))
        for value in row.values()
        if isinstance(value, int | str | date)
    ]


def _strip_timezone(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and _values_match(list(a.values()), list(b.values()))
    return _strip_timezone(a) == _strip_timezone(b)
