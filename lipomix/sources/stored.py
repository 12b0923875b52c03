"""Versioned tables and artefacts with atomic writes.

Every write goes to a new numbered subfolder and is committed by a sibling marker file, so a single
listing finds all committed versions. A failed job leaves the previous version intact, and a job can
overwrite the table it is reading. Nothing is ever renamed or deleted, so this is also safe on
object stores. Only one writer per path is supported at a time.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, to_json, xxhash64
from pyspark.sql.types import StructType

from lipomix.operators.joins import join_on
from lipomix.operators.sizing import estimated_bytes
from lipomix.session import map_concurrently
from lipomix.sources import files
from lipomix.sources.sheets import CSV_OPTIONS
from lipomix.sources.tables import create_local_table, add_missing_columns

# Target partition size for upserted tables. A table is repartitioned once its partitions
# grow past four times this size.
PARTITION_BYTES = 64 << 20
MAX_PARTITIONS = 1 << 14

_MARKER = "_COMMITTED"
_PARTITIONS = "_PARTITIONS"
_SCHEMA = "_SCHEMA"
_TARGET = "_TARGET"
_PARTITION = "key_partition"
_VERSION_NAME = re.compile(r"(?P<number>\d{10})-(?P<kind>[a-z]+)(?:-(?P<tag>.+))?")


@dataclass(frozen=True)
class Version:
    """A single write: a ``full`` snapshot, a ``link`` to a snapshot in external files, a ``delta``
    of appended rows, or the ``partitions`` rewritten by an upsert.
    """

    path: str
    number: int
    kind: str
    tag: str | None


@dataclass(frozen=True)
class Partitioning:
    """Hash partitioning on ``key``. ``holders`` maps each partition to the version storing it."""

    key: str
    n_partitions: int
    holders: Mapping[str, str] = field(default_factory=dict)

    def number(self) -> Column:
        return pmod(xxhash64(self.key), self.n_partitions)


class VersionedFolder:
    """A folder whose content is published as numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def exists(self) -> bool:
        return any(self._committed())

    def has(self, tag: str) -> bool:
        return any(self._committed(tag))

    def tagged(self, tag: str) -> Version:
        """Return the committed version with the given ``tag``."""
        return next(self._committed(tag))

    def latest(self, before: str | None = None) -> str:
        """Return the latest committed version's path, preceding the tag ``before`` if it exists."""
        limit = self.tagged(before).number if before and self.has(before) else None
        for version in self._committed():
            if limit is None or version.number < limit:
                return version.path
        raise FileNotFoundError(f"Nothing is stored at {self.path}")

    @contextmanager
    def publish(self, kind: str = "full", tag: str | None = None) -> Iterator[str]:
        """Yield the folder of the next version, and commit it if the block succeeds."""
        all_versions = self._started(files.list_names(self.spark, self.path))
        number = max((version.number for version in all_versions), default=0) + 1
        folder = f"{self.path}/{number:010d}-{kind}" + (f"-{tag}" if tag else "")
        yield folder
        files.write_text(self.spark, f"{self.path}/{_MARKER}-{number}", "")

    def _started(self, names: list[str]) -> list[Version]:
        return [
            Version(
                f"{self.path}/{match[0]}",
                int(match["number"]),
                match["kind"],
                match["tag"],
            )
            for match in map(_VERSION_NAME.fullmatch, reversed(names))
            if match
        ]

    def _committed(self, tag: str | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by ``tag``."""
        names = files.list_names(self.spark, self.path)
        markers = set(names)
        for version in self._started(names):
            # Legacy workspaces store the commit marker inside the version folder.
            if tag in (None, version.tag) and (
                f"{_MARKER}-{version.number}" in markers
                or files.exists(self.spark, f"{version.path}/{_MARKER}")
            ):
                yield version


class StoredTable(VersionedFolder):
    """A Parquet table with atomic ``replace``, ``append`` and ``upsert``.

    A write may carry a tag, such as a micro-batch ID. Repeating a tagged write is a no-op, which
    makes retries idempotent.
    """

    def read(self) -> DataFrame:
        versions = list(self.versions())
        if not versions:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        folders = [folder for version in versions for folder in self._folders(version)]
        return self._read(folders, self._schema(versions[0].path))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return (
            self.read() if self.exists() else create_local_table(self.spark, [], schema)
        )

    def versions(self) -> Iterator[Version]:
        """Yield the versions that make up the current snapshot, newest first."""
        for version in self._committed():
            yield version
            if version.kind != "delta":
                return

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        self._write(df, "full", tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df``, creating the table if needed. Its columns must match the table's."""
        if self.exists():
            schema = self._schema(self.latest())
            if set(df.columns) != set(schema.names):
                raise ValueError(
                    f"{self.path} has the columns {schema.names}, not {df.columns}"
                )
            df = df.to(schema)
        self._write(df, "delta", tag)

    def upsert(self, df: DataFrame, key: str, tag: str | None = None) -> None:
        """Upsert ``df`` by ``key``: replace the rows of matching keys and insert those of new keys.

        Only partitions containing these keys are read and rewritten. If the last write was not an
        upsert on ``key``, the whole table is repartitioned. ``df`` must include all of the table's
        columns and may add new ones. It is evaluated several times.
        """
        target_df = self.read_or_empty(df.schema)
        if missing := [
            column for column in target_df.dtypes if column not in df.dtypes
        ]:
            raise ValueError(
                f"{self.path} has the columns {missing}, which the new rows lack"
            )
        n_partitions = min(
            max(math.ceil(estimated_bytes(target_df) / PARTITION_BYTES), 1),
            MAX_PARTITIONS,
        )
        layout = self._partitioning(next(self.versions(), None))
        if (
            layout is None
            or layout.key != key
            or 4 * layout.n_partitions < n_partitions
        ):
            layout = Partitioning(key, n_partitions)
        else:
            partition_ids = df.select(layout.number()).distinct().collect()
            affected = {
                f"{_PARTITION}={partition_id}" for (partition_id,) in partition_ids
            }
            unaffected = {
                name: ver
                for name, ver in layout.holders.items()
                if name not in affected
            }
            folders = [
                f"{self.path}/{ver}/{name}" for name, ver in layout.holders.items()
            ]
            target_df = self._read(
                [f for f in folders if f.split("/")[-1] in affected], target_df.schema
            )
            layout = Partitioning(key, layout.n_partitions, unaffected)
        unmatched_df = join_on(
            target_df, df.select(key), [key], "left_anti", match_nulls=True
        )
        self._write(
            df.unionByName(add_missing_columns(unmatched_df, df.schema)),
            "partitions",
            tag,
            layout,
        )

    def adopt(self, parquet_path: str, schema: StructType) -> "StoredTable":
        """Point the table at existing Parquet files without copying or ever modifying them."""
        target = files.qualify_path(self.spark, str(parquet_path))
        if not files.exists(self.spark, target):
            raise FileNotFoundError(f"There is no table at {target}")
        with self.publish("link") as folder:
            files.write_text(self.spark, f"{folder}/{_TARGET}", target)
            files.write_text(self.spark, f"{folder}/{_SCHEMA}", schema.json())
        return self

    def compact(self) -> None:
        """Rewrite the table as a single version to speed up reads after many appends."""
        self.replace(self.read().hint("rebalance"))

    def superseded(self) -> list[str]:
        """Return version folders unused by the current snapshot, for a retention job to expire."""
        live_paths = {version.path for version in self.versions()}
        for layout in filter(None, map(self._partitioning, self.versions())):
            live_paths.update(f"{self.path}/{ver}" for ver in layout.holders.values())
        return [
            version.path
            for version in self._committed()
            if version.path not in live_paths
        ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None,
        layout: Partitioning | None = None,
    ) -> None:
        if tag and self.has(tag):
            return
        with self.publish(kind, tag) as folder:
            if layout:
                self._write_partitions(df, folder, layout)
            else:
                df.write.parquet(folder)
            files.write_text(
                self.spark, f"{folder}/{_SCHEMA}", df.schema.toNullable().json()
            )

    def _write_partitions(
        self, df: DataFrame, folder: str, layout: Partitioning
    ) -> None:
        partitioned_df = df.withColumn(_PARTITION, layout.number()).hint(
            "rebalance", _PARTITION
        )
        partitioned_df.write.partitionBy(_PARTITION).parquet(folder)
        new_partitions = [
            name for name in files.list_names(self.spark, folder) if "=" in name
        ]
        partition_versions = {
            **layout.holders,
            **dict.fromkeys(new_partitions, folder.split("/")[-1]),
        }
        layout_json = json.dumps(asdict(layout) | {"holders": partition_versions})
        files.write_text(self.spark, f"{folder}/{_PARTITIONS}", layout_json)

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _schema(self, folder: str) -> StructType:
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, f"{folder}/{_SCHEMA}"))
        )

    def _partitioning(self, version: Version | None) -> Partitioning | None:
        if version is None or version.kind != "partitions":
            return None
        layout_json = files.read_text(self.spark, f"{version.path}/{_PARTITIONS}")
        return Partitioning(**json.loads(layout_json))

    def _folders(self, version: Version) -> list[str]:
        if version.kind in ("full", "delta"):
            return [version.path]
        if version.kind == "link":
            return [files.read_text(self.spark, f"{version.path}/{_TARGET}")]
        if layout := self._partitioning(version):
            return [f"{self.path}/{ver}/{name}" for name, ver in layout.holders.items()]
        raise ValueError(
            f"Compact {self.path} with the release that wrote {version.path}"
        )


def write_reports(
    folder: str, reports: Mapping[str, DataFrame], fmt: str = "parquet"
) -> None:
    """Write each report to its own new subfolder. For CSV, serialize nested columns as JSON."""

    def write_report(name: str) -> None:
        report = reports[name]
        if fmt == "csv":
            nested_columns = [
                column for column, data_type in report.dtypes if "<" in data_type
            ]
            report = report.withColumns(
                {column: to_json(column) for column in nested_columns}
            )
        report.write.format(fmt).options(**CSV_OPTIONS).save(f"{folder}/{name}")

    map_concurrently(next(iter(reports.values())).sparkSession, write_report, reports)


def publish_reports(
    folder: str, reports: Mapping[str, DataFrame], fmt: str = "parquet"
) -> str:
    """Atomically publish the reports as the next version of ``folder`` and return its path."""
    with VersionedFolder(
        next(iter(reports.values())).sparkSession, folder
    ).publish() as version:
        write_reports(version, reports, fmt)
    return version
