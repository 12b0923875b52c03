"""Versioned master snapshots of the formulations table, and a mutable work table for staging.

The workflow is: create an empty master once, check out the latest master as the work table,
import sheets into it, and promote it to the next master. Masters are immutable.
"""

import re
from datetime import date
from functools import reduce
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    regexp_extract,
    when,
)

from lipomix.schemas import FORMULATIONS_SCHEMA, MANIFEST_SCHEMA
from lipomix.sources import files
from lipomix.sources.stored import StoredTable
from lipomix.sources.tables import create_local_table

WORK_TABLE_NAME = "formulations_work"

_INITIAL_MASTER_PATTERN = re.compile(r"formulations_\d{4}-\d{2}-\d{2}")


class Promotion(NamedTuple):
    """Result of a promotion: the manifest entry and the names of the new and previous masters."""

    id: int
    version_tag: str
    snapshot_date: str
    comment_text: str
    n_formulations: int
    snapshot_name: str
    archived_name: str | None


def with_master_names(manifest: DataFrame) -> DataFrame:
    """Add each entry's ``version_no`` and master ``name``; both are null for a malformed tag."""
    version_no = regexp_extract("version_tag", r"\Av([0-9]{1,9})\z", 1).try_cast("long")
    name = expr("'formulations_' || snapshot_date || '_' || version_tag")
    return manifest.withColumns(
        {"version_no": version_no, "name": when(version_no.isNotNull(), name)}
    )


def get_latest_master_name(manifest: DataFrame) -> str | None:
    """Return the latest master's name. Versions sort numerically, so v1000 follows v999."""
    valid_df = with_master_names(manifest).filter("name IS NOT NULL")
    latest = valid_df.orderBy(*map(desc, ["snapshot_date", "version_no", "id"])).first()
    return latest.name if latest else None


class MasterStore:
    """Storage for the masters, manifest, archive and work table under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.work = self.table("work", WORK_TABLE_NAME)
        self.manifest = StoredTable(spark, f"{self.root}/manifest")

    def table(self, area: str, name: str) -> StoredTable:
        # Names come from the manifest; URL-encode them to prevent accidental path traversal.
        return StoredTable(self.spark, f"{self.root}/{area}/{quote(name, safe='')}")

    def stored_names(self, area: str) -> list[str]:
        names = map(unquote, files.list_names(self.spark, f"{self.root}/{area}"))
        return [name for name in names if self.table(area, name).exists()]

    def create_master(self, snapshot_date: date) -> str:
        """Create an empty master named after ``snapshot_date`` to seed the first work table."""
        name = f"formulations_{snapshot_date.isoformat()}"
        if self.table("master", name).exists():
            raise FileExistsError(f"The master {name} exists already")
        self.table("master", name).replace(
            create_local_table(self.spark, [], FORMULATIONS_SCHEMA)
        )
        return name

    def latest_master(self) -> str | None:
        """Return the latest published master's name, falling back to the latest initial master."""
        return get_latest_master_name(
            self.manifest.read_or_empty(MANIFEST_SCHEMA)
        ) or max(
            filter(_INITIAL_MASTER_PATTERN.fullmatch, self.stored_names("master")),
            default=None,
        )

    def checkout(self) -> str:
        """Overwrite the work table with the latest master and return that master's name."""
        name = self.latest_master()
        if name is None:
            raise FileNotFoundError(f"There is no master in {self.root}")
        self.work.replace(self.table("master", name).read())
        return name

    def promote(self, snapshot_date: date, comment: str) -> Promotion:
        """Publish the work table as the date's next version and archive the previous master.

        The manifest entry is committed last, so an interrupted promotion publishes nothing.
        """
        if not comment or not comment.strip():
            raise ValueError("A comment is required to promote the work table")
        work_df = self.work.read()
        previous_name = self.latest_master()
        same_day_version = when(
            col("snapshot_date") == snapshot_date.isoformat(), col("version_no")
        )
        manifest_df = with_master_names(self.manifest.read_or_empty(MANIFEST_SCHEMA))
        last_id, last_version = manifest_df.agg(
            F.max("id"), F.max(same_day_version)
        ).first()

        tag, name = self._write_master(work_df, snapshot_date, (last_version or 0) + 1)
        n_rows = self.table("master", name).read().count()
        if previous_name:
            self._archive(previous_name)
        entry = (
            (last_id or 0) + 1,
            tag,
            snapshot_date.isoformat(),
            comment.strip(),
            n_rows,
        )
        self.manifest.append(create_local_table(self.spark, [entry], MANIFEST_SCHEMA))
        return Promotion(*entry, name, previous_name)

    def inventory(self) -> DataFrame:
        """Return summary statistics for each master, each archived copy and the work table."""
        areas = ("master", "archive", "work")
        stored_tables = [
            (area, name) for area in areas for name in self.stored_names(area)
        ]
        summaries = []
        for area, name in stored_tables:
            df = self.table(area, name).read()
            summaries.append(
                df.agg(
                    lit(area).alias("area"),
                    lit(name).alias("snapshot_name"),
                    lit(len(df.columns)).alias("n_columns"),
                    F.count("*").alias("n_formulations"),
                    F.count("ee_mean").alias("n_labelled"),
                    count_distinct("api").alias("n_apis"),
                    F.max("id").alias("max_id"),
                )
            )
        return reduce(DataFrame.unionByName, summaries)

    def _write_master(
        self, work_df: DataFrame, snapshot_date: date, first_version: int
    ) -> tuple[str, str]:
        """Store the work table under the first version that is unused or has identical rows.

        An interrupted promotion can leave an orphaned master with no manifest entry.
        """
        for version_no in count(first_version):
            tag = f"v{version_no:03d}"
            name = f"formulations_{snapshot_date.isoformat()}_{tag}"
            master = self.table("master", name)
            if not master.exists():
                master.replace(work_df)
                return tag, name
            orphaned_df = master.read()
            if (
                orphaned_df.exceptAll(work_df).isEmpty()
                and work_df.exceptAll(orphaned_df).isEmpty()
            ):
                return tag, name

    def _archive(self, name: str) -> None:
        master = self.table("master", name)
        archive = self.table("archive", name)
        if master.exists() and not archive.exists():
            archive.replace(master.read())
