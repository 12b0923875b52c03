"""Directory layout for a laboratory's tables, models and reports under one root folder."""

from pyspark.sql import SparkSession

from lipomix.features.dataset import LabTables
from lipomix.lab.masters import MasterStore
from lipomix.schemas import TABLE_SCHEMAS
from lipomix.sources.reuse import SavedResults
from lipomix.sources.scratch import create_scratch_folder
from lipomix.sources.stored import StoredTable
from lipomix.sources.tables import table_path


class Workspace:
    """Persistent state shared across jobs. ``root`` may be on any file system Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.store = MasterStore(spark, f"{self.root}/formulations")
        self.api_catalogue = self.table("api_properties")
        self.lipid_catalogue = self.table("lipid_properties")
        self.run_log = self.table("run_log")
        self.ensemble_folder = f"{self.root}/models/ensemble"
        self.lipid_space_folder = f"{self.root}/models/lipid_space"
        self.api_space_folder = f"{self.root}/models/api_space"
        self.saved = SavedResults(spark, f"{self.root}/saved")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in shared scratch space for dry runs.

        Temporary workspaces in the same application share cached fitted models and indexes.
        """
        workspace = cls(spark, create_scratch_folder(spark, "workspace"))
        workspace.saved = SavedResults.of_application(spark)
        return workspace

    def table(self, name: str) -> StoredTable:
        store_tables = {
            "formulations": self.store.work,
            "snapshot_meta": self.store.manifest,
        }
        return store_tables.get(name) or StoredTable(
            self.spark, f"{self.root}/tables/{name}"
        )

    def reports_folder(self, job_name: str) -> str:
        return f"{self.root}/reports/{job_name}"

    def checkpoint_folder(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def lab_tables(self) -> LabTables:
        stored_tables = (self.store.work, self.api_catalogue, self.lipid_catalogue)
        return LabTables(*[table.read() for table in stored_tables])

    def adopt(self, data_dir: str, name: str) -> StoredTable:
        """Initialise a stored table from the Parquet table ``name``, never modifying the source."""
        return self.table(name).adopt(table_path(data_dir, name), TABLE_SCHEMAS[name])
