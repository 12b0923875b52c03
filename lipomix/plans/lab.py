"""Plans for lab sheet imports, the work table and its master snapshots, and the run log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lipomix.lab import runs, sheets, summaries
from lipomix.operators.quantiles import approximate_quartiles, describe
from lipomix.schemas import FORMULATIONS_SCHEMA, MANIFEST_SCHEMA
from lipomix.sources.tables import load_table, create_local_table, table_path
from lipomix.workspace import Workspace


def import_formulation_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the lab sheets into the work table and return the appended rows."""
    work_table = Workspace.temporary(spark).adopt(data_dir, "formulations")
    return sheets.import_sheets(table_path(data_dir, "formulation_sheet"), work_table)


def sheet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per lab sheet, the data an import would drop or lose and any implausible values."""
    return sheets.quality_report(load_table(spark, data_dir, "formulation_sheet"))


def bootstrap_master_store(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2026, 1, 15),
    comment: str = "First import",
) -> DataFrame:
    """Run one create, checkout, import and promote cycle and return the new store's inventory."""
    store = Workspace.temporary(spark).store
    store.create_master(day)
    store.checkout()
    sheets.import_sheets(table_path(data_dir, "formulation_sheet"), store.work)
    store.promote(day, comment)
    return store.inventory()


def checkout_latest_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check out the formulations as the manifest's latest master and return the work table."""
    workspace = Workspace.temporary(spark)
    workspace.adopt(data_dir, "snapshot_meta")
    store = workspace.store
    if latest := store.latest_master():
        store.table("master", latest).adopt(
            table_path(data_dir, "formulations"), FORMULATIONS_SCHEMA
        )
    snapshot_name = store.checkout()
    return store.work.read().withColumn("snapshot_name", lit(snapshot_name))


def promote_work_to_master(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2025, 12, 31),
    comment: str = "Add new lab results",
) -> DataFrame:
    """Publish the formulations as the next master for ``day`` and return the new manifest entry."""
    workspace = Workspace.temporary(spark)
    workspace.adopt(data_dir, "formulations")
    workspace.adopt(data_dir, "snapshot_meta")
    schema = f"{MANIFEST_SCHEMA.toDDL()}, snapshot_name string, archived_name string"
    return create_local_table(spark, [workspace.store.promote(day, comment)], schema)


def inspect_formulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and summary statistics for the two measurement columns."""
    return summaries.measurement_summary(load_table(spark, data_dir, "formulations"))


def ee_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of measured efficiency with 20 equal-width bins."""
    return summaries.efficiency_histogram(load_table(spark, data_dir, "formulations"))


def ee_summary_by_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute experiment counts and exact efficiency statistics per API."""
    return describe(load_table(spark, data_dir, "formulations"), "api", "ee_mean")


def approx_ee_quartiles_by_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate efficiency quartiles per API in a single pass, within 1% rank error."""
    formulations = load_table(spark, data_dir, "formulations")
    return approximate_quartiles(formulations, "api", "ee_mean", rank_error=0.01)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the work table and both catalogues."""
    table_names = ("formulations", "api_properties", "lipid_properties")
    return summaries.null_counts(
        {name: load_table(spark, data_dir, name) for name in table_names}
    )


def example_per_lipid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first measured mixture of one, two and three lipids, for feature spot checks."""
    return summaries.examples_by_lipid_count(
        load_table(spark, data_dir, "formulations")
    )


def best_measured_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five measured lipid combinations per API, as a baseline for suggestions."""
    return summaries.best_combinations(load_table(spark, data_dir, "formulations"))


def save_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save completed runs that have a comment to a new run log and return it."""
    run_log = Workspace.temporary(spark).run_log
    runs.save_runs(load_table(spark, data_dir, "run_records"), run_log)
    return run_log.read()


def run_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best predicted efficiency over time, with a three-run moving average."""
    return runs.run_history(Workspace.temporary(spark).adopt(data_dir, "run_records"))


def best_run_per_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run for each target API, with its model settings."""
    return runs.best_runs(load_table(spark, data_dir, "run_records"))
