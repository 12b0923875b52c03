"""Plans for building and updating the catalogues and analysing their chemical spaces."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from lipomix.catalogue import apis, editions, gaps, space
from lipomix.catalogue.enrichment import descriptors_by_structure
from lipomix.catalogue.lipids import clean_lipid_sheet, rebuild_lipid_catalogue
from lipomix.chemistry.descriptors import computed_descriptors
from lipomix.features.dataset import LabTables
from lipomix.features.mixture import filter_labelled
from lipomix.functions.smiles import text_descriptors
from lipomix.operators.components import PrincipalComponents, correlations
from lipomix.operators.scaling import Standardizer
from lipomix.operators.sizing import repartition_if_small
from lipomix.schemas import CORE_DESCRIPTORS, DESCRIPTORS
from lipomix.session import run_concurrently
from lipomix.sources.tables import load_table, load_tables, table_path
from lipomix.workspace import Workspace


def import_lipid_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the lipid catalogue with the cleaned lipid sheet and return it."""
    catalogue = Workspace.temporary(spark).lipid_catalogue
    rebuild_lipid_catalogue(table_path(data_dir, "lipid_sheet"), catalogue)
    return catalogue.read()


def build_api_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new API catalogue from the requested names, the registry and the backup sheet."""
    catalogue = Workspace.temporary(spark).api_catalogue
    requests, registry = load_tables(
        spark, data_dir, "api_requests", "compound_registry"
    )
    apis.build_catalogue(
        requests, registry, table_path(data_dir, "api_backup_sheet"), catalogue
    )
    return catalogue.read().withColumnRenamed("row_id", "request_id")


def fetch_missing_smiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing SMILES from the registry and return the catalogue's structures."""
    catalogue = Workspace.temporary(spark).adopt(data_dir, "api_properties")
    requests, registry = load_tables(
        spark, data_dir, "api_requests", "compound_registry"
    )
    updated = apis.fetch_structures(catalogue, requests, registry)
    return updated.select("row_id", "api", "smiles", "smiles_source", "found_by")


def compute_molecular_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 18 descriptors for each catalogue row from its structure alone."""
    return computed_descriptors(load_table(spark, data_dir, "api_properties"))


def merge_computed_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge registry descriptors into the catalogue by SMILES and return its descriptors."""
    catalogue = Workspace.temporary(spark).adopt(data_dir, "api_properties")
    updates = descriptors_by_structure(load_table(spark, data_dir, "compound_registry"))
    return apis.merge_descriptors(catalogue, updates).drop("smiles", "smiles_source")


def import_backup_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update APIs without a structure from the backup sheet and return the core descriptors."""
    catalogue = Workspace.temporary(spark).adopt(data_dir, "api_properties")
    df = apis.import_backup(catalogue, table_path(data_dir, "api_backup_sheet")).rows
    return df.select("row_id", "api", "descriptor_source", *CORE_DESCRIPTORS, "updated")


def extend_api_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert placeholder rows for new APIs in the lab sheets and return the catalogue."""
    catalogue = Workspace.temporary(spark).adopt(data_dir, "api_properties")
    first_new_id = apis.add_sheet_apis(
        catalogue, load_table(spark, data_dir, "formulation_sheet")
    )
    return catalogue.read().withColumn("inserted", col("row_id") >= first_new_id)


def catalogue_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names in experiments with no catalogue match, and whether cleaning would fix them."""
    return gaps.find_uncatalogued_names(LabTables.load(spark, data_dir))


def lipid_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the lipid catalogue against the lipid sheet, with experiment counts per lipid."""
    tables = LabTables.load(spark, data_dir)
    new_catalogue = clean_lipid_sheet(load_table(spark, data_dir, "lipid_sheet"))
    return editions.lipid_changes(
        tables.lipid_catalogue, new_catalogue, tables.formulations
    )


def api_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the API catalogue against a full rebuild, with experiment counts per API."""
    tables = LabTables.load(spark, data_dir)
    new_catalogue = build_api_catalogue(spark, data_dir).withColumnRenamed(
        "request_id", "row_id"
    )
    return editions.api_changes(
        tables.api_catalogue, new_catalogue, tables.formulations
    )


def smiles_count_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the syntax of each registry SMILES string and derive count descriptors from it."""
    registry = repartition_if_small(
        load_table(spark, data_dir, "compound_registry"), "entry_id"
    )
    return text_descriptors(registry, "entry_id")


def standardize_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert registry descriptors to z-scores with a scaler fitted on complete catalogue rows."""
    catalogue, registry = load_tables(
        spark, data_dir, "api_properties", "compound_registry"
    )
    scaler = Standardizer.fit(catalogue.dropna(subset=DESCRIPTORS), array(*DESCRIPTORS))
    z_scores = scaler.scores([f"descriptors.{name}" for name in DESCRIPTORS])
    return registry.filter("descriptors IS NOT NULL").selectExpr(
        "entry_id",
        *[f"{z} AS z_{name}" for z, name in zip(z_scores, DESCRIPTORS, strict=True)],
    )


def descriptor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise API descriptor correlations, showing the redundancy that PCA removes."""
    return correlations(load_table(spark, data_dir, "api_properties"), DESCRIPTORS)


def lipid_space_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the lipid chemical space and return its PCA scores."""
    output_dir = Workspace.temporary(spark).lipid_space_folder
    return space.analyse_lipid_space(
        load_table(spark, data_dir, "lipid_properties"), output_dir
    ).scores


def api_space_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the API chemical space and return its PCA scores."""
    output_dir = Workspace.temporary(spark).api_space_folder
    return space.analyse_api_space(
        load_table(spark, data_dir, "api_properties"), output_dir
    ).scores


def chemical_space_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance per principal component for both chemical spaces."""
    return _union_space_reports(
        spark, data_dir, lambda model: model.variance_table(spark)
    )


def chemical_space_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptor loadings on the retained components of both chemical spaces."""
    return _union_space_reports(
        spark, data_dir, lambda model: model.loadings_table(spark, space.N_COMPONENTS)
    )


def apis_excluded_from_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """List APIs excluded from the space for missing descriptors, with experiment counts."""
    catalogue, formulations = load_tables(
        spark, data_dir, "api_properties", "formulations"
    )
    return gaps.with_experiment_counts(
        gaps.find_incomplete_apis(catalogue), formulations
    )


def project_registry_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project registry compounds into the saved API space without refitting it."""
    catalogue, registry = load_tables(
        spark, data_dir, "api_properties", "compound_registry"
    )
    model_dir = Workspace.temporary(spark).api_space_folder
    space.fit_api_space(catalogue).save(model_dir)
    keys = ["entry_id", "search_name"]
    model = space.ChemicalSpace.load(spark, model_dir).model
    return model.project(
        registry.select(*keys, "descriptors.*"), keys, space.N_COMPONENTS
    )


def nearest_studied_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each API without measurements, return the nearest measured API and its results."""
    catalogue, formulations = load_tables(
        spark, data_dir, "api_properties", "formulations"
    )
    return space.find_nearest_studied_apis(
        space.fit_api_space(catalogue), filter_labelled(formulations)
    )


def _union_space_reports(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[PrincipalComponents], DataFrame],
) -> DataFrame:
    spaces = run_concurrently(
        spark,
        lambda: space.fit_api_space(load_table(spark, data_dir, "api_properties")),
        lambda: space.fit_lipid_space(load_table(spark, data_dir, "lipid_properties")),
    )
    reports = [
        report(fitted.model).select(lit(name).alias("space"), "*")
        for name, fitted in zip(("api", "lipid"), spaces, strict=True)
    ]
    return reduce(DataFrame.unionByName, reports)
