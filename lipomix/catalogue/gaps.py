"""Catalogue completeness checks for unmatched names and APIs with missing descriptors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lipomix.features.dataset import LabTables
from lipomix.features.mixture import explode_distinct_lipids
from lipomix.functions.text import clean_name
from lipomix.operators.joins import lookup, anti_join
from lipomix.schemas import DESCRIPTORS


def find_uncatalogued_names(tables: LabTables) -> DataFrame:
    """Return API and lipid names used in experiments that have no exact catalogue match.

    These names silently fail to join. ``repairable`` flags those that would match after cleaning.
    """
    formulations = tables.formulations
    unmatched_apis_df = _find_unmatched_names(
        "api", formulations, "api", tables.api_catalogue.select("api")
    )
    unmatched_lipids_df = _find_unmatched_names(
        "lipid",
        explode_distinct_lipids(formulations),
        "lipid",
        tables.lipid_catalogue.select("lipid_name"),
    )
    return unmatched_apis_df.unionByName(unmatched_lipids_df)


def find_incomplete_apis(catalogue: DataFrame) -> DataFrame:
    """Return the rows of APIs that have no complete row, listing each row's missing descriptors."""
    missing_names_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in DESCRIPTORS
    )
    complete_df = catalogue.dropna(subset=list(DESCRIPTORS)).selectExpr(
        "api", "true AS mapped"
    )
    incomplete_df = catalogue.filter(
        " OR ".join(f"{name} IS NULL" for name in DESCRIPTORS)
    ).selectExpr(
        "row_id",
        "api",
        "descriptor_source",
        f"array_compact(array({missing_names_sql})) AS lacking",
    )
    return (
        lookup(incomplete_df, complete_df.distinct(), "api", spread_by="row_id")
        .filter("mapped IS NULL")
        .selectExpr(
            "* EXCEPT (lacking, mapped)",
            "size(lacking) AS n_missing",
            "lacking AS missing_descriptors",
        )
    )


def with_experiment_counts(catalogue: DataFrame, formulations: DataFrame) -> DataFrame:
    """Add ``n_formulations``, the number of experiments that use each catalogue row's API."""
    counts_df = formulations.groupBy("api").agg(count("*").alias("n_formulations"))
    return lookup(catalogue, counts_df, "api", spread_by="row_id").fillna(
        0, ["n_formulations"]
    )


def _find_unmatched_names(
    kind: str, usage_df: DataFrame, name_col: str, catalogue_names_df: DataFrame
) -> DataFrame:
    known_names_df = catalogue_names_df.toDF("raw_name").distinct()
    counts_df = (
        usage_df.filter(col(name_col).isNotNull())
        .groupBy(col(name_col).alias("raw_name"))
        .agg(count("*").alias("n_formulations"), count("ee_mean").alias("n_labelled"))
    )
    unmatched_df = anti_join(counts_df, known_names_df, "raw_name").select(
        lit(kind).alias("kind"), "*", clean_name("raw_name").alias("cleaned_name")
    )
    repair_lookup_df = known_names_df.selectExpr(
        "raw_name AS cleaned_name", "true AS repairable"
    )
    flagged_df = lookup(
        unmatched_df, repair_lookup_df, "cleaned_name", spread_by="raw_name"
    )
    return flagged_df.fillna(False, ["repairable"])
