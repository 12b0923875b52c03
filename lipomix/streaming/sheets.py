"""Streaming jobs for lab sheets: experiment ingestion, daily aggregates and feature enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, when
from pyspark.sql.streaming import StreamingQuery

from lipomix.features import apis, lipids, mixture
from lipomix.features.dataset import LabTables
from lipomix.functions.text import parse_measurement, utc_date
from lipomix.lab.sheets import VALID_ROW, sheet_experiments
from lipomix.schemas import FORMULATION_SHEET_SCHEMA
from lipomix.session import run_concurrently
from lipomix.sources.scratch import materialize
from lipomix.sources.stored import StoredTable
from lipomix.streaming.feeds import Feed, deduplicate_stream

ENRICHED_COLUMNS = (
    "row_id",
    "api",
    "n_lipids",
    "api_qty_missing",
    "api_to_lipid_ratio",
    *mixture.SLOT_FRACTIONS,
    *lipids.WEIGHTED_FEATURES,
    *apis.API_FEATURES,
    *apis.API_MISSING_FLAGS,
)


def follow_experiments(feed: Feed, experiments: StoredTable) -> StreamingQuery:
    """Append each valid sheet row exactly once, even if it arrives late or is redelivered."""
    new_experiments_df = sheet_experiments(
        _get_new_valid_rows(feed, experiments), "sheet_id", "saved_at"
    )
    return feed.append_to(experiments, new_experiments_df)


def follow_daily_stats(feed: Feed, days: StoredTable) -> StreamingQuery:
    """Upsert row counts and efficiency stats by save date; late rows update their original date."""
    ee_mean, _ = parse_measurement("ee_pct")
    sheet_rows_df = feed.read(days.spark, FORMULATION_SHEET_SCHEMA).select(
        "row_id",
        utc_date("saved_at").alias("saved_on"),
        expr(VALID_ROW).alias("valid"),
        when(expr(VALID_ROW), ee_mean).alias("ee_mean"),
    )
    daily_stats_df = (
        deduplicate_stream(sheet_rows_df, "row_id")
        .groupBy("saved_on")
        .agg(
            count("*").alias("n_rows"),
            count_if("valid").alias("n_valid"),
            count("ee_mean").alias("n_measured"),
            avg("ee_mean").alias("mean_ee"),
            F.max("ee_mean").alias("best_ee"),
        )
    )
    return feed.upsert_into(days, daily_stats_df, "saved_on")


def start_feature_enrichment(
    feed: Feed, target_table: StoredTable, tables: LabTables
) -> StreamingQuery:
    """Append each valid sheet row once, enriched with mixture features and catalogue values.

    Medians and catalogues are snapshotted at job start, so results do not depend on arrival order.
    """
    medians, api_catalogue_df, lipid_catalogue_df = run_concurrently(
        tables.spark,
        lambda: apis.compute_training_medians(tables.experiments, tables.api_catalogue),
        lambda: materialize(apis.deduplicate_api_catalogue(tables.api_catalogue)),
        lambda: materialize(tables.lipid_catalogue),
    )

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        df = mixture.with_mixture_features(materialize(batch_df), medians["api_qty"])
        df = lipids.with_lipid_features(
            df, lipid_catalogue_df, "row_id", lipids.WEIGHTED_FEATURES
        )
        df = apis.with_api_columns(df, api_catalogue_df, "row_id")
        return apis.with_imputed_descriptors(df, medians).selectExpr(*ENRICHED_COLUMNS)

    return feed.append_to(
        target_table,
        sheet_experiments(_get_new_valid_rows(feed, target_table)),
        enrich_batch,
    )


def _get_new_valid_rows(feed: Feed, target_table: StoredTable) -> DataFrame:
    valid_df = (
        feed.read(target_table.spark, FORMULATION_SHEET_SCHEMA)
        .filter(VALID_ROW)
        .drop("sr_no")
    )
    return feed.new_to(target_table, valid_df, "row_id")
