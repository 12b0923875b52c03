"""Replay a whole table through each streaming job in micro-batches and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from lipomix.features.dataset import LabTables
from lipomix.schemas import CORE_DESCRIPTORS
from lipomix.sources.tables import load_table
from lipomix.streaming import searches, sheets
from lipomix.streaming.catalogue import follow_corrections
from lipomix.streaming.feeds import Feed
from lipomix.workspace import Workspace


def stream_sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid sheet row exactly once and return the resulting table."""
    sink = Workspace.temporary(spark).table("sheet_experiments")
    feed = _create_replay_feed(spark, data_dir, "formulation_sheet")
    sheets.follow_experiments(feed, sink).awaitTermination()
    return sink.read()


def stream_daily_sheet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sheet row counts and efficiency statistics, grouped by save date."""
    sink = Workspace.temporary(spark).table("sheet_days")
    feed = _create_replay_feed(spark, data_dir, "formulation_sheet")
    sheets.follow_daily_stats(feed, sink).awaitTermination()
    return sink.read()


def stream_feature_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sheet rows with their features, imputed with fixed training-set medians."""
    sink = Workspace.temporary(spark).table("sheet_features")
    feed = _create_replay_feed(spark, data_dir, "formulation_sheet")
    sheets.start_feature_enrichment(
        feed, sink, LabTables.load(spark, data_dir)
    ).awaitTermination()
    return sink.read()


def stream_backup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API catalogue with the latest manual correction for each name applied."""
    catalogue = Workspace.temporary(spark).adopt(data_dir, "api_properties")
    follow_corrections(
        _create_replay_feed(spark, data_dir, "api_backup_sheet"), catalogue
    ).awaitTermination()
    columns = ("row_id", "api", "descriptor_source", "backup_row_id", *CORE_DESCRIPTORS)
    return catalogue.read().select(*columns)


def stream_study_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial count, valid trial count and best trial for each study."""
    sink = Workspace.temporary(spark).table("study_progress")
    searches.follow_studies(
        _create_replay_feed(spark, data_dir, "search_trials"), sink
    ).awaitTermination()
    return sink.read()


def stream_candidate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates per API by prediction, across all suggestion rounds."""
    sink = Workspace.temporary(spark).table("leaderboard")
    feed = _create_replay_feed(spark, data_dir, "candidate_pool")
    searches.follow_leaderboard(feed, sink).awaitTermination()
    return sink.read()


def stream_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run, best result and three-run moving average for each target API."""
    sink = Workspace.temporary(spark).table("run_trend")
    searches.follow_run_trend(
        _create_replay_feed(spark, data_dir, "run_records"), sink
    ).awaitTermination()
    return sink.read()


def _create_replay_feed(spark: SparkSession, data_dir: str, name: str) -> Feed:
    return Feed.replaying(load_table(spark, data_dir, name))
