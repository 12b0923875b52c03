"""Streaming aggregations over search trials, scored candidates and completed training runs."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode, struct
from pyspark.sql.streaming import StreamingQuery

from lipomix.functions.text import parse_utc_time
from lipomix.lab.runs import TREND_RUNS
from lipomix.operators.ranking import collect_top_k
from lipomix.schemas import (
    CANDIDATE_POOL_SCHEMA,
    RUN_RECORDS_SCHEMA,
    SEARCH_TRIALS_SCHEMA,
)
from lipomix.search.candidates import with_predicted_efficiency
from lipomix.search.trials import VALID_TRIAL
from lipomix.sources.stored import StoredTable
from lipomix.streaming.feeds import Feed


def follow_studies(feed: Feed, progress: StoredTable) -> StreamingQuery:
    """Maintain the trial count, valid trial count, best trial and time range for each study."""
    best_trial = (
        f"min(IF({VALID_TRIAL}, struct(-objective, trial_no, objective), NULL))"
    )
    study_stats = (
        feed.read(progress.spark, SEARCH_TRIALS_SCHEMA)
        .groupBy("study_id")
        .agg(
            count("*").alias("n_trials"),
            expr(f"count_if({VALID_TRIAL}) AS n_valid"),
            expr(f"{best_trial}.objective AS best_objective"),
            expr(f"{best_trial}.trial_no AS best_trial_no"),
            F.min("finished_at").alias("first_finished_at"),
            F.max("finished_at").alias("last_finished_at"),
        )
    )
    return feed.upsert_into(progress, study_stats, "study_id")


def follow_leaderboard(
    feed: Feed, leaderboard: StoredTable, k: int = 5
) -> StreamingQuery:
    """Maintain the top ``k`` candidates per API by prediction. Only these are kept in state."""
    entry = expr("struct(-predicted_ee AS order, candidate_id, round_id, predicted_ee)")
    top_candidates = (
        with_predicted_efficiency(feed.read(leaderboard.spark, CANDIDATE_POOL_SCHEMA))
        .groupBy("api")
        .agg(collect_top_k(entry, k).alias("leaders"))
        .select("api", posexplode("leaders"))
        .selectExpr("api", "pos + 1 AS rank_no", "col.*")
        .drop("order")
    )
    return feed.upsert_into(leaderboard, top_candidates, "api")


def follow_run_trend(feed: Feed, trend: StoredTable) -> StreamingQuery:
    """Maintain the run count, best result and moving average for each target API.

    The latest runs are kept individually in state, as a late run may still fall in the window.
    """
    run = struct("run_time", "id", "best_predicted_ee")
    recent_ee = "array_compact(recent.best_predicted_ee)"
    mean = f"try_divide(aggregate({recent_ee}, 0D, (total, ee) -> total + ee), size({recent_ee}))"
    run_stats = (
        feed.read(trend.spark, RUN_RECORDS_SCHEMA)
        .withColumn("run_time", parse_utc_time("created_at"))
        .filter("api_name IS NOT NULL AND run_time IS NOT NULL")
        .groupBy("api_name")
        .agg(
            count("*").alias("n_runs"),
            collect_top_k(run, TREND_RUNS, descending=True).alias("recent"),
            F.max("best_predicted_ee").alias("best_ee"),
        )
        .selectExpr(
            "api_name",
            "n_runs",
            "recent[0].id AS last_id",
            "recent[0].run_time AS last_run_time",
            f"{mean} AS rolling_mean",
            "best_ee",
        )
    )
    return feed.upsert_into(trend, run_stats, "api_name")
