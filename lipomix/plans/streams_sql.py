"""DuckDB batch queries that compute the final states of :mod:`lipomix.plans.streams`."""

from lipomix.plans.catalogue_sql import CORRECTED_CATALOGUE
from lipomix.plans.features_sql import (
    IMPUTED,
    N_LIPIDS,
    RATIO,
    SLOT_FRACTIONS,
    SLOT_JOINS,
    WEIGHTED,
)
from lipomix.plans.sql_parts import (
    EXPERIMENT_COLUMNS,
    FIRST_API_ROWS,
    PREDICTIONS,
    RUN_TIME,
    PARSED_SHEET_ROWS,
)

STREAM_SHEET_IMPORT = f"""
SELECT DISTINCT row_id, sheet_id, make_timestamp(epoch_us(saved_at)) AS saved_at,
    {EXPERIMENT_COLUMNS}
FROM {PARSED_SHEET_ROWS} WHERE valid
"""

STREAM_DAILY_SHEET_STATS = f"""
SELECT make_timestamp(epoch_us(saved_at))::DATE AS saved_on, count(*) AS n_rows,
    count(*) FILTER (valid) AS n_valid, count(ee_mean) FILTER (valid) AS n_measured,
    avg(ee_mean) FILTER (valid) AS mean_ee, max(ee_mean) FILTER (valid) AS best_ee
FROM (SELECT DISTINCT * FROM {PARSED_SHEET_ROWS})
GROUP BY saved_on
"""

STREAM_FEATURE_ENRICHMENT = f"""
SELECT f.row_id, api, {N_LIPIDS}, (api_qty IS NULL)::INT AS api_qty_missing, {RATIO},
    {SLOT_FRACTIONS}, {WEIGHTED}, {IMPUTED}
FROM ({STREAM_SHEET_IMPORT}) f LEFT JOIN {FIRST_API_ROWS} a USING (api) {SLOT_JOINS}
"""

STREAM_BACKUP_UPSERT = f"FROM {CORRECTED_CATALOGUE}"

STREAM_STUDY_PROGRESS = """
SELECT study_id, count(*) AS n_trials, count(*) FILTER (objective > 0) AS n_valid,
    max(objective) FILTER (objective > 0) AS best_objective,
    first(trial_no ORDER BY objective DESC, trial_no) FILTER (objective > 0) AS best_trial_no,
    make_timestamp(epoch_us(min(finished_at))) AS first_finished_at,
    make_timestamp(epoch_us(max(finished_at))) AS last_finished_at
FROM search_trials GROUP BY study_id
"""

STREAM_CANDIDATE_LEADERBOARD = f"""
SELECT api,
    row_number() OVER (PARTITION BY api ORDER BY mean_ee DESC, candidate_id)::INT AS rank_no,
    candidate_id, round_id, mean_ee AS predicted_ee
FROM {PREDICTIONS} WHERE n_members > 0 QUALIFY rank_no <= 5
"""

STREAM_RUN_TREND = f"""
SELECT api_name, count(*) AS n_runs, arg_min(id, age) AS last_id, max(run_time) AS last_run_time,
    avg(best_predicted_ee) FILTER (age <= 3) AS rolling_mean, max(best_predicted_ee) AS best_ee
FROM (
    SELECT *, row_number() OVER (PARTITION BY api_name ORDER BY run_time DESC, id DESC) AS age
    FROM (SELECT *, {RUN_TIME} AS run_time FROM run_records)
    WHERE api_name IS NOT NULL AND run_time IS NOT NULL
)
GROUP BY api_name
"""
