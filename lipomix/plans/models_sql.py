"""DuckDB SQL reference queries for :mod:`lipomix.plans.models`.

Analyses that require random sampling or model fitting are not covered.
"""

from lipomix.plans.sql_parts import LABELLED, PREDICTIONS

_FOLD_ASSIGNMENTS = f"""(
    WITH RECURSIVE sizes AS MATERIALIZED (
        SELECT api, count(*) AS n, row_number() OVER (ORDER BY n DESC, api NULLS FIRST) AS turn
        FROM {LABELLED} GROUP BY api
    ), dealt(turn, fold, loads) AS (
        SELECT 0::BIGINT, 0, [0, 0, 0, 0, 0]::BIGINT[]
        UNION ALL
        SELECT turn, lightest - 1, [loads[i] + if(i = lightest, n, 0) FOR i IN range(1, 6)]
        FROM (SELECT turn + 1 AS turn, loads, list_position(loads, list_min(loads)) AS lightest
              FROM dealt)
        JOIN sizes USING (turn)
    )
    SELECT id, f.api, ee_mean, turn, fold
    FROM sizes JOIN dealt USING (turn) JOIN {LABELLED} f ON f.api IS NOT DISTINCT FROM sizes.api
)"""

SPLIT_COUNTS_BY_API = f"""
SELECT api, n - n_test AS n_train, n_test
FROM (
    SELECT api, count(*) AS n, if(api IS NOT NULL AND n >= 4, ceil(n * 0.3), 0)::BIGINT AS n_test
    FROM {LABELLED} GROUP BY api
)
"""

GROUP_KFOLD = f"SELECT id, api, fold, count(*) OVER (PARTITION BY fold) AS fold_rows FROM {_FOLD_ASSIGNMENTS}"

GROUP_CV_BASELINE = f"""
SELECT fold, count(*) AS n_rows, count(DISTINCT turn) AS n_groups,
    any_value(guess) AS train_mean, avg(abs(ee_mean - guess)) AS mae, avg(mae) OVER () AS cv_mae
FROM (
    SELECT *, avg(ee_mean) OVER (
        ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS guess
    FROM {_FOLD_ASSIGNMENTS}
)
GROUP BY fold
"""

PREDICTION_METRICS = f"""
SELECT if(grouping(api) = 1, 'all', 'api') AS scope, api, count(*) AS n_rows,
    avg(abs(mean_ee - measured_ee)) AS mae,
    CASE WHEN min(measured_ee) < max(measured_ee)
        THEN 1 - sum((mean_ee - measured_ee) ** 2) / (var_pop(measured_ee) * count(*)) END AS r2
FROM {PREDICTIONS} WHERE measured_ee IS NOT NULL AND n_members > 0
GROUP BY ROLLUP (api)
"""

_CALIBRATED = f"""(
    WITH rated AS MATERIALIZED (
        SELECT *, abs(measured_ee - mean_ee) / nullif(uncertainty, 0) AS error_ratio
        FROM {PREDICTIONS} WHERE n_members > 0
    ), calibration AS (
        SELECT count(*) AS n_calibration,
            list(error_ratio ORDER BY error_ratio)[(9 * (count(*) + 1) + 9) // 10] AS spread_factor
        FROM rated WHERE error_ratio IS NOT NULL
    )
    SELECT *, mean_ee - spread_factor * nullif(uncertainty, 0) AS lower_ee,
        mean_ee + spread_factor * nullif(uncertainty, 0) AS upper_ee,
        error_ratio > spread_factor AS outside
    FROM rated, calibration
)"""

CALIBRATE_PREDICTION_INTERVALS = f"""
SELECT candidate_id, mean_ee, uncertainty, error_ratio, n_calibration, spread_factor,
    lower_ee, upper_ee, outside
FROM {_CALIBRATED}
"""

INTERVAL_COVERAGE_BY_API = f"""
SELECT api, count(*) AS n_results,
    count(*) FILTER (outside AND measured_ee < mean_ee) AS n_below,
    count(*) FILTER (outside AND measured_ee > mean_ee) AS n_above,
    avg((NOT outside)::INT) AS coverage, avg(upper_ee - lower_ee) AS mean_width
FROM {_CALIBRATED} WHERE outside IS NOT NULL GROUP BY api
"""
