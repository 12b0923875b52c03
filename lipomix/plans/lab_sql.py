"""DuckDB SQL reference queries for :mod:`lipomix.plans.lab`."""

from lipomix.plans.sql_parts import (
    EXPERIMENT_COLUMNS,
    LABELLED,
    RUN_TIME,
    PARSED_SHEET_ROWS,
    expand_template,
    lipid_priority_sql,
    round_half_even_sql,
    strip_sql,
)
from lipomix.schemas import SHEET_COLUMNS, TABLE_SCHEMAS


def _json_number(payload: str, path: str) -> str:
    is_numeric = f"json_type({payload}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_numeric} THEN ({payload} ->> '$.{path}')::DOUBLE END"


def _json_int(payload: str, path: str) -> str:
    value = _json_number(payload, path)
    return f"CASE WHEN {value} = floor({value}) THEN try_cast({value} AS INT) END"


def _logged_slot(slot: int) -> str:
    name = strip_sql(f"(best ->> '$.lipid_{slot - 1}')")
    return f"""regexp_replace({name}, '(?s)^lipid_(.*)_fraction$', '\\1') AS lipid_{slot},
        {round_half_even_sql(_json_number("best", f"w_{slot - 1}"), 3)} AS w_{slot}"""


_STATISTICS = """count(@) AS n_values, avg(@) AS mean_value, stddev_samp(@) AS sd_value,
    min(@) AS min_value, quantile_cont(@, 0.25) AS q25, quantile_cont(@, 0.5) AS q50,
    quantile_cont(@, 0.75) AS q75, max(@) AS max_value"""

_MASTERS = """(
    SELECT *, try_cast(version_tag[2:] AS BIGINT) AS version_no,
        'formulations_' || snapshot_date || '_' || version_tag AS name
    FROM snapshot_meta
    WHERE snapshot_date IS NOT NULL AND regexp_full_match(version_tag, 'v[0-9]{1,9}')
)"""

_LATEST_MASTER = f"""(
    SELECT name FROM {_MASTERS} ORDER BY snapshot_date DESC, version_no DESC, id DESC LIMIT 1
)"""

IMPORT_FORMULATION_SHEET = f"""
SELECT (SELECT coalesce(max(id), 0) FROM formulations) + row_number() OVER (ORDER BY row_id) AS id,
    row_id, {EXPERIMENT_COLUMNS}, NULL::VARCHAR AS doi
FROM {PARSED_SHEET_ROWS}
WHERE valid
"""

SHEET_QUALITY_REPORT = f"""
SELECT sheet_id, sum(copies)::BIGINT AS n_delivered, count(*) AS n_rows,
    count(*) FILTER ({expand_template("@ IS NULL", SHEET_COLUMNS, " AND ")}) AS n_blank,
    count(*) FILTER (valid) AS n_valid,
    count(*) FILTER (NOT valid) AS n_dropped,
    count(*) FILTER (valid AND ee_pct IS NULL) AS n_ee_empty,
    count(ee_pct) FILTER (valid AND ee_mean IS NULL) AS n_ee_unreadable,
    count(ee_mean) FILTER (valid AND ee_std IS NULL) AS n_ee_mean_only,
    count(ee_mean + ee_std) FILTER (valid) AS n_ee_with_std,
    count(*) FILTER (valid AND (ee_mean < 0 OR ee_mean > 100)) AS n_ee_out_of_range,
    count(*) FILTER (
        valid AND list_count([qty, qty_1, qty_2, qty_of_drug])
            > list_count([lipid_1_qty, lipid_2_qty, lipid_3_qty, api_qty])
    ) AS n_bad_quantity
FROM (SELECT DISTINCT *, count(*) OVER (PARTITION BY row_id) AS copies FROM {PARSED_SHEET_ROWS})
GROUP BY sheet_id
"""

BOOTSTRAP_MASTER_STORE = f"""
SELECT area, snapshot_name, 12 AS n_columns, count(id) AS n_formulations,
    count(ee_mean) AS n_labelled, count(DISTINCT api) AS n_apis, max(id) AS max_id
FROM (VALUES
    ('master', 'formulations_2026-01-15', false),
    ('archive', 'formulations_2026-01-15', false),
    ('master', 'formulations_2026-01-15_v001', true),
    ('work', 'formulations_work', true)
) AS stored(area, snapshot_name, filled)
LEFT JOIN (
    SELECT row_number() OVER () AS id, api, ee_mean, true AS filled
    FROM {PARSED_SHEET_ROWS} WHERE valid
) USING (filled)
GROUP BY area, snapshot_name
"""

CHECKOUT_LATEST_MASTER = (
    f"SELECT *, {_LATEST_MASTER} AS snapshot_name FROM formulations"
)

PROMOTE_WORK_TO_MASTER = f"""
SELECT (SELECT coalesce(max(id), 0) + 1 FROM snapshot_meta) AS id, version_tag,
    '2025-12-31' AS snapshot_date, 'Add new lab results' AS comment_text,
    (SELECT count(*) FROM formulations) AS n_formulations,
    'formulations_2025-12-31_' || version_tag AS snapshot_name, {_LATEST_MASTER} AS archived_name
FROM (
    SELECT printf('v%03d', coalesce(max(version_no), 0) + 1) AS version_tag
    FROM {_MASTERS} WHERE snapshot_date = '2025-12-31'
)
"""

INSPECT_FORMULATIONS = expand_template(
    f"""SELECT '@' AS measure, count(*) AS n_rows,
        count(*) FILTER (lipid_1 IS NULL AND api IS NULL AND ee_mean IS NULL) AS n_blank_rows,
        {_STATISTICS}
    FROM formulations""",
    ["ee_mean", "ee_std"],
    " UNION ALL ",
)

EE_HISTOGRAM = f"""
WITH bounds AS (
    SELECT min(ee_mean) - 0.5 * (min(ee_mean) = max(ee_mean))::INT AS lo,
        max(ee_mean) + 0.5 * (min(ee_mean) = max(ee_mean))::INT AS hi
    FROM formulations HAVING count(ee_mean) > 0
)
SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 20 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 20 AS upper_edge,
    (SELECT count(*) FROM {LABELLED}
     WHERE least(floor((ee_mean - lo) * 20 / (hi - lo)), 19) = bin_no) AS n_rows
FROM (SELECT *, unnest(range(20)) AS bin_no FROM bounds)
"""

EE_SUMMARY_BY_API = f"""
SELECT api, count(*) AS n_rows, {expand_template(_STATISTICS, ["ee_mean"])} FROM formulations GROUP BY api
"""

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({column} IS NULL) AS n_null, n_null / nullif(n_rows, 0) AS null_share
    FROM {table}"""
    for table in ("formulations", "api_properties", "lipid_properties")
    for column in TABLE_SCHEMAS[table].names
)

EXAMPLE_PER_LIPID_COUNT = f"""
WITH firsts AS (
    SELECT *, list_count([lipid_1, lipid_2, lipid_3]) AS n,
        nullif({expand_template("coalesce(lipid_@_qty, 0)", "123", " + ")}, 0) AS total,
        count(*) OVER (PARTITION BY n) AS n_rows
    FROM {LABELLED}
    QUALIFY id = min(id) OVER (PARTITION BY n)
)
SELECT n_lipids, coalesce(n_rows, 0) AS n_rows, id, lipid_1, lipid_2, lipid_3,
    lipid_1_qty / total AS lipid_1_fraction,
    {expand_template("if(id IS NULL, NULL, coalesce(lipid_@_qty / total, 0)) AS lipid_@_fraction", "23")}
FROM (VALUES (1), (2), (3)) AS wanted(n_lipids) LEFT JOIN firsts ON n = n_lipids
"""

BEST_MEASURED_COMBINATIONS = f"""
WITH mixtures AS (
    SELECT id, api, ee_mean, list(lipid ORDER BY {lipid_priority_sql("lipid")}, lipid) AS lipids
    FROM (
        SELECT DISTINCT id, api, ee_mean, unnest([lipid_1, lipid_2, lipid_3]) AS lipid
        FROM {LABELLED}
    )
    WHERE api IS NOT NULL AND lipid IS NOT NULL
    GROUP BY id, api, ee_mean
), combinations AS (
    SELECT api, lipids, count(*) AS n_rows, avg(ee_mean) AS mean_ee, max(ee_mean) AS best_ee,
        first(id ORDER BY ee_mean DESC, id) AS best_id
    FROM mixtures GROUP BY api, lipids
)
SELECT api, row_number() OVER (PARTITION BY api ORDER BY best_ee DESC, best_id)::INT AS rank_no,
    * EXCLUDE (api)
FROM combinations QUALIFY rank_no <= 5
"""

SAVE_RUN_LOG = f"""
SELECT id, created_at, api_name, {strip_sql("comment_text")} AS comment_text,
    {round_half_even_sql("best_predicted_ee", 3)} AS best_predicted_ee,
    {_json_int("best", "n_lipids")} AS n_lipids,
    {round_half_even_sql(_json_number("best", "api_ratio"), 3)} AS api_ratio,
    {", ".join(map(_logged_slot, (1, 2, 3)))},
    'boosted_trees' AS model_type, training_mae, training_r2, best_formulation, model_params
FROM (SELECT *, if(json_valid(best_formulation), best_formulation, NULL) AS best FROM run_records)
WHERE {strip_sql("comment_text")} <> ''
"""

RUN_HISTORY_TREND = f"""
SELECT id, row_number() OVER in_time AS run_no, run_time, best_predicted_ee,
    CASE WHEN count(*) OVER () >= 3
        THEN avg(best_predicted_ee) OVER (in_time ROWS 2 PRECEDING) END AS rolling_mean
FROM (SELECT *, {RUN_TIME} AS run_time FROM run_records)
WINDOW in_time AS (ORDER BY run_time NULLS LAST, id)
"""

_INT_SETTING = _json_int("settings", "training_model_params.@") + " AS @"
_DOUBLE_SETTING = _json_number("settings", "training_model_params.@") + " AS @"

BEST_RUN_PER_API = f"""
SELECT api_name, count(*) OVER (PARTITION BY api_name) AS n_runs, id, best_predicted_ee,
    training_mae, training_r2,
    {expand_template(_INT_SETTING, ["n_estimators", "max_depth"])},
    {expand_template(_DOUBLE_SETTING, ["learning_rate", "subsample", "colsample_bytree"])},
    {expand_template(_INT_SETTING, ["min_child_weight"])},
    {_json_int("settings", "formulation_optimization_trials")} AS best_trial_no
FROM (SELECT *, if(json_valid(model_params), model_params, NULL) AS settings FROM run_records)
WHERE api_name IS NOT NULL AND best_predicted_ee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY api_name ORDER BY best_predicted_ee DESC, id) = 1
"""
