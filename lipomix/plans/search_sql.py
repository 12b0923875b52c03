"""DuckDB SQL reference queries for :mod:`lipomix.plans.search`.

Analyses that require random sampling or model fitting are not covered. Distances are computed by
brute force to independently verify the pruned nearest-neighbour search.
"""

from lipomix.plans.features_sql import (
    API_PROFILES,
    FRACTIONS,
    N_LIPIDS,
    RATIO,
    VOCABULARY_LIST,
)
from lipomix.plans.sql_parts import (
    FIRST_API_ROWS,
    LABELLED,
    PREDICTIONS,
    PARSED_SHEET_ROWS,
    expand_template,
    lipid_priority_sql,
    round_half_even_sql,
)
from lipomix.schemas import CORE_DESCRIPTORS

_LIPID_NAMES = "[entry.lipid FOR entry IN lipids]"
_HAS_DUPLICATE_LIPIDS = f"list_unique({_LIPID_NAMES}) < len(lipids)"
_WEIGHTS = """[
    coalesce(list_sum([entry.weight FOR entry IN lipids IF entry.lipid = name]), 0)
    FOR name IN vocabulary
]"""
_RAW_DESCRIPTORS = f"[{expand_template('@', CORE_DESCRIPTORS)}]"

_VALIDATED_POOL = f"""(
    SELECT *, CASE
        WHEN api NOT IN (SELECT api FROM api_properties) THEN 'unknown api'
        WHEN {_HAS_DUPLICATE_LIPIDS} THEN 'repeated lipid'
        WHEN NOT list_has_all(vocabulary, {_LIPID_NAMES}) THEN 'unknown lipid' END AS problem
    FROM (SELECT *, coalesce({VOCABULARY_LIST}, []) AS vocabulary FROM candidate_pool)
)"""


def _scale_factors(points: str) -> str:
    """Build SQL for the per-dimension divisors that standardise ``x`` within each ``pool``."""
    return f"""(
        SELECT pool, list(spread ORDER BY axis) AS spreads
        FROM (
            SELECT pool, axis, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
            FROM (SELECT pool, unnest(x) AS value, generate_subscripts(x, 1) AS axis FROM {points})
            GROUP BY pool, axis
        )
        GROUP BY pool
    )"""


def _standardize(points: str, reference_points: str) -> str:
    return f"""(
        SELECT pool, id, [x[i] / spreads[i] FOR i IN range(1, len(x) + 1)] AS x
        FROM {points} LEFT JOIN {_scale_factors(reference_points)} USING (pool)
    )"""


def _select_max_min(
    candidates: str, partition_key: str, metric_cols: str, n_picks: int
) -> str:
    """Build SQL for greedy max-min selection within each partition.

    The query returns ``pick_no``, ``candidate_id`` and ``min_distance`` per selected candidate.
    """
    step_ctes = ", ".join(f"""pick_{n} AS MATERIALIZED (
            FROM left_{n - 1}
            QUALIFY row_number() OVER (PARTITION BY pool ORDER BY gap DESC, id) = 1
        ), left_{n} AS MATERIALIZED (
            SELECT pool, l.id, l.x, least(l.gap, list_distance(l.x, p.x)) AS gap
            FROM left_{n - 1} l JOIN pick_{n} p USING (pool) WHERE l.id <> p.id
        )""" for n in range(1, n_picks + 1))
    select_template = (
        "SELECT @ AS pick_no, id AS candidate_id, gap AS min_distance FROM pick_@"
    )
    return f"""(
        WITH coordinates AS MATERIALIZED (
            SELECT {partition_key} AS pool, candidate_id AS id,
                [coalesce(value, 0) FOR value IN [len(lipids), api_ratio, {metric_cols}]]
                    || {_WEIGHTS} AS x
            FROM (
                SELECT *, (SELECT list_distinct(flatten(list({_LIPID_NAMES}))) FROM candidate_pool)
                    AS vocabulary
                FROM {candidates}
            )
        ), left_0 AS MATERIALIZED (
            SELECT *, NULL::DOUBLE AS gap FROM {_standardize("coordinates", "coordinates")}
        ), {step_ctes}
        {expand_template(select_template, range(1, n_picks + 1), " UNION ALL ")}
    )"""


CANDIDATE_FEATURE_ROWS = f"""
SELECT candidate_id, len(lipids)::INT AS n_lipids, api_ratio AS api_to_lipid_ratio,
    {_WEIGHTS} AS fractions, profile.* EXCLUDE (api)
FROM {_VALIDATED_POOL} JOIN ({API_PROFILES}) profile USING (api)
WHERE problem IS NULL
"""

INVALID_CANDIDATES = f"""
SELECT candidate_id, round_id, api, problem FROM {_VALIDATED_POOL} WHERE problem IS NOT NULL
"""

ENSEMBLE_UNCERTAINTY = (
    f"SELECT candidate_id, n_members, mean_ee, uncertainty FROM {PREDICTIONS}"
)

TOP_CANDIDATES = f"""
SELECT round_id,
    row_number() OVER (PARTITION BY round_id ORDER BY mean_ee DESC, candidate_id)::INT AS rank_no,
    candidate_id, api, api_ratio, mean_ee AS predicted_ee
FROM {PREDICTIONS} WHERE n_members > 0 QUALIFY rank_no <= 5
"""

FORMAT_CANDIDATES = f"""
WITH recipes AS (
    SELECT candidate_id,
        list({{'lipid': lipid, 'fraction': {round_half_even_sql("weight", 3)}}}
             ORDER BY {lipid_priority_sql("lipid")}, lipid) AS recipe
    FROM (
        SELECT candidate_id, lipid, sum(weight) AS weight
        FROM (SELECT candidate_id, unnest(lipids, recursive := true) FROM candidate_pool)
        GROUP BY candidate_id, lipid
    )
    WHERE weight > 0.01 GROUP BY candidate_id
)
SELECT candidate_id, {round_half_even_sql("api_ratio", 3)} AS api_to_lipid_ratio,
    coalesce(recipe, []) AS lipids, coalesce(len(recipe), 0)::INT AS n_lipids,
    {round_half_even_sql("mean_ee", 2)} AS mean_ee, {round_half_even_sql("uncertainty", 2)} AS uncertainty
FROM {PREDICTIONS} LEFT JOIN recipes USING (candidate_id)
"""


def _coordinates(mixtures: str, key: str) -> str:
    return f"""
    SELECT 0 AS pool, {key} AS id, [
        coalesce(value, 0)
        FOR value IN [n_lipids, api_to_lipid_ratio] || {FRACTIONS} || {_RAW_DESCRIPTORS}
    ] AS x
    FROM (SELECT *, {N_LIPIDS}, {RATIO}, {VOCABULARY_LIST} AS vocabulary FROM {mixtures}) mixtures
    LEFT JOIN {FIRST_API_ROWS} USING (api)"""


def _novelty(points_query: str, key: str) -> str:
    """Build SQL that returns ``key`` and ``novelty`` for each point in ``points_query``."""
    return f"""
    WITH measured AS MATERIALIZED ({_coordinates(LABELLED, "id")}), proposed AS ({points_query})
    SELECT p.id AS {key},
        min(list_distance(p.x, m.x)) * (min(list_distance(p.x, m.x)) >= 1e-9)::INT AS novelty
    FROM {_standardize("proposed", "measured")} p
    LEFT JOIN {_standardize("measured", "measured")} m USING (pool)
    GROUP BY p.id"""


_CANDIDATE_COORDINATES = f"""
SELECT 0 AS pool, candidate_id AS id, [
    coalesce(value, 0) FOR value IN [len(lipids), api_ratio] || {_WEIGHTS} || {_RAW_DESCRIPTORS}
] AS x
FROM (SELECT *, {VOCABULARY_LIST} AS vocabulary FROM candidate_pool)
LEFT JOIN {FIRST_API_ROWS} USING (api)
"""

CANDIDATE_NOVELTY = _novelty(_CANDIDATE_COORDINATES, "candidate_id")

_SHEET_MIXTURES = f"(SELECT DISTINCT * FROM {PARSED_SHEET_ROWS} WHERE valid)"

SHEET_NOVELTY = f"""
SELECT row_id, sheet_id, api, novelty
FROM {_SHEET_MIXTURES}
JOIN ({_novelty(_coordinates(_SHEET_MIXTURES, "mixtures.row_id"), "row_id")}) USING (row_id)
"""

_MIN_MAX_SCALE = (
    "(@ - min(@) OVER peers) / (max(@) OVER peers - min(@) OVER peers + 1e-8)"
)

_SCORED = f"""(
    SELECT *, mean_norm + 0.2 * uncertainty_norm + 0.1 * novelty_norm AS score_exploitation,
        mean_norm + 0.8 * uncertainty_norm + 0.4 * novelty_norm AS score_balanced,
        mean_norm + 1.5 * uncertainty_norm + 1.0 * novelty_norm AS score_exploration
    FROM (
        SELECT *, {expand_template(_MIN_MAX_SCALE, ["mean_ee"])} AS mean_norm,
            {expand_template(f"{_MIN_MAX_SCALE} AS @_norm", ["uncertainty", "novelty"])}
        FROM {PREDICTIONS} JOIN ({CANDIDATE_NOVELTY}) USING (candidate_id)
        WHERE n_members > 0
        WINDOW peers AS (PARTITION BY round_id)
    )
)"""

ACQUISITION_SCORES = f"""
SELECT candidate_id, round_id, mean_norm, uncertainty_norm, novelty_norm,
    score_exploitation, score_balanced, score_exploration
FROM {_SCORED}
"""

DIVERSE_SELECTION = "FROM " + _select_max_min(
    f"(FROM {PREDICTIONS} WHERE n_members > 0)", "0", "mean_ee, uncertainty", 10
)

SHORTLIST_PER_ROUND = f"""
WITH scored AS MATERIALIZED {_SCORED}
SELECT round_id, pick_no, recipe.*, {round_half_even_sql("novelty", 1)} AS novelty,
    {round_half_even_sql("score_exploration", 3)} AS score
FROM {_select_max_min("scored", "round_id", "mean_ee, uncertainty, novelty, score_exploration", 5)}
JOIN scored USING (candidate_id) JOIN ({FORMAT_CANDIDATES}) recipe USING (candidate_id)
"""

PENALIZED_OBJECTIVE = f"""
SELECT *, NOT rejected AND objective IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY round_id ORDER BY rejected, objective DESC NULLS LAST, candidate_id
) AS best_in_round
FROM (
    SELECT candidate_id, round_id, {_HAS_DUPLICATE_LIPIDS} AS rejected,
        CASE WHEN NOT rejected
            THEN if(list_max(weights) > 0.95, 2, 0) + if(list_min(weights) < 0.05, 2, 0)
        END::DOUBLE AS penalty,
        if(rejected, -1000000, mean_ee - penalty) AS objective
    FROM (SELECT *, [entry.weight FOR entry IN lipids] AS weights FROM {PREDICTIONS})
)
"""

TRIAL_RECIPES = f"""
WITH decoded AS (
    SELECT trial_id, lipid_names,
        CASE WHEN list_unique(lipid_names) < len(lipid_names) THEN 'repeated'
            WHEN len(lipid_names) = 1 OR (len(lipid_names) = 2 AND u1 IS NOT NULL)
                OR (len(lipid_names) = 3 AND u1 IS NOT NULL AND u2 IS NOT NULL) THEN 'ok'
            ELSE 'incomplete' END AS outcome,
        [[1], [u1, 1 - u1], [u1, (1 - u1) * u2, (1 - u1) * (1 - u2)]][len(lipid_names)] AS weights
    FROM search_trials WHERE lipid_names IS NOT NULL
)
SELECT trial_id, outcome,
    {expand_template("lipid_names[places[@]] AS lipid_@, weights[places[@]] AS w_@", "123")}
FROM (
    SELECT *, CASE WHEN outcome = 'ok' THEN list_grade_up(
        list_transform(lipid_names, lambda name, i: {lipid_priority_sql("name")} * 10 + i)
    ) END AS places
    FROM decoded
)
"""

BEST_TRIAL_PER_STUDY = """
FROM (
    SELECT study_id, count(*) AS n_trials, count(*) FILTER (n_lipids = 1) AS n_one_lipid,
        count(*) FILTER (n_lipids = 2) AS n_two_lipids,
        count(*) FILTER (n_lipids = 3) AS n_three_lipids,
        count(*) - count(objective) AS n_failed,
        count(*) FILTER (objective = -1000000) AS n_rejected
    FROM search_trials GROUP BY study_id
)
LEFT JOIN (
    SELECT study_id, trial_id AS best_trial_id, trial_no AS best_trial_no,
        objective AS best_objective, api, api_ratio
    FROM search_trials WHERE objective IS NOT NULL
    WINDOW best_first AS (PARTITION BY study_id ORDER BY objective DESC, trial_no, trial_id)
    QUALIFY row_number() OVER best_first = 1
) USING (study_id)
"""

SEARCH_CONVERGENCE = """
SELECT trial_id, study_id, row_number() OVER in_order - 1 AS valid_no, objective,
    max(objective) OVER in_order AS best_so_far
FROM search_trials WHERE objective > 0
WINDOW in_order AS (PARTITION BY study_id ORDER BY trial_no, trial_id)
"""
