"""DuckDB reference queries for :mod:`lipomix.plans.catalogue`."""

from collections.abc import Sequence
from itertools import combinations

from lipomix.plans.sql_parts import (
    LABELLED,
    LATEST_BACKUP,
    clean_name_sql,
    parse_decimal_comma_sql,
    expand_template,
)
from lipomix.schemas import (
    CORE_DESCRIPTORS,
    DESCRIPTORS,
    LIPID_NUMERIC_COLUMNS,
    LIPID_PROPERTIES,
)

_COMPLETE_API_ROWS = f"(FROM api_properties WHERE {expand_template('@ IS NOT NULL', DESCRIPTORS, ' AND ')})"
_ANY_DESCRIPTOR = (
    f"coalesce({expand_template('descriptors.@', DESCRIPTORS)}) IS NOT NULL"
)
_REQUESTS = f"""(
    SELECT request_id, {clean_name_sql("api_name")} AS api, list_prepend(api, synonyms) AS terms
    FROM api_requests
)"""


def _best_matches(searches: str, key: str) -> str:
    return f"""(
        SELECT {key}, term, smiles, descriptors
        FROM (
            SELECT {key}, unnest(terms) AS term, generate_subscripts(terms, 1) AS attempt
            FROM {searches}
        )
        JOIN compound_registry ON search_name = term AND smiles <> ''
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY attempt, entry_id) = 1
    )"""


def _edition_changes(
    old: str, new: str, key: str, columns: Sequence[str], foreign_key: str
) -> str:
    dedup_clause = f"QUALIFY row_id = min(row_id) OVER (PARTITION BY {key})"

    def matching_columns_sql(condition: str) -> str:
        name_exprs = expand_template(
            f"if(o.{key} = n.{key} AND {condition}, '@', NULL)", columns
        )
        return f"[c FOR c IN [{name_exprs}] IF c IS NOT NULL]"

    return f"""
SELECT {key},
    CASE WHEN is_new THEN 'added' WHEN is_gone THEN 'removed'
        WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
    changed_columns, lost_columns, coalesce(n_labelled, 0) AS n_labelled
FROM (
    SELECT {key}, o.row_id IS NULL AS is_new, n.row_id IS NULL AS is_gone,
        {matching_columns_sql("o.@ IS DISTINCT FROM n.@")} AS changed_columns,
        {matching_columns_sql("o.@ IS NOT NULL AND n.@ IS NULL")} AS lost_columns
    FROM (FROM {old} {dedup_clause}) o FULL JOIN (FROM {new} {dedup_clause}) n USING ({key})
)
LEFT JOIN (
    SELECT {key}, count(DISTINCT id) AS n_labelled
    FROM (SELECT id, {foreign_key} AS {key} FROM {LABELLED}) GROUP BY {key}
) USING ({key})
WHERE {key} IS NOT NULL
"""


IMPORT_LIPID_SHEET = f"""
SELECT row_id, lipid_name, {expand_template(f"{parse_decimal_comma_sql('@')} AS @", LIPID_NUMERIC_COLUMNS)},
    is_mixture, is_zwitterionic, is_cationic, is_anionic,
    if(lipid_class = 'Phospholipid', 1, 0) AS is_phospholipid,
    if(lipid_class = 'Sterol', 1, 0) AS is_sterol
FROM (FROM lipid_sheet WHERE lipid_name IS NOT NULL AND molecular_weight IS NOT NULL)
"""

BUILD_API_CATALOGUE = f"""
SELECT request_id, r.api,
    CASE WHEN {_ANY_DESCRIPTOR} THEN 'Computed' WHEN b.row_id IS NOT NULL THEN 'Manual backup' END
        AS descriptor_source,
    smiles, if(smiles IS NULL, 'Not found', 'Registry') AS smiles_source,
    {expand_template("coalesce(descriptors.@, b.@) AS @", CORE_DESCRIPTORS)},
    {expand_template("descriptors.@", DESCRIPTORS[len(CORE_DESCRIPTORS) :])}
FROM {_REQUESTS} r
LEFT JOIN {_best_matches(_REQUESTS, "request_id")} USING (request_id)
LEFT JOIN {LATEST_BACKUP} b ON b.api = if(smiles IS NULL, r.api, NULL)
"""

FETCH_MISSING_SMILES = f"""
WITH searches AS (
    SELECT row_id, coalesce(terms, [api]) AS terms
    FROM api_properties
    LEFT JOIN (FROM {_REQUESTS} QUALIFY request_id = min(request_id) OVER (PARTITION BY api))
        USING (api)
    WHERE smiles IS NULL
)
SELECT row_id, api, coalesce(a.smiles, h.smiles) AS smiles,
    CASE WHEN a.smiles IS NOT NULL THEN smiles_source
        WHEN h.smiles IS NOT NULL THEN 'Registry' ELSE 'Not found' END AS smiles_source,
    term AS found_by
FROM api_properties a LEFT JOIN {_best_matches("searches", "row_id")} h USING (row_id)
"""

MERGE_COMPUTED_DESCRIPTORS = f"""
SELECT row_id, api, if(entry_id IS NULL, descriptor_source, 'Computed') AS descriptor_source,
    {expand_template("coalesce(descriptors.@, @) AS @", DESCRIPTORS)}, entry_id IS NOT NULL AS updated
FROM api_properties
LEFT JOIN (
    FROM compound_registry WHERE smiles <> '' AND {_ANY_DESCRIPTOR}
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY smiles)
) USING (smiles)
"""

CORRECTED_CATALOGUE = f"""(
    SELECT a.row_id, a.api,
        if(b.row_id IS NULL, descriptor_source, 'Manual backup') AS descriptor_source,
        b.row_id AS backup_row_id, {expand_template("if(b.row_id IS NULL, a.@, b.@) AS @", CORE_DESCRIPTORS)}
    FROM api_properties a LEFT JOIN {LATEST_BACKUP} b ON b.api = if(smiles IS NULL, a.api, NULL)
)"""

IMPORT_BACKUP_PROPERTIES = f"""
SELECT * EXCLUDE (backup_row_id), backup_row_id IS NOT NULL AS updated FROM {CORRECTED_CATALOGUE}
"""

EXTEND_API_CATALOGUE = f"""
SELECT *, false AS inserted FROM api_properties
UNION ALL BY NAME
SELECT (SELECT coalesce(max(row_id), 0) FROM api_properties) + row_number() OVER (ORDER BY api)
    AS row_id, api, true AS inserted
FROM (
    SELECT DISTINCT {clean_name_sql("coalesce(drug, unnamed_8)")} AS api
    FROM formulation_sheet WHERE l_1 IS NOT NULL
)
WHERE api <> '' AND api NOT IN (SELECT api FROM api_properties)
"""

CATALOGUE_GAP_REPORT = f"""
WITH mentions AS (
    SELECT 'api' AS kind, api AS raw_name, id, ee_mean FROM formulations
    UNION SELECT 'lipid', unnest([lipid_1, lipid_2, lipid_3]), id, ee_mean FROM formulations
), known AS (
    SELECT 'api' AS kind, api AS name FROM api_properties
    UNION SELECT 'lipid', lipid_name FROM lipid_properties
), gaps AS (
    SELECT kind, raw_name, count(*) AS n_formulations, count(ee_mean) AS n_labelled,
        {clean_name_sql("raw_name")} AS cleaned_name
    FROM mentions m ANTI JOIN known k ON k.kind = m.kind AND name = raw_name
    WHERE raw_name IS NOT NULL
    GROUP BY kind, raw_name
)
SELECT *, EXISTS (FROM known k WHERE k.kind = g.kind AND name = cleaned_name) AS repairable
FROM gaps g
"""

LIPID_EDITION_CHANGES = _edition_changes(
    "lipid_properties",
    f"({IMPORT_LIPID_SHEET})",
    "lipid_name",
    LIPID_PROPERTIES,
    "unnest([lipid_1, lipid_2, lipid_3])",
)

API_EDITION_CHANGES = _edition_changes(
    "api_properties",
    f"(SELECT request_id AS row_id, * FROM ({BUILD_API_CATALOGUE}))",
    "api",
    ["descriptor_source", "smiles", "smiles_source", *DESCRIPTORS],
    "api",
)

_SMILES_TOKEN_PATTERN = (
    r"\[[0-9]*([A-Z][a-z]?|[a-z])@?@?(H[0-9]?)?([+-][0-9]?)?\]"
    r"|Cl|Br|[BCNOPSFIbcnops]|[0-9]|%[0-9][0-9]|[-()=#:/\\.]"
)

SMILES_COUNT_DESCRIPTORS = f"""
WITH tokens AS (
    SELECT entry_id, all_tokens, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT entry_id, regexp_full_match(smiles, '({_SMILES_TOKEN_PATTERN})*') AS all_tokens,
            list_append(regexp_extract_all(smiles, '{_SMILES_TOKEN_PATTERN}'), '.') AS found
        FROM compound_registry WHERE smiles <> ''
    )
), described AS (
    SELECT *, regexp_extract(token, '[A-Za-z][a-z]?') AS element,
        regexp_matches(token, '^[0-9%]') AS is_label,
        count(*) OVER (PARTITION BY entry_id, token) AS occurrences,
        sum((token = '(')::INT - (token = ')')::INT) OVER (PARTITION BY entry_id ORDER BY place)
            AS depth,
        regexp_extract(token, '([+-][0-9]?)\\]', 1) AS charge
    FROM tokens
), counted AS (
    SELECT entry_id,
        bool_and(all_tokens AND depth >= 0 AND NOT (is_label AND occurrences % 2 = 1))
            AND arg_max(depth, place) = 0 AS well_formed,
        count(*) FILTER (element NOT IN ('', 'H')) AS n_heavy_atoms,
        count(*) FILTER (element NOT IN ('', 'H', 'C', 'c')) AS n_heteroatoms,
        count(*) FILTER (is_label) // 2 AS n_rings,
        sum(CASE charge WHEN '' THEN 0 WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE charge::INT END)
            AS net_charge,
        count(*) FILTER (contains(token, '@')) AS n_stereocenters
    FROM described GROUP BY entry_id
)
SELECT entry_id, well_formed,
    if(well_formed, COLUMNS(* EXCLUDE (entry_id, well_formed)), NULL)::INT
FROM counted
"""

_STANDARD_SCORE = f"""(descriptors.@ - (SELECT avg(@) FROM {_COMPLETE_API_ROWS}))
    / (SELECT if(min(@) = max(@), 1, stddev_pop(@)) FROM {_COMPLETE_API_ROWS}) AS z_@"""

STANDARDIZE_DESCRIPTORS = f"""
SELECT entry_id, {expand_template(_STANDARD_SCORE, DESCRIPTORS)}
FROM compound_registry WHERE descriptors IS NOT NULL
"""

DESCRIPTOR_CORRELATIONS = f"WITH complete AS MATERIALIZED {_COMPLETE_API_ROWS} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS descriptor_a, '{b}' AS descriptor_b, count(*) AS n_rows,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM complete""" for a, b in combinations(sorted(DESCRIPTORS), 2)
)

APIS_EXCLUDED_FROM_SPACE = f"""
SELECT row_id, api, descriptor_source, len(lacking)::INT AS n_missing,
    lacking AS missing_descriptors,
    (SELECT count(*) FROM formulations f WHERE f.api = a.api) AS n_formulations
FROM (
    SELECT *, flatten([{expand_template("if(@ IS NULL, ['@'], [])", DESCRIPTORS)}]) AS lacking
    FROM api_properties
) a
WHERE api NOT IN (SELECT api FROM {_COMPLETE_API_ROWS})
"""
