"""DuckDB reference queries for :mod:`lipomix.plans.features`."""

from lipomix.plans.catalogue_sql import IMPORT_LIPID_SHEET
from lipomix.plans.sql_parts import (
    FIRST_API_ROWS,
    LABELLED,
    expand_template,
    lipid_priority_sql,
)
from lipomix.schemas import CORE_DESCRIPTORS, DESCRIPTORS, LIPID_PROPERTIES

_FIRST_LIPID_ROWS = "(FROM lipid_properties QUALIFY row_id = min(row_id) OVER (PARTITION BY lipid_name))"
_TOTAL_QTY = f"({expand_template('coalesce(lipid_@_qty, 0)', '123', ' + ')})"
_TOTAL_POSITIVE_QTY = (
    f"({expand_template('if(lipid_@_qty > 0, lipid_@_qty, 0)', '123', ' + ')})"
)
_API_QTY = f"coalesce(api_qty, (SELECT median(api_qty) FROM {LABELLED}))"
_SLOTS = f"""(
    SELECT id, ee_mean, {_TOTAL_QTY} AS total, unnest([1, 2, 3]) AS slot,
        unnest([lipid_1, lipid_2, lipid_3]) AS lipid,
        unnest([{expand_template("coalesce(lipid_@_qty, 0)", "123")}]) AS qty
    FROM formulations
)"""

# SQL fragments. Aliases: ``f`` is the mixture, ``a`` its API row, ``s1`` to ``s3`` its lipid rows.
SLOT_JOINS = expand_template(
    f"LEFT JOIN {_FIRST_LIPID_ROWS} s@ ON s@.lipid_name = lipid_@", "123", "\n"
)
N_LIPIDS = "list_count([lipid_1, lipid_2, lipid_3])::INT AS n_lipids"
RATIO = f"{_API_QTY} / nullif({_TOTAL_QTY}, 0) AS api_to_lipid_ratio"
SLOT_FRACTIONS = f"""lipid_1_qty / nullif({_TOTAL_QTY}, 0) AS lipid_1_fraction,
    {expand_template(f"coalesce(lipid_@_qty / nullif({_TOTAL_QTY}, 0), 0) AS lipid_@_fraction", "23")}"""
_MEDIAN = f"(SELECT median(@) FROM {LABELLED} JOIN api_properties USING (api))"
IMPUTED = f"""{expand_template(f"coalesce(a.@, {_MEDIAN}) AS api_@", CORE_DESCRIPTORS)},
    {expand_template("(a.@ IS NULL)::INT AS api_@_missing", CORE_DESCRIPTORS)}"""


def _null_unless_positive_qty(**features: str) -> str:
    return ", ".join(
        f"if({_TOTAL_POSITIVE_QTY} > 0, {expr}, NULL) AS {name}"
        for name, expr in features.items()
    )


def _weighted_mean(prop: str) -> str:
    return expand_template(
        f"coalesce(lipid_@_qty * s@.{prop}, 0) / {_TOTAL_POSITIVE_QTY}", "123", " + "
    )


def _slot_properties(slot: int) -> str:
    missing_flag = (
        {f"lipid_{slot}_missing": f"(s{slot}.row_id IS NULL)::INT"} if slot > 1 else {}
    )
    properties = {
        f"lipid_{slot}_{name}": f"s{slot}.{name}::DOUBLE" for name in LIPID_PROPERTIES
    }
    return _null_unless_positive_qty(**missing_flag, **properties)


_SLOT_PROPERTIES = ", ".join(map(_slot_properties, (1, 2, 3)))
WEIGHTED = _null_unless_positive_qty(
    lipid_max_logp="list_max([s1.logp, s2.logp, s3.logp])",
    lipid_min_logp="list_min([s1.logp, s2.logp, s3.logp])",
    lipid_weighted_logp=_weighted_mean("logp"),
    lipid_weighted_hbond_donors=_weighted_mean("hbond_donor_count"),
)
_INTERACTIONS = _null_unless_positive_qty(
    lipid_1_2_logp_diff="s1.logp - s2.logp",
    lipid_1_3_logp_diff="s1.logp - s3.logp",
    lipid_1_2_tail_diff="s1.tail_length_mean - s2.tail_length_mean",
    api_lipid_1_logp_diff="a.logp - s1.logp",
    api_lipid_1_logp_ratio="a.logp / nullif(s1.logp + 1e-6, 0)",
    api_lipid_2_logp_diff="a.logp - s2.logp",
    api_lipid_1_hbond_donor_diff="a.hbond_donor_count - s1.hbond_donor_count",
)

MIXTURE_FEATURES = f"""
SELECT id, {N_LIPIDS}, {_TOTAL_QTY} AS total_lipid_qty, (api_qty IS NULL)::INT AS api_qty_missing,
    {_API_QTY} AS api_qty, {RATIO}, {SLOT_FRACTIONS}
FROM {LABELLED}
"""

LIPID_VOCABULARY = f"""
SELECT lipid, row_number() OVER (ORDER BY min([slot, id]))::INT AS column_no,
    'lipid_' || lipid || '_fraction' AS column_name, count(DISTINCT id) AS n_formulations,
    {lipid_priority_sql("lipid")} AS priority, lipid NOT IN ('CHEMS', 'DPPG') AS available
FROM {_SLOTS} WHERE lipid IS NOT NULL AND ee_mean IS NOT NULL
GROUP BY lipid
"""

VOCABULARY_LIST = f"(SELECT list(lipid ORDER BY column_no) FROM ({LIPID_VOCABULARY}))"

LIPID_FRACTIONS = f"""
SELECT id, lipid, sum(qty) AS qty, sum(qty) / nullif(total, 0) AS fraction
FROM {_SLOTS} WHERE lipid IS NOT NULL AND ee_mean IS NOT NULL
GROUP BY id, lipid, total
"""

ORDERED_RECIPES = f"""
SELECT id, row_number() OVER (PARTITION BY id ORDER BY {lipid_priority_sql("lipid")}, slot)::INT AS place,
    slot, lipid, {lipid_priority_sql("lipid")} AS priority,
    qty / nullif(sum(qty ORDER BY slot) OVER (PARTITION BY id), 0) AS weight
FROM {_SLOTS} WHERE lipid IS NOT NULL
"""

JOIN_API_PROPERTIES = f"""
SELECT id, row_id AS api_row_id, api, ee_mean, row_id IS NOT NULL AS matched,
    {expand_template("@ AS api_@", ["descriptor_source", "smiles", "smiles_source", *DESCRIPTORS])}
FROM formulations LEFT JOIN api_properties USING (api)
"""

IMPUTE_API_DESCRIPTORS = f"""
SELECT id, row_id AS api_row_id, {IMPUTED} FROM {LABELLED} LEFT JOIN api_properties a USING (api)
"""

API_PROFILES = f"SELECT api, {IMPUTED} FROM {FIRST_API_ROWS} a"

LIPID_PROFILES = f"""
SELECT lipid_name, {expand_template("@ AS lipid_@", LIPID_PROPERTIES)},
    {expand_template("(@ IS NULL)::INT AS lipid_@_missing", LIPID_PROPERTIES)}
FROM ({IMPORT_LIPID_SHEET}) QUALIFY row_id = min(row_id) OVER (PARTITION BY lipid_name)
"""

LIPID_SLOT_PROPERTIES = f"SELECT id, {_SLOT_PROPERTIES} FROM {LABELLED} {SLOT_JOINS}"

WEIGHTED_LIPID_FEATURES = f"SELECT id, {WEIGHTED} FROM {LABELLED} {SLOT_JOINS}"

INTERACTION_FEATURES = f"""
SELECT id, a.row_id AS api_row_id, {_INTERACTIONS}
FROM {LABELLED} LEFT JOIN api_properties a USING (api) {SLOT_JOINS}
"""

_MEAN_AND_STDDEV = """if(count(@) = count(*), any_value(mean_@), NULL) AS lipid_@,
    CASE WHEN count(@) < count(*) THEN NULL WHEN min(@) = max(@) THEN 0
        ELSE sqrt(sum(weight * (@ - mean_@) ** 2)) END AS lipid_@_std"""

WEIGHTED_LIPID_PROFILE = f"""
WITH members AS (
    SELECT *, qty / sum(qty) OVER (PARTITION BY id) AS weight
    FROM {_SLOTS} LEFT JOIN {_FIRST_LIPID_ROWS} ON lipid_name = lipid
    WHERE lipid IS NOT NULL AND qty > 0
)
SELECT id, {expand_template(_MEAN_AND_STDDEV, LIPID_PROPERTIES)}
FROM (
    SELECT *, {expand_template("sum(weight * @) OVER (PARTITION BY id) AS mean_@", LIPID_PROPERTIES)}
    FROM members
)
GROUP BY id
"""

FRACTIONS = f"""[
    ({expand_template("if(lipid_@ = name, coalesce(lipid_@_qty, 0), 0)", "123", " + ")}) / nullif({_TOTAL_QTY}, 0)
    FOR name IN vocabulary
]"""

BUILD_TRAINING_DATASET = f"""
SELECT id, a.row_id AS api_row_id, api, ee_mean, {N_LIPIDS}, {RATIO}, {FRACTIONS} AS fractions,
    {IMPUTED}, {SLOT_FRACTIONS}, {_SLOT_PROPERTIES}, {WEIGHTED}, {_INTERACTIONS}
FROM (SELECT *, {VOCABULARY_LIST} AS vocabulary FROM {LABELLED})
LEFT JOIN api_properties a USING (api) {SLOT_JOINS}
"""
