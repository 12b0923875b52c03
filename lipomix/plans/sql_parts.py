"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from lipomix.schemas import CORE_DESCRIPTORS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_name_sql(expr: str) -> str:
    normalized = (
        f"translate({expr}, chr(8209) || chr(8211) || chr(8212) || chr(160), '--- ')"
    )
    return f"replace({strip_sql(normalized)}, '  ', ' ')"


def number(expr: str) -> str:
    value = f"try_cast({strip_sql(expr)} AS DOUBLE)"
    numeric_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    is_numeric = f"regexp_full_match({strip_sql(expr)}, '{numeric_pattern}')"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def parse_decimal_comma_sql(expr: str) -> str:
    return number(f"replace({expr}, ',', '.')")


def round_half_even_sql(expr: str, decimals: int) -> str:
    """Build SQL that rounds half to even, based on the value's shortest decimal representation."""
    scaled = f"(({expr})::VARCHAR::DECIMAL(32, 22) * {10**decimals}::DECIMAL(4, 0))"
    rounded = f"if({scaled} - floor({scaled}) = 0.5, 2 * round({scaled} / 2), round({scaled}))"
    return f"({rounded})::DOUBLE / {10**decimals}"


def lipid_priority_sql(lipid: str) -> str:
    return f"""CASE
        WHEN {lipid} IN ('DPPC', 'DSPC', 'DMPC', 'DAPC', 'Egg PC', 'Soy PC') THEN 1
        WHEN {lipid} IN ('DOPE', 'DPPG', 'CHEMS') THEN 2
        WHEN {lipid} = 'DOTAP' THEN 3
        WHEN {lipid} = 'Chol' THEN 4
        ELSE 999 END"""


LABELLED = "(SELECT * FROM formulations WHERE ee_mean IS NOT NULL)"

RUN_TIME = """CASE
    WHEN strftime(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = created_at
    THEN strptime(created_at, '%Y-%m-%d %H:%M:%S') END"""

_MEASUREMENT_PATTERN = (
    f"'([0-9.]+){WHITESPACE_PATTERN}*[±+/-]{WHITESPACE_PATTERN}*([0-9.]+)'"
)

PARSED_SHEET_ROWS = f"""(
    SELECT *, l_1 IS NOT NULL AND api IS NOT NULL AS valid,
        CASE WHEN NOT paired THEN {number("ee_pct")} WHEN b IS NOT NULL THEN a END AS ee_mean,
        CASE WHEN a IS NOT NULL THEN b END AS ee_std
    FROM (
        SELECT *, l_1 AS lipid_1, l_2 AS lipid_2, l_3 AS lipid_3, coalesce(drug, unnamed_8) AS api,
            {number("qty")} AS lipid_1_qty,
            {number("qty_1")} AS lipid_2_qty,
            {number("qty_2")} AS lipid_3_qty,
            {number("qty_of_drug")} AS api_qty,
            regexp_matches(ee_pct, {_MEASUREMENT_PATTERN}) AS paired,
            {number(f"regexp_extract(ee_pct, {_MEASUREMENT_PATTERN}, 1)")} AS a,
            {number(f"regexp_extract(ee_pct, {_MEASUREMENT_PATTERN}, 2)")} AS b
        FROM formulation_sheet
    )
)"""

EXPERIMENT_COLUMNS = (
    f"{expand_template('lipid_@, lipid_@_qty', '123')}, api, api_qty, ee_mean, ee_std"
)

LATEST_BACKUP = f"""(
    SELECT row_id, api, {expand_template(f"{parse_decimal_comma_sql('@')} AS @", CORE_DESCRIPTORS)}
    FROM (SELECT *, {clean_name_sql("api_name")} AS api FROM api_backup_sheet)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY api)
)"""

FIRST_API_ROWS = (
    "(FROM api_properties QUALIFY row_id = min(row_id) OVER (PARTITION BY api))"
)

PREDICTIONS = """(
    SELECT *, coalesce(list_count(member_preds), 0)::INT AS n_members,
        list_avg(member_preds) AS mean_ee, list_stddev_pop(member_preds) AS uncertainty
    FROM candidate_pool
)"""
