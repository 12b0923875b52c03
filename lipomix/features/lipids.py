"""Mixture features derived from the lipid catalogue."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lipomix.operators.joins import SizedTable
from lipomix.operators.ranking import first_per_key
from lipomix.operators.sizing import repartition_if_small
from lipomix.schemas import QUANTITY_COLUMNS, LIPID_SLOTS

# Keeps the API-to-lipid logP ratio finite for a lipid whose logP is 0.
LOGP_RATIO_OFFSET = 1e-6


def _weighted_sum_sql(prop: str) -> str:
    """Build SQL for the quantity-weighted sum divided by ``positive_qty``; null terms count as 0."""
    total = " + ".join(
        f"nvl(lipid_{slot}_qty * slot_{slot}_{prop}, 0D)" for slot in LIPID_SLOTS
    )
    return f"try_divide({total}, positive_qty)"


# SQL expressions over each slot's catalogue columns; interactions also need the API columns.
WEIGHTED_FEATURES = {
    "lipid_max_logp": "greatest(slot_1_logp, slot_2_logp, slot_3_logp)",
    "lipid_min_logp": "least(slot_1_logp, slot_2_logp, slot_3_logp)",
    "lipid_weighted_logp": _weighted_sum_sql("logp"),
    "lipid_weighted_hbond_donors": _weighted_sum_sql("hbond_donor_count"),
}
INTERACTION_FEATURES = {
    "lipid_1_2_logp_diff": "slot_1_logp - slot_2_logp",
    "lipid_1_3_logp_diff": "slot_1_logp - slot_3_logp",
    "lipid_1_2_tail_diff": "slot_1_tail_length_mean - slot_2_tail_length_mean",
    "api_lipid_1_logp_diff": "api_logp - slot_1_logp",
    "api_lipid_1_logp_ratio": f"try_divide(api_logp, slot_1_logp + {LOGP_RATIO_OFFSET}D)",
    "api_lipid_2_logp_diff": "api_logp - slot_2_logp",
    "api_lipid_1_hbond_donor_diff": "api_hbond_donor_count - slot_1_hbond_donor_count",
}


def property_names(catalogue: DataFrame) -> list[str]:
    """Return all non-key catalogue columns, so new columns automatically become features."""
    return [name for name in catalogue.columns if name not in ("row_id", "lipid_name")]


def slot_features(properties: Sequence[str]) -> dict[str, str]:
    """Build SQL for each slot's properties, plus flags for empty or unmatched optional slots."""
    features = {}
    for slot in LIPID_SLOTS:
        if slot > 1:
            missing_flag = (
                f"IF(positive_qty > 0, int(slot_{slot}_row_id IS NULL), NULL)"
            )
            features[f"lipid_{slot}_missing"] = missing_flag
        features |= {
            f"lipid_{slot}_{name}": f"slot_{slot}_{name}" for name in properties
        }
    return features


def with_lipid_features(
    mixtures: DataFrame, catalogue: DataFrame, id_col: str, features: Mapping[str, str]
) -> DataFrame:
    """Add the given slot, weighted or interaction ``features``.

    All are null for a mixture with no positive quantity, since its composition is undefined.
    """
    positive_qty = " + ".join(f"greatest({qty}, 0D)" for qty in QUANTITY_COLUMNS)
    keyed_df = mixtures.selectExpr(
        "*",
        f"{positive_qty} AS positive_qty",
        *[
            f"IF({positive_qty} > 0, lipid_{slot}, NULL) AS slot_{slot}"
            for slot in LIPID_SLOTS
        ],
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in features.items()]
    return _join_slot_properties(keyed_df, catalogue, id_col).selectExpr(
        *mixtures.columns, *feature_exprs
    )


def build_weighted_profiles(mixtures: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the quantity-weighted mean and standard deviation of each property per mixture.

    Only active slots (non-null lipid, positive quantity) contribute. A property is null if any
    of them lacks it. Using pairwise differences gives equal values a deviation of exactly 0.
    """
    quantities = {
        s: f"IF(lipid_{s} IS NULL, 0D, greatest(lipid_{s}_qty, 0D))"
        for s in LIPID_SLOTS
    }
    total = " + ".join(quantities.values())
    weighted_df = repartition_if_small(
        mixtures.filter(f"{total} > 0"), "id"
    ).selectExpr(
        "*", *[f"{qty} / ({total}) AS w_{slot}" for slot, qty in quantities.items()]
    )
    # Inactive slots have zero weight and reuse an active slot's join key so they add no nulls.
    fallback_lipid = f"CASE {' '.join(f'WHEN w_{slot} > 0 THEN lipid_{slot}' for slot in LIPID_SLOTS)} END"
    keyed_df = weighted_df.selectExpr(
        "*",
        *[
            f"IF(w_{slot} > 0, lipid_{slot}, {fallback_lipid}) AS slot_{slot}"
            for slot in LIPID_SLOTS
        ],
    )

    properties = property_names(catalogue)
    slot_values = ", ".join(
        f"struct({', '.join(f'slot_{slot}_{name} AS s{slot}' for slot in LIPID_SLOTS)})"
        for name in properties
    )
    mean = " + ".join(
        ["v.s1", *[f"w_{slot} * (v.s{slot} - v.s1)" for slot in LIPID_SLOTS[1:]]]
    )
    variance = " + ".join(
        f"w_{a} * w_{b} * (v.s{a} - v.s{b}) * (v.s{a} - v.s{b})"
        for a, b in combinations(LIPID_SLOTS, 2)
    )
    profile = f"transform(array({slot_values}), v -> struct({mean} AS mean, sqrt({variance}) AS sd))"
    stat_exprs = [
        f"profile[{i}].{statistic} AS lipid_{name}{suffix}"
        for i, name in enumerate(properties)
        for statistic, suffix in (("mean", ""), ("sd", "_std"))
    ]
    joined_df = _join_slot_properties(keyed_df, catalogue, "id")
    return joined_df.selectExpr("id", f"{profile} AS profile").selectExpr(
        "id", *stat_exprs
    )


def build_lipid_profiles(catalogue: DataFrame) -> DataFrame:
    """Return each lipid's properties and missing-value flags from its first catalogue row."""
    properties = property_names(catalogue)
    return first_per_key(catalogue, "lipid_name", "row_id").selectExpr(
        "lipid_name",
        *[f"{name} AS lipid_{name}" for name in properties],
        *[f"int({name} IS NULL) AS lipid_{name}_missing" for name in properties],
    )


def get_lipid_profiles(names: Sequence[str], catalogue: DataFrame) -> list[dict]:
    """Collect profiles in the order of ``names``; raise ``ValueError`` for unknown lipids."""
    profiles_df = build_lipid_profiles(catalogue.filter(col("lipid_name").isin(*names)))
    profiles_by_name = {row.lipid_name: row.asDict() for row in profiles_df.collect()}
    if unknown := [name for name in names if name not in profiles_by_name]:
        raise ValueError(
            f"Unknown lipids {unknown}: they are not in the lipid catalogue"
        )
    return [profiles_by_name[name] for name in names]


def _join_slot_properties(
    df: DataFrame, catalogue: DataFrame, id_col: str
) -> DataFrame:
    """Join each lipid's first catalogue row on the keys ``slot_1`` to ``slot_3``."""
    column_exprs = {"row_id": "row_id"} | {
        name: f"double({name})" for name in property_names(catalogue)
    }
    projection = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    deduped_df = first_per_key(catalogue, "lipid_name", "row_id").selectExpr(
        "lipid_name", *projection
    )
    lookup_table = SizedTable.of(deduped_df)
    for slot in LIPID_SLOTS:
        slot_table = lookup_table.named(
            f"slot_{slot}", *[f"slot_{slot}_{name}" for name in column_exprs]
        )
        df = slot_table.lookup(df, f"slot_{slot}", spread_by=id_col)
    return df
