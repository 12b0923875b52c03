"""Column expressions for recipes (arrays of ``struct<lipid, weight>``) and lipid role ordering."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    bround,
    coalesce,
    expr,
    get,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from lipomix.schemas import LIPID_SLOTS

# Sort priority of common lipids by role: 1 main phospholipid, 2 helper, 3 cationic, 4 sterol.
ROLE_PRIORITY = {
    "DPPC": 1,
    "DSPC": 1,
    "DMPC": 1,
    "DAPC": 1,
    "Egg PC": 1,
    "Soy PC": 1,
    "DOPE": 2,
    "DPPG": 2,
    "CHEMS": 2,
    "DOTAP": 3,
    "Chol": 4,
}
OTHER_PRIORITY = 999

# Lipids that the laboratory does not stock, so they are never suggested.
UNAVAILABLE_LIPIDS = ("CHEMS", "DPPG")

# Lipids at or below this weight are dropped from lab recipes.
MIN_LIPID_WEIGHT = 0.01

_PRIORITY_MAP = (
    f"map({', '.join(f'{name!r}, {rank}' for name, rank in ROLE_PRIORITY.items())})"
)


def role_priority(lipid: Column) -> Column:
    return coalesce(try_element_at(expr(_PRIORITY_MAP), lipid), lit(OTHER_PRIORITY))


def fraction_column(lipid: str) -> str:
    """Return the feature name for a lipid's share of the mixture."""
    return f"lipid_{lipid}_fraction"


def lipid_from_fraction_column(name: Column) -> Column:
    """Extract the lipid from a :func:`fraction_column` name; other names are unchanged."""
    return regexp_replace(name, r"(?s)\Alipid_(.*)_fraction\z", "$1")


def has_duplicates(names: Column) -> Column:
    return array_size(array_distinct(names)) < array_size(names)


def make_recipe(names: Column, weights: Column) -> Column:
    """Zip lipid names and weights into a recipe."""
    return transform(
        names,
        lambda name, i: struct(name.alias("lipid"), get(weights, i).alias("weight")),
    )


def sort_by_role(entries: Column, lipid_of=lambda entry: entry["lipid"]) -> Column:
    """Stable-sort an array by the role priority of each entry's lipid."""
    keyed_entries = transform(
        entries,
        lambda entry, i: struct(
            role_priority(lipid_of(entry)).alias("role"), i, entry.alias("entry")
        ),
    )
    return sort_array(keyed_entries)["entry"]


def merge_duplicate_lipids(recipe: Column) -> Column:
    """Return one entry per lipid with its summed weight, sorted by name."""

    def merge_entries(name: Column) -> Column:
        weights = F.filter(recipe, lambda entry: entry["lipid"] == name)["weight"]
        total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        return struct(name.alias("lipid"), total.alias("weight"))

    names = recipe["lipid"]
    return sort_array(
        when(
            has_duplicates(names), transform(array_distinct(names), merge_entries)
        ).otherwise(recipe)
    )


def format_lab_recipe(recipe: Column) -> Column:
    """Merge duplicates, drop trace lipids, sort by role and round fractions to 3 decimals."""
    above_threshold = F.filter(
        merge_duplicate_lipids(recipe), lambda entry: entry["weight"] > MIN_LIPID_WEIGHT
    )
    return transform(
        sort_by_role(above_threshold),
        lambda entry: struct(
            entry["lipid"].alias("lipid"), bround(entry["weight"], 3).alias("fraction")
        ),
    )


def stick_breaking(n_lipids: Column, u1: Column, u2: Column) -> Column:
    """Return weights summing to 1: ``u1`` for the first lipid, ``u2`` of the rest for the second.

    The result is null if ``n_lipids`` is not 1, 2 or 3, or if a required sample is null.
    """
    remainder = 1 - u1
    return (
        when(n_lipids == 1, array(lit(1.0)))
        .when((n_lipids == 2) & u1.isNotNull(), array(u1, remainder))
        .when(
            (n_lipids == 3) & (u1 * u2).isNotNull(),
            array(u1, remainder * u2, remainder * (1 - u2)),
        )
    )


def slot_columns(recipe_col: str) -> Sequence[Column]:
    """Flatten a recipe into columns ``lipid_1, w_1, ... lipid_3, w_3``; unused slots are null."""
    return [
        expr(f"get({recipe_col}, {slot - 1}).{field} AS {prefix}_{slot}")
        for slot in LIPID_SLOTS
        for field, prefix in (("lipid", "lipid"), ("weight", "w"))
    ]
